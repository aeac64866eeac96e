SELECT * FROM ${cdm_settlement_report}
