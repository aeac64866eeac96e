SELECT * FROM ${cdm_courier_ledger}
