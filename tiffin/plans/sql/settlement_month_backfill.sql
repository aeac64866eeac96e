SELECT * FROM ${earlier_settlement_report} WHERE strftime(settlement_date, '%Y-%m') <> '2023-01'
UNION ALL
SELECT * FROM ${cdm_settlement_report} WHERE strftime(settlement_date, '%Y-%m') = '2023-01'
