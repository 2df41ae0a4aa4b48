-- Zero and negative flags for ten amounts.
WITH la AS (SELECT DISTINCT * FROM loan_applications)
SELECT loan_id,
  CAST(CASE WHEN disbursed_amount = 0 THEN 1 WHEN disbursed_amount IS NOT NULL THEN 0 END AS INTEGER) AS disbursed_amount_zero,
  CAST(CASE WHEN asset_cost = 0 THEN 1 WHEN asset_cost IS NOT NULL THEN 0 END AS INTEGER) AS asset_cost_zero,
  CAST(CASE WHEN pri_sanctioned = 0 THEN 1 WHEN pri_sanctioned IS NOT NULL THEN 0 END AS INTEGER) AS pri_sanctioned_zero,
  CAST(CASE WHEN pri_disbursed = 0 THEN 1 WHEN pri_disbursed IS NOT NULL THEN 0 END AS INTEGER) AS pri_disbursed_zero,
  CAST(CASE WHEN pri_balance = 0 THEN 1 WHEN pri_balance IS NOT NULL THEN 0 END AS INTEGER) AS pri_balance_zero,
  CAST(CASE WHEN sec_sanctioned = 0 THEN 1 WHEN sec_sanctioned IS NOT NULL THEN 0 END AS INTEGER) AS sec_sanctioned_zero,
  CAST(CASE WHEN sec_disbursed = 0 THEN 1 WHEN sec_disbursed IS NOT NULL THEN 0 END AS INTEGER) AS sec_disbursed_zero,
  CAST(CASE WHEN sec_balance = 0 THEN 1 WHEN sec_balance IS NOT NULL THEN 0 END AS INTEGER) AS sec_balance_zero,
  CAST(CASE WHEN pri_instalment = 0 THEN 1 WHEN pri_instalment IS NOT NULL THEN 0 END AS INTEGER) AS pri_instalment_zero,
  CAST(CASE WHEN sec_instalment = 0 THEN 1 WHEN sec_instalment IS NOT NULL THEN 0 END AS INTEGER) AS sec_instalment_zero,
  CAST(CASE WHEN disbursed_amount < 0 THEN 1 WHEN disbursed_amount IS NOT NULL THEN 0 END AS INTEGER) AS disbursed_amount_negative,
  CAST(CASE WHEN asset_cost < 0 THEN 1 WHEN asset_cost IS NOT NULL THEN 0 END AS INTEGER) AS asset_cost_negative,
  CAST(CASE WHEN pri_sanctioned < 0 THEN 1 WHEN pri_sanctioned IS NOT NULL THEN 0 END AS INTEGER) AS pri_sanctioned_negative,
  CAST(CASE WHEN pri_disbursed < 0 THEN 1 WHEN pri_disbursed IS NOT NULL THEN 0 END AS INTEGER) AS pri_disbursed_negative,
  CAST(CASE WHEN pri_balance < 0 THEN 1 WHEN pri_balance IS NOT NULL THEN 0 END AS INTEGER) AS pri_balance_negative,
  CAST(CASE WHEN sec_sanctioned < 0 THEN 1 WHEN sec_sanctioned IS NOT NULL THEN 0 END AS INTEGER) AS sec_sanctioned_negative,
  CAST(CASE WHEN sec_disbursed < 0 THEN 1 WHEN sec_disbursed IS NOT NULL THEN 0 END AS INTEGER) AS sec_disbursed_negative,
  CAST(CASE WHEN sec_balance < 0 THEN 1 WHEN sec_balance IS NOT NULL THEN 0 END AS INTEGER) AS sec_balance_negative,
  CAST(CASE WHEN pri_instalment < 0 THEN 1 WHEN pri_instalment IS NOT NULL THEN 0 END AS INTEGER) AS pri_instalment_negative,
  CAST(CASE WHEN sec_instalment < 0 THEN 1 WHEN sec_instalment IS NOT NULL THEN 0 END AS INTEGER) AS sec_instalment_negative
FROM la
