-- Three ratios; NULL when the divisor is 0.
WITH la AS (SELECT DISTINCT * FROM loan_applications)
SELECT loan_id,
  CASE WHEN disbursed_amount <> 0 THEN asset_cost::DOUBLE / disbursed_amount END AS cost_over_amount,
  CASE WHEN ltv <> 0 THEN asset_cost::DOUBLE / ltv END AS cost_over_ltv,
  CASE WHEN ltv <> 0 THEN disbursed_amount::DOUBLE / ltv END AS amount_over_ltv
FROM la
