-- Utilisation ratios, 0 when the divisor is 0.
WITH la AS (SELECT DISTINCT * FROM loan_applications)
SELECT loan_id,
  CASE WHEN pri_disbursed IS NULL OR pri_sanctioned IS NULL THEN NULL WHEN pri_sanctioned = 0 THEN 0.0::DOUBLE ELSE pri_disbursed::DOUBLE / pri_sanctioned END AS pri_disbursed_by_sanctioned,
  CASE WHEN pri_balance IS NULL OR pri_disbursed IS NULL THEN NULL WHEN pri_disbursed = 0 THEN 0.0::DOUBLE ELSE pri_balance::DOUBLE / pri_disbursed END AS pri_balance_by_disbursed,
  CASE WHEN pri_balance IS NULL OR pri_sanctioned IS NULL THEN NULL WHEN pri_sanctioned = 0 THEN 0.0::DOUBLE ELSE pri_balance::DOUBLE / pri_sanctioned END AS pri_balance_by_sanctioned,
  CASE WHEN sec_disbursed IS NULL OR sec_sanctioned IS NULL THEN NULL WHEN sec_sanctioned = 0 THEN 0.0::DOUBLE ELSE sec_disbursed::DOUBLE / sec_sanctioned END AS sec_disbursed_by_sanctioned,
  CASE WHEN sec_balance IS NULL OR sec_disbursed IS NULL THEN NULL WHEN sec_disbursed = 0 THEN 0.0::DOUBLE ELSE sec_balance::DOUBLE / sec_disbursed END AS sec_balance_by_disbursed
FROM la
