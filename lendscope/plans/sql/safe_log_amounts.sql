-- Natural log of bureau amounts, 0 where not positive.
WITH la AS (SELECT DISTINCT * FROM loan_applications)
SELECT loan_id,
  CASE WHEN pri_sanctioned > 0 THEN ln(pri_sanctioned::DOUBLE) WHEN pri_sanctioned IS NOT NULL THEN 0.0::DOUBLE END AS log_pri_sanctioned,
  CASE WHEN pri_disbursed > 0 THEN ln(pri_disbursed::DOUBLE) WHEN pri_disbursed IS NOT NULL THEN 0.0::DOUBLE END AS log_pri_disbursed,
  CASE WHEN pri_balance > 0 THEN ln(pri_balance::DOUBLE) WHEN pri_balance IS NOT NULL THEN 0.0::DOUBLE END AS log_pri_balance,
  CASE WHEN sec_sanctioned > 0 THEN ln(sec_sanctioned::DOUBLE) WHEN sec_sanctioned IS NOT NULL THEN 0.0::DOUBLE END AS log_sec_sanctioned,
  CASE WHEN sec_disbursed > 0 THEN ln(sec_disbursed::DOUBLE) WHEN sec_disbursed IS NOT NULL THEN 0.0::DOUBLE END AS log_sec_disbursed,
  CASE WHEN sec_balance > 0 THEN ln(sec_balance::DOUBLE) WHEN sec_balance IS NOT NULL THEN 0.0::DOUBLE END AS log_sec_balance
FROM la
