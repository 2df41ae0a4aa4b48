-- Primary plus secondary account amounts.
WITH la AS (SELECT DISTINCT * FROM loan_applications)
SELECT loan_id,
  CAST(pri_balance + sec_balance AS BIGINT) AS total_balance,
  CAST(pri_sanctioned + sec_sanctioned AS BIGINT) AS total_sanctioned,
  CAST(pri_disbursed + sec_disbursed AS BIGINT) AS total_disbursed,
  CAST(pri_instalment + sec_instalment AS BIGINT) AS total_instalment
FROM la
