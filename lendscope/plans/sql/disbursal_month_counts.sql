-- Loans per disbursal year, month and label with the share of the month.
WITH la AS (SELECT DISTINCT * FROM loan_applications),
c AS (SELECT CAST(year(CASE WHEN regexp_full_match(disbursal_date, '[0-9]{2}-[0-9]{2}-[0-9]{2}') THEN try_strptime(disbursal_date, '%d-%m-%y')::DATE END) AS INTEGER) AS disbursal_year,
             CAST(month(CASE WHEN regexp_full_match(disbursal_date, '[0-9]{2}-[0-9]{2}-[0-9]{2}') THEN try_strptime(disbursal_date, '%d-%m-%y')::DATE END) AS INTEGER) AS disbursal_month, label, count(*)::BIGINT AS loans
      FROM la GROUP BY ALL)
SELECT disbursal_year, disbursal_month, label, loans,
       loans / sum(loans) OVER (PARTITION BY disbursal_year, disbursal_month) AS share FROM c
