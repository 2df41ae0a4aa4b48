-- Default rate per branch and disbursal month, of the branch, and of the month.
WITH la AS (SELECT DISTINCT loan_id, branch_id, disbursal_date, label FROM loan_applications),
d AS (SELECT branch_id, label, CASE WHEN regexp_full_match(disbursal_date, '[0-9]{2}-[0-9]{2}-[0-9]{2}')
                                    THEN try_strptime(disbursal_date, '%d-%m-%y')::DATE END AS day FROM la),
c AS (SELECT branch_id, year(day)::INT AS disbursal_year, month(day)::INT AS disbursal_month, count(*) AS loans,
             count(*) FILTER (WHERE label = 1) AS defaults FROM d GROUP BY ALL)
SELECT *, defaults / loans AS default_rate,
       sum(defaults) OVER (PARTITION BY branch_id) / sum(loans) OVER (PARTITION BY branch_id) AS branch_default_rate,
       sum(defaults) OVER (PARTITION BY disbursal_year, disbursal_month)
         / sum(loans) OVER (PARTITION BY disbursal_year, disbursal_month) AS month_default_rate
FROM c
