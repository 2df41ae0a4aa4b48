-- Quartile bins of age and age-now in months.
WITH la AS (SELECT DISTINCT * FROM loan_applications),
a AS (SELECT loan_id, CAST(CASE WHEN ((CASE WHEN (CASE WHEN regexp_full_match(date_of_birth, '[0-9]{2}-[0-9]{2}-[0-9]{2}') THEN try_strptime(date_of_birth, '%d-%m-%y')::DATE END) > DATE '2019-04-22' THEN ((CASE WHEN regexp_full_match(date_of_birth, '[0-9]{2}-[0-9]{2}-[0-9]{2}') THEN try_strptime(date_of_birth, '%d-%m-%y')::DATE END) - INTERVAL 100 YEAR)::DATE ELSE (CASE WHEN regexp_full_match(date_of_birth, '[0-9]{2}-[0-9]{2}-[0-9]{2}') THEN try_strptime(date_of_birth, '%d-%m-%y')::DATE END) END) + to_months(((year((CASE WHEN regexp_full_match(disbursal_date, '[0-9]{2}-[0-9]{2}-[0-9]{2}') THEN try_strptime(disbursal_date, '%d-%m-%y')::DATE END)) - year((CASE WHEN (CASE WHEN regexp_full_match(date_of_birth, '[0-9]{2}-[0-9]{2}-[0-9]{2}') THEN try_strptime(date_of_birth, '%d-%m-%y')::DATE END) > DATE '2019-04-22' THEN ((CASE WHEN regexp_full_match(date_of_birth, '[0-9]{2}-[0-9]{2}-[0-9]{2}') THEN try_strptime(date_of_birth, '%d-%m-%y')::DATE END) - INTERVAL 100 YEAR)::DATE ELSE (CASE WHEN regexp_full_match(date_of_birth, '[0-9]{2}-[0-9]{2}-[0-9]{2}') THEN try_strptime(date_of_birth, '%d-%m-%y')::DATE END) END))) * 12 + month((CASE WHEN regexp_full_match(disbursal_date, '[0-9]{2}-[0-9]{2}-[0-9]{2}') THEN try_strptime(disbursal_date, '%d-%m-%y')::DATE END)) - month((CASE WHEN (CASE WHEN regexp_full_match(date_of_birth, '[0-9]{2}-[0-9]{2}-[0-9]{2}') THEN try_strptime(date_of_birth, '%d-%m-%y')::DATE END) > DATE '2019-04-22' THEN ((CASE WHEN regexp_full_match(date_of_birth, '[0-9]{2}-[0-9]{2}-[0-9]{2}') THEN try_strptime(date_of_birth, '%d-%m-%y')::DATE END) - INTERVAL 100 YEAR)::DATE ELSE (CASE WHEN regexp_full_match(date_of_birth, '[0-9]{2}-[0-9]{2}-[0-9]{2}') THEN try_strptime(date_of_birth, '%d-%m-%y')::DATE END) END)))))::DATE > (CASE WHEN regexp_full_match(disbursal_date, '[0-9]{2}-[0-9]{2}-[0-9]{2}') THEN try_strptime(disbursal_date, '%d-%m-%y')::DATE END) THEN ((year((CASE WHEN regexp_full_match(disbursal_date, '[0-9]{2}-[0-9]{2}-[0-9]{2}') THEN try_strptime(disbursal_date, '%d-%m-%y')::DATE END)) - year((CASE WHEN (CASE WHEN regexp_full_match(date_of_birth, '[0-9]{2}-[0-9]{2}-[0-9]{2}') THEN try_strptime(date_of_birth, '%d-%m-%y')::DATE END) > DATE '2019-04-22' THEN ((CASE WHEN regexp_full_match(date_of_birth, '[0-9]{2}-[0-9]{2}-[0-9]{2}') THEN try_strptime(date_of_birth, '%d-%m-%y')::DATE END) - INTERVAL 100 YEAR)::DATE ELSE (CASE WHEN regexp_full_match(date_of_birth, '[0-9]{2}-[0-9]{2}-[0-9]{2}') THEN try_strptime(date_of_birth, '%d-%m-%y')::DATE END) END))) * 12 + month((CASE WHEN regexp_full_match(disbursal_date, '[0-9]{2}-[0-9]{2}-[0-9]{2}') THEN try_strptime(disbursal_date, '%d-%m-%y')::DATE END)) - month((CASE WHEN (CASE WHEN regexp_full_match(date_of_birth, '[0-9]{2}-[0-9]{2}-[0-9]{2}') THEN try_strptime(date_of_birth, '%d-%m-%y')::DATE END) > DATE '2019-04-22' THEN ((CASE WHEN regexp_full_match(date_of_birth, '[0-9]{2}-[0-9]{2}-[0-9]{2}') THEN try_strptime(date_of_birth, '%d-%m-%y')::DATE END) - INTERVAL 100 YEAR)::DATE ELSE (CASE WHEN regexp_full_match(date_of_birth, '[0-9]{2}-[0-9]{2}-[0-9]{2}') THEN try_strptime(date_of_birth, '%d-%m-%y')::DATE END) END))) - 1 ELSE ((year((CASE WHEN regexp_full_match(disbursal_date, '[0-9]{2}-[0-9]{2}-[0-9]{2}') THEN try_strptime(disbursal_date, '%d-%m-%y')::DATE END)) - year((CASE WHEN (CASE WHEN regexp_full_match(date_of_birth, '[0-9]{2}-[0-9]{2}-[0-9]{2}') THEN try_strptime(date_of_birth, '%d-%m-%y')::DATE END) > DATE '2019-04-22' THEN ((CASE WHEN regexp_full_match(date_of_birth, '[0-9]{2}-[0-9]{2}-[0-9]{2}') THEN try_strptime(date_of_birth, '%d-%m-%y')::DATE END) - INTERVAL 100 YEAR)::DATE ELSE (CASE WHEN regexp_full_match(date_of_birth, '[0-9]{2}-[0-9]{2}-[0-9]{2}') THEN try_strptime(date_of_birth, '%d-%m-%y')::DATE END) END))) * 12 + month((CASE WHEN regexp_full_match(disbursal_date, '[0-9]{2}-[0-9]{2}-[0-9]{2}') THEN try_strptime(disbursal_date, '%d-%m-%y')::DATE END)) - month((CASE WHEN (CASE WHEN regexp_full_match(date_of_birth, '[0-9]{2}-[0-9]{2}-[0-9]{2}') THEN try_strptime(date_of_birth, '%d-%m-%y')::DATE END) > DATE '2019-04-22' THEN ((CASE WHEN regexp_full_match(date_of_birth, '[0-9]{2}-[0-9]{2}-[0-9]{2}') THEN try_strptime(date_of_birth, '%d-%m-%y')::DATE END) - INTERVAL 100 YEAR)::DATE ELSE (CASE WHEN regexp_full_match(date_of_birth, '[0-9]{2}-[0-9]{2}-[0-9]{2}') THEN try_strptime(date_of_birth, '%d-%m-%y')::DATE END) END))) END AS INTEGER) AS age_months, CAST(CASE WHEN ((CASE WHEN (CASE WHEN regexp_full_match(date_of_birth, '[0-9]{2}-[0-9]{2}-[0-9]{2}') THEN try_strptime(date_of_birth, '%d-%m-%y')::DATE END) > DATE '2019-04-22' THEN ((CASE WHEN regexp_full_match(date_of_birth, '[0-9]{2}-[0-9]{2}-[0-9]{2}') THEN try_strptime(date_of_birth, '%d-%m-%y')::DATE END) - INTERVAL 100 YEAR)::DATE ELSE (CASE WHEN regexp_full_match(date_of_birth, '[0-9]{2}-[0-9]{2}-[0-9]{2}') THEN try_strptime(date_of_birth, '%d-%m-%y')::DATE END) END) + to_months(((year(DATE '2019-04-22') - year((CASE WHEN (CASE WHEN regexp_full_match(date_of_birth, '[0-9]{2}-[0-9]{2}-[0-9]{2}') THEN try_strptime(date_of_birth, '%d-%m-%y')::DATE END) > DATE '2019-04-22' THEN ((CASE WHEN regexp_full_match(date_of_birth, '[0-9]{2}-[0-9]{2}-[0-9]{2}') THEN try_strptime(date_of_birth, '%d-%m-%y')::DATE END) - INTERVAL 100 YEAR)::DATE ELSE (CASE WHEN regexp_full_match(date_of_birth, '[0-9]{2}-[0-9]{2}-[0-9]{2}') THEN try_strptime(date_of_birth, '%d-%m-%y')::DATE END) END))) * 12 + month(DATE '2019-04-22') - month((CASE WHEN (CASE WHEN regexp_full_match(date_of_birth, '[0-9]{2}-[0-9]{2}-[0-9]{2}') THEN try_strptime(date_of_birth, '%d-%m-%y')::DATE END) > DATE '2019-04-22' THEN ((CASE WHEN regexp_full_match(date_of_birth, '[0-9]{2}-[0-9]{2}-[0-9]{2}') THEN try_strptime(date_of_birth, '%d-%m-%y')::DATE END) - INTERVAL 100 YEAR)::DATE ELSE (CASE WHEN regexp_full_match(date_of_birth, '[0-9]{2}-[0-9]{2}-[0-9]{2}') THEN try_strptime(date_of_birth, '%d-%m-%y')::DATE END) END)))))::DATE > DATE '2019-04-22' THEN ((year(DATE '2019-04-22') - year((CASE WHEN (CASE WHEN regexp_full_match(date_of_birth, '[0-9]{2}-[0-9]{2}-[0-9]{2}') THEN try_strptime(date_of_birth, '%d-%m-%y')::DATE END) > DATE '2019-04-22' THEN ((CASE WHEN regexp_full_match(date_of_birth, '[0-9]{2}-[0-9]{2}-[0-9]{2}') THEN try_strptime(date_of_birth, '%d-%m-%y')::DATE END) - INTERVAL 100 YEAR)::DATE ELSE (CASE WHEN regexp_full_match(date_of_birth, '[0-9]{2}-[0-9]{2}-[0-9]{2}') THEN try_strptime(date_of_birth, '%d-%m-%y')::DATE END) END))) * 12 + month(DATE '2019-04-22') - month((CASE WHEN (CASE WHEN regexp_full_match(date_of_birth, '[0-9]{2}-[0-9]{2}-[0-9]{2}') THEN try_strptime(date_of_birth, '%d-%m-%y')::DATE END) > DATE '2019-04-22' THEN ((CASE WHEN regexp_full_match(date_of_birth, '[0-9]{2}-[0-9]{2}-[0-9]{2}') THEN try_strptime(date_of_birth, '%d-%m-%y')::DATE END) - INTERVAL 100 YEAR)::DATE ELSE (CASE WHEN regexp_full_match(date_of_birth, '[0-9]{2}-[0-9]{2}-[0-9]{2}') THEN try_strptime(date_of_birth, '%d-%m-%y')::DATE END) END))) - 1 ELSE ((year(DATE '2019-04-22') - year((CASE WHEN (CASE WHEN regexp_full_match(date_of_birth, '[0-9]{2}-[0-9]{2}-[0-9]{2}') THEN try_strptime(date_of_birth, '%d-%m-%y')::DATE END) > DATE '2019-04-22' THEN ((CASE WHEN regexp_full_match(date_of_birth, '[0-9]{2}-[0-9]{2}-[0-9]{2}') THEN try_strptime(date_of_birth, '%d-%m-%y')::DATE END) - INTERVAL 100 YEAR)::DATE ELSE (CASE WHEN regexp_full_match(date_of_birth, '[0-9]{2}-[0-9]{2}-[0-9]{2}') THEN try_strptime(date_of_birth, '%d-%m-%y')::DATE END) END))) * 12 + month(DATE '2019-04-22') - month((CASE WHEN (CASE WHEN regexp_full_match(date_of_birth, '[0-9]{2}-[0-9]{2}-[0-9]{2}') THEN try_strptime(date_of_birth, '%d-%m-%y')::DATE END) > DATE '2019-04-22' THEN ((CASE WHEN regexp_full_match(date_of_birth, '[0-9]{2}-[0-9]{2}-[0-9]{2}') THEN try_strptime(date_of_birth, '%d-%m-%y')::DATE END) - INTERVAL 100 YEAR)::DATE ELSE (CASE WHEN regexp_full_match(date_of_birth, '[0-9]{2}-[0-9]{2}-[0-9]{2}') THEN try_strptime(date_of_birth, '%d-%m-%y')::DATE END) END))) END AS INTEGER) AS age_now_months FROM la),
q AS (SELECT quantile_cont(age_months, [0.0, 0.25, 0.5, 0.75, 1.0]) AS qa, quantile_cont(age_now_months, [0.0, 0.25, 0.5, 0.75, 1.0]) AS qn FROM a)
SELECT loan_id, CASE WHEN age_months IS NOT NULL THEN CASE WHEN age_months >= qa[1] AND age_months <= qa[2] THEN 'Q1' WHEN age_months > qa[2] AND age_months <= qa[3] THEN 'Q2' WHEN age_months > qa[3] AND age_months <= qa[4] THEN 'Q3' WHEN age_months > qa[4] AND age_months <= qa[5] THEN 'Q4' ELSE NULL END END AS age_bin,
       CASE WHEN age_now_months IS NOT NULL THEN CASE WHEN age_now_months >= qn[1] AND age_now_months <= qn[2] THEN 'Q1' WHEN age_now_months > qn[2] AND age_now_months <= qn[3] THEN 'Q2' WHEN age_now_months > qn[3] AND age_now_months <= qn[4] THEN 'Q3' WHEN age_now_months > qn[4] AND age_now_months <= qn[5] THEN 'Q4' ELSE NULL END END AS age_now_bin FROM a, q
