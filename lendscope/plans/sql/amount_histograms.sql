-- 30 equal-width bins from minimum to maximum.
WITH la AS (SELECT DISTINCT * FROM loan_applications),
l AS (SELECT 'disbursed_amount' AS column_name, CAST(disbursed_amount AS DOUBLE) AS x FROM la UNION ALL SELECT 'asset_cost' AS column_name, CAST(asset_cost AS DOUBLE) AS x FROM la UNION ALL SELECT 'ltv' AS column_name, CAST(ltv AS DOUBLE) AS x FROM la UNION ALL SELECT 'bureau_score' AS column_name, CAST(bureau_score AS DOUBLE) AS x FROM la UNION ALL SELECT 'age_months' AS column_name, CAST(CAST(CASE WHEN ((CASE WHEN (CASE WHEN regexp_full_match(date_of_birth, '[0-9]{2}-[0-9]{2}-[0-9]{2}') THEN try_strptime(date_of_birth, '%d-%m-%y')::DATE END) > DATE '2019-04-22' THEN ((CASE WHEN regexp_full_match(date_of_birth, '[0-9]{2}-[0-9]{2}-[0-9]{2}') THEN try_strptime(date_of_birth, '%d-%m-%y')::DATE END) - INTERVAL 100 YEAR)::DATE ELSE (CASE WHEN regexp_full_match(date_of_birth, '[0-9]{2}-[0-9]{2}-[0-9]{2}') THEN try_strptime(date_of_birth, '%d-%m-%y')::DATE END) END) + to_months(((year((CASE WHEN regexp_full_match(disbursal_date, '[0-9]{2}-[0-9]{2}-[0-9]{2}') THEN try_strptime(disbursal_date, '%d-%m-%y')::DATE END)) - year((CASE WHEN (CASE WHEN regexp_full_match(date_of_birth, '[0-9]{2}-[0-9]{2}-[0-9]{2}') THEN try_strptime(date_of_birth, '%d-%m-%y')::DATE END) > DATE '2019-04-22' THEN ((CASE WHEN regexp_full_match(date_of_birth, '[0-9]{2}-[0-9]{2}-[0-9]{2}') THEN try_strptime(date_of_birth, '%d-%m-%y')::DATE END) - INTERVAL 100 YEAR)::DATE ELSE (CASE WHEN regexp_full_match(date_of_birth, '[0-9]{2}-[0-9]{2}-[0-9]{2}') THEN try_strptime(date_of_birth, '%d-%m-%y')::DATE END) END))) * 12 + month((CASE WHEN regexp_full_match(disbursal_date, '[0-9]{2}-[0-9]{2}-[0-9]{2}') THEN try_strptime(disbursal_date, '%d-%m-%y')::DATE END)) - month((CASE WHEN (CASE WHEN regexp_full_match(date_of_birth, '[0-9]{2}-[0-9]{2}-[0-9]{2}') THEN try_strptime(date_of_birth, '%d-%m-%y')::DATE END) > DATE '2019-04-22' THEN ((CASE WHEN regexp_full_match(date_of_birth, '[0-9]{2}-[0-9]{2}-[0-9]{2}') THEN try_strptime(date_of_birth, '%d-%m-%y')::DATE END) - INTERVAL 100 YEAR)::DATE ELSE (CASE WHEN regexp_full_match(date_of_birth, '[0-9]{2}-[0-9]{2}-[0-9]{2}') THEN try_strptime(date_of_birth, '%d-%m-%y')::DATE END) END)))))::DATE > (CASE WHEN regexp_full_match(disbursal_date, '[0-9]{2}-[0-9]{2}-[0-9]{2}') THEN try_strptime(disbursal_date, '%d-%m-%y')::DATE END) THEN ((year((CASE WHEN regexp_full_match(disbursal_date, '[0-9]{2}-[0-9]{2}-[0-9]{2}') THEN try_strptime(disbursal_date, '%d-%m-%y')::DATE END)) - year((CASE WHEN (CASE WHEN regexp_full_match(date_of_birth, '[0-9]{2}-[0-9]{2}-[0-9]{2}') THEN try_strptime(date_of_birth, '%d-%m-%y')::DATE END) > DATE '2019-04-22' THEN ((CASE WHEN regexp_full_match(date_of_birth, '[0-9]{2}-[0-9]{2}-[0-9]{2}') THEN try_strptime(date_of_birth, '%d-%m-%y')::DATE END) - INTERVAL 100 YEAR)::DATE ELSE (CASE WHEN regexp_full_match(date_of_birth, '[0-9]{2}-[0-9]{2}-[0-9]{2}') THEN try_strptime(date_of_birth, '%d-%m-%y')::DATE END) END))) * 12 + month((CASE WHEN regexp_full_match(disbursal_date, '[0-9]{2}-[0-9]{2}-[0-9]{2}') THEN try_strptime(disbursal_date, '%d-%m-%y')::DATE END)) - month((CASE WHEN (CASE WHEN regexp_full_match(date_of_birth, '[0-9]{2}-[0-9]{2}-[0-9]{2}') THEN try_strptime(date_of_birth, '%d-%m-%y')::DATE END) > DATE '2019-04-22' THEN ((CASE WHEN regexp_full_match(date_of_birth, '[0-9]{2}-[0-9]{2}-[0-9]{2}') THEN try_strptime(date_of_birth, '%d-%m-%y')::DATE END) - INTERVAL 100 YEAR)::DATE ELSE (CASE WHEN regexp_full_match(date_of_birth, '[0-9]{2}-[0-9]{2}-[0-9]{2}') THEN try_strptime(date_of_birth, '%d-%m-%y')::DATE END) END))) - 1 ELSE ((year((CASE WHEN regexp_full_match(disbursal_date, '[0-9]{2}-[0-9]{2}-[0-9]{2}') THEN try_strptime(disbursal_date, '%d-%m-%y')::DATE END)) - year((CASE WHEN (CASE WHEN regexp_full_match(date_of_birth, '[0-9]{2}-[0-9]{2}-[0-9]{2}') THEN try_strptime(date_of_birth, '%d-%m-%y')::DATE END) > DATE '2019-04-22' THEN ((CASE WHEN regexp_full_match(date_of_birth, '[0-9]{2}-[0-9]{2}-[0-9]{2}') THEN try_strptime(date_of_birth, '%d-%m-%y')::DATE END) - INTERVAL 100 YEAR)::DATE ELSE (CASE WHEN regexp_full_match(date_of_birth, '[0-9]{2}-[0-9]{2}-[0-9]{2}') THEN try_strptime(date_of_birth, '%d-%m-%y')::DATE END) END))) * 12 + month((CASE WHEN regexp_full_match(disbursal_date, '[0-9]{2}-[0-9]{2}-[0-9]{2}') THEN try_strptime(disbursal_date, '%d-%m-%y')::DATE END)) - month((CASE WHEN (CASE WHEN regexp_full_match(date_of_birth, '[0-9]{2}-[0-9]{2}-[0-9]{2}') THEN try_strptime(date_of_birth, '%d-%m-%y')::DATE END) > DATE '2019-04-22' THEN ((CASE WHEN regexp_full_match(date_of_birth, '[0-9]{2}-[0-9]{2}-[0-9]{2}') THEN try_strptime(date_of_birth, '%d-%m-%y')::DATE END) - INTERVAL 100 YEAR)::DATE ELSE (CASE WHEN regexp_full_match(date_of_birth, '[0-9]{2}-[0-9]{2}-[0-9]{2}') THEN try_strptime(date_of_birth, '%d-%m-%y')::DATE END) END))) END AS INTEGER) AS DOUBLE) AS x FROM la UNION ALL SELECT 'history_months' AS column_name, CAST(CASE WHEN len(regexp_extract_all(credit_history_length, '[0-9]+')) >= 2 THEN TRY_CAST(regexp_extract_all(credit_history_length, '[0-9]+')[1] AS INTEGER) * 12 + TRY_CAST(regexp_extract_all(credit_history_length, '[0-9]+')[2] AS INTEGER) END AS DOUBLE) AS x FROM la),
v AS (SELECT * FROM l WHERE x IS NOT NULL),
r AS (SELECT column_name, min(x) AS lo, max(x) AS hi FROM v GROUP BY column_name),
g AS (SELECT v.column_name, x, lo, hi, (hi - lo) / 30 AS w,
             least(CAST(floor((x - lo) / ((hi - lo) / 30)) AS INTEGER) + 1, 30) AS b0
      FROM v JOIN r USING (column_name)),
b AS (SELECT column_name, lo, hi, w,
             CASE WHEN hi = lo THEN 1
                  WHEN x < lo + (b0 - 1) * w THEN b0 - 1
                  WHEN b0 < 30 AND x >= lo + b0 * w THEN b0 + 1
                  ELSE b0 END AS bin
      FROM g)
SELECT column_name, CAST(bin AS INTEGER) AS bin,
       CASE WHEN hi = lo THEN lo ELSE lo + (bin - 1) * w END AS low,
       CASE WHEN hi = lo THEN hi ELSE lo + bin * w END AS high, count(*)::BIGINT AS n
FROM b GROUP BY column_name, bin, lo, hi, w
