-- Negative ages replaced by the half-even rounded median of all ages.
WITH la AS (SELECT DISTINCT * FROM loan_applications),
p AS (
  SELECT loan_id,
    CASE WHEN regexp_full_match(date_of_birth, '[0-9]{2}-[0-9]{2}-[0-9]{2}')
         THEN try_strptime(date_of_birth, '%d-%m-%y')::DATE END AS b,
    CASE WHEN regexp_full_match(disbursal_date, '[0-9]{2}-[0-9]{2}-[0-9]{2}')
         THEN try_strptime(disbursal_date, '%d-%m-%y')::DATE END AS d
  FROM la),
a AS (SELECT loan_id, CAST(floor(date_diff('day', b, d) / 365.25) AS BIGINT) AS age FROM p),
m AS (SELECT CAST(round_even(quantile_cont(age, 0.5)::DOUBLE, 0) AS BIGINT) AS med FROM a)
SELECT loan_id, CASE WHEN age < 0 THEN med ELSE age END AS age_fixed FROM a, m
