-- Birth and disbursal dates from dd-mm-yy text; future birth dates moved back 100 years.
WITH la AS (SELECT DISTINCT * FROM loan_applications),
p AS (
  SELECT loan_id,
    CASE WHEN regexp_full_match(date_of_birth, '[0-9]{2}-[0-9]{2}-[0-9]{2}')
         THEN try_strptime(date_of_birth, '%d-%m-%y')::DATE END AS birth_date_raw,
    CASE WHEN regexp_full_match(disbursal_date, '[0-9]{2}-[0-9]{2}-[0-9]{2}')
         THEN try_strptime(disbursal_date, '%d-%m-%y')::DATE END AS disbursal_date
  FROM la)
SELECT loan_id, birth_date_raw,
  CASE WHEN birth_date_raw > DATE '2019-04-22' THEN (birth_date_raw - INTERVAL 100 YEAR)::DATE
       ELSE birth_date_raw END AS birth_date,
  disbursal_date
FROM p
