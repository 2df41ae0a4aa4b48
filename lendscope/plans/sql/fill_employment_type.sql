-- Blank or missing employment type becomes Self employed.
WITH la AS (SELECT DISTINCT * FROM loan_applications)
SELECT loan_id, CASE WHEN employment_type IS NULL OR employment_type = '' THEN 'Self employed' ELSE employment_type END AS employment_type_filled
FROM la
