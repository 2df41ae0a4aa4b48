-- Labelled loans outside the training rows of the stratified split.
WITH la AS (SELECT DISTINCT loan_id, label FROM loan_applications),
h AS (SELECT loan_id, label, (((((((((CAST((loan_id) AS BIGINT) % 2147483647) + 2147483647) % 2147483647) * 1103515245 % 2147483647 + 332615) % 2147483647) * (((((CAST((loan_id) AS BIGINT) % 2147483647) + 2147483647) % 2147483647) * 1103515245 % 2147483647 + 332615) % 2147483647) + 12345) % 2147483647) * 16807 + (((((CAST((loan_id) AS BIGINT) % 2147483647) + 2147483647) % 2147483647) * 1103515245 % 2147483647 + 332615) % 2147483647)) % 2147483647) AS h FROM la),
r AS (SELECT loan_id, row_number() OVER (PARTITION BY label ORDER BY h, loan_id) AS rk, count(*) OVER (PARTITION BY label) AS n FROM h),
t AS (SELECT loan_id FROM r WHERE rk <= ceil(0.8::DOUBLE * n))
SELECT loan_id, label FROM la WHERE loan_id NOT IN (SELECT loan_id FROM t)
