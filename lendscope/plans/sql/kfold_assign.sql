-- Five stratified folds dealt along the hash order.
WITH la AS (SELECT DISTINCT loan_id, label FROM loan_applications),
h AS (SELECT loan_id, label, (((((((((CAST((loan_id) AS BIGINT) % 2147483647) + 2147483647) % 2147483647) * 1103515245 % 2147483647 + 332615) % 2147483647) * (((((CAST((loan_id) AS BIGINT) % 2147483647) + 2147483647) % 2147483647) * 1103515245 % 2147483647 + 332615) % 2147483647) + 12345) % 2147483647) * 16807 + (((((CAST((loan_id) AS BIGINT) % 2147483647) + 2147483647) % 2147483647) * 1103515245 % 2147483647 + 332615) % 2147483647)) % 2147483647) AS h FROM la)
SELECT loan_id, CAST((row_number() OVER (PARTITION BY label ORDER BY h, loan_id) - 1) % 5 + 1 AS INTEGER) AS fold FROM h
