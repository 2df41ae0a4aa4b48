-- Two independent stratified five-fold draws.
WITH la AS (SELECT DISTINCT loan_id, label FROM loan_applications),
h AS (SELECT loan_id, label, 1 AS repeat, (((((((((CAST((loan_id) AS BIGINT) % 2147483647) + 2147483647) % 2147483647) * 1103515245 % 2147483647 + 398301960) % 2147483647) * (((((CAST((loan_id) AS BIGINT) % 2147483647) + 2147483647) % 2147483647) * 1103515245 % 2147483647 + 398301960) % 2147483647) + 12345) % 2147483647) * 16807 + (((((CAST((loan_id) AS BIGINT) % 2147483647) + 2147483647) % 2147483647) * 1103515245 % 2147483647 + 398301960) % 2147483647)) % 2147483647) AS h FROM la UNION ALL SELECT loan_id, label, 2 AS repeat, (((((((((CAST((loan_id) AS BIGINT) % 2147483647) + 2147483647) % 2147483647) * 1103515245 % 2147483647 + 461012521) % 2147483647) * (((((CAST((loan_id) AS BIGINT) % 2147483647) + 2147483647) % 2147483647) * 1103515245 % 2147483647 + 461012521) % 2147483647) + 12345) % 2147483647) * 16807 + (((((CAST((loan_id) AS BIGINT) % 2147483647) + 2147483647) % 2147483647) * 1103515245 % 2147483647 + 461012521) % 2147483647)) % 2147483647) AS h FROM la)
SELECT loan_id, CAST(repeat AS INTEGER) AS repeat, CAST((row_number() OVER (PARTITION BY repeat, label ORDER BY h, loan_id) - 1) % 5 + 1 AS INTEGER) AS fold FROM h
