-- round(0.8 n) train loans by seeded hash.
WITH la AS (SELECT DISTINCT loan_id FROM loan_applications),
h AS (SELECT loan_id, (((((((((CAST((loan_id) AS BIGINT) % 2147483647) + 2147483647) % 2147483647) * 1103515245 % 2147483647 + 332615) % 2147483647) * (((((CAST((loan_id) AS BIGINT) % 2147483647) + 2147483647) % 2147483647) * 1103515245 % 2147483647 + 332615) % 2147483647) + 12345) % 2147483647) * 16807 + (((((CAST((loan_id) AS BIGINT) % 2147483647) + 2147483647) % 2147483647) * 1103515245 % 2147483647 + 332615) % 2147483647)) % 2147483647) AS h FROM la),
r AS (SELECT loan_id, row_number() OVER (ORDER BY h, loan_id) AS rk, count(*) OVER () AS n FROM h)
SELECT loan_id, CASE WHEN rk <= round_even(0.8::DOUBLE * n, 0) THEN 'train' ELSE 'holdout' END AS split FROM r
