-- Poisson(1) bootstrap weights for 25 draws.
WITH la AS (SELECT DISTINCT loan_id FROM loan_applications),
d AS (SELECT loan_id, CAST(draw AS INTEGER) AS draw, (((((((((CAST((loan_id) AS BIGINT) % 2147483647) + 2147483647) % 2147483647) * 1103515245 % 2147483647 + 332615) % 2147483647) * (((((CAST((loan_id) AS BIGINT) % 2147483647) + 2147483647) % 2147483647) * 1103515245 % 2147483647 + 332615) % 2147483647) + 12345) % 2147483647) * 16807 + (((((CAST((loan_id) AS BIGINT) % 2147483647) + 2147483647) % 2147483647) * 1103515245 % 2147483647 + 332615) % 2147483647)) % 2147483647) AS h1 FROM la, range(1, 26) t(draw)),
u AS (SELECT loan_id, draw, ((((((((((CAST((h1 * 64 + draw) AS BIGINT) % 2147483647) + 2147483647) % 2147483647) * 1103515245 % 2147483647 + 340534) % 2147483647) * (((((CAST((h1 * 64 + draw) AS BIGINT) % 2147483647) + 2147483647) % 2147483647) * 1103515245 % 2147483647 + 340534) % 2147483647) + 12345) % 2147483647) * 16807 + (((((CAST((h1 * 64 + draw) AS BIGINT) % 2147483647) + 2147483647) % 2147483647) * 1103515245 % 2147483647 + 340534) % 2147483647)) % 2147483647))::DOUBLE / 2147483647.0 AS u FROM d)
SELECT loan_id, draw, CAST(CASE WHEN u < 0.36787944117144233 THEN 0 WHEN u < 0.7357588823428847 THEN 1 WHEN u < 0.9196986029286058 THEN 2 WHEN u < 0.9810118431238463 THEN 3 WHEN u < 0.9963401531726563 THEN 4 WHEN u < 0.9994058151824183 THEN 5 WHEN u < 0.999916758850712 THEN 6 WHEN u < 0.9999897508033253 THEN 7 WHEN u < 0.999998874797402 THEN 8 WHEN u < 0.9999998885745216 THEN 9 WHEN u < 0.9999999899522336 THEN 10 WHEN u < 0.9999999991683892 THEN 11 WHEN u < 0.9999999999364022 THEN 12 WHEN u < 0.9999999999954802 THEN 13 WHEN u < 0.9999999999997 THEN 14 WHEN u < 0.9999999999999813 THEN 15 WHEN u < 0.9999999999999989 THEN 16 WHEN u < 0.9999999999999999 THEN 17 WHEN u < 1.0 THEN 18 WHEN u < 1.0 THEN 19 WHEN u < 1.0 THEN 20 ELSE 21 END AS INTEGER) AS weight, (CASE WHEN u < 0.36787944117144233 THEN 0 WHEN u < 0.7357588823428847 THEN 1 WHEN u < 0.9196986029286058 THEN 2 WHEN u < 0.9810118431238463 THEN 3 WHEN u < 0.9963401531726563 THEN 4 WHEN u < 0.9994058151824183 THEN 5 WHEN u < 0.999916758850712 THEN 6 WHEN u < 0.9999897508033253 THEN 7 WHEN u < 0.999998874797402 THEN 8 WHEN u < 0.9999998885745216 THEN 9 WHEN u < 0.9999999899522336 THEN 10 WHEN u < 0.9999999991683892 THEN 11 WHEN u < 0.9999999999364022 THEN 12 WHEN u < 0.9999999999954802 THEN 13 WHEN u < 0.9999999999997 THEN 14 WHEN u < 0.9999999999999813 THEN 15 WHEN u < 0.9999999999999989 THEN 16 WHEN u < 0.9999999999999999 THEN 17 WHEN u < 1.0 THEN 18 WHEN u < 1.0 THEN 19 WHEN u < 1.0 THEN 20 ELSE 21 END) = 0 AS held_out FROM u
