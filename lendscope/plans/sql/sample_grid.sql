-- 100 trials of the pooled grid with the smallest seeded hash.
WITH p0 AS (SELECT DISTINCT value AS v0 FROM grid_values WHERE param = 'eta'),
p1 AS (SELECT DISTINCT value AS v1 FROM grid_values WHERE param = 'gamma'),
p2 AS (SELECT DISTINCT value AS v2 FROM grid_values WHERE param = 'max_depth'),
p3 AS (SELECT DISTINCT value AS v3 FROM grid_values WHERE param = 'min_child_weight'),
p4 AS (SELECT DISTINCT value AS v4 FROM grid_values WHERE param = 'nrounds'),
p5 AS (SELECT DISTINCT value AS v5 FROM grid_values WHERE param = 'subsample'),
g AS (SELECT *, CAST(row_number() OVER (ORDER BY v0, v1, v2, v3, v4, v5) AS INTEGER) AS trial FROM p0, p1, p2, p3, p4, p5)
SELECT trial, MAP(['eta', 'gamma', 'max_depth', 'min_child_weight', 'nrounds', 'subsample'], [v0, v1, v2, v3, v4, v5]) AS params FROM g ORDER BY (((((((((CAST((trial) AS BIGINT) % 2147483647) + 2147483647) % 2147483647) * 1103515245 % 2147483647 + 332615) % 2147483647) * (((((CAST((trial) AS BIGINT) % 2147483647) + 2147483647) % 2147483647) * 1103515245 % 2147483647 + 332615) % 2147483647) + 12345) % 2147483647) * 16807 + (((((CAST((trial) AS BIGINT) % 2147483647) + 2147483647) % 2147483647) * 1103515245 % 2147483647 + 332615) % 2147483647)) % 2147483647), trial LIMIT 100
