-- Numbered product of the main grid's values, last parameter fastest.
WITH p0 AS (SELECT DISTINCT value AS v0 FROM grid_values WHERE param = 'eta' AND grid = 'main'),
p1 AS (SELECT DISTINCT value AS v1 FROM grid_values WHERE param = 'gamma' AND grid = 'main'),
p2 AS (SELECT DISTINCT value AS v2 FROM grid_values WHERE param = 'max_depth' AND grid = 'main'),
p3 AS (SELECT DISTINCT value AS v3 FROM grid_values WHERE param = 'min_child_weight' AND grid = 'main'),
p4 AS (SELECT DISTINCT value AS v4 FROM grid_values WHERE param = 'subsample' AND grid = 'main'),
g AS (SELECT *, CAST(row_number() OVER (ORDER BY v0, v1, v2, v3, v4) AS INTEGER) AS trial FROM p0, p1, p2, p3, p4)
SELECT trial, MAP(['eta', 'gamma', 'max_depth', 'min_child_weight', 'subsample'], [v0, v1, v2, v3, v4]) AS params FROM g
