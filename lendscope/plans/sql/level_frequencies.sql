-- Count and share of each non-null level.
WITH la AS (SELECT DISTINCT * FROM loan_applications),
l AS (SELECT 'employment_type' AS column_name, CAST(employment_type AS VARCHAR) AS level FROM la UNION ALL SELECT 'bureau_description' AS column_name, CAST(bureau_description AS VARCHAR) AS level FROM la UNION ALL SELECT 'manufacturer_id' AS column_name, CAST(manufacturer_id AS VARCHAR) AS level FROM la UNION ALL SELECT 'state_id' AS column_name, CAST(state_id AS VARCHAR) AS level FROM la UNION ALL SELECT 'pri_accounts' AS column_name, CAST(pri_accounts AS VARCHAR) AS level FROM la UNION ALL SELECT 'pri_active_accounts' AS column_name, CAST(pri_active_accounts AS VARCHAR) AS level FROM la UNION ALL SELECT 'new_accounts_6m' AS column_name, CAST(new_accounts_6m AS VARCHAR) AS level FROM la UNION ALL SELECT 'inquiries' AS column_name, CAST(inquiries AS VARCHAR) AS level FROM la UNION ALL SELECT 'label' AS column_name, CAST(label AS VARCHAR) AS level FROM la),
c AS (SELECT column_name, level, count(*)::BIGINT AS n FROM l WHERE level IS NOT NULL GROUP BY ALL)
SELECT column_name, level, n, n / sum(n) OVER (PARTITION BY column_name) AS share,
       round_even((n / sum(n) OVER (PARTITION BY column_name))::DOUBLE, 3) AS share_3 FROM c
