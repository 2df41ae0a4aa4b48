-- Running share of levels, most frequent first.
WITH la AS (SELECT DISTINCT * FROM loan_applications),
l AS (SELECT loan_id, 'account_age_months' AS column_name, coalesce(CAST(CASE WHEN len(regexp_extract_all(average_account_age, '[0-9]+')) >= 2 THEN TRY_CAST(regexp_extract_all(average_account_age, '[0-9]+')[1] AS INTEGER) * 12 + TRY_CAST(regexp_extract_all(average_account_age, '[0-9]+')[2] AS INTEGER) END AS VARCHAR), 'NA') AS level FROM la UNION ALL SELECT loan_id, 'history_months' AS column_name, coalesce(CAST(CASE WHEN len(regexp_extract_all(credit_history_length, '[0-9]+')) >= 2 THEN TRY_CAST(regexp_extract_all(credit_history_length, '[0-9]+')[1] AS INTEGER) * 12 + TRY_CAST(regexp_extract_all(credit_history_length, '[0-9]+')[2] AS INTEGER) END AS VARCHAR), 'NA') AS level FROM la UNION ALL SELECT loan_id, 'pri_accounts' AS column_name, coalesce(CAST(pri_accounts AS VARCHAR), 'NA') AS level FROM la UNION ALL SELECT loan_id, 'pri_active_accounts' AS column_name, coalesce(CAST(pri_active_accounts AS VARCHAR), 'NA') AS level FROM la UNION ALL SELECT loan_id, 'new_accounts_6m' AS column_name, coalesce(CAST(new_accounts_6m AS VARCHAR), 'NA') AS level FROM la),
c AS (SELECT column_name, level, count(*) AS n FROM l GROUP BY ALL),
s AS (SELECT column_name, level, row_number() OVER (PARTITION BY column_name ORDER BY n DESC, level) AS rank, n,
             n / sum(n) OVER (PARTITION BY column_name) AS share,
             sum(n) OVER (PARTITION BY column_name ORDER BY n DESC, level ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) / sum(n) OVER (PARTITION BY column_name) AS cumulative_share
      FROM c)
SELECT column_name, level, CAST(rank AS INTEGER) AS rank, n::BIGINT AS n, share, cumulative_share FROM s
