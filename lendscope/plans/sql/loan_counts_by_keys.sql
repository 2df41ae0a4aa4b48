-- Distinct loans by source, employment type and label.
WITH la AS (SELECT DISTINCT * FROM loan_applications), ls AS (SELECT DISTINCT * FROM loan_scoring),
u AS (SELECT 'train' AS source, employment_type, label FROM la
      UNION ALL SELECT 'score', employment_type, CAST(NULL AS INTEGER) FROM ls)
SELECT source, employment_type, label, count(*)::BIGINT AS loans FROM u GROUP BY ALL
