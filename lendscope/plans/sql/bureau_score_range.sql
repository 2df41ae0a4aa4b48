-- Loans and bureau score range per exact description.
WITH la AS (SELECT DISTINCT * FROM loan_applications)
SELECT bureau_description, count(*)::BIGINT AS loans, min(bureau_score) AS min_score, max(bureau_score) AS max_score
FROM la GROUP BY bureau_description
