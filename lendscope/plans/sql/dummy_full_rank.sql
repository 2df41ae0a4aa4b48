-- Indicators for all fitted levels but the first, for all loans.
WITH la AS (SELECT DISTINCT * FROM loan_applications), ls AS (SELECT DISTINCT * FROM loan_scoring),
e AS (SELECT loan_id, coalesce(CASE
    WHEN bureau_description IN ('A-Very Low Risk','B-Very Low Risk','C-Very Low Risk','D-Very Low Risk','E-Low Risk','F-Low Risk','G-Low Risk') THEN 'Low'
    WHEN bureau_description IN ('H-Medium Risk','I-Medium Risk') THEN 'Med'
    WHEN bureau_description IN ('J-High Risk','K-High Risk','L-Very High Risk','M-Very High Risk') THEN 'High'
    WHEN bureau_description = 'No Bureau History Available' THEN 'NoData'
    WHEN bureau_description IN ('Not Scored: More than 50 active Accounts found','Not Scored: No Activity seen on the customer (Inactive)','Not Scored: No Updates available in last 36 months','Not Scored: Not Enough Info available on the customer','Not Scored: Only a Guarantor','Not Scored: Sufficient History Not Available') THEN 'Other'
  END, 'NA') AS bureau_band, coalesce(CASE WHEN employment_type IS NULL OR employment_type = '' THEN 'Self employed' ELSE employment_type END, 'NA') AS employment_type_filled FROM la),
u AS (SELECT loan_id, coalesce(CASE
    WHEN bureau_description IN ('A-Very Low Risk','B-Very Low Risk','C-Very Low Risk','D-Very Low Risk','E-Low Risk','F-Low Risk','G-Low Risk') THEN 'Low'
    WHEN bureau_description IN ('H-Medium Risk','I-Medium Risk') THEN 'Med'
    WHEN bureau_description IN ('J-High Risk','K-High Risk','L-Very High Risk','M-Very High Risk') THEN 'High'
    WHEN bureau_description = 'No Bureau History Available' THEN 'NoData'
    WHEN bureau_description IN ('Not Scored: More than 50 active Accounts found','Not Scored: No Activity seen on the customer (Inactive)','Not Scored: No Updates available in last 36 months','Not Scored: Not Enough Info available on the customer','Not Scored: Only a Guarantor','Not Scored: Sufficient History Not Available') THEN 'Other'
  END, 'NA') AS bureau_band, coalesce(CASE WHEN employment_type IS NULL OR employment_type = '' THEN 'Self employed' ELSE employment_type END, 'NA') AS employment_type_filled FROM la UNION ALL SELECT loan_id, coalesce(CASE
    WHEN bureau_description IN ('A-Very Low Risk','B-Very Low Risk','C-Very Low Risk','D-Very Low Risk','E-Low Risk','F-Low Risk','G-Low Risk') THEN 'Low'
    WHEN bureau_description IN ('H-Medium Risk','I-Medium Risk') THEN 'Med'
    WHEN bureau_description IN ('J-High Risk','K-High Risk','L-Very High Risk','M-Very High Risk') THEN 'High'
    WHEN bureau_description = 'No Bureau History Available' THEN 'NoData'
    WHEN bureau_description IN ('Not Scored: More than 50 active Accounts found','Not Scored: No Activity seen on the customer (Inactive)','Not Scored: No Updates available in last 36 months','Not Scored: Not Enough Info available on the customer','Not Scored: Only a Guarantor','Not Scored: Sufficient History Not Available') THEN 'Other'
  END, 'NA') AS bureau_band, coalesce(CASE WHEN employment_type IS NULL OR employment_type = '' THEN 'Self employed' ELSE employment_type END, 'NA') AS employment_type_filled FROM ls),
l0 AS (SELECT DISTINCT 'bureau_band' AS feature, bureau_band AS level FROM e UNION SELECT DISTINCT 'employment_type_filled', employment_type_filled FROM e),
l AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY feature ORDER BY level) AS rn FROM l0) WHERE rn > 1)
SELECT u.loan_id, l.feature, l.level, CAST(CASE WHEN l.feature = 'bureau_band' THEN u.bureau_band = l.level ELSE u.employment_type_filled = l.level END AS INTEGER) AS indicator
FROM u, l
