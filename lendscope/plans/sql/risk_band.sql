-- Five-way bureau band by exact description; unknown text gives NULL.
WITH la AS (SELECT DISTINCT * FROM loan_applications)
SELECT loan_id,
  CASE
    WHEN bureau_description IN ('A-Very Low Risk','B-Very Low Risk','C-Very Low Risk','D-Very Low Risk','E-Low Risk','F-Low Risk','G-Low Risk') THEN 'Low'
    WHEN bureau_description IN ('H-Medium Risk','I-Medium Risk') THEN 'Med'
    WHEN bureau_description IN ('J-High Risk','K-High Risk','L-Very High Risk','M-Very High Risk') THEN 'High'
    WHEN bureau_description = 'No Bureau History Available' THEN 'NoData'
    WHEN bureau_description IN ('Not Scored: More than 50 active Accounts found','Not Scored: No Activity seen on the customer (Inactive)','Not Scored: No Updates available in last 36 months','Not Scored: Not Enough Info available on the customer','Not Scored: Only a Guarantor','Not Scored: Sufficient History Not Available') THEN 'Other'
  END AS bureau_band
FROM la
