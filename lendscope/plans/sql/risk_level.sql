-- Bureau risk level by exact description; anything else is Not Scored.
WITH la AS (SELECT DISTINCT * FROM loan_applications)
SELECT loan_id,
  CASE
    WHEN bureau_description IN ('A-Very Low Risk','B-Very Low Risk','C-Very Low Risk','D-Very Low Risk','E-Low Risk','F-Low Risk','G-Low Risk') THEN 'Low Risk'
    WHEN bureau_description IN ('H-Medium Risk','I-Medium Risk') THEN 'Medium Risk'
    WHEN bureau_description IN ('J-High Risk','K-High Risk','L-Very High Risk','M-Very High Risk') THEN 'High Risk'
    WHEN bureau_description = 'No Bureau History Available' THEN 'History Not available'
    ELSE 'Not Scored'
  END AS risk_level
FROM la
