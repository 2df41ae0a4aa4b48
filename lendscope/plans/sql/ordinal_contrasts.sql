-- Closed-form polynomial contrasts of the five ordered bands.
WITH la AS (SELECT DISTINCT * FROM loan_applications),
e AS (SELECT loan_id, CASE
    WHEN bureau_description IN ('A-Very Low Risk','B-Very Low Risk','C-Very Low Risk','D-Very Low Risk','E-Low Risk','F-Low Risk','G-Low Risk') THEN 'Low'
    WHEN bureau_description IN ('H-Medium Risk','I-Medium Risk') THEN 'Med'
    WHEN bureau_description IN ('J-High Risk','K-High Risk','L-Very High Risk','M-Very High Risk') THEN 'High'
    WHEN bureau_description = 'No Bureau History Available' THEN 'NoData'
    WHEN bureau_description IN ('Not Scored: More than 50 active Accounts found','Not Scored: No Activity seen on the customer (Inactive)','Not Scored: No Updates available in last 36 months','Not Scored: Not Enough Info available on the customer','Not Scored: Only a Guarantor','Not Scored: Sufficient History Not Available') THEN 'Other'
  END AS b FROM la)
SELECT loan_id, CASE b WHEN 'NoData' THEN -0.6324555320336759::DOUBLE WHEN 'Low' THEN -0.31622776601683794::DOUBLE WHEN 'Med' THEN 0.0::DOUBLE WHEN 'High' THEN 0.31622776601683794::DOUBLE WHEN 'Other' THEN 0.6324555320336759::DOUBLE END::DOUBLE AS band_l, CASE b WHEN 'NoData' THEN 0.5345224838248488::DOUBLE WHEN 'Low' THEN -0.2672612419124244::DOUBLE WHEN 'Med' THEN -0.5345224838248488::DOUBLE WHEN 'High' THEN -0.2672612419124244::DOUBLE WHEN 'Other' THEN 0.5345224838248488::DOUBLE END::DOUBLE AS band_q, CASE b WHEN 'NoData' THEN -0.31622776601683794::DOUBLE WHEN 'Low' THEN 0.6324555320336759::DOUBLE WHEN 'Med' THEN 0.0::DOUBLE WHEN 'High' THEN -0.6324555320336759::DOUBLE WHEN 'Other' THEN 0.31622776601683794::DOUBLE END::DOUBLE AS band_c, CASE b WHEN 'NoData' THEN 0.11952286093343936::DOUBLE WHEN 'Low' THEN -0.47809144373375745::DOUBLE WHEN 'Med' THEN 0.7171371656006361::DOUBLE WHEN 'High' THEN -0.47809144373375745::DOUBLE WHEN 'Other' THEN 0.11952286093343936::DOUBLE END::DOUBLE AS band_4 FROM e
