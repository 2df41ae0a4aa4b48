-- Bins with the observed minimum and maximum as outer edges.
WITH la AS (SELECT DISTINCT * FROM loan_applications),
m AS (SELECT min(pri_sanctioned) AS pri_sanctioned_min, max(pri_sanctioned) AS pri_sanctioned_max, min(pri_balance) AS pri_balance_min, max(pri_balance) AS pri_balance_max, min(sec_sanctioned) AS sec_sanctioned_min, max(sec_sanctioned) AS sec_sanctioned_max, min(pri_instalment) AS pri_instalment_min, max(pri_instalment) AS pri_instalment_max, min(sec_instalment) AS sec_instalment_min, max(sec_instalment) AS sec_instalment_max FROM la)
SELECT loan_id, CASE WHEN la.pri_sanctioned >= m.pri_sanctioned_min AND la.pri_sanctioned <= 0 THEN '0' WHEN la.pri_sanctioned > 0 AND la.pri_sanctioned <= 1000 THEN '1000' WHEN la.pri_sanctioned > 1000 AND la.pri_sanctioned <= 2000 THEN '2000' WHEN la.pri_sanctioned > 2000 AND la.pri_sanctioned <= 3000 THEN '3000' WHEN la.pri_sanctioned > 3000 AND la.pri_sanctioned <= 4000 THEN '4000' WHEN la.pri_sanctioned > 4000 AND la.pri_sanctioned <= 5000 THEN '5000' WHEN la.pri_sanctioned > 5000 AND la.pri_sanctioned <= 6000 THEN '6000' WHEN la.pri_sanctioned > 6000 AND la.pri_sanctioned <= 7000 THEN '7000' WHEN la.pri_sanctioned > 7000 AND la.pri_sanctioned <= 8000 THEN '8000' WHEN la.pri_sanctioned > 8000 AND la.pri_sanctioned <= 9000 THEN '9000' WHEN la.pri_sanctioned > 9000 AND la.pri_sanctioned <= 10000 THEN '10000' WHEN la.pri_sanctioned > 10000 AND la.pri_sanctioned <= m.pri_sanctioned_max THEN CAST(CAST(m.pri_sanctioned_max AS BIGINT) AS VARCHAR) ELSE 'outlier' END AS pri_sanctioned_bin, CASE WHEN la.pri_balance >= m.pri_balance_min AND la.pri_balance <= -1000 THEN '-1000' WHEN la.pri_balance > -1000 AND la.pri_balance <= 9000 THEN '9000' WHEN la.pri_balance > 9000 AND la.pri_balance <= 19000 THEN '19000' WHEN la.pri_balance > 19000 AND la.pri_balance <= 29000 THEN '29000' WHEN la.pri_balance > 29000 AND la.pri_balance <= 39000 THEN '39000' WHEN la.pri_balance > 39000 AND la.pri_balance <= 49000 THEN '49000' WHEN la.pri_balance > 49000 AND la.pri_balance <= 59000 THEN '59000' WHEN la.pri_balance > 59000 AND la.pri_balance <= 69000 THEN '69000' WHEN la.pri_balance > 69000 AND la.pri_balance <= 79000 THEN '79000' WHEN la.pri_balance > 79000 AND la.pri_balance <= 89000 THEN '89000' WHEN la.pri_balance > 89000 AND la.pri_balance <= 99000 THEN '99000' WHEN la.pri_balance > 99000 AND la.pri_balance <= m.pri_balance_max THEN CAST(CAST(m.pri_balance_max AS BIGINT) AS VARCHAR) ELSE 'outlier' END AS pri_balance_bin, CASE WHEN la.sec_sanctioned >= m.sec_sanctioned_min AND la.sec_sanctioned <= 0 THEN '0' WHEN la.sec_sanctioned > 0 AND la.sec_sanctioned <= 100000 THEN '100000' WHEN la.sec_sanctioned > 100000 AND la.sec_sanctioned <= 200000 THEN '200000' WHEN la.sec_sanctioned > 200000 AND la.sec_sanctioned <= 300000 THEN '300000' WHEN la.sec_sanctioned > 300000 AND la.sec_sanctioned <= 400000 THEN '400000' WHEN la.sec_sanctioned > 400000 AND la.sec_sanctioned <= 500000 THEN '500000' WHEN la.sec_sanctioned > 500000 AND la.sec_sanctioned <= 600000 THEN '600000' WHEN la.sec_sanctioned > 600000 AND la.sec_sanctioned <= 700000 THEN '700000' WHEN la.sec_sanctioned > 700000 AND la.sec_sanctioned <= 800000 THEN '800000' WHEN la.sec_sanctioned > 800000 AND la.sec_sanctioned <= 900000 THEN '900000' WHEN la.sec_sanctioned > 900000 AND la.sec_sanctioned <= 1000000 THEN '1000000' WHEN la.sec_sanctioned > 1000000 AND la.sec_sanctioned <= m.sec_sanctioned_max THEN CAST(CAST(m.sec_sanctioned_max AS BIGINT) AS VARCHAR) ELSE 'outlier' END AS sec_sanctioned_bin, CASE WHEN la.pri_instalment >= 0 AND la.pri_instalment <= 1000 THEN '1000' WHEN la.pri_instalment > 1000 AND la.pri_instalment <= 2000 THEN '2000' WHEN la.pri_instalment > 2000 AND la.pri_instalment <= 3000 THEN '3000' WHEN la.pri_instalment > 3000 AND la.pri_instalment <= 4000 THEN '4000' WHEN la.pri_instalment > 4000 AND la.pri_instalment <= 5000 THEN '5000' WHEN la.pri_instalment > 5000 AND la.pri_instalment <= 6000 THEN '6000' WHEN la.pri_instalment > 6000 AND la.pri_instalment <= 7000 THEN '7000' WHEN la.pri_instalment > 7000 AND la.pri_instalment <= 8000 THEN '8000' WHEN la.pri_instalment > 8000 AND la.pri_instalment <= 9000 THEN '9000' WHEN la.pri_instalment > 9000 AND la.pri_instalment <= 10000 THEN '10000' WHEN la.pri_instalment > 10000 AND la.pri_instalment <= m.pri_instalment_max THEN CAST(CAST(m.pri_instalment_max AS BIGINT) AS VARCHAR) ELSE 'outlier' END AS pri_instalment_bin, CASE WHEN la.sec_instalment >= 0 AND la.sec_instalment <= 1000 THEN '1000' WHEN la.sec_instalment > 1000 AND la.sec_instalment <= 2000 THEN '2000' WHEN la.sec_instalment > 2000 AND la.sec_instalment <= 3000 THEN '3000' WHEN la.sec_instalment > 3000 AND la.sec_instalment <= 4000 THEN '4000' WHEN la.sec_instalment > 4000 AND la.sec_instalment <= 5000 THEN '5000' WHEN la.sec_instalment > 5000 AND la.sec_instalment <= 6000 THEN '6000' WHEN la.sec_instalment > 6000 AND la.sec_instalment <= 7000 THEN '7000' WHEN la.sec_instalment > 7000 AND la.sec_instalment <= 8000 THEN '8000' WHEN la.sec_instalment > 8000 AND la.sec_instalment <= 9000 THEN '9000' WHEN la.sec_instalment > 9000 AND la.sec_instalment <= 10000 THEN '10000' WHEN la.sec_instalment > 10000 AND la.sec_instalment <= m.sec_instalment_max THEN CAST(CAST(m.sec_instalment_max AS BIGINT) AS VARCHAR) ELSE 'outlier' END AS sec_instalment_bin FROM la, m
