-- Fixed-width bins named by upper edge; out of range or NULL is outlier.
WITH la AS (SELECT DISTINCT * FROM loan_applications)
SELECT loan_id, CASE WHEN disbursed_amount >= 0 AND disbursed_amount <= 10000 THEN '10000' WHEN disbursed_amount > 10000 AND disbursed_amount <= 20000 THEN '20000' WHEN disbursed_amount > 20000 AND disbursed_amount <= 30000 THEN '30000' WHEN disbursed_amount > 30000 AND disbursed_amount <= 40000 THEN '40000' WHEN disbursed_amount > 40000 AND disbursed_amount <= 50000 THEN '50000' WHEN disbursed_amount > 50000 AND disbursed_amount <= 60000 THEN '60000' WHEN disbursed_amount > 60000 AND disbursed_amount <= 70000 THEN '70000' WHEN disbursed_amount > 70000 AND disbursed_amount <= 80000 THEN '80000' WHEN disbursed_amount > 80000 AND disbursed_amount <= 90000 THEN '90000' WHEN disbursed_amount > 90000 AND disbursed_amount <= 100000 THEN '100000' ELSE 'outlier' END AS disbursed_amount_bin, CASE WHEN asset_cost >= 0 AND asset_cost <= 10000 THEN '10000' WHEN asset_cost > 10000 AND asset_cost <= 20000 THEN '20000' WHEN asset_cost > 20000 AND asset_cost <= 30000 THEN '30000' WHEN asset_cost > 30000 AND asset_cost <= 40000 THEN '40000' WHEN asset_cost > 40000 AND asset_cost <= 50000 THEN '50000' WHEN asset_cost > 50000 AND asset_cost <= 60000 THEN '60000' WHEN asset_cost > 60000 AND asset_cost <= 70000 THEN '70000' WHEN asset_cost > 70000 AND asset_cost <= 80000 THEN '80000' WHEN asset_cost > 80000 AND asset_cost <= 90000 THEN '90000' WHEN asset_cost > 90000 AND asset_cost <= 100000 THEN '100000' ELSE 'outlier' END AS asset_cost_bin, CASE WHEN ltv >= 0 AND ltv <= 10 THEN '10' WHEN ltv > 10 AND ltv <= 20 THEN '20' WHEN ltv > 20 AND ltv <= 30 THEN '30' WHEN ltv > 30 AND ltv <= 40 THEN '40' WHEN ltv > 40 AND ltv <= 50 THEN '50' WHEN ltv > 50 AND ltv <= 60 THEN '60' WHEN ltv > 60 AND ltv <= 70 THEN '70' WHEN ltv > 70 AND ltv <= 80 THEN '80' WHEN ltv > 80 AND ltv <= 90 THEN '90' WHEN ltv > 90 AND ltv <= 100 THEN '100' ELSE 'outlier' END AS ltv_bin, CASE WHEN pri_instalment >= 0 AND pri_instalment <= 1000 THEN '1000' WHEN pri_instalment > 1000 AND pri_instalment <= 2000 THEN '2000' WHEN pri_instalment > 2000 AND pri_instalment <= 3000 THEN '3000' WHEN pri_instalment > 3000 AND pri_instalment <= 4000 THEN '4000' WHEN pri_instalment > 4000 AND pri_instalment <= 5000 THEN '5000' WHEN pri_instalment > 5000 AND pri_instalment <= 6000 THEN '6000' WHEN pri_instalment > 6000 AND pri_instalment <= 7000 THEN '7000' WHEN pri_instalment > 7000 AND pri_instalment <= 8000 THEN '8000' WHEN pri_instalment > 8000 AND pri_instalment <= 9000 THEN '9000' WHEN pri_instalment > 9000 AND pri_instalment <= 10000 THEN '10000' ELSE 'outlier' END AS pri_instalment_bin, CASE WHEN sec_instalment >= 0 AND sec_instalment <= 1000 THEN '1000' WHEN sec_instalment > 1000 AND sec_instalment <= 2000 THEN '2000' WHEN sec_instalment > 2000 AND sec_instalment <= 3000 THEN '3000' WHEN sec_instalment > 3000 AND sec_instalment <= 4000 THEN '4000' WHEN sec_instalment > 4000 AND sec_instalment <= 5000 THEN '5000' WHEN sec_instalment > 5000 AND sec_instalment <= 6000 THEN '6000' WHEN sec_instalment > 6000 AND sec_instalment <= 7000 THEN '7000' WHEN sec_instalment > 7000 AND sec_instalment <= 8000 THEN '8000' WHEN sec_instalment > 8000 AND sec_instalment <= 9000 THEN '9000' WHEN sec_instalment > 9000 AND sec_instalment <= 10000 THEN '10000' ELSE 'outlier' END AS sec_instalment_bin FROM la
