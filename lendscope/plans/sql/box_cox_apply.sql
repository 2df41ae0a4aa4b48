-- Eligible columns power-transformed with fitted powers, long form.
WITH la AS (SELECT DISTINCT * FROM loan_applications), ls AS (SELECT DISTINCT * FROM loan_scoring),
lg AS (SELECT loan_id, 'disbursed_amount' AS column_name, disbursed_amount::DOUBLE AS value FROM la UNION ALL SELECT loan_id, 'asset_cost' AS column_name, asset_cost::DOUBLE AS value FROM la UNION ALL SELECT loan_id, 'ltv' AS column_name, ltv::DOUBLE AS value FROM la UNION ALL SELECT loan_id, 'branch_id' AS column_name, branch_id::DOUBLE AS value FROM la UNION ALL SELECT loan_id, 'supplier_id' AS column_name, supplier_id::DOUBLE AS value FROM la UNION ALL SELECT loan_id, 'manufacturer_id' AS column_name, manufacturer_id::DOUBLE AS value FROM la UNION ALL SELECT loan_id, 'pincode_id' AS column_name, pincode_id::DOUBLE AS value FROM la UNION ALL SELECT loan_id, 'state_id' AS column_name, state_id::DOUBLE AS value FROM la UNION ALL SELECT loan_id, 'employee_id' AS column_name, employee_id::DOUBLE AS value FROM la UNION ALL SELECT loan_id, 'mobile_flag' AS column_name, mobile_flag::DOUBLE AS value FROM la UNION ALL SELECT loan_id, 'aadhar_flag' AS column_name, aadhar_flag::DOUBLE AS value FROM la UNION ALL SELECT loan_id, 'pan_flag' AS column_name, pan_flag::DOUBLE AS value FROM la UNION ALL SELECT loan_id, 'voter_id_flag' AS column_name, voter_id_flag::DOUBLE AS value FROM la UNION ALL SELECT loan_id, 'driving_flag' AS column_name, driving_flag::DOUBLE AS value FROM la UNION ALL SELECT loan_id, 'passport_flag' AS column_name, passport_flag::DOUBLE AS value FROM la UNION ALL SELECT loan_id, 'bureau_score' AS column_name, bureau_score::DOUBLE AS value FROM la UNION ALL SELECT loan_id, 'pri_accounts' AS column_name, pri_accounts::DOUBLE AS value FROM la UNION ALL SELECT loan_id, 'pri_active_accounts' AS column_name, pri_active_accounts::DOUBLE AS value FROM la UNION ALL SELECT loan_id, 'pri_overdue_accounts' AS column_name, pri_overdue_accounts::DOUBLE AS value FROM la UNION ALL SELECT loan_id, 'pri_balance' AS column_name, pri_balance::DOUBLE AS value FROM la UNION ALL SELECT loan_id, 'pri_sanctioned' AS column_name, pri_sanctioned::DOUBLE AS value FROM la UNION ALL SELECT loan_id, 'pri_disbursed' AS column_name, pri_disbursed::DOUBLE AS value FROM la UNION ALL SELECT loan_id, 'sec_accounts' AS column_name, sec_accounts::DOUBLE AS value FROM la UNION ALL SELECT loan_id, 'sec_active_accounts' AS column_name, sec_active_accounts::DOUBLE AS value FROM la UNION ALL SELECT loan_id, 'sec_overdue_accounts' AS column_name, sec_overdue_accounts::DOUBLE AS value FROM la UNION ALL SELECT loan_id, 'sec_balance' AS column_name, sec_balance::DOUBLE AS value FROM la UNION ALL SELECT loan_id, 'sec_sanctioned' AS column_name, sec_sanctioned::DOUBLE AS value FROM la UNION ALL SELECT loan_id, 'sec_disbursed' AS column_name, sec_disbursed::DOUBLE AS value FROM la UNION ALL SELECT loan_id, 'pri_instalment' AS column_name, pri_instalment::DOUBLE AS value FROM la UNION ALL SELECT loan_id, 'sec_instalment' AS column_name, sec_instalment::DOUBLE AS value FROM la UNION ALL SELECT loan_id, 'new_accounts_6m' AS column_name, new_accounts_6m::DOUBLE AS value FROM la UNION ALL SELECT loan_id, 'delinquent_accounts_6m' AS column_name, delinquent_accounts_6m::DOUBLE AS value FROM la UNION ALL SELECT loan_id, 'inquiries' AS column_name, inquiries::DOUBLE AS value FROM la),
el AS (SELECT column_name, count(*) AS n FROM lg WHERE value IS NOT NULL GROUP BY column_name HAVING min(value) > 0 AND count(DISTINCT value) >= 3),
lam AS (SELECT unnest([-2.0, -1.9, -1.8, -1.7, -1.6, -1.5, -1.4, -1.3, -1.2, -1.1, -1.0, -0.9, -0.8, -0.7, -0.6, -0.5, -0.4, -0.3, -0.2, -0.1, 0.0, 0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9, 1.0, 1.1, 1.2, 1.3, 1.4, 1.5, 1.6, 1.7, 1.8, 1.9, 2.0]::DOUBLE[]) AS lam),
ll AS (SELECT lg.column_name, lam, -count(*) / 2.0 * ln(CASE WHEN lam = 0 THEN var_pop(ln(value)) ELSE var_pop(pow(value, lam)) / (lam * lam) END)
             + (lam - 1.0) * sum(ln(value)) AS ll
       FROM lg JOIN el USING (column_name), lam WHERE value IS NOT NULL GROUP BY lg.column_name, lam),
bl AS (SELECT column_name, lam AS lam_fit FROM (SELECT *, row_number() OVER (PARTITION BY column_name ORDER BY ll DESC, lam) AS rn FROM ll WHERE ll IS NOT NULL AND NOT isnan(ll)) WHERE rn = 1),
u AS (SELECT loan_id, disbursed_amount, asset_cost, ltv, branch_id, supplier_id, manufacturer_id, pincode_id, state_id, employee_id, date_of_birth, disbursal_date, employment_type, mobile_flag, aadhar_flag, pan_flag, voter_id_flag, driving_flag, passport_flag, bureau_score, bureau_description, pri_accounts, pri_active_accounts, pri_overdue_accounts, pri_balance, pri_sanctioned, pri_disbursed, sec_accounts, sec_active_accounts, sec_overdue_accounts, sec_balance, sec_sanctioned, sec_disbursed, pri_instalment, sec_instalment, new_accounts_6m, delinquent_accounts_6m, average_account_age, credit_history_length, inquiries FROM la UNION ALL SELECT loan_id, disbursed_amount, asset_cost, ltv, branch_id, supplier_id, manufacturer_id, pincode_id, state_id, employee_id, date_of_birth, disbursal_date, employment_type, mobile_flag, aadhar_flag, pan_flag, voter_id_flag, driving_flag, passport_flag, bureau_score, bureau_description, pri_accounts, pri_active_accounts, pri_overdue_accounts, pri_balance, pri_sanctioned, pri_disbursed, sec_accounts, sec_active_accounts, sec_overdue_accounts, sec_balance, sec_sanctioned, sec_disbursed, pri_instalment, sec_instalment, new_accounts_6m, delinquent_accounts_6m, average_account_age, credit_history_length, inquiries FROM ls),
lu AS (SELECT loan_id, 'disbursed_amount' AS column_name, disbursed_amount::DOUBLE AS value FROM u UNION ALL SELECT loan_id, 'asset_cost' AS column_name, asset_cost::DOUBLE AS value FROM u UNION ALL SELECT loan_id, 'ltv' AS column_name, ltv::DOUBLE AS value FROM u UNION ALL SELECT loan_id, 'branch_id' AS column_name, branch_id::DOUBLE AS value FROM u UNION ALL SELECT loan_id, 'supplier_id' AS column_name, supplier_id::DOUBLE AS value FROM u UNION ALL SELECT loan_id, 'manufacturer_id' AS column_name, manufacturer_id::DOUBLE AS value FROM u UNION ALL SELECT loan_id, 'pincode_id' AS column_name, pincode_id::DOUBLE AS value FROM u UNION ALL SELECT loan_id, 'state_id' AS column_name, state_id::DOUBLE AS value FROM u UNION ALL SELECT loan_id, 'employee_id' AS column_name, employee_id::DOUBLE AS value FROM u UNION ALL SELECT loan_id, 'mobile_flag' AS column_name, mobile_flag::DOUBLE AS value FROM u UNION ALL SELECT loan_id, 'aadhar_flag' AS column_name, aadhar_flag::DOUBLE AS value FROM u UNION ALL SELECT loan_id, 'pan_flag' AS column_name, pan_flag::DOUBLE AS value FROM u UNION ALL SELECT loan_id, 'voter_id_flag' AS column_name, voter_id_flag::DOUBLE AS value FROM u UNION ALL SELECT loan_id, 'driving_flag' AS column_name, driving_flag::DOUBLE AS value FROM u UNION ALL SELECT loan_id, 'passport_flag' AS column_name, passport_flag::DOUBLE AS value FROM u UNION ALL SELECT loan_id, 'bureau_score' AS column_name, bureau_score::DOUBLE AS value FROM u UNION ALL SELECT loan_id, 'pri_accounts' AS column_name, pri_accounts::DOUBLE AS value FROM u UNION ALL SELECT loan_id, 'pri_active_accounts' AS column_name, pri_active_accounts::DOUBLE AS value FROM u UNION ALL SELECT loan_id, 'pri_overdue_accounts' AS column_name, pri_overdue_accounts::DOUBLE AS value FROM u UNION ALL SELECT loan_id, 'pri_balance' AS column_name, pri_balance::DOUBLE AS value FROM u UNION ALL SELECT loan_id, 'pri_sanctioned' AS column_name, pri_sanctioned::DOUBLE AS value FROM u UNION ALL SELECT loan_id, 'pri_disbursed' AS column_name, pri_disbursed::DOUBLE AS value FROM u UNION ALL SELECT loan_id, 'sec_accounts' AS column_name, sec_accounts::DOUBLE AS value FROM u UNION ALL SELECT loan_id, 'sec_active_accounts' AS column_name, sec_active_accounts::DOUBLE AS value FROM u UNION ALL SELECT loan_id, 'sec_overdue_accounts' AS column_name, sec_overdue_accounts::DOUBLE AS value FROM u UNION ALL SELECT loan_id, 'sec_balance' AS column_name, sec_balance::DOUBLE AS value FROM u UNION ALL SELECT loan_id, 'sec_sanctioned' AS column_name, sec_sanctioned::DOUBLE AS value FROM u UNION ALL SELECT loan_id, 'sec_disbursed' AS column_name, sec_disbursed::DOUBLE AS value FROM u UNION ALL SELECT loan_id, 'pri_instalment' AS column_name, pri_instalment::DOUBLE AS value FROM u UNION ALL SELECT loan_id, 'sec_instalment' AS column_name, sec_instalment::DOUBLE AS value FROM u UNION ALL SELECT loan_id, 'new_accounts_6m' AS column_name, new_accounts_6m::DOUBLE AS value FROM u UNION ALL SELECT loan_id, 'delinquent_accounts_6m' AS column_name, delinquent_accounts_6m::DOUBLE AS value FROM u UNION ALL SELECT loan_id, 'inquiries' AS column_name, inquiries::DOUBLE AS value FROM u),
t AS (SELECT loan_id, column_name, CASE WHEN abs(lam_fit) <= 0.2 THEN (CASE WHEN value > 0 THEN ln(value) END)
                                       WHEN abs(lam_fit - 1.0) <= 0.2 THEN value
                                       ELSE (pow(value, lam_fit) - 1.0) / lam_fit END AS v
      FROM lu JOIN bl USING (column_name))
SELECT loan_id, column_name, CASE WHEN isnan(v) OR isinf(v) THEN NULL ELSE v END AS value FROM t
