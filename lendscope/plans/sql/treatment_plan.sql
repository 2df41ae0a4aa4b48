-- Mean fill with bad-value flags and common-level indicators, long form.
WITH la AS (SELECT DISTINCT * FROM loan_applications), ls AS (SELECT DISTINCT * FROM loan_scoring),
u AS (SELECT loan_id, disbursed_amount, asset_cost, ltv, branch_id, supplier_id, manufacturer_id, pincode_id, state_id, employee_id, date_of_birth, disbursal_date, employment_type, mobile_flag, aadhar_flag, pan_flag, voter_id_flag, driving_flag, passport_flag, bureau_score, bureau_description, pri_accounts, pri_active_accounts, pri_overdue_accounts, pri_balance, pri_sanctioned, pri_disbursed, sec_accounts, sec_active_accounts, sec_overdue_accounts, sec_balance, sec_sanctioned, sec_disbursed, pri_instalment, sec_instalment, new_accounts_6m, delinquent_accounts_6m, average_account_age, credit_history_length, inquiries, CASE WHEN employment_type IS NULL OR employment_type = '' THEN 'Self employed' ELSE employment_type END AS employment_type_filled, CASE
    WHEN bureau_description IN ('A-Very Low Risk','B-Very Low Risk','C-Very Low Risk','D-Very Low Risk','E-Low Risk','F-Low Risk','G-Low Risk') THEN 'Low Risk'
    WHEN bureau_description IN ('H-Medium Risk','I-Medium Risk') THEN 'Medium Risk'
    WHEN bureau_description IN ('J-High Risk','K-High Risk','L-Very High Risk','M-Very High Risk') THEN 'High Risk'
    WHEN bureau_description = 'No Bureau History Available' THEN 'History Not available'
    ELSE 'Not Scored' END AS risk_level FROM la
      UNION ALL SELECT loan_id, disbursed_amount, asset_cost, ltv, branch_id, supplier_id, manufacturer_id, pincode_id, state_id, employee_id, date_of_birth, disbursal_date, employment_type, mobile_flag, aadhar_flag, pan_flag, voter_id_flag, driving_flag, passport_flag, bureau_score, bureau_description, pri_accounts, pri_active_accounts, pri_overdue_accounts, pri_balance, pri_sanctioned, pri_disbursed, sec_accounts, sec_active_accounts, sec_overdue_accounts, sec_balance, sec_sanctioned, sec_disbursed, pri_instalment, sec_instalment, new_accounts_6m, delinquent_accounts_6m, average_account_age, credit_history_length, inquiries, CASE WHEN employment_type IS NULL OR employment_type = '' THEN 'Self employed' ELSE employment_type END, CASE
    WHEN bureau_description IN ('A-Very Low Risk','B-Very Low Risk','C-Very Low Risk','D-Very Low Risk','E-Low Risk','F-Low Risk','G-Low Risk') THEN 'Low Risk'
    WHEN bureau_description IN ('H-Medium Risk','I-Medium Risk') THEN 'Medium Risk'
    WHEN bureau_description IN ('J-High Risk','K-High Risk','L-Very High Risk','M-Very High Risk') THEN 'High Risk'
    WHEN bureau_description = 'No Bureau History Available' THEN 'History Not available'
    ELSE 'Not Scored' END FROM ls),
tl AS (SELECT 'employment_type_filled' AS c, CASE WHEN employment_type IS NULL OR employment_type = '' THEN 'Self employed' ELSE employment_type END AS level FROM la UNION ALL SELECT 'risk_level', CASE
    WHEN bureau_description IN ('A-Very Low Risk','B-Very Low Risk','C-Very Low Risk','D-Very Low Risk','E-Low Risk','F-Low Risk','G-Low Risk') THEN 'Low Risk'
    WHEN bureau_description IN ('H-Medium Risk','I-Medium Risk') THEN 'Medium Risk'
    WHEN bureau_description IN ('J-High Risk','K-High Risk','L-Very High Risk','M-Very High Risk') THEN 'High Risk'
    WHEN bureau_description = 'No Bureau History Available' THEN 'History Not available'
    ELSE 'Not Scored' END FROM la),
kept AS (SELECT c, level FROM tl WHERE level IS NOT NULL GROUP BY c, level HAVING count(*) >= 0.02 * (SELECT count(*) FROM la))
SELECT loan_id, 'disbursed_amount' AS column_name, coalesce(CASE WHEN isfinite(disbursed_amount::DOUBLE) THEN disbursed_amount::DOUBLE END, (SELECT avg(CASE WHEN isfinite(disbursed_amount::DOUBLE) THEN disbursed_amount::DOUBLE END) FROM la)) AS value FROM u UNION ALL SELECT loan_id, 'disbursed_amount_isbad', CASE WHEN disbursed_amount IS NULL OR NOT isfinite(disbursed_amount::DOUBLE) THEN 1.0 ELSE 0.0 END FROM u UNION ALL SELECT loan_id, 'asset_cost' AS column_name, coalesce(CASE WHEN isfinite(asset_cost::DOUBLE) THEN asset_cost::DOUBLE END, (SELECT avg(CASE WHEN isfinite(asset_cost::DOUBLE) THEN asset_cost::DOUBLE END) FROM la)) AS value FROM u UNION ALL SELECT loan_id, 'asset_cost_isbad', CASE WHEN asset_cost IS NULL OR NOT isfinite(asset_cost::DOUBLE) THEN 1.0 ELSE 0.0 END FROM u UNION ALL SELECT loan_id, 'ltv' AS column_name, coalesce(CASE WHEN isfinite(ltv::DOUBLE) THEN ltv::DOUBLE END, (SELECT avg(CASE WHEN isfinite(ltv::DOUBLE) THEN ltv::DOUBLE END) FROM la)) AS value FROM u UNION ALL SELECT loan_id, 'ltv_isbad', CASE WHEN ltv IS NULL OR NOT isfinite(ltv::DOUBLE) THEN 1.0 ELSE 0.0 END FROM u UNION ALL SELECT loan_id, 'branch_id' AS column_name, coalesce(CASE WHEN isfinite(branch_id::DOUBLE) THEN branch_id::DOUBLE END, (SELECT avg(CASE WHEN isfinite(branch_id::DOUBLE) THEN branch_id::DOUBLE END) FROM la)) AS value FROM u UNION ALL SELECT loan_id, 'branch_id_isbad', CASE WHEN branch_id IS NULL OR NOT isfinite(branch_id::DOUBLE) THEN 1.0 ELSE 0.0 END FROM u UNION ALL SELECT loan_id, 'supplier_id' AS column_name, coalesce(CASE WHEN isfinite(supplier_id::DOUBLE) THEN supplier_id::DOUBLE END, (SELECT avg(CASE WHEN isfinite(supplier_id::DOUBLE) THEN supplier_id::DOUBLE END) FROM la)) AS value FROM u UNION ALL SELECT loan_id, 'supplier_id_isbad', CASE WHEN supplier_id IS NULL OR NOT isfinite(supplier_id::DOUBLE) THEN 1.0 ELSE 0.0 END FROM u UNION ALL SELECT loan_id, 'manufacturer_id' AS column_name, coalesce(CASE WHEN isfinite(manufacturer_id::DOUBLE) THEN manufacturer_id::DOUBLE END, (SELECT avg(CASE WHEN isfinite(manufacturer_id::DOUBLE) THEN manufacturer_id::DOUBLE END) FROM la)) AS value FROM u UNION ALL SELECT loan_id, 'manufacturer_id_isbad', CASE WHEN manufacturer_id IS NULL OR NOT isfinite(manufacturer_id::DOUBLE) THEN 1.0 ELSE 0.0 END FROM u UNION ALL SELECT loan_id, 'pincode_id' AS column_name, coalesce(CASE WHEN isfinite(pincode_id::DOUBLE) THEN pincode_id::DOUBLE END, (SELECT avg(CASE WHEN isfinite(pincode_id::DOUBLE) THEN pincode_id::DOUBLE END) FROM la)) AS value FROM u UNION ALL SELECT loan_id, 'pincode_id_isbad', CASE WHEN pincode_id IS NULL OR NOT isfinite(pincode_id::DOUBLE) THEN 1.0 ELSE 0.0 END FROM u UNION ALL SELECT loan_id, 'state_id' AS column_name, coalesce(CASE WHEN isfinite(state_id::DOUBLE) THEN state_id::DOUBLE END, (SELECT avg(CASE WHEN isfinite(state_id::DOUBLE) THEN state_id::DOUBLE END) FROM la)) AS value FROM u UNION ALL SELECT loan_id, 'state_id_isbad', CASE WHEN state_id IS NULL OR NOT isfinite(state_id::DOUBLE) THEN 1.0 ELSE 0.0 END FROM u UNION ALL SELECT loan_id, 'employee_id' AS column_name, coalesce(CASE WHEN isfinite(employee_id::DOUBLE) THEN employee_id::DOUBLE END, (SELECT avg(CASE WHEN isfinite(employee_id::DOUBLE) THEN employee_id::DOUBLE END) FROM la)) AS value FROM u UNION ALL SELECT loan_id, 'employee_id_isbad', CASE WHEN employee_id IS NULL OR NOT isfinite(employee_id::DOUBLE) THEN 1.0 ELSE 0.0 END FROM u UNION ALL SELECT loan_id, 'mobile_flag' AS column_name, coalesce(CASE WHEN isfinite(mobile_flag::DOUBLE) THEN mobile_flag::DOUBLE END, (SELECT avg(CASE WHEN isfinite(mobile_flag::DOUBLE) THEN mobile_flag::DOUBLE END) FROM la)) AS value FROM u UNION ALL SELECT loan_id, 'mobile_flag_isbad', CASE WHEN mobile_flag IS NULL OR NOT isfinite(mobile_flag::DOUBLE) THEN 1.0 ELSE 0.0 END FROM u UNION ALL SELECT loan_id, 'aadhar_flag' AS column_name, coalesce(CASE WHEN isfinite(aadhar_flag::DOUBLE) THEN aadhar_flag::DOUBLE END, (SELECT avg(CASE WHEN isfinite(aadhar_flag::DOUBLE) THEN aadhar_flag::DOUBLE END) FROM la)) AS value FROM u UNION ALL SELECT loan_id, 'aadhar_flag_isbad', CASE WHEN aadhar_flag IS NULL OR NOT isfinite(aadhar_flag::DOUBLE) THEN 1.0 ELSE 0.0 END FROM u UNION ALL SELECT loan_id, 'pan_flag' AS column_name, coalesce(CASE WHEN isfinite(pan_flag::DOUBLE) THEN pan_flag::DOUBLE END, (SELECT avg(CASE WHEN isfinite(pan_flag::DOUBLE) THEN pan_flag::DOUBLE END) FROM la)) AS value FROM u UNION ALL SELECT loan_id, 'pan_flag_isbad', CASE WHEN pan_flag IS NULL OR NOT isfinite(pan_flag::DOUBLE) THEN 1.0 ELSE 0.0 END FROM u UNION ALL SELECT loan_id, 'voter_id_flag' AS column_name, coalesce(CASE WHEN isfinite(voter_id_flag::DOUBLE) THEN voter_id_flag::DOUBLE END, (SELECT avg(CASE WHEN isfinite(voter_id_flag::DOUBLE) THEN voter_id_flag::DOUBLE END) FROM la)) AS value FROM u UNION ALL SELECT loan_id, 'voter_id_flag_isbad', CASE WHEN voter_id_flag IS NULL OR NOT isfinite(voter_id_flag::DOUBLE) THEN 1.0 ELSE 0.0 END FROM u UNION ALL SELECT loan_id, 'driving_flag' AS column_name, coalesce(CASE WHEN isfinite(driving_flag::DOUBLE) THEN driving_flag::DOUBLE END, (SELECT avg(CASE WHEN isfinite(driving_flag::DOUBLE) THEN driving_flag::DOUBLE END) FROM la)) AS value FROM u UNION ALL SELECT loan_id, 'driving_flag_isbad', CASE WHEN driving_flag IS NULL OR NOT isfinite(driving_flag::DOUBLE) THEN 1.0 ELSE 0.0 END FROM u UNION ALL SELECT loan_id, 'passport_flag' AS column_name, coalesce(CASE WHEN isfinite(passport_flag::DOUBLE) THEN passport_flag::DOUBLE END, (SELECT avg(CASE WHEN isfinite(passport_flag::DOUBLE) THEN passport_flag::DOUBLE END) FROM la)) AS value FROM u UNION ALL SELECT loan_id, 'passport_flag_isbad', CASE WHEN passport_flag IS NULL OR NOT isfinite(passport_flag::DOUBLE) THEN 1.0 ELSE 0.0 END FROM u UNION ALL SELECT loan_id, 'bureau_score' AS column_name, coalesce(CASE WHEN isfinite(bureau_score::DOUBLE) THEN bureau_score::DOUBLE END, (SELECT avg(CASE WHEN isfinite(bureau_score::DOUBLE) THEN bureau_score::DOUBLE END) FROM la)) AS value FROM u UNION ALL SELECT loan_id, 'bureau_score_isbad', CASE WHEN bureau_score IS NULL OR NOT isfinite(bureau_score::DOUBLE) THEN 1.0 ELSE 0.0 END FROM u UNION ALL SELECT loan_id, 'pri_accounts' AS column_name, coalesce(CASE WHEN isfinite(pri_accounts::DOUBLE) THEN pri_accounts::DOUBLE END, (SELECT avg(CASE WHEN isfinite(pri_accounts::DOUBLE) THEN pri_accounts::DOUBLE END) FROM la)) AS value FROM u UNION ALL SELECT loan_id, 'pri_accounts_isbad', CASE WHEN pri_accounts IS NULL OR NOT isfinite(pri_accounts::DOUBLE) THEN 1.0 ELSE 0.0 END FROM u UNION ALL SELECT loan_id, 'pri_active_accounts' AS column_name, coalesce(CASE WHEN isfinite(pri_active_accounts::DOUBLE) THEN pri_active_accounts::DOUBLE END, (SELECT avg(CASE WHEN isfinite(pri_active_accounts::DOUBLE) THEN pri_active_accounts::DOUBLE END) FROM la)) AS value FROM u UNION ALL SELECT loan_id, 'pri_active_accounts_isbad', CASE WHEN pri_active_accounts IS NULL OR NOT isfinite(pri_active_accounts::DOUBLE) THEN 1.0 ELSE 0.0 END FROM u UNION ALL SELECT loan_id, 'pri_overdue_accounts' AS column_name, coalesce(CASE WHEN isfinite(pri_overdue_accounts::DOUBLE) THEN pri_overdue_accounts::DOUBLE END, (SELECT avg(CASE WHEN isfinite(pri_overdue_accounts::DOUBLE) THEN pri_overdue_accounts::DOUBLE END) FROM la)) AS value FROM u UNION ALL SELECT loan_id, 'pri_overdue_accounts_isbad', CASE WHEN pri_overdue_accounts IS NULL OR NOT isfinite(pri_overdue_accounts::DOUBLE) THEN 1.0 ELSE 0.0 END FROM u UNION ALL SELECT loan_id, 'pri_balance' AS column_name, coalesce(CASE WHEN isfinite(pri_balance::DOUBLE) THEN pri_balance::DOUBLE END, (SELECT avg(CASE WHEN isfinite(pri_balance::DOUBLE) THEN pri_balance::DOUBLE END) FROM la)) AS value FROM u UNION ALL SELECT loan_id, 'pri_balance_isbad', CASE WHEN pri_balance IS NULL OR NOT isfinite(pri_balance::DOUBLE) THEN 1.0 ELSE 0.0 END FROM u UNION ALL SELECT loan_id, 'pri_sanctioned' AS column_name, coalesce(CASE WHEN isfinite(pri_sanctioned::DOUBLE) THEN pri_sanctioned::DOUBLE END, (SELECT avg(CASE WHEN isfinite(pri_sanctioned::DOUBLE) THEN pri_sanctioned::DOUBLE END) FROM la)) AS value FROM u UNION ALL SELECT loan_id, 'pri_sanctioned_isbad', CASE WHEN pri_sanctioned IS NULL OR NOT isfinite(pri_sanctioned::DOUBLE) THEN 1.0 ELSE 0.0 END FROM u UNION ALL SELECT loan_id, 'pri_disbursed' AS column_name, coalesce(CASE WHEN isfinite(pri_disbursed::DOUBLE) THEN pri_disbursed::DOUBLE END, (SELECT avg(CASE WHEN isfinite(pri_disbursed::DOUBLE) THEN pri_disbursed::DOUBLE END) FROM la)) AS value FROM u UNION ALL SELECT loan_id, 'pri_disbursed_isbad', CASE WHEN pri_disbursed IS NULL OR NOT isfinite(pri_disbursed::DOUBLE) THEN 1.0 ELSE 0.0 END FROM u UNION ALL SELECT loan_id, 'sec_accounts' AS column_name, coalesce(CASE WHEN isfinite(sec_accounts::DOUBLE) THEN sec_accounts::DOUBLE END, (SELECT avg(CASE WHEN isfinite(sec_accounts::DOUBLE) THEN sec_accounts::DOUBLE END) FROM la)) AS value FROM u UNION ALL SELECT loan_id, 'sec_accounts_isbad', CASE WHEN sec_accounts IS NULL OR NOT isfinite(sec_accounts::DOUBLE) THEN 1.0 ELSE 0.0 END FROM u UNION ALL SELECT loan_id, 'sec_active_accounts' AS column_name, coalesce(CASE WHEN isfinite(sec_active_accounts::DOUBLE) THEN sec_active_accounts::DOUBLE END, (SELECT avg(CASE WHEN isfinite(sec_active_accounts::DOUBLE) THEN sec_active_accounts::DOUBLE END) FROM la)) AS value FROM u UNION ALL SELECT loan_id, 'sec_active_accounts_isbad', CASE WHEN sec_active_accounts IS NULL OR NOT isfinite(sec_active_accounts::DOUBLE) THEN 1.0 ELSE 0.0 END FROM u UNION ALL SELECT loan_id, 'sec_overdue_accounts' AS column_name, coalesce(CASE WHEN isfinite(sec_overdue_accounts::DOUBLE) THEN sec_overdue_accounts::DOUBLE END, (SELECT avg(CASE WHEN isfinite(sec_overdue_accounts::DOUBLE) THEN sec_overdue_accounts::DOUBLE END) FROM la)) AS value FROM u UNION ALL SELECT loan_id, 'sec_overdue_accounts_isbad', CASE WHEN sec_overdue_accounts IS NULL OR NOT isfinite(sec_overdue_accounts::DOUBLE) THEN 1.0 ELSE 0.0 END FROM u UNION ALL SELECT loan_id, 'sec_balance' AS column_name, coalesce(CASE WHEN isfinite(sec_balance::DOUBLE) THEN sec_balance::DOUBLE END, (SELECT avg(CASE WHEN isfinite(sec_balance::DOUBLE) THEN sec_balance::DOUBLE END) FROM la)) AS value FROM u UNION ALL SELECT loan_id, 'sec_balance_isbad', CASE WHEN sec_balance IS NULL OR NOT isfinite(sec_balance::DOUBLE) THEN 1.0 ELSE 0.0 END FROM u UNION ALL SELECT loan_id, 'sec_sanctioned' AS column_name, coalesce(CASE WHEN isfinite(sec_sanctioned::DOUBLE) THEN sec_sanctioned::DOUBLE END, (SELECT avg(CASE WHEN isfinite(sec_sanctioned::DOUBLE) THEN sec_sanctioned::DOUBLE END) FROM la)) AS value FROM u UNION ALL SELECT loan_id, 'sec_sanctioned_isbad', CASE WHEN sec_sanctioned IS NULL OR NOT isfinite(sec_sanctioned::DOUBLE) THEN 1.0 ELSE 0.0 END FROM u UNION ALL SELECT loan_id, 'sec_disbursed' AS column_name, coalesce(CASE WHEN isfinite(sec_disbursed::DOUBLE) THEN sec_disbursed::DOUBLE END, (SELECT avg(CASE WHEN isfinite(sec_disbursed::DOUBLE) THEN sec_disbursed::DOUBLE END) FROM la)) AS value FROM u UNION ALL SELECT loan_id, 'sec_disbursed_isbad', CASE WHEN sec_disbursed IS NULL OR NOT isfinite(sec_disbursed::DOUBLE) THEN 1.0 ELSE 0.0 END FROM u UNION ALL SELECT loan_id, 'pri_instalment' AS column_name, coalesce(CASE WHEN isfinite(pri_instalment::DOUBLE) THEN pri_instalment::DOUBLE END, (SELECT avg(CASE WHEN isfinite(pri_instalment::DOUBLE) THEN pri_instalment::DOUBLE END) FROM la)) AS value FROM u UNION ALL SELECT loan_id, 'pri_instalment_isbad', CASE WHEN pri_instalment IS NULL OR NOT isfinite(pri_instalment::DOUBLE) THEN 1.0 ELSE 0.0 END FROM u UNION ALL SELECT loan_id, 'sec_instalment' AS column_name, coalesce(CASE WHEN isfinite(sec_instalment::DOUBLE) THEN sec_instalment::DOUBLE END, (SELECT avg(CASE WHEN isfinite(sec_instalment::DOUBLE) THEN sec_instalment::DOUBLE END) FROM la)) AS value FROM u UNION ALL SELECT loan_id, 'sec_instalment_isbad', CASE WHEN sec_instalment IS NULL OR NOT isfinite(sec_instalment::DOUBLE) THEN 1.0 ELSE 0.0 END FROM u UNION ALL SELECT loan_id, 'new_accounts_6m' AS column_name, coalesce(CASE WHEN isfinite(new_accounts_6m::DOUBLE) THEN new_accounts_6m::DOUBLE END, (SELECT avg(CASE WHEN isfinite(new_accounts_6m::DOUBLE) THEN new_accounts_6m::DOUBLE END) FROM la)) AS value FROM u UNION ALL SELECT loan_id, 'new_accounts_6m_isbad', CASE WHEN new_accounts_6m IS NULL OR NOT isfinite(new_accounts_6m::DOUBLE) THEN 1.0 ELSE 0.0 END FROM u UNION ALL SELECT loan_id, 'delinquent_accounts_6m' AS column_name, coalesce(CASE WHEN isfinite(delinquent_accounts_6m::DOUBLE) THEN delinquent_accounts_6m::DOUBLE END, (SELECT avg(CASE WHEN isfinite(delinquent_accounts_6m::DOUBLE) THEN delinquent_accounts_6m::DOUBLE END) FROM la)) AS value FROM u UNION ALL SELECT loan_id, 'delinquent_accounts_6m_isbad', CASE WHEN delinquent_accounts_6m IS NULL OR NOT isfinite(delinquent_accounts_6m::DOUBLE) THEN 1.0 ELSE 0.0 END FROM u UNION ALL SELECT loan_id, 'inquiries' AS column_name, coalesce(CASE WHEN isfinite(inquiries::DOUBLE) THEN inquiries::DOUBLE END, (SELECT avg(CASE WHEN isfinite(inquiries::DOUBLE) THEN inquiries::DOUBLE END) FROM la)) AS value FROM u UNION ALL SELECT loan_id, 'inquiries_isbad', CASE WHEN inquiries IS NULL OR NOT isfinite(inquiries::DOUBLE) THEN 1.0 ELSE 0.0 END FROM u
UNION ALL SELECT u.loan_id, k.c || '_lev_' || k.level, CASE WHEN (CASE k.c WHEN 'employment_type_filled' THEN u.employment_type_filled ELSE u.risk_level END) = k.level THEN 1.0 ELSE 0.0 END FROM u, kept k
