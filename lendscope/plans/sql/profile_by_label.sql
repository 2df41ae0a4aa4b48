-- Type, rows, distinct values, NULLs and mean per column and label.
WITH la AS (SELECT DISTINCT * FROM loan_applications)
SELECT 'loan_id' AS column_name, label, 'bigint' AS data_type, count(*)::BIGINT AS loans, count(DISTINCT loan_id)::BIGINT AS distinct_values, count(*) FILTER (WHERE loan_id IS NULL)::BIGINT AS nulls, avg(loan_id::DOUBLE) AS mean FROM la GROUP BY label UNION ALL SELECT 'disbursed_amount' AS column_name, label, 'bigint' AS data_type, count(*)::BIGINT AS loans, count(DISTINCT disbursed_amount)::BIGINT AS distinct_values, count(*) FILTER (WHERE disbursed_amount IS NULL)::BIGINT AS nulls, avg(disbursed_amount::DOUBLE) AS mean FROM la GROUP BY label UNION ALL SELECT 'asset_cost' AS column_name, label, 'bigint' AS data_type, count(*)::BIGINT AS loans, count(DISTINCT asset_cost)::BIGINT AS distinct_values, count(*) FILTER (WHERE asset_cost IS NULL)::BIGINT AS nulls, avg(asset_cost::DOUBLE) AS mean FROM la GROUP BY label UNION ALL SELECT 'ltv' AS column_name, label, 'double' AS data_type, count(*)::BIGINT AS loans, count(DISTINCT ltv)::BIGINT AS distinct_values, count(*) FILTER (WHERE ltv IS NULL)::BIGINT AS nulls, avg(ltv::DOUBLE) AS mean FROM la GROUP BY label UNION ALL SELECT 'branch_id' AS column_name, label, 'bigint' AS data_type, count(*)::BIGINT AS loans, count(DISTINCT branch_id)::BIGINT AS distinct_values, count(*) FILTER (WHERE branch_id IS NULL)::BIGINT AS nulls, avg(branch_id::DOUBLE) AS mean FROM la GROUP BY label UNION ALL SELECT 'supplier_id' AS column_name, label, 'bigint' AS data_type, count(*)::BIGINT AS loans, count(DISTINCT supplier_id)::BIGINT AS distinct_values, count(*) FILTER (WHERE supplier_id IS NULL)::BIGINT AS nulls, avg(supplier_id::DOUBLE) AS mean FROM la GROUP BY label UNION ALL SELECT 'manufacturer_id' AS column_name, label, 'bigint' AS data_type, count(*)::BIGINT AS loans, count(DISTINCT manufacturer_id)::BIGINT AS distinct_values, count(*) FILTER (WHERE manufacturer_id IS NULL)::BIGINT AS nulls, avg(manufacturer_id::DOUBLE) AS mean FROM la GROUP BY label UNION ALL SELECT 'pincode_id' AS column_name, label, 'bigint' AS data_type, count(*)::BIGINT AS loans, count(DISTINCT pincode_id)::BIGINT AS distinct_values, count(*) FILTER (WHERE pincode_id IS NULL)::BIGINT AS nulls, avg(pincode_id::DOUBLE) AS mean FROM la GROUP BY label UNION ALL SELECT 'state_id' AS column_name, label, 'bigint' AS data_type, count(*)::BIGINT AS loans, count(DISTINCT state_id)::BIGINT AS distinct_values, count(*) FILTER (WHERE state_id IS NULL)::BIGINT AS nulls, avg(state_id::DOUBLE) AS mean FROM la GROUP BY label UNION ALL SELECT 'employee_id' AS column_name, label, 'bigint' AS data_type, count(*)::BIGINT AS loans, count(DISTINCT employee_id)::BIGINT AS distinct_values, count(*) FILTER (WHERE employee_id IS NULL)::BIGINT AS nulls, avg(employee_id::DOUBLE) AS mean FROM la GROUP BY label UNION ALL SELECT 'date_of_birth' AS column_name, label, 'string' AS data_type, count(*)::BIGINT AS loans, count(DISTINCT date_of_birth)::BIGINT AS distinct_values, count(*) FILTER (WHERE date_of_birth IS NULL)::BIGINT AS nulls, NULL::DOUBLE AS mean FROM la GROUP BY label UNION ALL SELECT 'disbursal_date' AS column_name, label, 'string' AS data_type, count(*)::BIGINT AS loans, count(DISTINCT disbursal_date)::BIGINT AS distinct_values, count(*) FILTER (WHERE disbursal_date IS NULL)::BIGINT AS nulls, NULL::DOUBLE AS mean FROM la GROUP BY label UNION ALL SELECT 'employment_type' AS column_name, label, 'string' AS data_type, count(*)::BIGINT AS loans, count(DISTINCT employment_type)::BIGINT AS distinct_values, count(*) FILTER (WHERE employment_type IS NULL)::BIGINT AS nulls, NULL::DOUBLE AS mean FROM la GROUP BY label UNION ALL SELECT 'mobile_flag' AS column_name, label, 'int' AS data_type, count(*)::BIGINT AS loans, count(DISTINCT mobile_flag)::BIGINT AS distinct_values, count(*) FILTER (WHERE mobile_flag IS NULL)::BIGINT AS nulls, avg(mobile_flag::DOUBLE) AS mean FROM la GROUP BY label UNION ALL SELECT 'aadhar_flag' AS column_name, label, 'int' AS data_type, count(*)::BIGINT AS loans, count(DISTINCT aadhar_flag)::BIGINT AS distinct_values, count(*) FILTER (WHERE aadhar_flag IS NULL)::BIGINT AS nulls, avg(aadhar_flag::DOUBLE) AS mean FROM la GROUP BY label UNION ALL SELECT 'pan_flag' AS column_name, label, 'int' AS data_type, count(*)::BIGINT AS loans, count(DISTINCT pan_flag)::BIGINT AS distinct_values, count(*) FILTER (WHERE pan_flag IS NULL)::BIGINT AS nulls, avg(pan_flag::DOUBLE) AS mean FROM la GROUP BY label UNION ALL SELECT 'voter_id_flag' AS column_name, label, 'int' AS data_type, count(*)::BIGINT AS loans, count(DISTINCT voter_id_flag)::BIGINT AS distinct_values, count(*) FILTER (WHERE voter_id_flag IS NULL)::BIGINT AS nulls, avg(voter_id_flag::DOUBLE) AS mean FROM la GROUP BY label UNION ALL SELECT 'driving_flag' AS column_name, label, 'int' AS data_type, count(*)::BIGINT AS loans, count(DISTINCT driving_flag)::BIGINT AS distinct_values, count(*) FILTER (WHERE driving_flag IS NULL)::BIGINT AS nulls, avg(driving_flag::DOUBLE) AS mean FROM la GROUP BY label UNION ALL SELECT 'passport_flag' AS column_name, label, 'int' AS data_type, count(*)::BIGINT AS loans, count(DISTINCT passport_flag)::BIGINT AS distinct_values, count(*) FILTER (WHERE passport_flag IS NULL)::BIGINT AS nulls, avg(passport_flag::DOUBLE) AS mean FROM la GROUP BY label UNION ALL SELECT 'bureau_score' AS column_name, label, 'int' AS data_type, count(*)::BIGINT AS loans, count(DISTINCT bureau_score)::BIGINT AS distinct_values, count(*) FILTER (WHERE bureau_score IS NULL)::BIGINT AS nulls, avg(bureau_score::DOUBLE) AS mean FROM la GROUP BY label UNION ALL SELECT 'bureau_description' AS column_name, label, 'string' AS data_type, count(*)::BIGINT AS loans, count(DISTINCT bureau_description)::BIGINT AS distinct_values, count(*) FILTER (WHERE bureau_description IS NULL)::BIGINT AS nulls, NULL::DOUBLE AS mean FROM la GROUP BY label UNION ALL SELECT 'pri_accounts' AS column_name, label, 'int' AS data_type, count(*)::BIGINT AS loans, count(DISTINCT pri_accounts)::BIGINT AS distinct_values, count(*) FILTER (WHERE pri_accounts IS NULL)::BIGINT AS nulls, avg(pri_accounts::DOUBLE) AS mean FROM la GROUP BY label UNION ALL SELECT 'pri_active_accounts' AS column_name, label, 'int' AS data_type, count(*)::BIGINT AS loans, count(DISTINCT pri_active_accounts)::BIGINT AS distinct_values, count(*) FILTER (WHERE pri_active_accounts IS NULL)::BIGINT AS nulls, avg(pri_active_accounts::DOUBLE) AS mean FROM la GROUP BY label UNION ALL SELECT 'pri_overdue_accounts' AS column_name, label, 'int' AS data_type, count(*)::BIGINT AS loans, count(DISTINCT pri_overdue_accounts)::BIGINT AS distinct_values, count(*) FILTER (WHERE pri_overdue_accounts IS NULL)::BIGINT AS nulls, avg(pri_overdue_accounts::DOUBLE) AS mean FROM la GROUP BY label UNION ALL SELECT 'pri_balance' AS column_name, label, 'bigint' AS data_type, count(*)::BIGINT AS loans, count(DISTINCT pri_balance)::BIGINT AS distinct_values, count(*) FILTER (WHERE pri_balance IS NULL)::BIGINT AS nulls, avg(pri_balance::DOUBLE) AS mean FROM la GROUP BY label UNION ALL SELECT 'pri_sanctioned' AS column_name, label, 'bigint' AS data_type, count(*)::BIGINT AS loans, count(DISTINCT pri_sanctioned)::BIGINT AS distinct_values, count(*) FILTER (WHERE pri_sanctioned IS NULL)::BIGINT AS nulls, avg(pri_sanctioned::DOUBLE) AS mean FROM la GROUP BY label UNION ALL SELECT 'pri_disbursed' AS column_name, label, 'bigint' AS data_type, count(*)::BIGINT AS loans, count(DISTINCT pri_disbursed)::BIGINT AS distinct_values, count(*) FILTER (WHERE pri_disbursed IS NULL)::BIGINT AS nulls, avg(pri_disbursed::DOUBLE) AS mean FROM la GROUP BY label UNION ALL SELECT 'sec_accounts' AS column_name, label, 'int' AS data_type, count(*)::BIGINT AS loans, count(DISTINCT sec_accounts)::BIGINT AS distinct_values, count(*) FILTER (WHERE sec_accounts IS NULL)::BIGINT AS nulls, avg(sec_accounts::DOUBLE) AS mean FROM la GROUP BY label UNION ALL SELECT 'sec_active_accounts' AS column_name, label, 'int' AS data_type, count(*)::BIGINT AS loans, count(DISTINCT sec_active_accounts)::BIGINT AS distinct_values, count(*) FILTER (WHERE sec_active_accounts IS NULL)::BIGINT AS nulls, avg(sec_active_accounts::DOUBLE) AS mean FROM la GROUP BY label UNION ALL SELECT 'sec_overdue_accounts' AS column_name, label, 'int' AS data_type, count(*)::BIGINT AS loans, count(DISTINCT sec_overdue_accounts)::BIGINT AS distinct_values, count(*) FILTER (WHERE sec_overdue_accounts IS NULL)::BIGINT AS nulls, avg(sec_overdue_accounts::DOUBLE) AS mean FROM la GROUP BY label UNION ALL SELECT 'sec_balance' AS column_name, label, 'bigint' AS data_type, count(*)::BIGINT AS loans, count(DISTINCT sec_balance)::BIGINT AS distinct_values, count(*) FILTER (WHERE sec_balance IS NULL)::BIGINT AS nulls, avg(sec_balance::DOUBLE) AS mean FROM la GROUP BY label UNION ALL SELECT 'sec_sanctioned' AS column_name, label, 'bigint' AS data_type, count(*)::BIGINT AS loans, count(DISTINCT sec_sanctioned)::BIGINT AS distinct_values, count(*) FILTER (WHERE sec_sanctioned IS NULL)::BIGINT AS nulls, avg(sec_sanctioned::DOUBLE) AS mean FROM la GROUP BY label UNION ALL SELECT 'sec_disbursed' AS column_name, label, 'bigint' AS data_type, count(*)::BIGINT AS loans, count(DISTINCT sec_disbursed)::BIGINT AS distinct_values, count(*) FILTER (WHERE sec_disbursed IS NULL)::BIGINT AS nulls, avg(sec_disbursed::DOUBLE) AS mean FROM la GROUP BY label UNION ALL SELECT 'pri_instalment' AS column_name, label, 'bigint' AS data_type, count(*)::BIGINT AS loans, count(DISTINCT pri_instalment)::BIGINT AS distinct_values, count(*) FILTER (WHERE pri_instalment IS NULL)::BIGINT AS nulls, avg(pri_instalment::DOUBLE) AS mean FROM la GROUP BY label UNION ALL SELECT 'sec_instalment' AS column_name, label, 'bigint' AS data_type, count(*)::BIGINT AS loans, count(DISTINCT sec_instalment)::BIGINT AS distinct_values, count(*) FILTER (WHERE sec_instalment IS NULL)::BIGINT AS nulls, avg(sec_instalment::DOUBLE) AS mean FROM la GROUP BY label UNION ALL SELECT 'new_accounts_6m' AS column_name, label, 'int' AS data_type, count(*)::BIGINT AS loans, count(DISTINCT new_accounts_6m)::BIGINT AS distinct_values, count(*) FILTER (WHERE new_accounts_6m IS NULL)::BIGINT AS nulls, avg(new_accounts_6m::DOUBLE) AS mean FROM la GROUP BY label UNION ALL SELECT 'delinquent_accounts_6m' AS column_name, label, 'int' AS data_type, count(*)::BIGINT AS loans, count(DISTINCT delinquent_accounts_6m)::BIGINT AS distinct_values, count(*) FILTER (WHERE delinquent_accounts_6m IS NULL)::BIGINT AS nulls, avg(delinquent_accounts_6m::DOUBLE) AS mean FROM la GROUP BY label UNION ALL SELECT 'average_account_age' AS column_name, label, 'string' AS data_type, count(*)::BIGINT AS loans, count(DISTINCT average_account_age)::BIGINT AS distinct_values, count(*) FILTER (WHERE average_account_age IS NULL)::BIGINT AS nulls, NULL::DOUBLE AS mean FROM la GROUP BY label UNION ALL SELECT 'credit_history_length' AS column_name, label, 'string' AS data_type, count(*)::BIGINT AS loans, count(DISTINCT credit_history_length)::BIGINT AS distinct_values, count(*) FILTER (WHERE credit_history_length IS NULL)::BIGINT AS nulls, NULL::DOUBLE AS mean FROM la GROUP BY label UNION ALL SELECT 'inquiries' AS column_name, label, 'int' AS data_type, count(*)::BIGINT AS loans, count(DISTINCT inquiries)::BIGINT AS distinct_values, count(*) FILTER (WHERE inquiries IS NULL)::BIGINT AS nulls, avg(inquiries::DOUBLE) AS mean FROM la GROUP BY label
