-- NULL and blank cells per column.
WITH la AS (SELECT DISTINCT * FROM loan_applications)
SELECT 'loan_id' AS column_name, count(*) FILTER (WHERE loan_id IS NULL)::BIGINT AS nulls, 0::BIGINT AS blanks, count(*) FILTER (WHERE loan_id IS NULL) / count(*) AS share FROM la UNION ALL SELECT 'disbursed_amount' AS column_name, count(*) FILTER (WHERE disbursed_amount IS NULL)::BIGINT AS nulls, 0::BIGINT AS blanks, count(*) FILTER (WHERE disbursed_amount IS NULL) / count(*) AS share FROM la UNION ALL SELECT 'asset_cost' AS column_name, count(*) FILTER (WHERE asset_cost IS NULL)::BIGINT AS nulls, 0::BIGINT AS blanks, count(*) FILTER (WHERE asset_cost IS NULL) / count(*) AS share FROM la UNION ALL SELECT 'ltv' AS column_name, count(*) FILTER (WHERE ltv IS NULL)::BIGINT AS nulls, 0::BIGINT AS blanks, count(*) FILTER (WHERE ltv IS NULL) / count(*) AS share FROM la UNION ALL SELECT 'branch_id' AS column_name, count(*) FILTER (WHERE branch_id IS NULL)::BIGINT AS nulls, 0::BIGINT AS blanks, count(*) FILTER (WHERE branch_id IS NULL) / count(*) AS share FROM la UNION ALL SELECT 'supplier_id' AS column_name, count(*) FILTER (WHERE supplier_id IS NULL)::BIGINT AS nulls, 0::BIGINT AS blanks, count(*) FILTER (WHERE supplier_id IS NULL) / count(*) AS share FROM la UNION ALL SELECT 'manufacturer_id' AS column_name, count(*) FILTER (WHERE manufacturer_id IS NULL)::BIGINT AS nulls, 0::BIGINT AS blanks, count(*) FILTER (WHERE manufacturer_id IS NULL) / count(*) AS share FROM la UNION ALL SELECT 'pincode_id' AS column_name, count(*) FILTER (WHERE pincode_id IS NULL)::BIGINT AS nulls, 0::BIGINT AS blanks, count(*) FILTER (WHERE pincode_id IS NULL) / count(*) AS share FROM la UNION ALL SELECT 'state_id' AS column_name, count(*) FILTER (WHERE state_id IS NULL)::BIGINT AS nulls, 0::BIGINT AS blanks, count(*) FILTER (WHERE state_id IS NULL) / count(*) AS share FROM la UNION ALL SELECT 'employee_id' AS column_name, count(*) FILTER (WHERE employee_id IS NULL)::BIGINT AS nulls, 0::BIGINT AS blanks, count(*) FILTER (WHERE employee_id IS NULL) / count(*) AS share FROM la UNION ALL SELECT 'date_of_birth' AS column_name, count(*) FILTER (WHERE date_of_birth IS NULL)::BIGINT AS nulls, count(*) FILTER (WHERE regexp_full_match(date_of_birth, '\s*'))::BIGINT AS blanks, count(*) FILTER (WHERE date_of_birth IS NULL) / count(*) AS share FROM la UNION ALL SELECT 'disbursal_date' AS column_name, count(*) FILTER (WHERE disbursal_date IS NULL)::BIGINT AS nulls, count(*) FILTER (WHERE regexp_full_match(disbursal_date, '\s*'))::BIGINT AS blanks, count(*) FILTER (WHERE disbursal_date IS NULL) / count(*) AS share FROM la UNION ALL SELECT 'employment_type' AS column_name, count(*) FILTER (WHERE employment_type IS NULL)::BIGINT AS nulls, count(*) FILTER (WHERE regexp_full_match(employment_type, '\s*'))::BIGINT AS blanks, count(*) FILTER (WHERE employment_type IS NULL) / count(*) AS share FROM la UNION ALL SELECT 'mobile_flag' AS column_name, count(*) FILTER (WHERE mobile_flag IS NULL)::BIGINT AS nulls, 0::BIGINT AS blanks, count(*) FILTER (WHERE mobile_flag IS NULL) / count(*) AS share FROM la UNION ALL SELECT 'aadhar_flag' AS column_name, count(*) FILTER (WHERE aadhar_flag IS NULL)::BIGINT AS nulls, 0::BIGINT AS blanks, count(*) FILTER (WHERE aadhar_flag IS NULL) / count(*) AS share FROM la UNION ALL SELECT 'pan_flag' AS column_name, count(*) FILTER (WHERE pan_flag IS NULL)::BIGINT AS nulls, 0::BIGINT AS blanks, count(*) FILTER (WHERE pan_flag IS NULL) / count(*) AS share FROM la UNION ALL SELECT 'voter_id_flag' AS column_name, count(*) FILTER (WHERE voter_id_flag IS NULL)::BIGINT AS nulls, 0::BIGINT AS blanks, count(*) FILTER (WHERE voter_id_flag IS NULL) / count(*) AS share FROM la UNION ALL SELECT 'driving_flag' AS column_name, count(*) FILTER (WHERE driving_flag IS NULL)::BIGINT AS nulls, 0::BIGINT AS blanks, count(*) FILTER (WHERE driving_flag IS NULL) / count(*) AS share FROM la UNION ALL SELECT 'passport_flag' AS column_name, count(*) FILTER (WHERE passport_flag IS NULL)::BIGINT AS nulls, 0::BIGINT AS blanks, count(*) FILTER (WHERE passport_flag IS NULL) / count(*) AS share FROM la UNION ALL SELECT 'bureau_score' AS column_name, count(*) FILTER (WHERE bureau_score IS NULL)::BIGINT AS nulls, 0::BIGINT AS blanks, count(*) FILTER (WHERE bureau_score IS NULL) / count(*) AS share FROM la UNION ALL SELECT 'bureau_description' AS column_name, count(*) FILTER (WHERE bureau_description IS NULL)::BIGINT AS nulls, count(*) FILTER (WHERE regexp_full_match(bureau_description, '\s*'))::BIGINT AS blanks, count(*) FILTER (WHERE bureau_description IS NULL) / count(*) AS share FROM la UNION ALL SELECT 'pri_accounts' AS column_name, count(*) FILTER (WHERE pri_accounts IS NULL)::BIGINT AS nulls, 0::BIGINT AS blanks, count(*) FILTER (WHERE pri_accounts IS NULL) / count(*) AS share FROM la UNION ALL SELECT 'pri_active_accounts' AS column_name, count(*) FILTER (WHERE pri_active_accounts IS NULL)::BIGINT AS nulls, 0::BIGINT AS blanks, count(*) FILTER (WHERE pri_active_accounts IS NULL) / count(*) AS share FROM la UNION ALL SELECT 'pri_overdue_accounts' AS column_name, count(*) FILTER (WHERE pri_overdue_accounts IS NULL)::BIGINT AS nulls, 0::BIGINT AS blanks, count(*) FILTER (WHERE pri_overdue_accounts IS NULL) / count(*) AS share FROM la UNION ALL SELECT 'pri_balance' AS column_name, count(*) FILTER (WHERE pri_balance IS NULL)::BIGINT AS nulls, 0::BIGINT AS blanks, count(*) FILTER (WHERE pri_balance IS NULL) / count(*) AS share FROM la UNION ALL SELECT 'pri_sanctioned' AS column_name, count(*) FILTER (WHERE pri_sanctioned IS NULL)::BIGINT AS nulls, 0::BIGINT AS blanks, count(*) FILTER (WHERE pri_sanctioned IS NULL) / count(*) AS share FROM la UNION ALL SELECT 'pri_disbursed' AS column_name, count(*) FILTER (WHERE pri_disbursed IS NULL)::BIGINT AS nulls, 0::BIGINT AS blanks, count(*) FILTER (WHERE pri_disbursed IS NULL) / count(*) AS share FROM la UNION ALL SELECT 'sec_accounts' AS column_name, count(*) FILTER (WHERE sec_accounts IS NULL)::BIGINT AS nulls, 0::BIGINT AS blanks, count(*) FILTER (WHERE sec_accounts IS NULL) / count(*) AS share FROM la UNION ALL SELECT 'sec_active_accounts' AS column_name, count(*) FILTER (WHERE sec_active_accounts IS NULL)::BIGINT AS nulls, 0::BIGINT AS blanks, count(*) FILTER (WHERE sec_active_accounts IS NULL) / count(*) AS share FROM la UNION ALL SELECT 'sec_overdue_accounts' AS column_name, count(*) FILTER (WHERE sec_overdue_accounts IS NULL)::BIGINT AS nulls, 0::BIGINT AS blanks, count(*) FILTER (WHERE sec_overdue_accounts IS NULL) / count(*) AS share FROM la UNION ALL SELECT 'sec_balance' AS column_name, count(*) FILTER (WHERE sec_balance IS NULL)::BIGINT AS nulls, 0::BIGINT AS blanks, count(*) FILTER (WHERE sec_balance IS NULL) / count(*) AS share FROM la UNION ALL SELECT 'sec_sanctioned' AS column_name, count(*) FILTER (WHERE sec_sanctioned IS NULL)::BIGINT AS nulls, 0::BIGINT AS blanks, count(*) FILTER (WHERE sec_sanctioned IS NULL) / count(*) AS share FROM la UNION ALL SELECT 'sec_disbursed' AS column_name, count(*) FILTER (WHERE sec_disbursed IS NULL)::BIGINT AS nulls, 0::BIGINT AS blanks, count(*) FILTER (WHERE sec_disbursed IS NULL) / count(*) AS share FROM la UNION ALL SELECT 'pri_instalment' AS column_name, count(*) FILTER (WHERE pri_instalment IS NULL)::BIGINT AS nulls, 0::BIGINT AS blanks, count(*) FILTER (WHERE pri_instalment IS NULL) / count(*) AS share FROM la UNION ALL SELECT 'sec_instalment' AS column_name, count(*) FILTER (WHERE sec_instalment IS NULL)::BIGINT AS nulls, 0::BIGINT AS blanks, count(*) FILTER (WHERE sec_instalment IS NULL) / count(*) AS share FROM la UNION ALL SELECT 'new_accounts_6m' AS column_name, count(*) FILTER (WHERE new_accounts_6m IS NULL)::BIGINT AS nulls, 0::BIGINT AS blanks, count(*) FILTER (WHERE new_accounts_6m IS NULL) / count(*) AS share FROM la UNION ALL SELECT 'delinquent_accounts_6m' AS column_name, count(*) FILTER (WHERE delinquent_accounts_6m IS NULL)::BIGINT AS nulls, 0::BIGINT AS blanks, count(*) FILTER (WHERE delinquent_accounts_6m IS NULL) / count(*) AS share FROM la UNION ALL SELECT 'average_account_age' AS column_name, count(*) FILTER (WHERE average_account_age IS NULL)::BIGINT AS nulls, count(*) FILTER (WHERE regexp_full_match(average_account_age, '\s*'))::BIGINT AS blanks, count(*) FILTER (WHERE average_account_age IS NULL) / count(*) AS share FROM la UNION ALL SELECT 'credit_history_length' AS column_name, count(*) FILTER (WHERE credit_history_length IS NULL)::BIGINT AS nulls, count(*) FILTER (WHERE regexp_full_match(credit_history_length, '\s*'))::BIGINT AS blanks, count(*) FILTER (WHERE credit_history_length IS NULL) / count(*) AS share FROM la UNION ALL SELECT 'inquiries' AS column_name, count(*) FILTER (WHERE inquiries IS NULL)::BIGINT AS nulls, 0::BIGINT AS blanks, count(*) FILTER (WHERE inquiries IS NULL) / count(*) AS share FROM la UNION ALL SELECT 'label' AS column_name, count(*) FILTER (WHERE label IS NULL)::BIGINT AS nulls, 0::BIGINT AS blanks, count(*) FILTER (WHERE label IS NULL) / count(*) AS share FROM la
