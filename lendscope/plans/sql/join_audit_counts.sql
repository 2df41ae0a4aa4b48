-- Loans, unmatched entity IDs and negative amounts.
WITH la AS (SELECT DISTINCT * FROM loan_applications), ls AS (SELECT DISTINCT * FROM loan_scoring),
u AS (SELECT loan_id, disbursed_amount, asset_cost, ltv, branch_id, supplier_id, manufacturer_id, pincode_id, state_id, employee_id, date_of_birth, disbursal_date, employment_type, mobile_flag, aadhar_flag, pan_flag, voter_id_flag, driving_flag, passport_flag, bureau_score, bureau_description, pri_accounts, pri_active_accounts, pri_overdue_accounts, pri_balance, pri_sanctioned, pri_disbursed, sec_accounts, sec_active_accounts, sec_overdue_accounts, sec_balance, sec_sanctioned, sec_disbursed, pri_instalment, sec_instalment, new_accounts_6m, delinquent_accounts_6m, average_account_age, credit_history_length, inquiries FROM la UNION ALL SELECT loan_id, disbursed_amount, asset_cost, ltv, branch_id, supplier_id, manufacturer_id, pincode_id, state_id, employee_id, date_of_birth, disbursal_date, employment_type, mobile_flag, aadhar_flag, pan_flag, voter_id_flag, driving_flag, passport_flag, bureau_score, bureau_description, pri_accounts, pri_active_accounts, pri_overdue_accounts, pri_balance, pri_sanctioned, pri_disbursed, sec_accounts, sec_active_accounts, sec_overdue_accounts, sec_balance, sec_sanctioned, sec_disbursed, pri_instalment, sec_instalment, new_accounts_6m, delinquent_accounts_6m, average_account_age, credit_history_length, inquiries FROM ls)
SELECT 'loans' AS measure, count(*)::BIGINT AS n FROM u
UNION ALL SELECT 'negative_disbursed_amount', count(*) FILTER (WHERE disbursed_amount < 0)::BIGINT FROM u UNION ALL SELECT 'negative_asset_cost', count(*) FILTER (WHERE asset_cost < 0)::BIGINT FROM u UNION ALL SELECT 'negative_pri_sanctioned', count(*) FILTER (WHERE pri_sanctioned < 0)::BIGINT FROM u UNION ALL SELECT 'negative_pri_disbursed', count(*) FILTER (WHERE pri_disbursed < 0)::BIGINT FROM u UNION ALL SELECT 'negative_pri_balance', count(*) FILTER (WHERE pri_balance < 0)::BIGINT FROM u UNION ALL SELECT 'negative_sec_sanctioned', count(*) FILTER (WHERE sec_sanctioned < 0)::BIGINT FROM u UNION ALL SELECT 'negative_sec_disbursed', count(*) FILTER (WHERE sec_disbursed < 0)::BIGINT FROM u UNION ALL SELECT 'negative_sec_balance', count(*) FILTER (WHERE sec_balance < 0)::BIGINT FROM u UNION ALL SELECT 'negative_pri_instalment', count(*) FILTER (WHERE pri_instalment < 0)::BIGINT FROM u UNION ALL SELECT 'negative_sec_instalment', count(*) FILTER (WHERE sec_instalment < 0)::BIGINT FROM u
UNION ALL SELECT 'loans_branch_unmatched', count(*) FILTER (WHERE branch_id IS NULL OR branch_id NOT IN (SELECT branch_id FROM la WHERE branch_id IS NOT NULL))::BIGINT FROM u UNION ALL SELECT 'loans_supplier_unmatched', count(*) FILTER (WHERE supplier_id IS NULL OR supplier_id NOT IN (SELECT supplier_id FROM la WHERE supplier_id IS NOT NULL))::BIGINT FROM u UNION ALL SELECT 'loans_manufacturer_unmatched', count(*) FILTER (WHERE manufacturer_id IS NULL OR manufacturer_id NOT IN (SELECT manufacturer_id FROM la WHERE manufacturer_id IS NOT NULL))::BIGINT FROM u UNION ALL SELECT 'loans_pincode_unmatched', count(*) FILTER (WHERE pincode_id IS NULL OR pincode_id NOT IN (SELECT pincode_id FROM la WHERE pincode_id IS NOT NULL))::BIGINT FROM u UNION ALL SELECT 'loans_state_unmatched', count(*) FILTER (WHERE state_id IS NULL OR state_id NOT IN (SELECT state_id FROM la WHERE state_id IS NOT NULL))::BIGINT FROM u UNION ALL SELECT 'loans_employee_unmatched', count(*) FILTER (WHERE employee_id IS NULL OR employee_id NOT IN (SELECT employee_id FROM la WHERE employee_id IS NOT NULL))::BIGINT FROM u
