-- Typed loan table of both exports: usable rows, one per loan, dates parsed.
WITH r AS (SELECT loan_id, disbursed_amount, asset_cost, ltv, branch_id, supplier_id, manufacturer_id, pincode_id, state_id, employee_id, date_of_birth, disbursal_date, employment_type, mobile_flag, aadhar_flag, pan_flag, voter_id_flag, driving_flag, passport_flag, bureau_score, bureau_description, pri_accounts, pri_active_accounts, pri_overdue_accounts, pri_balance, pri_sanctioned, pri_disbursed, sec_accounts, sec_active_accounts, sec_overdue_accounts, sec_balance, sec_sanctioned, sec_disbursed, pri_instalment, sec_instalment, new_accounts_6m, delinquent_accounts_6m, average_account_age, credit_history_length, inquiries, label, 'train' AS source FROM loan_applications
           UNION ALL SELECT loan_id, disbursed_amount, asset_cost, ltv, branch_id, supplier_id, manufacturer_id, pincode_id, state_id, employee_id, date_of_birth, disbursal_date, employment_type, mobile_flag, aadhar_flag, pan_flag, voter_id_flag, driving_flag, passport_flag, bureau_score, bureau_description, pri_accounts, pri_active_accounts, pri_overdue_accounts, pri_balance, pri_sanctioned, pri_disbursed, sec_accounts, sec_active_accounts, sec_overdue_accounts, sec_balance, sec_sanctioned, sec_disbursed, pri_instalment, sec_instalment, new_accounts_6m, delinquent_accounts_6m, average_account_age, credit_history_length, inquiries, CAST(NULL AS INTEGER) AS label, 'score' AS source FROM loan_scoring),
v AS (SELECT loan_id, count(*) AS versions FROM (SELECT DISTINCT * FROM r) GROUP BY loan_id),
ok AS (SELECT DISTINCT r.* FROM r JOIN v USING (loan_id)
       WHERE v.versions = 1 AND (CASE WHEN regexp_full_match(disbursal_date, '[0-9]{2}-[0-9]{2}-[0-9]{2}') THEN try_strptime(disbursal_date, '%d-%m-%y')::DATE END) IS NOT NULL
         AND NOT (source = 'train' AND (label IS NULL OR label NOT IN (0, 1))))
SELECT loan_id, source, label, disbursed_amount, asset_cost, branch_id, supplier_id, manufacturer_id, pincode_id, state_id, employee_id, pri_balance, pri_sanctioned, pri_disbursed, sec_balance, sec_sanctioned, sec_disbursed, pri_instalment, sec_instalment, mobile_flag, aadhar_flag, pan_flag, voter_id_flag, driving_flag, passport_flag, bureau_score, pri_accounts, pri_active_accounts, pri_overdue_accounts, sec_accounts, sec_active_accounts, sec_overdue_accounts, new_accounts_6m, delinquent_accounts_6m, inquiries, ltv, CASE WHEN (CASE WHEN regexp_full_match(date_of_birth, '[0-9]{2}-[0-9]{2}-[0-9]{2}') THEN try_strptime(date_of_birth, '%d-%m-%y')::DATE END) > DATE '2019-04-22' THEN ((CASE WHEN regexp_full_match(date_of_birth, '[0-9]{2}-[0-9]{2}-[0-9]{2}') THEN try_strptime(date_of_birth, '%d-%m-%y')::DATE END) - INTERVAL 100 YEAR)::DATE ELSE (CASE WHEN regexp_full_match(date_of_birth, '[0-9]{2}-[0-9]{2}-[0-9]{2}') THEN try_strptime(date_of_birth, '%d-%m-%y')::DATE END) END AS date_of_birth, CASE WHEN regexp_full_match(disbursal_date, '[0-9]{2}-[0-9]{2}-[0-9]{2}') THEN try_strptime(disbursal_date, '%d-%m-%y')::DATE END AS disbursal_date, employment_type, bureau_description, average_account_age, credit_history_length FROM ok
