-- Loans with no missing cleaned value.
WITH la AS (SELECT DISTINCT * FROM loan_applications)
SELECT loan_id, label FROM la WHERE
  loan_id IS NOT NULL
  AND disbursed_amount IS NOT NULL
  AND asset_cost IS NOT NULL
  AND ltv IS NOT NULL
  AND branch_id IS NOT NULL
  AND supplier_id IS NOT NULL
  AND manufacturer_id IS NOT NULL
  AND pincode_id IS NOT NULL
  AND state_id IS NOT NULL
  AND employee_id IS NOT NULL
  AND mobile_flag IS NOT NULL
  AND aadhar_flag IS NOT NULL
  AND pan_flag IS NOT NULL
  AND voter_id_flag IS NOT NULL
  AND driving_flag IS NOT NULL
  AND passport_flag IS NOT NULL
  AND bureau_score IS NOT NULL
  AND pri_accounts IS NOT NULL
  AND pri_active_accounts IS NOT NULL
  AND pri_overdue_accounts IS NOT NULL
  AND pri_balance IS NOT NULL
  AND pri_sanctioned IS NOT NULL
  AND pri_disbursed IS NOT NULL
  AND sec_accounts IS NOT NULL
  AND sec_active_accounts IS NOT NULL
  AND sec_overdue_accounts IS NOT NULL
  AND sec_balance IS NOT NULL
  AND sec_sanctioned IS NOT NULL
  AND sec_disbursed IS NOT NULL
  AND pri_instalment IS NOT NULL
  AND sec_instalment IS NOT NULL
  AND new_accounts_6m IS NOT NULL
  AND delinquent_accounts_6m IS NOT NULL
  AND inquiries IS NOT NULL
  AND label IS NOT NULL
  AND bureau_description IN ('A-Very Low Risk','B-Very Low Risk','C-Very Low Risk','D-Very Low Risk','E-Low Risk','F-Low Risk','G-Low Risk','H-Medium Risk','I-Medium Risk','J-High Risk','K-High Risk','L-Very High Risk','M-Very High Risk','No Bureau History Available','Not Scored: More than 50 active Accounts found','Not Scored: No Activity seen on the customer (Inactive)','Not Scored: No Updates available in last 36 months','Not Scored: Not Enough Info available on the customer','Not Scored: Only a Guarantor','Not Scored: Sufficient History Not Available')
  AND (CASE WHEN regexp_full_match(date_of_birth, '[0-9]{2}-[0-9]{2}-[0-9]{2}') THEN try_strptime(date_of_birth, '%d-%m-%y')::DATE END) IS NOT NULL
  AND (CASE WHEN regexp_full_match(disbursal_date, '[0-9]{2}-[0-9]{2}-[0-9]{2}') THEN try_strptime(disbursal_date, '%d-%m-%y')::DATE END) IS NOT NULL
  AND len(regexp_extract_all(average_account_age, '[0-9]+')) >= 2
  AND len(regexp_extract_all(credit_history_length, '[0-9]+')) >= 2
  AND TRY_CAST(regexp_extract_all(average_account_age, '[0-9]+')[1] AS INTEGER) IS NOT NULL
  AND TRY_CAST(regexp_extract_all(average_account_age, '[0-9]+')[2] AS INTEGER) IS NOT NULL
  AND TRY_CAST(regexp_extract_all(credit_history_length, '[0-9]+')[1] AS INTEGER) IS NOT NULL
  AND TRY_CAST(regexp_extract_all(credit_history_length, '[0-9]+')[2] AS INTEGER) IS NOT NULL
