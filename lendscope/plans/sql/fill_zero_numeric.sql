-- Missing numeric cells set to 0, long form.
WITH la AS (SELECT DISTINCT * FROM loan_applications)
SELECT loan_id, column_name, value FROM (
  SELECT loan_id, 'disbursed_amount' AS column_name, coalesce(disbursed_amount::DOUBLE, 0.0) AS value FROM la
  UNION ALL
  SELECT loan_id, 'asset_cost' AS column_name, coalesce(asset_cost::DOUBLE, 0.0) AS value FROM la
  UNION ALL
  SELECT loan_id, 'ltv' AS column_name, coalesce(ltv::DOUBLE, 0.0) AS value FROM la
  UNION ALL
  SELECT loan_id, 'branch_id' AS column_name, coalesce(branch_id::DOUBLE, 0.0) AS value FROM la
  UNION ALL
  SELECT loan_id, 'supplier_id' AS column_name, coalesce(supplier_id::DOUBLE, 0.0) AS value FROM la
  UNION ALL
  SELECT loan_id, 'manufacturer_id' AS column_name, coalesce(manufacturer_id::DOUBLE, 0.0) AS value FROM la
  UNION ALL
  SELECT loan_id, 'pincode_id' AS column_name, coalesce(pincode_id::DOUBLE, 0.0) AS value FROM la
  UNION ALL
  SELECT loan_id, 'state_id' AS column_name, coalesce(state_id::DOUBLE, 0.0) AS value FROM la
  UNION ALL
  SELECT loan_id, 'employee_id' AS column_name, coalesce(employee_id::DOUBLE, 0.0) AS value FROM la
  UNION ALL
  SELECT loan_id, 'mobile_flag' AS column_name, coalesce(mobile_flag::DOUBLE, 0.0) AS value FROM la
  UNION ALL
  SELECT loan_id, 'aadhar_flag' AS column_name, coalesce(aadhar_flag::DOUBLE, 0.0) AS value FROM la
  UNION ALL
  SELECT loan_id, 'pan_flag' AS column_name, coalesce(pan_flag::DOUBLE, 0.0) AS value FROM la
  UNION ALL
  SELECT loan_id, 'voter_id_flag' AS column_name, coalesce(voter_id_flag::DOUBLE, 0.0) AS value FROM la
  UNION ALL
  SELECT loan_id, 'driving_flag' AS column_name, coalesce(driving_flag::DOUBLE, 0.0) AS value FROM la
  UNION ALL
  SELECT loan_id, 'passport_flag' AS column_name, coalesce(passport_flag::DOUBLE, 0.0) AS value FROM la
  UNION ALL
  SELECT loan_id, 'bureau_score' AS column_name, coalesce(bureau_score::DOUBLE, 0.0) AS value FROM la
  UNION ALL
  SELECT loan_id, 'pri_accounts' AS column_name, coalesce(pri_accounts::DOUBLE, 0.0) AS value FROM la
  UNION ALL
  SELECT loan_id, 'pri_active_accounts' AS column_name, coalesce(pri_active_accounts::DOUBLE, 0.0) AS value FROM la
  UNION ALL
  SELECT loan_id, 'pri_overdue_accounts' AS column_name, coalesce(pri_overdue_accounts::DOUBLE, 0.0) AS value FROM la
  UNION ALL
  SELECT loan_id, 'pri_balance' AS column_name, coalesce(pri_balance::DOUBLE, 0.0) AS value FROM la
  UNION ALL
  SELECT loan_id, 'pri_sanctioned' AS column_name, coalesce(pri_sanctioned::DOUBLE, 0.0) AS value FROM la
  UNION ALL
  SELECT loan_id, 'pri_disbursed' AS column_name, coalesce(pri_disbursed::DOUBLE, 0.0) AS value FROM la
  UNION ALL
  SELECT loan_id, 'sec_accounts' AS column_name, coalesce(sec_accounts::DOUBLE, 0.0) AS value FROM la
  UNION ALL
  SELECT loan_id, 'sec_active_accounts' AS column_name, coalesce(sec_active_accounts::DOUBLE, 0.0) AS value FROM la
  UNION ALL
  SELECT loan_id, 'sec_overdue_accounts' AS column_name, coalesce(sec_overdue_accounts::DOUBLE, 0.0) AS value FROM la
  UNION ALL
  SELECT loan_id, 'sec_balance' AS column_name, coalesce(sec_balance::DOUBLE, 0.0) AS value FROM la
  UNION ALL
  SELECT loan_id, 'sec_sanctioned' AS column_name, coalesce(sec_sanctioned::DOUBLE, 0.0) AS value FROM la
  UNION ALL
  SELECT loan_id, 'sec_disbursed' AS column_name, coalesce(sec_disbursed::DOUBLE, 0.0) AS value FROM la
  UNION ALL
  SELECT loan_id, 'pri_instalment' AS column_name, coalesce(pri_instalment::DOUBLE, 0.0) AS value FROM la
  UNION ALL
  SELECT loan_id, 'sec_instalment' AS column_name, coalesce(sec_instalment::DOUBLE, 0.0) AS value FROM la
  UNION ALL
  SELECT loan_id, 'new_accounts_6m' AS column_name, coalesce(new_accounts_6m::DOUBLE, 0.0) AS value FROM la
  UNION ALL
  SELECT loan_id, 'delinquent_accounts_6m' AS column_name, coalesce(delinquent_accounts_6m::DOUBLE, 0.0) AS value FROM la
  UNION ALL
  SELECT loan_id, 'inquiries' AS column_name, coalesce(inquiries::DOUBLE, 0.0) AS value FROM la
  UNION ALL
  SELECT loan_id, 'label' AS column_name, coalesce(label::DOUBLE, 0.0) AS value FROM la
)
