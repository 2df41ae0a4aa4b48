-- Numeric columns centred and scaled by the sample deviation, long form.
WITH la AS (SELECT DISTINCT * FROM loan_applications),
lg AS (SELECT loan_id, 'disbursed_amount' AS column_name, disbursed_amount::DOUBLE AS value FROM la UNION ALL SELECT loan_id, 'asset_cost' AS column_name, asset_cost::DOUBLE AS value FROM la UNION ALL SELECT loan_id, 'ltv' AS column_name, ltv::DOUBLE AS value FROM la UNION ALL SELECT loan_id, 'branch_id' AS column_name, branch_id::DOUBLE AS value FROM la UNION ALL SELECT loan_id, 'supplier_id' AS column_name, supplier_id::DOUBLE AS value FROM la UNION ALL SELECT loan_id, 'manufacturer_id' AS column_name, manufacturer_id::DOUBLE AS value FROM la UNION ALL SELECT loan_id, 'pincode_id' AS column_name, pincode_id::DOUBLE AS value FROM la UNION ALL SELECT loan_id, 'state_id' AS column_name, state_id::DOUBLE AS value FROM la UNION ALL SELECT loan_id, 'employee_id' AS column_name, employee_id::DOUBLE AS value FROM la UNION ALL SELECT loan_id, 'mobile_flag' AS column_name, mobile_flag::DOUBLE AS value FROM la UNION ALL SELECT loan_id, 'aadhar_flag' AS column_name, aadhar_flag::DOUBLE AS value FROM la UNION ALL SELECT loan_id, 'pan_flag' AS column_name, pan_flag::DOUBLE AS value FROM la UNION ALL SELECT loan_id, 'voter_id_flag' AS column_name, voter_id_flag::DOUBLE AS value FROM la UNION ALL SELECT loan_id, 'driving_flag' AS column_name, driving_flag::DOUBLE AS value FROM la UNION ALL SELECT loan_id, 'passport_flag' AS column_name, passport_flag::DOUBLE AS value FROM la UNION ALL SELECT loan_id, 'bureau_score' AS column_name, bureau_score::DOUBLE AS value FROM la UNION ALL SELECT loan_id, 'pri_accounts' AS column_name, pri_accounts::DOUBLE AS value FROM la UNION ALL SELECT loan_id, 'pri_active_accounts' AS column_name, pri_active_accounts::DOUBLE AS value FROM la UNION ALL SELECT loan_id, 'pri_overdue_accounts' AS column_name, pri_overdue_accounts::DOUBLE AS value FROM la UNION ALL SELECT loan_id, 'pri_balance' AS column_name, pri_balance::DOUBLE AS value FROM la UNION ALL SELECT loan_id, 'pri_sanctioned' AS column_name, pri_sanctioned::DOUBLE AS value FROM la UNION ALL SELECT loan_id, 'pri_disbursed' AS column_name, pri_disbursed::DOUBLE AS value FROM la UNION ALL SELECT loan_id, 'sec_accounts' AS column_name, sec_accounts::DOUBLE AS value FROM la UNION ALL SELECT loan_id, 'sec_active_accounts' AS column_name, sec_active_accounts::DOUBLE AS value FROM la UNION ALL SELECT loan_id, 'sec_overdue_accounts' AS column_name, sec_overdue_accounts::DOUBLE AS value FROM la UNION ALL SELECT loan_id, 'sec_balance' AS column_name, sec_balance::DOUBLE AS value FROM la UNION ALL SELECT loan_id, 'sec_sanctioned' AS column_name, sec_sanctioned::DOUBLE AS value FROM la UNION ALL SELECT loan_id, 'sec_disbursed' AS column_name, sec_disbursed::DOUBLE AS value FROM la UNION ALL SELECT loan_id, 'pri_instalment' AS column_name, pri_instalment::DOUBLE AS value FROM la UNION ALL SELECT loan_id, 'sec_instalment' AS column_name, sec_instalment::DOUBLE AS value FROM la UNION ALL SELECT loan_id, 'new_accounts_6m' AS column_name, new_accounts_6m::DOUBLE AS value FROM la UNION ALL SELECT loan_id, 'delinquent_accounts_6m' AS column_name, delinquent_accounts_6m::DOUBLE AS value FROM la UNION ALL SELECT loan_id, 'inquiries' AS column_name, inquiries::DOUBLE AS value FROM la),
m AS (SELECT column_name, avg(value) AS mu, stddev_samp(value) AS sd FROM lg GROUP BY column_name)
SELECT loan_id, column_name, CASE WHEN sd > 0 THEN (value - mu) / sd END AS value FROM lg JOIN m USING (column_name)
