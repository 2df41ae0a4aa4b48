-- Pairs with absolute correlation above 0.8.
WITH la AS (SELECT DISTINCT * FROM loan_applications),
l AS (SELECT loan_id, column_name, value FROM (SELECT loan_id, disbursed_amount::DOUBLE AS disbursed_amount, asset_cost::DOUBLE AS asset_cost, ltv::DOUBLE AS ltv, branch_id::DOUBLE AS branch_id, supplier_id::DOUBLE AS supplier_id, manufacturer_id::DOUBLE AS manufacturer_id, pincode_id::DOUBLE AS pincode_id, state_id::DOUBLE AS state_id, employee_id::DOUBLE AS employee_id, mobile_flag::DOUBLE AS mobile_flag, aadhar_flag::DOUBLE AS aadhar_flag, pan_flag::DOUBLE AS pan_flag, voter_id_flag::DOUBLE AS voter_id_flag, driving_flag::DOUBLE AS driving_flag, passport_flag::DOUBLE AS passport_flag, bureau_score::DOUBLE AS bureau_score, pri_accounts::DOUBLE AS pri_accounts, pri_active_accounts::DOUBLE AS pri_active_accounts, pri_overdue_accounts::DOUBLE AS pri_overdue_accounts, pri_balance::DOUBLE AS pri_balance, pri_sanctioned::DOUBLE AS pri_sanctioned, pri_disbursed::DOUBLE AS pri_disbursed, sec_accounts::DOUBLE AS sec_accounts, sec_active_accounts::DOUBLE AS sec_active_accounts, sec_overdue_accounts::DOUBLE AS sec_overdue_accounts, sec_balance::DOUBLE AS sec_balance, sec_sanctioned::DOUBLE AS sec_sanctioned, sec_disbursed::DOUBLE AS sec_disbursed, pri_instalment::DOUBLE AS pri_instalment, sec_instalment::DOUBLE AS sec_instalment, new_accounts_6m::DOUBLE AS new_accounts_6m, delinquent_accounts_6m::DOUBLE AS delinquent_accounts_6m, inquiries::DOUBLE AS inquiries, label::DOUBLE AS label FROM la)
      UNPIVOT INCLUDE NULLS (value FOR column_name IN (disbursed_amount, asset_cost, ltv, branch_id, supplier_id, manufacturer_id, pincode_id, state_id, employee_id, mobile_flag, aadhar_flag, pan_flag, voter_id_flag, driving_flag, passport_flag, bureau_score, pri_accounts, pri_active_accounts, pri_overdue_accounts, pri_balance, pri_sanctioned, pri_disbursed, sec_accounts, sec_active_accounts, sec_overdue_accounts, sec_balance, sec_sanctioned, sec_disbursed, pri_instalment, sec_instalment, new_accounts_6m, delinquent_accounts_6m, inquiries, label))),
p AS (SELECT a.column_name AS column_a, b.column_name AS column_b, corr(a.value, b.value) AS correlation
      FROM l a JOIN l b ON a.loan_id = b.loan_id AND a.column_name <> b.column_name
      GROUP BY a.column_name, b.column_name)
SELECT column_a, column_b, CASE WHEN isnan(correlation) THEN NULL ELSE correlation END AS correlation FROM p WHERE NOT isnan(correlation) AND abs(correlation) > 0.8 AND column_a < column_b
