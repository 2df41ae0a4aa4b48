-- Entity IDs replaced by labelled loan count and default rate.
WITH la AS (SELECT DISTINCT * FROM loan_applications), ls AS (SELECT DISTINCT * FROM loan_scoring),
p AS (SELECT 'branch_id' AS entity, branch_id AS entity_value, count(*)::BIGINT AS loans, sum(disbursed_amount)::DOUBLE AS total_amount, avg(disbursed_amount::DOUBLE) AS mean_amount, count(*) FILTER (WHERE label = 1)::BIGINT AS defaults, count(*) FILTER (WHERE label = 1) / count(*) AS default_rate FROM la WHERE branch_id IS NOT NULL GROUP BY branch_id UNION ALL SELECT 'supplier_id' AS entity, supplier_id AS entity_value, count(*)::BIGINT AS loans, sum(disbursed_amount)::DOUBLE AS total_amount, avg(disbursed_amount::DOUBLE) AS mean_amount, count(*) FILTER (WHERE label = 1)::BIGINT AS defaults, count(*) FILTER (WHERE label = 1) / count(*) AS default_rate FROM la WHERE supplier_id IS NOT NULL GROUP BY supplier_id UNION ALL SELECT 'manufacturer_id' AS entity, manufacturer_id AS entity_value, count(*)::BIGINT AS loans, sum(disbursed_amount)::DOUBLE AS total_amount, avg(disbursed_amount::DOUBLE) AS mean_amount, count(*) FILTER (WHERE label = 1)::BIGINT AS defaults, count(*) FILTER (WHERE label = 1) / count(*) AS default_rate FROM la WHERE manufacturer_id IS NOT NULL GROUP BY manufacturer_id UNION ALL SELECT 'pincode_id' AS entity, pincode_id AS entity_value, count(*)::BIGINT AS loans, sum(disbursed_amount)::DOUBLE AS total_amount, avg(disbursed_amount::DOUBLE) AS mean_amount, count(*) FILTER (WHERE label = 1)::BIGINT AS defaults, count(*) FILTER (WHERE label = 1) / count(*) AS default_rate FROM la WHERE pincode_id IS NOT NULL GROUP BY pincode_id UNION ALL SELECT 'state_id' AS entity, state_id AS entity_value, count(*)::BIGINT AS loans, sum(disbursed_amount)::DOUBLE AS total_amount, avg(disbursed_amount::DOUBLE) AS mean_amount, count(*) FILTER (WHERE label = 1)::BIGINT AS defaults, count(*) FILTER (WHERE label = 1) / count(*) AS default_rate FROM la WHERE state_id IS NOT NULL GROUP BY state_id UNION ALL SELECT 'employee_id' AS entity, employee_id AS entity_value, count(*)::BIGINT AS loans, sum(disbursed_amount)::DOUBLE AS total_amount, avg(disbursed_amount::DOUBLE) AS mean_amount, count(*) FILTER (WHERE label = 1)::BIGINT AS defaults, count(*) FILTER (WHERE label = 1) / count(*) AS default_rate FROM la WHERE employee_id IS NOT NULL GROUP BY employee_id),
u AS (SELECT loan_id, branch_id, supplier_id, manufacturer_id, pincode_id, state_id, employee_id FROM la UNION ALL SELECT loan_id, branch_id, supplier_id, manufacturer_id, pincode_id, state_id, employee_id FROM ls)
SELECT u.loan_id, coalesce(p_branch.loans, 0)::BIGINT AS branch_loans, p_branch.default_rate AS branch_default_rate, coalesce(p_supplier.loans, 0)::BIGINT AS supplier_loans, p_supplier.default_rate AS supplier_default_rate, coalesce(p_pincode.loans, 0)::BIGINT AS pincode_loans, p_pincode.default_rate AS pincode_default_rate, coalesce(p_state.loans, 0)::BIGINT AS state_loans, p_state.default_rate AS state_default_rate, coalesce(p_employee.loans, 0)::BIGINT AS employee_loans, p_employee.default_rate AS employee_default_rate
FROM u LEFT JOIN (SELECT * FROM p WHERE entity = 'branch_id') p_branch ON u.branch_id = p_branch.entity_value LEFT JOIN (SELECT * FROM p WHERE entity = 'supplier_id') p_supplier ON u.supplier_id = p_supplier.entity_value LEFT JOIN (SELECT * FROM p WHERE entity = 'pincode_id') p_pincode ON u.pincode_id = p_pincode.entity_value LEFT JOIN (SELECT * FROM p WHERE entity = 'state_id') p_state ON u.state_id = p_state.entity_value LEFT JOIN (SELECT * FROM p WHERE entity = 'employee_id') p_employee ON u.employee_id = p_employee.entity_value
