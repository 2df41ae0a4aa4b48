-- Entity IDs replaced by tiers fitted on labelled loans; gaps get the most frequent tier.
WITH la AS (SELECT DISTINCT * FROM loan_applications), ls AS (SELECT DISTINCT * FROM loan_scoring),
p AS (SELECT 'branch_id' AS entity, branch_id AS entity_value, count(*)::BIGINT AS loans, sum(disbursed_amount)::DOUBLE AS total_amount, avg(disbursed_amount::DOUBLE) AS mean_amount, count(*) FILTER (WHERE label = 1)::BIGINT AS defaults, count(*) FILTER (WHERE label = 1) / count(*) AS default_rate FROM la WHERE branch_id IS NOT NULL GROUP BY branch_id UNION ALL SELECT 'supplier_id' AS entity, supplier_id AS entity_value, count(*)::BIGINT AS loans, sum(disbursed_amount)::DOUBLE AS total_amount, avg(disbursed_amount::DOUBLE) AS mean_amount, count(*) FILTER (WHERE label = 1)::BIGINT AS defaults, count(*) FILTER (WHERE label = 1) / count(*) AS default_rate FROM la WHERE supplier_id IS NOT NULL GROUP BY supplier_id UNION ALL SELECT 'manufacturer_id' AS entity, manufacturer_id AS entity_value, count(*)::BIGINT AS loans, sum(disbursed_amount)::DOUBLE AS total_amount, avg(disbursed_amount::DOUBLE) AS mean_amount, count(*) FILTER (WHERE label = 1)::BIGINT AS defaults, count(*) FILTER (WHERE label = 1) / count(*) AS default_rate FROM la WHERE manufacturer_id IS NOT NULL GROUP BY manufacturer_id UNION ALL SELECT 'pincode_id' AS entity, pincode_id AS entity_value, count(*)::BIGINT AS loans, sum(disbursed_amount)::DOUBLE AS total_amount, avg(disbursed_amount::DOUBLE) AS mean_amount, count(*) FILTER (WHERE label = 1)::BIGINT AS defaults, count(*) FILTER (WHERE label = 1) / count(*) AS default_rate FROM la WHERE pincode_id IS NOT NULL GROUP BY pincode_id UNION ALL SELECT 'state_id' AS entity, state_id AS entity_value, count(*)::BIGINT AS loans, sum(disbursed_amount)::DOUBLE AS total_amount, avg(disbursed_amount::DOUBLE) AS mean_amount, count(*) FILTER (WHERE label = 1)::BIGINT AS defaults, count(*) FILTER (WHERE label = 1) / count(*) AS default_rate FROM la WHERE state_id IS NOT NULL GROUP BY state_id UNION ALL SELECT 'employee_id' AS entity, employee_id AS entity_value, count(*)::BIGINT AS loans, sum(disbursed_amount)::DOUBLE AS total_amount, avg(disbursed_amount::DOUBLE) AS mean_amount, count(*) FILTER (WHERE label = 1)::BIGINT AS defaults, count(*) FILTER (WHERE label = 1) / count(*) AS default_rate FROM la WHERE employee_id IS NOT NULL GROUP BY employee_id),
e AS (SELECT entity, quantile_cont(default_rate::DOUBLE, 0.3333333333333333) AS rate_tier_q1, quantile_cont(default_rate::DOUBLE, 0.6666666666666666) AS rate_tier_q2, quantile_cont(loans::DOUBLE, 0.3333333333333333) AS volume_tier_q1, quantile_cont(loans::DOUBLE, 0.6666666666666666) AS volume_tier_q2, quantile_cont(mean_amount::DOUBLE, 0.3333333333333333) AS amount_tier_q1, quantile_cont(mean_amount::DOUBLE, 0.6666666666666666) AS amount_tier_q2 FROM p GROUP BY entity),
t AS (SELECT p.entity, p.entity_value, CASE WHEN default_rate <= rate_tier_q1 THEN 'Low' WHEN default_rate <= rate_tier_q2 THEN 'Med' WHEN default_rate IS NOT NULL THEN 'High' END AS rate_tier, CASE WHEN loans <= volume_tier_q1 THEN 'Low' WHEN loans <= volume_tier_q2 THEN 'Med' WHEN loans IS NOT NULL THEN 'High' END AS volume_tier, CASE WHEN mean_amount <= amount_tier_q1 THEN 'Low' WHEN mean_amount <= amount_tier_q2 THEN 'Med' WHEN mean_amount IS NOT NULL THEN 'High' END AS amount_tier FROM p JOIN e USING (entity)),
u AS (SELECT loan_id, branch_id, supplier_id, manufacturer_id, pincode_id, state_id, employee_id FROM la UNION ALL SELECT loan_id, branch_id, supplier_id, manufacturer_id, pincode_id, state_id, employee_id FROM ls),
j AS (SELECT u.loan_id, t_branch.rate_tier AS branch_rate_tier, t_branch.volume_tier AS branch_volume_tier, t_branch.amount_tier AS branch_amount_tier, t_supplier.rate_tier AS supplier_rate_tier, t_supplier.volume_tier AS supplier_volume_tier, t_supplier.amount_tier AS supplier_amount_tier, t_manufacturer.rate_tier AS manufacturer_rate_tier, t_manufacturer.volume_tier AS manufacturer_volume_tier, t_manufacturer.amount_tier AS manufacturer_amount_tier, t_pincode.rate_tier AS pincode_rate_tier, t_pincode.volume_tier AS pincode_volume_tier, t_pincode.amount_tier AS pincode_amount_tier, t_state.rate_tier AS state_rate_tier, t_state.volume_tier AS state_volume_tier, t_state.amount_tier AS state_amount_tier, t_employee.rate_tier AS employee_rate_tier, t_employee.volume_tier AS employee_volume_tier, t_employee.amount_tier AS employee_amount_tier FROM u LEFT JOIN (SELECT * FROM t WHERE entity = 'branch_id') t_branch ON u.branch_id = t_branch.entity_value LEFT JOIN (SELECT * FROM t WHERE entity = 'supplier_id') t_supplier ON u.supplier_id = t_supplier.entity_value LEFT JOIN (SELECT * FROM t WHERE entity = 'manufacturer_id') t_manufacturer ON u.manufacturer_id = t_manufacturer.entity_value LEFT JOIN (SELECT * FROM t WHERE entity = 'pincode_id') t_pincode ON u.pincode_id = t_pincode.entity_value LEFT JOIN (SELECT * FROM t WHERE entity = 'state_id') t_state ON u.state_id = t_state.entity_value LEFT JOIN (SELECT * FROM t WHERE entity = 'employee_id') t_employee ON u.employee_id = t_employee.entity_value),
m AS (SELECT (SELECT v FROM (SELECT branch_rate_tier AS v, count(*) AS k FROM j WHERE branch_rate_tier IS NOT NULL GROUP BY 1) ORDER BY k DESC, v LIMIT 1) AS branch_rate_tier, (SELECT v FROM (SELECT branch_volume_tier AS v, count(*) AS k FROM j WHERE branch_volume_tier IS NOT NULL GROUP BY 1) ORDER BY k DESC, v LIMIT 1) AS branch_volume_tier, (SELECT v FROM (SELECT branch_amount_tier AS v, count(*) AS k FROM j WHERE branch_amount_tier IS NOT NULL GROUP BY 1) ORDER BY k DESC, v LIMIT 1) AS branch_amount_tier, (SELECT v FROM (SELECT supplier_rate_tier AS v, count(*) AS k FROM j WHERE supplier_rate_tier IS NOT NULL GROUP BY 1) ORDER BY k DESC, v LIMIT 1) AS supplier_rate_tier, (SELECT v FROM (SELECT supplier_volume_tier AS v, count(*) AS k FROM j WHERE supplier_volume_tier IS NOT NULL GROUP BY 1) ORDER BY k DESC, v LIMIT 1) AS supplier_volume_tier, (SELECT v FROM (SELECT supplier_amount_tier AS v, count(*) AS k FROM j WHERE supplier_amount_tier IS NOT NULL GROUP BY 1) ORDER BY k DESC, v LIMIT 1) AS supplier_amount_tier, (SELECT v FROM (SELECT manufacturer_rate_tier AS v, count(*) AS k FROM j WHERE manufacturer_rate_tier IS NOT NULL GROUP BY 1) ORDER BY k DESC, v LIMIT 1) AS manufacturer_rate_tier, (SELECT v FROM (SELECT manufacturer_volume_tier AS v, count(*) AS k FROM j WHERE manufacturer_volume_tier IS NOT NULL GROUP BY 1) ORDER BY k DESC, v LIMIT 1) AS manufacturer_volume_tier, (SELECT v FROM (SELECT manufacturer_amount_tier AS v, count(*) AS k FROM j WHERE manufacturer_amount_tier IS NOT NULL GROUP BY 1) ORDER BY k DESC, v LIMIT 1) AS manufacturer_amount_tier, (SELECT v FROM (SELECT pincode_rate_tier AS v, count(*) AS k FROM j WHERE pincode_rate_tier IS NOT NULL GROUP BY 1) ORDER BY k DESC, v LIMIT 1) AS pincode_rate_tier, (SELECT v FROM (SELECT pincode_volume_tier AS v, count(*) AS k FROM j WHERE pincode_volume_tier IS NOT NULL GROUP BY 1) ORDER BY k DESC, v LIMIT 1) AS pincode_volume_tier, (SELECT v FROM (SELECT pincode_amount_tier AS v, count(*) AS k FROM j WHERE pincode_amount_tier IS NOT NULL GROUP BY 1) ORDER BY k DESC, v LIMIT 1) AS pincode_amount_tier, (SELECT v FROM (SELECT state_rate_tier AS v, count(*) AS k FROM j WHERE state_rate_tier IS NOT NULL GROUP BY 1) ORDER BY k DESC, v LIMIT 1) AS state_rate_tier, (SELECT v FROM (SELECT state_volume_tier AS v, count(*) AS k FROM j WHERE state_volume_tier IS NOT NULL GROUP BY 1) ORDER BY k DESC, v LIMIT 1) AS state_volume_tier, (SELECT v FROM (SELECT state_amount_tier AS v, count(*) AS k FROM j WHERE state_amount_tier IS NOT NULL GROUP BY 1) ORDER BY k DESC, v LIMIT 1) AS state_amount_tier, (SELECT v FROM (SELECT employee_rate_tier AS v, count(*) AS k FROM j WHERE employee_rate_tier IS NOT NULL GROUP BY 1) ORDER BY k DESC, v LIMIT 1) AS employee_rate_tier, (SELECT v FROM (SELECT employee_volume_tier AS v, count(*) AS k FROM j WHERE employee_volume_tier IS NOT NULL GROUP BY 1) ORDER BY k DESC, v LIMIT 1) AS employee_volume_tier, (SELECT v FROM (SELECT employee_amount_tier AS v, count(*) AS k FROM j WHERE employee_amount_tier IS NOT NULL GROUP BY 1) ORDER BY k DESC, v LIMIT 1) AS employee_amount_tier)
SELECT j.loan_id, coalesce(j.branch_rate_tier, m.branch_rate_tier) AS branch_rate_tier, coalesce(j.branch_volume_tier, m.branch_volume_tier) AS branch_volume_tier, coalesce(j.branch_amount_tier, m.branch_amount_tier) AS branch_amount_tier, coalesce(j.supplier_rate_tier, m.supplier_rate_tier) AS supplier_rate_tier, coalesce(j.supplier_volume_tier, m.supplier_volume_tier) AS supplier_volume_tier, coalesce(j.supplier_amount_tier, m.supplier_amount_tier) AS supplier_amount_tier, coalesce(j.manufacturer_rate_tier, m.manufacturer_rate_tier) AS manufacturer_rate_tier, coalesce(j.manufacturer_volume_tier, m.manufacturer_volume_tier) AS manufacturer_volume_tier, coalesce(j.manufacturer_amount_tier, m.manufacturer_amount_tier) AS manufacturer_amount_tier, coalesce(j.pincode_rate_tier, m.pincode_rate_tier) AS pincode_rate_tier, coalesce(j.pincode_volume_tier, m.pincode_volume_tier) AS pincode_volume_tier, coalesce(j.pincode_amount_tier, m.pincode_amount_tier) AS pincode_amount_tier, coalesce(j.state_rate_tier, m.state_rate_tier) AS state_rate_tier, coalesce(j.state_volume_tier, m.state_volume_tier) AS state_volume_tier, coalesce(j.state_amount_tier, m.state_amount_tier) AS state_amount_tier, coalesce(j.employee_rate_tier, m.employee_rate_tier) AS employee_rate_tier, coalesce(j.employee_volume_tier, m.employee_volume_tier) AS employee_volume_tier, coalesce(j.employee_amount_tier, m.employee_amount_tier) AS employee_amount_tier FROM j, m
