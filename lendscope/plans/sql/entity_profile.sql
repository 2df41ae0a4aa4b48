-- Labelled loans, amounts and default rate per entity.
WITH la AS (SELECT DISTINCT * FROM loan_applications),
p AS (SELECT 'branch_id' AS entity, branch_id AS entity_value, count(*)::BIGINT AS loans, sum(disbursed_amount)::DOUBLE AS total_amount, avg(disbursed_amount::DOUBLE) AS mean_amount, count(*) FILTER (WHERE label = 1)::BIGINT AS defaults, count(*) FILTER (WHERE label = 1) / count(*) AS default_rate FROM la WHERE branch_id IS NOT NULL GROUP BY branch_id UNION ALL SELECT 'supplier_id' AS entity, supplier_id AS entity_value, count(*)::BIGINT AS loans, sum(disbursed_amount)::DOUBLE AS total_amount, avg(disbursed_amount::DOUBLE) AS mean_amount, count(*) FILTER (WHERE label = 1)::BIGINT AS defaults, count(*) FILTER (WHERE label = 1) / count(*) AS default_rate FROM la WHERE supplier_id IS NOT NULL GROUP BY supplier_id UNION ALL SELECT 'manufacturer_id' AS entity, manufacturer_id AS entity_value, count(*)::BIGINT AS loans, sum(disbursed_amount)::DOUBLE AS total_amount, avg(disbursed_amount::DOUBLE) AS mean_amount, count(*) FILTER (WHERE label = 1)::BIGINT AS defaults, count(*) FILTER (WHERE label = 1) / count(*) AS default_rate FROM la WHERE manufacturer_id IS NOT NULL GROUP BY manufacturer_id UNION ALL SELECT 'pincode_id' AS entity, pincode_id AS entity_value, count(*)::BIGINT AS loans, sum(disbursed_amount)::DOUBLE AS total_amount, avg(disbursed_amount::DOUBLE) AS mean_amount, count(*) FILTER (WHERE label = 1)::BIGINT AS defaults, count(*) FILTER (WHERE label = 1) / count(*) AS default_rate FROM la WHERE pincode_id IS NOT NULL GROUP BY pincode_id UNION ALL SELECT 'state_id' AS entity, state_id AS entity_value, count(*)::BIGINT AS loans, sum(disbursed_amount)::DOUBLE AS total_amount, avg(disbursed_amount::DOUBLE) AS mean_amount, count(*) FILTER (WHERE label = 1)::BIGINT AS defaults, count(*) FILTER (WHERE label = 1) / count(*) AS default_rate FROM la WHERE state_id IS NOT NULL GROUP BY state_id UNION ALL SELECT 'employee_id' AS entity, employee_id AS entity_value, count(*)::BIGINT AS loans, sum(disbursed_amount)::DOUBLE AS total_amount, avg(disbursed_amount::DOUBLE) AS mean_amount, count(*) FILTER (WHERE label = 1)::BIGINT AS defaults, count(*) FILTER (WHERE label = 1) / count(*) AS default_rate FROM la WHERE employee_id IS NOT NULL GROUP BY employee_id)
SELECT * FROM p
