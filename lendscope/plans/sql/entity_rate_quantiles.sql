-- Deciles of default rate over entities with defaults.
WITH la AS (SELECT DISTINCT * FROM loan_applications),
p AS (SELECT 'branch_id' AS entity, branch_id AS entity_value, count(*)::BIGINT AS loans, sum(disbursed_amount)::DOUBLE AS total_amount, avg(disbursed_amount::DOUBLE) AS mean_amount, count(*) FILTER (WHERE label = 1)::BIGINT AS defaults, count(*) FILTER (WHERE label = 1) / count(*) AS default_rate FROM la WHERE branch_id IS NOT NULL GROUP BY branch_id UNION ALL SELECT 'supplier_id' AS entity, supplier_id AS entity_value, count(*)::BIGINT AS loans, sum(disbursed_amount)::DOUBLE AS total_amount, avg(disbursed_amount::DOUBLE) AS mean_amount, count(*) FILTER (WHERE label = 1)::BIGINT AS defaults, count(*) FILTER (WHERE label = 1) / count(*) AS default_rate FROM la WHERE supplier_id IS NOT NULL GROUP BY supplier_id UNION ALL SELECT 'manufacturer_id' AS entity, manufacturer_id AS entity_value, count(*)::BIGINT AS loans, sum(disbursed_amount)::DOUBLE AS total_amount, avg(disbursed_amount::DOUBLE) AS mean_amount, count(*) FILTER (WHERE label = 1)::BIGINT AS defaults, count(*) FILTER (WHERE label = 1) / count(*) AS default_rate FROM la WHERE manufacturer_id IS NOT NULL GROUP BY manufacturer_id UNION ALL SELECT 'pincode_id' AS entity, pincode_id AS entity_value, count(*)::BIGINT AS loans, sum(disbursed_amount)::DOUBLE AS total_amount, avg(disbursed_amount::DOUBLE) AS mean_amount, count(*) FILTER (WHERE label = 1)::BIGINT AS defaults, count(*) FILTER (WHERE label = 1) / count(*) AS default_rate FROM la WHERE pincode_id IS NOT NULL GROUP BY pincode_id UNION ALL SELECT 'state_id' AS entity, state_id AS entity_value, count(*)::BIGINT AS loans, sum(disbursed_amount)::DOUBLE AS total_amount, avg(disbursed_amount::DOUBLE) AS mean_amount, count(*) FILTER (WHERE label = 1)::BIGINT AS defaults, count(*) FILTER (WHERE label = 1) / count(*) AS default_rate FROM la WHERE state_id IS NOT NULL GROUP BY state_id UNION ALL SELECT 'employee_id' AS entity, employee_id AS entity_value, count(*)::BIGINT AS loans, sum(disbursed_amount)::DOUBLE AS total_amount, avg(disbursed_amount::DOUBLE) AS mean_amount, count(*) FILTER (WHERE label = 1)::BIGINT AS defaults, count(*) FILTER (WHERE label = 1) / count(*) AS default_rate FROM la WHERE employee_id IS NOT NULL GROUP BY employee_id)
SELECT entity, 0.0::DOUBLE AS p, quantile_cont(default_rate, 0.0) AS quantile FROM p WHERE default_rate > 0 GROUP BY entity UNION ALL SELECT entity, 0.1::DOUBLE AS p, quantile_cont(default_rate, 0.1) AS quantile FROM p WHERE default_rate > 0 GROUP BY entity UNION ALL SELECT entity, 0.2::DOUBLE AS p, quantile_cont(default_rate, 0.2) AS quantile FROM p WHERE default_rate > 0 GROUP BY entity UNION ALL SELECT entity, 0.3::DOUBLE AS p, quantile_cont(default_rate, 0.3) AS quantile FROM p WHERE default_rate > 0 GROUP BY entity UNION ALL SELECT entity, 0.4::DOUBLE AS p, quantile_cont(default_rate, 0.4) AS quantile FROM p WHERE default_rate > 0 GROUP BY entity UNION ALL SELECT entity, 0.5::DOUBLE AS p, quantile_cont(default_rate, 0.5) AS quantile FROM p WHERE default_rate > 0 GROUP BY entity UNION ALL SELECT entity, 0.6::DOUBLE AS p, quantile_cont(default_rate, 0.6) AS quantile FROM p WHERE default_rate > 0 GROUP BY entity UNION ALL SELECT entity, 0.7::DOUBLE AS p, quantile_cont(default_rate, 0.7) AS quantile FROM p WHERE default_rate > 0 GROUP BY entity UNION ALL SELECT entity, 0.8::DOUBLE AS p, quantile_cont(default_rate, 0.8) AS quantile FROM p WHERE default_rate > 0 GROUP BY entity UNION ALL SELECT entity, 0.9::DOUBLE AS p, quantile_cont(default_rate, 0.9) AS quantile FROM p WHERE default_rate > 0 GROUP BY entity UNION ALL SELECT entity, 1.0::DOUBLE AS p, quantile_cont(default_rate, 1.0) AS quantile FROM p WHERE default_rate > 0 GROUP BY entity
