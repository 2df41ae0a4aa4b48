-- Default rate of the pincode times that of the employee.
WITH la AS (SELECT DISTINCT loan_id, pincode_id, employee_id, label FROM loan_applications),
p AS (SELECT pincode_id, count(*) FILTER (WHERE label = 1) / count(*) AS rate FROM la GROUP BY 1),
e AS (SELECT employee_id, count(*) FILTER (WHERE label = 1) / count(*) AS rate FROM la GROUP BY 1),
loans AS (SELECT loan_id, pincode_id, employee_id FROM la
          UNION ALL SELECT DISTINCT loan_id, pincode_id, employee_id FROM loan_scoring)
SELECT loan_id, p.rate * e.rate AS rate_interaction FROM loans LEFT JOIN p USING (pincode_id) LEFT JOIN e USING (employee_id)
