-- over: pol
SELECT purchase_contract_id, max(purchase_contract_number) AS purchase_contract_number,
       max(supplier_name) AS supplier_name, count(*) AS lines,
       CAST(sum(ordered_meters) AS DECIMAL(28,4)) AS ordered_meters,
       CAST(sum(received_meters) AS DECIMAL(28,4)) AS received_meters,
       CAST(sum(pending_meters) AS DECIMAL(28,4)) AS pending_meters,
       count(*) FILTER (WHERE is_overdue = 1) AS overdue_lines,
       count(*) FILTER (WHERE is_active = 1) AS active_lines,
       min(order_due_date) AS first_due, max(order_due_date) AS last_due
FROM pol GROUP BY purchase_contract_id
