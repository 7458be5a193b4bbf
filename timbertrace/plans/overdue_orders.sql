-- over: pol
SELECT order_line_id, purchase_contract_number, supplier_name, article_group, article_name,
       species_name, height, width, length, order_due_date, days_since_due, ordered_packs,
       received_packs, pending_packs, fulfillment_pct, order_comment
FROM pol WHERE is_overdue = 1
