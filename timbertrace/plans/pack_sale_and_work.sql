-- over: packs
SELECT product_id, processing_work_received, processing_step_used, work_in_number, work_in_status, work_in_archived, sales_contract_id, sales_contract_number, sales_order_number, customer_id, customer_name, sales_delivery_id, sales_delivery_due, sales_delivery_number, stock_account_id, stock_name, product_comment, product_created_at, product_modified_at, purchase_invoice_id, purchase_invoice_row_id
FROM packs
