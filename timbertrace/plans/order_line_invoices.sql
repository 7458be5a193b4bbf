-- over: pol
SELECT order_line_id, invoice_count, first_invoice_date, last_invoice_date
FROM pol
