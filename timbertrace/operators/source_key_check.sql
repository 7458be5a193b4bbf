SELECT 'account' AS table_name, 'id' AS key_column, (SELECT count(*) FROM account) AS row_count, (SELECT count(*) FROM account WHERE id IS NULL) AS null_keys, (SELECT count(*) FROM (SELECT id FROM account WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1)) AS duplicate_keys
UNION ALL
SELECT 'code_value' AS table_name, 'id' AS key_column, (SELECT count(*) FROM code_value) AS row_count, (SELECT count(*) FROM code_value WHERE id IS NULL) AS null_keys, (SELECT count(*) FROM (SELECT id FROM code_value WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1)) AS duplicate_keys
UNION ALL
SELECT 'contract' AS table_name, 'id' AS key_column, (SELECT count(*) FROM contract) AS row_count, (SELECT count(*) FROM contract WHERE id IS NULL) AS null_keys, (SELECT count(*) FROM (SELECT id FROM contract WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1)) AS duplicate_keys
UNION ALL
SELECT 'contract_goods' AS table_name, 'id' AS key_column, (SELECT count(*) FROM contract_goods) AS row_count, (SELECT count(*) FROM contract_goods WHERE id IS NULL) AS null_keys, (SELECT count(*) FROM (SELECT id FROM contract_goods WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1)) AS duplicate_keys
UNION ALL
SELECT 'contract_delivery' AS table_name, 'id' AS key_column, (SELECT count(*) FROM contract_delivery) AS row_count, (SELECT count(*) FROM contract_delivery WHERE id IS NULL) AS null_keys, (SELECT count(*) FROM (SELECT id FROM contract_delivery WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1)) AS duplicate_keys
UNION ALL
SELECT 'delivery_fill' AS table_name, 'contract_delivery_id' AS key_column, (SELECT count(*) FROM delivery_fill) AS row_count, (SELECT count(*) FROM delivery_fill WHERE contract_delivery_id IS NULL) AS null_keys, (SELECT count(*) FROM (SELECT contract_delivery_id FROM delivery_fill WHERE contract_delivery_id IS NOT NULL GROUP BY contract_delivery_id HAVING count(*) > 1)) AS duplicate_keys
UNION ALL
SELECT 'purchase_waybill' AS table_name, 'id' AS key_column, (SELECT count(*) FROM purchase_waybill) AS row_count, (SELECT count(*) FROM purchase_waybill WHERE id IS NULL) AS null_keys, (SELECT count(*) FROM (SELECT id FROM purchase_waybill WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1)) AS duplicate_keys
UNION ALL
SELECT 'product' AS table_name, 'id' AS key_column, (SELECT count(*) FROM product) AS row_count, (SELECT count(*) FROM product WHERE id IS NULL) AS null_keys, (SELECT count(*) FROM (SELECT id FROM product WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1)) AS duplicate_keys
UNION ALL
SELECT 'processing_work' AS table_name, 'id' AS key_column, (SELECT count(*) FROM processing_work) AS row_count, (SELECT count(*) FROM processing_work WHERE id IS NULL) AS null_keys, (SELECT count(*) FROM (SELECT id FROM processing_work WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1)) AS duplicate_keys
UNION ALL
SELECT 'product_log' AS table_name, 'id' AS key_column, (SELECT count(*) FROM product_log) AS row_count, (SELECT count(*) FROM product_log WHERE id IS NULL) AS null_keys, (SELECT count(*) FROM (SELECT id FROM product_log WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1)) AS duplicate_keys
