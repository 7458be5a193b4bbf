SELECT 'contract' AS table_name, 'user_id_trader' AS column_name, count(user_id_trader) AS non_null_rows, count(user_id_trader) FILTER (WHERE user_id_trader NOT IN (SELECT id FROM code_value WHERE kind = 'user')) AS unmatched_rows, count(DISTINCT user_id_trader) FILTER (WHERE user_id_trader NOT IN (SELECT id FROM code_value WHERE kind = 'user')) AS unmatched_ids FROM contract
UNION ALL
SELECT 'contract' AS table_name, 'user_id_trader_seller' AS column_name, count(user_id_trader_seller) AS non_null_rows, count(user_id_trader_seller) FILTER (WHERE user_id_trader_seller NOT IN (SELECT id FROM code_value WHERE kind = 'user')) AS unmatched_rows, count(DISTINCT user_id_trader_seller) FILTER (WHERE user_id_trader_seller NOT IN (SELECT id FROM code_value WHERE kind = 'user')) AS unmatched_ids FROM contract
UNION ALL
SELECT 'contract' AS table_name, 'payment_condition_id' AS column_name, count(payment_condition_id) AS non_null_rows, count(payment_condition_id) FILTER (WHERE payment_condition_id NOT IN (SELECT id FROM code_value WHERE kind = 'payment_condition')) AS unmatched_rows, count(DISTINCT payment_condition_id) FILTER (WHERE payment_condition_id NOT IN (SELECT id FROM code_value WHERE kind = 'payment_condition')) AS unmatched_ids FROM contract
UNION ALL
SELECT 'contract' AS table_name, 'payment_condition_id_seller' AS column_name, count(payment_condition_id_seller) AS non_null_rows, count(payment_condition_id_seller) FILTER (WHERE payment_condition_id_seller NOT IN (SELECT id FROM code_value WHERE kind = 'payment_condition')) AS unmatched_rows, count(DISTINCT payment_condition_id_seller) FILTER (WHERE payment_condition_id_seller NOT IN (SELECT id FROM code_value WHERE kind = 'payment_condition')) AS unmatched_ids FROM contract
UNION ALL
SELECT 'contract' AS table_name, 'account_id' AS column_name, count(account_id) AS non_null_rows, count(account_id) FILTER (WHERE account_id NOT IN (SELECT id FROM account)) AS unmatched_rows, count(DISTINCT account_id) FILTER (WHERE account_id NOT IN (SELECT id FROM account)) AS unmatched_ids FROM contract
UNION ALL
SELECT 'contract' AS table_name, 'account_id_supplier' AS column_name, count(account_id_supplier) AS non_null_rows, count(account_id_supplier) FILTER (WHERE account_id_supplier NOT IN (SELECT id FROM account)) AS unmatched_rows, count(DISTINCT account_id_supplier) FILTER (WHERE account_id_supplier NOT IN (SELECT id FROM account)) AS unmatched_ids FROM contract
UNION ALL
SELECT 'contract_goods' AS table_name, 'article_id' AS column_name, count(article_id) AS non_null_rows, count(article_id) FILTER (WHERE article_id NOT IN (SELECT id FROM code_value WHERE kind = 'article')) AS unmatched_rows, count(DISTINCT article_id) FILTER (WHERE article_id NOT IN (SELECT id FROM code_value WHERE kind = 'article')) AS unmatched_ids FROM contract_goods
UNION ALL
SELECT 'contract_goods' AS table_name, 'species_id' AS column_name, count(species_id) AS non_null_rows, count(species_id) FILTER (WHERE species_id NOT IN (SELECT id FROM code_value WHERE kind = 'species')) AS unmatched_rows, count(DISTINCT species_id) FILTER (WHERE species_id NOT IN (SELECT id FROM code_value WHERE kind = 'species')) AS unmatched_ids FROM contract_goods
UNION ALL
SELECT 'contract_goods' AS table_name, 'grade_id' AS column_name, count(grade_id) AS non_null_rows, count(grade_id) FILTER (WHERE grade_id NOT IN (SELECT id FROM code_value WHERE kind = 'grade')) AS unmatched_rows, count(DISTINCT grade_id) FILTER (WHERE grade_id NOT IN (SELECT id FROM code_value WHERE kind = 'grade')) AS unmatched_ids FROM contract_goods
UNION ALL
SELECT 'contract_goods' AS table_name, 'treatment_id' AS column_name, count(treatment_id) AS non_null_rows, count(treatment_id) FILTER (WHERE treatment_id NOT IN (SELECT id FROM code_value WHERE kind = 'treatment')) AS unmatched_rows, count(DISTINCT treatment_id) FILTER (WHERE treatment_id NOT IN (SELECT id FROM code_value WHERE kind = 'treatment')) AS unmatched_ids FROM contract_goods
UNION ALL
SELECT 'contract_goods' AS table_name, 'cert_id' AS column_name, count(cert_id) AS non_null_rows, count(cert_id) FILTER (WHERE cert_id NOT IN (SELECT id FROM code_value WHERE kind = 'cert')) AS unmatched_rows, count(DISTINCT cert_id) FILTER (WHERE cert_id NOT IN (SELECT id FROM code_value WHERE kind = 'cert')) AS unmatched_ids FROM contract_goods
UNION ALL
SELECT 'product' AS table_name, 'species_id' AS column_name, count(species_id) AS non_null_rows, count(species_id) FILTER (WHERE species_id NOT IN (SELECT id FROM code_value WHERE kind = 'species')) AS unmatched_rows, count(DISTINCT species_id) FILTER (WHERE species_id NOT IN (SELECT id FROM code_value WHERE kind = 'species')) AS unmatched_ids FROM product
UNION ALL
SELECT 'product' AS table_name, 'grade_id' AS column_name, count(grade_id) AS non_null_rows, count(grade_id) FILTER (WHERE grade_id NOT IN (SELECT id FROM code_value WHERE kind = 'grade')) AS unmatched_rows, count(DISTINCT grade_id) FILTER (WHERE grade_id NOT IN (SELECT id FROM code_value WHERE kind = 'grade')) AS unmatched_ids FROM product
UNION ALL
SELECT 'product' AS table_name, 'treatment_id' AS column_name, count(treatment_id) AS non_null_rows, count(treatment_id) FILTER (WHERE treatment_id NOT IN (SELECT id FROM code_value WHERE kind = 'treatment')) AS unmatched_rows, count(DISTINCT treatment_id) FILTER (WHERE treatment_id NOT IN (SELECT id FROM code_value WHERE kind = 'treatment')) AS unmatched_ids FROM product
UNION ALL
SELECT 'product' AS table_name, 'cert_id' AS column_name, count(cert_id) AS non_null_rows, count(cert_id) FILTER (WHERE cert_id NOT IN (SELECT id FROM code_value WHERE kind = 'cert')) AS unmatched_rows, count(DISTINCT cert_id) FILTER (WHERE cert_id NOT IN (SELECT id FROM code_value WHERE kind = 'cert')) AS unmatched_ids FROM product
UNION ALL
SELECT 'product' AS table_name, 'account_id_stock' AS column_name, count(account_id_stock) AS non_null_rows, count(account_id_stock) FILTER (WHERE account_id_stock NOT IN (SELECT id FROM account)) AS unmatched_rows, count(DISTINCT account_id_stock) FILTER (WHERE account_id_stock NOT IN (SELECT id FROM account)) AS unmatched_ids FROM product
UNION ALL
SELECT 'processing_work' AS table_name, 'work_status_id' AS column_name, count(work_status_id) AS non_null_rows, count(work_status_id) FILTER (WHERE work_status_id NOT IN (SELECT id FROM code_value WHERE kind = 'work_status')) AS unmatched_rows, count(DISTINCT work_status_id) FILTER (WHERE work_status_id NOT IN (SELECT id FROM code_value WHERE kind = 'work_status')) AS unmatched_ids FROM processing_work
UNION ALL
SELECT 'product_log' AS table_name, 'user_id' AS column_name, count(user_id) AS non_null_rows, count(user_id) FILTER (WHERE user_id NOT IN (SELECT id FROM code_value WHERE kind = 'user')) AS unmatched_rows, count(DISTINCT user_id) FILTER (WHERE user_id NOT IN (SELECT id FROM code_value WHERE kind = 'user')) AS unmatched_ids FROM product_log
