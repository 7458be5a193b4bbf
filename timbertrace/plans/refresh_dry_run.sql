-- over: pol, pmp
SELECT 'purchase_order_lines' AS table_name, count(*) AS row_count, 63 AS column_count FROM pol
UNION ALL
SELECT 'purchase_material_products', count(*), 66 FROM pmp
