SELECT id AS product_id, 'volume' AS column_name, CAST(volume AS VARCHAR) AS value
FROM product WHERE volume IS NOT NULL
