-- over: pmp
SELECT stock_account_id, stock_name, material_status, count(DISTINCT product_id) AS packs,
       CAST(sum(actual_volume_m3) AS DECIMAL(28,4)) AS m3,
       CAST(sum(actual_volume_m3 * price_m3) AS DECIMAL(38,8)) AS value,
       CAST(sum(actual_volume_m3) FILTER (WHERE price_m3 IS NULL) AS DECIMAL(28,4)) AS unpriced_m3
FROM pmp GROUP BY ALL
