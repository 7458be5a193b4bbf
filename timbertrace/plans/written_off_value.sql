-- over: pmp
SELECT supplier_id, supplier_name, count(DISTINCT product_id) AS packs,
       CAST(sum(actual_volume_m3) AS DECIMAL(28,4)) AS m3,
       CAST(sum(actual_volume_m3 * price_m3) AS DECIMAL(38,8)) AS value
FROM pmp WHERE is_wrote_off GROUP BY ALL
