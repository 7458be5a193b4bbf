-- over: pmp
WITH pv AS (SELECT id AS product_id, volume FROM product),
     sv AS (SELECT product_id, CAST(sum(volume_purchase) AS DECIMAL(18,4)) AS volume FROM product_piece GROUP BY 1),
     mv AS (SELECT product_id, CAST(sum(actual_volume_m3) AS DECIMAL(18,4)) AS volume FROM pmp GROUP BY 1),
     ids AS (SELECT product_id FROM pv UNION SELECT product_id FROM sv UNION SELECT product_id FROM mv)
SELECT ids.product_id, pv.volume AS product_volume, sv.volume AS piece_volume, mv.volume AS mart_volume,
       CAST(greatest(abs(pv.volume - sv.volume), abs(pv.volume - mv.volume), abs(sv.volume - mv.volume)) AS DECIMAL(18,4)) AS max_difference,
       CASE WHEN pv.volume IS NULL OR sv.volume IS NULL OR mv.volume IS NULL THEN 'missing'
            WHEN greatest(abs(pv.volume - sv.volume), abs(pv.volume - mv.volume), abs(sv.volume - mv.volume)) <= 0.001 THEN 'match'
            ELSE 'mismatch' END AS verdict
FROM ids LEFT JOIN pv USING (product_id) LEFT JOIN sv USING (product_id) LEFT JOIN mv USING (product_id)
WHERE ids.product_id IS NOT NULL
