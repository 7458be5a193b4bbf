-- over: pmp
SELECT species_name, grade_name, material_status, count(DISTINCT product_id) AS packs,
       CAST(sum(actual_volume_m3) AS DECIMAL(28,4)) AS m3
FROM pmp GROUP BY ALL
