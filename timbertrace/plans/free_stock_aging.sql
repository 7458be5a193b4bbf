-- over: pmp
SELECT species_name,
       CASE WHEN effective_arrival_date IS NULL THEN 'unknown'
            WHEN date_diff('day', effective_arrival_date, DATE '2026-07-01') < 0 THEN 'future'
            WHEN date_diff('day', effective_arrival_date, DATE '2026-07-01') <= 30 THEN '0-30'
            WHEN date_diff('day', effective_arrival_date, DATE '2026-07-01') <= 90 THEN '31-90'
            WHEN date_diff('day', effective_arrival_date, DATE '2026-07-01') <= 180 THEN '91-180'
            WHEN date_diff('day', effective_arrival_date, DATE '2026-07-01') <= 365 THEN '181-365'
            ELSE '366+' END AS age_bucket,
       count(DISTINCT product_id) AS packs, CAST(sum(actual_volume_m3) AS DECIMAL(28,4)) AS m3
FROM pmp WHERE material_status = 'vaba' GROUP BY ALL
