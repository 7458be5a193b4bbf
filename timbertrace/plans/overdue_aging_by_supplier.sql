-- over: pol
SELECT supplier_id, supplier_name,
       CASE WHEN days_since_due <= 7 THEN '0-7' WHEN days_since_due <= 30 THEN '8-30'
            WHEN days_since_due <= 90 THEN '31-90' ELSE '91+' END AS age_bucket,
       count(*) AS lines, CAST(sum(pending_meters) AS DECIMAL(28,4)) AS pending_meters,
       CAST(sum(pending_volume) AS DECIMAL(28,4)) AS pending_volume
FROM pol WHERE is_overdue = 1 GROUP BY ALL
