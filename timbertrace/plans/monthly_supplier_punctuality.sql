-- over: pmp
SELECT supplier_id, arrival_month, packs, on_time_packs,
       CAST(sign(on_time_packs * 10000) * ((2000 * abs(CAST(on_time_packs * 10000 AS HUGEINT)) + CAST(packs * 10000 AS HUGEINT)) // (2 * CAST(packs * 10000 AS HUGEINT))) * 0.1 AS DECIMAL(8,1)) AS on_time_pct
FROM (SELECT supplier_id, CAST(date_trunc('month', effective_arrival_date) AS DATE) AS arrival_month,
             count(DISTINCT product_id) AS packs,
             count(DISTINCT CASE WHEN is_on_time = 1 THEN product_id END) AS on_time_packs
      FROM pmp WHERE is_on_time IS NOT NULL GROUP BY ALL)
