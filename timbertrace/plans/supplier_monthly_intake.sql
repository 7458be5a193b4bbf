-- over: pmp
SELECT supplier_id, supplier_name, arrival_month, packs, m3,
       CAST(CASE WHEN n > 0 THEN sign(s) * ((20 * abs(s) + n) // (2 * n)) * 0.1 END AS DECIMAL(8,1)) AS avg_days_late,
       max_days_late
FROM (SELECT supplier_id, supplier_name,
             CAST(date_trunc('month', effective_arrival_date) AS DATE) AS arrival_month,
             count(DISTINCT product_id) AS packs, CAST(sum(actual_volume_m3) AS DECIMAL(28,4)) AS m3,
             CAST(sum(days_late) AS HUGEINT) AS s, CAST(count(days_late) AS HUGEINT) AS n,
             max(days_late) AS max_days_late
      FROM pmp WHERE effective_arrival_date IS NOT NULL GROUP BY ALL)
