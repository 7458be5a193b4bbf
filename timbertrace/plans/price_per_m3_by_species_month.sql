-- over: pol
SELECT species_name, due_month, lines, CAST(v AS DECIMAL(28,4)) AS volume,
       CAST(sign(pv) * ((200 * abs(CAST(pv * 100000000 AS HUGEINT)) + CAST(v * 10000 AS HUGEINT) * 10000)
            // (2 * CAST(v * 10000 AS HUGEINT) * 10000)) * 0.01 AS DECIMAL(18,2)) AS avg_price_m3
FROM (SELECT species_name, CAST(date_trunc('month', order_due_date) AS DATE) AS due_month,
             count(*) AS lines, sum(ordered_volume) AS v, sum(price_m3 * ordered_volume) AS pv
      FROM pol WHERE price_m3 IS NOT NULL AND ordered_volume > 0 GROUP BY ALL)
