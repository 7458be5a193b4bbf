-- over: pol, pmp
SELECT l.supplier_id, l.supplier_name, l.lines, l.ordered_meters, l.received_meters,
       l.pending_meters,
       CASE WHEN l.ord_pos > 0 THEN CAST(sign(l.recv_pos * 10000) * ((2000 * abs(CAST(l.recv_pos * 10000 AS HUGEINT)) + CAST(l.ord_pos * 10000 AS HUGEINT)) // (2 * CAST(l.ord_pos * 10000 AS HUGEINT))) * 0.1 AS DECIMAL(8,1)) END AS fulfillment_pct,
       l.overdue_lines, l.active_lines, p.on_time_pct
FROM (
    SELECT supplier_id, supplier_name, count(*) AS lines,
           CAST(sum(ordered_meters) AS DECIMAL(28,4)) AS ordered_meters,
           CAST(sum(received_meters) AS DECIMAL(28,4)) AS received_meters,
           CAST(sum(pending_meters) AS DECIMAL(28,4)) AS pending_meters,
           sum(received_meters) FILTER (WHERE ordered_meters > 0) AS recv_pos,
           sum(ordered_meters) FILTER (WHERE ordered_meters > 0) AS ord_pos,
           count(*) FILTER (WHERE is_overdue = 1) AS overdue_lines,
           count(*) FILTER (WHERE is_active = 1) AS active_lines
    FROM pol GROUP BY supplier_id, supplier_name
) l
LEFT JOIN (
    SELECT supplier_id, supplier_name,
           CASE WHEN judged > 0 THEN CAST(sign(on_time * 10000) * ((2000 * abs(CAST(on_time * 10000 AS HUGEINT)) + CAST(judged * 10000 AS HUGEINT)) // (2 * CAST(judged * 10000 AS HUGEINT))) * 0.1 AS DECIMAL(8,1)) END AS on_time_pct
    FROM (SELECT supplier_id, supplier_name,
                 count(DISTINCT CASE WHEN is_on_time = 1 THEN product_id END) AS on_time,
                 count(DISTINCT CASE WHEN is_on_time IS NOT NULL THEN product_id END) AS judged
          FROM pmp WHERE days_late IS NOT NULL GROUP BY supplier_id, supplier_name)
) p ON l.supplier_id IS NOT DISTINCT FROM p.supplier_id
   AND l.supplier_name IS NOT DISTINCT FROM p.supplier_name
