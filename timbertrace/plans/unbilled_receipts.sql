SELECT a.id AS supplier_id, c.id AS purchase_contract_id, count(*) AS packs, sum(p.volume) AS m3,
       sum(p.volume * d.price_m3) AS value,
       count(*) FILTER (p.volume IS NULL OR d.price_m3 IS NULL) AS unvalued_packs,
       min(coalesce(w.arrival_date, w.sentdate)) AS oldest_arrival
FROM product p
JOIN purchase_waybill w ON p.purchase_waybill_id = w.id
LEFT JOIN contract_delivery d ON p.purchase_contract_row_id = d.id
LEFT JOIN contract_goods g ON d.contract_goods_id = g.id
LEFT JOIN contract c ON g.contract_id = c.id
LEFT JOIN account a ON c.account_id_supplier = a.id
WHERE p.invoice_id IS NULL AND coalesce(w.arrival_date, w.sentdate) <= DATE '2026-07-01'
GROUP BY ALL
