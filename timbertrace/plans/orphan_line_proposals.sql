SELECT p.id AS product_id, count(n.line) AS candidate_lines,
       CASE WHEN count(n.line) = 1 THEN min(n.line) END AS order_line_id,
       CASE WHEN count(DISTINCT n.supplier) = 1 THEN min(n.supplier) END AS supplier_id
FROM product p
LEFT JOIN (SELECT DISTINCT o.purchase_waybill_id AS waybill, d.id AS line, c.account_id_supplier AS supplier
           FROM product o
           JOIN contract_delivery d ON o.purchase_contract_row_id = d.id
           LEFT JOIN contract_goods g ON d.contract_goods_id = g.id
           LEFT JOIN contract c ON g.contract_id = c.id) n ON p.purchase_waybill_id = n.waybill
WHERE (p.purchase_contract_row_id IS NOT NULL OR p.purchase_waybill_id IS NOT NULL)
  AND NOT EXISTS (SELECT 1 FROM contract_delivery d WHERE d.id = p.purchase_contract_row_id)
GROUP BY p.id
