SELECT p.id AS product_id,
       CASE WHEN p.purchase_contract_row_id IS NULL THEN 'no_line' ELSE 'missing_line' END AS reason,
       p.purchase_contract_row_id, w.id AS waybill_id, p.account_id_stock AS stock_account_id,
       CASE WHEN p.wrote_off THEN 'maha_kantud' WHEN p.actual_used IS NOT NULL THEN 'tarbitud'
            WHEN p.shipment_id IS NOT NULL THEN 'ekspedeeritud'
            WHEN p.contract_delivery_id IS NOT NULL OR p.bron THEN 'reserveeritud'
            WHEN p.contract_id IS NOT NULL THEN 'reserveeritud'
            WHEN p.processing_work_id_in IS NOT NULL THEN 'tootmises'
            WHEN p.account_id_stock <> 1 THEN 'ekspedeeritud' ELSE 'vaba' END AS material_status
FROM product p
LEFT JOIN contract_delivery cd ON p.purchase_contract_row_id = cd.id
LEFT JOIN purchase_waybill w ON p.purchase_waybill_id = w.id
WHERE (p.purchase_contract_row_id IS NOT NULL OR p.purchase_waybill_id IS NOT NULL) AND cd.id IS NULL
