-- over: packs
-- Pack x length fact: every piece row of a purchased pack.
SELECT
    packs.product_id,
    packs.product_label,
    packs.product_number2,
    packs.order_line_id,
    packs.order_line_number,
    packs.order_due_date,
    packs.order_meters,
    packs.order_finished,
    packs.price_m3,
    packs.purchase_contract_id,
    packs.purchase_contract_number,
    packs.purchase_order_number,
    packs.purchase_contract_date,
    packs.purchase_contract_archived,
    packs.supplier_id,
    packs.supplier_name,
    packs.spec_height,
    packs.spec_width,
    packs.spec_length_min,
    packs.spec_length,
    packs.actual_height,
    packs.actual_width,
    packs.species_name,
    packs.grade_name,
    packs.treatment_name,
    packs.cert_name,
    packs.waybill_id,
    packs.waybill_number,
    packs.waybill_seller_number,
    packs.waybill_sent_date,
    packs.waybill_arrival_date,
    packs.effective_arrival_date,
    packs.days_late,
    packs.is_on_time,
    packs.is_reserved_bron,
    packs.is_wrote_off,
    packs.is_consumed,
    packs.consumed_at,
    packs.is_shipped,
    packs.is_allocated,
    packs.is_done,
    packs.is_finished_good,
    packs.material_status,
    packs.processing_work_received,
    packs.processing_step_used,
    packs.work_in_number,
    packs.work_in_status,
    packs.work_in_archived,
    packs.sales_contract_id,
    packs.sales_contract_number,
    packs.sales_order_number,
    packs.customer_id,
    packs.customer_name,
    packs.sales_delivery_id,
    packs.sales_delivery_due,
    packs.sales_delivery_number,
    packs.product_comment,
    CAST(trunc(pp.length) AS INTEGER) AS actual_length_mm,
    pp.volume_purchase AS actual_volume_m3,
    CAST(CASE WHEN n.pieces > 1 THEN 1 ELSE 0 END AS INTEGER) AS is_mixed_length,
    packs.stock_account_id,
    packs.stock_name,
    packs.product_created_at,
    packs.product_modified_at,
    packs.purchase_invoice_id,
    packs.purchase_invoice_row_id
FROM packs
JOIN product_piece pp ON pp.product_id = packs.product_id
JOIN (SELECT product_id, count(*) AS pieces FROM product_piece GROUP BY product_id) n ON n.product_id = packs.product_id
