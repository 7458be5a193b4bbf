-- Every pack that was bought, with what its own ids lead to. Packs without an order line or waybill were not.
WITH bought_on AS (
    -- What an order line says about the packs bought on it.
    SELECT line.id AS order_line_id, line.delivery_number AS order_line_number, line.due AS order_due_date,
           line.meters AS order_meters, line.finished AS order_finished, line.price_m3,
           spec.height AS spec_height, spec.width AS spec_width, spec.length AS spec_length,
           ifnull(spec.length_min, spec.length) AS spec_length_min,
           deal.id AS purchase_contract_id, ifnull(deal.number_prefix, '') || deal.number::VARCHAR AS purchase_contract_number,
           deal.order_number AS purchase_order_number, deal.sentdate AS purchase_contract_date,
           deal.archived AS purchase_contract_archived, seller.id AS supplier_id, seller.name AS supplier_name
    FROM contract_delivery line
    LEFT JOIN contract_goods spec ON line.contract_goods_id = spec.id
    LEFT JOIN contract deal ON spec.contract_id = deal.id
    LEFT JOIN account seller ON deal.account_id_supplier = seller.id
),
sold_under AS (
    SELECT deal.id AS sales_contract_id, ifnull(deal.number_prefix, '') || deal.number::VARCHAR AS sales_contract_number,
           deal.order_number AS sales_order_number, buyer.id AS customer_id, buyer.name AS customer_name
    FROM contract deal LEFT JOIN account buyer ON deal.account_id = buyer.id
),
came_with AS (
    -- concat() reads a missing part as empty.
    SELECT id AS waybill_id, concat(number_prefix, number, number_suffix) AS number_parts,
           number_seller AS waybill_seller_number, sentdate AS waybill_sent_date,
           arrival_date AS waybill_arrival_date, ifnull(arrival_date, sentdate) AS effective_arrival_date
    FROM purchase_waybill
),
goes_into AS (
    SELECT id AS work_id, number AS work_in_number, archived AS work_in_archived,
           (SELECT max(name) FROM code_value WHERE kind = 'work_status' AND id = work_status_id) AS work_in_status
    FROM processing_work
)
SELECT pack.id AS product_id, pack.number1 AS product_label, pack.number2 AS product_number2,
       bought_on.*, pack.height_purchase AS actual_height, pack.width_purchase AS actual_width,
       (SELECT max(name) FROM code_value WHERE kind = 'species' AND id = pack.species_id) AS species_name,
       (SELECT max(name) FROM code_value WHERE kind = 'grade' AND id = pack.grade_id) AS grade_name,
       (SELECT max(name) FROM code_value WHERE kind = 'treatment' AND id = pack.treatment_id) AS treatment_name,
       (SELECT max(name) FROM code_value WHERE kind = 'cert' AND id = pack.cert_id) AS cert_name,
       came_with.* EXCLUDE (number_parts), ifnull(number_parts, '') AS waybill_number,
       date_diff('day', order_due_date, effective_arrival_date)::INTEGER AS days_late,
       if(effective_arrival_date IS NULL, NULL, ifnull(effective_arrival_date <= order_due_date, false)::INTEGER) AS is_on_time,
       pack.bron AS is_reserved_bron, pack.wrote_off AS is_wrote_off, pack.done AS is_done, pack.fn AS is_finished_good,
       pack.actual_used AS consumed_at, (pack.actual_used IS NOT NULL)::INTEGER AS is_consumed,
       (pack.shipment_id IS NOT NULL)::INTEGER AS is_shipped,
       (pack.contract_delivery_id IS NOT NULL OR ifnull(pack.bron, false))::INTEGER AS is_allocated,
       coalesce(if(pack.wrote_off, 'maha_kantud', NULL),
                if(pack.actual_used IS NOT NULL, 'tarbitud', NULL),
                if(pack.shipment_id IS NOT NULL, 'ekspedeeritud', NULL),
                if(pack.bron OR pack.contract_delivery_id IS NOT NULL OR pack.contract_id IS NOT NULL, 'reserveeritud', NULL),
                if(pack.processing_work_id_in IS NOT NULL, 'tootmises', NULL),
                if(pack.account_id_stock <> 1, 'ekspedeeritud', NULL),
                'vaba') AS material_status,
       pack.processing_work_id_in AS processing_work_received, pack.processing_step_id_used AS processing_step_used,
       goes_into.* EXCLUDE (work_id), sold_under.*,
       promised.id AS sales_delivery_id, promised.due AS sales_delivery_due, promised.delivery_number AS sales_delivery_number,
       pack.account_id_stock AS stock_account_id, (SELECT max(name) FROM account WHERE id = pack.account_id_stock) AS stock_name,
       nullif(trim(pack.comment, ' '), '') AS product_comment,
       pack.wr_created AS product_created_at, pack.wr_modified AS product_modified_at,
       pack.invoice_id AS purchase_invoice_id, pack.invoice_row_id AS purchase_invoice_row_id
FROM product pack
LEFT JOIN bought_on ON order_line_id = pack.purchase_contract_row_id
LEFT JOIN came_with ON waybill_id = pack.purchase_waybill_id
LEFT JOIN goes_into ON work_id = pack.processing_work_id_in
LEFT JOIN sold_under ON sales_contract_id = pack.contract_id
LEFT JOIN contract_delivery promised ON promised.id = pack.contract_delivery_id
WHERE NOT (pack.purchase_contract_row_id IS NULL AND pack.purchase_waybill_id IS NULL)
