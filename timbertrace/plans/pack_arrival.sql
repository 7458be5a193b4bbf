-- over: packs
SELECT product_id, waybill_id, waybill_number, waybill_seller_number, waybill_sent_date, waybill_arrival_date, effective_arrival_date, days_late, is_on_time
FROM packs
