-- over: pol
SELECT order_line_id, received_packs, received_meters, stock_packs, stock_meters, shipped_packs, shipped_meters, pending_packs, pending_meters, balance_packs, balance_meters, received_volume, stock_volume, pending_volume, fulfillment_pct
FROM pol
