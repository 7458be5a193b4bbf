-- over: packs
SELECT product_id, is_reserved_bron, is_wrote_off, is_consumed, consumed_at, is_shipped, is_allocated, is_done, is_finished_good, material_status
FROM packs
