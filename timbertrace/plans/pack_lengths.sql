-- over: pmp
SELECT product_id, actual_length_mm, actual_volume_m3, is_mixed_length FROM pmp
