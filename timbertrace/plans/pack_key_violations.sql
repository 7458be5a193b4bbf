-- over: pmp
SELECT product_id, actual_length_mm, count(*) AS row_count FROM pmp
GROUP BY product_id, actual_length_mm
HAVING count(*) > 1 OR product_id IS NULL OR actual_length_mm IS NULL
