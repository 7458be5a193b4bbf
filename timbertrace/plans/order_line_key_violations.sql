-- over: pol
SELECT order_line_id, count(*) AS row_count FROM pol GROUP BY order_line_id
HAVING count(*) > 1 OR order_line_id IS NULL
