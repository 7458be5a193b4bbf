SELECT column_name, total_rows, null_count, CAST(((2000 * null_count + total_rows) // (2 * total_rows)) * 0.1 AS DECIMAL(5,1)) AS null_pct
FROM (
SELECT 'id' AS column_name, count(*) AS total_rows, count(*) FILTER (WHERE id IS NULL) AS null_count FROM processing_work
UNION ALL
SELECT 'number' AS column_name, count(*) AS total_rows, count(*) FILTER (WHERE number IS NULL) AS null_count FROM processing_work
UNION ALL
SELECT 'description' AS column_name, count(*) AS total_rows, count(*) FILTER (WHERE description IS NULL) AS null_count FROM processing_work
UNION ALL
SELECT 'work_status_id' AS column_name, count(*) AS total_rows, count(*) FILTER (WHERE work_status_id IS NULL) AS null_count FROM processing_work
UNION ALL
SELECT 'finished' AS column_name, count(*) AS total_rows, count(*) FILTER (WHERE finished IS NULL) AS null_count FROM processing_work
UNION ALL
SELECT 'wr_created' AS column_name, count(*) AS total_rows, count(*) FILTER (WHERE wr_created IS NULL) AS null_count FROM processing_work
) WHERE total_rows > 0
