-- over: pol
SELECT order_line_id, snapshot_date, is_overdue, days_since_due, first_arrival_date, last_arrival_date, days_first_arrival_vs_due, is_active
FROM pol
