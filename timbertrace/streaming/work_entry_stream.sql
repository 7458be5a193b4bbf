SELECT product_id, count(*) AS entries, min(wr_created) AS first_entry_at,
       max(wr_created) AS last_entry_at
FROM product_log
WHERE product_id IS NOT NULL
  AND (lower(description) LIKE '%added to work%' OR lower(description) LIKE '%lisatud töösse%')
GROUP BY product_id
