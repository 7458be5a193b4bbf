SELECT product_id, id AS last_log_id, description, user_id, wr_created, events
FROM (SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY id DESC) AS rn,
             count(*) OVER (PARTITION BY product_id) AS events
      FROM product_log WHERE product_id IS NOT NULL)
WHERE rn = 1
