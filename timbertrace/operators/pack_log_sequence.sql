SELECT id, product_id, user_id, description, wr_created,
       CAST(row_number() OVER (PARTITION BY product_id ORDER BY id) AS INTEGER) AS seq,
       coalesce(wr_created < max(wr_created) OVER (PARTITION BY product_id ORDER BY id
                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), false) AS is_back_dated
FROM product_log WHERE product_id IS NOT NULL
