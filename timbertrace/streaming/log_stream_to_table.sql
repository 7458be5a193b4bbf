SELECT id, product_id, user_id, description, wr_created FROM product_log
