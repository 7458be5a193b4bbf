SELECT CAST(wr_created AS DATE) AS day, count(*) AS log_rows,
       count(DISTINCT product_id) AS products, count(DISTINCT user_id) AS users
FROM product_log GROUP BY 1
