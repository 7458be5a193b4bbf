SELECT id, product_id, wr_created, max_prior,
       CAST(date_sub('second', wr_created, max_prior) AS BIGINT) AS lag_seconds
FROM (SELECT *, max(wr_created) OVER (ORDER BY id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS max_prior
      FROM product_log)
WHERE wr_created < max_prior - INTERVAL 1 DAY
