SELECT description, count(*) AS cnt FROM product_log
WHERE lower(description) LIKE '%work%' OR lower(description) LIKE '%töö%'
GROUP BY description
