WITH f AS (SELECT contract_delivery_id AS line_id, CAST(sum(packs_done) AS INTEGER) AS fd,
                  CAST(sum(packs_shipped) AS INTEGER) AS fs FROM delivery_fill GROUP BY 1),
     p AS (SELECT purchase_contract_row_id AS line_id, count(*) AS pc,
                  count(shipment_id) AS sc FROM product
           WHERE purchase_contract_row_id IS NOT NULL GROUP BY 1)
SELECT coalesce(f.line_id, p.line_id) AS order_line_id, f.fd AS fill_packs_done,
       coalesce(p.pc, 0) AS packs_counted, f.fs AS fill_packs_shipped,
       coalesce(p.sc, 0) AS shipped_counted,
       CASE WHEN f.line_id IS NULL THEN 'no_fill'
            WHEN f.fd = coalesce(p.pc, 0) AND f.fs = coalesce(p.sc, 0) THEN 'match'
            ELSE 'mismatch' END AS verdict
FROM f FULL OUTER JOIN p ON f.line_id = p.line_id
