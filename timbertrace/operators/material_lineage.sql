WITH RECURSIVE edge AS (
    SELECT a.id AS ancestor_id, b.id AS product_id
    FROM product a JOIN product b ON a.processing_work_id_in = b.processing_work_id_out
    WHERE a.id <> b.id
), walk(product_id, ancestor_id, depth) AS (
    SELECT product_id, ancestor_id, 1 FROM edge
    UNION
    SELECT w.product_id, e.ancestor_id, w.depth + 1
    FROM walk w JOIN edge e ON e.product_id = w.ancestor_id
    WHERE w.depth < 12
)
SELECT w.product_id, w.ancestor_id, CAST(min(w.depth) AS INTEGER) AS depth,
       bool_or(a.purchase_contract_row_id IS NOT NULL OR a.purchase_waybill_id IS NOT NULL) AS ancestor_purchased
FROM walk w JOIN product a ON a.id = w.ancestor_id
WHERE w.product_id <> w.ancestor_id
GROUP BY w.product_id, w.ancestor_id
