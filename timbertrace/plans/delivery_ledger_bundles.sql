SELECT cd.id,
    CAST(CASE WHEN cd.bundle_size NOT IN (0, 1) AND cd.pieces IS NOT NULL THEN trunc((cd.pieces) / cd.bundle_size) END AS INTEGER) AS bundles,
    CAST(CASE WHEN cd.bundle_size NOT IN (0, 1) AND cd.pieces IS NOT NULL THEN trunc((cd.pieces - coalesce(f.pieces_done, 0)) / cd.bundle_size) END AS INTEGER) AS bundles_needed,
    CAST(CASE WHEN cd.bundle_size NOT IN (0, 1) AND cd.pieces IS NOT NULL THEN trunc((coalesce(f.pieces_done, 0)) / cd.bundle_size) END AS INTEGER) AS bundles_done,
    CAST(CASE WHEN cd.bundle_size NOT IN (0, 1) AND cd.pieces IS NOT NULL THEN trunc((coalesce(f.pieces_stock, 0)) / cd.bundle_size) END AS INTEGER) AS bundles_stock,
    CAST(CASE WHEN cd.bundle_size NOT IN (0, 1) AND cd.pieces IS NOT NULL THEN trunc((coalesce(f.pieces_shipped, 0)) / cd.bundle_size) END AS INTEGER) AS bundles_shipped,
    CAST(CASE WHEN cd.bundle_size NOT IN (0, 1) AND cd.pieces IS NOT NULL THEN trunc((cd.pieces - coalesce(f.pieces_shipped, 0)) / cd.bundle_size) END AS INTEGER) AS bundles_balance
FROM contract_delivery cd
JOIN contract c ON cd.contract_id = c.id
LEFT JOIN delivery_fill f ON f.contract_delivery_id = cd.id
WHERE cd.purchase
