SELECT cd.id,
    CAST(cd.packs - coalesce(f.packs_done, 0) AS INTEGER) AS packs_needed,
    CAST(cd.packs - coalesce(f.packs_shipped, 0) AS INTEGER) AS packs_balance,
    CAST(coalesce(f.packs_done, 0) AS INTEGER) AS packs_done,
    CAST(coalesce(f.packs_stock, 0) AS INTEGER) AS packs_stock,
    CAST(coalesce(f.packs_shipped, 0) AS INTEGER) AS packs_shipped,
    CAST(cd.meters - coalesce(f.meters_done, 0) AS DECIMAL(18,4)) AS meters_needed,
    CAST(coalesce(f.meters_done, 0) AS DECIMAL(18,4)) AS meters_done,
    CAST(coalesce(f.meters_stock, 0) AS DECIMAL(18,4)) AS meters_stock,
    CAST(coalesce(f.meters_shipped, 0) + coalesce(f.load_meters_shipped, 0) AS DECIMAL(18,4)) AS meters_shipped,
    CAST(cd.meters - coalesce(f.meters_shipped, 0) - coalesce(f.load_meters_shipped, 0) AS DECIMAL(18,4)) AS meters_balance,
    CAST(cd.square_meters - coalesce(f.square_meters_done, 0) AS DECIMAL(18,4)) AS square_meters_needed,
    CAST(cd.square_meters - coalesce(f.square_meters_shipped, 0) AS DECIMAL(18,4)) AS square_meters_balance,
    CAST(coalesce(f.square_meters_done, 0) AS DECIMAL(18,4)) AS square_meters_done,
    CAST(coalesce(f.square_meters_stock, 0) AS DECIMAL(18,4)) AS square_meters_stock,
    CAST(coalesce(f.square_meters_shipped, 0) AS DECIMAL(18,4)) AS square_meters_shipped,
    CAST(CASE WHEN cd.pieces IS NOT NULL THEN cd.pieces - coalesce(f.pieces_done, 0) END AS INTEGER) AS pieces_needed,
    CAST(CASE WHEN cd.pieces IS NOT NULL THEN coalesce(f.pieces_done, 0) END AS INTEGER) AS pieces_done,
    CAST(CASE WHEN cd.pieces IS NOT NULL THEN coalesce(f.pieces_stock, 0) END AS INTEGER) AS pieces_stock,
    CAST(CASE WHEN cd.pieces IS NOT NULL THEN coalesce(f.pieces_shipped, 0) END AS INTEGER) AS pieces_shipped,
    CAST(CASE WHEN cd.pieces IS NOT NULL THEN cd.pieces - coalesce(f.pieces_shipped, 0) END AS INTEGER) AS pieces_balance,
    CAST(cd.volume_coef * (cd.meters - coalesce(f.meters_done, 0)) AS DECIMAL(38,13)) AS volume_needed,
    CAST(cd.volume_coef * coalesce(f.meters_done, 0) AS DECIMAL(38,13)) AS volume_done,
    CAST(cd.volume_coef * coalesce(f.meters_stock, 0) AS DECIMAL(38,13)) AS volume_stock,
    CAST(cd.volume_coef * coalesce(f.meters_shipped, 0) AS DECIMAL(38,13)) AS volume_shipped,
    CAST(cd.volume_coef * (cd.meters - coalesce(f.meters_shipped, 0)) AS DECIMAL(38,13)) AS volume_balance
FROM contract_delivery cd
JOIN contract c ON cd.contract_id = c.id
LEFT JOIN delivery_fill f ON f.contract_delivery_id = cd.id
WHERE cd.purchase
