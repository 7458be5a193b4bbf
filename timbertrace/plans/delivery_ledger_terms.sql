SELECT cd.id,
    coalesce(cd.length_min, cd.length) AS length_min2,
    NOT coalesce(cd.finished OR (cd.packs - f.packs_shipped - f.packs_stock) <= 0, false) AS active,
    u.name AS trader, pc.name AS payment_condition,
    CAST((cd.meters - coalesce(f.meters_done, 0)) * cd.meter_price AS DECIMAL(38,8)) AS total_needed
FROM contract_delivery cd
JOIN contract c ON cd.contract_id = c.id
LEFT JOIN delivery_fill f ON f.contract_delivery_id = cd.id
LEFT JOIN code_value u ON u.kind = 'user' AND u.id = coalesce(c.user_id_trader_seller, c.user_id_trader)
LEFT JOIN code_value pc ON pc.kind = 'payment_condition'
    AND pc.id = coalesce(c.payment_condition_id_seller, c.payment_condition_id)
WHERE cd.purchase
