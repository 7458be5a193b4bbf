-- over: pmp
SELECT customer_id, customer_name, sales_contract_id, sales_contract_number,
       count(DISTINCT product_id) AS packs, CAST(sum(actual_volume_m3) AS DECIMAL(28,4)) AS m3,
       count(DISTINCT CASE WHEN material_status = 'reserveeritud' THEN product_id END) AS reserved_packs,
       count(DISTINCT supplier_id) AS suppliers
FROM pmp WHERE sales_contract_id IS NOT NULL GROUP BY ALL
