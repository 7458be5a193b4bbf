-- over: pol
SELECT order_line_id, species_name, grade_name, treatment_name, height, width, length_min,
       length, cert_name, supplier_name, purchase_contract_number, purchase_contract_archived,
       order_due_date, marking_comments, pending_packs AS packs,
       CAST(round(pending_volume, 3) AS DECIMAL(18,3)) AS m3
FROM pol
WHERE pending_meters > 0 AND is_active = 1 AND is_finished IS NOT TRUE
  AND purchase_contract_archived IS NOT TRUE
