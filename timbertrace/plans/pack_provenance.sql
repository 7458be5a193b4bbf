-- over: packs
SELECT product_id, product_label, product_number2, order_line_id, order_line_number, order_due_date, order_meters, order_finished, price_m3, purchase_contract_id, purchase_contract_number, purchase_order_number, purchase_contract_date, purchase_contract_archived, supplier_id, supplier_name, spec_height, spec_width, spec_length_min, spec_length, actual_height, actual_width, species_name, grade_name, treatment_name, cert_name
FROM packs
