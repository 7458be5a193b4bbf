-- over: pol
SELECT order_line_id, order_line_number, order_due_date, order_due_seller, ordered_meters, ordered_packs, ordered_volume, ordered_sqm, ordered_pieces, price_m3, order_mark, order_comment, marking_comments, is_finished, production_due_date, notification_due, purchase_contract_id, purchase_contract_number, purchase_order_number, contract_sent_date, purchase_contract_archived, supplier_id, supplier_name, contract_goods_id, goods_row_number, height, width, length_min, length, article_group_id, article_group, article_name, article_type_id, species_name, grade_name, treatment_name, cert_name, quality, material_spec
FROM pol
