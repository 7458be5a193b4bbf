SELECT w.id, w.number, ws.name AS status,
       coalesce(i.n, 0) AS input_packs, CAST(i.v AS DECIMAL(28,4)) AS input_m3,
       coalesce(o.n, 0) AS output_packs, CAST(o.v AS DECIMAL(28,4)) AS output_m3
FROM processing_work w
LEFT JOIN code_value ws ON ws.kind = 'work_status' AND ws.id = w.work_status_id
LEFT JOIN (SELECT processing_work_id_in AS job, count(*) AS n, sum(volume) AS v FROM product
           WHERE processing_work_id_in IS NOT NULL GROUP BY 1) i ON i.job = w.id
LEFT JOIN (SELECT processing_work_id_out AS job, count(*) AS n, sum(volume) AS v FROM product
           WHERE processing_work_id_out IS NOT NULL GROUP BY 1) o ON o.job = w.id
