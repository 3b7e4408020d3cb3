-- Candidates who sat the exam outside their home city, per origin and destination.
WITH distinct_rows AS (SELECT DISTINCT * FROM exam_records)
SELECT nu_ano, co_municipio_residencia, co_municipio_prova,
  count(*) AS candidates,
  count(*) FILTER (WHERE sg_uf_residencia IS DISTINCT FROM sg_uf_prova) AS cross_state
FROM distinct_rows
WHERE co_municipio_residencia IS NOT NULL AND co_municipio_prova IS NOT NULL
  AND co_municipio_residencia <> co_municipio_prova
GROUP BY ALL
