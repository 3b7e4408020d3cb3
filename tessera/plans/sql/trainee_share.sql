-- Registered rows, practice-only sitters and their share per edition and state.
WITH distinct_rows AS (SELECT DISTINCT * FROM exam_records)
SELECT nu_ano, sg_uf_residencia,
  count(*) AS registered,
  count(*) FILTER (WHERE in_treineiro = '1') AS trainees,
  count(*) FILTER (WHERE in_treineiro IS NULL OR in_treineiro NOT IN ('0', '1')) AS unknown,
  CASE WHEN count(*) - count(*) FILTER (WHERE in_treineiro IS NULL OR in_treineiro NOT IN ('0', '1')) <> 0
       THEN CAST(count(*) FILTER (WHERE in_treineiro = '1') AS DOUBLE)
            / (count(*) - count(*) FILTER (WHERE in_treineiro IS NULL OR in_treineiro NOT IN ('0', '1'))) END AS trainee_share
FROM distinct_rows
GROUP BY ALL
