-- Essay counts and exact mean essay score per edition, state and essay status.
WITH distinct_rows AS (SELECT DISTINCT * FROM exam_records),
sat AS (
  SELECT nu_ano, sg_uf_residencia, tp_status_redacao, CASE WHEN regexp_matches(trim(nu_nota_redacao), '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$') THEN CAST(trim(nu_nota_redacao) AS DECIMAL(24,8)) END AS v
  FROM distinct_rows
  WHERE coalesce(CASE WHEN regexp_matches(trim(tp_presenca_ch), '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$') THEN CAST(trim(tp_presenca_ch) AS DOUBLE) END = 1, false)
)
SELECT nu_ano, sg_uf_residencia, tp_status_redacao, count(*) AS essays,
  CASE WHEN count(v) > 0 THEN CAST(sum(v) AS DOUBLE) / count(v) END AS mean_essay
FROM sat
GROUP BY ALL
