-- City statistics groups whose code is NULL or matches no city polygon.
WITH distinct_rows AS (SELECT DISTINCT * FROM exam_records),
eligible AS (
  SELECT *,
    CASE WHEN regexp_matches(trim(nu_nota_cn), '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$') THEN CAST(trim(nu_nota_cn) AS DECIMAL(24,8)) END AS v_cn,
    CASE WHEN regexp_matches(trim(nu_nota_ch), '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$') THEN CAST(trim(nu_nota_ch) AS DECIMAL(24,8)) END AS v_ch,
    CASE WHEN regexp_matches(trim(nu_nota_lc), '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$') THEN CAST(trim(nu_nota_lc) AS DECIMAL(24,8)) END AS v_lc,
    CASE WHEN regexp_matches(trim(nu_nota_mt), '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$') THEN CAST(trim(nu_nota_mt) AS DECIMAL(24,8)) END AS v_mt,
    CASE WHEN regexp_matches(trim(nu_nota_redacao), '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$') THEN CAST(trim(nu_nota_redacao) AS DECIMAL(24,8)) END AS v_redacao
  FROM distinct_rows
  WHERE in_treineiro = '0' AND coalesce(CASE WHEN regexp_matches(trim(tp_presenca_cn), '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$') THEN CAST(trim(tp_presenca_cn) AS DOUBLE) END = 1, false) AND coalesce(CASE WHEN regexp_matches(trim(tp_presenca_ch), '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$') THEN CAST(trim(tp_presenca_ch) AS DOUBLE) END = 1, false) AND coalesce(CASE WHEN regexp_matches(trim(tp_presenca_lc), '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$') THEN CAST(trim(tp_presenca_lc) AS DOUBLE) END = 1, false) AND coalesce(CASE WHEN regexp_matches(trim(tp_presenca_mt), '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$') THEN CAST(trim(tp_presenca_mt) AS DOUBLE) END = 1, false)
),
groups AS (SELECT nu_ano, co_municipio_residencia, sg_uf_residencia, count(*) AS count FROM eligible GROUP BY ALL)
SELECT nu_ano, co_municipio_residencia, sg_uf_residencia, count
FROM groups
WHERE co_municipio_residencia IS NULL
   OR co_municipio_residencia NOT IN (SELECT geocodigo FROM city_shapes WHERE geocodigo IS NOT NULL)
