-- National percentile rank of each eligible row's own composite, per edition; ties share a percentile.
WITH distinct_rows AS (SELECT DISTINCT * FROM exam_records),
rows AS (
  SELECT nu_ano, nu_inscricao, CASE WHEN regexp_matches(trim(nu_nota_cn), '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$') THEN CAST(trim(nu_nota_cn) AS DECIMAL(24,8)) END + CASE WHEN regexp_matches(trim(nu_nota_ch), '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$') THEN CAST(trim(nu_nota_ch) AS DECIMAL(24,8)) END + CASE WHEN regexp_matches(trim(nu_nota_lc), '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$') THEN CAST(trim(nu_nota_lc) AS DECIMAL(24,8)) END + CASE WHEN regexp_matches(trim(nu_nota_mt), '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$') THEN CAST(trim(nu_nota_mt) AS DECIMAL(24,8)) END + CASE WHEN regexp_matches(trim(nu_nota_redacao), '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$') THEN CAST(trim(nu_nota_redacao) AS DECIMAL(24,8)) END AS total
  FROM distinct_rows
  WHERE in_treineiro = '0' AND coalesce(CASE WHEN regexp_matches(trim(tp_presenca_cn), '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$') THEN CAST(trim(tp_presenca_cn) AS DOUBLE) END = 1, false) AND coalesce(CASE WHEN regexp_matches(trim(tp_presenca_ch), '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$') THEN CAST(trim(tp_presenca_ch) AS DOUBLE) END = 1, false) AND coalesce(CASE WHEN regexp_matches(trim(tp_presenca_lc), '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$') THEN CAST(trim(tp_presenca_lc) AS DOUBLE) END = 1, false) AND coalesce(CASE WHEN regexp_matches(trim(tp_presenca_mt), '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$') THEN CAST(trim(tp_presenca_mt) AS DOUBLE) END = 1, false)
),
scored AS (SELECT * FROM rows WHERE total IS NOT NULL)
SELECT nu_ano, nu_inscricao, CAST(total AS DOUBLE) / 5 AS composite,
  CASE WHEN count(*) OVER (PARTITION BY nu_ano) > 1
       THEN CAST(rank() OVER (PARTITION BY nu_ano ORDER BY total) - 1 AS DOUBLE) / (count(*) OVER (PARTITION BY nu_ano) - 1)
       ELSE 0 END AS percentile
FROM scored
