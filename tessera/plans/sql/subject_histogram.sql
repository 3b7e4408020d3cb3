-- Eligible scores per edition and subject in 50-point bins.
WITH distinct_rows AS (SELECT DISTINCT * FROM exam_records),
eligible AS (SELECT * FROM distinct_rows WHERE in_treineiro = '0' AND coalesce(CASE WHEN regexp_matches(trim(tp_presenca_cn), '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$') THEN CAST(trim(tp_presenca_cn) AS DOUBLE) END = 1, false) AND coalesce(CASE WHEN regexp_matches(trim(tp_presenca_ch), '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$') THEN CAST(trim(tp_presenca_ch) AS DOUBLE) END = 1, false) AND coalesce(CASE WHEN regexp_matches(trim(tp_presenca_lc), '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$') THEN CAST(trim(tp_presenca_lc) AS DOUBLE) END = 1, false) AND coalesce(CASE WHEN regexp_matches(trim(tp_presenca_mt), '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$') THEN CAST(trim(tp_presenca_mt) AS DOUBLE) END = 1, false)),
scores AS (
  SELECT nu_ano, 'CN' AS subject, CASE WHEN regexp_matches(trim(nu_nota_cn), '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$') THEN CAST(trim(nu_nota_cn) AS DOUBLE) END AS score FROM eligible
  UNION ALL
  SELECT nu_ano, 'CH' AS subject, CASE WHEN regexp_matches(trim(nu_nota_ch), '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$') THEN CAST(trim(nu_nota_ch) AS DOUBLE) END AS score FROM eligible
  UNION ALL
  SELECT nu_ano, 'LC' AS subject, CASE WHEN regexp_matches(trim(nu_nota_lc), '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$') THEN CAST(trim(nu_nota_lc) AS DOUBLE) END AS score FROM eligible
  UNION ALL
  SELECT nu_ano, 'MT' AS subject, CASE WHEN regexp_matches(trim(nu_nota_mt), '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$') THEN CAST(trim(nu_nota_mt) AS DOUBLE) END AS score FROM eligible
  UNION ALL
  SELECT nu_ano, 'REDACAO' AS subject, CASE WHEN regexp_matches(trim(nu_nota_redacao), '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$') THEN CAST(trim(nu_nota_redacao) AS DOUBLE) END AS score FROM eligible
)
SELECT nu_ano, subject, CAST(50 * floor(score / 50) AS DOUBLE) AS bin_lo, count(*) AS candidates
FROM scores
WHERE score IS NOT NULL
GROUP BY ALL
