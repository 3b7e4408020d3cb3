-- Attendance, absence and elimination counts and rates per test, state and edition.
WITH distinct_rows AS (SELECT DISTINCT * FROM exam_records),
codes AS (
  SELECT nu_ano, sg_uf_residencia, 'CN' AS test, CASE WHEN regexp_matches(trim(tp_presenca_cn), '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$') THEN CAST(trim(tp_presenca_cn) AS DOUBLE) END AS code FROM distinct_rows
  UNION ALL
  SELECT nu_ano, sg_uf_residencia, 'CH' AS test, CASE WHEN regexp_matches(trim(tp_presenca_ch), '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$') THEN CAST(trim(tp_presenca_ch) AS DOUBLE) END AS code FROM distinct_rows
  UNION ALL
  SELECT nu_ano, sg_uf_residencia, 'LC' AS test, CASE WHEN regexp_matches(trim(tp_presenca_lc), '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$') THEN CAST(trim(tp_presenca_lc) AS DOUBLE) END AS code FROM distinct_rows
  UNION ALL
  SELECT nu_ano, sg_uf_residencia, 'MT' AS test, CASE WHEN regexp_matches(trim(tp_presenca_mt), '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$') THEN CAST(trim(tp_presenca_mt) AS DOUBLE) END AS code FROM distinct_rows
)
SELECT nu_ano, sg_uf_residencia, test,
  count(*) AS registered,
  count(*) FILTER (WHERE code = 1) AS present,
  count(*) FILTER (WHERE code = 0) AS absent,
  count(*) FILTER (WHERE code = 2) AS eliminated,
  count(*) FILTER (WHERE code IS NULL OR code NOT IN (0, 1, 2)) AS other,
  CAST(count(*) FILTER (WHERE code = 1) AS DOUBLE) / count(*) AS present_rate
FROM codes
GROUP BY ALL
