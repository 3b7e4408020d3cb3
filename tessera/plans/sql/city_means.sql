-- Eligible count and the five null-skipping subject means per edition, city and state.
WITH distinct_rows AS (
  SELECT DISTINCT * FROM exam_records
), eligible AS (
  SELECT nu_ano, co_municipio_residencia, sg_uf_residencia,
    CASE WHEN regexp_matches(trim(nu_nota_cn), '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$') THEN CAST(trim(nu_nota_cn) AS DECIMAL(24,8)) END AS v_cn,
    CASE WHEN regexp_matches(trim(nu_nota_ch), '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$') THEN CAST(trim(nu_nota_ch) AS DECIMAL(24,8)) END AS v_ch,
    CASE WHEN regexp_matches(trim(nu_nota_lc), '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$') THEN CAST(trim(nu_nota_lc) AS DECIMAL(24,8)) END AS v_lc,
    CASE WHEN regexp_matches(trim(nu_nota_mt), '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$') THEN CAST(trim(nu_nota_mt) AS DECIMAL(24,8)) END AS v_mt,
    CASE WHEN regexp_matches(trim(nu_nota_redacao), '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$') THEN CAST(trim(nu_nota_redacao) AS DECIMAL(24,8)) END AS v_redacao
  FROM distinct_rows
  WHERE in_treineiro = '0' AND coalesce(CASE WHEN regexp_matches(trim(tp_presenca_cn), '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$') THEN CAST(trim(tp_presenca_cn) AS DOUBLE) END = 1, false) AND coalesce(CASE WHEN regexp_matches(trim(tp_presenca_ch), '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$') THEN CAST(trim(tp_presenca_ch) AS DOUBLE) END = 1, false) AND coalesce(CASE WHEN regexp_matches(trim(tp_presenca_lc), '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$') THEN CAST(trim(tp_presenca_lc) AS DOUBLE) END = 1, false) AND coalesce(CASE WHEN regexp_matches(trim(tp_presenca_mt), '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$') THEN CAST(trim(tp_presenca_mt) AS DOUBLE) END = 1, false)
), partials AS (
  SELECT nu_ano, co_municipio_residencia, sg_uf_residencia, count(*) AS count,
    CAST(sum(v_cn) * 100000000 AS HUGEINT) AS s_cn, count(v_cn) AS n_cn,
    CAST(sum(v_ch) * 100000000 AS HUGEINT) AS s_ch, count(v_ch) AS n_ch,
    CAST(sum(v_lc) * 100000000 AS HUGEINT) AS s_lc, count(v_lc) AS n_lc,
    CAST(sum(v_mt) * 100000000 AS HUGEINT) AS s_mt, count(v_mt) AS n_mt,
    CAST(sum(v_redacao) * 100000000 AS HUGEINT) AS s_redacao, count(v_redacao) AS n_redacao
  FROM eligible
  GROUP BY ALL
), means AS (
  -- exact subject means as integers scaled by 10^18, rounded half up
  SELECT *,
    CASE WHEN n_cn > 0 THEN (s_cn * 20000000000 + n_cn) // (2 * n_cn) END AS m_cn,
    CASE WHEN n_ch > 0 THEN (s_ch * 20000000000 + n_ch) // (2 * n_ch) END AS m_ch,
    CASE WHEN n_lc > 0 THEN (s_lc * 20000000000 + n_lc) // (2 * n_lc) END AS m_lc,
    CASE WHEN n_mt > 0 THEN (s_mt * 20000000000 + n_mt) // (2 * n_mt) END AS m_mt,
    CASE WHEN n_redacao > 0 THEN (s_redacao * 20000000000 + n_redacao) // (2 * n_redacao) END AS m_redacao
  FROM partials
), totals AS (
  SELECT *, m_cn + m_ch + m_lc + m_mt + m_redacao AS t FROM means
), halves AS (
  -- nota_med = round_half_even(t / 5 / 10^18, 1) = round_half_even(2 t / 10^18) / 10
  SELECT *, (2 * t) // 1000000000000000000 AS q, (2 * t) % 1000000000000000000 AS r FROM totals
)
SELECT nu_ano, co_municipio_residencia, sg_uf_residencia, count, CASE WHEN n_ch > 0 THEN CAST(s_ch AS DOUBLE) / 100000000 / n_ch END AS nu_nota_ch, CASE WHEN n_cn > 0 THEN CAST(s_cn AS DOUBLE) / 100000000 / n_cn END AS nu_nota_cn, CASE WHEN n_lc > 0 THEN CAST(s_lc AS DOUBLE) / 100000000 / n_lc END AS nu_nota_lc, CASE WHEN n_mt > 0 THEN CAST(s_mt AS DOUBLE) / 100000000 / n_mt END AS nu_nota_mt, CASE WHEN n_redacao > 0 THEN CAST(s_redacao AS DOUBLE) / 100000000 / n_redacao END AS nu_nota_redacao
FROM halves
