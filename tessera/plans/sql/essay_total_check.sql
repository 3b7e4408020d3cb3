-- Essays whose total differs from the sum of the five competency scores.
WITH v AS (
  SELECT nu_ano, nu_inscricao, CASE WHEN regexp_matches(trim(nu_nota_redacao), '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$') THEN CAST(trim(nu_nota_redacao) AS DECIMAL(24,8)) END AS essay,
    CASE WHEN regexp_matches(trim(nu_nota_comp1), '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$') THEN CAST(trim(nu_nota_comp1) AS DECIMAL(24,8)) END + CASE WHEN regexp_matches(trim(nu_nota_comp2), '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$') THEN CAST(trim(nu_nota_comp2) AS DECIMAL(24,8)) END + CASE WHEN regexp_matches(trim(nu_nota_comp3), '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$') THEN CAST(trim(nu_nota_comp3) AS DECIMAL(24,8)) END + CASE WHEN regexp_matches(trim(nu_nota_comp4), '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$') THEN CAST(trim(nu_nota_comp4) AS DECIMAL(24,8)) END + CASE WHEN regexp_matches(trim(nu_nota_comp5), '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$') THEN CAST(trim(nu_nota_comp5) AS DECIMAL(24,8)) END AS comp_sum
  FROM exam_records
)
SELECT DISTINCT nu_ano, nu_inscricao, CAST(essay AS DOUBLE) AS essay, CAST(comp_sum AS DOUBLE) AS comp_sum
FROM v
WHERE essay IS NOT NULL AND comp_sum IS NOT NULL AND essay <> comp_sum
