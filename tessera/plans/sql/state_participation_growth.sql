-- Distinct registrations per state and edition and growth over the previous edition.
WITH editions AS (
  SELECT nu_ano, lag(nu_ano) OVER (ORDER BY CAST(nu_ano AS DOUBLE), nu_ano) AS prev_ano
  FROM (SELECT DISTINCT nu_ano FROM exam_records WHERE nu_ano IS NOT NULL)
),
counts AS (
  SELECT sg_uf_residencia, nu_ano, count(DISTINCT nu_inscricao) AS registrations FROM exam_records GROUP BY ALL
)
SELECT c.sg_uf_residencia, c.nu_ano, c.registrations,
  CASE WHEN e.prev_ano IS NULL THEN NULL ELSE coalesce(p.registrations, 0) END AS previous,
  CASE WHEN coalesce(p.registrations, 0) > 0 AND e.prev_ano IS NOT NULL
       THEN CAST(c.registrations AS DOUBLE) / p.registrations - 1 END AS growth
FROM counts c
JOIN editions e ON e.nu_ano = c.nu_ano
LEFT JOIN counts p ON p.nu_ano = e.prev_ano AND p.sg_uf_residencia IS NOT DISTINCT FROM c.sg_uf_residencia
