-- Bounding box and stored point count of every polygon record.
WITH layers AS (
  SELECT 'city' AS layer, record_no, geocodigo AS region_key, geometry FROM city_shapes WHERE geometry IS NOT NULL
  UNION ALL
  SELECT 'state', record_no, sigla, geometry FROM state_shapes WHERE geometry IS NOT NULL
), pts AS (
  SELECT layer, record_no, region_key, unnest(flatten(flatten(geometry))) AS p FROM layers
)
SELECT layer, record_no, region_key, min(p.x) AS min_x, max(p.x) AS max_x, min(p.y) AS min_y, max(p.y) AS max_y,
  count(*) AS points
FROM pts
GROUP BY ALL
