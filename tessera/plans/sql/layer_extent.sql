-- Coordinate range of every stored point of each polygon layer.
WITH layers AS (
  SELECT 'city' AS layer, geometry FROM city_shapes WHERE geometry IS NOT NULL
  UNION ALL
  SELECT 'state', geometry FROM state_shapes WHERE geometry IS NOT NULL
), pts AS (
  SELECT layer, unnest(flatten(flatten(geometry))) AS p FROM layers
)
SELECT layer, min(p.x) AS min_long, max(p.x) AS max_long, min(p.y) AS min_lat, max(p.y) AS max_lat
FROM pts
GROUP BY layer
