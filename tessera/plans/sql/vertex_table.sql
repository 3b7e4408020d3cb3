-- One row per stored ring vertex of both layers, with ring, hole and drawing-order numbers.
WITH layers AS (
  SELECT 'city' AS layer, record_no, geocodigo AS region_key, nome, geometry FROM city_shapes WHERE geometry IS NOT NULL
  UNION ALL
  SELECT 'state', record_no, sigla, nome, geometry FROM state_shapes WHERE geometry IS NOT NULL
), polys AS (
  SELECT layer, record_no, region_key, nome, geometry, unnest(generate_series(1, len(geometry))) AS pi FROM layers
), rings AS (
  SELECT layer, record_no, region_key, nome, pi, geometry[pi] AS poly, unnest(generate_series(1, len(geometry[pi]))) AS ri
  FROM polys
), numbered AS (
  SELECT layer, record_no, region_key, nome, pi, ri, poly[ri] AS ring,
    CAST(row_number() OVER (PARTITION BY layer, record_no ORDER BY pi, ri) AS INTEGER) AS piece,
    coalesce(sum(len(poly[ri])) OVER (PARTITION BY layer, record_no ORDER BY pi, ri ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS before
  FROM rings
), points AS (
  SELECT *, unnest(generate_series(1, len(ring))) AS k FROM numbered
)
SELECT layer, CAST(record_no AS VARCHAR) AS id, piece, CAST(before + k AS INTEGER) AS "order", ri > 1 AS hole,
  CAST(record_no AS VARCHAR) || '.' || CAST(piece AS VARCHAR) AS "group",
  ring[k].x AS long, ring[k].y AS lat, region_key, nome
FROM points
