-- Missing shapes, open or short rings and wrongly oriented rings of every polygon record.
WITH layers AS (
  SELECT 'city' AS layer, record_no, geometry FROM city_shapes
  UNION ALL
  SELECT 'state', record_no, geometry FROM state_shapes
), missing AS (
  SELECT layer, record_no FROM layers
  WHERE geometry IS NULL OR coalesce(len(flatten(flatten(geometry))), 0) = 0
), polys AS (
  SELECT layer, record_no, geometry, unnest(generate_series(1, len(geometry))) AS pi
  FROM layers WHERE (layer, record_no) NOT IN (SELECT layer, record_no FROM missing)
), rings AS (
  SELECT layer, record_no, pi, geometry[pi] AS poly, unnest(generate_series(1, len(geometry[pi]))) AS ri FROM polys
), edges AS (
  SELECT layer, record_no, pi, ri, poly[ri] AS ring, unnest(generate_series(1, greatest(len(poly[ri]), 1))) AS i FROM rings
), per_ring AS (
  SELECT layer, record_no, pi, ri, max(len(ring)) AS n,
    bool_or(len(ring) > 0 AND (ring[1].x <> ring[len(ring)].x OR ring[1].y <> ring[len(ring)].y)) AS open_ring,
    CASE WHEN max(len(ring)) >= 3 THEN sum(
      ring[i].x * ring[CASE WHEN i = len(ring) THEN 1 ELSE i + 1 END].y
      - ring[CASE WHEN i = len(ring) THEN 1 ELSE i + 1 END].x * ring[i].y) / 2 ELSE 0 END AS signed_area
  FROM edges
  GROUP BY ALL
), issues AS (
  SELECT layer, record_no, 'open_ring' AS issue, count(*) FILTER (WHERE open_ring) AS rings FROM per_ring GROUP BY ALL
  UNION ALL
  SELECT layer, record_no, 'short_ring', count(*) FILTER (WHERE n < 4) FROM per_ring GROUP BY ALL
  UNION ALL
  SELECT layer, record_no, 'shell_orientation', count(*) FILTER (WHERE ri = 1 AND signed_area >= 0) FROM per_ring GROUP BY ALL
  UNION ALL
  SELECT layer, record_no, 'hole_orientation', count(*) FILTER (WHERE ri > 1 AND signed_area <= 0) FROM per_ring GROUP BY ALL
)
SELECT layer, record_no, issue, rings FROM issues WHERE rings > 0
UNION ALL
SELECT layer, record_no, 'null_geometry', 0 FROM missing
