-- Planar area (holes subtracted) and area-weighted centroid of every polygon record, by the shoelace formula.
WITH layers AS (
  SELECT 'city' AS layer, record_no, geocodigo AS region_key, geometry FROM city_shapes WHERE geometry IS NOT NULL
  UNION ALL
  SELECT 'state', record_no, sigla, geometry FROM state_shapes WHERE geometry IS NOT NULL
), polys AS (
  SELECT layer, record_no, region_key, geometry, unnest(generate_series(1, len(geometry))) AS pi FROM layers
), rings AS (
  SELECT layer, record_no, region_key, pi, geometry[pi] AS poly, unnest(generate_series(1, len(geometry[pi]))) AS ri FROM polys
), edges AS (
  SELECT layer, record_no, region_key, pi, ri, poly[ri] AS ring, unnest(generate_series(1, len(poly[ri]))) AS i FROM rings
), terms AS (
  SELECT layer, record_no, region_key, pi, ri, len(ring) AS n,
    ring[i] AS a, ring[CASE WHEN i = len(ring) THEN 1 ELSE i + 1 END] AS b
  FROM edges
), per_ring AS (
  SELECT layer, record_no, region_key, pi, ri,
    CASE WHEN max(n) >= 3 THEN sum(a.x * b.y - b.x * a.y) / 2 ELSE 0 END AS signed_area,
    CASE WHEN max(n) >= 3 THEN sum((a.x + b.x) * (a.x * b.y - b.x * a.y)) / 6 ELSE 0 END AS mx,
    CASE WHEN max(n) >= 3 THEN sum((a.y + b.y) * (a.x * b.y - b.x * a.y)) / 6 ELSE 0 END AS my
  FROM terms
  GROUP BY ALL
), signed AS (
  SELECT layer, record_no, region_key,
    CASE WHEN ri > 1 THEN -1 ELSE 1 END * abs(signed_area) AS area,
    CASE WHEN ri > 1 THEN -1 ELSE 1 END * sign(signed_area) * mx AS mx,
    CASE WHEN ri > 1 THEN -1 ELSE 1 END * sign(signed_area) * my AS my
  FROM per_ring
), all_records AS (
  SELECT layer, record_no, region_key FROM layers
)
SELECT r.layer, r.record_no, r.region_key, coalesce(sum(s.area), 0) AS area,
  CASE WHEN coalesce(sum(s.area), 0) <> 0 THEN sum(s.mx) / sum(s.area) END AS centroid_x,
  CASE WHEN coalesce(sum(s.area), 0) <> 0 THEN sum(s.my) / sum(s.area) END AS centroid_y
FROM all_records r LEFT JOIN signed s USING (layer, record_no, region_key)
GROUP BY ALL
