"""Polygon operators on small hand-made shapes, and the simplification laws."""

import math

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from tessera.operators import geometry
from tessera.operators.simplify import crossing_segments, simplify_rings

GEOM = "array<array<array<struct<x:double,y:double>>>>"


def square(x0, y0, w, clockwise=True):
    pts = [(x0, y0), (x0, y0 + w), (x0 + w, y0 + w), (x0 + w, y0), (x0, y0)]
    return pts if clockwise else pts[::-1]


def feature(*polys):
    return [[[{"x": float(x), "y": float(y)} for x, y in ring] for ring in poly] for poly in polys]


def layer(spark, geoms):
    rows = [("city", i, f"c{i}", f"n{i}", g) for i, g in enumerate(geoms)]
    return spark.createDataFrame(rows, f"layer string, record_no long, region_key string, nome string, geometry {GEOM}")


def test_vertex_table_numbers_rings_and_points(spark):
    f = feature([square(0, 0, 4), square(1, 1, 1, clockwise=False)], [square(10, 10, 1)])
    rows = geometry.vertex_table(layer(spark, [f, None])).orderBy("order").collect()
    assert len(rows) == 15
    assert [r.piece for r in rows] == [1] * 5 + [2] * 5 + [3] * 5
    assert [r.hole for r in rows] == [False] * 5 + [True] * 5 + [False] * 5
    assert [r.order for r in rows] == list(range(1, 16))
    assert rows[5].group == "0.2"


def test_area_and_centroid_subtract_holes(spark):
    f = feature([square(0, 0, 4), square(1, 1, 2, clockwise=False)])
    r = geometry.area_and_centroid(layer(spark, [f])).first()
    assert math.isclose(r.area, 12.0)
    assert math.isclose(r.centroid_x, 2.0) and math.isclose(r.centroid_y, 2.0)


def test_validation_finds_each_issue(spark):
    open_ring = [(0, 0), (0, 1), (1, 1), (1, 0)]
    ccw_shell = square(0, 0, 1, clockwise=False)
    f = feature([open_ring], [ccw_shell, square(0.2, 0.2, 0.1)])
    issues = {(r.issue, r.rings) for r in geometry.geometry_issues(layer(spark, [f, None])).collect()}
    assert ("open_ring", 1) in issues
    assert ("shell_orientation", 1) in issues
    assert ("hole_orientation", 1) in issues
    assert ("null_geometry", 0) in issues


def test_boundary_lines_close_rings(spark):
    states = spark.createDataFrame(
        [(0, "UA", "A", feature([[(0, 0), (0, 1), (1, 1), (1, 0)]]))], f"record_no long, sigla string, nome string, geometry {GEOM}"
    )
    pts = geometry.boundary_lines(states).first().points
    assert pts[0] == pts[-1] and len(pts) == 5


def _arrays(ring):
    a = np.array(ring, dtype=float)
    return a[:, 0], a[:, 1]


def _check_laws(polys, kept, tol):
    segs, ring_of, pos_of, lens = [], [], [], []
    r = 0
    for poly, kpoly in zip(polys, kept):
        assert len(poly) == len(kpoly)
        for (x, y), k in zip(poly, kpoly):
            assert k[0] == 0 and k[-1] == len(x) - 1
            assert np.all(np.diff(k) > 0)
            assert len(k) >= min(4, len(x))
            # every dropped point is within tolerance of the kept segment spanning it
            for a, b in zip(k[:-1], k[1:]):
                for i in range(a + 1, b):
                    px, py = x[i], y[i]
                    ax, ay, bx, by = x[a], y[a], x[b], y[b]
                    dx, dy = bx - ax, by - ay
                    t = 0.0 if dx == dy == 0 else max(0.0, min(1.0, ((px - ax) * dx + (py - ay) * dy) / (dx * dx + dy * dy)))
                    assert math.hypot(px - ax - t * dx, py - ay - t * dy) <= tol + 1e-12
            segs.append(np.column_stack([x[k[:-1]], y[k[:-1]], x[k[1:]], y[k[1:]]]))
            ring_of.append(np.full(len(k) - 1, r))
            pos_of.append(np.arange(len(k) - 1))
            lens.append(len(k) - 1)
            r += 1
    bad = crossing_segments(np.vstack(segs), np.concatenate(ring_of), np.concatenate(pos_of), np.array(lens))
    assert not bad


@st.composite
def star_polygon(draw):
    n = draw(st.integers(min_value=5, max_value=60))
    radii = draw(st.lists(st.floats(min_value=0.5, max_value=1.0), min_size=n, max_size=n))
    pts = [(r * math.cos(-2 * math.pi * i / n), r * math.sin(-2 * math.pi * i / n)) for i, r in enumerate(radii)]
    return pts + [pts[0]]


@given(star_polygon(), st.sampled_from([0.01, 0.05, 0.2]))
@settings(max_examples=60, deadline=None)
def test_simplify_laws_on_random_stars(ring, tol):
    hole = [(0.1 * x, 0.1 * y) for x, y in ring[::-1]]
    polys = [[_arrays(ring), _arrays(hole)]]
    _check_laws(polys, simplify_rings(polys, tol), tol)


def test_tiny_island_keeps_four_points():
    island = square(5, 5, 0.001)
    polys = [[_arrays(square(0, 0, 1))], [_arrays(island)]]
    kept = simplify_rings(polys, 0.025)
    assert len(kept[1][0]) >= 4


def test_hole_in_shallow_bulge_stays_inside():
    shell = [(0, 0), (0, 1), (0.5, 1.004), (1, 1), (1, 0), (0, 0)]
    hole = [(0.45, 0.995), (0.55, 0.995), (0.55, 1.002), (0.5, 1.003), (0.45, 1.002), (0.45, 0.995)]
    polys = [[_arrays(shell), _arrays(hole)]]
    kept = simplify_rings(polys, 0.025)
    _check_laws(polys, kept, 0.025)


@given(st.lists(st.floats(min_value=0.2, max_value=1.0), min_size=4, max_size=14), st.sampled_from([0.03, 0.1, 1.0]))
@settings(max_examples=150, deadline=None)
def test_simplify_laws_on_small_rings_with_hole_and_island(radii, size):
    n = len(radii)
    ring = [(size * r * math.cos(-2 * math.pi * i / n), size * r * math.sin(-2 * math.pi * i / n)) for i, r in enumerate(radii)]
    ring.append(ring[0])
    hole, island = [(0.3 * x, 0.3 * y) for x, y in ring[::-1]], [(0.05 * x + 2, 0.05 * y) for x, y in ring]
    polys = [[_arrays(ring), _arrays(hole)], [_arrays(island)]]
    _check_laws(polys, simplify_rings(polys, 0.025), 0.025)
