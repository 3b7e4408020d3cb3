"""Topology-preserving outline simplification, per feature, on executors.

Each ring is first reduced with Douglas and Peucker (1973) at the given
tolerance, measuring point-to-segment distances in the plane (degrees, no
reprojection).  The result is then repaired in the spirit of Saalfeld (1999):
while an output segment crosses another segment of the same feature, the
farthest dropped vertex under it is put back and both halves are reduced
again, so dropped points stay within the tolerance; a shell that a hole has
left gets all its vertices back.  Kept vertices are always a subsequence of
the input ring starting at its first point, so rings stay closed, and every
ring keeps at least 4 points, so no ring is lost.  Crossings that the input
itself has stay.

The work is per record: :func:`simplify_features` runs it with
``mapInArrow`` over Arrow batches, without a shuffle.  Neighbouring features
may diverge along shared borders.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame


def _seg_dist(px: np.ndarray, py: np.ndarray, ax: float, ay: float, bx: float, by: float) -> np.ndarray:
    """Distances of points to the segment a-b (to the point when a == b)."""
    dx, dy = bx - ax, by - ay
    ll = dx * dx + dy * dy
    if ll == 0.0:
        return np.hypot(px - ax, py - ay)
    t = np.clip(((px - ax) * dx + (py - ay) * dy) / ll, 0.0, 1.0)
    return np.hypot(px - (ax + t * dx), py - (ay + t * dy))


def douglas_peucker(x: np.ndarray, y: np.ndarray, tol: float) -> np.ndarray:
    """Indices kept by Douglas-Peucker on the chain 0..n-1, iteratively."""
    n = len(x)
    if n <= 2:
        return np.arange(n)
    keep = np.zeros(n, dtype=bool)
    keep[0] = keep[n - 1] = True
    stack = [(0, n - 1)]
    while stack:
        a, b = stack.pop()
        if b - a < 2:
            continue
        d = _seg_dist(x[a + 1 : b], y[a + 1 : b], x[a], y[a], x[b], y[b])
        i = int(np.argmax(d))
        if d[i] > tol:
            k = a + 1 + i
            keep[k] = True
            stack.append((a, k))
            stack.append((k, b))
    return np.flatnonzero(keep)


def _farthest_between(x: np.ndarray, y: np.ndarray, a: int, b: int) -> int:
    d = _seg_dist(x[a + 1 : b], y[a + 1 : b], x[a], y[a], x[b], y[b])
    return a + 1 + int(np.argmax(d))


def _put_back(x: np.ndarray, y: np.ndarray, a: int, b: int, tol: float) -> np.ndarray:
    """Vertices that split the segment a-b at its farthest dropped vertex, both halves within ``tol`` again."""
    k = _farthest_between(x, y, a, b)
    return np.concatenate([a + douglas_peucker(x[a : k + 1], y[a : k + 1], tol), k + douglas_peucker(x[k : b + 1], y[k : b + 1], tol)])


def _ensure_min_points(x: np.ndarray, y: np.ndarray, idx: np.ndarray, tol: float, minimum: int = 4) -> np.ndarray:
    """Put back the farthest dropped vertices until the ring has ``minimum`` points."""
    while len(idx) < min(minimum, len(x)):
        spans = [(a, b, _farthest_between(x, y, a, b)) for a, b in zip(idx[:-1], idx[1:]) if b - a >= 2]
        a, b, _ = max(spans, key=lambda s: _seg_dist(x[s[2]], y[s[2]], x[s[0]], y[s[0]], x[s[1]], y[s[1]]))
        idx = np.union1d(idx, _put_back(x, y, a, b, tol))
    return idx


def _orient(ax, ay, bx, by, cx, cy):
    return np.sign((bx - ax) * (cy - ay) - (by - ay) * (cx - ax))


def _on_segment(ax, ay, bx, by, px, py):
    return (
        (np.minimum(ax, bx) <= px)
        & (px <= np.maximum(ax, bx))
        & (np.minimum(ay, by) <= py)
        & (py <= np.maximum(ay, by))
    )


def _overlapping_boxes(segs: np.ndarray, most: int = 2_000_000) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of segments whose bounding boxes meet, found by a sweep along x, in blocks of about ``most`` pairs."""
    x1, y1, x2, y2 = segs.T
    order = np.argsort(np.minimum(x1, x2), kind="stable")
    low, high = np.minimum(x1, x2)[order], np.maximum(x1, x2)[order]
    bottom, top = np.minimum(y1, y2)[order], np.maximum(y1, y2)[order]
    later = np.searchsorted(low, high, "right") - np.arange(len(segs)) - 1
    done = np.concatenate([[0], np.cumsum(later)])
    s = 0
    while s < len(segs):
        e = max(s + 1, int(np.searchsorted(done, done[s] + most, "right")) - 1)
        i = np.repeat(np.arange(s, e), later[s:e])
        j = i + 1 + np.arange(len(i)) - (done[i] - done[s])
        meet = (bottom[i] <= top[j]) & (bottom[j] <= top[i])
        yield order[i[meet]], order[j[meet]]
        s = e


def crossing_segments(
    segs: np.ndarray, ring_of: np.ndarray, pos_of: np.ndarray, ring_len: np.ndarray, fresh: np.ndarray | None = None
) -> set[int]:
    """Indices of segments that cross or overlap another, non-adjacent segment.

    ``segs`` is ``(m, 4)`` of x1, y1, x2, y2.  Segments touching only at a
    shared end point are not crossings.  With ``fresh`` (a flag per segment)
    only pairs with a fresh segment are tested.
    """
    bad: set[int] = set()
    x1, y1, x2, y2 = segs.T
    for pi, pj in _overlapping_boxes(segs):
        # Consecutive segments of one ring share a vertex by construction.
        gap = np.abs(pos_of[pi] - pos_of[pj])
        tested = ~((ring_of[pi] == ring_of[pj]) & ((gap == 1) | (gap == ring_len[ring_of[pi]] - 1)))
        if fresh is not None:
            tested &= fresh[pi] | fresh[pj]
        pi, pj = pi[tested], pj[tested]
        ax, ay, bx, by = x1[pi], y1[pi], x2[pi], y2[pi]
        cx, cy, dx, dy = x1[pj], y1[pj], x2[pj], y2[pj]
        o1, o2 = _orient(ax, ay, bx, by, cx, cy), _orient(ax, ay, bx, by, dx, dy)
        o3, o4 = _orient(cx, cy, dx, dy, ax, ay), _orient(cx, cy, dx, dy, bx, by)

        def touches(o, px, py, qx, qy, rx, ry):
            """An end point p on the segment q-r, but not at its ends."""
            return (o == 0) & _on_segment(qx, qy, rx, ry, px, py) & ~((px == qx) & (py == qy)) & ~((px == rx) & (py == ry))

        hit = (
            ((o1 * o2 < 0) & (o3 * o4 < 0))
            | touches(o1, cx, cy, ax, ay, bx, by)
            | touches(o2, dx, dy, ax, ay, bx, by)
            | touches(o3, ax, ay, cx, cy, dx, dy)
            | touches(o4, bx, by, cx, cy, dx, dy)
        )
        bad.update(pi[hit].tolist(), pj[hit].tolist())
    return bad


def point_in_ring(px: float, py: float, x: np.ndarray, y: np.ndarray) -> bool:
    """Even-odd test of a point against a closed ring."""
    x0, y0, x1, y1 = x[:-1], y[:-1], x[1:], y[1:]
    cond = (y0 > py) != (y1 > py)
    with np.errstate(divide="ignore", invalid="ignore"):
        xs = x0 + (py - y0) * (x1 - x0) / (y1 - y0)
    return bool(np.count_nonzero(cond & (px < xs)) % 2 == 1)


def _shell_to_restore(flat: list, kept: list[np.ndarray]) -> int | None:
    """A simplified shell that one of its holes has left, if any."""
    shell = 0
    for r, (ri, x, y) in enumerate(flat):
        if ri == 0:
            shell = r
            continue
        _, sx, sy = flat[shell]
        if len(kept[shell]) == len(sx):
            continue
        sx, sy = sx[kept[shell]], sy[kept[shell]]
        on_shell = set(zip(sx.tolist(), sy.tolist()))
        probe = next((p for p in zip(x[kept[r]].tolist(), y[kept[r]].tolist()) if p not in on_shell), None)
        if probe is not None and not point_in_ring(*probe, sx, sy):
            return shell
    return None


def simplify_rings(polygons: list[list[tuple[np.ndarray, np.ndarray]]], tol: float) -> list[list[np.ndarray]]:
    """Kept vertex indices for every ring of one feature (polygons of rings of x, y arrays).

    Every round puts vertices back, so the repairs end with the input outline at the latest.
    """
    flat = [(ri, x, y) for poly in polygons for ri, (x, y) in enumerate(poly)]
    if not flat:
        return [[] for _ in polygons]
    kept = [_ensure_min_points(x, y, douglas_peucker(x, y, tol), tol) for _, x, y in flat]
    first = np.cumsum([0] + [len(x) for _, x, _ in flat])
    all_x, all_y = np.concatenate([x for _, x, _ in flat]), np.concatenate([y for _, _, y in flat])
    tested = np.zeros(0, np.int64)
    while True:
        a = np.concatenate([k[:-1] + f for k, f in zip(kept, first)])
        b = np.concatenate([k[1:] + f for k, f in zip(kept, first)])
        ring_len = np.array([max(len(k) - 1, 0) for k in kept])
        ring_of = np.repeat(np.arange(len(kept)), ring_len)
        pos_of = np.concatenate([np.arange(n) for n in ring_len])
        names = a * len(all_x) + b
        segs = np.column_stack([all_x[a], all_y[a], all_x[b], all_y[b]])
        bad = crossing_segments(segs, ring_of, pos_of, ring_len, ~np.isin(names, tested))
        tested = names
        split = [s for s in bad if b[s] - a[s] >= 2]
        for s in split:
            r = ring_of[s]
            _, x, y = flat[r]
            kept[r] = np.union1d(kept[r], _put_back(x, y, a[s] - first[r], b[s] - first[r], tol))
        if split:
            continue
        shell = _shell_to_restore(flat, kept)
        if shell is None:
            break
        kept[shell] = np.arange(len(flat[shell][1]))
    rings = iter(kept)
    return [[next(rings) for _ in poly] for poly in polygons]


def _simplify_geometry_column(geom: pa.Array, tol: float) -> pa.Array:
    """Simplify a whole Arrow column of nested polygons."""
    geom = geom.combine_chunks() if isinstance(geom, pa.ChunkedArray) else geom
    nulls = geom.is_null().to_numpy(zero_copy_only=False)
    poly_off = np.asarray(geom.offsets)
    poly_off = poly_off - poly_off[0]
    rings = geom.flatten()
    ring_off = np.asarray(rings.offsets)
    ring_off = ring_off - ring_off[0]
    pts = rings.flatten()
    pt_off = np.asarray(pts.offsets)
    pt_off = pt_off - pt_off[0]
    xy = pts.flatten()
    xs = xy.field("x").to_numpy(zero_copy_only=False)
    ys = xy.field("y").to_numpy(zero_copy_only=False)

    out_x, out_y = [], []
    new_pt_off, new_ring_off, new_poly_off = [0], [0], [0]
    for f in range(len(geom)):
        if not nulls[f]:
            polys = []
            for p in range(poly_off[f], poly_off[f + 1]):
                rs = []
                for r in range(ring_off[p], ring_off[p + 1]):
                    a, b = pt_off[r], pt_off[r + 1]
                    rs.append((xs[a:b], ys[a:b]))
                polys.append(rs)
            kept = simplify_rings(polys, tol)
            for poly, kpoly in zip(polys, kept):
                for (x, y), k in zip(poly, kpoly):
                    out_x.append(x[k])
                    out_y.append(y[k])
                    new_pt_off.append(new_pt_off[-1] + len(k))
                new_ring_off.append(new_ring_off[-1] + len(poly))
            new_poly_off.append(new_poly_off[-1] + len(polys))
        else:
            new_poly_off.append(new_poly_off[-1])
    # Ring offsets index into points, polygon offsets into rings, feature offsets into polygons.
    fx = np.concatenate(out_x) if out_x else np.zeros(0)
    fy = np.concatenate(out_y) if out_y else np.zeros(0)
    point_type = xy.type
    values = pa.StructArray.from_arrays([pa.array(fx, pa.float64()), pa.array(fy, pa.float64())], fields=list(point_type))
    ring_arr = pa.ListArray.from_arrays(pa.array(new_pt_off, pa.int32()), values, type=pts.type)
    poly_arr = pa.ListArray.from_arrays(pa.array(new_ring_off, pa.int32()), ring_arr, type=rings.type)
    feat_offsets = pa.array(new_poly_off, pa.int32())
    return pa.ListArray.from_arrays(feat_offsets, poly_arr, type=geom.type, mask=pa.array(nulls, pa.bool_()))


def simplify_batches(batches: Iterator[pa.RecordBatch], tol: float, column: str = "geometry") -> Iterator[pa.RecordBatch]:
    for batch in batches:
        i = batch.schema.get_field_index(column)
        cols = list(batch.columns)
        cols[i] = _simplify_geometry_column(batch.column(i), tol)
        yield pa.RecordBatch.from_arrays(cols, schema=batch.schema)


def simplify_features(features: DataFrame, tolerance: float, column: str = "geometry") -> DataFrame:
    """Every record's geometry simplified within ``tolerance`` degrees, other columns unchanged."""
    tol = float(tolerance)

    def run(batches):
        return simplify_batches(batches, tol, column)

    # A layer is often one small file with many costly features: spread the
    # records over the cluster's task slots before the per-feature work.
    spark = features.sparkSession
    slots = max(spark.sparkContext.defaultParallelism, 1) * 2
    return features.repartition(slots).mapInArrow(run, features.schema)
