"""The shapefile data source on a hand-packed two-record layer."""

import struct
import tempfile

from tessera.sources.shapefile import nest_rings, read_layer

SHELL = [(0.0, 0.0), (0.0, 4.0), (4.0, 4.0), (4.0, 0.0), (0.0, 0.0)]  # clockwise
HOLE = [(1.0, 1.0), (2.0, 1.0), (2.0, 2.0), (1.0, 2.0), (1.0, 1.0)]  # counter-clockwise
ISLAND = [(10.0, 10.0), (10.0, 11.0), (11.0, 11.0), (11.0, 10.0), (10.0, 10.0)]


def polygon_content(rings):
    pts = [p for r in rings for p in r]
    parts = [sum(len(r) for r in rings[:i]) for i in range(len(rings))]
    xs, ys = [p[0] for p in pts], [p[1] for p in pts]
    c = struct.pack("<i4d2i", 5, min(xs), min(ys), max(xs), max(ys), len(rings), len(pts))
    c += struct.pack(f"<{len(parts)}i", *parts)
    return c + struct.pack(f"<{2 * len(pts)}d", *[v for p in pts for v in p])


def write_fixture(base):
    contents = [polygon_content([SHELL, ISLAND, HOLE]), struct.pack("<i", 0)]
    header = lambda words: struct.pack(">7i", 9994, 0, 0, 0, 0, 0, words) + struct.pack("<2i8d", 1000, 5, 0, 0, 11, 11, 0, 0, 0, 0)
    with open(base + ".shp", "wb") as shp, open(base + ".shx", "wb") as shx:
        shp.write(header(50 + sum(4 + len(c) // 2 for c in contents)))
        shx.write(header(50 + 4 * len(contents)))
        off = 50
        for i, c in enumerate(contents, start=1):
            shp.write(struct.pack(">2i", i, len(c) // 2) + c)
            shx.write(struct.pack(">2i", off, len(c) // 2))
            off += 4 + len(c) // 2
    # dBASE III: two character fields, CODE (7) and NAME (10), names in Latin-1 as the .cpg says.
    with open(base + ".dbf", "wb") as dbf:
        dbf.write(struct.pack("<4BIHH20x", 3, 124, 1, 1, 2, 32 + 64 + 1, 1 + 7 + 10))
        dbf.write(b"CODE".ljust(11, b"\x00") + b"C" + b"\x00" * 4 + bytes([7, 0]) + b"\x00" * 14)
        dbf.write(b"NAME".ljust(11, b"\x00") + b"C" + b"\x00" * 4 + bytes([10, 0]) + b"\x00" * 14)
        dbf.write(b"\x0d")
        dbf.write(b" 1100000" + "São João".encode("latin-1").ljust(10, b" "))
        dbf.write(b" 1100001" + b"Vazio".ljust(10, b" "))
        dbf.write(b"\x1a")
    with open(base + ".prj", "w") as f:
        f.write('GEOGCS["GCS_SIRGAS_2000",DATUM["D_SIRGAS_2000",SPHEROID["GRS_1980",6378137.0,298.257222101]],'
                'PRIMEM["Greenwich",0.0],UNIT["Degree",0.0174532925199433],AUTHORITY["EPSG",4674]]')
    with open(base + ".cpg", "w") as f:
        f.write("ISO-8859-1")


def test_reads_records_attributes_and_nesting(spark):
    base = tempfile.mkdtemp(prefix="tessera-shp-") + "/layer"
    write_fixture(base)
    rows = sorted(read_layer(spark, base + ".shp", "city", "code", "name").collect(), key=lambda r: r.record_no)
    assert [(r.layer, r.record_no, r.region_key, r.nome, r.srid) for r in rows] == [
        ("city", 0, "1100000", "São João", 4674),
        ("city", 1, "1100001", "Vazio", 4674),
    ]
    g = [[[(p.x, p.y) for p in ring] for ring in poly] for poly in rows[0].geometry]
    assert g == [[SHELL, HOLE], [ISLAND]]  # the hole moves under the shell that contains it
    assert rows[1].geometry is None


def test_nest_rings_keeps_file_order():
    assert nest_rings([SHELL, HOLE, ISLAND]) == [[SHELL, HOLE], [ISLAND]]
