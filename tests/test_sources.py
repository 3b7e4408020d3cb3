"""Delivered-file parsing and archive expansion on small made-up files."""

import io
import os
import tempfile
import zipfile
from datetime import datetime

from tessera.sources import archives

HEADER = "NU_INSCRICAO;NU_ANO;CO_MUNICIPIO_RESIDENCIA;NO_MUNICIPIO_RESIDENCIA;SG_UF_RESIDENCIA;IN_TREINEIRO;TP_PRESENCA_CN;TP_PRESENCA_CH;TP_PRESENCA_LC;TP_PRESENCA_MT;NU_NOTA_CN;NU_NOTA_CH;NU_NOTA_LC;NU_NOTA_MT;NU_NOTA_REDACAO"
T1 = datetime(2020, 1, 1, 10, 0, 0)
T2 = datetime(2020, 1, 5, 10, 0, 0)


def lines_frame(spark, files):
    """files: {(path, landed_at): [bytes lines]} -> a raw-lines table."""
    rows = []
    for (path, landed), lines in files.items():
        for i, line in enumerate(lines, start=1):
            rows.append((path, i, bytearray(line), landed))
    return spark.createDataFrame(rows, "file_path string, line_no long, line binary, landed_at timestamp")


def made_up_files():
    # Made-up delivered files: UTF-8, Latin-1 and ASCII, one with reordered columns and CR line ends.
    utf8 = [HEADER.encode(), "123456789012;2017;1100000;São João;UA;0;1;1;1;1;500;500;500;500;700".encode(),
            '123456789013;2017;1100000;"Vila; distrito sede";UA;0;1;1;1;1;500;500;500;n/d;'.encode(),
            b"123456789014;2017;1100000", b"#### corrupt line", b""]
    latin = [HEADER.encode(), "223456789012;2018;1200000;Açu;UB;0;1;1;1;1;1;1;1;1;1".encode("latin-1")]
    names = HEADER.split(";")
    reordered = ";".join(reversed(names))
    ascii_ = [(reordered + "\r").encode(), b"700;600;500;400;300;1;1;1;1;0;UC;Ita;1300000;2019;323456789012\r"]
    return {("a.csv", T1): utf8, ("b.csv", T1): latin, ("c.csv", T1): ascii_, ("a.csv", T2): utf8}


def made_up_zip() -> bytes:
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        z.writestr("rel/", b"")
        z.writestr("rel/data.csv", b"first")
        z.writestr("../escape.txt", b"bad")
        z.writestr("/abs.txt", b"bad")
        z.writestr("rel/data.csv", b"second")
    return buf.getvalue()


def test_archive_extract_refuses_escapes_and_overwrites(spark):
    target = tempfile.mkdtemp(prefix="tessera-zip-")
    df = spark.createDataFrame([("r.zip", T1, bytearray(made_up_zip()))], "archive_name string, fetched_at timestamp, content binary")
    rows = sorted(tuple(r) for r in archives.extract_archives(df, target).collect())
    assert rows == [
        ("r.zip", 2, "rel/data.csv", 5, "extracted"),
        ("r.zip", 3, "../escape.txt", 3, "rejected"),
        ("r.zip", 4, "/abs.txt", 3, "rejected"),
        ("r.zip", 5, "rel/data.csv", 6, "extracted"),
    ]
    with open(os.path.join(target, "r", "rel", "data.csv"), "rb") as f:
        assert f.read() == b"second"
    assert not os.path.exists(os.path.join(target, "escape.txt"))
    assert not os.path.exists(os.path.join(target, "r", "..", "escape.txt"))
