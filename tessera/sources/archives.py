"""Expanding fetched ZIP releases into a target folder, with a manifest of members.

Each archive row is handled by the task that holds it (``mapInPandas``);
members are streamed from the archive to ``<target>/<archive name>/<member>``
through a temporary name and an atomic rename, so a retried task simply
rewrites the same files.  Names that start with '/' or contain a '..'
segment are refused and write nothing.
"""

from __future__ import annotations

import io
import os
import shutil
import uuid
import zipfile
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame

MANIFEST_SCHEMA = "archive_name string, entry_no int, member string, bytes bigint, status string"


def escapes(name: str) -> bool:
    """True when a member name is absolute or has a '..' path segment."""
    return name.startswith("/") or ".." in name.replace("\\", "/").split("/")


def _archive_folder(archive_name: str) -> str:
    return archive_name[:-4] if archive_name.lower().endswith(".zip") else archive_name


def extract_one(archive_name: str, content: bytes, target: str) -> list[tuple]:
    """Expand one archive; return its manifest rows in central-directory order."""
    rows = []
    base = os.path.join(target, _archive_folder(archive_name))
    with zipfile.ZipFile(io.BytesIO(content)) as zf:
        for entry_no, info in enumerate(zf.infolist(), start=1):
            name = info.filename
            if name.endswith("/"):
                continue
            if escapes(name):
                rows.append((archive_name, entry_no, name, int(info.file_size), "rejected"))
                continue
            dest = os.path.join(base, name)
            os.makedirs(os.path.dirname(dest), exist_ok=True)
            tmp = f"{dest}.{uuid.uuid4().hex}.part"
            with zf.open(info) as src, open(tmp, "wb") as out:
                shutil.copyfileobj(src, out, 1 << 20)
            os.replace(tmp, dest)
            rows.append((archive_name, entry_no, name, int(info.file_size), "extracted"))
    return rows


def extract_archives(archives: DataFrame, target: str) -> DataFrame:
    """Manifest of every file entry of every archive, after expanding them under ``target``.

    The target must be storage every executor can write (a shared mount).
    Archives are spread one per partition so large releases expand in parallel.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            out = []
            for name, content in zip(pdf["archive_name"], pdf["content"]):
                out.extend(extract_one(name, bytes(content), target))
            yield pd.DataFrame(out, columns=["archive_name", "entry_no", "member", "bytes", "status"])

    slim = archives.select("archive_name", "content")
    return slim.repartition("archive_name").mapInPandas(run, MANIFEST_SCHEMA)
