"""Shards along a Hilbert curve through several metadata dimensions, so that readers can skip files on any of them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql import Window

from tessera.sources.tables import read_table


def as_number(df: DataFrame, name: str) -> Column:
    """A column as a number in the same order; text counts by its first seven bytes."""
    if isinstance(df.schema[name].dataType, T.StringType):
        return F.conv(F.rpad(F.hex(F.substring(F.col(f"`{name}`").cast("binary"), 1, 7)), 14, "0"), 16, 10).cast("double")
    return F.col(f"`{name}`").cast("double")


def hilbert_index(cell: Column, dimensions: int, bits: int) -> Column:
    """Position on the Hilbert curve of an array of ``dimensions`` whole numbers below ``2**bits``."""
    steps = F.array(*[F.struct(F.lit(1 << b).alias("q"), F.lit(i).alias("i")) for b in range(bits - 1, 0, -1) for i in range(dimensions)])

    def turn(x: Column, s: Column) -> Column:
        own = F.get(x, s["i"])
        high, swap = own.bitwiseAND(s["q"]) != 0, F.get(x, F.lit(0)).bitwiseXOR(own).bitwiseAND(s["q"] - 1)
        return F.transform(x, lambda v, j: F.when((j == 0) & high, v.bitwiseXOR(s["q"] - 1)).when(~high & ((j == 0) | (j == s["i"])), v.bitwiseXOR(swap)).otherwise(v))

    turned = F.aggregate(steps, cell, turn) if bits > 1 else cell
    gray = F.aggregate(turned, F.array().cast("array<int>"), lambda out, v: F.concat(out, F.array(v.bitwiseXOR(F.coalesce(F.get(out, F.size(out) - 1), F.lit(0))))))
    last = lambda g: F.aggregate(F.array(*[F.lit(1 << b) for b in range(bits - 1, -1, -1)]), F.lit(0), lambda t, q: F.when((F.get(g, F.lit(dimensions - 1)).bitwiseAND(q) != 0) & (q > 1), t.bitwiseXOR(q - 1)).otherwise(t))
    places = F.array(*[F.struct(F.lit(1 << b).alias("q"), F.lit(i).alias("i")) for b in range(bits - 1, -1, -1) for i in range(dimensions)])
    mixed = F.transform(F.array(gray), lambda g: F.transform(g, lambda v: v.bitwiseXOR(last(g))))[0]
    return F.transform(F.array(mixed), lambda g: F.aggregate(places, F.lit(0).cast("bigint"), lambda n, p: 2 * n + F.when(F.get(g, p["i"]).bitwiseAND(p["q"]) != 0, 1).otherwise(0)))[0]


def shard_by_curve(df: DataFrame, dimensions: list[str], key: str, shards: int = 16, bits: int = 5, run_rows: int = 20_000) -> DataFrame:
    """``row`` (all columns of ``df``), ``shard`` and ``slot`` for every row; shard sizes differ by one row at most.

    Each dimension is cut into ``2**bits`` steps between its least and greatest value; nulls
    take the first. Rows are ordered by the cells' place on the curve, then by ``key``, and cut into runs
    of equal length. A cell of more than ``run_rows`` rows is ordered in parts, chosen by the
    hash of ``key``, so no task sorts a whole crowded cell. Rows of equal key and cell, repeated
    ones included, take neighbouring slots. An empty table has no shards.
    """
    ends = df.agg(*[f(as_number(df, d)).alias(f"{n}{i}") for i, d in enumerate(dimensions) for n, f in (("low", F.min), ("high", F.max))]).first()
    top = (1 << bits) - 1

    def step(i: int, name: str) -> Column:
        low, high = ends[f"low{i}"], ends[f"high{i}"]
        if low is None or low == high:
            return F.lit(0)
        return F.coalesce(F.floor((as_number(df, name) - low) / (high - low) * top + 0.5).cast("int"), F.lit(0))

    rows = df.select(F.struct(*[F.col(f"`{c}`") for c in df.columns]).alias("row"), F.array(*[step(i, d) for i, d in enumerate(dimensions)]).alias("cell"), F.xxhash64(f"`{key}`").alias("hash"))
    cells = rows.groupBy("cell").count().select("cell", hilbert_index(F.col("cell"), len(dimensions), bits).alias("curve"), F.ceil(F.col("count") / run_rows).alias("parts"))
    if (1 << bits * len(dimensions)) <= 1 << 16:
        cells = F.broadcast(cells)
    rows = rows.join(cells, "cell").select("row", "curve", F.pmod("hash", "parts").alias("part"), "hash")
    everything = Window.orderBy("curve", "part")
    runs = rows.groupBy("curve", "part").count().select("curve", "part", (F.sum("count").over(everything) - F.col("count")).alias("before"), F.sum("count").over(Window.partitionBy()).alias("total"))
    order = Window.partitionBy("curve", "part").orderBy(F.col(f"row.`{key}`"), "hash")
    placed = rows.withColumn("n", F.row_number().over(order)).join(runs, ["curve", "part"]).withColumn("at", F.col("before") + F.col("n") - 1)
    placed = placed.withColumn("shard", F.expr(f"cast((at * {shards}) div total as int)"))
    return placed.select("row", "shard", F.expr(f"at - (shard * total + {shards - 1}) div {shards}").alias("slot"))


def write_shards(placed: DataFrame, path: str) -> None:
    """Write the result of :func:`shard_by_curve` as one folder per shard, its rows in slot order."""
    rows = placed.repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot")
    rows.select("row.*", "shard").write.partitionBy("shard").parquet(path)


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place in 16 shards of equal row counts, along language, source and length."""
    text = F.coalesce("text", F.lit(""))
    docs = read_table(spark, folder, "documents").select("doc_id", "lang", "source", (F.octet_length(text) + 1).cast("bigint").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"), F.log2(F.length(text) + 1).alias("length"))
    placed = shard_by_curve(docs, ["lang", "source", "length"], "doc_id")
    return placed.select("row.doc_id", "row.size", "row.text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
