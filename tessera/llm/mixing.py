"""Mixing sources to target weights: blocks of words drawn from each source through a pseudorandom permutation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.storage import stored
from tessera.sources.tables import read_table

WORD = r"[^\x20\x09-\x0D]+"
#: Rounds of the block permutation.
ROUNDS = 24


def source_targets(sizes: DataFrame, weights: tuple[float, ...], most_repeats: int) -> DataFrame:
    """Add each source's ``target``: its weighted share of all words, at most ``most_repeats`` times its own.

    ``sizes`` holds ``source``, ``source_size`` and ``documents``. Sources take the weights in
    turn, by code point, null last. What a full source cannot take is shared again by weight. That ends
    at one level for all others, found by filling the sources in the order in which they become full.
    """
    place = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    limit = F.col("source_size") * most_repeats
    ranked = sizes.withColumn("weight", F.get(F.array(*map(F.lit, map(float, weights))), place % len(weights))).withColumn("full_at", limit / F.col("weight"))
    order = Window.orderBy("full_at", F.asc_nulls_last("source"))
    every = Window.partitionBy()
    filled = F.sum(limit).over(order) - limit
    open_weight = F.sum("weight").over(every) - F.sum("weight").over(order) + F.col("weight")
    levels = ranked.withColumn("level", (F.sum("source_size").over(every) - filled) / open_weight)
    levels = levels.withColumn("level", F.min(F.when(F.col("full_at") > F.col("level"), F.struct("full_at", "level"))).over(every)["level"])
    return levels.withColumn("target", F.least(limit.cast("double"), F.coalesce(F.col("level") * F.col("weight"), limit.cast("double")))).drop("full_at", "level")


def mirrors_of(source: Column, blocks: Column, seed: int) -> Column:
    """What the rounds of a source's permutation mirror its blocks at."""
    return F.transform(F.sequence(F.lit(1), F.lit(ROUNDS)), lambda r: F.struct(r.alias("round"), F.pmod(F.xxhash64(F.lit(seed), source, r), blocks).alias("at")))


def slot_of_block(block: Column, blocks: Column, mirrors: Column, source: Column, seed: int) -> Column:
    """Where the source's permutation puts a block: a shuffle of 0 to ``blocks - 1`` that needs no table.

    In each round a block may swap places with its mirror image; a hash of the pair decides.
    """

    def swap(x: Column, mirror: Column) -> Column:
        other = F.pmod(mirror["at"] - x + blocks, blocks)
        return F.when(F.xxhash64(F.lit(seed), source, mirror["round"], F.greatest(x, other)) % 2 == 0, other).otherwise(x)

    return F.aggregate(mirrors, block, swap)


def words(text: str = "text") -> Column:
    """Number of words of a text; a null text has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("bigint")


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), most_repeats: int = 3, block_words: int = 128, shards: int = 16, seed: int = 11, run_rows: int = 5_000) -> DataFrame:
    """Choose which words of each row a mix of sources takes, and to which output shards they go.

    The words of a source, one document after another, are packed into blocks of
    ``block_words``. Its target fixes how many slots of the mix it fills. Slot ``j`` holds the
    block that the permutation puts at ``j`` modulo the number of blocks, so every block comes
    once before any comes again. Each slot is dealt to one of ``shards`` by its hash, which makes
    the sources' counts in a shard multinomial draws. A block knows its slots, so they are joined without a shuffle.

    ``docs`` holds ``source``, ``size`` (its number of words, as :func:`words` counts them) and any other columns.
    Returns ``row`` (all columns of ``docs``), ``source_size``, ``target`` and ``pieces``: for each of the row's blocks ``start`` and ``words``, its part of
    the row, and ``shards``, one entry for each time it is taken. Texts without words have no pieces. Rows are ordered by hash within parts of about ``run_rows`` rows, so no
    task sorts a whole source; runs over the same rows agree.
    """
    columns = [F.col(f"`{c}`") for c in docs.columns]
    rows = docs.select(F.struct(*columns).alias("row"), "size", "source", F.xxhash64(*columns).alias("hash"))
    sources = source_targets(rows.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("documents")), weights, most_repeats)
    # A source without words has one block, which is empty, and no slots.
    blocks = F.greatest(F.ceil(F.col("source_size") / block_words), F.lit(1))
    sources = sources.withColumn("blocks", blocks).withColumn("mirrors", mirrors_of(F.col("source"), F.col("blocks"), seed))
    rows = rows.join(sources.withColumnRenamed("source", "s"), F.col("source").eqNullSafe(F.col("s"))).drop("s", "weight")
    rows = rows.withColumn("part", F.pmod("hash", F.ceil(F.col("documents") / run_rows)))
    offsets = rows.groupBy("source", "part").agg(F.sum("size").alias("words")).withColumn("before", F.sum("words").over(Window.partitionBy("source").orderBy("part")) - F.col("words"))
    offsets = offsets.select(F.col("source").alias("s"), F.col("part").alias("p"), "before")
    order = Window.partitionBy("source", "part").orderBy("hash").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rows = rows.withColumn("end", F.sum("size").over(order)).join(offsets, F.col("source").eqNullSafe(F.col("s")) & (F.col("part") == F.col("p")))
    rows = rows.withColumn("end", F.col("end") + F.col("before"))
    rows = rows.withColumn("slots", F.round(F.col("target") / F.greatest("source_size", F.lit(1)) * F.col("blocks")).cast("bigint"))

    first = F.col("end") - F.col("size")

    def piece(b: Column) -> Column:
        start = F.greatest(b * block_words, first)
        slot = slot_of_block(b, F.col("blocks"), F.col("mirrors"), F.col("source"), seed)
        turns = F.sequence(F.lit(0), F.lit(most_repeats - 1))
        taken = F.transform(F.array(slot), lambda s: F.filter(F.transform(turns, lambda e: s + e * F.col("blocks")), lambda x: x < F.col("slots")))[0]
        dealt = F.transform(taken, lambda s: F.pmod(F.xxhash64(F.lit(seed), F.col("source"), s), F.lit(shards)).cast("int"))
        return F.struct((start - first).alias("start"), (F.least((b + 1) * block_words, F.col("end")) - start).alias("words"), dealt.alias("shards"))

    blocks = F.when(F.col("size") > 0, F.sequence(F.expr(f"(end - size) div {block_words}"), F.expr(f"(end - 1) div {block_words}"))).otherwise(F.array().cast("array<bigint>"))
    return rows.select("row", "source_size", "target", F.transform(blocks, piece).alias("pieces"))


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """The mix as documents with the columns of ``docs``: a row for each time that a text, or part of it, is taken.

    A text taken whole keeps its form; the words of a part are joined by spaces and ``n_chars``, if present, is counted again.
    """
    whole = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row")
    sized = stored(docs.select(whole, "source", words().alias("size")), "sized")
    rows = mix_sources(sized, **options).select("row.row", "pieces")
    times = F.array_max(F.transform("pieces", lambda p: F.size(p["shards"])))
    rows = rows.select("row", "pieces", times.alias("times"))
    # An outer explode: Spark would compute the pieces a second time to filter rows before a plain one.
    rows = rows.select("row", "pieces", F.explode_outer(F.when(F.col("times") > 0, F.sequence(F.lit(1), F.col("times")))).alias("turn")).filter("turn is not null")
    rows = rows.withColumn("taken", F.filter("pieces", lambda p: F.size(p["shards"]) >= F.col("turn")))
    found = F.regexp_extract_all("row.text", F.lit(WORD), 0)
    part = F.transform(F.array(found), lambda w: F.array_join(F.flatten(F.transform("taken", lambda p: F.slice(w, (p["start"] + 1).cast("int"), p["words"].cast("int")))), " "))[0]
    rows = rows.withColumn("text", F.when(F.size("taken") == F.size("pieces"), F.col("row.text")).otherwise(part))
    new = {"text": F.col("text")} | ({"n_chars": F.length("text").cast(docs.schema["n_chars"].dataType)} if "n_chars" in docs.columns else {})
    return rows.select(*[new.get(c, F.col(f"row.`{c}`")).alias(c) for c in docs.columns])


def mixed_words(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document a mix of the sources by weights 5, 2 and 1 takes."""
    found = mix_sources(stored(read_table(spark, folder, "documents").select("doc_id", "source", words().alias("size")), "sizes"))
    taken = F.aggregate("pieces", F.lit(0).cast("bigint"), lambda n, p: n + p["words"] * F.size(p["shards"]))
    return found.select("row.doc_id", "row.size", "source_size", "target", taken.alias("taken"))
