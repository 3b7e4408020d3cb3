"""Training texts from conversations, with each speaker in turn as the assistant."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.sources.tables import read_table


def rotate_speakers(turns: DataFrame, narrators: tuple[str, ...] = ("system",), part_turns: int = 500) -> DataFrame:
    """Render every conversation once for each of its speakers, who becomes the assistant; the others are named users.

    ``turns`` holds ``conv_id``, ``turn``, ``role`` (the speaker) and ``text``. Narrators are no
    speakers: their turns stay as they are and are never trained on. Returns ``conv_id``, ``part``,
    ``speaker``, ``n_turns``, ``text`` (the turns as ``<|role|>``, a line with the words, and
    ``<|end|>``) and ``masks``: ``start`` and ``end`` (exclusive) of each character span that the
    assistant says, its end mark included.

    Turns are ordered by number, null last, then by speaker and text; repeated rows count once. A
    conversation is cut where the turn number passes a multiple of ``part_turns``, so that none is too long for a task.
    Each part is rendered for all speakers of the conversation, and later parts begin with the narrators' turns that open
    it; ``n_turns`` leaves these repeated ones out.
    A null speaker is called ``unknown``, a null text is empty, and each turn without ``conv_id``
    stands alone. Conversations of narrators only have a null speaker and no masks. Marks inside a text are broken up, so they cannot end a turn.
    """
    own = F.when(F.col("conv_id").isNull(), F.xxhash64("turn", "role", "text"))
    said = turns.select("conv_id", "turn", "role", "text", own.alias("own"), F.floor(F.col("turn") / part_turns).cast("bigint").alias("part")).distinct()
    # Turns without a number end the last part of their conversation.
    last = said.filter("turn is not null").groupBy("conv_id").agg(F.max("part").alias("last"))
    loose = said.filter("turn is null").drop("part").join(last, "conv_id", "left").withColumn("part", F.coalesce("last", F.lit(0)).cast("bigint"))
    said = said.filter("turn is not null").unionByName(loose.drop("last"))
    message = F.struct(F.col("turn").isNull().alias("unplaced"), "turn", F.coalesce("role", F.lit("unknown")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    talks = said.groupBy("conv_id", "own", "part").agg(F.array_sort(F.collect_list(message)).alias("turns"))
    narrator = lambda role: role.isin(*narrators) if narrators else F.lit(False)
    speakers = F.array_distinct(F.filter(F.transform("turns", lambda t: t["role"]), lambda r: ~narrator(r)))

    # Only conversations of several parts need more than a part holds; the part is in the join's key, so long ones are spread.
    placed = said.filter("conv_id is not null").select("conv_id", "part", message.alias("m"))
    spoken = F.when(~narrator(F.col("m.role")), F.struct("m.unplaced", "m.turn", "m.role"))
    cut = placed.groupBy("conv_id").agg(F.collect_set("part").alias("parts"), F.collect_set(spoken["role"]).alias("all_speakers"), F.min(spoken).alias("first")).filter("size(parts) > 1")
    early = placed.filter(narrator(F.col("m.role"))).join(cut.select("conv_id", "first"), "conv_id").filter(F.struct("m.unplaced", "m.turn", "m.role") < F.col("first"))
    opening = early.groupBy("conv_id").agg(F.array_sort(F.collect_list("m")).alias("opening"))
    whole = cut.join(opening, "conv_id", "left").select("conv_id", F.explode("parts").alias("part"), "all_speakers", "opening")
    talks = talks.join(whole, ["conv_id", "part"], "left").withColumn("n_turns", F.size("turns"))
    repeated = F.filter("opening", lambda t: t < F.col("turns")[0])
    talks = talks.select("conv_id", "part", "n_turns", F.when(F.col("opening").isNull(), F.col("turns")).otherwise(F.concat(repeated, "turns")).alias("turns"), F.explode_outer(F.coalesce("all_speakers", speakers)).alias("speaker"))

    def rendered(t: Column) -> Column:
        mine = F.coalesce(t["role"] == F.col("speaker"), F.lit(False))
        safe = lambda x: F.replace(x, F.lit("<|"), F.lit("< |"))
        head = F.when(mine, "<|assistant|>\n").when(narrator(t["role"]), F.concat(F.lit("<|"), t["role"], F.lit("|>\n"))).otherwise(F.concat(F.lit("<|user name="), F.replace(safe(t["role"]), F.lit("|>"), F.lit("| >")), F.lit("|>\n")))
        return F.struct(head.alias("head"), F.concat(safe(t["text"]), F.lit("<|end|>\n")).alias("body"), mine.alias("mine"))

    def add_mask(state: Column, m: Column) -> Column:
        start = state["at"] + F.length(m["head"])
        end = start + F.length(m["body"])
        span = F.struct(start.alias("start"), (end - 1).alias("end"))
        return F.struct(end.alias("at"), F.when(m["mine"], F.concat(state["masks"], F.array(span))).otherwise(state["masks"]).alias("masks"))

    talks = talks.withColumn("lines", F.transform("turns", rendered))
    none = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int>>").alias("masks"))
    text = F.array_join(F.transform("lines", lambda m: F.concat(m["head"], m["body"])), "")
    return talks.select("conv_id", "part", "speaker", "n_turns", text.alias("text"), F.aggregate("lines", none, add_mask)["masks"].alias("masks"))


def conversation_views(spark: SparkSession, folder: str) -> DataFrame:
    """Every conversation from the view of each of its speakers."""
    return rotate_speakers(read_table(spark, folder, "conversations"))
