"""Chat transcripts: drop logged snapshots of longer conversations, then render the others."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Turns that one running hash or one rendered part covers at most.
BLOCK_TURNS = 1024


def clean_turns(turns: DataFrame) -> DataFrame:
    """One row per turn: ``conv_id``, ``turn``, ``role``, ``text``.

    Turns without a conversation or a number cannot be placed and are left out.  A repeated row
    counts once; different rows of one turn number follow each other by role and text.  A null
    role becomes ``unknown``, a null text is empty.
    """
    return (
        turns.where("conv_id is not null and turn is not null")
        .select(
            "conv_id",
            "turn",
            F.coalesce("role", F.lit("unknown")).alias("role"),
            F.coalesce("text", F.lit("")).alias("text"),
        )
        .distinct()
    )


def prefix_hashes(turns: DataFrame) -> DataFrame:
    """For each turn of :func:`clean_turns` a hash of the conversation up to and including it.

    Returns ``conv_id``, ``turn``, ``h1`` and ``h2`` (128 bits together).  A prefix's hash joins
    the hashes of its numbered turns, so it can be summed up block by block: a conversation that
    holds most of a table is spread over its blocks.
    """
    each = turns.groupBy("conv_id", "turn").agg(
        F.bit_xor(F.xxhash64("turn", "role", "text")).alias("h1"),
        F.bit_xor(F.xxhash64(F.lit("second"), "text", "role", "turn")).alias("h2"),
    )
    each = each.withColumn("block", F.floor(F.col("turn") / BLOCK_TURNS))
    inside = Window.partitionBy("conv_id", "block").orderBy("turn")
    running = each.select(
        "conv_id", "block", "turn", *[F.bit_xor(h).over(inside).alias(h) for h in ("h1", "h2")]
    )
    before = Window.partitionBy("conv_id").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = each.groupBy("conv_id", "block").agg(F.bit_xor("h1").alias("h1"), F.bit_xor("h2").alias("h2"))
    earlier = blocks.select(
        "conv_id",
        "block",
        *[F.coalesce(F.bit_xor(h).over(before), F.lit(0)).alias(f"before_{h}") for h in ("h1", "h2")],
    )
    return running.join(earlier, ["conv_id", "block"]).select(
        "conv_id",
        "turn",
        *[F.col(h).bitwiseXOR(F.col(f"before_{h}")).alias(h) for h in ("h1", "h2")],
    )


def maximal_conversations(turns: DataFrame) -> DataFrame:
    """Each conversation that is not a snapshot of a longer one: ``conv_id``, ``begin`` (its first
    turn) and ``n`` (its turns).

    A conversation is a snapshot if another one begins with all of its turns, under the same
    numbers.  Of equal conversations the one with the smallest id stays.
    """
    prefixes = prefix_hashes(turns)
    ends = turns.groupBy("conv_id").agg(F.min("turn").alias("begin"), F.max("turn").alias("last"), F.count("*").alias("n"))
    prefixes = prefixes.join(ends, "conv_id").withColumn("rank", F.struct(-F.col("last"), "conv_id"))
    # One row per prefix names the longest conversation that begins with it.
    longest = prefixes.groupBy("turn", "h1", "h2").agg(F.min("rank").alias("longest"))
    whole = prefixes.where("turn = last")
    snapshot_of = (
        (whole["turn"] == longest["turn"])
        & (whole["h1"] == longest["h1"])
        & (whole["h2"] == longest["h2"])
        & (longest["longest"] < whole["rank"])
    )
    return whole.join(longest, snapshot_of, "left_anti").select("conv_id", "begin", "n")


def render_conversations(turns: DataFrame) -> DataFrame:
    """The maximal conversations of ``turns`` as marked-up text for training.

    Returns ``conv_id``, ``part``, ``n_turns`` and ``text``.  Conversations of up to BLOCK_TURNS
    turns have one part, number 0; longer ones are cut every BLOCK_TURNS turn numbers from their first
    turn on, so no row grows without bound.  A turn is ``<|im_start|>role``, a new line, its text and ``<|im_end|>``; such marks
    inside a text get a space so that they end nothing.
    """
    turns = clean_turns(turns)
    inert = lambda c: F.regexp_replace(c, r"<\|im_(start|end)\|>", "< |im_$1|>")
    line = F.concat(F.lit("<|im_start|>"), inert("role"), F.lit("\n"), inert("text"), F.lit("<|im_end|>"))
    part = F.when(F.col("n") > BLOCK_TURNS, F.floor((F.col("turn") - F.col("begin")) / BLOCK_TURNS)).otherwise(0)
    return (
        turns.join(maximal_conversations(turns), "conv_id")
        .groupBy("conv_id", part.alias("part"))
        .agg(F.sort_array(F.collect_list(F.struct("turn", "role", "text", line.alias("line")))).alias("all"))
        .select("conv_id", "part", F.size("all").alias("n_turns"), F.array_join("all.line", "\n").alias("text"))
    )
