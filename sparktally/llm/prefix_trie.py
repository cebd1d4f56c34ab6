"""The prefix trie of conversations that were branched off others, built from fingerprints alone.

A branched conversation starts with the first turns of another one and goes on with its own.  Its
text is never put together.  The fingerprint of a row of turns is a polynomial of their hashes, and
fingerprints can be multiplied like the rows they stand for: ``ab`` has the fingerprint of ``a``
plus that of ``b`` moved along by the length of ``a``.  So each prefix of a branched conversation
follows from the running fingerprints of the two conversations that it is made of.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sparktally.llm.common import staged
from sparktally.operators.ordering import number_rows_within

#: Fingerprints are four polynomials modulo this prime, one for each base.
PRIME = 2**31 - 1
BASES = (1_234_567_891, 987_654_323, 1_618_033_989, 271_828_183)
LANES = range(len(BASES))
#: Turns whose fingerprints one task adds up at most.
BLOCK_TURNS = 1024
#: Characters of a text that order turns of one number before its hash does.
ORDERING_CHARS = 64

NODE = ["depth", "node_a", "node_b"]
PARENT = ["parent_a", "parent_b"]


def _power(base: int, exponent: str) -> str:
    """SQL for ``base`` to the power of the column ``exponent``, modulo the prime."""
    sql = "1L"
    for bit in range(31):
        factor = pow(base, 1 << bit, PRIME)
        sql = f"({sql} * IF(({exponent} & {1 << bit}L) <> 0, {factor}L, 1L) % {PRIME}L)"
    return sql


def _key(lanes: list[str], names: tuple[str, str]) -> list[Column]:
    """Four lanes of 31 bits as two numbers."""
    a, b, c, d = lanes
    return [F.expr(f"({a}) * {1 << 31}L + ({b})").alias(names[0]), F.expr(f"({c}) * {1 << 31}L + ({d})").alias(names[1])]


def running_fingerprints(turns: DataFrame) -> DataFrame:
    """Each turn of ``turns`` (``conv_id``, ``turn``, ``role``, ``text``) with sums up to it.

    Returns ``conv_id``, ``pos`` (1, 2, ... by turn, nulls first, then by role and text),
    ``turn_a`` and ``turn_b`` (two hashes that stand for the turn), ``n_chars`` of the turn,
    ``chars`` up to and including it, and the fingerprints ``before0`` .. and ``upto0`` .. of the
    turns before it and up to it.  Turns are numbered and added up in blocks, so a conversation
    that holds most of a table is spread over many tasks.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    slim = turns.where("conv_id is not null").select(
        "conv_id",
        "turn",
        role.alias("role"),
        F.substring(text, 1, ORDERING_CHARS).alias("opening"),
        F.xxhash64(role, text).alias("turn_a"),
        F.xxhash64(F.lit("second"), text, role).alias("turn_b"),
        F.length(text).cast("long").alias("n_chars"),
    )
    order = [F.col("turn").asc_nulls_first(), F.col("role"), F.col("opening"), F.col("turn_a"), F.col("turn_b")]
    each = number_rows_within(slim, ["conv_id"], order, "pos").select(
        "conv_id",
        "pos",
        "turn_a",
        "turn_b",
        "n_chars",
        F.floor((F.col("pos") - 1) / BLOCK_TURNS).alias("block"),
        *[
            F.expr(f"pmod(xxhash64(turn_a, turn_b, {i}), {PRIME}L) * {_power(BASES[i], 'pos')} % {PRIME}L").alias(f"own{i}")
            for i in LANES
        ],
    )
    sums = {"chars": "n_chars"} | {f"upto{i}": f"own{i}" for i in LANES}
    inside = Window.partitionBy("conv_id", "block").orderBy("pos")
    before = Window.partitionBy("conv_id").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = each.groupBy("conv_id", "block").agg(*[F.sum(c).alias(s) for s, c in sums.items()])
    earlier = blocks.select(
        "conv_id", "block", *[F.coalesce(F.sum(s).over(before), F.lit(0)).alias(f"earlier_{s}") for s in sums]
    )
    summed = each.select("*", *[F.sum(c).over(inside).alias(s) for s, c in sums.items()])
    return summed.join(earlier, ["conv_id", "block"]).select(
        "conv_id",
        "pos",
        "turn_a",
        "turn_b",
        "n_chars",
        F.expr("chars + earlier_chars").alias("chars"),
        *[F.expr(f"(upto{i} + earlier_upto{i}) % {PRIME}L").alias(f"upto{i}") for i in LANES],
        *[F.expr(f"(upto{i} + earlier_upto{i} - own{i}) % {PRIME}L").alias(f"before{i}") for i in LANES],
    )


def _branches(own: DataFrame, origin: Column, kept: Column, most_kept: int) -> DataFrame:
    """What each conversation is made of, in one row.

    ``head``: the turns that it takes from its origin, after an entry for none at all; ``skipped``:
    how many of its own turns these replace; ``start`` and ``cut``: the last entry of ``head`` and
    of its own skipped turns; ``length`` and ``all_chars`` of the whole.
    """
    lanes = [f"upto{i}" for i in LANES]
    entry = F.struct("pos", "turn_a", "turn_b", "n_chars", "chars", *lanes)
    nothing = F.struct(
        *[F.lit(0).cast("long").alias(c) for c in ("pos", "turn_a", "turn_b", "n_chars", "chars", *lanes)]
    )
    first = F.sort_array(F.collect_list(F.when(F.col("pos") <= most_kept, entry)))
    convs = own.groupBy("conv_id").agg(
        F.max("pos").alias("n_turns"), F.max("chars").alias("own_chars"), F.concat(F.array(nothing), first).alias("first")
    )
    convs = staged(convs, "prefix-trie-openings")
    made = convs.select("*", origin.alias("origin"), kept.cast("int").alias("skipped")).join(
        convs.select(F.col("conv_id").alias("origin"), F.col("first").alias("theirs")), "origin", "left"
    )
    made = made.withColumn("head", F.slice(F.coalesce("theirs", F.array(nothing)), F.lit(1), F.col("skipped") + 1))
    return made.select(
        "conv_id",
        "skipped",
        "head",
        F.element_at("head", -1).alias("start"),
        F.element_at(F.slice("first", F.lit(1), F.col("skipped") + 1), -1).alias("cut"),
        F.expr("size(head) - 1 + greatest(n_turns - skipped, 0)").alias("length"),
        "own_chars",
    ).withColumn("all_chars", F.expr("start.chars + own_chars - cut.chars"))


def rebuilt_prefixes(turns: DataFrame, origin: Column, kept: Column, most_kept: int) -> DataFrame:
    """One row for each conversation and each number of its first turns, from none to all.

    Returns ``conv_id``, the fingerprint of the prefix (``depth``, ``node_a``, ``node_b``) and of
    the one before (``parent_a``, ``parent_b``), the last turn's hashes ``turn_a`` and ``turn_b``,
    ``chars_before`` it, ``all_chars`` of the conversation, and whether the prefix is all of it.
    """
    own = staged(running_fingerprints(turns), "prefix-trie-turns")
    branches = staged(_branches(own, origin, kept, most_kept), "prefix-trie-branches")
    names, above = ("node_a", "node_b"), ("parent_a", "parent_b")
    shared = ["conv_id", "all_chars", F.expr("depth = length").alias("is_end")]
    heads = branches.select("*", F.posexplode("head").alias("depth", "last")).withColumn(
        "parent", F.when(F.col("depth") > 0, F.get("head", F.col("depth") - 1))
    )
    heads = heads.select(
        *shared,
        F.col("depth").cast("long").alias("depth"),
        *_key([f"last.upto{i}" for i in LANES], names),
        *_key([f"parent.upto{i}" for i in LANES], above),
        "last.turn_a",
        "last.turn_b",
        F.expr("last.chars - last.n_chars").alias("chars_before"),
    )
    # The origin may hold fewer turns than are skipped; the own turns then move up.
    back = [f"element_at(array({', '.join(f'{pow(b, -n, PRIME)}L' for n in range(most_kept + 1))}), moved + 1)" for b in BASES]
    combined = lambda side: [
        f"(start.upto{i} + pmod({side}{i} - cut.upto{i}, {PRIME}L) * {back[i]}) % {PRIME}L" for i in LANES
    ]
    tails = own.join(branches, "conv_id").where("pos > skipped").withColumn("moved", F.expr("skipped - size(head) + 1"))
    tails = tails.withColumn("depth", F.col("pos") - F.col("moved")).select(
        *shared,
        "depth",
        *_key(combined("upto"), names),
        *_key(combined("before"), above),
        "turn_a",
        "turn_b",
        F.expr("start.chars + chars - n_chars - cut.chars").alias("chars_before"),
    )
    return heads.unionByName(tails)


def _end_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each node of sorted rows the SHA-256 of its ids, comma-joined, however many they are."""
    node, digest = None, None
    for batch in batches:
        done = []
        for *here, conv_id in zip(*[column.to_pylist() for column in batch.columns]):
            if here != node:
                if node:
                    done.append((*node, digest.hexdigest()))
                node, digest = here, hashlib.sha256(str(conv_id).encode())
            else:
                digest.update(f",{conv_id}".encode())
        if done:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*done)], [*NODE, "ends_sha256"])
    if node:
        yield pa.RecordBatch.from_arrays([pa.array([v]) for v in (*node, digest.hexdigest())], [*NODE, "ends_sha256"])


def prefix_trie(turns: DataFrame, origin: Column, kept: Column, most_kept: int) -> DataFrame:
    """The distinct prefixes of all conversations after branching, one row each.

    ``origin`` and ``kept`` are expressions over ``conv_id``: a conversation starts with the first
    ``kept`` turns (``most_kept`` at most) of the conversation ``origin``, or with none if there is
    no such conversation, and goes on with its own turns after its first ``kept``.

    Returns ``conv_id`` (the smallest conversation that begins with the prefix), ``depth`` (its
    turns), ``parent_conv_id``, ``n_convs`` (conversations that begin with it), ``n_children``,
    ``n_leaves`` (complete longest conversations below it), ``saved_tokens`` (characters below it
    that a trie stores once instead of once for each conversation) and ``ends_sha256`` (digest of
    the conversations that end there).

    Null roles and texts are empty; rows without a conversation are left out; a repeated row is a
    turn like others.  An empty table gives no rows.  Raises an error if two different prefixes
    have one fingerprint: the hashes of their last turns and their parents would differ.
    """
    rows = staged(rebuilt_prefixes(turns, origin, kept, most_kept), "prefix-trie-rows")
    checked = ["turn_a", "turn_b", *PARENT]
    same = " and ".join(f"min({c}) <=> max({c})" for c in checked)
    nodes = rows.groupBy(*NODE).agg(
        F.min("conv_id").alias("conv_id"),
        F.expr(f"if({same}, count(*), raise_error('two prefixes share a fingerprint'))").cast("long").alias("n_convs"),
        *[F.min(c).alias(c) for c in PARENT],
        F.min("chars_before").alias("chars_before"),
    )
    nodes = staged(nodes, "prefix-trie-nodes")
    children = nodes.where("depth > 0").groupBy((F.col("depth") - 1).alias("depth"), *PARENT)
    children = children.agg(F.count("*").alias("n_children")).toDF(*NODE, "n_children")
    nodes = staged(nodes.join(children, NODE, "left").fillna(0, ["n_children"]), "prefix-trie-nodes")
    # The smallest conversation of a node stores its turn; the others repeat it.  A conversation
    # stores all turns from some depth on, so what it repeats is what comes before that depth.
    stores = nodes.groupBy("conv_id").agg(
        F.min("chars_before").alias("repeated_chars"), F.count_if(F.col("n_children") == 0).alias("leaves")
    )
    below = rows.join(staged(stores, "prefix-trie-stores"), "conv_id", "left").groupBy(*NODE).agg(
        F.sum(F.expr("greatest(coalesce(repeated_chars, all_chars) - chars_before, 0)")).alias("saved_tokens"),
        F.sum(F.coalesce("leaves", F.lit(0))).alias("n_leaves"),
    )
    ends = rows.where("is_end").select(*NODE, "conv_id").repartition(*NODE).sortWithinPartitions(*NODE, "conv_id")
    ends = ends.mapInArrow(_end_digests, "depth long, node_a long, node_b long, ends_sha256 string")
    parents = nodes.select(
        (F.col("depth") + 1).alias("depth"), *[F.col(n).alias(p) for n, p in zip(NODE[1:], PARENT)],
        F.col("conv_id").alias("parent_conv_id"),
    )
    return (
        nodes.join(below, NODE)
        .join(ends, NODE, "left")
        .join(parents, ["depth", *PARENT], "left")
        .select(
            "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
            F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
        )
    )
