"""Line deduplication: find runs of lines that repeat and delete all copies but the first."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sparktally.llm.common import staged

#: Words that a repeated run holds at least; shorter ones, like a lone brace, recur by chance.
MIN_WORDS = 5
#: Where a text is cut: before each line that isn't blank, so blank lines belong to the line above.
_CUT = r"\n(?=[^\n]*\S)"
_DOC = ["doc_id", "text_key"]


def _lines(docs: DataFrame, min_words: int) -> DataFrame:
    """Each line as a block of one: its document, position among the lines, id and words.

    Rows with the same id and text are one document.  Lines compare without the white space
    around them.  ``sizes`` has the words of each line of a block, as far as they matter.
    """
    line = F.regexp_replace("line", r"^\s+|\s+$", "")
    return (
        docs.select(*_DOC, F.posexplode(F.split("text", _CUT)).alias("pos", "line"))
        .select(*_DOC, "pos", line.alias("line"))
        .where("line <> ''")
        .select(
            *_DOC,
            "pos",
            F.unhex(F.md5("line")).alias("block"),
            F.array(F.least(F.size(F.split("line", r"\s+")), F.lit(min_words))).alias("sizes"),
        )
    )


def _repeated(blocks: DataFrame) -> DataFrame:
    """The blocks that occur more than once, with ``later``: whether an equal one came before.

    Counting combines equal blocks per partition first, so a line that most documents hold costs
    one row per partition.  The counts are written before they are joined back: then Spark knows
    their size, and can split the rows of such a line over tasks.
    """
    place = F.struct(F.col("doc_id").isNull().alias("no_id"), *_DOC, "pos")
    first = blocks.groupBy("block").agg(F.min(place).alias("first"), F.max(place).alias("last"))
    first = staged(first.where("first < last").select("block", "first"), "line-dedup")
    return blocks.join(first, "block").withColumn("later", F.col("first") < place).drop("first")


def _words(sizes: str = "sizes") -> Column:
    return F.aggregate(sizes, F.lit(0), lambda total, n: total + n)


def later_copies(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """The lines to delete: ``doc_id``, ``text_key`` and ``lines``, an array of positions from 0.

    The suffixes of the corpus, read line by line, are ordered by prefix doubling.  Suffixes that
    share their first 2^k lines form an interval of the suffix array; pairing each interval with
    the one 2^k lines further on gives those that share 2^(k+1).  A suffix leaves as soon as its
    prefix is unique.  Two intervals less than 2^k lines apart give the prefixes of all lengths
    in between.

    A maximal repeated run of ``min_words`` words or more is made up of shorter ones that would
    have too few words without their first or without their last line.  As every line has a word,
    these are ``min_words`` lines long at most, which ends the doubling; together they cover every
    line of the run, however long it is.
    """
    without_end = _words() - F.greatest(F.col("sizes")[0], F.element_at("sizes", -1))
    tight = (_words() >= min_words) & (without_end < min_words)
    blocks = staged(_repeated(_lines(docs, min_words)), "line-dedup")
    length, known, between = 1, [], []
    while True:
        known.append(blocks.where(F.col("later") & tight).select(*_DOC, "pos", "sizes"))
        order = Window.partitionBy(*_DOC).orderBy("pos")
        steps = [step for step in range(1, length + 1) if length + step <= min_words]
        if not steps:
            break
        ahead = [F.first(F.struct("block", "sizes")).over(order.rangeBetween(step, step)).alias(f"next{step}") for step in steps]
        pairs = blocks.select(*_DOC, "pos", "block", "sizes", *ahead)
        for step in steps:
            lines = F.lit(str(length + step)).cast("binary")
            joint = pairs.where(f"next{step} is not null").select(
                *_DOC,
                "pos",
                F.unhex(F.md5(F.concat(lines, "block", f"next{step}.block"))).alias("block"),
                F.concat("sizes", F.slice(f"next{step}.sizes", length - step + 1, step)).alias("sizes"),
            )
            if step < length:
                between.append(joint.where(tight))
        if steps[-1] < length:
            break
        blocks = staged(_repeated(joint.where(without_end < min_words)), "line-dedup")
        length *= 2
    if between:
        known.append(_repeated(reduce(DataFrame.unionAll, between)).where("later").select(*_DOC, "pos", "sizes"))
    lines = reduce(DataFrame.unionAll, known)
    lines = lines.select(*_DOC, F.explode(F.expr("sequence(pos, pos + size(sizes) - 1)")).alias("pos"))
    return lines.groupBy(*_DOC).agg(F.collect_set("pos").alias("lines"))


def dedup_lines(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """``docs`` without repeated line runs, of which the first copy stays.

    The first copy is the one with the smallest ``doc_id``, then the earliest in its text; rows
    without an id come last.  Blank lines don't count in a run and go with the line above them.
    ``text`` becomes the lines left, all other columns stay, and ``n_lines_removed`` is added, the
    number of lines that went, blank ones aside.  Texts without such runs stay as they are; null
    stays null.  A text made up of copies becomes empty.
    """
    key = F.xxhash64("text").alias("text_key")
    copies = later_copies(docs.select("doc_id", key, "text").where("text is not null"), min_words)
    # All other columns travel in one, so their names can't clash with those needed here.
    others = [c for c in docs.columns if c not in ("text", "n_lines_removed")]
    rows = docs.select(F.struct(*others).alias("row"), "doc_id", "text", key)
    joined = rows.alias("d").join(
        copies.alias("c"), F.col("d.doc_id").eqNullSafe(F.col("c.doc_id")) & (F.col("d.text_key") == F.col("c.text_key")), "left"
    )

    def rest(lines: Column) -> Column:
        left = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), "c.lines")
        return F.array_join(F.transform(left, lambda i: F.get(lines, i)), "\n")

    # The array of one lets a text be cut once, not once for each of its lines.
    text = F.when(F.col("c.lines").isNull(), F.col("d.text")).otherwise(F.transform(F.array(F.split("d.text", _CUT)), rest)[0])
    return joined.select(
        *[text.alias(c) if c == "text" else F.col("d.row")[c].alias(c) for c in docs.columns if c != "n_lines_removed"],
        F.coalesce(F.size("c.lines"), F.lit(0)).alias("n_lines_removed"),
    )
