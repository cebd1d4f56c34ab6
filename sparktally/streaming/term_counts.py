"""Running article counts of a vocabulary over a stream of dump lines."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparktally.operators.corpus import term_hits
from sparktally.sources.articles import parse_articles
from sparktally.streaming.common import epoch_appender, file_stream, read_appended, run_until_drained


def stream_term_counts(
    spark: SparkSession,
    source_dir: str,
    terms: Sequence[str],
    out: str,
    checkpoint: str,
    files_per_batch: int = 1,
) -> DataFrame:
    """Count, per term, the articles mentioning it while dump lines (``line_no``, ``line``) land
    in ``source_dir``.

    Malformed lines stream to ``out``/quarantine.  Counts are a stateful aggregation kept in
    the checkpointed state store; after every batch the full count table (one row per term)
    is appended to ``out``/counts under the batch's epoch.  Restarting with the same
    ``checkpoint`` resumes after the last committed batch, so no line is lost or counted twice.
    Returns the latest counts.
    """
    lines = file_stream(spark, source_dir, files_per_batch)
    parsed = parse_articles(lines)
    quarantine = (
        parsed.rejects.writeStream.format("parquet")
        .option("checkpointLocation", f"{checkpoint}/quarantine")
        .option("path", f"{out}/quarantine")
        .trigger(availableNow=True)
        .start()
    )
    counts = term_hits(parsed.rows, terms).groupBy("term").agg(
        F.count(F.lit(1)).cast("long").alias("n_docs")
    )
    counting = (
        counts.writeStream.outputMode("complete")
        .foreachBatch(epoch_appender(f"{out}/counts"))
        .option("checkpointLocation", f"{checkpoint}/counts")
        .trigger(availableNow=True)
        .start()
    )
    run_until_drained(quarantine, counting)
    return latest_counts(spark, f"{out}/counts")


def latest_counts(spark: SparkSession, path: str) -> DataFrame:
    """The count table of the last batch."""
    appended = read_appended(spark, path, "term string, n_docs bigint")
    last = appended.agg(F.max("epoch").alias("epoch"))
    return appended.join(last, "epoch").select("term", "n_docs").distinct()
