"""The text operators applied to the tables of a folder: ``(spark, folder) -> DataFrame``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparktally.llm import (
    bpe,
    byte_transducer,
    chat,
    decontamination,
    exact_dedup,
    language_model,
    licenses,
    line_dedup,
    ngram_join,
    prefix_trie,
    quality,
    token_alignment,
    toxicity,
)
from sparktally.llm.common import id_bucket, staged
from sparktally.session import read_table


def tokenizer_file(name: str) -> str:
    """A file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def default_tokenizer() -> str:
    """The byte-level BPE file with which texts are encoded for training."""
    return tokenizer_file("byte_bpe_50k.json")


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is good text, learned from the labels of two thirds of the ids."""
    docs = read_table(spark, folder, "documents").withColumn("held_out", id_bucket("doc_id", 3) == 1)
    labels = read_table(spark, folder, "labels").where(id_bucket("doc_id", 3) != 1)
    model = quality.fit(docs.where(~F.col("held_out")), labels)
    return quality.score_quality(docs, model).select("doc_id", "held_out", "score", "predicted")


def exact_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Each document with the one that stands for its text, white space aside."""
    return exact_dedup.exact_duplicates(read_table(spark, folder, "documents"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is toxic, learned from the labels of four fifths of the ids."""
    docs = read_table(spark, folder, "documents").withColumn("held_out", id_bucket("doc_id", 5) == 0)
    labels = read_table(spark, folder, "labels").where(id_bucket("doc_id", 5) != 0)
    model = toxicity.fit(docs.where(~F.col("held_out")), labels)
    return toxicity.score_toxicity(docs, model).select("doc_id", "held_out", "score", "predicted")


def bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts of all documents, with digests of their ids and of the text decoded from them."""
    tokenizer = bpe.read_tokenizer(default_tokenizer())
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return bpe.decode(bpe.encode(docs, tokenizer), tokenizer, text="decoded").select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("ids", ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """The known licenses that documents hold, as a whole or in a line."""
    return licenses.scan_licenses(read_table(spark, folder, "documents"), licenses.known_licenses(spark))


def chat_transcripts(spark: SparkSession, folder: str) -> DataFrame:
    """Logged conversations as training text, without snapshots of longer ones."""
    return chat.render_conversations(read_table(spark, folder, "conversations"))


def documents_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """All documents without the runs of lines that an earlier one holds."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return line_dedup.dedup_lines(docs).select("doc_id", "n_lines_removed", "text")


def linked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Each document with the first one it is linked with: nine tenths of their word triples agree."""
    return ngram_join.near_duplicates(read_table(spark, folder, "documents"), ngram_join.Similarity(3, 90))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """The benchmark items that documents hold, word for word or reworded."""
    return decontamination.find_leaks(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The log10 probability of all documents under models of four fifths of them."""
    docs = read_table(spark, folder, "documents").withColumn("learned", id_bucket("doc_id", 5) != 1)
    scores = language_model.score_texts(docs).withColumn("held_out", ~F.col("learned"))
    return scores.select("doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score")


def token_alignment_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How two tokenizers cut each document, and how usual its pairs of overlapping tokens are."""
    with open(tokenizer_file("piece_bpe_32k.model"), "rb") as file:
        model = file.read()
    digest = lambda groups: F.when(groups == "", "").otherwise(F.sha2(groups, 256))
    docs = read_table(spark, folder, "documents")
    aligned = token_alignment.align(docs, bpe.read_tokenizer(default_tokenizer())["pieces"], model, digest)
    return token_alignment.document_scores(aligned).withColumnRenamed("groups", "groups_sha256")


def multilingual_bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts under a vocabulary for many languages, with digests of ids and decoded text.

    The ids are written before they are decoded.  In one step each task would have two Python
    workers, and as workers are used again, all of them would come to hold the encoder's states.
    """
    ranks = byte_transducer.read_ranks(tokenizer_file("byte_bpe_multi_50k.tiktoken"))
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    encoded = staged(byte_transducer.encode(docs, ranks).select("doc_id", "ids"), "multilingual-bpe")
    return byte_transducer.decode(encoded, ranks, text="decoded").select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def conversation_trie(spark: SparkSession, folder: str) -> DataFrame:
    """The prefix trie of conversations, each branched off the first one of its hundred.

    The checksum of a conversation's id says how many turns, five at most, it takes from there.
    """
    origin, kept = F.expr("conv_id - conv_id % 100"), F.crc32(F.col("conv_id").cast("string")) % 6
    return prefix_trie.prefix_trie(read_table(spark, folder, "conversations"), origin, kept, most_kept=5)
