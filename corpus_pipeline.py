"""From raw documents to packed training sequences, stage by stage.

Each stage takes the documents that the one before kept and is written before
the next one reads it, so a lost executor costs one stage at most.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickweave.llm import jaccard_join, language, line_dedup, packing, quality
from tickweave.llm.texts import documents, small_batches, stored

#: Likeness to the nearest language below which a text is in none of them.
LEAST_LIKENESS = 0.25


def keep_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, null and empty texts among them."""
    small_batches(spark)
    judged = quality.judge(docs.select(F.struct("*").alias("doc"), "text", "lang", "source"))
    return judged.where("quality.kept").select("doc.*")


def keep_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without a letter or in no known language, and set ``lang`` to what the text is in.

    Null and empty texts have no letter.
    """
    small_batches(spark)
    profiles = language.learn_profiles(docs)
    found = docs.select(F.struct("*").alias("doc"), language.identify(F.col("text"), profiles).alias("found"))
    known = found.where((F.col("found.lang") != language.UNKNOWN) & (F.col("found.score") >= LEAST_LIKENESS))
    return known.select(*[F.col("found.lang") if c == "lang" else F.col("doc")[c].alias(c) for c in docs.columns])


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take out lines that repeat an earlier line, and documents that consist of such lines."""
    return line_dedup.remove_repeated(docs)


def drop_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates; null and empty texts are like no other and stay."""
    small_batches(spark)
    return jaccard_join.one_of_each(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and place the pieces in sequences of 4096 tokens; a null or empty text is its end mark alone."""
    small_batches(spark)
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")) as f:
        definition = f.read()
    cut = docs.select("doc_id", F.explode(packing.pieces(F.col("text"), definition, end=2)).alias("piece"))
    return packing.pack(cut.select("doc_id", "piece.*"), ["doc_id", "start"], packing.group_count(docs))


STAGES = [
    ("quality rules", keep_quality),
    ("language", keep_language),
    ("line dedup", drop_repeated_lines),
    ("similar documents", drop_similar),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the landed documents; returns the pieces of the packed sequences."""
    docs = documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
