"""The operators applied to the landed documents: one function ``(spark, root)`` per job."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickweave.llm import (
    byte_bpe,
    collocations,
    context_mixing,
    jaccard_join,
    language,
    line_dedup,
    link_trust,
    merkle,
    packing,
    quality,
    sharding,
    syncmers,
    toxicity,
)
from tickweave.llm.link_trust import Rule
from tickweave.llm.texts import documents, in_share
from tickweave.session import prepare
from tickweave.sources.tables import read_table

#: Documents whose id falls in this share of five are held out from learning languages.
HELD_OUT = 0
#: The same for language-model scores.
SCORE_HELD_OUT = 1

#: Which addresses to take and which to leave, whatever the links between hosts say.
URL_RULES = [
    Rule("org", "/", allow=True),
    Rule("example.org", "/es/", allow=False),
    Rule("example.org", "/en/1", allow=False),
    Rule("com", "/fr/", allow=True),
    Rule("com", "/de/", allow=False),
]


def _tokenizer_file(name: str, folder: str | None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprints of every document and of an edited form, whose second half is the next document's beginning.

    The likeness to the edited form and to the next document show how far a
    fingerprint follows an edit and tells documents apart.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    docs = documents(spark, root).select("doc_id", text.alias("text"), syncmers.fingerprint(text).alias("print"))
    both = syncmers.with_next(docs, ["text", "print"])
    n = F.char_length("text")
    half = F.floor(n / 2).cast("int")
    edited = F.concat(F.left("text", n - half), F.left("next_text", half))
    made = both.select("doc_id", n.cast("long").alias("n_chars"), "print", "next_print", edited.alias("edited"))
    printed = made.select("*", syncmers.fingerprint(F.col("edited")).alias("edited_print"))
    return printed.select(
        "doc_id",
        "n_chars",
        F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"),
        syncmers.as_text(F.col("print")).alias("fingerprint"),
        syncmers.as_text(F.col("edited_print")).alias("edited_fingerprint"),
        syncmers.likeness(F.col("print"), F.col("edited_print")).alias("near_edited"),
        syncmers.likeness(F.col("print"), F.col("next_print")).alias("near_next"),
    )


def repeated_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every document with the numbers of its lines that repeat an earlier line of any document."""
    docs = documents(spark, root)
    lines = F.coalesce(F.size(F.split("text", "\n")), F.lit(0))
    removed = line_dedup.repeated_lines(docs)
    nothing = F.array().cast("array<int>")
    return (
        docs.select("doc_id", lines.alias("n_lines"))
        .join(removed, "doc_id", "left")
        .select("doc_id", "n_lines", F.coalesce("removed", nothing).alias("removed_lines"))
    )


def toxic_severity(spark: SparkSession, root: str) -> DataFrame:
    """Expected toxicity severity of every document, learned from the labelled ones."""
    docs = documents(spark, root)
    model = toxicity.learn(docs, read_table(spark, root, "labels"))
    return docs.select("doc_id", toxicity.severity(F.col("text"), model).alias("found")).select("doc_id", "found.*")


def byte_tokens(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """Byte-level BPE tokens of every document, and the text that they decode to, as digests."""
    with open(_tokenizer_file("byte_bpe_50k.tiktoken", tokenizers)) as f:
        ranks = byte_bpe.read_ranks(f.read())
    docs = documents(spark, root)
    codec = byte_bpe.learn_codec(docs, ranks)
    encoded = docs.select("doc_id", byte_bpe.encode(spark, F.col("text"), codec).alias("ids"))
    decoded = encoded.select("doc_id", "ids", byte_bpe.decode(spark, F.col("ids"), codec).alias("decoded"))
    return decoded.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, learned from four fifths of the labelled ones."""
    docs = documents(spark, root)
    held_out = in_share(F.col("doc_id"), 5, HELD_OUT)
    profiles = language.learn_profiles(docs.where(~held_out))
    found = language.identify(F.col("text"), profiles)
    return docs.select("doc_id", held_out.alias("held_out"), found.alias("found")).select(
        "doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score")
    )


def shards(spark: SparkSession, root: str) -> DataFrame:
    """Every document's place in eight shards of equal bytes."""
    docs = documents(spark, root).select(
        "doc_id", "text", F.crc32(F.coalesce(F.col("text").cast("binary"), F.lit(b""))).alias("text_crc32")
    )
    return sharding.shard(docs, shards=8).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def packed_sequences(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """Where every document's tokens lie in training sequences of 4096 tokens."""
    with open(_tokenizer_file("word_bpe_49k.json", tokenizers)) as f:
        definition = f.read()
    docs = documents(spark, root)
    cut = docs.select("doc_id", F.explode(packing.pieces(F.col("text"), definition, end=2)).alias("piece"))
    items = cut.select("doc_id", "piece.start", "piece.length", F.crc32("piece.ids").alias("ids_crc32"), "piece.doc_tokens")
    return packing.pack(items, ["doc_id", "start"], packing.group_count(docs))


def quality_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Quality measures of every document and whether it stays."""
    judged = quality.judge(documents(spark, root).select("doc_id", "text", "lang", "source"))
    return judged.select("doc_id", "quality.*")


def similar_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document with the smallest id among its near duplicates."""
    return jaccard_join.similar_documents(documents(spark, root))


def text_scores(spark: SparkSession, root: str) -> DataFrame:
    """Language-model scores of every document, learned from four fifths of them."""
    docs = documents(spark, root)
    held_out = in_share(F.col("doc_id"), 5, SCORE_HELD_OUT)
    scores = context_mixing.score(docs, ~held_out)
    return scores.select("doc_id", held_out.alias("held_out"), *[c for c in scores.columns if c != "doc_id"])


def set_phrases(spark: SparkSession, root: str) -> DataFrame:
    """The phrases that hold together best in each language, over all documents."""
    return collocations.collocations(documents(spark, root).select("lang", "text"))


def url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Whether to take each landed page, by rules and by the links between hosts."""
    prepare(spark)
    return link_trust.judge(read_table(spark, root, "pages"), URL_RULES)


def manifest(spark: SparkSession, root: str) -> DataFrame:
    """Every document proved against one digest of them all.

    In a third of the documents the text to check is put in lower case, to show
    that the proof fails exactly where that changes it.
    """
    head = F.concat(*[merkle.field(F.col(c)) for c in ("doc_id", "source", "lang", "n_chars")])
    digests = merkle.leaves(head, F.col("text"), in_share(F.col("doc_id"), 3, 0))
    docs = documents(spark, root).select("doc_id", "lang", digests.alias("digests"))
    return merkle.prove(docs.select("doc_id", "lang", "digests.*"))
