"""Removal of lines that repeat an earlier line, exactly or but for one word.

Lines within one word of each other (one replaced, added or left out) share a
variant: what remains of each when one word is deleted, or the shorter line
itself. All variants are emitted as hashes, equal ones are joined, the pairs
are compared word by word, and the earliest line stays.

Only lines with a possible partner emit variants. One edit leaves the first or
the second half of a line untouched, so a line whose halves stand in no other
line has no partner.

In scripts that set no blanks between words, each sign counts as a word.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickweave.llm.texts import SPACE, stored

#: One-word edits count from this length on, where three quarters of a line stay; shorter lines repeat exactly or not at all.
LEAST_NEAR_WORDS = 4

#: Where words part: at white space, and after each sign of Thai, Lao, Burmese, Khmer, Japanese and Chinese.
_PARTS = SPACE + "|(?<=[\\u0E00-\\u0EFF\\u1000-\\u109F\\u1780-\\u17FF\\u3040-\\u30FF\\u3400-\\u9FFF\\uF900-\\uFAFF\\x{20000}-\\x{3FFFF}])(?=[^\\x20\\x09-\\x0D])"


def words_of(line: Column) -> Column:
    """The line's words; a blank line gives one empty word."""
    return F.split(F.btrim(line, F.lit(" \t\n\v\f\r")), _PARTS)


def _half_keys(words: Column) -> Column:
    """Hashes of a line's first and last halves, for its own length and for one word more.

    Lines of n and n+1 words meet in the halves of n+1 words.
    """
    n = F.size(words)
    keys = []
    for length in (n, n + 1):
        head = F.floor(length / 2).cast("int")
        tail = (length - head).cast("int")
        keys.append(F.xxhash64(F.lit("head"), head, F.slice(words, 1, head)))
        keys.append(F.xxhash64(F.lit("tail"), tail, F.slice(words, F.greatest(n - tail + 1, F.lit(1)), tail)))
    return F.array_distinct(F.array(*keys))


def _variants(words: Column) -> Column:
    """(key, deleted) of the whole line, deleted 0, and of the line without each word, deleted from 1.

    A key joins the hashes of the words at their places by exclusive or. Leaving
    out a word moves those after it up one place, so a variant's key follows
    from what each word gives before and after the move, added up from the
    start. Sums over blocks of words keep that short in very long lines.
    """

    def both(values: Column) -> Column:
        return F.aggregate(values, F.lit(0).cast("long"), lambda s, x: s.bitwiseXOR(x))

    def of(line: Column) -> Column:
        """``line``: places (from 1), each word's hash there and one place up."""
        n = F.size(line)
        step = F.ceil(F.sqrt(n)).cast("int")
        moves = F.transform(line, lambda w: w["here"].bitwiseXOR(w["up"]))
        blocks = F.transform(F.sequence(F.lit(0), (n - 1).cast("int"), step), lambda i: both(F.slice(moves, i + 1, step)))
        sums = F.array(F.struct(moves.alias("moves"), blocks.alias("blocks"), both(line["up"]).alias("moved")))

        def without(s: Column, w: Column, i: Column) -> Column:
            block = F.floor(i / step).cast("int")
            before = both(F.slice(s["blocks"], 1, block)).bitwiseXOR(both(F.slice(s["moves"], block * step + 1, i - block * step)))
            key = s["moved"].bitwiseXOR(before).bitwiseXOR(w["up"])
            return F.struct(F.xxhash64(key, n - 1).alias("key"), (i + 1).alias("deleted"))

        less = F.get(F.transform(sums, lambda s: F.transform(line, lambda w, i: without(s, w, i))), F.lit(0))
        return F.concat(F.array(F.struct(F.xxhash64(both(line["here"]), n).alias("key"), F.lit(0).alias("deleted"))), less)

    placed = F.transform(words, lambda w, i: F.struct(F.xxhash64(w, i).alias("here"), F.xxhash64(w, i - 1).alias("up")))
    return F.get(F.transform(F.array(placed), of), F.lit(0))


def within_one_word(a: Column, b: Column) -> Column:
    """Whether two word arrays differ by at most one word replaced, added or left out."""
    differs = F.array_position(F.zip_with(a, b, lambda x, y: x.eqNullSafe(y)), False).cast("int")
    rest = F.greatest(F.size(a), F.size(b))
    after_a, after_b = F.slice(a, differs + 1, rest), F.slice(b, differs + 1, rest)
    from_a, from_b = F.slice(a, differs, rest), F.slice(b, differs, rest)
    return (
        F.when(differs == 0, True)
        .when(F.size(a) == F.size(b), after_a == after_b)
        .when(F.size(a) == F.size(b) + 1, after_a == from_b)
        .when(F.size(b) == F.size(a) + 1, after_b == from_a)
        .otherwise(False)
    )


def repeated_lines(docs: DataFrame) -> DataFrame:
    """One row (doc_id, removed) per document with repeats: its repeated lines' numbers, from 0, ascending.

    Earlier means a smaller ``doc_id``, then a smaller line number. Null texts
    and blank lines have no repeats. Rows that share a
    ``doc_id`` and a text count as one document.
    """
    line = docs.where(F.col("text").isNotNull()).select("doc_id", F.posexplode(F.split("text", "\n")).alias("line_no", "line"))
    worded = line.select("doc_id", "line_no", words_of(F.col("line")).alias("words"))
    # Blank lines are left out after the write: a filter before it would split every line a second time.
    full = F.when(F.get("words", F.lit(0)) != "", F.xxhash64("words"))
    near = F.size("words") >= LEAST_NEAR_WORDS
    lines = stored(
        worded.select("doc_id", "line_no", full.alias("full"), F.when(near, _half_keys(F.col("words"))).alias("halves")),
        "lines",
    ).where(F.col("full").isNotNull())
    place = F.struct("doc_id", "line_no")
    first = lines.groupBy("full").agg(F.min(place).alias("first"), F.count("*").alias("n"))
    exact = (
        lines.select("doc_id", "line_no", "full")
        .join(first.where(F.col("n") > 1), "full")
        .where(place != F.col("first"))
        .select("doc_id", "line_no")
    )

    halves = lines.where(F.col("halves").isNotNull()).select("full", "doc_id", "line_no", F.explode("halves").alias("half"))
    shared = halves.groupBy("half").agg(F.min("full").alias("lo"), F.max("full").alias("hi")).where(F.col("lo") != F.col("hi"))
    partnered = halves.join(shared, "half", "left_semi").groupBy("full").agg(F.min(place).alias("first"))
    wanted = partnered.groupBy(F.col("first.doc_id").alias("doc_id")).agg(F.collect_set("first.line_no").alias("line_nos"))
    # Whole lines are fetched for these only, each once: copies of a line have its fate.
    candidates = stored(
        docs.select("doc_id", "text")
        .join(wanted, "doc_id")
        .select("doc_id", F.posexplode(F.split("text", "\n")).alias("line_no", "line"), "line_nos")
        .where(F.array_contains("line_nos", F.col("line_no")))
        .select("doc_id", "line_no", words_of(F.col("line")).alias("words")),
        "candidate-lines",
    )
    variants = candidates.select(F.struct("doc_id", "line_no").alias("place"), F.inline(_variants(F.col("words"))))
    # A word replaced: the same word is deleted from both. Added or left out: a variant of one is the other.
    replaced = variants.where("deleted > 0").groupBy("key", "deleted").agg(F.min("place").alias("earlier"), F.max("place").alias("last")).where(F.col("earlier") != F.col("last"))
    pairs = variants.join(replaced, ["key", "deleted"]).select("place", "earlier")
    whole = variants.where("deleted = 0").select("key", F.col("place").alias("whole"))
    added = variants.where("deleted > 0").join(whole, "key").select(
        F.greatest("place", "whole").alias("place"), F.least("place", "whole").alias("earlier")
    )
    found = pairs.unionByName(added).where(F.col("place") != F.col("earlier")).distinct()
    a = candidates.select(F.struct("doc_id", "line_no").alias("place"), F.col("words").alias("a"))
    b = candidates.select(F.struct("doc_id", "line_no").alias("earlier"), F.col("words").alias("b"))
    edited = found.join(a, "place").join(b, "earlier").where(within_one_word(F.col("a"), F.col("b"))).select("place").distinct()
    # The first of equal lines may repeat another line but for a word; its copies go as exact repeats.
    removed = exact.unionByName(edited.select("place.*"))
    return removed.groupBy("doc_id").agg(F.sort_array(F.collect_set("line_no")).alias("removed"))


def remove_repeated(docs: DataFrame) -> DataFrame:
    """The documents without their repeated lines; other lines keep their order and text.

    A document that loses all its lines with words is left out; one without
    repeats passes unchanged, be its text null or empty. All columns stay;
    ``n_chars``, where present, follows the new text.
    """
    removed = repeated_lines(docs)
    whole = docs.select("doc_id", F.struct("*").alias("doc")).join(removed, "doc_id", "left")
    kept = F.array_join(F.filter(F.split("doc.text", "\n"), lambda line, i: ~F.array_contains("removed", i)), "\n")
    same = F.col("removed").isNull()
    changed = {"text": kept, "n_chars": F.length(kept)}
    return whole.where(same | kept.rlike("[^\\x20\\x09-\\x0D]")).select(
        *[F.when(same, F.col("doc")[c]).otherwise(changed.get(c, F.col("doc")[c])).alias(c) if c in changed else F.col("doc")[c].alias(c) for c in docs.columns]
    )
