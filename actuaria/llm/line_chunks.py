"""Removal of passages that repeat across documents, line by line.

A passage is a run of whole lines with at least ``MIN_WORDS`` words. For each line, the shortest
such run that starts there and the shortest that ends there are looked up by their digest. A
passage that two documents share holds the same runs in both, and together these cover all its
lines, whatever stands before and after it. Runs with equal text stay only at their first place.
All of it is DataFrame functions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from actuaria.session import cut_lineage

MIN_WORDS = 50
#: Signs alone are no word. In scripts without spaces, two characters count as one.
WORD = r"[\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}]{1,2}+|[\p{L}\p{N}]\S*+"


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, even where ``use`` reads it for every element of an array."""
    return F.transform(F.array(value), use)[0]


def line_chunks(text: Column) -> Column:
    """Array of (place, words, text), one for each line. Joined by newlines they give the text back."""
    return F.transform(F.split(text, "\n", -1), lambda line, i: F.struct(
        i.alias("place"), F.regexp_count(line, F.lit(WORD)).alias("words"), line.alias("text")))


def passages(text: Column, min_words: int = MIN_WORDS) -> Column:
    """Array of (start, end, digest): the shortest runs with ``min_words`` words from each line on, and up to each line."""
    def reach(lines: Column) -> Column:
        """The place of the line with which ``lines`` have enough words; null if they never do."""
        start = F.struct(F.lit(0).alias("words"), F.lit(-1).alias("place"))
        return F.aggregate(lines, start, lambda sum_, line: F.when(sum_["words"] >= min_words, sum_).otherwise(
            F.struct((sum_["words"] + line["words"]).alias("words"), line["place"].alias("place"))),
            lambda sum_: F.when(sum_["words"] >= min_words, sum_["place"]))

    def spans(worded: Column) -> Column:  # each line has a word, so min_words of them are enough
        onward = F.transform(worded, lambda line, i: F.struct(line["place"].alias("start"), reach(F.slice(worded, i + 1, min_words)).alias("end")))
        first = lambda i: F.greatest(i + 2 - min_words, F.lit(1))
        back = F.transform(worded, lambda line, i: F.struct(
            reach(F.reverse(F.slice(worded, first(i), i + 2 - first(i)))).alias("start"), line["place"].alias("end")))
        return F.array_distinct(F.filter(F.concat(onward, back), lambda span: span["start"].isNotNull() & span["end"].isNotNull()))

    def marked(lines: Column) -> Column:
        worded = F.transform(F.filter(lines, lambda line: line["words"] > 0), lambda line: F.struct(line["place"].alias("place"), line["words"].alias("words")))
        text_of = lambda span: F.array_join(F.slice(lines["text"], span["start"] + 1, span["end"] - span["start"] + 1), "\n")
        return F.transform(let(worded, spans), lambda span: F.struct(
            span["start"].alias("start"), span["end"].alias("end"), F.unhex(F.sha2(text_of(span), 256)).alias("digest")))

    return let(line_chunks(text), marked)


def covered(spans: Column) -> Column:
    """The places in (end, start) ``spans``, each once. No span lies inside another without sharing an end with it."""
    return let(F.array_sort(spans), lambda s: F.flatten(F.transform(s, lambda span, i: let(
        F.greatest(span["start"], F.coalesce(F.get(s, i - 1)["end"] + 1, F.lit(0))),
        lambda start: F.when(start <= span["end"], F.sequence(start, span["end"])).otherwise(F.array().cast("array<int>"))))))


def drop_repeated_chunks(documents: DataFrame, key: str = "doc_id", text: str = "text", min_words: int = MIN_WORDS) -> DataFrame:
    """``documents`` without the lines of repeated passages of at least ``min_words`` words, and n_removed: lines that went.

    A passage stays in the document with the smallest key, whole at its first place there, also where
    it overlaps its own repeat. Null texts
    stay null, empty ones empty, and a text that loses all its lines becomes empty. Rows that
    repeat both key and text count as one document and get the same result. A null key comes
    before all others. A column already named ``n_removed`` is replaced.
    """
    placed = cut_lineage(documents.select(F.col(key).alias("key"), F.xxhash64(text).alias("text_hash"), F.explode(passages(F.col(text), min_words)).alias("run")) \
        .select("key", "text_hash", "run.*"))
    place = F.struct("key", "text_hash", "start", "end")
    repeated = placed.groupBy("digest").agg(F.min(place).alias("first"), F.max(place).alias("last")) \
        .where("first <> last").select(F.col("digest").alias("same"), "first")
    overlaps = F.col("key").eqNullSafe(F.col("first.key")) & (F.col("text_hash") == F.col("first.text_hash")) & (F.col("start") <= F.col("first.end"))
    removed = placed.join(cut_lineage(repeated), F.col("digest") == F.col("same")) \
        .where(~overlaps).groupBy("key", "text_hash").agg(F.collect_set(F.struct("end", "start")).alias("spans"))
    removed = cut_lineage(removed.select(F.col("key").alias("of_key"), F.col("text_hash").alias("of_text"), covered(F.col("spans")).alias("places")))

    rows = documents.select(F.struct("*").alias("row"))
    own = F.col("row").getField(key).eqNullSafe(F.col("of_key")) & (F.xxhash64(F.col("row").getField(text)) == F.col("of_text"))
    old = F.col("row").getField(text)
    rest = let(F.split(old, "\n", -1), lambda lines: F.array_join(F.transform(
        F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), F.col("places")), lambda i: F.get(lines, i)), "\n"))
    new = F.when(F.col("places").isNull(), old).otherwise(rest)
    return rows.join(removed, own, "left").select(
        *[(new if c == text else F.col("row").getField(c)).alias(c) for c in documents.columns if c != "n_removed"],
        F.coalesce(F.size("places"), F.lit(0)).cast("long").alias("n_removed"))


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's text without passages that an earlier document has: doc_id, text, n_removed."""
    return drop_repeated_chunks(spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text"))
