"""Language identification with interpolated Kneser-Ney character models.

Each language has a model of the next character after up to three characters of the same
word. Spark counts the four-character grams of all labelled texts; numpy turns the counts
into log probabilities, kept in hash arrays sorted for binary search. A text gets the
language whose model gives it the lowest cross-entropy per character. Text that even the
best model finds stranger than the texts it was calibrated on is rejected.

Where the counts are too many to send to every executor, they stay in Spark tables. The
log probabilities of the grams that the texts hold are then joined from them, with the same
result, and only those of the most frequent grams are sent.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from actuaria.llm.words import BATCH_WORDS, WordSums, char_grams, pieces, words_of
from actuaria.session import cut_lineage

ORDER = 4
#: Up to so many grams over all languages are sent to the executors, about 40 MB. Others are joined.
MAX_GRAMS = 500_000
UNKNOWN = "und"
LETTERS = np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


def count_grams(texts: DataFrame) -> DataFrame:
    """(lang, gram, n) over all rows of ``texts`` (text, lang)."""
    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for lang, rows in batch.groupby("lang"):
                words: Counter[str] = Counter()
                for text in rows.text:
                    for piece in pieces(text):
                        words.update(words_of(piece))
                        if len(words) > BATCH_WORDS:
                            yield grams_of(lang, words)
                            words.clear()
                yield grams_of(lang, words)

    def grams_of(lang: str, words: Counter[str]) -> pd.DataFrame:
        lowered: Counter[str] = Counter()
        for word, n in words.items():
            lowered[word.lower()] += n
        gram, word = char_grams(list(lowered), LETTERS)
        unique, at = np.unique(gram, return_inverse=True)
        n = np.bincount(at, np.fromiter(lowered.values(), np.float64, len(lowered))[word], len(unique))
        return pd.DataFrame({"lang": lang, "gram": unique.view(np.int64), "n": n.astype(np.int64)})

    clean = texts.where(F.col("text").isNotNull() & F.col("lang").isNotNull()).select("text", "lang")
    return clean.mapInPandas(counted, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))


def most_frequent(grams: DataFrame, most: int) -> DataFrame:
    """The grams with the highest counts, at most ``most`` of them: all whose count reaches one threshold."""
    level = F.floor(F.log2("n") * 8)
    sizes = sorted(grams.groupBy(level.alias("level")).count().collect(), reverse=True)
    total, least = 0, None
    for row in sizes:
        total += row["count"]
        if total > most:
            break
        least = row["level"]
    return grams.where(level >= least) if least is not None else grams.limit(0)


@dataclass
class Tables:
    """For one order: sorted grams with log probabilities by language, and sorted contexts with log back-off weights."""
    grams: np.ndarray
    log_p: np.ndarray
    contexts: np.ndarray
    back_off: np.ndarray


class LanguageModels:
    """Character models of several languages over shared sorted arrays."""

    def __init__(self, counts: pd.DataFrame):
        """``counts``: lang, gram and n of the full order."""
        self.languages = sorted(counts.lang.unique())
        self.tables: list[Tables] = []
        grams, row = np.unique(counts.gram.to_numpy(np.int64).view(np.uint64), return_inverse=True)
        n = np.zeros((len(grams), len(self.languages)))
        n[row, np.searchsorted(self.languages, counts.lang.to_numpy(object))] = counts.n
        levels = [(grams, n)]
        for order in range(ORDER - 1, 0, -1):  # lower orders count the different characters seen before a gram
            longer, n = levels[0]
            grams, row = np.unique(longer & np.uint64((1 << 16 * order) - 1), return_inverse=True)
            seen = np.zeros((len(grams), len(self.languages)))
            np.add.at(seen, row, n > 0)
            levels.insert(0, (grams, seen))
        lower = np.full((1, len(self.languages)), 1 / (1 + len(levels[0][0])))
        for order, (grams, n) in enumerate(levels, 1):
            once, twice = (n == 1).sum(0), (n == 2).sum(0)
            discount = np.clip(once / np.maximum(once + 2 * twice, 1), 0.1, 0.9)
            contexts, of = np.unique(grams >> np.uint64(16), return_inverse=True)
            total, kinds = np.zeros((2, len(contexts), len(self.languages)))
            np.add.at(total, of, n)
            np.add.at(kinds, of, n > 0)
            weight = np.where(total > 0, discount * kinds / np.maximum(total, 1), 1)
            suffix = np.searchsorted(levels[order - 2][0], grams & np.uint64((1 << 16 * (order - 1)) - 1)) if order > 1 else 0
            lower = np.maximum(n - discount, 0) / np.maximum(total, 1)[of] + weight[of] * lower[suffix]
            self.tables.append(Tables(grams, np.log(lower).astype(np.float32), contexts, np.log(weight).astype(np.float32)))
        self.unseen = -np.log(1 + len(levels[0][0]))

    def score_words(self, words: list[str]) -> np.ndarray:
        """For each word its log probability in each language, and how many characters these cover."""
        gram, word = char_grams([w.lower() for w in words], LETTERS)
        log_p = np.zeros((len(gram), len(self.languages)), np.float32)
        left = np.arange(len(gram))
        for order in range(ORDER, 0, -1):
            table, own = self.tables[order - 1], gram[left] & np.uint64((1 << 16 * order) - 1)
            at, found = look_up(table.grams, own)
            log_p[left[found]] += table.log_p[at[found]]
            left, own = left[~found], own[~found]
            at, found = look_up(table.contexts, own >> np.uint64(16))
            log_p[left[found]] += table.back_off[at[found]]
        log_p[left] += self.unseen
        out = [np.bincount(word, log_p[:, i], len(words)) for i in range(len(self.languages))]
        return np.stack([*out, np.bincount(word, minlength=len(words))], 1)


def look_up(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return at, keys[at] == wanted


def identify(text: Column, models: LanguageModels | None, context: SparkSession) -> Column:
    """Struct of the best language, its score (0 to 1) and its cross-entropy in nats per character.

    Null, empty and letterless texts are ``und`` with score 0 and no cross-entropy, and so is
    everything if no labelled text was learned from. Ties go to the first language by name.
    """
    shared = context.sparkContext.broadcast(models)

    @F.pandas_udf("lang string, score double, cross_entropy double")
    def best(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        models = shared.value
        sums = WordSums(models.score_words, len(models.languages) + 1) if models else None
        for texts in batches:
            if models is None:
                yield pd.DataFrame({"lang": UNKNOWN, "score": 0.0, "cross_entropy": None}, index=texts.index)
                continue
            total = sums.of(texts.tolist())
            known = total[:, -1] > 0
            entropy = -total[:, :-1] / np.maximum(total[:, -1:], 1)
            first = entropy.argmin(1)
            least = entropy.min(1)
            score = 1 / np.exp(4 * (least[:, None] - entropy)).sum(1)
            yield pd.DataFrame({"lang": np.where(known, np.array(models.languages, object)[first], UNKNOWN),
                                "score": np.where(known, score, 0.0), "cross_entropy": np.where(known, least, np.nan)})

    return best.asNondeterministic()(text)  # else a filter on the result runs it a second time


@dataclass
class GramCounts:
    """Models too large to send: a table of lang, gram and n of the full order, and how many grams may be sent."""
    counts: DataFrame
    languages: list[str]
    most: int

    def log_probabilities(self, asked: DataFrame) -> DataFrame:
        """``asked`` (gram, n) with log_p: by language, what ``LanguageModels`` gives for the gram."""
        last = lambda order: F.col("gram").bitwiseAND(F.lit((1 << 16 * order) - 1 if order < ORDER else -1))
        by_language = lambda n: F.array(*[F.sum(F.when(F.col("lang") == name, n).otherwise(0)) for name in self.languages])
        levels = [self.counts]
        for order in range(ORDER - 1, 0, -1):
            levels.insert(0, cut_lineage(levels[0].groupBy("lang", last(order).alias("gram")).agg(F.count(F.lit(1)).alias("n"))))
        base = 1 / (1 + levels[0].select("gram").distinct().count())
        lower = asked.sparkSession.range(1).select(F.col("id").alias("shorter"), F.array(*[F.lit(base)] * len(self.languages)).alias("q"))
        for order, level in enumerate(levels, 1):
            few = {row["lang"]: row for row in level.groupBy("lang").agg(F.count_if(F.col("n") == 1).alias("once"), F.count_if(F.col("n") == 2).alias("twice")).collect()}
            discounts = [float(np.clip(few[x]["once"] / max(few[x]["once"] + 2 * few[x]["twice"], 1), 0.1, 0.9)) for x in self.languages]
            context = F.shiftrightunsigned("gram", 16).alias("context")
            seen = level.groupBy("gram").agg(by_language(F.col("n")).alias("seen"))
            contexts = level.groupBy(context).agg(by_language(F.col("n")).alias("total"), by_language(F.lit(1)).alias("kinds"))

            def probability(i: int, discount: float) -> Column:
                n, total, kinds = (F.coalesce(F.get(name, F.lit(i)), F.lit(0)) for name in ("seen", "total", "kinds"))
                weight = F.when(total > 0, discount * kinds / F.greatest(total, F.lit(1))).otherwise(1.0)
                return F.greatest(n - discount, F.lit(0.0)) / F.greatest(total, F.lit(1)) + weight * F.get("q", F.lit(i))

            found = asked.select(last(order).alias("gram")).distinct().select("gram", context, last(order - 1).alias("shorter")) \
                .join(seen, "gram", "left").join(contexts, "context", "left").join(lower, "shorter") \
                .select("gram", F.array(*[probability(i, d) for i, d in enumerate(discounts)]).alias("p"))
            lower = cut_lineage(found.select(F.col("gram").alias("shorter"), F.col("p").alias("q")))
        return asked.join(lower, F.col("gram") == F.col("shorter")).select("gram", "n", F.transform("q", lambda p: F.log(p)).alias("log_p"))

    def identify(self, documents: DataFrame) -> DataFrame:
        """``row`` and ``found``, as ``with_language`` gives them."""
        grams = count_grams(documents.select("text", F.lit("").alias("lang"))).select("gram", "n")
        scored = cut_lineage(self.log_probabilities(cut_lineage(grams)))
        sent = most_frequent(scored, self.most // len(self.languages)).toPandas().sort_values("gram")
        width = len(self.languages)
        shared = documents.sparkSession.sparkContext.broadcast(
            (sent.gram.to_numpy(np.int64), np.array(sent.log_p.tolist(), np.float64).reshape(-1, width)))

        @F.pandas_udf("sums array<double>, chars long, rest array<struct<gram: long, times: long>>")
        def summed(texts: pd.Series) -> pd.DataFrame:
            keys, log_p = shared.value
            rows = []
            for text in texts:
                sums, chars, rest = np.zeros(width), 0, Counter()
                for piece in pieces(text):
                    gram, times = np.unique(char_grams([w.lower() for w in words_of(piece)], LETTERS)[0].view(np.int64), return_counts=True)
                    at, known = look_up(keys, gram) if len(keys) else (gram, np.zeros(len(gram), bool))
                    sums += times[known] @ log_p[at[known]]
                    chars += int(times.sum())
                    rest.update(dict(zip(gram[~known].tolist(), times[~known].tolist())))
                rows.append((sums, chars, [{"gram": g, "times": n} for g, n in rest.items()]))
            return pd.DataFrame(rows, columns=["sums", "chars", "rest"])

        digest = F.sha2("text", 256)
        texts = cut_lineage(documents.where("text is not null").select(digest.alias("digest"), summed("text").alias("own"))
                            .groupBy("digest").agg(F.first("own").alias("own")).select("digest", "own.*"))
        joined = texts.select("digest", F.explode("rest").alias("one")).select("digest", "one.*").join(scored.select("gram", "log_p"), "gram") \
            .groupBy("digest").agg(F.array(*[F.sum(F.col("times") * F.get("log_p", F.lit(i))) for i in range(width)]).alias("more"))
        entropy = F.transform("sums", lambda x, i: -(x + F.coalesce(F.get("more", i), F.lit(0.0))) / F.col("chars"))
        names = F.array(*map(F.lit, self.languages))
        judged = texts.where("chars > 0").join(joined, "digest", "left").select("digest", entropy.alias("entropy")) \
            .withColumn("least", F.array_min("entropy")).select(F.col("digest").alias("of_text"), F.struct(
                F.get(names, (F.array_position("entropy", F.col("least")) - 1).cast("int")).alias("lang"),
                (1 / F.aggregate("entropy", F.lit(0.0), lambda total, x: total + F.exp(4 * (F.col("least") - x)))).alias("score"),
                F.col("least").alias("cross_entropy")).alias("judged"))
        unknown = F.struct(F.lit(UNKNOWN).alias("lang"), F.lit(0.0).alias("score"), F.lit(None).cast("double").alias("cross_entropy"))
        return documents.select(F.struct("*").alias("row"), digest.alias("digest")).join(cut_lineage(judged), F.col("digest") == F.col("of_text"), "left") \
            .select("row", F.coalesce("judged", unknown).alias("found"))


def learn(texts: DataFrame, most: int = MAX_GRAMS) -> LanguageModels | GramCounts | None:
    """Models of every language in ``texts`` (text, lang), from all grams of all its rows. None without any text."""
    counts = cut_lineage(count_grams(texts))
    if counts.count() > most:
        return GramCounts(counts, sorted(row["lang"] for row in counts.select("lang").distinct().collect()), most)
    found = counts.toPandas()
    return LanguageModels(found) if len(found) else None


def with_language(documents: DataFrame, models: LanguageModels | GramCounts | None) -> DataFrame:
    """``row``, a struct of all columns of ``documents``, and ``found``, what ``identify`` describes."""
    if isinstance(models, GramCounts):
        return models.identify(documents)
    return documents.select(F.struct("*").alias("row"), identify(F.col("text"), models, documents.sparkSession).alias("found"))


def learning_rows(documents: DataFrame) -> Column:
    """Rows to learn from: two thirds, by a checksum of the id. The rest is held out."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 != 1, F.lit(False))


def reject_unknown(documents: DataFrame, spare: float = 1.5) -> DataFrame:
    """The rows of ``documents`` in a language that the models know, all columns as they were.

    The limit is calibrated by language on the labelled texts that the models have not seen: ``spare``
    times the cross-entropy that 99.9% of them stay under. Texts over it (other scripts, random
    characters) and texts without letters go. A language without such texts has no limit.
    """
    learned = learning_rows(documents)
    models = learn(documents.where(learned))
    unseen = with_language(documents.where(~learned & F.col("lang").isNotNull()).select("text", "lang"), models).select("row.lang", "found")
    usual = unseen.where((F.col("found.lang") == F.col("lang")) & F.col("found.cross_entropy").isNotNull()) \
        .groupBy("lang").agg(F.percentile_approx("found.cross_entropy", 0.999, 10_000).alias("usual"))
    limit = F.lit(float("inf"))
    for row in usual.collect():
        limit = F.when(F.col("found.lang") == row["lang"], row["usual"] * spare).otherwise(limit)
    return with_language(documents, models).where((F.col("found.lang") != UNKNOWN) & (F.col("found.cross_entropy") <= limit)).select("row.*")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of each document: doc_id, held_out, lang_pred, score, cross_entropy."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text", "lang")
    models = learn(documents.where(learning_rows(documents)))
    marked = documents.select("doc_id", (~learning_rows(documents)).alias("held_out"), "text")
    return with_language(marked, models) \
        .select("row.doc_id", "row.held_out", F.col("found.lang").alias("lang_pred"), "found.score", "found.cross_entropy")
