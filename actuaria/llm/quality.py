"""Quality classifier on learned subword embeddings.

A text is the average of the vectors of its words and of their character grams, each found
by hashing into one table. A softmax layer on the average gives the probability of good
quality. Vectors and layer are trained together by stochastic gradient descent in numpy on
a bounded sample of labelled texts, each with all its words: the executors count the features
of a text, and only the counts reach the training. After training, a feature matters only through one
number (its vector times the layer), so scoring is a sum over words on the executors.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from actuaria.llm.words import WordSums, char_grams, pieces, words_of

BUCKET_BITS = 18
SIZE = 8
#: Training reads at most so many labelled rows of each class.
SAMPLE_ROWS = 1_500
EPOCHS, BATCH, RATE = 12, 16, 4.0
THRESHOLD = 0.3
#: Stands for a word that repeats the one before it, so that repetition has a vector of its own.
AGAIN = "\N{DITTO MARK}"


def features(words: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of all features of ``words``, and the word each belongs to: grams of 2, 3 and 4 characters and the word itself."""
    gram, word = char_grams(words)
    mixed = lambda x, odd: (x * np.uint64(odd)) >> np.uint64(64 - BUCKET_BITS)
    short = [mixed(gram & np.uint64((1 << 16 * n) - 1), odd) for n, odd in ((2, 0x9E3779B97F4A7C15), (3, 0xC2B2AE3D27D4EB4F), (4, 0x165667B19E3779F9))]
    first = np.flatnonzero(np.diff(word, prepend=-1))
    scattered = (gram * np.uint64(0xD6E8FEB86659FD93)) ^ (gram >> np.uint64(29))
    whole = mixed(np.add.reduceat(scattered, first), 0x27D4EB2F165667C5) if len(first) else np.zeros(0, np.uint64)
    return np.concatenate([*short, whole]).astype(np.int64), np.concatenate([word, word, word, word[first]])


def bag_of(text: str) -> tuple[np.ndarray, np.ndarray]:
    """The buckets of all features of a text, each once, and how often each occurs."""
    buckets, counts, last = np.zeros(0, np.int64), np.zeros(0, np.int64), None
    for piece in pieces(text):
        words = words_of(piece)
        if words:
            found, n = np.unique(features([AGAIN if word == before else word for before, word in zip([last, *words], words)])[0], return_counts=True)
            buckets, place = np.unique(np.concatenate([buckets, found]), return_inverse=True)
            counts, last = np.bincount(place, np.concatenate([counts, n]), len(buckets)).astype(np.int64), words[-1]
    return buckets, counts


class SubwordClassifier:
    def __init__(self, weight: np.ndarray, bias: float):
        self.weight, self.bias = weight, bias

    @classmethod
    def train(cls, bags: Sequence[tuple[np.ndarray, np.ndarray]], labels: Sequence[int], seed: int = 7) -> SubwordClassifier:
        """Learn from the features of texts, as ``bag_of`` gives them, and their labels (0 or 1). Both classes weigh the same."""
        random = np.random.default_rng(seed)
        labels = np.asarray(labels, np.int64)
        vectors = random.uniform(-1 / SIZE, 1 / SIZE, (1 << BUCKET_BITS, SIZE)).astype(np.float32)
        layer, bias = np.zeros((SIZE, 2), np.float32), np.zeros(2, np.float32)
        share = np.bincount(labels, minlength=2) / max(len(labels), 1)
        importance = 0.5 / np.maximum(share, 1e-9)[labels]
        steps = EPOCHS * -(-len(bags) // BATCH)
        step = 0
        for _ in range(EPOCHS):
            order = random.permutation(len(bags))
            for start in range(0, len(order), BATCH):
                rate = RATE * (1 - step / steps)
                step += 1
                chosen = order[start:start + BATCH]
                bucket = np.concatenate([bags[i][0] for i in chosen])
                part = np.concatenate([bags[i][1] / max(bags[i][1].sum(), 1) for i in chosen]).astype(np.float32)
                row = np.repeat(np.arange(len(chosen)), [len(bags[i][0]) for i in chosen])
                mean = np.zeros((len(chosen), SIZE), np.float32)
                np.add.at(mean, row, vectors[bucket] * part[:, None])
                logit = mean @ layer + bias
                error = np.exp(logit - logit.max(1, keepdims=True))
                error /= error.sum(1, keepdims=True)
                error[np.arange(len(chosen)), labels[chosen]] -= 1
                error *= (importance[chosen] / len(chosen))[:, None]
                to_vectors = error @ layer.T
                layer -= rate * mean.T @ error
                bias -= rate * error.sum(0)
                np.subtract.at(vectors, bucket, rate * len(chosen) * part[:, None] * to_vectors[row])
        return cls((vectors @ (layer[:, 1] - layer[:, 0])).astype(np.float32), float(bias[1] - bias[0]))

    def score_words(self, words: list[str]) -> np.ndarray:
        """For each word the sum of its features' weights, and their number."""
        bucket, word = features(words)
        return np.stack([np.bincount(word, self.weight[bucket], len(words)), np.bincount(word, minlength=len(words))], 1)

    def probabilities(self, sums: np.ndarray) -> np.ndarray:
        logit = sums[:, 0] / np.maximum(sums[:, 1], 1) + self.bias
        return 1 / (1 + np.exp(-np.clip(logit, -50, 50)))


def training_sample(documents: DataFrame, labels: DataFrame, rows: int = SAMPLE_ROWS) -> pd.DataFrame:
    """Features (32-bit numbers) and label of at most ``rows`` documents (doc_id, text) of each class.

    They are chosen in ``labels`` (doc_id, quality) by the hash of the id, so the choice is small
    enough to send to the documents, which are not moved.
    """
    @F.pandas_udf("buckets binary, counts binary")
    def bags(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([[part.astype("<i4").tobytes() for part in bag_of(text)] for text in texts], columns=["buckets", "counts"])

    known = labels.select("doc_id", F.col("quality").cast("int").alias("label")).where("doc_id is not null")
    good, bad = (known.where(F.col("label") == label).distinct().orderBy(F.xxhash64("doc_id", F.lit(17)), "doc_id").limit(rows) for label in (1, 0))
    return documents.where("text is not null").select("doc_id", "text").join(F.broadcast(good.union(bad)), "doc_id") \
        .select("doc_id", "label", bags("text").alias("bag")).select("doc_id", "label", "bag.*").toPandas().sort_values(["doc_id", "label"], ignore_index=True)


def score_column(text: Column, model: SubwordClassifier, spark: SparkSession) -> Column:
    """Probability of label 1 for a text. Null and empty texts get what the bias alone gives."""
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        sums = WordSums(shared.value.score_words, 2, AGAIN)
        for texts in batches:
            yield pd.Series(shared.value.probabilities(sums.of(texts.tolist())))

    return score(text)


def learn(documents: DataFrame, labels: DataFrame) -> SubwordClassifier:
    """A classifier from documents (doc_id, text) and labels (doc_id, quality); without usable labels every text scores 0.5."""
    sample = training_sample(documents, labels)
    bags = [(np.frombuffer(buckets, "<i4"), np.frombuffer(counts, "<i4")) for buckets, counts in zip(sample.buckets, sample.counts)]
    return SubwordClassifier.train(bags, sample.label.tolist())


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each document is of good quality: doc_id, held_out, score, predicted. A fifth of the labels is held out."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").select("doc_id", "quality")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(True))
    model = learn(documents, labels.where(~held_out))
    return documents.select("doc_id", held_out.alias("held_out"), score_column(F.col("text"), model, spark).alias("score")) \
        .withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))
