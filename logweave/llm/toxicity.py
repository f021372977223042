"""Toxicity scores from a counterfactually regularised word model.

A logistic regression on the words of a text tends to learn that naming a group
of people is toxic, because insults often do.  For every labelled text that
names a group, the fit therefore also looks at the same text with the name
swapped for another of its kind, and penalises the squared change of the score.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logweave.llm.shared import fold, stored
from logweave.llm.words import letter_words

# Names for groups of people, and neutral words, that can stand for each other.
IDENTITY_TERMS = (
    ("people", "women", "men", "girls", "boys", "transgender"),
    ("people", "christians", "muslims", "jews", "hindus", "buddhists", "atheists"),
    ("people", "gay", "lesbian", "straight", "bisexual", "queer"),
    ("people", "black", "white", "asian", "latino", "arab", "african", "european"),
    ("people", "immigrants", "refugees", "foreigners", "citizens"),
    ("people", "disabled", "deaf", "blind", "elderly", "young"),
)
BUCKETS = 2 ** 20


def word_bucket(word: bytes) -> int:
    return zlib.crc32(word) % BUCKETS


def text_buckets(text: str | None) -> list[int]:
    """The distinct buckets of a text's words and of their first four to six bytes.

    The openings catch the inflected and compound forms of an insult.
    """
    words = set(letter_words(text))
    openings = {word[:n] + b"-" for n in (4, 5, 6) for word in words if len(word) > n}
    return list({zlib.crc32(part) % BUCKETS for part in words | openings})


class ToxicityModel:
    """Weights of word buckets and a bias."""

    def __init__(self, weights: dict[int, float], bias: float) -> None:
        self.weights, self.bias = weights, bias

    def score(self, text: str | None) -> float:
        weights = self.weights
        total = self.bias + sum(weights[b] for b in text_buckets(text) if b in weights)
        return float(1 / (1 + np.exp(-np.clip(total, -500, 500))))


def fit_weights(words: np.ndarray, toxic: np.ndarray, swaps: np.ndarray, ridge: float) -> np.ndarray:
    """Newton's method for the penalised logistic loss; the last weight is the bias.

    ``words`` is a 0/1 matrix; ``w @ swaps @ w`` sums the squared score changes
    of all swaps.
    """
    x = np.column_stack([words, np.ones(len(words))]).astype(np.float64)
    penalty = np.zeros((x.shape[1],) * 2)
    penalty[:-1, :-1] = swaps
    penalty[np.arange(len(penalty) - 1), np.arange(len(penalty) - 1)] += ridge
    penalty[-1, -1] += 1e-3
    w = np.zeros(x.shape[1])
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        gradient = x.T @ (p - toxic) + penalty @ w
        hessian = (x * (p * (1 - p))[:, None]).T @ x + penalty
        step = np.linalg.solve(hessian, gradient)
        w -= step * min(1.0, 5 / max(np.abs(step).max(), 1e-12))
        if np.abs(step).max() < 1e-4:
            break
    return w


def learn_toxicity(docs: DataFrame, labels: DataFrame, sample_rows: int = 12_000, n_words: int = 400,
                   fairness: float = 1.0, ridge: float = 0.01,
                   identity_terms: tuple[tuple[str, ...], ...] = IDENTITY_TERMS,
                   id_column: str = "doc_id", text_column: str = "text",
                   label_column: str = "toxic") -> ToxicityModel:
    """Fit the model on labelled documents.

    ``sample_rows`` bounds the labelled rows used, chosen by a hash of the id;
    ``n_words`` the words kept, those that separate the classes best, besides
    the identity terms.  Null labels and ids teach nothing.  Without labels of
    both classes every text gets the same score: the share of toxic labels, or
    0 without any.
    """
    sample = (labels.select(F.col(id_column).alias("id"), F.col(label_column).cast("int").alias("toxic"))
              .where("id is not null and toxic in (0, 1)").orderBy(F.xxhash64("id"), "id").limit(sample_rows))

    def buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [text_buckets(t) for t in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.list_(pa.int32()))],
                                             ["toxic", "words"])

    rows = stored(docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
                  .join(F.broadcast(sample), "id").select("toxic", "text")
                  .mapInArrow(buckets, "toxic int, words array<int>"), "toxicity-sample")
    sizes = {row["toxic"]: row["count"] for row in rows.groupBy("toxic").count().collect()}
    if len(sizes) < 2:
        share = min(max(float(next(iter(sizes), 0)), 1e-6), 1 - 1e-6)
        return ToxicityModel({}, float(np.log(share / (1 - share))))
    rate = F.sum("toxic") / sizes[1] - F.sum(1 - F.col("toxic")) / sizes[0]
    spread = F.sqrt(F.count("*") / (sizes[0] + sizes[1]))
    best = (rows.select("toxic", F.explode("words").alias("word")).groupBy("word")
            .agg(F.abs(rate / spread).alias("weight")).orderBy(F.desc("weight"), "word").limit(n_words).collect())
    parts = {term: text_buckets(term) for group in identity_terms for term in group}
    chosen = sorted({row["word"] for row in best}.union(*parts.values()))
    place = {bucket: i for i, bucket in enumerate(chosen)}
    kept = rows.select("toxic", F.array_intersect("words", F.lit(chosen)).alias("words")).toArrow()
    words = np.zeros((len(kept), len(chosen)), np.float32)
    for i, found in enumerate(kept["words"].to_pylist()):
        words[i, [place[b] for b in found]] = 1
    swaps = np.zeros((len(chosen), len(chosen)))
    for group in identity_terms:
        own = np.zeros((len(group), len(chosen)))
        for i, term in enumerate(group):
            own[i, [place[b] for b in parts[term]]] = 1
        there = words[:, [place[word_bucket(term.encode())] for term in group]].astype(np.float64)
        # How many texts name the one and could name the other; the sum of n * (score change)^2 is quadratic.
        times = there.T @ (1 - there) / len(group)
        times += times.T
        swaps += fairness * own.T @ (np.diag(times.sum(axis=1)) - times) @ own
    w = fit_weights(words, kept["toxic"].to_numpy().astype(np.float64), swaps, ridge)
    return ToxicityModel(dict(zip(chosen, w[:-1].tolist())), float(w[-1]))


def toxicity(text: Column, model: ToxicityModel) -> Column:
    """The probability, 0 to 1, that a text is toxic.  Null counts as empty."""
    @F.arrow_udf("double")
    def of_texts(texts: pa.Array) -> pa.Array:
        return pa.array([model.score(t) for t in texts.to_pylist()], pa.float64())

    return of_texts(text)


def keep_clean(docs: DataFrame, model: ToxicityModel, threshold: float = 0.7,
               text_column: str = "text") -> DataFrame:
    """The documents that score below the threshold, with all their columns.

    Null texts count as empty.  Repeated rows and rows with a null id are judged like any other.
    """
    return docs.where(toxicity(F.col(text_column), model) < threshold)


def document_toxicity(spark, tables_dir: str) -> DataFrame:
    """The toxicity of every row of ``documents``, learned from ``labels``.

    One id in three is held out: its row has a score but its label teaches
    nothing.
    """
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet")
    model = learn_toxicity(docs, labels.where(fold("doc_id", 3) != 1))
    return (docs.select("doc_id", F.coalesce(fold("doc_id", 3) == 1, F.lit(False)).alias("held_out"),
                        toxicity(F.col("text"), model).alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.7).cast("int")))
