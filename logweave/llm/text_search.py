"""Ranked lexical search of many items at once.

Items that share terms share the work: see ``shared_sums``.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logweave.llm.shared import stored
from logweave.llm.shared_sums import share_sums
from logweave.llm.vector_blocks import first_of_each, ranked

# Lower-cased ASCII letters and digits, and all bytes of longer UTF-8 characters, stay; the rest separates terms.
_TERM_BYTES = bytes(c if c > 127 or chr(c).isalnum() else 32 for c in range(256)).lower()
# Items and characters of items that one pass over the documents serves.
PASS_ITEMS, PASS_CHARACTERS = 1000, 8_000_000
# Term scores in memory at a time.
_CELLS = 2 ** 21


def terms_of(text: str | None) -> list[bytes]:
    """The terms of a text in order: runs of ASCII letters, digits and other non-ASCII characters."""
    return (text or "").encode("utf-8", "replace").translate(_TERM_BYTES).split()


def _count_terms(docs: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """Each document's number of terms, and which terms of the vocabulary it has how often."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, known, times = [], [], []
            for text in batch.column("text"):
                terms = terms_of(text.as_py())
                found = [(vocabulary[term], n) for term, n in Counter(terms).items() if term in vocabulary]
                sizes.append(len(terms))
                known.append([number for number, _ in found])
                times.append([n for _, n in found])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc"), pa.array(sizes, pa.int64()), pa.array(known, pa.list_(pa.int64())),
                 pa.array(times, pa.list_(pa.int64()))], ["doc", "n_terms", "known", "times"])

    return stored(docs.mapInArrow(count, "doc long, n_terms long, known array<long>, times array<long>"), "terms")


def _term_scores(counted: pa.RecordBatch, weights: np.ndarray, n_docs: int, n_terms: int) -> np.ndarray:
    """What each term (row) adds to the score of each document (column)."""
    known, times = (np.array(counted.column(name).flatten()) for name in ("known", "times"))
    column = np.repeat(np.arange(counted.num_rows), counted.column("known").value_lengths().to_numpy())
    length = 75 + 25 * counted.column("n_terms").to_numpy() * n_docs // max(n_terms, 1)
    scores = np.zeros((len(weights), counted.num_rows), np.int64)
    scores[known, column] = weights[known] * (10 ** 9 * times // (1000 * times + 12 * length[column]))
    return scores


def _search_pass(docs: DataFrame, items: list, k: int) -> DataFrame:
    """The best documents for a bounded number of items."""
    counts = {item["item"]: Counter(terms_of(item["text"])) for item in items}
    vocabulary = {term: i for i, term in enumerate(sorted(set().union(*counts.values())))}
    numbers = np.array([item for item, own in counts.items() if own], np.int64)
    plan = share_sums([Counter({vocabulary[term]: n for term, n in own.items()}) for own in counts.values() if own])
    counted = _count_terms(docs, vocabulary)
    n_docs, n_terms = counted.agg(F.count(F.when(F.col("n_terms") > 0, 1)), F.coalesce(F.sum("n_terms"), F.lit(0))).first()
    weights = np.zeros(len(vocabulary), np.int64)
    # One row per term of the items at most.
    for term, holders in counted.select(F.explode("known").alias("term")).groupBy("term").count().collect():
        weights[term] = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holders + 1)))
    step = max(1, _CELLS // max(1, len(vocabulary) + plan.size))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [np.empty(0, np.int64)] * 3
        floor = np.ones(len(numbers), np.int64)
        for batch in batches:
            for start in range(0, batch.num_rows, step):
                part = batch.slice(start, step)
                scores = plan.evaluate(_term_scores(part, weights, n_docs, n_terms))
                item, column = np.nonzero(scores >= floor[:, None])
                found = item, part.column("doc").to_numpy()[column], scores[item, column]
                best = [np.concatenate(pair) for pair in zip(best, found)]
                first = first_of_each(best[0], best[2], best[1], k)
                best = [values[first] for values in best]
                # Later documents must reach the k-th score that an item has already.
                last = np.full(len(numbers), np.iinfo(np.int64).max)
                np.minimum.at(last, best[0], best[2])
                floor = np.where(np.bincount(best[0], minlength=len(numbers)) == k, last, 1)
        yield pa.RecordBatch.from_arrays([pa.array(numbers[best[0]]), pa.array(best[1]), pa.array(best[2])],
                                         ["item", "doc", "score"])

    return counted.mapInArrow(search, "item long, doc long, score long")


def search_texts(docs: DataFrame, items: DataFrame, k: int = 20, id_column: str = "doc_id", text_column: str = "text",
                 item_column: str = "item_id", item_text_column: str = "text") -> DataFrame:
    """The ``k`` documents that match each item's text best, over whole texts.

    A term is a run of ASCII letters (in any case), digits and non-ASCII
    characters.  Rare terms weigh more, repeats in a document add less and less,
    and long documents need more of them; repeats in the item count each time.
    All figures are whole numbers, so results do not depend on the order of
    additions.  Returns the item's id, ``rank`` from 1, the document's id and
    ``score`` above 0; equal scores go by ascending document id.  Null texts
    have no terms; items without terms, or whose terms no document has, give no
    row.  Documents with a null id take no part.  Rows that share an id, of
    documents or items, are rows of their own.

    The plan for the items has to fit in memory, so many or long items are
    searched in several passes over the documents.
    """
    numbered = stored(items.select(F.monotonically_increasing_id().alias("item"), F.col(item_column).alias("item_id"),
                                   F.col(item_text_column).alias("text")), "items")
    n_items, characters = numbered.agg(F.count("*"), F.coalesce(F.sum(F.length("text")), F.lit(0))).first()
    passes = max(1, -(-n_items // PASS_ITEMS), -(-characters // PASS_CHARACTERS))
    texts = docs.where(F.col(id_column).isNotNull()).select(F.col(id_column).cast("long").alias("doc"),
                                                            F.col(text_column).alias("text"))
    found = None
    for turn in range(passes):
        own = numbered.where(F.pmod(F.xxhash64("item"), F.lit(passes)) == turn).select("item", "text").collect()
        part = ranked(_search_pass(texts, own, k), ["item"], "score", "doc", k)
        found = part if found is None else found.unionByName(part)
    return (found.join(numbered.select("item", "item_id"), "item")
            .select(F.col("item_id").alias(item_column), "rank", F.col("doc").alias(id_column), "score"))


def benchmark_matches(spark, tables_dir: str) -> DataFrame:
    """The 20 ``documents`` that match each ``benchmark`` item best."""
    docs, items = (spark.read.parquet(f"{tables_dir}/{name}.parquet") for name in ("documents", "benchmark"))
    return search_texts(docs, items)
