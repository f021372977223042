"""Language-model scores of documents, beside those of a plain word count.

The learning documents train a byte model (see ``matching_model``) with one
column for all documents and one per language.  A document's probability
is the mean of what the columns give its whole text.  Every distinct context
with its next byte is counted and scored once, in Spark, whatever their number.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logweave.llm.matching_model import ORDER, KeyIndex, chances, context_keys, root_chances
from logweave.llm.shared import fold, share, stored

HELD_OUT = -1
PIECE_BYTES = 2_000_000


def _words(text: bytes | None) -> list[bytes]:
    return (text or b"").lower().split()


def _line(words: list[bytes]) -> bytes:
    """The text that the byte model reads; its end is a byte like any other."""
    return b" ".join(words) + b"\n"


def _at_least(table: DataFrame, count: Column, most_rows: int) -> float:
    """A count that at most ``most_rows`` rows of a table reach."""
    step = F.floor(F.log2(count.cast("double")) * 4)
    sizes = table.where(count > 0).groupBy(step.alias("step")).count().orderBy(F.desc("step")).collect()
    rows, least = 0, float("inf")
    for row in sizes:
        rows += row["count"]
        if rows > most_rows:
            break
        least = 2 ** (row["step"] / 4) - 1e-6
    return least


def count_words(docs: DataFrame) -> DataFrame:
    """Every distinct word of a table with its count in learning documents.

    ``docs`` has ``text`` and ``group``, which is ``HELD_OUT`` for texts that
    teach nothing.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter = Counter()

        def rows() -> pa.RecordBatch:
            made = pa.RecordBatch.from_arrays(
                [pa.array(list(found), pa.binary()), pa.array(list(found.values()), pa.int64())], ["word", "count"])
            found.clear()
            return made

        for batch in batches:
            for text in batch.column(0).cast(pa.binary()).to_pylist():
                found.update(_words(text))
                if len(found) > 150_000:
                    yield rows()
        yield rows()

    return (docs.where(F.col("group") != HELD_OUT).select("text").mapInArrow(count, "word binary, count long")
            .groupBy("word").agg(F.sum("count").alias("count")))


def count_contexts(docs: DataFrame) -> DataFrame:
    """How often each ``key``, a byte with its context, occurs in the texts of each ``group``."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: dict[int, list[bytes]] = {}
        sizes: Counter = Counter()
        found: dict[int, tuple[np.ndarray, np.ndarray]] = {}

        def add(group: int) -> None:
            keys, _ = context_keys(waiting.pop(group))
            sizes.pop(group)
            keys.sort()
            first = np.flatnonzero(np.diff(keys, prepend=-1))
            own = keys[first], np.diff(first, append=len(keys))
            if group in found:
                both, place = np.unique(np.concatenate([found[group][0], own[0]]), return_inverse=True)
                own = both, np.bincount(place, np.concatenate([found[group][1], own[1]])).astype(np.int64)
            found[group] = own

        def rows() -> Iterator[pa.RecordBatch]:
            for group, (keys, counts) in found.items():
                yield pa.RecordBatch.from_arrays(
                    [pa.array(keys), pa.array(np.full(len(keys), group, np.int32)), pa.array(counts)],
                    ["key", "group", "n"])
            found.clear()

        for batch in batches:
            for text, group in zip(batch.column(0).cast(pa.binary()).to_pylist(), batch.column(1).to_pylist()):
                line = _line(_words(text))
                waiting.setdefault(group, []).append(line)
                sizes[group] += len(line)
                if sizes[group] > PIECE_BYTES:
                    add(group)
                elif sizes.total() > 4 * PIECE_BYTES:
                    for other in list(waiting):
                        add(other)
                if sum(len(keys) for keys, _ in found.values()) > 2_000_000:
                    yield from rows()
        for group in list(waiting):
            add(group)
        yield from rows()

    return (docs.select("text", "group").mapInArrow(count, "key long, group int, n long")
            .groupBy("key", "group").agg(F.sum("n").alias("n")))


def _by_group(table: pa.Table, groups: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys and their counts: column 0 for all learning texts, the others for one group each."""
    keys, place = np.unique(table["key"].to_numpy(), return_inverse=True)
    group, n = table["group"].to_numpy(), table["n"].to_numpy()
    counts = np.zeros((len(keys), groups))
    own = group > 0
    counts[place[own], group[own]] = n[own]
    counts[:, 0] = np.bincount(place, np.where(group == HELD_OUT, 0, n), len(keys))
    return keys, counts


def score_contexts(contexts: DataFrame, groups: int) -> DataFrame:
    """The model's log10 chance of every counted ``key``: columns ``s0`` and on, and its ``count`` in all texts."""
    def ending(order: int) -> Column:
        return F.col("key").bitwiseAND(F.lit(256 ** (order + 1) - 1))

    learned = F.when(F.col("group") == HELD_OUT, 0).otherwise(F.col("n"))
    discounts = []
    for order in range(ORDER + 1):
        once, twice = (contexts.groupBy(ending(order)).agg(F.sum(learned).alias("n"))
                       .agg(F.count_if(F.col("n") == 1), F.count_if(F.col("n") == 2)).first())
        # The usual estimate of how much of a count is chance.
        discounts.append(min(max(once / max(once + 2 * twice, 1), 0.05), 0.95))
    pairs, counts = _by_group(contexts.groupBy(ending(1).alias("key"), "group").agg(F.sum("n").alias("n")).toArrow(),
                              groups)
    roots = share(contexts.sparkSession, (pairs, root_chances(pairs, counts, discounts)))

    def score(table: pa.Table) -> pa.Table:
        keys, counts = _by_group(table, groups)
        found = chances(keys, counts, roots.value, discounts).astype(np.float32)
        seen = np.bincount(np.searchsorted(keys, table["key"].to_numpy()), table["n"].to_numpy(), len(keys))
        return pa.table([pa.array(keys), pa.array(seen.astype(np.int64)), *map(pa.array, found.T.copy())],
                        ["key", "count", *(f"s{g}" for g in range(groups))])

    kinds = "".join(f", s{g} float" for g in range(groups))
    return (contexts.groupBy(F.shiftright("key", 8).bitwiseAND(F.lit(0xFFFF)))
            .applyInArrow(score, "key long, count long" + kinds))


def score_texts(docs: DataFrame, learns: Column, id_column: str = "doc_id", text_column: str = "text",
                lang_column: str = "lang", common_words: int = 100_000, common_chances: int = 5_000_000) -> DataFrame:
    """Score every text with a model learned from the rows where ``learns`` is true.

    Returns per row the id, ``n_tokens`` (words and one end), ``n_known`` (those
    that occur in learning texts), ``train_tokens``, ``base_score`` (the sum of
    log10((count + 1) / (tokens + distinct + 1))) and ``score`` (the model's
    log10 probability of the text).  A-Z are lower-cased; ASCII white space
    separates words.  Null texts count as empty.  Every language of a learning
    document has a column of its own in the model.  The ``common_words`` seen most
    often, and the contexts with the first ``common_chances`` chances over all
    columns, are sent to every executor; the others are joined, so all count.
    """
    learning = F.coalesce(learns, F.lit(False))
    sizes = (docs.where(learning).groupBy(F.col(lang_column).alias("lang")).count()
             .orderBy(F.desc("count"), "lang").collect())
    named = [row for row in sizes if row["lang"] is not None]
    documents = sum(row["count"] for row in sizes)
    groups = len(named) + 1
    column = F.lit(0)
    for g, row in enumerate(named, 1):
        column = F.when(F.col(lang_column) == row["lang"], g).otherwise(column)
    source = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"),
                         F.when(learning, column).otherwise(HELD_OUT).cast("int").alias("group"))

    words = stored(count_words(source), "words")
    total, distinct = words.agg(F.coalesce(F.sum("count"), F.lit(0)), F.count("*")).first()
    total, distinct = total + documents, distinct + (documents > 0)
    contexts = stored(score_contexts(stored(count_contexts(source), "contexts"), groups), "scores")
    scores = [f"s{g}" for g in range(groups)]

    def most(table: DataFrame, rows: int) -> pa.Table:
        return table.where(F.col("count") >= F.lit(_at_least(table, F.col("count"), rows))).toArrow()

    frequent, usual = most(words, common_words), most(contexts, common_chances // groups)
    base = np.log10((frequent["count"].to_numpy().astype(np.float64) + 1) / (total + distinct + 1))
    common = share(docs.sparkSession, (
        dict(zip(frequent["word"].to_pylist(), base.tolist())), KeyIndex(usual["key"].to_numpy()),
        np.column_stack([usual[s].to_numpy() for s in scores])))
    unseen, ending = (float(np.log10((n + 1) / (total + distinct + 1))) for n in (0, documents))

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """A row per text with the sums over its common words and contexts, and a row per other one."""
        known, index, values = common.value
        row = TaskContext.get().partitionId() << 40

        def rows(ids: pa.Array, lines: list[bytes], texts: list[tuple], others: list[tuple]) -> Iterator[pa.RecordBatch]:
            keys, starts = context_keys(lines)
            place = index.find(keys)
            missing = np.flatnonzero(place < 0)
            sums = np.empty((len(lines), groups))
            for g in range(groups):
                own = values[:, g][place] if len(values) else np.zeros(len(keys))
                own[missing] = 0
                sums[:, g] = np.add.reduceat(own, starts, dtype=np.float64)
            if len(missing):
                first = texts[0][0]
                of_text = np.searchsorted(starts, missing, "right") - 1
                others += [(first + i, b"\n" + key.to_bytes(ORDER + 1, "big"), n) for (i, key), n in
                           Counter(zip(of_text.tolist(), keys[missing].tolist())).items()]
            texts = [(*text, *own) for text, own in zip(texts, sums.tolist())]
            for made, own_ids in ((texts, ids), (others, None)):
                if made:
                    columns = [pa.array(c, k) for c, k in zip(zip(*made), kinds)]
                    columns += [pa.nulls(len(made), k) for k in kinds[len(columns):]]
                    own_ids = pa.nulls(len(made), ids.type) if own_ids is None else own_ids
                    yield pa.RecordBatch.from_arrays([own_ids, *columns], ["id", *names])

        for batch in batches:
            lines: list[bytes] = []
            texts: list[tuple] = []
            others: list[tuple] = []
            start = size = 0
            for i, text in enumerate(batch.column(1).cast(pa.binary()).to_pylist(), 1):
                split = _words(text)
                found = [known.get(word) for word in split]
                rare = Counter(word for word, value in zip(split, found) if value is None) if None in found else {}
                others += [(row, word, n) for word, n in rare.items()]
                # A key with a space is neither word nor context, so this row meets nothing in the join.
                texts.append((row, b" %d" % row, 0, len(split) + 1, len(split) - sum(rare.values()) + (documents > 0),
                              ending + sum(value for value in found if value is not None)))
                lines.append(_line(split))
                size += len(lines[-1])
                row += 1
                if size > PIECE_BYTES or i == batch.num_rows:
                    yield from rows(batch.column(0)[start:i], lines, texts, others)
                    lines, texts, others, start, size = [], [], [], i, 0

    names = ["row", "term", "n", "n_tokens", "n_known", "base", *scores]
    kinds = [pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64(), *[pa.float64()] * (groups + 1)]
    id_kind = source.schema["id"].dataType.simpleString()
    parts = source.select("id", "text").mapInArrow(
        add_up, f"id {id_kind}, row long, term binary, n long, n_tokens long, n_known long, base double, "
                + ", ".join(f"{s} double" for s in scores))
    # A word has no line break, so a context after one is told from it.
    packed = F.unhex(F.concat(F.lit("0A"), F.lpad(F.hex("key"), 2 * ORDER + 2, "0")))
    terms = words.select(F.col("word").alias("term"), F.log10((F.col("count") + 1) / (total + distinct + 1)).alias("w"),
                         *(F.lit(0.0).alias(f"w_{s}") for s in scores)).unionAll(
        contexts.select(packed, F.lit(None).cast("double"), *(F.col(s).cast("double") for s in scores)))
    joined = parts.join(terms, "term", "left")
    is_word = ~F.startswith("term", F.lit(b"\n"))
    added = joined.groupBy("row").agg(
        F.max("id").alias("id"), F.sum("n_tokens").alias("n_tokens"),
        F.sum(F.coalesce("n_known", F.when(F.col("w").isNotNull(), F.col("n")).otherwise(0))).alias("n_known"),
        F.sum(F.coalesce("base", F.when(is_word, F.col("n") * F.coalesce("w", F.lit(unseen))))).alias("base_score"),
        *(F.sum(F.coalesce(s, F.col("n") * F.col(f"w_{s}"))).alias(s) for s in scores))
    best = F.greatest(*scores) if groups > 1 else F.col(scores[0])
    shares = sum((F.pow(F.lit(10.0), F.col(s) - best) for s in scores), F.lit(0.0))
    return added.select(F.col("id").alias(id_column), "n_tokens", "n_known",
                        F.lit(total).cast("long").alias("train_tokens"), "base_score",
                        (best + F.log10(shares / groups)).alias("score"))


def document_scores(spark, tables_dir: str) -> DataFrame:
    """Language-model scores of all ``documents``; one id in seven is held out from learning."""
    held_out = F.coalesce(fold("doc_id", 7) == 2, F.lit(False))
    scored = score_texts(spark.read.parquet(f"{tables_dir}/documents.parquet"), learns=~held_out)
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens",
                         "base_score", "score")
