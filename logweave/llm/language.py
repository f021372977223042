"""Language identification by compression.

Every language has a raw-content zstandard dictionary of its most frequent
words.  A text is compressed once with each dictionary; the language whose
dictionary leaves the smallest output fits it best.  A text whose two best
outputs differ by too little is rejected.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logweave.llm.shared import fold
from logweave.llm.words import letter_words

UNDETERMINED = "und"
RESULT = "lang string, score double, margin long, rejected boolean"
# Texts are compressed in parts, so that each part is judged by the dictionary and not by the text before it.
CHUNK_BYTES = 500
# Texts in a language without a dictionary lead by less than this share, all but very few others by more.
MIN_MARGIN = 0.015
# Ends every dictionary and every chunk.  Compression then always finds this
# match, so that even one known word of a short text makes the output smaller.
MARKER = b" 0123456789abcdefghijklmnopqrstuvwxyz "
# Bytes by which a language must be ahead to be exp(1) times as likely.
BYTES_PER_NAT = 2.0


def learn_dictionaries(docs: DataFrame, sample_documents: int = 1000, dictionary_bytes: int = 30_000,
                       id_column: str = "doc_id", text_column: str = "text",
                       lang_column: str = "lang") -> dict[str, bytes]:
    """A dictionary per language, most documents first, from labelled documents.

    ``sample_documents`` bounds the documents read per language; they are
    chosen by a hash of the id, and their whole texts count.  Rows with a null
    language or id teach nothing.
    """
    labelled = docs.select(F.col(id_column).alias("id"), F.col(lang_column).alias("lang")).dropna()
    known = labelled.groupBy("lang").count().orderBy(F.desc("count"), "lang").collect()
    turn = Window.partitionBy("lang").orderBy(F.xxhash64("id"), "id")
    sample = labelled.withColumn("turn", F.row_number().over(turn)).where(F.col("turn") <= sample_documents)

    def words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            split = [letter_words(t) for t in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(split, pa.list_(pa.binary()))],
                                             ["lang", "words"])

    counts = (docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
              .join(F.broadcast(sample.select("id", "lang").distinct()), "id").select("lang", "text")
              .mapInArrow(words, "lang string, words array<binary>")
              .select("lang", F.explode("words").alias("word")).groupBy("lang", "word").count())
    rank = Window.partitionBy("lang").orderBy(F.desc("count"), "word")
    # A word and its separator take two bytes at least.
    frequent = (counts.withColumn("rank", F.row_number().over(rank))
                .where(F.col("rank") <= dictionary_bytes // 2).orderBy("lang", "rank").collect())
    found: dict[str, bytearray] = {row["lang"]: bytearray(b" ") for row in known}
    for row in frequent:
        own = found[row["lang"]]
        if len(own) + len(row["word"]) < dictionary_bytes:
            own[:0] = b" " + row["word"]
    return {lang: bytes(content) for lang, content in found.items()}


def classifier(dictionaries: dict[str, bytes], min_margin: float = MIN_MARGIN) -> Callable[[str | None], tuple]:
    """A function from a text to (lang, score, margin in bytes, rejected)."""
    settings = zstandard.ZstdCompressionParameters(
        strategy=zstandard.STRATEGY_GREEDY, min_match=3, window_log=17, hash_log=15, chain_log=15,
        search_log=4, target_length=32, write_content_size=False, write_checksum=False, write_dict_id=False)
    langs, compress = list(dictionaries), []
    for content in dictionaries.values():
        trained = zstandard.ZstdCompressionDict(MARKER + content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        compress.append(zstandard.ZstdCompressor(compression_params=settings, dict_data=trained).compress)

    def classify(text: str | None) -> tuple[str, float, int, bool]:
        if not langs or not text or not any(map(str.isalpha, text)):
            return UNDETERMINED, 0.0, 0, True
        line = b" " + b" ".join(letter_words(text)) + b" "
        chunks = [line[i:i + CHUNK_BYTES] + MARKER for i in range(0, len(line), CHUNK_BYTES)]
        sizes = [sum(len(one(chunk)) for chunk in chunks) for one in compress]
        best = min(sizes)
        margin = sorted(sizes)[1] - best if len(sizes) > 1 else best
        score = 1 / sum(math.exp(max(-700.0, (best - size) / BYTES_PER_NAT)) for size in sizes)
        return langs[sizes.index(best)], score, margin, margin < max(1, min_margin * best)

    return classify


def identify(text: Column, dictionaries: dict[str, bytes], min_margin: float = MIN_MARGIN) -> Column:
    """The language of a text column: struct of lang, score, margin and rejected.

    ``lang`` is the language of the smallest output (a tie goes to the one with
    more documents), ``score`` its share of likelihood from 0 to 1, ``margin``
    the bytes to the second best.  ``rejected`` marks margins below the share
    ``min_margin`` of the smallest output, or without any lead, and texts that are null or have no letter, whose language is
    ``und`` with score 0.
    """
    @F.arrow_udf(RESULT)
    def of_texts(texts: pa.Array) -> pa.Array:
        classify = classifier(dictionaries, min_margin)
        rows = [classify(t) for t in texts.to_pylist()]
        kinds = [pa.string(), pa.float64(), pa.int64(), pa.bool_()]
        columns = zip(*rows) if rows else [[]] * 4
        return pa.StructArray.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)],
                                          ["lang", "score", "margin", "rejected"])

    return of_texts(text)


def keep_identified(docs: DataFrame, dictionaries: dict[str, bytes], min_margin: float = MIN_MARGIN,
                    text_column: str = "text") -> DataFrame:
    """The documents whose language is clear, with all their columns.

    Null texts and texts without a letter go.  Repeated rows and rows with a null id are judged like any other.
    """
    return docs.where(~identify(F.col(text_column), dictionaries, min_margin)["rejected"])


def document_languages(spark, tables_dir: str) -> DataFrame:
    """The predicted language of every row of ``documents``.

    One id in three is held out: its row has a prediction but teaches nothing.
    """
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    dictionaries = learn_dictionaries(docs.where(fold("doc_id", 3) != 1))
    return (docs.select("doc_id", F.coalesce(fold("doc_id", 3) == 1, F.lit(False)).alias("held_out"),
                        identify(F.col("text"), dictionaries).alias("found"))
            .select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score",
                    "found.margin", "found.rejected"))
