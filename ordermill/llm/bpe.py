"""BPE encoding and decoding using a precompiled lexicon of frequent corpus words.

Spark counts all words. The most frequent ones and their token ids are compiled into a transducer, which each
executor fetches once and its workers share through memory mapping. All other words fall back to exact BPE
merging, so the lexicon affects only performance, never the token ids.
"""

from __future__ import annotations

import io
import os
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, lit

from ordermill.llm.arrays import concat_lists
from ordermill.llm.transducer import Transducer, compile_transducer
from ordermill.llm.vocabulary import Vocabulary, split_words
from ordermill.llm.workers import make_batch_udf, prepare_workers, write_shared_file
from ordermill.sources.scratch import materialize

MAX_LEXICON_WORD_LENGTH = 48


def count_words(docs: DataFrame) -> DataFrame:
    """Return ``(word, count)`` for each word in ``docs(text)`` of at most ``MAX_LEXICON_WORD_LENGTH`` bytes."""

    def count_per_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words, counts = pc.value_counts(
                split_words(batch["text"]).flatten()
            ).flatten()
            word_counts = pa.record_batch(
                {"word": words.cast(pa.string()), "count": counts}
            )
            yield word_counts.filter(
                pc.less_equal(pc.binary_length(words), MAX_LEXICON_WORD_LENGTH)
            )

    prepare_workers(docs.sparkSession)
    partial_counts = docs.select("text").mapInArrow(
        count_per_batch, "word string, count long"
    )
    return partial_counts.groupBy("word").agg(F.sum("count").alias("count"))


def _filter_most_frequent(word_counts: DataFrame, limit: int) -> DataFrame:
    """Return up to ``limit`` of the most frequent words, dropping any tied group that would exceed the limit.

    A sort and limit would send ``limit`` words from every task to one task. This sends only the distinct counts.
    """
    word_counts = materialize(word_counts)
    running_total = F.sum("words").over(Window.orderBy(desc("count")))
    histogram = (
        word_counts.groupBy("count")
        .agg(count("*").alias("words"))
        .withColumn("reaching", running_total)
    )
    min_count = (
        histogram.filter(col("reaching") <= limit).agg(F.min("count")).first()[0]
    )
    return word_counts.filter(col("count") >= lit(min_count))


@dataclass
class BatchCodec:
    """Worker-side encoder and decoder for Arrow arrays, loaded lazily and cached across tasks."""

    definition: str
    lexicon_file: str

    @cached_property
    def vocabulary(self) -> Vocabulary:
        return Vocabulary(self.definition)

    @cached_property
    def lexicon(self) -> Transducer:
        return Transducer(np.load(SparkFiles.get(self.lexicon_file), mmap_mode="r"))

    def encode(self, texts: pa.Array) -> pa.ListArray:
        words_by_text = split_words(texts)
        words = words_by_text.flatten().dictionary_encode()
        in_lexicon, lexicon_ids = self.lexicon.look_up(words.dictionary)
        ids = pa.concat_arrays(
            [lexicon_ids, self.vocabulary.encode(words.dictionary.filter(~in_lexicon))]
        )
        positions = (
            np.where(
                in_lexicon,
                np.cumsum(in_lexicon),
                len(lexicon_ids) + np.cumsum(~in_lexicon),
            )
            - 1
        )
        return concat_lists(
            ids.take(positions[words.indices.to_numpy()]),
            words_by_text.value_lengths().to_numpy(),
        )

    def decode(self, ids: pa.ListArray) -> pa.Array:
        return self.vocabulary.decode(ids)


class Codec:
    """Column functions for encoding and decoding with a tokenizer file and its compiled lexicon.

    Results match the tokenizers library with ``add_special_tokens=False`` and ``skip_special_tokens=False``,
    without truncation or padding, for texts of any length. Rows are processed independently, so duplicates are
    preserved and other columns are ignored. ``batches`` is the underlying broadcast ``BatchCodec``.
    """

    def __init__(
        self, spark: SparkSession, tokenizer_path: str | os.PathLike, lexicon_path: str
    ):
        spark.sparkContext.addFile(lexicon_path)
        self.lexicon_path = lexicon_path
        self._spark = spark
        self.batches = spark.sparkContext.broadcast(
            BatchCodec(
                Path(tokenizer_path).read_text("utf-8"), lexicon_path.rpartition("/")[2]
            )
        )

    def encode(self, text: Column | str) -> Column:
        """Encode text as an ``array<int>`` of token ids. Null text is treated as empty."""
        broadcast_codec = self.batches

        def encode(texts: pa.Array) -> pa.Array:
            return broadcast_codec.value.encode(texts)

        # Mark as nondeterministic so Spark does not re-encode the text for each Python UDF that uses its ids.
        return make_batch_udf(self._spark, encode, "array<int>").asNondeterministic()(
            text
        )

    def decode(self, ids: Column | str) -> Column:
        """Decode token ids to text. A null array is treated as empty, and null or unknown ids are skipped."""
        broadcast_codec = self.batches

        def decode(id_lists: pa.Array) -> pa.Array:
            return broadcast_codec.value.decode(id_lists)

        return make_batch_udf(self._spark, decode, "string")(ids)


def build_codec(
    docs: DataFrame, tokenizer_path: str | os.PathLike, lexicon_size: int = 200_000
) -> Codec:
    """Build a codec with a lexicon of up to ``lexicon_size`` of the most frequent words in ``docs(text)``.

    Words that occur only once are excluded, as is any tied group that would exceed the limit. Empty input produces
    an empty lexicon, which still encodes exactly. The lexicon is written to shared storage and can be reloaded by
    passing its ``lexicon_path`` to ``Codec``.
    """
    vocabulary = Vocabulary(Path(tokenizer_path).read_text("utf-8"))
    frequent_words = _filter_most_frequent(
        count_words(docs).filter(col("count") > 1), lexicon_size
    )
    words = frequent_words.select("word").toArrow()["word"].combine_chunks()
    buffer = io.BytesIO()
    np.save(
        buffer,
        compile_transducer(
            dict(zip(words.to_pylist(), vocabulary.encode(words).to_pylist()))
        ),
    )
    return Codec(
        docs.sparkSession,
        tokenizer_path,
        write_shared_file(docs.sparkSession, buffer.getvalue(), ".npy"),
    )
