"""Aligning two tokenizations of a corpus, as for distilling one model into another with a different vocabulary.

Byte offsets at which a token of each side ends cut a text into groups, and the two tokens that end there are
linked. Counted over the corpus, the links tell which id of side A best stands in for each id of side B.

Texts are tokenized once and never shuffled. Each task spills its links as the sorted runs of ``runs``, which are
stored in the shared space. Their counts are merged in a tree, a bounded number at a time, so a pair that occurs
in every document costs a task no more than any other. The totals then stream back past the stored runs.
"""

from __future__ import annotations

import functools
import math
import os
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrays_zip,
    col,
    inline,
    lit,
    monotonically_increasing_id,
    pmod,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ordermill.llm import runs
from ordermill.llm.encoders import JsonEncoder, PieceEncoder
from ordermill.llm.workers import BATCH_BYTES, prepare_workers
from ordermill.sources.scratch import materialize

ALIGNMENT_TYPE = "struct<a_ids: array<long>, b_ids: array<long>, a_ends: array<long>, b_ends: array<long>>"
_ID_SEPARATORS = ",|;"


class Alignment(NamedTuple):
    """A text's ids on both sides, and how many ids of each side there are up to the end of each group."""

    a_ids: np.ndarray
    b_ids: np.ndarray
    a_ends: np.ndarray
    b_ends: np.ndarray

    def links(self) -> np.ndarray:
        return runs.encode_pair_keys(
            self.a_ids[self.a_ends - 1], self.b_ids[self.b_ends - 1]
        )

    def spelled(self) -> bytes:
        """The groups as ``a1,a2|b1;a3|b2,b3``."""
        if not len(self.a_ids):
            return b""
        sizes = np.diff([self.a_ends, self.b_ends], prepend=0).T.ravel()
        is_b = np.repeat(np.arange(len(sizes)) % 2 == 1, sizes)
        ends = np.cumsum(sizes) - 1
        words = np.empty(len(is_b), np.int64)
        words[~is_b], words[is_b] = self.a_ids * len(_ID_SEPARATORS), self.b_ids * len(
            _ID_SEPARATORS
        )
        words[ends[0::2]] += _ID_SEPARATORS.index("|")
        words[ends[1::2]] += _ID_SEPARATORS.index(";")
        return _concat_token_bytes(
            _build_id_strings(int(words.max() // len(_ID_SEPARATORS)).bit_length()),
            words,
        )[0][:-1]


EMPTY_ALIGNMENT = Alignment(*np.zeros((4, 0), np.int64))


@functools.cache
def _build_id_strings(bits: int) -> pa.Array:
    return pa.array(
        (f"{number}{mark}" for number in range(2**bits) for mark in _ID_SEPARATORS),
        pa.large_binary(),
    )


def _concat_token_bytes(tokens: pa.Array, ids: np.ndarray) -> tuple[bytes, np.ndarray]:
    """The bytes of the tokens with these ids, and the offset at which each ends."""
    _, offsets, content = tokens.take(ids).buffers()
    offsets = np.frombuffer(offsets, np.int64, len(ids) + 1)
    return content[: offsets[-1]].to_pybytes(), offsets[1:]


@dataclass(frozen=True)
class TokenizerPair:
    """A byte-level BPE tokenizer as side A and a SentencePiece model as side B."""

    a: JsonEncoder
    b: PieceEncoder

    @classmethod
    def load(
        cls, a_file: str | os.PathLike, b_file: str | os.PathLike
    ) -> TokenizerPair:
        return cls(
            JsonEncoder.load(a_file, special_strings=False), PieceEncoder.load(b_file)
        )

    def align(self, text: str | None) -> Alignment:
        """Align the whole text with a space before it, which B adds by itself. There are no special tokens.

        A text has no tokens if it is null or empty, or if either side's tokens do not spell it byte for byte.
        """
        if not text:
            return EMPTY_ALIGNMENT
        if max(len(self.a.tokens), len(self.b.tokens)) > 2**runs.ID_BITS:
            raise ValueError(f"token ids must fit {runs.ID_BITS} bits")
        a_ids = self.a.encode(f" {text}").astype(np.int64)
        b_ids = self.b.encode(text).astype(np.int64)
        (a_bytes, a_offsets), (b_bytes, b_offsets) = _concat_token_bytes(
            self.a.tokens, a_ids
        ), _concat_token_bytes(self.b.tokens, b_ids)
        if not a_bytes == b_bytes == f" {text}".encode():
            return EMPTY_ALIGNMENT
        ending = np.zeros(len(a_bytes) + 1, np.int8)
        ending[a_offsets] = 1
        ending[b_offsets] += 1
        return Alignment(
            a_ids,
            b_ids,
            *(np.flatnonzero(ending[at] == 2) + 1 for at in (a_offsets, b_offsets)),
        )


class AlignmentSummary(NamedTuple):
    """What to keep of each alignment, and its type. Whole alignments are several times as large as the texts."""

    of: Callable[[Alignment], object] = tuple
    type: str = ALIGNMENT_TYPE


@dataclass(frozen=True)
class CorpusAlignment:
    """The result of ``align_corpus``.

    Attributes:
        documents: ``(doc_id, n_a, n_b, n_links, alignment, n_best, count_sum)``. A text has as many groups as links.
            ``n_best`` counts its links whose pair ``is_best``, and ``count_sum`` adds up its links' counts.
        pairs: ``(a_id, b_id, count, is_best)`` for each pair that is linked anywhere. It is best if no other pair of
            its B id has a higher count, so pairs that tie all are.
    """

    documents: DataFrame
    pairs: DataFrame


def align_corpus(
    docs: DataFrame,
    pair: TokenizerPair,
    summary: AlignmentSummary = AlignmentSummary(),
    spill_tokens: int = 2**22,
    fan_in: int = 64,
) -> CorpusAlignment:
    """Align each row of ``docs(doc_id, text)``, and count the links of all of them.

    A text without tokens (see ``TokenizerPair.align``) gets zeros. A repeated row counts, and is returned, each
    time, a null id is an id like any other, and other columns are ignored.

    A task spills once it holds ``spill_tokens`` tokens, and a merge reads about ``fan_in`` runs.
    """
    if fan_in < 2:
        raise ValueError("fan_in must be at least 2")
    prepare_workers(docs.sparkSession)
    spilled = _build_spills(
        docs.select(col("doc_id").cast("long"), "text"), pair, summary, spill_tokens
    )
    spills = materialize(
        spilled.withColumn("spill", monotonically_increasing_id()),
        row_group_bytes=BATCH_BYTES,
    )
    merged = materialize(_merged(spills, fan_in))
    return CorpusAlignment(_with_contributions(spills, merged), _pairs(merged))


def _build_spills(
    docs: DataFrame, pair: TokenizerPair, summary: AlignmentSummary, spill_tokens: int
) -> DataFrame:
    """``(documents, runs)`` for each time that a task's buffer is full."""
    document = f"struct<doc_id: long, n_a: long, n_b: long, n_links: long, alignment: {summary.type}>"
    columns = StructType.fromDDL(
        f"documents array<{document}>, runs array<{runs.RUN_TYPE}>"
    )
    schema = to_arrow_schema(columns)
    shared = docs.sparkSession.sparkContext.broadcast(pair)

    def spilled(documents: list[tuple], links: list[np.ndarray]) -> pa.RecordBatch:
        return pa.record_batch([[documents], [runs.spill(links)]], schema)

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        documents, links, tokens = [], [], 0
        for doc_id, text in (row for batch in batches for row in zip(*batch.columns)):
            aligned = shared.value.align(text.as_py())
            n_a, n_b, n_links, _ = map(len, aligned)
            documents.append((doc_id.as_py(), n_a, n_b, n_links, summary.of(aligned)))
            links.append(aligned.links())
            tokens += n_a + n_b
            if tokens >= spill_tokens or len(documents) == 2**runs.DOCUMENT_BITS:
                yield spilled(documents, links)
                documents, links, tokens = [], [], 0
        if documents:
            yield spilled(documents, links)

    return docs.mapInArrow(align, columns)


def _merged(spills: DataFrame, fan_in: int) -> DataFrame:
    """``(radix, counts)``: one run for each partition, with the counts of the whole corpus."""

    def merge(lot: pa.Table) -> pa.Table:
        counts = runs.merge_counts(lot["counts"].to_pylist())
        return pa.table(
            {"radix": lot["radix"][:1], "counts": [counts], "lot": lot["lot"][:1]}
        )

    lots = max(spills.count(), fan_in)
    frames = arrays_zip(
        col("runs.radix").alias("radix"), col("runs.counts").alias("counts")
    )
    counts = spills.select(inline(frames), xxhash64("spill").alias("lot"))
    while lots > 1:
        lots = math.ceil(lots / fan_in)
        dealt = counts.withColumn("lot", pmod("lot", lit(lots)))
        counts = dealt.groupBy("radix", "lot").applyInArrow(
            merge, "radix long, counts binary, lot long"
        )
    return counts.drop("lot")


def _with_contributions(spills: DataFrame, merged: DataFrame) -> DataFrame:
    # Of two linked tokens, one is a suffix of the other. So there are at most twice as many pairs as the
    # vocabularies have bytes, however large the corpus is.
    shared = spills.sparkSession.sparkContext.broadcast(dict(merged.collect()))

    def stream_back(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = {
            radix: runs.Totals.of(counts) for radix, counts in shared.value.items()
        }
        for documents, stored in (
            row for batch in batches for row in zip(*batch.columns)
        ):
            n_best, count_sum = runs.compute_contributions(
                (runs.Run(**run.as_py()) for run in stored), totals, len(documents)
            )
            yield pa.record_batch(
                {"document": documents.values, "n_best": n_best, "count_sum": count_sum}
            )

    columns = StructType().add(
        "document", spills.schema["documents"].dataType.elementType
    )
    found = spills.drop("spill").mapInArrow(
        stream_back, columns.add("n_best", "long").add("count_sum", "long")
    )
    return found.select("document.*", "n_best", "count_sum")


def _pairs(merged: DataFrame) -> DataFrame:
    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for totals in (
            runs.Totals.of(counts.as_py())
            for batch in batches
            for counts in batch["counts"]
        ):
            b_ids, a_ids = np.divmod(totals.pairs, 2**runs.ID_BITS)
            yield pa.record_batch(
                {
                    "a_id": a_ids,
                    "b_id": b_ids,
                    "count": totals.counts,
                    "is_best": totals.is_best,
                }
            )

    return merged.mapInArrow(
        unpack, "a_id long, b_id long, count long, is_best boolean"
    )
