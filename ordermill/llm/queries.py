"""Queries that run the corpus operators on full tables with production settings.

Each function takes a Spark session and the folder containing the tables described in ``tables``. Large outputs are
reduced to digests, so that two runs or two corpora can be compared cheaply.
"""

from __future__ import annotations

import hashlib
import re

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    crc32,
    flatten,
    get,
    length,
    lit,
    regexp_extract,
    sha2,
    size,
    sort_array,
    struct,
    substring_index,
    transform,
)

from ordermill.llm.alignment import (
    Alignment,
    AlignmentSummary,
    TokenizerPair,
    align_corpus,
)
from ordermill.llm.archives import convert_arc, read_warc, resolve_revisits
from ordermill.llm.bpe import build_codec
from ordermill.llm.chat import (
    TURNS_PER_PART,
    format_chats,
    parse_turns,
    extract_trained_texts,
)
from ordermill.llm.clustering import cluster_vectors
from ordermill.llm.credentials import STRONG_RULES, find_credentials
from ordermill.llm.extraction import extract_articles
from ordermill.llm.forest import cosine_components
from ordermill.llm.integers import LONG
from ordermill.llm.jaccard import jaccard_components
from ordermill.llm.language import fit_language_model, identify_languages
from ordermill.llm.packing import split_into_pieces, assign_sequences, tokenize
from ordermill.llm.tables import Folder, read_corpus, tokenizer_file
from ordermill.llm.top_k import top_inner_products
from ordermill.llm.toxicity import fit_toxicity_model, score_toxicity
from ordermill.llm.vectors import quantize
from ordermill.llm.workers import make_batch_udf
from ordermill.operators.joins import broadcast_if_small, reset_key_partitioning
from ordermill.sources.scratch import materialize

WORD_TOKENIZER = "word_bpe_49k.json"
PACKING_TOKENIZER = "byte_bpe_50k.json"
END_ID = 2
SEQUENCE_LENGTH = 1_024
ALIGNED_TOKENIZERS = "byte_bpe_50k.json", "piece_bpe_32k.model"
PIECE_COLUMNS = [
    "doc_id",
    "piece",
    "start",
    "length",
    "ids_crc32",
    "sequence_id",
    "offset",
]


def _in_fold(fold: int, num_folds: int) -> Column:
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def secret_findings(spark: SparkSession, folder: Folder) -> DataFrame:
    """Return each document's high-confidence findings (counts by kind and a digest) and all of its spans.

    Spans are formatted as ``kind:start:end``. A high-confidence span covers the whole match, so for an assignment
    it starts at the variable name.
    """

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def serialize_spans(spans: Column | str) -> Column:
        span_strings = transform(
            spans, lambda span: concat_ws(":", span["kind"], span["start"], span["end"])
        )
        return array_join(span_strings, ",")

    kinds = [rule.kind for rule in STRONG_RULES]
    return find_credentials(
        read_corpus(spark, folder, "documents"), with_names=True
    ).select(
        "doc_id",
        *(size(filter_spans(kind)).cast("long").alias(f"n_{kind}") for kind in kinds),
        sha2(serialize_spans(filter_spans(*kinds)), 256).alias("base_sha256"),
        serialize_spans("spans").alias("spans"),
    )


def best_inner_products(
    spark: SparkSession, folder: Folder, k: int = 20, query_every: int = 20
) -> DataFrame:
    """Return the top ``k`` neighbors by inner product for each vector whose id is divisible by ``query_every``.

    Components are quantized in steps of 1/64, and self-matches are excluded.
    """
    vectors = read_corpus(spark, folder, "embeddings").select(
        "vec_id", quantize("embedding", 64).alias("vector")
    )
    return top_inner_products(
        vectors.filter(col("vec_id") % query_every == 0), vectors, k
    )


def predicted_languages(spark: SparkSession, folder: Folder) -> DataFrame:
    """Predict the language of every document, holding out a fifth from training to measure accuracy."""
    docs = read_corpus(spark, folder, "documents")
    is_held_out = _in_fold(0, 5)
    predictions = identify_languages(
        docs, fit_language_model(docs.filter(~is_held_out))
    )
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score", "rejected"
    )


def token_digests(
    spark: SparkSession, folder: Folder, tokenizer_folder: Folder | None = None
) -> DataFrame:
    """Return each document's token count and the digests of its token ids and decoded text."""
    docs = read_corpus(spark, folder, "documents")
    codec = build_codec(docs, tokenizer_file(WORD_TOKENIZER, tokenizer_folder))
    batch_codec_bc = codec.batches

    def decode_and_digest(token_lists: pa.Array) -> pa.Array:
        id_arrays = (ids.values.to_numpy().astype("<u4") for ids in token_lists)
        texts = (text.as_buffer() for text in batch_codec_bc.value.decode(token_lists))
        digests = [
            [hashlib.sha256(value).hexdigest() for value in values]
            for values in (id_arrays, texts)
        ]
        return pa.StructArray.from_arrays(
            [token_lists.value_lengths().cast(pa.int64()), *digests],
            ["n_tokens", "ids_sha256", "decoded_sha256"],
        )

    digest_udf = make_batch_udf(
        spark,
        decode_and_digest,
        "n_tokens long, ids_sha256 string, decoded_sha256 string",
    )
    return docs.select(
        "doc_id", digest_udf(codec.encode("text")).alias("digests")
    ).select("doc_id", "digests.*")


def similar_documents(
    spark: SparkSession, folder: Folder, words: int = 3, threshold: float = 0.9
) -> DataFrame:
    """Return each document's near-duplicate group and its number of direct neighbors."""
    return jaccard_components(
        read_corpus(spark, folder, "documents"), words, threshold
    ).drop("n_rows")


def toxicity_scores(
    spark: SparkSession, folder: Folder, threshold: float = 0.7
) -> DataFrame:
    """Score the toxicity of every document, holding out a third of the labels to measure accuracy."""
    docs = read_corpus(spark, folder, "documents")
    is_held_out = _in_fold(1, 3)
    model = fit_toxicity_model(
        docs, read_corpus(spark, folder, "labels").filter(~is_held_out)
    )
    predicted_label = (col("score") >= threshold).cast("int")
    return score_toxicity(docs, model).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "score",
        predicted_label.alias("predicted"),
    )


def chat_digests(turns: DataFrame) -> DataFrame:
    """Format and re-parse ``turns``, returning digests of each conversation's turns and the text in its loss spans.

    A digest needs the whole conversation in one row, so the few multi-part conversations are reassembled here.
    """
    overflow_turns = turns.filter(~col("turn").between(0, TURNS_PER_PART - 1))
    multi_part_ids = broadcast_if_small(
        reset_key_partitioning(overflow_turns.select("conv_id").distinct(), "conv_id")
    )
    part = struct("part", "formatted", "loss_spans")
    single_part_chats = format_chats(
        turns.join(multi_part_ids, "conv_id", "left_anti")
    ).select("conv_id", array(part).alias("parts"))
    multi_part_groups = format_chats(
        turns.join(multi_part_ids, "conv_id", "left_semi")
    ).groupBy("conv_id")

    lines = transform(
        "turns", lambda turn: concat(turn["role"], lit("\n"), turn["text"], lit("\n"))
    )
    loss_texts = transform(
        "parts",
        lambda part: extract_trained_texts(part["formatted"], part["loss_spans"]),
    )
    return (
        single_part_chats.union(multi_part_groups.agg(sort_array(collect_list(part))))
        .withColumns(
            {
                "formatted": array_join("parts.formatted", ""),
                "loss": array_join(flatten(loss_texts), ""),
            }
        )
        .withColumn("turns", parse_turns("formatted"))
        .select(
            "conv_id",
            size("turns").cast("long").alias("n_turns"),
            sha2(array_join(lines, ""), 256).alias("turns_sha256"),
            length("loss").cast("long").alias("loss_chars"),
            sha2("loss", 256).alias("loss_sha256"),
            length("formatted").cast("long").alias("formatted_chars"),
        )
    )


def archived_pages(
    spark: SparkSession, arc_folder: Folder, id_header: str = "X-Page-Id"
) -> DataFrame:
    """Convert a crawl from ARC to WARC and return each page's metadata as read back from the WARC files.

    The crawler stores each page's id in the HTTP header ``id_header``. Identical payloads, including empty ones, are
    deduplicated: the page with the lowest id is the ``response``, and each other is a ``revisit`` that
    ``refers_to`` it.
    """
    page_id = regexp_extract(
        "http_headers", rf"(?im)^{re.escape(id_header)}: *(-?\d+)", 1
    ).try_cast("long")
    warc_output = convert_arc(
        spark, str(arc_folder), precedence=page_id, min_revisit_bytes=0
    )
    records = materialize(
        read_warc(spark, warc_output, payloads=False)
        .filter(col("record_type") != "warcinfo")
        .select(
            page_id.alias("page_id"),
            "record_type",
            "record_id",
            "refers_to",
            "payload_bytes",
            "payload_digest",
        )
    )
    return resolve_revisits(records, ["page_id", "payload_bytes"]).select(
        "page_id",
        coalesce("payload_bytes", "original.payload_bytes").alias("payload_bytes"),
        substring_index("payload_digest", ":", -1).alias("payload_digest"),
        "record_type",
        col("original.page_id").alias("refers_to"),
    )


def packed_pieces(
    spark: SparkSession, folder: Folder, tokenizer_folder: Folder | None = None
) -> DataFrame:
    """Pack documents into 1,024-token sequences and return each piece's position and token id checksum."""
    tokenizer_path = tokenizer_file(PACKING_TOKENIZER, tokenizer_folder)
    pieces = split_into_pieces(
        tokenize(read_corpus(spark, folder, "documents"), tokenizer_path, END_ID),
        SEQUENCE_LENGTH,
    )
    checksummed = pieces.withColumn("ids_crc32", crc32("ids")).drop("ids")
    return assign_sequences(checksummed, SEQUENCE_LENGTH).select(PIECE_COLUMNS)


def similar_vectors(
    spark: SparkSession, folder: Folder, threshold: float = 0.93
) -> DataFrame:
    """Group near-duplicate embeddings within each label and flag the representative to keep."""
    return cosine_components(read_corpus(spark, folder, "embeddings"), threshold)


def page_articles(spark: SparkSession, folder: Folder) -> DataFrame:
    """Return each page's main text, its length, and the selector of the container it was extracted from."""
    articles = extract_articles(read_corpus(spark, folder, "pages"))
    return articles.select(
        "page_id",
        "url",
        "text",
        length("text").cast("long").alias("n_chars"),
        "selector",
    )


def vector_clusters(
    spark: SparkSession,
    folder: Folder,
    k: int = 8,
    num_iterations: int = 10,
    seed: int = 3,
) -> DataFrame:
    """Cluster 64-dimensional embeddings and return the assignments with inertia and centroid digests.

    Components are quantized in steps of 1/1,024.
    """
    vectors = read_corpus(spark, folder, "embeddings").select(
        "vec_id", quantize("embedding", 1_024).alias("vector")
    )
    clustering = cluster_vectors(vectors, 64, k, num_iterations, seed)
    assignments = materialize(clustering.assignments)
    cluster_inertia = dict(
        assignments.groupBy("cluster")
        .agg(F.sum(col("distance").cast("decimal(28, 0)")))
        .collect()
    )
    if (total := int(sum(cluster_inertia.values()))) > LONG.max:
        raise OverflowError(f"the inertia of {total} does not fit a long")
    inertia_array = lit(
        [int(cluster_inertia.get(cluster, 0)) for cluster in range(k)]
    ).cast("array<long>")
    centroid_strings = lit(
        [",".join(map(str, centroid)) for centroid in clustering.centroids]
    ).cast("array<string>")
    return assignments.select(
        "*",
        get(inertia_array, "cluster").alias("cluster_inertia"),
        lit(total).cast("long").alias("inertia"),
        sha2(get(centroid_strings, "cluster"), 256).alias("centroid_sha256"),
    )


def token_alignments(
    spark: SparkSession, folder: Folder, tokenizer_folder: Folder | None = None
) -> DataFrame:
    """Align each document's two tokenizations and return counts, link frequency statistics and a group digest."""

    def hash_alignment(alignment: Alignment) -> str:
        return (
            hashlib.sha256(groups).hexdigest()
            if (groups := alignment.spelled())
            else ""
        )

    tokenizers = TokenizerPair.load(
        *(tokenizer_file(name, tokenizer_folder) for name in ALIGNED_TOKENIZERS)
    )
    return align_corpus(
        read_corpus(spark, folder, "documents"),
        tokenizers,
        AlignmentSummary(hash_alignment, "string"),
    ).documents.selectExpr(
        "doc_id",
        "n_a",
        "n_b",
        "n_links AS n_groups",
        "n_links",
        "n_best",
        "count_sum",
        "alignment AS groups_sha256",
    )
