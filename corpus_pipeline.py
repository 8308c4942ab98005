"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a session, the previous stage's output, and the directory of the corpus tables.
Both classifiers are trained on the labelled documents in that directory, so a document's prediction does not
depend on the other input rows. All stages but the last preserve their input columns, including any extra ones.

The language stage drops texts that are null, contain no letters or are junk. The near-duplicate stage keeps one of each
set of duplicate rows, and all rows with a null id. Other columns are ignored, and empty input gives empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32, length

from ordermill.llm.credentials import redact_credentials
from ordermill.llm.jaccard import drop_near_duplicates
from ordermill.llm.language import drop_unidentified, fit_language_model
from ordermill.llm.packing import pack_documents
from ordermill.llm.queries import (
    END_ID,
    PACKING_TOKENIZER,
    PIECE_COLUMNS,
    SEQUENCE_LENGTH,
)
from ordermill.llm.tables import read_corpus, tokenizer_file
from ordermill.llm.toxicity import drop_toxic, fit_toxicity_model
from ordermill.sources.scratch import materialize


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with a toxicity score of 0.7 or higher."""
    return drop_toxic(
        docs,
        fit_toxicity_model(
            read_corpus(spark, sf_dir, "documents"),
            read_corpus(spark, sf_dir, "labels"),
        ),
    )


def remove_unidentified(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose top language has a probability below 0.5, such as junk or text without letters."""
    return drop_unidentified(
        docs, fit_language_model(read_corpus(spark, sf_dir, "documents"))
    )


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest id in each near-duplicate cluster (Jaccard threshold of 0.8 on five-word shingles)."""
    return drop_near_duplicates(docs, words=5, threshold=0.8)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials with a placeholder and recompute ``n_chars`` from the redacted text."""
    return redact_credentials(docs).withColumn("n_chars", length("text").cast("long"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its position in a 1,024-token sequence, token ids and checksum."""
    packed_df = pack_documents(
        docs, tokenizer_file(PACKING_TOKENIZER), END_ID, SEQUENCE_LENGTH
    )
    return packed_df.withColumn("ids_crc32", crc32("ids")).select(*PIECE_COLUMNS, "ids")


STAGES = [
    ("toxicity", remove_toxic),
    ("language_id", remove_unidentified),
    ("jaccard_join", remove_near_copies),
    ("secret_scan", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each output as Parquet in shared scratch storage.

    Outputs before ``secret_scan`` still contain credentials and remain in scratch storage until it is cleared.
    """
    docs = read_corpus(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
