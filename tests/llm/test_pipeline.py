"""The injected duplicates and the credential are synthetic test data."""

from pyspark.sql.functions import col, length

import corpus_pipeline
from ordermill.llm.tables import read_corpus
from ordermill.sources.scratch import materialize
from tests.llm.support import EDGE_CASE_TEXTS, with_conflicting_columns
from tests.llm.test_packing import count_sequences, expected_pieces
from tests.support import collect_multiset, create_df, read_rows, collect_tuples

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def test_each_stage_handles_its_injected_rows(spark, typical):
    toxic_labels = {row["doc_id"]: row["toxic"] for row in read_rows(typical, "labels")}
    texts = {row["doc_id"]: row["text"] for row in read_rows(typical, "documents")}
    clean_text = max(
        (text for doc_id, text in texts.items() if toxic_labels.get(doc_id) == 0),
        key=len,
    )
    unique_text = " ".join(reversed(clean_text.split()))
    injected_rows = [
        (-1, clean_text),
        (-1, clean_text),
        (5_000, clean_text),
        (5_001, f"{clean_text} end"),
        (5_002, None),
        (5_003, "1 2 3"),
    ]
    injected_rows += [
        (5_004, f"{unique_text} password=madeUp12345!x#Tail"),
        (5_005, bytes(range(256)).hex(" ")),
    ]
    injected_df = create_df(
        spark, DOCUMENT_SCHEMA, [(*row, None, None, None) for row in injected_rows]
    )
    docs_df = with_conflicting_columns(
        read_corpus(spark, typical, "documents").union(injected_df)
    )

    stage_outputs, schema = [], docs_df.dtypes
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = materialize(stage(spark, docs_df, typical))
        assert docs_df.dtypes == schema
        stage_outputs.append(dict(collect_tuples(docs_df, "doc_id", "text")))
    non_toxic, language_filtered, deduplicated, redacted = stage_outputs

    dropped_labels = [
        label for doc_id, label in toxic_labels.items() if doc_id not in non_toxic
    ]
    assert (
        sum(dropped_labels) >= 0.9 * sum(toxic_labels.values())
        and dropped_labels.count(0) <= 1
    )
    assert {5_002, 5_003, 5_005} <= non_toxic.keys() - language_filtered.keys() and len(
        language_filtered
    ) > 0.98 * len(non_toxic)
    assert {-1, 5_000, 5_001} & deduplicated.keys() == {-1} and len(
        set(deduplicated.values())
    ) == len(deduplicated) == docs_df.count()
    assert (
        redacted.keys() == deduplicated.keys()
        and redacted[5_004] == f"{unique_text} password=[REDACTED]"
    )
    assert docs_df.filter(col("n_chars") != length("text")).count() == 0

    packed = corpus_pipeline.pack_sequences(spark, docs_df, typical).toArrow()
    pieces = collect_tuples(packed, "doc_id", "piece", "start", "length", "ids")
    assert sorted(pieces) == sorted(expected_pieces(list(redacted.items()), 1_024))
    assert count_sequences(packed, 1_024) < len(pieces)


def test_downstream_stages_accept_rows_the_classifiers_would_drop(spark, typical):
    rows = [
        (doc_id, text, None, None, None)
        for doc_id, text in [*enumerate(EDGE_CASE_TEXTS), (None, None), (None, "x")]
    ]
    docs_df = with_conflicting_columns(create_df(spark, DOCUMENT_SCHEMA, rows))
    for stage in (corpus_pipeline.remove_near_copies, corpus_pipeline.redact_secrets):
        assert collect_multiset(
            stage(spark, docs_df, typical), "doc_id", "text"
        ) == collect_multiset(docs_df, "doc_id", "text")
    assert collect_multiset(
        corpus_pipeline.pack_sequences(spark, docs_df, typical), "doc_id"
    ) == collect_multiset(docs_df, "doc_id")


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    create_df(spark, DOCUMENT_SCHEMA, []).write.parquet(f"{tmp_path}/documents.parquet")
    create_df(spark, "doc_id long, toxic int", []).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
