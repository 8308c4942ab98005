"""Tests for language identification, toxicity scoring and training data sampling, using synthetic languages and insults."""

import base64
import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import col, crc32, lit, nullif, when

from ordermill.llm import language
from ordermill.llm.language import (
    drop_unidentified,
    fit_language_model,
    identify_languages,
    subword_bag,
)
from ordermill.llm.queries import predicted_languages, toxicity_scores
from ordermill.llm.sampling import sample_training_data
from ordermill.llm.tables import read_corpus
from ordermill.llm.toxicity import (
    NUM_BUCKETS,
    FtrlConfig,
    drop_toxic,
    extract_features,
    fit_toxicity_model,
    score_toxicity,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_words,
    with_conflicting_columns,
)
from tests.support import collect_multiset, create_df, read_rows, collect_tuples, values

ALPHABETS = {"aa": "aeklmnt", "bb": "ioprsuz", "cc": "äöbdfgh"}
LABELLED_SCHEMA = "doc_id long, text string, lang string"


def generate_text(lang: str, num_words: int, seed: int) -> str:
    return " ".join(generate_words(num_words, seed, ALPHABETS[lang]))


@pytest.fixture(scope="module")
def languages(spark):
    rows = [
        (doc_id, generate_text(lang, 40, doc_id), lang)
        for doc_id, lang in enumerate([*ALPHABETS] * 30)
    ]
    rows += [
        rows[0],
        (None, "x", "dd"),
        (100, None, "ee"),
        (101, "123", "ff"),
        (102, "abc", None),
    ]
    return fit_language_model(
        with_conflicting_columns(create_df(spark, LABELLED_SCHEMA, rows)), steps=3_000
    )


@pytest.fixture(scope="module")
def toxicity(spark):
    docs = documents(
        spark,
        [generate_text("aa", 30, i) + " grobnak" * (i % 2) for i in range(200)]
        + [None],
    )
    labels = [
        *((doc_id, doc_id % 2) for doc_id in range(201)),
        (1, 1),
        (None, 1),
        (2, None),
        (999, 1),
    ]
    labels_df = with_conflicting_columns(
        create_df(spark, "doc_id long, toxic int", labels)
    )
    return fit_toxicity_model(
        with_conflicting_columns(docs), labels_df, optimiser=FtrlConfig(steps=3_000)
    )


def test_sampling_respects_limits_and_preserves_minority_class(spark):
    docs = documents(spark, ["x" * 10] * 999 + ["x" * 5_000])
    labels = docs.select("doc_id", (col("doc_id") >= 980).alias("label"))
    sample = sample_training_data(docs, labels, max_rows=100, max_bytes=2_000)
    assert 50 < len(sample.texts) <= 100 and set(sample.texts) == {"x" * 10}
    assert sample.labels.count(True) == 19
    assert (
        sample_training_data(docs.repartition(5), labels, max_rows=100, max_bytes=2_000)
        == sample
    )


def test_class_with_longer_texts_gets_its_share_of_byte_budget(spark):
    word_counts = {"aa": 290, "bb": 350}
    rows = [
        (doc_id, generate_text(lang, word_counts[lang], doc_id), lang)
        for doc_id, lang in enumerate([*word_counts] * 300)
    ]
    docs = create_df(
        spark,
        LABELLED_SCHEMA,
        [
            *rows,
            (-1, generate_text("cc", 30_000, 0), "cc"),
            (-2, generate_text("cc", 31_000, 0), "cc"),
        ],
    )
    sample = sample_training_data(
        docs, docs.selectExpr("doc_id", "lang AS label"), 600, 300_000
    )
    bytes_by_label = Counter()
    for text, label in zip(sample.texts, sample.labels):
        bytes_by_label[label] += len(text.encode())
    assert (
        97_500
        < min(bytes_by_label["aa"], bytes_by_label["bb"])
        <= max(bytes_by_label["aa"], bytes_by_label["bb"])
        <= 100_000
    )
    assert bytes_by_label["cc"] == len(generate_text("cc", 30_000, 0).encode())

    language_model = fit_language_model(docs, max_bytes=300_000, steps=2_000)
    assert [
        language_model.predict(generate_text(lang, 50, 999))[0] for lang in ALPHABETS
    ] == [*ALPHABETS]
    labels = docs.selectExpr("doc_id", "int(lang = 'bb') AS toxic")
    toxicity_model = fit_toxicity_model(
        docs, labels, max_bytes=200_000, optimiser=FtrlConfig(steps=1_000)
    )
    assert (
        toxicity_model.score(generate_text("aa", 300, 999)) < 0.3
        and toxicity_model.score(generate_text("bb", 300, 999)) > 0.7
    )


def test_language_model_supports_more_languages_than_max_rows(spark):
    texts = [" ".join(generate_words(5, seed)) for seed in range(1_001)]
    docs = create_df(
        spark,
        LABELLED_SCHEMA,
        [(doc_id, text, f"l{doc_id}") for doc_id, text in enumerate(texts)],
    )
    model = fit_language_model(docs, max_rows=500, width=64)
    assert len(model.languages) == 1_001
    assert (
        np.mean(
            [
                model.predict(text)[0] == f"l{doc_id}"
                for doc_id, text in enumerate(texts)
            ]
        )
        > 0.9
    )


def test_language_score_matches_reference_implementation(languages):
    def hash_to_bucket(subword: str) -> int:
        value = 0
        for character in subword:
            value = (value ^ ord(character)) * int(language.HASH_MULTIPLIER) % 2**32
        return value >> 32 - language.BUCKET_BITS

    for text in [
        "Mal",
        "mal, pos",
        f"{generate_text('bb', 9, 1)} x9y",
        f"{generate_text('aa', 6, 2)} {generate_text('cc', 1, 3)}",
    ]:
        padded = [f" {word} " for word in re.findall(r"\w+", text.lower())]
        ngrams = [
            word[i : i + size]
            for word in padded
            for size in (1, 2, 3, 4)
            for i in range(len(word) - size + 1)
        ]
        buckets = [hash_to_bucket(ngram) for ngram in ngrams if ngram != " "]
        scale = languages.sharpness * len(buckets) / (len(buckets) + languages.doubt)
        exp_logits = [
            math.exp(scale * logit)
            for logit in languages.embeddings[buckets].mean(axis=0) @ languages.outputs
        ]
        best = exp_logits.index(max(exp_logits))
        subword_coverage = np.unpackbits(languages.usual[best], bitorder="little")[
            buckets
        ].mean()
        in_set_prob = 1 / (
            1
            + math.exp(
                (languages.least_familiarity[best] - subword_coverage)
                / language.FAMILIARITY_BLUR
            )
        )
        expected = pytest.approx(
            in_set_prob * max(exp_logits) / sum(exp_logits), rel=1e-4
        )
        assert languages.predict(text)[:2] == (languages.languages[best], expected)


def test_ftrl_matches_published_update_rule():
    def compute_weight(bucket: int) -> float:
        denominator = (config.beta + math.sqrt(n[bucket])) / config.alpha + config.l2
        return (
            0
            if abs(z[bucket]) <= config.l1
            else -(z[bucket] - math.copysign(config.l1, z[bucket])) / denominator
        )

    def predict_proba(example: dict[int, float]) -> float:
        return 1 / (
            1
            + math.exp(
                -sum(
                    compute_weight(bucket) * value for bucket, value in example.items()
                )
            )
        )

    config = FtrlConfig(alpha=0.5, l1=0.3, l2=0.2, steps=90)
    z = defaultdict(float)
    n = defaultdict(float)
    texts = [generate_text("aa", 8, i) + " grobnak" * (i % 2) for i in range(40)]
    examples = [
        dict(zip(*(part.tolist() for part in extract_features(text))))
        | {NUM_BUCKETS: 1.0}
        for text in texts
    ]
    for step in range(config.steps):
        error = predict_proba(examples[step % 30]) - step % 2
        for bucket, value in examples[step % 30].items():
            gradient = error * value
            sigma = (
                math.sqrt(n[bucket] + gradient**2) - math.sqrt(n[bucket])
            ) / config.alpha
            z[bucket] += gradient - sigma * compute_weight(bucket)
            n[bucket] += gradient**2
    model = config.fit(
        [extract_features(text) for text in texts[:30]], [i % 2 for i in range(30)]
    )
    assert [model.score(text) for text in texts] == pytest.approx(
        [*map(predict_proba, examples)], abs=1e-4
    )
    assert model.buckets.tolist() == sorted(
        bucket for bucket in z if compute_weight(bucket) and bucket != NUM_BUCKETS
    )


def test_selects_best_optimiser_using_training_data(spark):
    docs = documents(
        spark, [generate_text("aa", 9, i) + " grobnak" * (i % 2) for i in range(90)]
    )
    labels = docs.selectExpr("doc_id", "doc_id % 2 AS toxic")
    candidates = [FtrlConfig(l1=1e6, steps=300), FtrlConfig(steps=300)]
    assert fit_toxicity_model(docs, labels, optimiser=candidates).score("grobnak") > 0.9


def test_subwords_respect_word_boundaries_and_are_independent_of_batch_size(
    monkeypatch,
):
    assert (
        subword_bag("Ab, c")[1].sum()
        == len(["a", "b", " a", "ab", "b ", " ab", "ab ", " ab "]) + 4
    )
    text = generate_text("aa", 100, 0)
    expected = subword_bag(text)
    monkeypatch.setattr(language, "WORDS_AT_ONCE", 7)
    assert np.array_equal(expected, subword_bag(text))


def test_language_identification_handles_edge_cases(spark, languages):
    mostly_bb_text = (
        generate_text("aa", 2_000, 1) + " " + generate_text("bb", 200_000, 2)
    )
    texts = [
        None,
        "",
        "123 !!!",
        generate_text("cc", 5, 500),
        mostly_bb_text,
        "совсем другой язык",
    ]
    docs = with_conflicting_columns(documents(spark, texts))
    actual = sorted(collect_tuples(identify_languages(docs, languages)))
    assert languages.languages == ("aa", "bb", "cc")
    assert [row[1:] for row in actual[:3]] == [("und", 0.0, True)] * 3
    assert [None if rejected else lang for _, lang, _, rejected in actual[3:]] == [
        "cc",
        "bb",
        None,
    ]
    duplicated_df = docs.union(docs).withColumn("doc_id", lit(None).cast("long"))
    assert collect_multiset(
        drop_unidentified(duplicated_df, languages)
    ) == collect_multiset(duplicated_df.filter(col("text").isin(texts[3:5])))


def test_toxicity_scoring_handles_edge_cases(spark, toxicity):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text("aa", 30, 500),
        generate_text("cc", 100_000, 1) + " GROBNAK!" * 3_000,
    ]
    docs = with_conflicting_columns(documents(spark, texts))
    scores = [
        score for _, score in sorted(collect_tuples(score_toxicity(docs, toxicity)))
    ]
    assert (
        scores[0] == scores[1]
        and all(0 <= score < 0.5 for score in scores[:-1])
        and 0.9 < scores[-1] <= 1
    )
    duplicated_df = docs.union(docs).withColumn("doc_id", nullif("doc_id", lit(0)))
    assert collect_multiset(drop_toxic(duplicated_df, toxicity)) == collect_multiset(
        duplicated_df.filter(~col("doc_id").eqNullSafe(len(texts) - 1))
    )


def test_skip_grams_capture_word_order_and_weights_are_sparse():
    fillers = generate_words(600, 3)
    texts = [
        f"you {word} turnip" if i % 2 else f"turnip {word} you"
        for i, word in enumerate(fillers)
    ]
    model = FtrlConfig(steps=6_000).fit(
        [extract_features(text) for text in texts], [i % 2 for i in range(600)]
    )
    assert (
        model.score("you unheardof turnip")
        > 0.9
        > 0.1
        > model.score("turnip unheardof you")
    )
    assert len(model.weights) < 10


def test_empty_training_set_rejects_only_texts_without_letters(spark):
    empty_df = create_df(spark, f"{LABELLED_SCHEMA}, toxic int", [])
    docs = documents(spark, ["word", "1"])
    language_model = fit_language_model(empty_df)
    toxicity_model = fit_toxicity_model(empty_df, empty_df)
    assert sorted(collect_tuples(identify_languages(docs, language_model))) == [
        (0, "und", 0.0, False),
        (1, "und", 0.0, True),
    ]
    assert values(score_toxicity(docs, toxicity_model), "score") == [0.5, 0.5]
    assert (
        drop_toxic(drop_unidentified(empty_df, language_model), toxicity_model).count()
        == 0
    )


def test_held_out_language_predictions_are_accurate_and_calibrated(spark, large):
    true_labels = {row["doc_id"]: row["lang"] for row in read_rows(large, "documents")}
    rows = collect_tuples(predicted_languages(spark, large))
    correct, scores, rejected = np.array(
        [
            (lang == true_labels[doc_id], *rest)
            for doc_id, held_out, lang, *rest in rows
            if held_out
        ]
    ).T
    assert (
        len(rows) == len(true_labels)
        and correct.mean() > 0.97
        and rejected.mean() < 0.01
    )
    assert abs(scores.mean() - correct.mean()) < 0.02 and scores.max() <= 1


def test_rejects_gibberish_and_unknown_languages(spark, typical):
    model = fit_language_model(read_corpus(spark, typical, "documents"))
    rng = random.Random(0)
    blobs = [rng.randbytes(rng.choice([16, 40, 200, 1_000])) for _ in range(200)]
    out_of_distribution_texts = [
        [blob.hex() for blob in blobs],
        [blob.hex(" ") for blob in blobs],
        [base64.b64encode(blob).decode() for blob in blobs],
        [
            " ".join(generate_words(len(blob) // 3, seed))
            for seed, blob in enumerate(blobs)
        ],
        [
            "Wczoraj poszliśmy na długi spacer po lesie i zbieraliśmy grzyby aż do wieczora.",
            "Eilen kävelimme pitkään metsässä ja keräsimme sieniä iltaan asti.",
            "Dün ormanda uzun bir yürüyüş yaptık ve akşama kadar mantar topladık.",
            "Kemarin kami berjalan jauh di hutan dan mengumpulkan jamur sampai sore.",
        ],
    ]
    for texts in out_of_distribution_texts:
        predicted, _, rejected = zip(*map(model.predict, texts))
        assert np.mean(rejected) >= 0.95 and set(predicted) <= set(model.languages)


def test_held_out_toxicity_recall_and_false_positive_rate(spark, large):
    true_labels = {row["doc_id"]: row["toxic"] for row in read_rows(large, "labels")}
    rows = collect_tuples(toxicity_scores(spark, large))
    toxic, predicted = np.array(
        [
            (true_labels[doc_id], flagged)
            for doc_id, held_out, _, flagged in rows
            if held_out and doc_id in true_labels
        ]
    ).T
    assert predicted[toxic == 1].mean() > 0.85 and predicted[toxic == 0].mean() < 0.01


@pytest.mark.parametrize("query", [predicted_languages, toxicity_scores])
def test_no_leakage_from_held_out_labels_or_source_column(
    spark, data_dir, tmp_path, query
):
    corpus_dir = data_dir / "sf0.001"
    id_hash = crc32(col("doc_id").cast("string"))
    docs = read_corpus(spark, corpus_dir, "documents")
    labels = read_corpus(spark, corpus_dir, "labels")
    corrupted_columns = {
        "lang": when(id_hash % 5 == 0, "zz").otherwise(docs["lang"]),
        "source": lit("other"),
    }
    docs.withColumns(corrupted_columns).write.parquet(f"{tmp_path}/documents.parquet")
    flipped_label = when(id_hash % 3 == 1, 1 - labels["toxic"]).otherwise(
        labels["toxic"]
    )
    labels.withColumn("toxic", flipped_label).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    assert collect_multiset(query(spark, tmp_path)) == collect_multiset(
        query(spark, corpus_dir)
    )
