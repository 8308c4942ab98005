import itertools
import math
import random
from fractions import Fraction

import numpy as np
import pytest

from ordermill.llm import frequent_tokens, jaccard
from ordermill.llm.jaccard import drop_near_duplicates, jaccard_components
from ordermill.llm.queries import similar_documents
from ordermill.llm.shingles import TokenSetGroup, JaccardSimilarity, compare_groups
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_matches_sql,
    documents,
    expected_components,
    generate_words,
    with_conflicting_columns,
)
from tests.support import collect_multiset, create_df, collect_tuples


def brute_force_components(
    texts: list[str | None], shingle_size: int, threshold: Fraction
) -> list[tuple]:
    word_lists = [(text or "").encode().lower().split() for text in texts]
    shingle_sets = [
        {
            tuple(words[i : i + shingle_size])
            for i in range(max(len(words) - shingle_size + 1, 1))
            if words
        }
        for words in word_lists
    ]
    links = [
        (a, b)
        for (a, first), (b, second) in itertools.combinations(
            enumerate(shingle_sets), 2
        )
        if (overlap := len(first & second))
        and overlap >= threshold * (len(first) + len(second) - overlap)
    ]
    return [
        (doc_id, len(shingle_sets[doc_id]), *entry)
        for doc_id, entry in expected_components(range(len(texts)), links).items()
    ]


def generate_near_duplicates(seed: int) -> list[str]:
    """Generate near-duplicate clusters of varying text length, deriving each variant from an earlier text by a few edits."""
    rng, texts = random.Random(seed), []
    for length, cluster_size in [
        (2, 6),
        (6, 12),
        (12, 20),
        (25, 30),
        (60, 40),
        (150, 120),
    ]:
        cluster = [generate_words(length, seed + length)]
        while len(cluster) < cluster_size:
            words = list(rng.choice(cluster))
            position = rng.choice([0, len(words), rng.randrange(len(words) + 1)])
            words[position : position + rng.randrange(2)] = generate_words(
                rng.randrange(3), rng.randrange(5)
            )
            cluster.append(words)
        texts += [" ".join(words) for words in cluster]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize(
    "words, threshold, group_size, common_from",
    [(3, "0.9", 512, jaccard.COMMON_FROM), (5, "0.8", 7, 40), (1, "0.5", 1, 0)],
    ids=["rare probes", "rare and common probes", "common probes"],
)
def test_components_and_link_counts_are_exact(
    spark, monkeypatch, words, threshold, group_size, common_from
):
    monkeypatch.setattr(jaccard, "COMMON_FROM", common_from)
    long_doc = generate_words(150_000, 0)
    texts = [
        *generate_near_duplicates(words),
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "A  b\tC",
        "a b c",
        "É b c",
        "é b c",
        *["much copied"] * 90,
    ]
    texts += [
        " ".join(long_doc),
        " ".join(long_doc[100:]),
        " ".join(long_doc[:12]),
        " ".join(long_doc[:11]),
    ]
    result_df = jaccard_components(
        with_conflicting_columns(documents(spark, texts)),
        words,
        float(threshold),
        group_size,
    )
    assert sorted(collect_tuples(result_df.drop("n_rows"))) == brute_force_components(
        texts, words, Fraction(threshold)
    )


def test_finds_pairs_at_threshold_when_shared_tokens_sort_last(spark, monkeypatch):
    texts = []
    levels = np.zeros(2**24, np.uint8)
    similarity = JaccardSimilarity(1, Fraction(4, 5))
    for size, size_diff in itertools.product(range(8, 170), range(3)):
        shared_words = [
            f"{len(texts)}-{i}"
            for i in range(math.ceil(Fraction(4, 9) * (2 * size + size_diff)))
        ]
        levels[similarity.tokens(" ".join(shared_words)) % len(levels)] = 1
        for num_words in (size, size + size_diff):
            texts.append(
                " ".join(
                    [
                        *shared_words,
                        *(
                            f"{len(texts)}+{i}"
                            for i in range(num_words - len(shared_words))
                        ),
                    ]
                )
            )
    monkeypatch.setattr(jaccard, "frequency_levels", lambda *_: levels)
    actual = collect_tuples(
        jaccard_components(documents(spark, texts), 1, 0.8, group_size=1),
        "doc_id",
        "component_id",
    )
    assert sorted(actual) == [
        (doc_id, doc_id - doc_id % 2) for doc_id in range(len(texts))
    ]


@pytest.fixture
def compared(monkeypatch):
    """Record the number of candidate group pairs compared by each join."""

    def spy_candidate_pairs(*args):
        pairs = original_candidate_pairs(*args)
        counts.append(pairs.count())
        return pairs

    counts = []
    original_candidate_pairs = jaccard._candidate_pairs
    monkeypatch.setattr(jaccard, "_candidate_pairs", spy_candidate_pairs)
    return counts


@pytest.mark.parametrize("words, threshold, own_words", [(5, 0.8, 32), (3, 0.9, 14)])
def test_prunes_pairs_that_only_share_a_template(
    spark, compared, words, threshold, own_words
):
    template = generate_words(200, 0)
    texts = [
        " ".join(template + generate_words(own_words + i % 4, i + 1))
        for i in range(2_000)
    ]
    texts += [f"{text} end" for text in texts[:1_000]]
    actual = collect_tuples(
        jaccard_components(documents(spark, texts), words, threshold, 16).drop(
            "n_shingles", "n_rows"
        )
    )
    assert sorted(actual) == [
        (doc_id, doc_id % 2_000, int(doc_id % 2_000 < 1_000)) for doc_id in range(3_000)
    ]
    assert compared[0] < 100


def test_links_template_to_all_variants_without_comparing_variants_pairwise(
    spark, compared
):
    template = generate_words(200, 0)
    texts = [
        " ".join(template + generate_words(32 if i else 0, i)) for i in range(2_001)
    ]
    actual = collect_tuples(
        jaccard_components(documents(spark, texts), group_size=16),
        "doc_id",
        "component_id",
        "n_links",
    )
    assert sorted(actual) == [
        (0, 0, 2_000),
        *((doc_id, 0, 1) for doc_id in range(1, 2_001)),
    ]
    assert compared[0] <= 2_000 / 16


def test_most_frequent_tokens_get_highest_levels(spark, monkeypatch):
    similarity = JaccardSimilarity(1, Fraction(4, 5))
    docs = documents(
        spark, [f"always {'often' * (i % 10 == 0)} once{i}" for i in range(3_000)]
    )
    tokens = [similarity.tokens(word)[0] for word in ("always", "often", "once7")]
    always_level, often_level, once_level = frequent_tokens.frequency_levels(
        docs, similarity
    )[[token % 2**16 for token in tokens]]
    assert (
        frequent_tokens.frequency_level(4_000)
        > always_level
        > frequent_tokens.frequency_level(2_000)
        > often_level
        > once_level
        == 0
    )
    monkeypatch.setattr(frequent_tokens, "MOST_TOKENS", 1)
    assert frequent_tokens.frequency_levels(docs, similarity).sum() == always_level


def test_skips_already_connected_group_pairs_without_changing_components(
    spark, compared
):
    words = generate_words(200, 0)
    texts = [" ".join([*words, str(i)]) for i in range(400)]
    texts += [
        " ".join(words[offset:] + generate_words(offset, 1))
        for offset in (15, 30, 45, 90)
    ]
    result_df = jaccard_components(
        documents(spark, texts), group_size=4, count_links=False
    )
    assert sorted(collect_tuples(result_df.drop("n_rows"))) == [
        row[:3] for row in brute_force_components(texts, 5, Fraction("0.8"))
    ]
    assert compared[0] < 400


def test_group_is_not_unpacked_when_its_token_union_rules_out_a_match(monkeypatch):
    similarity = JaccardSimilarity(1, Fraction(4, 5))
    first = TokenSetGroup.of(
        [1, 2], [1, 1], [similarity.tokens("a b c d e"), similarity.tokens("a b c d f")]
    )
    second = TokenSetGroup.of([3], [1], [similarity.tokens("a b c d x")])
    monkeypatch.setattr(
        TokenSetGroup, "opened", lambda *_: pytest.fail("the group was opened")
    )
    assert compare_groups(first, second, similarity) == {}


def test_drop_near_duplicates_keeps_one_row_per_component(spark):
    words = generate_words(100, 1)
    text = " ".join(words)
    near_duplicate = " ".join(words[1:])
    distinct_text = " ".join(words[50:])
    rows = [
        (7, text),
        (3, near_duplicate),
        (3, near_duplicate),
        (9, text),
        (5, "short"),
        (5, distinct_text),
        (None, text),
        (8, None),
        (6, None),
    ]
    docs = with_conflicting_columns(create_df(spark, "doc_id long, text string", rows))
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert collect_multiset(deduplicated_df, "doc_id", "text") == dict.fromkeys(
        [(3, near_duplicate), (5, distinct_text), (None, text), (8, None), (6, None)], 1
    )


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(documents(spark, [])).count() == 0


def test_similar_documents_matches_reference_sql(spark, typical):
    assert_matches_sql(spark, similar_documents, typical)
