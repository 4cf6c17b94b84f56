"""Tests for connected components, edit distance and similarity against brute force. The misspelled texts are synthetic."""

from __future__ import annotations

import random
from collections import defaultdict
from itertools import combinations, product
from pathlib import Path

import numpy as np
import pytest

from millwright.operators.components import connected_components
from millwright.operators.edit_distance import (
    LARGE_BUCKET_THRESHOLD,
    link_similar_texts,
)
from millwright.operators.projection import create_constant_table
from millwright.operators.similarity import (
    BLOCK_GRAMS_SETTING,
    find_candidate_pairs,
    find_nearest_texts,
    rivals,
    with_trigrams,
)
from millwright.session import with_settings
from tests.support import (
    make_df,
    reference_connected_components,
    measure_writes,
    collect_sorted,
)


def is_within_edit_distance(left: str, right: str, max_edits: int) -> bool:
    prefix_len = next(
        (pos for pos, pair in enumerate(zip(left, right)) if pair[0] != pair[1]), None
    )
    if prefix_len is None:
        return abs(len(left) - len(right)) <= max_edits
    offsets = [(1, 1), (1, 0), (0, 1)] if max_edits else []
    return any(
        is_within_edit_distance(
            left[prefix_len + i :], right[prefix_len + j :], max_edits - 1
        )
        for i, j in offsets
    )


def add_typos(text: str, rng: random.Random) -> str:
    for _ in range(rng.randint(1, 3)):
        pos = rng.randrange(len(text) + 1)
        text = (
            text[:pos]
            + rng.choice(["", "a", "b", "ü", "\U0001d41a"])
            + text[pos + rng.randrange(2) :]
        )
    return text


def trigrams(text: str) -> set[str]:
    return {text[pos : pos + 3] for pos in range(len(text) - 2)}


@pytest.mark.parametrize("session", ["spark", "splitting_spark"])
def test_connected_components_handles_long_chains_and_hubs(request, session):
    rng = random.Random(2)
    chain = [(node, node + 1) for node in range(300)]
    hub = [(1000, node) for node in range(1001, 1300)]
    random_edges = [
        (rng.randrange(2000, 2400), rng.randrange(2000, 2400)) for _ in range(150)
    ]
    edges = [*chain, *hub, *random_edges, *chain[:5], (1, 0), (5000, 5000)]
    nodes_by_component = defaultdict(list)
    components_df = connected_components(
        make_df(request.getfixturevalue(session), "one BIGINT, other BIGINT", edges)
    )
    for node, component in components_df.collect():
        nodes_by_component[component].append(node)
    assert sorted(map(sorted, nodes_by_component.values())) == sorted(
        map(sorted, reference_connected_components(edges))
    )
    assert all(component in nodes for component, nodes in nodes_by_component.items())


@pytest.mark.parametrize("crowd", [LARGE_BUCKET_THRESHOLD, 1])
def test_link_similar_texts_matches_brute_force_components(spark, crowd):
    rng = random.Random(crowd)
    lengths = [3, 10, 11, 14, 23, 40, 90, 199, 700] * 6
    originals = ["".join(rng.choices("abc ", k=length)) for length in lengths]
    texts = sorted(
        {
            "",
            *originals,
            *[add_typos(text, rng) for text in originals for _ in range(4)],
        }
    )
    links = (
        link_similar_texts(
            make_df(spark, "id BIGINT, text STRING", enumerate(texts)), crowd
        )
        .distinct()
        .collect()
    )
    similar_pairs = [
        pair
        for pair in combinations(range(len(texts)), 2)
        if is_within_edit_distance(texts[pair[0]], texts[pair[1]], 2)
    ]
    assert {tuple(sorted(link)) for link in links if link.one != link.other} <= set(
        similar_pairs
    )
    assert reference_connected_components(links) == reference_connected_components(
        similar_pairs
    )


@pytest.mark.parametrize(
    "note", ["", "una nota muy larga " * 100], ids=["short", "long"]
)
def test_large_bucket_is_linked_without_emitting_all_pairs(spark, note):
    letters = [chr(code_point) for code_point in range(0x4E00, 0x4E00 + 45)]
    texts = [
        f"{note}ticket {first}{second}!" for first, second in product(letters, letters)
    ]
    links = (
        link_similar_texts(make_df(spark, "id BIGINT, text STRING", enumerate(texts)))
        .distinct()
        .collect()
    )
    assert [len(component) for component in reference_connected_components(links)] == [
        len(texts)
    ]
    assert len(links) < len(texts) ** 2 / 20


def assert_high_recall_and_best_matches(matches, queries, targets):
    grams = {text: trigrams(text) for text in [*queries, *targets]}

    def jaccard_similarity(left, right):
        overlap = len(grams[left] & grams[right])
        return overlap / (len(grams[left]) + len(grams[right]) - overlap)

    best_scores = {
        text: max(jaccard_similarity(text, target) for target in targets)
        for text in queries
    }
    actual_scores = {text: score for text, _, score in matches}
    assert (
        len(matches)
        == len(actual_scores)
        >= int(0.95 * sum(score >= 0.6 for score in best_scores.values()))
    )
    assert (
        sum(best_scores[text] - score <= 0.05 for text, score in actual_scores.items())
        >= int(0.9 * len(actual_scores))
        > 0
    )
    assert all(
        target in targets and score == jaccard_similarity(text, target) >= 0.6
        for text, target, score in matches
    )


@pytest.mark.parametrize("session", ["spark", "splitting_spark"])
def test_recall_stays_high_with_many_near_duplicates(request, session):
    rng = random.Random(3)
    queries, targets = (
        {
            f"{noun} de aire {brand}{rng.randrange(10**7)}"
            for brand in ("", "secundario torvanel ") * 400
        }
        for noun in ("filtros", "filtro")
    )
    rows = [(text, text in targets) for text in sorted(queries | targets)]
    texts_df = make_df(
        request.getfixturevalue(session), "text STRING, is_target BOOLEAN", rows
    )
    assert_high_recall_and_best_matches(
        find_nearest_texts(texts_df, 0.6).collect(), queries, targets
    )


def test_candidate_pairs_scale_linearly_when_few_texts_match(spark):
    def count_candidate_pairs(size):
        numbers = random.Random(size).sample(range(10**7), size)
        rows = [
            (f"{'filtro' if n % 2 else 'filtros'} de aire {n}", n % 2 == 1)
            for n in numbers
        ]
        return find_candidate_pairs(
            with_trigrams(make_df(spark, "text STRING, is_target BOOLEAN", rows)),
            trees=8,
        ).count()

    small_count = count_candidate_pairs(2000)
    large_count = count_candidate_pairs(8000)
    assert small_count < large_count <= min(5.5 * small_count, 2 * 8 * 8000)


def test_exact_search_scales_near_linearly_on_templated_texts(spark):
    def count_pairs(size):
        numbers = random.Random(size).sample(range(10**7), 2 * size)
        rows = [
            (f"{'filtro' if n % 2 else 'filtros'} de aire {n:07}", n % 2 == 1)
            for n in numbers
        ]
        texts_df = with_trigrams(make_df(spark, "text STRING, is_target BOOLEAN", rows))
        return rivals(texts_df, texts_df.selectExpr("id", "0.5999D AS bar")).count()

    small_count, medium_count, large_count = map(count_pairs, [5_000, 20_000, 80_000])
    assert 0 < medium_count < 8 * small_count and large_count < 8 * medium_count


def assert_full_recall_and_best_matches(
    spark, queries, targets, min_similarity, **options
):
    inverted_index, gram_counts = defaultdict(list), np.array(
        [len(trigrams(target)) for target in targets]
    )
    for target_id, target in enumerate(targets):
        for gram in trigrams(target):
            inverted_index[gram].append(target_id)
    inverted_index = {
        gram: np.array(target_ids) for gram, target_ids in inverted_index.items()
    }

    def compute_max_similarity(grams):
        overlap = np.zeros(len(targets), int)
        for gram in grams & inverted_index.keys():
            overlap[inverted_index[gram]] += 1
        return (overlap / np.maximum(len(grams) + gram_counts - overlap, 1)).max()

    expected = {
        text: score
        for text in queries
        if (score := compute_max_similarity(trigrams(text))) >= min_similarity
    }
    rows = [(text, False) for text in queries] + [(text, True) for text in targets]
    matches = find_nearest_texts(
        create_constant_table(spark, ["text", "is_target"], rows),
        min_similarity,
        **options,
    ).collect()
    assert len(matches) == len(expected) > 0
    assert {text: score for text, _, score in matches} == expected
    assert {target for _, target, _ in matches} <= set(targets)
    for text, target, score in matches:
        assert score == len(trigrams(text) & trigrams(target)) / len(
            trigrams(text) | trigrams(target)
        )


def test_full_recall_with_many_templated_targets(spark):
    rng = random.Random(4)
    queries = [
        f"filtros de aire {number:07}" for number in rng.sample(range(10**7), 1000)
    ]
    targets = [
        f"filtro de aire {number:07}" for number in rng.sample(range(10**7), 100_000)
    ]
    assert_full_recall_and_best_matches(spark, queries, targets, 0.6)


@pytest.mark.parametrize(
    ("session", "min_similarity"), [("spark", 0.25), ("splitting_spark", 0.6)]
)
def test_single_tree_finds_best_matches(request, session, min_similarity):
    rng = random.Random(5)
    originals = [
        "".join(rng.choices("abcde ", k=length))
        for length in [3, 5, 7, 12, 23, 40, 90, 300] * 30
    ]
    texts = sorted(
        {"", *[add_typos(text, rng) for text in originals for _ in range(12)]}
    )
    rng.shuffle(texts)
    assert_full_recall_and_best_matches(
        request.getfixturevalue(session),
        texts[:300],
        texts[300:],
        min_similarity,
        trees=1,
    )


def generate_numbered_items(size, digits):
    rng = random.Random(size)
    return (
        [
            f"{noun} de aire secundario {number}"
            for number in rng.sample(range(10**digits), size)
        ]
        for noun in ("filtros", "filtro")
    )


def test_search_bounds_bytes_written_per_templated_text(spark, monkeypatch):
    bytes_written = measure_writes(
        monkeypatch,
        lambda _, folder: sum(path.stat().st_size for path in Path(folder).iterdir()),
    )
    queries, targets = generate_numbered_items(10_000, 7)
    assert_full_recall_and_best_matches(spark, queries, targets, 0.6)
    assert sum(bytes_written) < 600 * (len(queries) + len(targets))


def test_matches_are_independent_of_block_size_and_tree_count(spark):
    queries, targets = generate_numbered_items(300, 3)
    rows = [(text, text in targets) for text in [*queries, *targets]]
    small_block_session = with_settings(spark, {BLOCK_GRAMS_SETTING: "400"})
    expected, actual = (
        collect_sorted(
            find_nearest_texts(
                make_df(session, "text STRING, is_target BOOLEAN", rows), 0.6, trees
            )
        )
        for session, trees in [(spark, 48), (small_block_session, 1)]
    )
    assert expected == actual and len(actual) == len(queries)
