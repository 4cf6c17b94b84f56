"""Tests for models and approximate results: accuracy on held-out rows and no data leakage from those rows.

The misspelled texts are synthetic.
"""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict
from datetime import datetime
from statistics import fmean, pvariance
from string import ascii_lowercase

import pyarrow.parquet as pq
import pytest

from millwright.operators.learning import classify
from millwright.plans.models.item_model import learned_item_classifier
from millwright.plans.models.order_outlook import (
    order_slip_model,
    reschedule_risk_model,
)
from millwright.plans.models.reason_model import learned_reason_imputation
from millwright.plans.models.topics import assign_topics, unmatched_text_topics
from millwright.plans.models.word_usage import (
    read_texts_with_head_word,
    term_synonym_suggestions,
)
from millwright.plans.reports.dashboard import approx_rescheduled_orders
from millwright.plans.reschedules.star import reschedule_star_load
from tests.awkward_tables import generate_edge_case_tables
from tests.support import (
    assert_same_rows,
    day,
    make_df,
    make_purchase_line,
    make_plan_row,
    collect_sorted,
    run_statement,
    write_source,
)

CUTOFF = datetime(2025, 1, 1)


def read_statement_rows(name, source):
    columns, rows = run_statement(name, source)
    return [dict(zip(columns, row)) for row in rows]


def get_latest_labels(source):
    reviews = (
        pq.read_table(f"{source}/purchase_reviews.parquet")
        .sort_by("review_id")
        .to_pylist()
    )
    return {review["line_id"]: review["item_label"] for review in reviews}


@pytest.mark.parametrize(
    ("session", "source"),
    [("spark", "small_source"), ("splitting_spark", "awkward_source")],
)
@pytest.mark.parametrize(
    ("job", "statement"),
    [
        (learned_reason_imputation, "baseline_reasons"),
        (learned_item_classifier, "line_roles"),
        (reschedule_risk_model, "later_order_outcomes"),
        (order_slip_model, "later_order_outcomes"),
    ],
)
def test_non_prediction_columns_match_reference_query(
    request, session, source, job, statement
):
    source_dir = request.getfixturevalue(source)
    result_df = job(request.getfixturevalue(session), source_dir)
    expected = read_statement_rows(statement, source_dir)
    common_columns = [column for column in result_df.columns if column in expected[0]]
    assert_same_rows(
        result_df.select(*common_columns).collect(),
        [[row[column] for column in common_columns] for row in expected],
    )


def test_reason_model_outperforms_rule_baseline(spark, medium_source):
    rows = (
        learned_reason_imputation(spark, medium_source)
        .filter("given_reason IS NOT NULL")
        .collect()
    )
    accuracy = fmean(row.predicted_reason == row.given_reason for row in rows)
    assert (
        accuracy
        >= fmean(row.baseline_reason == row.given_reason for row in rows) + 0.05
    )
    assert fmean(row.confidence for row in rows) == pytest.approx(accuracy, abs=0.05)


def test_item_classifier_outperforms_vocabulary_baseline(spark, medium_source):
    labels = get_latest_labels(medium_source)
    rows = (
        learned_item_classifier(spark, medium_source)
        .filter("line_role = 'test'")
        .collect()
    )
    accuracy = fmean(row.predicted_label == labels[row.line_id] for row in rows)
    assert (
        accuracy >= fmean(row.rule_term == labels[row.line_id] for row in rows) + 0.15
    )


def test_risk_model_meets_holdout_auc_threshold_and_is_calibrated(spark, medium_source):
    rows = reschedule_risk_model(spark, medium_source).collect()
    positive_scores, negative_scores = (
        [row.risk for row in rows if row.was_rescheduled is outcome]
        for outcome in (True, False)
    )
    assert (
        fmean(
            positive > negative
            for positive in positive_scores
            for negative in negative_scores
        )
        >= 0.68
    )
    assert fmean(positive_scores + negative_scores) == pytest.approx(
        len(positive_scores) / len(rows), abs=0.05
    )


def test_slip_model_outperforms_constant_baseline(spark, medium_source):
    rows = order_slip_model(spark, medium_source).collect()
    msle = fmean(
        (math.log1p(row.predicted_days) - math.log1p(row.moved_days)) ** 2
        for row in rows
    )
    assert msle <= 0.9 * pvariance([math.log1p(row.moved_days) for row in rows])
    assert min(row.predicted_days for row in rows) >= 0


@pytest.fixture(scope="module")
def altered_source(tmp_path_factory):
    """Write the edge-case tables with all reasons, outcomes and labels after the cutoff changed."""
    tables = generate_edge_case_tables()
    holdout_rows = [
        row for row in tables["order_history"] if row["recorded_at"] >= CUTOFF
    ]
    for index, row in enumerate(holdout_rows):
        row["motivo_no_cumplimiento"] = "another reason"
        tables["order_history"].append(
            {
                **row,
                "src_id": 5000 + index,
                "fecha_inicio": None,
                "recorded_at": day(900),
            }
        )
    training_line_ids = {
        row["line_id"]
        for row in tables["purchases"]
        if (row["requested_at"] or CUTOFF) < CUTOFF
    }
    for review in tables["purchase_reviews"]:
        if review["line_id"] not in training_line_ids:
            review["item_label"] = "another"
    return write_source(tmp_path_factory.mktemp("altered"), **tables)


@pytest.mark.parametrize(
    ("job", "prediction"),
    [
        (learned_reason_imputation, ["predicted_reason", "confidence"]),
        (learned_item_classifier, ["predicted_label"]),
        (reschedule_risk_model, ["risk"]),
        (order_slip_model, ["predicted_days"]),
    ],
)
def test_data_after_cutoff_does_not_leak_into_predictions(
    spark, awkward_source, altered_source, job, prediction
):
    before, after = (
        {
            row[0]: [row[name] for name in prediction]
            for row in job(spark, source).collect()
        }
        for source in (awkward_source, altered_source)
    )
    assert before
    assert {key: after[key] for key in before} == before


def test_model_runs_after_star_load_in_same_session(spark, small_source):
    reschedule_star_load(spark, small_source)
    assert reschedule_risk_model(spark, small_source).collect()


def test_models_handle_empty_training_set(spark, tmp_path):
    history = [
        make_plan_row(row_id, "M1", row_id, reason="parts", recorded_at=CUTOFF)
        for row_id in (1, 4)
    ]
    source = write_source(
        tmp_path, order_history=history, purchases=[make_purchase_line(1, item="eje")]
    )
    assert collect_sorted(learned_reason_imputation(spark, source)) == [
        (4, "parts", None, None, None)
    ]
    assert collect_sorted(learned_item_classifier(spark, source)) == [
        (1, "unlabelled", "eje", None)
    ]
    assert collect_sorted(reschedule_risk_model(spark, source)) == [("M1", True, 0.5)]
    assert collect_sorted(order_slip_model(spark, source)) == [("M1", 3, 0.0)]


def test_reason_model_handles_single_class_training_set(spark, tmp_path):
    source = write_source(
        tmp_path,
        order_history=[
            make_plan_row(1, "M1", 1),
            make_plan_row(2, "M1", 2, reason="crew"),
            make_plan_row(3, "M1", 3),
        ],
    )
    assert collect_sorted(learned_reason_imputation(spark, source)) == [
        (3, None, None, "crew", 1.0)
    ]


def test_reason_model_uses_site_feature_ignored_by_baseline(spark, tmp_path):
    reasons = {"Norte": "rain", "Sur": "parts", None: "crew"}
    sites = [*reasons, "Sur"] * 20
    history = [
        make_plan_row(
            row_id, "M1", row_id, "A", reason=reasons[site], nombre_faena=site
        )
        for row_id, site in enumerate(sites)
    ]
    history += [
        make_plan_row(100 + index, "M1", None, "A", nombre_faena=site)
        for index, site in enumerate([" NORTE", "Sur", None])
    ]
    predictions_df = learned_reason_imputation(
        spark, write_source(tmp_path, order_history=history)
    )
    assert [row[2:4] for row in collect_sorted(predictions_df)] == [
        ("parts", "rain"),
        ("parts", "parts"),
        ("parts", "crew"),
    ]


def test_item_classifier_generalizes_to_plurals_and_typos(spark, tmp_path):
    examples = [
        ("goma aro 25", "neumatico"),
        ("manguera de aire", "manguera"),
        ("varios", None),
        (None, None),
    ] * 10
    unseen = {"2 GOMAS": "neumatico", "mangeura": "manguera", "Varios.": None, "": None}
    texts = [text for text, _ in examples] + list(unseen)
    source = write_source(
        tmp_path,
        purchases=[
            make_purchase_line(index, item=text, requested_at=day(1))
            for index, text in enumerate(texts)
        ]
        * 2,
        purchase_reviews=[
            {"review_id": index, "line_id": index, "item_label": label}
            for index, (_, label) in enumerate(examples)
        ],
    )
    predictions_df = learned_item_classifier(spark, source).filter(
        "line_role = 'unlabelled'"
    )
    assert [row[-1] for row in collect_sorted(predictions_df)] == list(unseen.values())


def generate_random_words(n_words, seed):
    rng = random.Random(seed)
    return ["".join(rng.choices(ascii_lowercase, k=9)) for _ in range(n_words)]


def test_reason_model_handles_high_cardinality_labels(spark, tmp_path):
    history = [
        make_plan_row(
            row_id,
            "M1",
            row_id,
            f"task {row_id % 120}",
            reason=f"reason {row_id % 120}",
            recorded_at=day(1 + row_id // 2),
        )
        for row_id in range(1000)
    ]
    rows = learned_reason_imputation(
        spark, write_source(tmp_path, order_history=history)
    ).collect()
    assert all(row.predicted_reason == row.given_reason for row in rows)
    assert len({row.predicted_reason for row in rows}) == 120


def test_item_classifier_handles_high_cardinality_labels_with_common_prefix(
    spark, tmp_path
):
    labels = [f"comp{word}" for word in generate_random_words(400, seed=1)]
    reviewed = [
        make_purchase_line(index, item=f"pieza de {label}", requested_at=day(1))
        for index, label in enumerate(labels)
    ]
    source = write_source(
        tmp_path,
        purchases=reviewed
        + [
            make_purchase_line(1000 + index, item=f"otra pieza {label}s")
            for index, label in enumerate(labels)
        ],
        purchase_reviews=[
            {"review_id": n, "line_id": n, "item_label": label}
            for n, label in enumerate(labels)
        ],
    )
    assert [
        row[-1] for row in collect_sorted(learned_item_classifier(spark, source))
    ] == labels * 2


@pytest.mark.parametrize("session", ["spark", "splitting_spark"])
def test_classify_counts_votes_for_rare_labels_of_each_feature(request, session):
    weights = {
        f"even {n}": {"everywhere": 4, **{f"only {n} {m}": 6 for m in range(16)}}
        for n in range(5)
    }
    weights["tie"] = {"first": 5, "second": 5}
    weights["nudge"] = {"second": 4, **{f"other {m}": 6 for m in range(16)}}
    rng = random.Random(4)
    labels = [None, *generate_random_words(59, seed=4)]
    noise_weights = {
        f"vague {n}": {label: rng.randint(1, 30) for label in rng.sample(labels, 40)}
        for n in range(30)
    }
    feature_sets = [[f"even {n}" for n in range(5)], ["tie", "nudge"]]
    feature_sets += [
        rng.sample(sorted(noise_weights), rng.randint(1, 6)) for _ in range(200)
    ]
    weights |= noise_weights

    spark = request.getfixturevalue(session)
    rows = [
        ([feature], label, n)
        for feature, counts in weights.items()
        for label, n in counts.items()
    ]
    training_df = make_df(
        spark, "traits ARRAY<STRING>, label STRING, weight BIGINT", rows
    )
    results = sorted(
        classify(
            training_df,
            make_df(spark, "number INT, traits ARRAY<STRING>", enumerate(feature_sets)),
        ).collect()
    )
    assert [row.predicted for row in results[:2]] == ["everywhere", "second"]
    for features, row in zip(feature_sets, results, strict=True):
        votes, weighted_probs = Counter(), Counter()
        for feature in features:
            total = sum(weights[feature].values())
            for label, n in weights[feature].items():
                votes[label] += (vote := (n / (total + 0.3)) ** 3)
                weighted_probs[label] += vote * n / (total + 3)
        assert row.predicted == min(
            votes, key=lambda label: (-round(votes[label], 12), label or "")
        )
        assert row.confidence == pytest.approx(
            weighted_probs[row.predicted] / votes[row.predicted], abs=0.00051
        )


def test_topics_separate_ten_clusters_of_rare_words(spark, tmp_path):
    nouns = generate_random_words(300, seed=2)
    modifiers = generate_random_words(30, seed=3)
    texts = [
        f"{noun} {modifier}"
        for index, noun in enumerate(nouns)
        for modifier in modifiers[index % 10 :: 10]
    ]
    source = write_source(
        tmp_path,
        purchases=[
            make_purchase_line(index, item=text) for index, text in enumerate(texts)
        ],
    )
    clusters_by_topic = defaultdict(set)
    for row in assign_topics(
        read_texts_with_head_word(spark, source), topics_per_kind=16
    ).collect():
        clusters_by_topic[row.topic].add(nouns.index(row.head) % 10)
    assert len(clusters_by_topic) >= 10 and all(
        len(clusters) == 1 for clusters in clusters_by_topic.values()
    )


def test_synonyms_are_suggested_from_shared_contexts(spark, tmp_path):
    contexts_by_nouns = {
        ("neumatico", "GOMA"): ("aro 25", "radial 7000001"),
        ("batería", "pila"): ("12v", "sellada 7000002"),
        ("grasa",): ("en balde", "de litio"),
    }
    texts = [
        f"{noun} {context}"
        for nouns, contexts in contexts_by_nouns.items()
        for noun in nouns
        for context in contexts
    ] * 3
    purchases = [
        make_purchase_line(index, item=text)
        for index, text in enumerate([*texts, None, "", "1234567", "goma"])
    ]
    suggestions_df = term_synonym_suggestions(
        spark, write_source(tmp_path, purchases=purchases * 2)
    )
    assert [row[:4] for row in collect_sorted(suggestions_df)] == [
        ("item", "goma", "neumatico", 7),
        ("item", "pila", "bateria", 6),
    ]


def test_suggested_synonyms_agree_with_manual_labels(spark, medium_source):
    labels = get_latest_labels(medium_source)
    labels_by_word = defaultdict(Counter)
    for text in read_statement_rows("line_texts", medium_source):
        if (
            text["kind"] == "item"
            and text["expanded"]
            and not text["term"]
            and text["line_id"] in labels
        ):
            for word in text["expanded"].split():
                labels_by_word[word][labels[text["line_id"]]] += 1
    suggestions = (
        term_synonym_suggestions(spark, medium_source).filter("kind = 'item'").collect()
    )
    label_matches = [
        row.term in labels_by_word[row.word]
        for row in suggestions
        if row.word in labels_by_word
    ]
    assert len(label_matches) >= 10 and fmean(label_matches) >= 0.8


@pytest.mark.parametrize("source", ["small_source", "awkward_source"])
def test_topics_count_each_unmatched_line_once(request, spark, source):
    source_dir = request.getfixturevalue(source)
    unmatched_kinds = [
        text["kind"]
        for text in read_statement_rows("line_texts", source_dir)
        if text["expanded"] and not text["term"]
    ]
    assert dict(
        collect_sorted(
            unmatched_text_topics(spark, source_dir).groupBy("kind").sum("n_lines")
        )
    ) == Counter(unmatched_kinds)


def test_topics_cluster_words_with_similar_contexts(spark, tmp_path):
    clusters = {
        ("foco", "baliza", "bocina"): ("12v", "led"),
        ("grasa", "aditivo"): ("tambor", "sintetica", "balde"),
    }
    texts = [
        f"{noun} {modifier}"
        for nouns, modifiers in clusters.items()
        for noun in nouns
        for modifier in modifiers
    ]
    purchases = [
        make_purchase_line(index, item=text)
        for index, text in enumerate([*texts * 3, "1/2 x 3", "eje", "n/a"])
    ]
    topics_df = unmatched_text_topics(
        spark, write_source(tmp_path, purchases=purchases), topics_per_kind=2
    )
    assert collect_sorted(topics_df.select("top_words", "n_texts", "n_lines")) == [
        ("", 1, 1),
        ("aditivo grasa", 6, 18),
        ("baliza bocina foco", 6, 18),
    ]


@pytest.mark.parametrize("source", ["medium_source", "awkward_source"])
def test_approx_distinct_counts_are_within_tolerance_at_every_grain(
    request, spark, source
):
    source_dir = request.getfixturevalue(source)
    groups = defaultdict(list)
    for row in read_statement_rows("reschedule_rows", source_dir):
        site = row["nombre_faena"]
        month = row["recorded_at"].date().replace(day=1)
        for group in [
            ("site_month", site, month),
            ("site", site, None),
            ("all", None, None),
        ]:
            groups[group].append((row["numero_otm"], row["codigo_interno"]))
    estimates = approx_rescheduled_orders(spark, source_dir).collect()
    assert len(estimates) == len(groups)
    for row in estimates:
        orders, machines = zip(*groups[row[:3]])
        assert row.n_reschedules == len(orders)
        assert row.approx_orders == pytest.approx(len(set(orders)), rel=0.03)
        assert row.approx_machines == pytest.approx(
            len(set(machines) - {None}), rel=0.03
        )
