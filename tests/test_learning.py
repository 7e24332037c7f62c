"""Test the machine learning jobs, evaluating them on held-out tickets."""

from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import desc

from tests import brute_force
from tests.helpers import (
    connect_duckdb,
    create_df,
    settings,
    measure_shuffle_bytes,
    to_sorted_tuples,
)
from ticketloom.learning.classifier import predict, train_classifier
from ticketloom.learning.themes import cluster_tickets, with_features
from ticketloom.plans import learning
from ticketloom.plans.labelling import get_current_backlog
from ticketloom.queries import discovery
from ticketloom.queries import shared_sql as sql
from ticketloom.sources.tables import (
    CATEGORIES,
    CLASSIFICATIONS,
    CORPUS,
    INQUIRIES,
    Table,
    TableFolder,
)
from ticketloom.sources.warehouse import Warehouse

EXAMPLES = Table("examples", "topic_text string, category_id string, inquiry_id int")


def test_classifier_is_accurate_on_held_out_tickets(spark, sample_dir):
    test_labels = connect_duckdb(sample_dir).sql(
        """
        SELECT inquiry_id, category_id FROM inquiries JOIN classifications USING (inquiry_id)
        JOIN categories USING (category_id) WHERE opened_at >= '2026-07-01' ORDER BY inquiry_id"""
    )
    predictions = to_sorted_tuples(discovery.train_ticket_classifier(spark, sample_dir))
    assert [row[:2] for row in predictions] == test_labels.fetchall()
    assert (
        np.mean([label == predicted for _, label, predicted, _ in predictions]) >= 0.85
    )
    assert all(0 <= confidence <= 1 for *_, confidence in predictions)


def test_held_out_labels_do_not_leak_into_training(warehouse_of, now):
    earlier = now.replace(month=1)
    tickets = [("lost parcel", "ship", earlier)] * 3 + [
        ("refund me", "pay", earlier)
    ] * 2
    tickets += [
        ("REFUND me", "late", now),
        ("refund me", "late", now),
        ("", "late", now),
        ("请问", "late", now),
    ]
    warehouse = warehouse_of(
        {
            CATEGORIES: [
                (name, "x", "X", name, True) for name in ("ship", "pay", "late")
            ],
            INQUIRIES: [
                (str(n), "client", text, None, opened_at)
                for n, (text, _, opened_at) in enumerate(tickets)
            ],
            CLASSIFICATIONS: [
                (str(n), label, now) for n, (_, label, _) in enumerate(tickets)
            ],
        }
    )
    assert learning.train_ticket_classifier(warehouse, test_from=now) == {
        "tested": 4,
        "accuracy": 0,
    }
    assert [
        row[2] for row in to_sorted_tuples(warehouse.report("classifier_predictions"))
    ] == ["pay", "pay", "ship", "ship"]
    assert learning.train_ticket_classifier(warehouse, test_from=earlier) == {
        "tested": 0,
        "accuracy": None,
    }


@pytest.mark.parametrize(
    "examples", [[("", "only")], [("same", "only"), ("same", "only")]]
)
def test_classifier_handles_single_class_training_data(spark, examples):
    model = train_classifier(create_df(spark, EXAMPLES, examples), "topic_text")
    predictions_df = predict(
        model, create_df(spark, EXAMPLES, [("same", None, 1), (None, None, 2)])
    )
    assert (
        to_sorted_tuples(predictions_df.select("predicted_category_id", "confidence"))
        == [("only", 1.0)] * 2
    )


def test_classifier_does_not_truncate_large_vocabulary(spark):
    rows = [(f"hello word{n // 2}", f"c{n // 2 % 127}", n) for n in range(100_000)]
    examples_df = create_df(spark, EXAMPLES, rows)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        predictions_df = predict(
            train_classifier(examples_df, "topic_text"), examples_df
        )
        assert predictions_df.filter(
            "predicted_category_id = category_id"
        ).count() == len(rows)


def test_predictions_are_independent_of_shared_weights_limit(spark):
    rows = [
        (f"a{n % 5} b{n % 10} c{n % 35}", f"c{n % 5 + (n % 11 == 0)}", n)
        for n in range(300)
    ]
    examples_df = create_df(
        spark, EXAMPLES, [*rows, ("", "c0", 300), ("unseen", "c1", 301)]
    )
    model = train_classifier(examples_df, "topic_text")
    none_shared, some_shared, all_shared = (
        to_sorted_tuples(predict(model, examples_df, shared_weights=limit))
        for limit in (0, 42, 1000)
    )
    assert len(all_shared) == 302 and none_shared == some_shared == all_shared


def test_predict_does_not_shuffle_common_word_weights_per_ticket(spark):
    rows = [(f"word{n % 4}", f"c{n % 200}", n) for n in range(2000)]
    examples_df = create_df(spark, EXAMPLES, rows)
    predictions_df = predict(train_classifier(examples_df, "topic_text"), examples_df)
    assert measure_shuffle_bytes(predictions_df) < 300 * len(rows)


def test_suggestions_agree_with_hints_and_abstain_on_long_tail(spark, sample_dir):
    warehouse = Warehouse.trial(spark, sample_dir)
    metrics = learning.suggest_backlog_labels(warehouse)
    suggestions = to_sorted_tuples(warehouse[learning.LABEL_SUGGESTIONS])
    hints = connect_duckdb(sample_dir).sql(
        f"""
        SELECT inquiry_id, if(count(DISTINCT category_hint) = 1, max(category_hint), NULL)
        FROM {sql.BACKLOG} LEFT JOIN raw_inquiry_snapshots USING (inquiry_id) GROUP BY 1 ORDER BY 1"""
    )
    assert [row[:2] for row in suggestions] == hints.fetchall()
    assert metrics["hint_agreement"] >= 0.65
    assert (
        np.mean(
            [
                label is not None
                for _, hint, label, _ in suggestions
                if hint == "uncategorized"
            ]
        )
        <= 0.3
    )
    assert all(
        (label is None) == (confidence < metrics["threshold"])
        for *_, label, confidence in suggestions
    )
    assert not warehouse.folder("tables", CLASSIFICATIONS.name).commits()
    assert (
        to_sorted_tuples(discovery.label_backlog_with_model(spark, sample_dir))
        == suggestions
    )


def test_suggestions_ignore_invalid_corpus_rows_and_abstain_on_unknown_or_ambiguous_text(
    warehouse_of, now
):
    records = [
        ("lost parcel", "ship"),
        ("refund me", "pay"),
        (None, "pay"),
        ("refund me", "gone"),
        ("lost", None),
    ] * 3
    texts = {
        "a": "My PARCEL\nis lost",
        "b": "refund",
        "c": "refund",
        "d": "",
        "e": "请问 🙂",
        "f": "refund parcel",
    }
    warehouse = warehouse_of(
        {
            CATEGORIES: [(name, "x", "X", name, True) for name in ("ship", "pay")],
            CORPUS: [
                (row_pos, text, None, intent)
                for row_pos, (text, intent) in enumerate(records)
            ],
            INQUIRIES: [
                (inquiry_id, "client", text, None, now)
                for inquiry_id, text in texts.items()
            ],
        }
    )
    assert learning.suggest_backlog_labels(warehouse)["unlabelled_share"] == 0.5
    assert [
        row[2] for row in to_sorted_tuples(warehouse[learning.LABEL_SUGGESTIONS])
    ] == ["ship", "pay", "pay", None, None, None]


def test_empty_corpus_yields_no_suggested_labels(warehouse_of, now):
    warehouse = warehouse_of(
        {CORPUS: [], INQUIRIES: [("i1", "client", "lost parcel", None, now)]}
    )
    learning.suggest_backlog_labels(warehouse)
    assert to_sorted_tuples(warehouse[learning.LABEL_SUGGESTIONS]) == [
        ("i1", None, None, 0.0)
    ]


def test_clustering_groups_similar_tickets_and_uses_top_terms_as_keywords(
    spark, data_dir
):
    texts = dict(
        connect_duckdb(data_dir)
        .sql(f"SELECT inquiry_id, topic_text FROM {sql.BACKLOG}")
        .fetchall()
    )
    assignments = to_sorted_tuples(discovery.cluster_backlog_themes(spark, data_dir))
    assert [row[0] for row in assignments] == sorted(texts)

    clusters, theme_by_terms = defaultdict(list), {}
    for inquiry_id, theme, keywords in assignments:
        terms = frozenset(brute_force.words(texts[inquiry_id]))
        assert theme_by_terms.setdefault(terms, theme) == theme
        assert theme in range(1, 21) if terms else (theme, keywords) == (None, ())
        if terms:
            clusters[theme, keywords].append(terms)
    for (_, keywords), term_sets in clusters.items():
        doc_freq = Counter(
            word for terms in term_sets for word in terms if len(word) >= 4
        )
        assert (
            list(keywords)
            == sorted(doc_freq, key=lambda word: (-doc_freq[word], word))[:5]
        )
        assert len(term_sets) <= len(texts) / 2

    themes, term_sets = zip(
        *[
            (theme, terms)
            for (theme, _), members in clusters.items()
            for terms in members
        ]
    )
    vocabulary = set().union(*term_sets)
    term_matrix = np.array(
        [[word in terms for word in vocabulary] for terms in term_sets],
        dtype=np.float32,
    )
    intersection = term_matrix @ term_matrix.T
    jaccard = intersection / (
        np.add.outer(term_matrix.sum(1), term_matrix.sum(1)) - intersection
    )
    off_diagonal = ~np.eye(len(term_sets), dtype=bool)
    assert (
        jaccard[np.equal.outer(themes, themes) & off_diagonal].mean()
        >= 2 * jaccard[off_diagonal].mean()
    )


def test_clustering_features_include_every_repeated_term(spark):
    features_df = with_features(
        spark.range(60_000).selectExpr("array('word' || id % 30000) AS terms")
    )
    assert all(
        row.features.values.max() > 1
        for row in features_df.select("features").collect()
    )


def test_clustering_is_independent_of_partitioning(spark, awkward_dir):
    backlog_df = get_current_backlog(TableFolder(spark, awkward_dir))
    repartitioned_df = backlog_df.repartition(5).sortWithinPartitions(
        desc("inquiry_id")
    )
    assert to_sorted_tuples(cluster_tickets(backlog_df, passes=3)) == to_sorted_tuples(
        cluster_tickets(repartitioned_df, passes=3)
    )


@pytest.mark.parametrize(
    "texts", [["...", "alone"], ["...", "same", "same"], ["...", "one", "two"]]
)
def test_clustering_handles_tiny_backlog(spark, texts):
    tickets_df = create_df(
        spark,
        INQUIRIES,
        [(str(index), "client", text) for index, text in enumerate(texts)],
    )
    assert [row[2] for row in to_sorted_tuples(cluster_tickets(tickets_df))] == [
        None
    ] + [1] * (len(texts) - 1)
