"""Scorecards duplicate examples for every agent, so they must not be shuffled after the examples are attached."""

import re
from unittest import mock

import pytest

from tests.helpers import (
    to_multiset,
    get_physical_plan,
    settings,
    measure_shuffle_bytes,
)
from ticketloom.operators.documents import agent_scorecards
from ticketloom.plans.labelling import labelled_tickets
from ticketloom.sources.tables import CLASSIFICATIONS, INQUIRIES, ROSTER, SCORES


def test_example_texts_are_not_shuffled_per_agent(spark, warehouse_of, now):
    agents = [f"agent{i}" for i in range(3000)]
    text = "parcel " * 300
    warehouse = warehouse_of(
        {
            ROSTER: [(agent, agent, "Adviser") for agent in agents],
            SCORES: [(agent, "c1", 50, 15, False) for agent in agents],
            INQUIRIES: [("i1", "client", text, None, now)],
            CLASSIFICATIONS: [("i1", "c1", now)],
        }
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "15000"}):
        tables = [warehouse[table] for table in (ROSTER, SCORES, INQUIRIES)]
        assert (
            measure_shuffle_bytes(
                agent_scorecards(*tables, labelled_tickets(warehouse))
            )
            < len(agents) * len(text) / 2
        )


def _build_scorecards(warehouse):
    return agent_scorecards(
        *(warehouse[table] for table in (ROSTER, SCORES, INQUIRIES)),
        labelled_tickets(warehouse),
    )


def test_score_cells_are_aggregated_without_example_texts(warehouse):
    plan = get_physical_plan(_build_scorecards(warehouse))
    aggregations = re.findall(
        r"collect_list\(struct\(category_id.*accuracy_pct.*", plan
    )
    assert aggregations and not any(
        "examples" in aggregation for aggregation in aggregations
    )
    assert "SortMergeJoin [agent_id" in plan


@pytest.mark.parametrize(
    "labels", [[("i1", "c1"), ("i1", "c1"), ("i2", None), (None, "c2")], []]
)
def test_lookup_and_join_return_same_examples(warehouse_of, now, labels):
    warehouse = warehouse_of(
        {
            ROSTER: [
                ("a", "A", "Adviser"),
                ("a", "A", "Adviser"),
                ("idle", "B", "Adviser"),
                (None, "C", "Adviser"),
            ],
            SCORES: [
                ("a", category, 50, 15, False) for category in ("c2", "c1", "c1", None)
            ]
            + [(None, "c1")],
            INQUIRIES: [
                ("i1", "client", None, None, now),
                ("i2", "client", "text", "a", now),
            ],
            CLASSIFICATIONS: labels,
        }
    )
    lookup_result = _build_scorecards(warehouse)
    with mock.patch("ticketloom.operators.documents.MAX_LOOKUP_CATEGORIES", -1):
        assert to_multiset(lookup_result) == to_multiset(_build_scorecards(warehouse))
    cells = lookup_result.filter("agent_id = 'a'").first().criteria[0].by_category
    num_examples = 2 if labels else 0
    assert [(cell.category_id, len(cell.examples)) for cell in cells] == [
        (None, 0),
        *[("c1", num_examples)] * 2,
        ("c2", 0),
    ]
