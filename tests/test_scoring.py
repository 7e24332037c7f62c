"""Test the scoring rules on inputs small enough to verify by hand."""

from decimal import Decimal

import pytest

from tests.helpers import create_df, to_sorted_tuples
from ticketloom.operators import alerts, criteria, scoring
from ticketloom.policy import Criterion
from ticketloom.sources.tables import CATEGORIES, ROSTER, SCORES


@pytest.fixture
def categories(spark):
    classes = {"c1": "x", "c2": "x", "c3": "y", "c4": "y"}
    return create_df(
        spark,
        CATEGORIES,
        [(name, class_id, class_id, name, True) for name, class_id in classes.items()],
    )


def cells(spark, *rows):
    return create_df(
        spark,
        SCORES,
        [
            (agent, category, pct and Decimal(pct), n, bool(autofail))
            for agent, category, pct, n, *autofail in rows
        ],
    )


def roster(spark, *agents):
    return create_df(
        spark,
        ROSTER,
        [
            (agent, agent.upper(), "Adviser", *map(Decimal, (94, 51, 72)))
            for agent in agents
        ],
    )


@pytest.mark.parametrize(
    ("own", "class_scores", "overall", "scored_n"),
    [
        pytest.param(
            [("c1", "90.0", 50), ("c2", "60.0", 15), ("c3", "10.0", 14)],
            ["83.1", None],
            "83.1",
            65,
            id="weighted",
        ),
        pytest.param(
            [("c1", "99.0", 40, "fail"), ("c2", "80.0", 20)],
            ["80.0"],
            "80.0",
            20,
            id="autofail is local",
        ),
        pytest.param([("c1", "99.0", 3)], [None], None, None, id="thin keeps its row"),
        pytest.param(
            [("c1", "70.2", 15), ("c2", "70.3", 15), ("c3", "70.2", 30)],
            ["70.3", "70.2"],
            "70.3",
            60,
            id="halves",
        ),
        pytest.param(
            [("c1", "70.2", 10**18 + 1), ("c2", "70.3", 10**18)],
            ["70.2"],
            "70.2",
            2 * 10**18 + 1,
            id="huge",
        ),
    ],
)
def test_rollups(spark, categories, own, class_scores, overall, scored_n):
    class_rollup = scoring.compute_class_rollup(
        cells(spark, *[("a", *cell) for cell in own]), categories
    )
    assert [row.class_score for row in class_rollup.orderBy("class_id").collect()] == [
        score and Decimal(score) for score in class_scores
    ]
    overall_row = scoring.compute_overall_rollup(class_rollup).first()
    assert (overall_row.overall_score, overall_row.total_scored_n) == (
        overall and Decimal(overall),
        scored_n,
    )


def test_inherited_class_score_has_null_sample_size(spark, categories):
    scores = cells(
        spark, ("a", "c1", "90.0", 50), ("b", "c1", "90.0", 50), ("b", "c3", "20.0", 2)
    )
    drilldown = scoring.build_class_drilldown(
        roster(spark, "a", "b"), scores, categories
    ).filter("class_id = 'y'")
    assert to_sorted_tuples(
        drilldown.select("agent_id", "is_real", "score", "scored_n")
    ) == [
        ("a", False, Decimal("90.0"), None),
        ("b", True, None, None),
    ]


def test_composite_falls_back_only_for_missing_score_cells(spark, categories):
    scores = cells(
        spark,
        ("a", "c1", "55.6", 86),
        ("a", "c2", "91.5", 3),
        ("a", "c3", None, 20, "fail"),
    )
    composite = criteria.compute_composite_by_category(
        roster(spark, "a"), scores, categories
    )
    assert to_sorted_tuples(composite.select("category_id", "is_real", "score")) == [
        ("c1", True, 62),
        ("c2", True, 78),
        ("c3", True, None),
        ("c4", False, 63),
    ]
    assert to_sorted_tuples(criteria.composite_scores(roster(spark, "a"), scores)) == [
        ("a", 109, 5, True, None, "muted")
    ]


@pytest.mark.parametrize(
    ("accuracy", "marks", "overall", "in_category"),
    [
        ("76.0", (94, 51, 72), 75, 75),
        ("76.9", (95, 38, 60), 73, 73),
        ("91.4", (78, 58, 80), 82, 82),
        pytest.param(
            "40.0", (50, 50, 50), 47, 45, id="compliance floors and an exact half"
        ),
    ],
)
def test_composite_of_all_five_criteria(
    spark, categories, accuracy, marks, overall, in_category
):
    agents = create_df(spark, ROSTER, [("a", "A", "Adviser", *marks)])
    scores = cells(spark, ("a", "c1", accuracy, 20))
    assert criteria.composite_scores(agents, scores).first().score == overall
    assert (
        criteria.compute_composite_by_category(agents, scores, categories)
        .filter("is_real")
        .first()
        .score
        == in_category
    )


def test_composite_accepts_custom_weights_and_min_sample(spark):
    custom_criteria = [
        Criterion("accuracy", "Accuracy", 75, scoped=True),
        Criterion("speed", "Speed", 25),
    ]
    composite = criteria.composite_scores(
        roster(spark, "a"),
        cells(spark, ("a", "c1", "91.0", 3)),
        custom_criteria,
        min_sample=3,
    )
    assert to_sorted_tuples(composite.select("criteria_used", "score")) == [(2, 81)]


def test_alert_requires_two_agents_strictly_below_threshold_with_min_sample(
    spark, categories
):
    agent_b_scores = {
        "c1": ("59.9", 15),
        "c2": ("60.0", 15),
        "c3": ("59.9", 14),
        "c4": (None, 30),
    }
    scores = cells(
        spark,
        *[("a", category, "40.0", 20) for category in agent_b_scores],
        *[("b", k, *v) for k, v in agent_b_scores.items()]
    )
    low_scores = alerts.low_cells(scores, roster(spark, "a", "b"))
    assert to_sorted_tuples(
        alerts.instruction_alerts(low_scores).select("category_id", "agents.agent_id")
    ) == [("c1", ("a", "b"))]
    assert to_sorted_tuples(alerts.build_alert_notices(low_scores, categories)) == [
        (
            "c1",
            "a",
            2,
            "c1: A (40.0%) is one of 2 agents below 60% accuracy. Check the instruction first.",
        ),
        (
            "c1",
            "b",
            2,
            "c1: B (59.9%) is one of 2 agents below 60% accuracy. Check the instruction first.",
        ),
    ]
