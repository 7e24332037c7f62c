"""Test that sketch estimates stay within their error bounds and fitted values match a dense reference solution."""

import math
from collections import Counter
from datetime import date

import numpy as np
import pytest

from tests import brute_force
from tests.helpers import connect_duckdb, create_df, to_sorted_tuples
from ticketloom.learning.effects import fit_agent_category_effects
from ticketloom.learning.themes import propose_keywords
from ticketloom.operators import sketches
from ticketloom.plans.labelling import get_current_backlog
from ticketloom.plans.monitoring import DAILY_SUMMARIES, summarize_staging
from ticketloom.queries import discovery, intake
from ticketloom.queries import shared_sql as sql
from ticketloom.sources.tables import INQUIRIES, SCORES, TableFolder


def _load_backlog_phrases(data_dir):
    texts = (
        connect_duckdb(data_dir).sql(f"SELECT topic_text FROM {sql.BACKLOG}").fetchall()
    )
    return [brute_force.phrases(text) for (text,) in texts]


def _create_tickets_df(spark, texts):
    return create_df(
        spark,
        INQUIRIES,
        [(str(index), "client", text) for index, text in enumerate(texts)],
    )


def test_daily_estimates_are_within_five_percent(spark, data_dir):
    exact = connect_duckdb(data_dir).sql("""
        WITH days AS (SELECT *, captured_at::DATE AS day FROM raw_inquiry_snapshots)
        SELECT day, count(*), (SELECT count(*) FROM days WHERE day <= d.day), count(DISTINCT inquiry_id),
            count(DISTINCT client_name), (SELECT count(DISTINCT inquiry_id) FROM days WHERE day <= d.day)
        FROM days d GROUP BY day ORDER BY day""")
    for estimated, expected in zip(
        to_sorted_tuples(intake.approx_inflation(spark, data_dir)),
        exact.fetchall(),
        strict=True,
    ):
        assert estimated[:3] == expected[:3]
        assert estimated[3:] == pytest.approx(expected[3:], rel=0.05, abs=2)


def test_daily_summaries_support_date_range_estimates(warehouse, awkward_dir):
    assert summarize_staging(warehouse) == {"days": 5}
    assert summarize_staging(warehouse, since=date(2026, 7, 31)) == {"days": 2}
    summaries_df = warehouse[DAILY_SUMMARIES]
    exact = connect_duckdb(awkward_dir).sql("""
        SELECT count(*), count(DISTINCT inquiry_id), count(DISTINCT client_name) FROM raw_inquiry_snapshots
        WHERE captured_at >= '2026-07-01'""")
    estimated = sketches.estimate_total_inflation(
        summaries_df.filter("capture_day >= '2026-07-01'")
    ).first()
    assert tuple(estimated) == pytest.approx(exact.fetchall()[0], rel=0.02)


def test_finds_all_frequent_phrases_within_error_bound(spark, data_dir):
    ticket_phrases = _load_backlog_phrases(data_dir)
    counts = Counter(phrase for phrases in ticket_phrases for phrase in phrases)
    total = len(ticket_phrases)
    actual = to_sorted_tuples(discovery.approx_backlog_phrases(spark, data_dir))
    assert {phrase for phrase, count in counts.items() if count >= 0.01 * total} <= {
        row[0] for row in actual
    }
    for phrase, estimate, backlog_total in actual:
        assert backlog_total == total
        assert abs(estimate - counts[phrase]) <= 0.005 * total <= counts[phrase]


@pytest.mark.parametrize("length", [3, 40])
def test_finds_frequent_phrase_in_high_cardinality_input(spark, length):
    texts = [
        " ".join(f"word{n}x{k}" for k in range(length)) if n % 100 else "late delivery"
        for n in range(30_000)
    ]
    ((phrase, estimate, total),) = to_sorted_tuples(
        sketches.find_frequent_phrases(_create_tickets_df(spark, texts))
    )
    assert (phrase, estimate, total) == (
        "late delivery",
        pytest.approx(300, abs=75),
        30_000,
    )


def test_approx_percentiles_are_within_rank_error_bound(spark, data_dir):
    query = f"""
        SELECT category_id, list_sort(list(accuracy_pct)) FROM agent_category_scores WHERE {sql.USABLE_CELL} GROUP BY 1"""
    values_by_category = dict(connect_duckdb(data_dir).sql(query).fetchall())
    for category, cell_count, *estimates in to_sorted_tuples(
        discovery.approx_accuracy_percentiles(spark, data_dir)
    ):
        sorted_values = values_by_category.pop(category)
        assert cell_count == len(sorted_values)
        for quantile, estimate in zip((0.1, 0.5, 0.9), estimates):
            min_rank = max(1, math.floor((quantile - 0.01) * cell_count))
            max_rank = math.ceil((quantile + 0.01) * cell_count)
            assert estimate in sorted_values[min_rank - 1 : max_rank]
    assert not values_by_category


def test_keywords_match_sequential_greedy_set_cover(spark, data_dir):
    uncovered, expected = _load_backlog_phrases(data_dir), []
    while len(expected) < 10:
        counts = Counter(phrase for phrases in uncovered for phrase in phrases)
        top_phrase = min(
            counts, key=lambda phrase: (-counts[phrase], phrase), default=None
        )
        if counts[top_phrase] < 2:
            break
        uncovered = [phrases for phrases in uncovered if top_phrase not in phrases]
        expected.append(
            (len(expected) + 1, top_phrase, counts[top_phrase], len(uncovered))
        )
    assert (
        to_sorted_tuples(discovery.propose_backlog_keywords(spark, data_dir))
        == expected
    )
    assert (
        to_sorted_tuples(
            propose_keywords(
                get_current_backlog(TableFolder(spark, data_dir)), shortlist=4
            )
        )
        == expected
    )


def test_keyword_selection_stops_when_no_phrase_repeats(spark):
    texts = ["gift wrapping tore", "Gift wrapping tore", "wrapping paper", "..."]
    assert to_sorted_tuples(propose_keywords(_create_tickets_df(spark, texts))) == [
        (1, "gift wrapping", 2, 2)
    ]


def _assert_equals_dense_solution(fitted_df, data_dir):
    query = f"SELECT agent_id, category_id, accuracy_pct::DOUBLE, n FROM agent_category_scores WHERE {sql.USABLE_CELL}"
    agents, categories, accuracy, n = map(
        np.array, zip(*connect_duckdb(data_dir).sql(f"{query} AND n < 1e9").fetchall())
    )
    factors = {"agent": agents, "category": categories}
    levels = [
        (factor, level, values == level)
        for factor, values in factors.items()
        for level in sorted(set(values))
    ]
    design = np.array([mask for _, _, mask in levels], dtype=float)
    mean = np.average(accuracy, weights=n)
    effects = np.linalg.solve(
        design * n @ design.T + 15 * np.eye(len(levels)), design * n @ (accuracy - mean)
    )
    for row, (factor, level, mask), effect in zip(
        to_sorted_tuples(fitted_df), levels, effects, strict=True
    ):
        assert row[:3] == (factor, level, n[mask].sum())
        assert row[3:] == pytest.approx(
            (np.average(accuracy[mask], weights=n[mask]), mean + effect), abs=1e-7
        )


def test_direct_solver_effects_match_dense_solution(spark, sample_dir, empty_dir):
    _assert_equals_dense_solution(
        discovery.separate_agent_and_category_effects(spark, sample_dir), sample_dir
    )
    assert discovery.separate_agent_and_category_effects(spark, empty_dir).isEmpty()


@pytest.mark.parametrize("direct_limit", [1000, 2])
def test_effects_match_dense_solution_with_skewed_sample_sizes(
    spark, awkward_dir, direct_limit
):
    scores_df = TableFolder(spark, awkward_dir)[SCORES].filter("n < 1e9")
    _assert_equals_dense_solution(
        fit_agent_category_effects(scores_df, direct_limit=direct_limit), awkward_dir
    )
