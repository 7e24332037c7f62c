"""Replaying the edit log in slices gives the same result as a sequential replay."""

import random
from unittest import mock

import pytest

from tests.brute_force import replay_edits_sequentially, table_diff
from tests.helpers import connect_duckdb, create_df, to_sorted_tuples
from ticketloom.operators import versions
from ticketloom.operators.edit_log import EditLog
from ticketloom.queries.edit_log import revision_diffs
from ticketloom.sources.tables import ARTICLE_EVENTS, ARTICLES


@pytest.fixture
def edit_log(spark, now):
    def build_edit_log(bodies, events, source="external", **options):
        statements = [
            {"statement": "The law says so.", "verdict": "confirmed", "note": None}
        ]
        article_rows = [
            (name, name, body, now, "seed", source, None, statements)
            for name, body in bodies.items()
        ]
        event_rows = [
            (seq, name, now, "editor", action, text, idx)
            for seq, name, action, text, idx in events
        ]
        return EditLog(
            create_df(spark, ARTICLES, article_rows),
            create_df(spark, ARTICLE_EVENTS, event_rows),
            **options,
        )

    return build_edit_log


def test_article_state_after_each_event(edit_log):
    steps = [
        (("save_draft", "B", None), ("A", True, "ok", "ok")),
        (("publish", "A", None), ("A", False, "ok", "ok")),
        (("publish", "B", None), ("B", False, "unk", "warn")),
        (("confirm_legal", None, 0), ("B", False, "unk", "ok")),
        (("confirm_general", None, None), ("B", False, "ok", "ok")),
        (("save_draft", "C", None), ("B", True, "ok", "ok")),
        (("restore", None, 1), ("B", True, "ok", "ok")),
        (("restore", None, 0), ("A", False, "ok", "ok")),
        (("publish", "case #123", None), ("case #123", False, "warn", "warn")),
    ]
    # Article n receives the first n + 1 events, so a single replay yields the state after each step.
    events = [
        (100 * n + i, str(n), *steps[i][0])
        for n in range(len(steps))
        for i in range(n + 1)
    ]
    log = edit_log({str(n): "A" for n in range(len(steps))}, events)
    states_df = log.current_text().join(log.readiness(), "category_id")
    states_df = states_df.select(
        "category_id", "published", "draft_pending", "generalized_status", "law_status"
    )
    assert to_sorted_tuples(states_df) == [
        (str(n), *state) for n, (_, state) in enumerate(steps)
    ]


def _generate_events(count, texts, indexes, restore_probability):
    rng = random.Random(count)
    events = []
    for seq in rng.sample(range(10 * count), count):
        article = (
            rng.choice(["hot", "hot", "hot", "warm", "unknown"]) if seq % 50 else "cold"
        )
        is_restore = rng.random() < restore_probability
        events.append(
            (
                seq,
                article,
                "restore" if is_restore else "publish",
                rng.choice(texts),
                rng.choice(indexes),
            )
        )
    return events + events[::7]


def _assert_same_history(log, bodies, events):
    expected = [
        (name, seq, old_text)
        for name, changes in replay_edits_sequentially(bodies, events).items()
        for seq, old_text, _ in changes
    ]
    history = (
        log.history()
        .filter("kind <> 'baseline'")
        .orderBy("category_id", "version_idx")
        .collect()
    )
    assert [(row.category_id, row.seq, row.snapshot_text) for row in history] == sorted(
        expected, key=lambda change: (change[0], -change[1])
    )


BODIES = {"hot": "A", "warm": "", "cold": "B", "idle": "C"}


@pytest.mark.parametrize(
    ("events", "slice_size"),
    [
        pytest.param(
            _generate_events(
                300, ["A", "B", "", None], [0, 0, 1, 2, 45, -1, 10**9], 0.5
            ),
            50,
            id="few texts",
        ),
        pytest.param(
            [(0, "hot", "publish", "B", None)]
            + [(seq, "hot", "restore", None, 0) for seq in range(1, 12)],
            3,
            id="one chain of restores",
        ),
        pytest.param(
            [(seq, "hot", "publish", "A", None) for seq in range(6)]
            + [(6, "hot", "publish", "B", None)],
            2,
            id="slices that change nothing",
        ),
    ],
)
def test_sliced_replay_matches_sequential_replay(edit_log, events, slice_size):
    _assert_same_history(
        edit_log(BODIES, events, slice_size=slice_size), BODIES, events
    )


def test_replay_of_many_slices_converges_within_three_passes(edit_log):
    events = _generate_events(
        20_000, ["", *map(str, range(40))], [0, 0, 0, 1, 1, 2, 3, 8, 21], 0.35
    )
    log = edit_log(BODIES, events, slice_size=500)
    with mock.patch.object(versions, "_replay", wraps=versions._replay) as replay_spy:
        _assert_same_history(log, BODIES, events)
    assert 2 <= replay_spy.call_count <= 3


def test_restore_resolves_old_version_from_stored_history(spark):
    history_df = spark.range(3000).selectExpr(
        "'a' AS category_id", "id AS version_no", "binary(string(id)) AS text_key"
    )
    edits_df = spark.sql(
        "SELECT 'a' AS category_id, 1L AS seq, 2990 AS idx, binary(NULL) AS text_key"
    )
    assert to_sorted_tuples(versions.compute_new_versions(history_df, edits_df)) == [
        ("a", 3000, 1, True, b"8", b"2999")
    ]


def test_revision_diffs_match_brute_force(spark, data_dir):
    conn = connect_duckdb(data_dir)
    bodies = dict(conn.sql("SELECT category_id, body FROM articles").fetchall())
    events = conn.sql(
        "SELECT seq, category_id, action, text, idx FROM article_events"
    ).fetchall()
    expected = [
        (seq, name, *table_diff(old_text, changes[-1][2]))
        for name, changes in replay_edits_sequentially(bodies, events).items()
        for seq, old_text, _ in changes
        if old_text
    ]
    assert expected and to_sorted_tuples(revision_diffs(spark, data_dir)) == sorted(
        expected
    )
