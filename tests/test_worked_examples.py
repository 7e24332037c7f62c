"""Query tests on small tables with hand-computed expected results."""

from datetime import datetime

import pytest

from tests.awkward import ROUTED_CATEGORIES
from tests.helpers import to_sorted_tuples, write_tables
from ticketloom import policy
from ticketloom.queries import audits, criteria, edit_log, scoring, taxonomy
from ticketloom.sources.tables import (
    ARTICLE_EVENTS,
    ARTICLES,
    CATEGORIES,
    CLASSIFICATIONS,
    CORPUS,
    INQUIRIES,
    ROSTER,
    SCORES,
    SNAPSHOTS,
)


@pytest.fixture
def run(spark, tmp_path):
    return lambda query, tables: to_sorted_tuples(
        query(spark, write_tables(tmp_path, tables))
    )


def make_timestamp(hour, minute=0):
    return datetime(2026, 8, 1, hour, minute)


def categories(*names):
    return [(name, "order", "Orders", name.title(), True) for name in names]


def make_article(name, body="Body", source=None, statements=None, block=None):
    return (
        name,
        "Title",
        body,
        make_timestamp(0),
        "seed",
        source,
        None,
        statements,
        block,
    )


def test_reseed_impact_reports_changes_per_category(run):
    codes = [
        ("stays", "REFUND"),
        ("stays", "ORDER"),
        ("moves", "REFUND"),
        ("comes", "ORDER"),
        ("goes", "order"),
    ]
    tables = {
        CORPUS: [(n, "q", "a", intent, code) for n, (intent, code) in enumerate(codes)],
        ROUTED_CATEGORIES: [
            *categories("stays", "moves"),
            (*categories("goes")[0], "own_route"),
        ],
        ARTICLES: [make_article("stays")],
        CLASSIFICATIONS: [
            ("i1", "goes", make_timestamp(1)),
            ("i2", "goes", make_timestamp(1)),
            ("i3", "unknown", make_timestamp(1)),
        ],
        SCORES: [("a", "moves", 50, 1, False)],
    }
    assert run(taxonomy.reseed_impact, tables) == [
        ("comes", "added", 0, 0, 0, False),
        ("goes", "dropped", 0, 2, 0, True),
        ("moves", "moved", 0, 0, 1, False),
        ("stays", "same", 1, 0, 0, False),
    ]


def test_label_flip_audit_uses_only_latest_valid_hint(run):
    hints = [
        ("i1", "b", 1),
        ("i1", "junk", 2),
        ("i2", "b", 1),
        ("i2", "a", 1),
        ("i3", "B", 1),
        ("i4", "b", 2),
    ]
    hints += [("i4", "a", 1), ("i5", "a", 1), ("unlabelled", "b", 1)]
    tables = {
        CATEGORIES: categories("a", "b"),
        CLASSIFICATIONS: [(f"i{n}", "a", make_timestamp(0)) for n in range(1, 6)],
        SNAPSHOTS: [
            (n, ticket, "c", "t", hint, None, make_timestamp(hour))
            for n, (ticket, hint, hour) in enumerate(hints)
        ],
    }
    assert run(audits.label_flip_audit, tables) == [("a", "b", 2, 4, 0.5)]


def test_latest_block_edit_propagates_to_all_linked_articles(run):
    blocks = {
        "a": ("shared", "first"),
        "b": ("shared", "second"),
        "c": ("own", "kept"),
        "d": None,
    }
    save_events = [
        (2, "a", None),
        (1, "b", "older"),
        (3, "d", "no block"),
        (4, "unknown", "no article"),
    ]
    tables = {
        ARTICLES: [make_article(name, block=block) for name, block in blocks.items()],
        ARTICLE_EVENTS: [
            (seq, name, make_timestamp(9 - seq), "editor", "save_block", text)
            for seq, name, text in save_events
        ],
    }
    assert run(edit_log.resolve_shared_blocks, tables) == [
        ("a", "shared", "", 2, ("b",)),
        ("b", "shared", "", 2, ("a",)),
        ("c", "own", "kept", None, ()),
        ("d", None, None, None, ()),
    ]


def test_criterion_breakdown_distinguishes_category_inherited_and_insufficient_scores(
    run,
):
    tables = {
        CATEGORIES: categories("thin", "unseen"),
        ROSTER: [
            ("a", "A", "Adviser", 80, 54, None),
            ("new", "N", "Adviser", 90, 90, 90),
        ],
        SCORES: [("a", "thin", 50, 5, True), ("a", "retired", 90, 15, False)],
    }
    breakdown = {row[:3]: row[3:] for row in run(criteria.criterion_breakdown, tables)}
    assert len(breakdown) == 20
    assert breakdown["a", "thin", "accuracy"] == (50, 5, "category", "bad", True, True)
    assert breakdown["a", "thin", "instruction"] == (
        45,
        5,
        "category",
        "bad",
        False,
        True,
    )
    assert breakdown["a", "unseen", "accuracy"] == (
        80,
        20,
        "inherited",
        "ok",
        False,
        False,
    )
    assert breakdown["a", "unseen", "instruction"] == (
        72,
        20,
        "inherited",
        "warn",
        False,
        False,
    )
    assert breakdown["a", "thin", "dataQuality"] == (
        None,
        20,
        "behavioural",
        "muted",
        False,
        False,
    )
    assert breakdown["new", "thin", "speed"] == (
        None,
        0,
        "insufficient",
        "muted",
        False,
        True,
    )


def test_instruction_alert_emits_one_notice_per_agent(run):
    tables = {
        CATEGORIES: categories("hard"),
        ROSTER: [(agent, agent.upper(), "Adviser") for agent in "abc"],
        SCORES: [
            (agent, "hard", pct, 15, False)
            for agent, pct in {"a": 59, "b": 10, "c": 60}.items()
        ]
        + [("a", "alone", 10, 15, False)],
    }
    assert run(scoring.instruction_alert_notices, tables) == [
        (
            "hard",
            "a",
            2,
            "Hard: A (59.0%) is one of 2 agents below 60% accuracy. Check the instruction first.",
        ),
        (
            "hard",
            "b",
            2,
            "Hard: B (10.0%) is one of 2 agents below 60% accuracy. Check the instruction first.",
        ),
    ]


def test_effective_article_version_is_latest_by_sequence_not_timestamp(run):
    edits = [
        (1, make_timestamp(2), "ann", "See #1234"),
        (2, make_timestamp(6), "bo", "Late clock"),
        (3, make_timestamp(4, 30), None, "Sound"),
    ]
    opened_times = [
        make_timestamp(1),
        make_timestamp(2),
        make_timestamp(4, 29),
        make_timestamp(4, 30),
        make_timestamp(9),
    ]
    tables = {
        ARTICLES: [make_article("a", "(pending content)")],
        ARTICLE_EVENTS: [
            (seq, "a", ts, editor, "publish", text) for seq, ts, editor, text in edits
        ],
        INQUIRIES: [
            (str(n), "c", "t", None, ts)
            for n, ts in enumerate([*opened_times, make_timestamp(9)])
        ],
        CLASSIFICATIONS: [
            (str(n), "a" if n < 5 else "no article", make_timestamp(9))
            for n in range(6)
        ],
    }
    assert [row[3:] for row in run(edit_log.ticket_article_versions, tables)] == [
        (None, None, "pending"),
        *[(1, "ann", "leaking")] * 2,
        *[(3, None, "ready")] * 2,
    ]


def test_publish_and_confirm_events_update_statement_notes(run):
    statements = [("s0", "confirmed", "Checked."), ("s1", "disputed", "")]
    actions = [
        ("confirm_legal", None, 1),
        ("publish", "New", None),
        *[("confirm_legal", None, 0)] * 2,
    ]
    sources = ["external", "internal"]
    tables = {
        ARTICLES: [
            make_article(source, source=source, statements=statements)
            for source in sources
        ],
        ARTICLE_EVENTS: [
            (n, sources[n % 2], make_timestamp(1), f"editor {n}", *actions[n // 2])
            for n in range(8)
        ],
    }
    external, internal = run(edit_log.publish_article_documents, tables)
    rechecked_note = f"{policy.RECHECK_NOTE} {policy.CONFIRMED_NOTE}"
    assert external[8:10] == (
        (
            ("s0", "confirmed", rechecked_note),
            ("s1", "unverified", policy.RECHECK_NOTE),
        ),
        "warning",
    )
    assert internal[8:10] == (
        (("s0", "confirmed", "Checked."), ("s1", "confirmed", policy.CONFIRMED_NOTE)),
        "ok",
    )
    assert (external[12:], internal[12:]) == ((2, "editor 2"), (2, "editor 3"))
