"""Interrupt each stream during its second micro-batch, restart it, and compare the result with the batch logic."""

import os
import shutil
from collections import Counter
from dataclasses import replace

import pyarrow.parquet as pq
import pytest

from tests.awkward import CATEGORY_ROWS, generate_edge_case_tables
from tests.brute_force import replay_edits_sequentially
from tests.helpers import (
    to_arrow_table,
    assert_matches_sql,
    to_multiset,
    stopping_at,
    to_sorted_tuples,
)
from ticketloom.operators.labels import fill_missing_rule_totals
from ticketloom.operators.snapshots import intake_rejection_reason, split_delivery
from ticketloom.plans.monitoring import reset_stream
from ticketloom.queries import shared_sql as sql
from ticketloom.queries.labelling import PROMOTED_TICKETS_SQL, PROMOTION_SUMMARY_SQL
from ticketloom.queries.profiles import CLIENT_PROFILES_SQL
from ticketloom.sources.tables import (
    ARTICLE_EVENTS,
    ARTICLES,
    CLASSIFICATIONS,
    INCOMING_TICKETS,
    INQUIRIES,
    JUDGMENTS,
    QUARANTINE,
    ROSTER,
    SCORES,
    SNAPSHOTS,
)
from ticketloom.sources.warehouse import Warehouse
from ticketloom.streaming import articles, monitors, tickets
from ticketloom.streaming.runner import read_parquet_stream

ROWS = generate_edge_case_tables(seed=1)


def split_into_thirds(rows):
    size = len(rows) // 3 + 1
    return [rows[start : start + size] for start in range(0, len(rows), size)]


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a helper that writes one file per batch (default: the table in thirds) to an inbox and streams it."""

    def stream_batches(table, batches=None):
        inbox = tmp_path / "inbox" / table.name
        inbox.mkdir(parents=True, exist_ok=True)
        for index, rows in enumerate(
            batches or split_into_thirds(ROWS[table]), len(os.listdir(inbox))
        ):
            pq.write_table(to_arrow_table(table, rows), inbox / f"{index}.parquet")
            os.utime(inbox / f"{index}.parquet", (10**9 + index, 10**9 + index))
        return read_parquet_stream(spark, str(inbox), table, files_per_batch=1)

    return stream_batches


def run_with_restart(start_query, table, fail_at_write=2, finished=False):
    with stopping_at(table.name, fail_at_write, finished):
        start_query().awaitTermination()
    start_query().awaitTermination()


def test_intake_writes_each_row_exactly_once(warehouse, deliver, now):
    stream = deliver(INCOMING_TICKETS)
    initial_snapshots = warehouse[SNAPSHOTS]
    run_with_restart(
        lambda: tickets.check_arriving_tickets(warehouse, stream, clock=lambda: now),
        QUARANTINE,
    )
    accepted, rejected = split_delivery(
        warehouse[INCOMING_TICKETS], intake_rejection_reason(), now
    )
    assert to_multiset(warehouse[SNAPSHOTS].drop("snapshot_id")) == to_multiset(
        initial_snapshots.drop("snapshot_id")
    ) + to_multiset(accepted)
    assert to_multiset(warehouse[QUARANTINE]) == to_multiset(rejected)
    assert max(to_multiset(warehouse[SNAPSHOTS].select("snapshot_id")).values()) == 1


def test_checkpoint_mismatch_raises_until_stream_is_reset(
    warehouse, deliver, tmp_path, now
):
    row = ("new", "client", "text", None, None, now)
    tickets.check_arriving_tickets(
        warehouse, deliver(INCOMING_TICKETS, [[row]])
    ).awaitTermination()
    restored = Warehouse(warehouse.spark, str(tmp_path / "restored"))
    shutil.copytree(
        os.path.join(warehouse.root, "tables"), os.path.join(restored.root, "tables")
    )
    new_stream = deliver(replace(INCOMING_TICKETS, name="later"), [[row] * 50])
    with pytest.raises(Exception, match="CheckpointMismatch"):
        tickets.check_arriving_tickets(restored, new_stream).awaitTermination()
    assert restored[SNAPSHOTS].count() == 1
    reset_stream(restored, "ticket_intake")
    tickets.check_arriving_tickets(restored, new_stream).awaitTermination()
    assert restored[SNAPSHOTS].count() == 51


def test_tickets_and_labels_keep_values_from_earliest_batch(warehouse, deliver, now):
    stream = deliver(SNAPSHOTS)
    run_with_restart(
        lambda: tickets.load_and_classify(warehouse, stream, clock=lambda: now),
        CLASSIFICATIONS,
    )
    expected_tickets, expected_labels = (
        {row[0]: row for row in ROWS[table]} for table in (INQUIRIES, CLASSIFICATIONS)
    )
    for batch in split_into_thirds(ROWS[SNAPSHOTS]):
        for _, ticket_id, client, text, hint, agent, captured_at in sorted(
            batch, key=lambda row: (row[6], row[0]), reverse=True
        ):
            expected_tickets.setdefault(
                ticket_id, (ticket_id, client, text, agent, captured_at)
            )
            if hint in [category[0] for category in CATEGORY_ROWS]:
                expected_labels.setdefault(ticket_id, (ticket_id, hint, now))
    assert to_multiset(warehouse[INQUIRIES]) == Counter(expected_tickets.values())
    assert to_multiset(warehouse[CLASSIFICATIONS]) == Counter(expected_labels.values())


def test_late_snapshot_does_not_overwrite_newer_snapshot(
    warehouse, deliver, awkward_dir
):
    stream = deliver(SNAPSHOTS)
    table = tickets.LATEST_SNAPSHOTS
    run_with_restart(
        lambda: tickets.track_latest_snapshots(warehouse, stream), table, finished=True
    )
    counts_sql = "(SELECT inquiry_id, count(*) AS snapshots FROM raw_inquiry_snapshots GROUP BY ALL)"
    expected_sql = f"SELECT {', '.join(table.columns)} FROM {sql.LATEST_SNAPSHOTS} JOIN {counts_sql} USING (inquiry_id)"
    assert_matches_sql(warehouse[table], awkward_dir, expected_sql)


def test_late_rows_are_counted_in_their_event_time_hour(
    warehouse, deliver, awkward_dir
):
    stream = deliver(SNAPSHOTS)
    run_with_restart(
        lambda: monitors.monitor_inflation(warehouse, stream), monitors.HOURLY_INFLATION
    )
    expected_sql = f"""
        SELECT date_trunc('hour', captured_at) AS hour_start, count(*) AS snapshots,
            count(DISTINCT inquiry_id) AS tickets,
            ({sql.rounded("(100 * snapshots)", "tickets")} * 0.01)::DECIMAL(18,2) AS ratio,
            count(*) - count(category_id) AS unhinted
        FROM raw_inquiry_snapshots LEFT JOIN categories ON category_hint = category_id GROUP BY hour_start"""
    assert_matches_sql(warehouse[monitors.HOURLY_INFLATION], awkward_dir, expected_sql)


@pytest.mark.parametrize("finished", [False, True])
def test_promotion_counts_and_labels_each_ticket_once(
    warehouse, deliver, awkward_dir, finished
):
    stream = deliver(INQUIRIES)
    run_with_restart(
        lambda: tickets.promote_arriving_tickets(warehouse, stream),
        CLASSIFICATIONS,
        finished=finished,
    )
    assert_matches_sql(
        fill_missing_rule_totals(warehouse[tickets.RULE_TOTALS]),
        awkward_dir,
        PROMOTION_SUMMARY_SQL,
    )
    labels_sql = f"""
        SELECT inquiry_id, category_id FROM classifications
        UNION ALL SELECT * FROM ({PROMOTED_TICKETS_SQL}) WHERE category_id IS NOT NULL"""
    assert_matches_sql(
        warehouse[CLASSIFICATIONS].drop("classified_at"), awkward_dir, labels_sql
    )


def test_unmatched_rows_are_retained_across_restart(warehouse, deliver, awkward_dir):
    streams = deliver(INQUIRIES), deliver(CLASSIFICATIONS)
    run_with_restart(
        lambda: monitors.track_cell_volumes(warehouse, *streams),
        monitors.CELL_VOLUMES,
        finished=True,
    )
    expected_sql = """
        SELECT agent_id, category_id, count(*) AS n, max(classified_at) AS last_classified_at, n >= 15 AS enough_sample
        FROM inquiries JOIN classifications USING (inquiry_id) WHERE agent_id IS NOT NULL GROUP BY 1, 2"""
    assert_matches_sql(warehouse[monitors.CELL_VOLUMES], awkward_dir, expected_sql)


@pytest.mark.parametrize("finished", [False, True])
def test_stream_join_counts_each_pair_once_without_state_store(
    warehouse, deliver, now, finished
):
    def start_query():
        return monitors.track_cell_volumes(warehouse, *streams)

    ticket_batches = [
        [(ticket_id, "client", "text", "a", now) for ticket_id in batch]
        for batch in ("12", "3", "41")
    ]
    label_batches = [
        [(ticket_id, "c1", now) for ticket_id in batch] for batch in ("14", "3", "25")
    ]
    streams = deliver(INQUIRIES, ticket_batches), deliver(
        CLASSIFICATIONS, label_batches
    )
    with stopping_at("pairing_rows", 2, finished):
        start_query().awaitTermination()
    query = start_query()
    query.awaitTermination()
    assert not query.lastProgress.stateOperators
    assert to_sorted_tuples(warehouse[monitors.CELL_VOLUMES]) == [
        ("a", "c1", 5, now, False)
    ]


def test_streamed_profiles_match_full_rebuild(warehouse, deliver, awkward_dir):
    stream = deliver(INQUIRIES)
    run_with_restart(
        lambda: monitors.track_client_profiles(warehouse, stream),
        monitors.LIVE_PROFILES,
    )
    assert_matches_sql(
        warehouse[monitors.LIVE_PROFILES], awkward_dir, CLIENT_PROFILES_SQL
    )


def test_alerts_are_raised_and_cleared(warehouse_of, deliver, now):
    warehouse = warehouse_of(
        {
            ROSTER: [(agent, agent, "Adviser") for agent in "abc"],
            SCORES: [
                ("a", "c1", 50, 15, False),
                ("b", "c1", 90, 15, False),
                ("gone", "c1", 50, 15, False),
            ],
        }
    )
    alert = [("c1", 2, ("a", "b"))]
    earlier = now.replace(month=1)
    for judgments, expected in [
        ([(1, "b", "c1", 40, None, now), (2, "c", "c1", 40, False, now)], alert),
        ([(3, "b", "c1", 95, False, earlier)], alert),
        ([(4, "a", "c1", 10, True, now), (1, "b", "c1", 40, None, now)], []),
    ]:
        monitors.track_instruction_alerts(
            warehouse, deliver(JUDGMENTS, [judgments])
        ).awaitTermination()
        assert to_sorted_tuples(warehouse[monitors.OPEN_ALERTS]) == expected


@pytest.mark.parametrize("finished", [False, True])
def test_article_history_handles_restart_and_duplicate_events(
    warehouse, deliver, finished
):
    first, second, third = split_into_thirds(
        sorted(ROWS[ARTICLE_EVENTS], key=lambda event: event[0])
    )
    stream = deliver(
        ARTICLE_EVENTS, [first, second + first[::2], third + first + second[-9:]]
    )
    run_with_restart(
        lambda: articles.follow_edit_log(warehouse, stream),
        articles.ARTICLE_STATE,
        3,
        finished,
    )
    bodies = {row[0]: row[2] for row in ROWS[ARTICLES]}
    changes = replay_edits_sequentially(
        bodies, [(*event[:2], *event[4:]) for event in ROWS[ARTICLE_EVENTS]]
    )
    assert to_sorted_tuples(
        warehouse[articles.ARTICLE_STATE].select("category_id", "published", "versions")
    ) == sorted(
        (
            category,
            changes[category][-1][2] if changes[category] else body,
            len(changes[category]),
        )
        for category, body in bodies.items()
    )
