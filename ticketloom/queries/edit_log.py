"""Queries on article state after replaying the edit log."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from ticketloom.operators.edit_log import EditLog
from ticketloom.operators.labels import get_classified_tickets
from ticketloom.plans import knowledge, publishing
from ticketloom.queries import RUN_TIME
from ticketloom.queries import shared_sql as sql
from ticketloom.sources.json_files import read_documents
from ticketloom.sources.tables import (
    ARTICLE_EVENTS,
    ARTICLES,
    CLASSIFICATIONS,
    INQUIRIES,
    TableFolder,
)
from ticketloom.sources.warehouse import Warehouse


def _load_edit_log(spark: SparkSession, data_dir: str) -> EditLog:
    tables = TableFolder(spark, data_dir)
    return EditLog(tables[ARTICLES], tables[ARTICLE_EVENTS])


# Replays events sequentially. `states` holds each article's state after each event, and `final` its latest state.
SERIAL_REPLAY_SQL = """
WITH RECURSIVE numbered AS MATERIALIZED (
    SELECT *, row_number() OVER (PARTITION BY category_id ORDER BY seq) AS step
    FROM (SELECT DISTINCT * REPLACE (coalesce(text, '') AS text) FROM article_events)),
states AS (
    SELECT category_id, source, 0::BIGINT AS step, NULL::BIGINT AS seq, NULL::VARCHAR AS action, false AS logged,
        body AS published, []::VARCHAR[] AS history, NULL::VARCHAR AS draft, true AS generalized,
        coalesce([s.verdict FOR s IN statements], []) AS verdicts, true AS reference_confirmed,
        coalesce([s.note FOR s IN statements], []) AS notes
    FROM articles
    UNION ALL
    SELECT category_id, source, step, seq, action, new_text IS NOT NULL, coalesce(new_text, published),
        CASE WHEN new_text IS NULL THEN history ELSE list_prepend(published, history) END,
        CASE WHEN action = 'save_draft' THEN text
            WHEN new_text IS NULL AND action NOT IN ('discard', 'publish') THEN draft END,
        action = 'confirm_general' OR generalized AND NOT (action = 'publish' AND new_text IS NOT NULL),
        list_transform(verdicts, lambda verdict, place:
            CASE WHEN action = 'publish' AND new_text IS NOT NULL AND source = 'external' THEN 'unverified'
                WHEN action = 'confirm_legal' AND place - 1 = idx THEN 'confirmed' ELSE verdict END),
        reference_confirmed <> (action = 'toggle_reference'),
        list_transform(notes, lambda note, place:
            CASE WHEN action = 'publish' AND new_text IS NOT NULL AND source = 'external'
                THEN 'Needs re-check -- the instruction text changed since this citation was last confirmed.'
                WHEN action = 'confirm_legal' AND place - 1 = idx AND verdicts[place] IS DISTINCT FROM 'confirmed'
                THEN concat_ws(' ', nullif(note, ''), 'Confirmed manually, this session.') ELSE note END)
    FROM (
        SELECT s.* EXCLUDE (step, seq, action), e.step, e.seq, e.action, e.text, e.idx,
            CASE WHEN e.action = 'publish' THEN nullif(e.text, s.published)
                WHEN e.action = 'restore' AND e.idx >= 0 THEN nullif(s.history[e.idx::BIGINT + 1], '') END AS new_text
        FROM states s JOIN numbered e ON e.category_id = s.category_id AND e.step = s.step + 1)),
final AS (SELECT * FROM states QUALIFY step = max(step) OVER (PARTITION BY category_id))
"""


def resolve_restores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the restored and replaced text for each restore event, including chained restores."""
    return _load_edit_log(spark, data_dir).restores()


RESTORES_SQL = f"""{SERIAL_REPLAY_SQL}
SELECT seq, category_id, logged AS applied, CASE WHEN logged THEN published END AS restored_text,
    CASE WHEN logged THEN history[1] END AS replaced_text
FROM states WHERE action = 'restore'
"""


def article_current_text(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Return each article's published text and pending draft, and write the published text back as its body."""
    warehouse = Warehouse.trial(spark, data_dir)
    knowledge.apply_edit_log(warehouse, run_time)
    return warehouse.report("current_texts")


CURRENT_TEXTS_SQL = f"""{SERIAL_REPLAY_SQL}
SELECT category_id, published, coalesce(draft, published) AS draft, coalesce(draft <> published, false) AS draft_pending
FROM final
"""


def article_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each article's versions, from the newest to the initial import, with the text each one replaced."""
    return _load_edit_log(spark, data_dir).history()


VERSION_HISTORY_SQL = f"""{SERIAL_REPLAY_SQL}
SELECT category_id, (row_number() OVER (PARTITION BY category_id ORDER BY step DESC) - 1)::INTEGER AS version_idx,
    coalesce(states.action, 'baseline') AS kind, states.seq,
    CASE WHEN logged THEN who ELSE 'Knowledge base import' END AS who, ts, history[1] AS snapshot_text
FROM states LEFT JOIN numbered USING (category_id, step) WHERE logged OR step = 0
"""


def article_review_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approvals that remain valid for each article after its edits."""
    return _load_edit_log(spark, data_dir).review_state()


REVIEW_STATE_SQL = f"{SERIAL_REPLAY_SQL} SELECT category_id, generalized, verdicts, reference_confirmed FROM final"


def article_readiness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each article's generalization, legal and reference statuses after all edits."""
    return _load_edit_log(spark, data_dir).readiness()


READINESS_SQL = f"""{SERIAL_REPLAY_SQL}
SELECT category_id,
    CASE WHEN regexp_matches(published, {sql.LEAK}) THEN 'warn' WHEN generalized THEN 'ok' ELSE 'unk' END
        AS generalized_status,
    CASE WHEN len(verdicts) = 0 THEN 'unk' WHEN list_has_any(verdicts, ['disputed', 'unverified']) THEN 'warn'
        ELSE 'ok' END AS law_status,
    CASE WHEN reference_confirmed THEN 'ok' ELSE 'unk' END AS reference_status
FROM final
"""


def revision_diffs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a word-level diff between each stored version of an article and its current text."""
    return _load_edit_log(spark, data_dir).diffs()


def resolve_shared_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each article's shared block after all edits, and the other articles that use it."""
    return _load_edit_log(spark, data_dir).shared_blocks()


SHARED_BLOCKS_SQL = """
WITH users AS (SELECT category_id, shared_block.block_id AS block_id, shared_block.text AS own_text FROM articles),
edits AS (
    SELECT block_id, max(seq) AS edited_seq, arg_max(coalesce(text, ''), seq) AS edited_text
    FROM article_events JOIN users USING (category_id) WHERE action = 'save_block' GROUP BY block_id)
SELECT category_id, block_id, CASE WHEN block_id IS NOT NULL THEN coalesce(edited_text, own_text) END AS block_text,
    edited_seq, coalesce((
        SELECT list(other.category_id ORDER BY other.category_id) FROM users other
        WHERE other.block_id = users.block_id AND other.category_id <> users.category_id), []) AS also_used_in
FROM users LEFT JOIN edits USING (block_id)
"""


def publish_article_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return each article's document: its text, draft, approvals, legal statements and shared block."""
    warehouse = Warehouse.trial(spark, data_dir)
    publishing.publish_article_documents(warehouse)
    return read_documents(warehouse, publishing.ARTICLE_DOCUMENTS)


ARTICLE_DOCUMENTS_SQL = f"""{SERIAL_REPLAY_SQL},
editors AS (
    SELECT category_id, last(who ORDER BY step) AS who FROM states JOIN numbered USING (category_id, step)
    WHERE logged GROUP BY category_id),
reviewed AS (
    SELECT final.*, title, list_transform(verdicts, lambda verdict, place:
        struct_pack(statement := statements[place].statement, verdict := verdict, note := notes[place])) AS statements
    FROM final JOIN articles USING (category_id))
SELECT category_id, title, source, published, coalesce(draft, published) AS draft,
    coalesce(draft <> published, false) AS draft_pending, generalized, reference_confirmed, statements,
    {sql.LEGAL_STATUS} AS legal_status, block_id, block_text, len(history) + 1 AS history_entries,
    if(len(history) = 0, 'Knowledge base import', who) AS last_changed_by
FROM reviewed JOIN ({SHARED_BLOCKS_SQL}) USING (category_id) LEFT JOIN editors USING (category_id)
"""


def ticket_article_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each classified ticket with its article's version and state as of the time the ticket was opened."""
    tables = TableFolder(spark, data_dir)
    return _load_edit_log(spark, data_dir).versions_in_force(
        get_classified_tickets(tables[INQUIRIES], tables[CLASSIFICATIONS])
    )


VERSIONS_IN_FORCE_SQL = f"""{SERIAL_REPLAY_SQL},
changes AS (
    SELECT category_id AS changed_id, states.seq, ts, who, published
    FROM states JOIN numbered USING (category_id, step) WHERE logged),
in_force AS (
    SELECT inquiry_id, category_id, agent_id, seq, who, coalesce(published, body) AS text
    FROM inquiries JOIN classifications USING (inquiry_id) JOIN articles USING (category_id)
    LEFT JOIN changes ON changed_id = category_id AND ts <= opened_at
    QUALIFY row_number() OVER (PARTITION BY inquiry_id ORDER BY seq DESC) = 1)
SELECT inquiry_id, category_id, agent_id, seq AS version_seq, who AS changed_by,
    CASE WHEN text = '' OR starts_with(text, '(pending content') THEN 'pending'
        WHEN regexp_matches(text, {sql.LEAK}) THEN 'leaking' ELSE 'ready' END AS article_state
FROM in_force
"""
