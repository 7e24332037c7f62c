"""Queries for score cells (one per agent and category) and their rollups."""

from pyspark.sql import DataFrame, SparkSession

from ticketloom.operators import alerts, scoring
from ticketloom.operators.keyed import merge
from ticketloom.operators.snapshots import build_tickets_from_snapshots
from ticketloom.plans import scoring as jobs
from ticketloom.queries import shared_sql as sql
from ticketloom.sources.tables import (
    CATEGORIES,
    JUDGMENTS,
    ROSTER,
    SCORES,
    SNAPSHOTS,
    TableFolder,
)
from ticketloom.sources.warehouse import Warehouse


def cells_sql(tickets_relation: str) -> str:
    return f"""
    SELECT agent_id, category_id, accuracy_pct, n, coalesce(autofail, false) AS autofail
    FROM (SELECT agent_id, category_id, count(*) AS n FROM {tickets_relation} WHERE agent_id IS NOT NULL GROUP BY ALL)
    LEFT JOIN {sql.LATEST_JUDGMENTS} USING (agent_id, category_id)"""


def _class_totals_sql(scores_relation: str) -> str:
    return f"""
    SELECT agent_id, class_id, class_name, count(*) AS category_count, count(*) FILTER (autofail) AS autofail_count,
        (sum(n) FILTER ({sql.USABLE_CELL}))::BIGINT AS scored_n, {sql.mean("accuracy_pct", "n", sql.USABLE_CELL)} AS class_score,
        sum(n) AS tickets
    FROM {scores_relation} JOIN categories USING (category_id) GROUP BY agent_id, class_id, class_name"""


def standings_sql(scores_relation: str) -> str:
    return f"""
    SELECT agent_id, {sql.mean("class_score", "scored_n")} AS overall_score, sum(scored_n)::BIGINT AS total_scored_n,
        sum(tickets)::BIGINT AS tickets, sum(autofail_count)::BIGINT AS total_autofails
    FROM ({_class_totals_sql(scores_relation)}) GROUP BY agent_id"""


def score_agents_from_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each agent's sample-weighted overall score directly from raw snapshots, deduplicated by ticket."""
    tables = TableFolder(spark, data_dir)
    scores_df = scoring.score_cells(
        build_tickets_from_snapshots(tables[SNAPSHOTS], tables[CATEGORIES]),
        tables[JUDGMENTS],
    )
    standings_df = scoring.compute_agent_standings(scores_df, tables[CATEGORIES])
    return standings_df.select(
        "agent_id", "overall_score", "total_scored_n", "tickets", "total_autofails"
    )


SCORES_FROM_SNAPSHOTS_SQL = standings_sql(
    f"({cells_sql(f'{sql.LATEST_SNAPSHOTS} JOIN {sql.HINTED_LABELS} USING (inquiry_id)')})"
)


def score_agents_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the score cells from actual ticket counts and the latest quality judgments."""
    warehouse = Warehouse.trial(spark, data_dir)
    jobs.score_agents_by_category(warehouse)
    return warehouse[SCORES]


SCORE_CELLS_SQL = cells_sql("inquiries JOIN classifications USING (inquiry_id)")


def upsert_agent_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert newly computed scores into the scores table and return each row with its merge outcome."""
    warehouse = Warehouse.trial(spark, data_dir)
    existing_df = warehouse[SCORES]
    jobs.upsert_agent_scores(warehouse)
    return merge(existing_df, warehouse.last_written(SCORES), SCORES.key)


MERGED_SCORES_SQL = f"""
WITH computed AS ({SCORE_CELLS_SQL})
SELECT *, 'kept' AS outcome FROM agent_category_scores ANTI JOIN computed USING (agent_id, category_id)
UNION ALL SELECT *, 'updated' FROM computed SEMI JOIN agent_category_scores USING (agent_id, category_id)
UNION ALL SELECT *, 'inserted' FROM computed ANTI JOIN agent_category_scores USING (agent_id, category_id)
"""


def class_score_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each agent's weighted score per class, and register the rollup and its inputs as SQL views."""
    views = jobs.register_views(TableFolder(spark, data_dir), [SCORES, CATEGORIES])
    return views["class_score_rollup"]


CLASS_SCORES_SQL = (
    f"SELECT * EXCLUDE (tickets) FROM ({_class_totals_sql('agent_category_scores')})"
)


def overall_score_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return overall scores and autofail counts ordered by agent, and register both rollups as SQL views."""
    views = jobs.register_views(TableFolder(spark, data_dir), [SCORES, CATEGORIES])
    return views["overall_score_rollup"].orderBy("agent_id")


OVERALL_SCORES_SQL = f"""
SELECT agent_id, overall_score, total_autofails, total_scored_n FROM ({standings_sql("agent_category_scores")})
"""


def class_scores_real_or_inherited(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the agent-by-class drill-down. Rows that inherit the overall score are flagged and have no sample size."""
    tables = TableFolder(spark, data_dir)
    return scoring.build_class_drilldown(
        tables[ROSTER], tables[SCORES], tables[CATEGORIES]
    )


CLASS_DRILLDOWN_SQL = f"""
SELECT agent_id, class_id, class_name, category_count IS NOT NULL AS is_real,
    CASE WHEN is_real THEN class_score ELSE overall_score END AS score, scored_n,
    coalesce(autofail_count, 0) AS autofail_count
FROM (
    SELECT agent_id,
        unnest((SELECT list(DISTINCT struct_pack(class_id, class_name)) FROM categories), recursive := true)
    FROM roster)
LEFT JOIN ({CLASS_SCORES_SQL}) USING (agent_id, class_id, class_name)
LEFT JOIN ({OVERALL_SCORES_SQL}) USING (agent_id)
"""


def gate_and_band_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mask unusable scores and return each score cell with its usability status and colour band."""
    return scoring.mask_and_band_scores(TableFolder(spark, data_dir)[SCORES])


GATED_SCORES_SQL = f"""
SELECT agent_id, category_id,
    CASE WHEN {sql.USABLE_CELL} THEN 'usable' WHEN autofail THEN 'autofail' WHEN n < 15 THEN 'thin' ELSE 'unjudged' END
        AS status,
    CASE WHEN {sql.USABLE_CELL} THEN accuracy_pct END AS usable_score, {sql.band("usable_score")} AS band
FROM agent_category_scores
"""


def agent_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count categories, autofails and tickets for each agent in the scores table, including those not on the roster."""
    return scoring.agent_coverage(TableFolder(spark, data_dir)[SCORES])


AGENT_COVERAGE_SQL = """
SELECT agent_id, count(*) AS categories_covered, count(*) FILTER (autofail) AS autofails, sum(n)::BIGINT AS tickets
FROM agent_category_scores GROUP BY agent_id
"""


def scoring_method_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show how weighting and the minimum sample size change each agent's score and rank versus an unweighted mean."""
    return scoring.compare_scoring_methods(TableFolder(spark, data_dir)[SCORES])


METHOD_COMPARISON_SQL = f"""
SELECT *, CASE WHEN plain_pct IS NOT NULL THEN rank() OVER (ORDER BY plain_pct DESC NULLS LAST) END AS plain_rank,
    CASE WHEN gated_pct IS NOT NULL THEN rank() OVER (ORDER BY gated_pct DESC NULLS LAST) END AS gated_rank
FROM (
    SELECT agent_id, {sql.mean("accuracy_pct", "1")} AS plain_pct, {sql.mean("accuracy_pct", "n")} AS weighted_pct,
        {sql.mean("accuracy_pct", "n", sql.USABLE_CELL)} AS gated_pct
    FROM agent_category_scores GROUP BY agent_id)
"""


def agents_for_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current agents who have handled tickets in each category."""
    tables = TableFolder(spark, data_dir)
    return scoring.get_agents_by_category(tables[ROSTER], tables[SCORES])


CATEGORY_AGENTS_SQL = """
SELECT category_id, agent_id, name, n, count(*) OVER (PARTITION BY category_id) AS category_agents
FROM agent_category_scores JOIN roster USING (agent_id)
"""


def instruction_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the categories where multiple current agents have low scores, with the affected agents."""
    tables = TableFolder(spark, data_dir)
    return alerts.instruction_alerts(alerts.low_cells(tables[SCORES], tables[ROSTER]))


INSTRUCTION_ALERTS_SQL = """
SELECT category_id, count(*) AS low_agents, list(struct_pack(agent_id, name, accuracy_pct) ORDER BY agent_id) AS agents
FROM agent_category_scores JOIN roster USING (agent_id)
WHERE n >= 15 AND accuracy_pct < 60 GROUP BY category_id HAVING count(*) >= 2
"""


def instruction_alert_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the alert messages shown beside a flagged category's article, one per affected agent."""
    tables = TableFolder(spark, data_dir)
    return alerts.build_alert_notices(
        alerts.low_cells(tables[SCORES], tables[ROSTER]), tables[CATEGORIES]
    )


ALERT_NOTICES_SQL = f"""
SELECT category_id, agent.agent_id, low_agents,
    coalesce(category_name, category_id) || ': ' || agent.name || ' (' || agent.accuracy_pct || '%) is one of '
        || low_agents || ' agents below 60% accuracy. Check the instruction first.' AS notice
FROM (SELECT *, unnest(agents) AS agent FROM ({INSTRUCTION_ALERTS_SQL})) LEFT JOIN categories USING (category_id)
"""
