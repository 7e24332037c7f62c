"""Queries on the five criteria that make up an agent's composite score."""

from pyspark.sql import DataFrame, SparkSession

from ticketloom.operators import criteria
from ticketloom.queries import shared_sql as sql
from ticketloom.sources.tables import CATEGORIES, ROSTER, SCORES, TableFolder


def agent_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each rostered agent's coverage, volume, accuracy, derived compliance and critical failures.

    No minimum sample size is applied to accuracy.
    """
    tables = TableFolder(spark, data_dir)
    metrics = criteria.aggregate_agent_metrics(tables[ROSTER], tables[SCORES])
    return metrics.drop("communication_pct", "speed_pct", "data_quality_pct")


AGENT_SUMMARY_SQL = f"""
SELECT agent_id, name, role, categories_covered, sample_total, accuracy AS accuracy_pct,
    CASE WHEN accuracy < 58 THEN 50 ELSE floor(accuracy) - 8 END::DECIMAL(4,1) AS compliance_pct,
    len(autofail_categories) > 0 AS autofail, autofail_categories
FROM (
    SELECT agent_id, name, role, count(n) AS categories_covered, coalesce(sum(n), 0)::BIGINT AS sample_total,
        nullif({sql.mean("accuracy_pct", "n")}, 0) AS accuracy,
        coalesce(list(category_id ORDER BY category_id) FILTER (autofail), []) AS autofail_categories
    FROM roster LEFT JOIN agent_category_scores USING (agent_id) GROUP BY agent_id, name, role)
"""

# Overall metrics have one row per rostered agent and criterion; cell metrics, per agent, category and scoped criterion.
OVERALL_METRICS_SQL = f"""
SELECT agent_id, unnest(['accuracy', 'instruction', 'communication', 'speed', 'dataQuality']) AS criterion_id,
    unnest([35, 25, 20, 10, 10]) AS weight,
    unnest([accuracy_pct, compliance_pct, communication_pct, speed_pct, data_quality_pct]) AS pct,
    sample_total AS n, autofail, autofail_categories
FROM ({AGENT_SUMMARY_SQL}) JOIN roster USING (agent_id)
"""
CELL_METRICS_SQL = """
SELECT agent_id, category_id, unnest(['accuracy', 'instruction']) AS criterion_id,
    unnest([accuracy_pct, CASE WHEN accuracy_pct < 53 THEN 45 ELSE accuracy_pct - 8 END])::DECIMAL(4,1) AS pct,
    n, autofail
FROM agent_category_scores
"""
_RESOLVED_METRICS_SQL = f"""
SELECT agent_id, category_id, criterion_id, weight, cell.n IS NOT NULL AS is_real,
    CASE WHEN is_real THEN cell.pct ELSE overall.pct END AS pct, coalesce(cell.n, overall.n) AS n,
    coalesce(cell.autofail, false) AS autofail
FROM (
    SELECT *, unnest((SELECT list(category_id) FROM categories)) AS category_id FROM ({OVERALL_METRICS_SQL})
) overall LEFT JOIN ({CELL_METRICS_SQL}) cell USING (agent_id, category_id, criterion_id)
"""

_USABLE_METRIC_FILTER = "FILTER (pct IS NOT NULL AND n >= 15)"
_COMPOSITE = f"""CASE WHEN NOT bool_or(autofail) THEN
    {sql.rounded(f"sum((pct * 10)::BIGINT * weight) {_USABLE_METRIC_FILTER}", f"sum(10 * weight) {_USABLE_METRIC_FILTER}")}::INTEGER END"""


def composite_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each rostered agent's composite score from the weighted criteria that have enough data."""
    tables = TableFolder(spark, data_dir)
    return criteria.composite_scores(tables[ROSTER], tables[SCORES])


COMPOSITE_SCORES_SQL = f"""
SELECT *, {sql.band("score")} AS band FROM (
    SELECT agent_id, max(n) AS sample_total, (count(*) {_USABLE_METRIC_FILTER})::INTEGER AS criteria_used,
        bool_or(autofail) AS autofail, {_COMPOSITE} AS score
    FROM ({OVERALL_METRICS_SQL}) GROUP BY agent_id)
"""


def composite_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the composite score per rostered agent and category, flagging fallbacks to overall metrics."""
    tables = TableFolder(spark, data_dir)
    return criteria.compute_composite_by_category(
        tables[ROSTER], tables[SCORES], tables[CATEGORIES]
    )


CATEGORY_COMPOSITES_SQL = f"""
SELECT agent_id, category_id, bool_or(is_real) AS is_real, bool_or(autofail) AS autofail, {_COMPOSITE} AS score
FROM ({_RESOLVED_METRICS_SQL}) GROUP BY agent_id, category_id
"""


def criterion_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the display value per agent, category and criterion.

    ``basis`` indicates whether the value is category-specific, inherited or behavioural, or has insufficient data.
    """
    tables = TableFolder(spark, data_dir)
    return criteria.compute_criterion_breakdown(
        tables[ROSTER], tables[SCORES], tables[CATEGORIES]
    )


CRITERION_BREAKDOWN_SQL = f"""
SELECT agent_id, category_id, criterion_id, CASE WHEN is_real OR n >= 15 THEN pct END AS shown_pct, n,
    CASE WHEN is_real THEN 'category' WHEN n < 15 THEN 'insufficient'
        WHEN criterion_id IN ('accuracy', 'instruction') THEN 'inherited' ELSE 'behavioural' END AS basis,
    {sql.band("shown_pct")} AS band, autofail AND criterion_id = 'accuracy' AS autofail, n < 15 AS below_min_sample
FROM ({_RESOLVED_METRICS_SQL})
"""


def overall_criterion_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the display value per agent and criterion across all categories, or flag an insufficient sample."""
    tables = TableFolder(spark, data_dir)
    return criteria.compute_overall_breakdown(tables[ROSTER], tables[SCORES])


OVERALL_BREAKDOWN_SQL = f"""
SELECT agent_id, criterion_id, CASE WHEN n >= 15 THEN pct END AS shown_pct, n,
    CASE WHEN n < 15 THEN 'insufficient' WHEN criterion_id IN ('accuracy', 'instruction') THEN 'overall'
        ELSE 'behavioural' END AS basis,
    {sql.band("shown_pct")} AS band, autofail AND criterion_id = 'accuracy' AS autofail, n < 15 AS below_min_sample
FROM ({OVERALL_METRICS_SQL})
"""
