"""Agent metrics for the five scoring criteria: overall, per category and as a composite score.

An agent's metrics are stored as columns of a single row, so combining or exploding criteria is a narrow
transformation that needs no additional shuffle.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    collect_list,
    count,
    inline,
    lit,
    sort_array,
    struct,
    when,
)

from ticketloom import policy
from ticketloom.functions.scores import (
    band,
    cell_compliance,
    overall_compliance,
    divide_half_up,
    to_tenths,
    weighted_mean,
)
from ticketloom.operators.scoring import CELL_KEY
from ticketloom.operators.taxonomy import cross_join_scopes
from ticketloom.policy import Criterion

# Maps each criterion to its overall metric column in the output of aggregate_agent_metrics.
_OVERALL_COLUMNS = {
    "accuracy": "accuracy_pct",
    "instruction": "compliance_pct",
    "communication": "communication_pct",
    "speed": "speed_pct",
    "dataQuality": "data_quality_pct",
}


class _CriterionMetric(NamedTuple):
    """A criterion's value in a given scope, its sample size, and whether it comes from an agent-category cell."""

    criterion: Criterion
    pct: Column
    n: Column
    from_cell: Column


def aggregate_agent_metrics(roster: DataFrame, scores: DataFrame) -> DataFrame:
    """Join the roster to each agent's totals across all cells, including those below the minimum sample size.

    An accuracy of exactly 0.0 is treated as null.
    """
    totals = scores.groupBy("agent_id").agg(
        count("*").alias("categories_covered"),
        F.sum("n").alias("sample_total"),
        weighted_mean(col("accuracy_pct"), col("n")).alias("accuracy_pct"),
        bool_or("autofail").alias("autofail"),
        sort_array(collect_list(when(col("autofail"), col("category_id")))).alias(
            "autofail_categories"
        ),
    )
    accuracy = when(col("accuracy_pct") != 0, col("accuracy_pct"))
    return roster.join(totals, "agent_id", "left").select(
        *roster.columns,
        coalesce("categories_covered", lit(0)).alias("categories_covered"),
        coalesce("sample_total", lit(0)).alias("sample_total"),
        accuracy.alias("accuracy_pct"),
        overall_compliance(accuracy).alias("compliance_pct"),
        coalesce("autofail", lit(False)).alias("autofail"),
        coalesce("autofail_categories", array()).alias("autofail_categories"),
    )


def overall_pct(criterion: Criterion) -> Column:
    """Return a criterion's overall percentage column in the output of :func:`aggregate_agent_metrics`."""
    return col(_OVERALL_COLUMNS[criterion.id])


def cell_pct(criterion: Criterion, accuracy: Column) -> Column:
    """Return a scoped criterion's percentage for a cell with the given accuracy."""
    return cell_compliance(accuracy) if criterion.derived else accuracy


def _overall_metric(criterion: Criterion) -> _CriterionMetric:
    return _CriterionMetric(
        criterion, overall_pct(criterion), col("sample_total"), lit(False)
    )


def _category_metric(criterion: Criterion) -> _CriterionMetric:
    """Return a criterion's metric for a row of :func:`_build_agent_category_grid`.

    For scoped criteria, an existing cell overrides the overall metric even with a small sample or null accuracy.
    """
    overall = _overall_metric(criterion)
    cell = col("cell")
    if not criterion.scoped:
        return overall
    pct = when(cell.isNotNull(), cell_pct(criterion, cell["accuracy_pct"])).otherwise(
        overall.pct
    )
    return _CriterionMetric(
        criterion, pct, coalesce(cell["n"], overall.n), cell.isNotNull()
    )


def _build_agent_category_grid(
    roster: DataFrame, scores: DataFrame, categories: DataFrame
) -> DataFrame:
    """Cross-join agent metrics with categories, adding each pair's ``cell`` (null if absent) and ``autofail`` flag."""
    agents = aggregate_agent_metrics(roster, scores).select(
        "agent_id", "sample_total", *_OVERALL_COLUMNS.values()
    )
    cells = scores.select(
        *CELL_KEY, struct("accuracy_pct", "n").alias("cell"), "autofail"
    )
    grid = cross_join_scopes(agents, categories.select("category_id"))
    return grid.join(cells, CELL_KEY, "left").fillna(False, ["autofail"])


def _with_composite_score(
    df: DataFrame, metrics: Sequence[_CriterionMetric], min_sample: int
) -> DataFrame:
    """Add ``criteria_used`` and ``score``, renormalizing the weights over the criteria that have enough data."""
    criteria_used = weighted_sum = total_weight = lit(0)
    for metric in metrics:
        is_usable = metric.pct.isNotNull() & (metric.n >= min_sample)
        criteria_used += is_usable.cast("int")
        weighted_sum += when(
            is_usable, to_tenths(metric.pct) * metric.criterion.weight_pct
        ).otherwise(0)
        total_weight += when(is_usable, metric.criterion.weight_pct).otherwise(0)
    totals = df.withColumns(
        {
            "criteria_used": criteria_used,
            "points": weighted_sum,
            "weights": total_weight,
        }
    )
    score = divide_half_up(col("points"), col("weights") * 10).cast("int")
    return totals.withColumn("score", when(~col("autofail"), score))


def composite_scores(
    roster: DataFrame,
    scores: DataFrame,
    criteria: Sequence[Criterion] = policy.CRITERIA,
    min_sample: int = policy.MIN_SAMPLE,
) -> DataFrame:
    """Compute a composite score per rostered agent. An autofail in any category makes the score null."""
    metrics = [_overall_metric(criterion) for criterion in criteria]
    return _with_composite_score(
        aggregate_agent_metrics(roster, scores), metrics, min_sample
    ).select(
        "agent_id",
        "sample_total",
        "criteria_used",
        "autofail",
        "score",
        band(col("score")).alias("band"),
    )


def compute_composite_by_category(
    roster: DataFrame,
    scores: DataFrame,
    categories: DataFrame,
    criteria: Sequence[Criterion] = policy.CRITERIA,
    min_sample: int = policy.MIN_SAMPLE,
) -> DataFrame:
    """Compute a composite score per rostered agent and category. An autofail makes only that category's score null."""
    metrics = [_category_metric(criterion) for criterion in criteria]
    return _with_composite_score(
        _build_agent_category_grid(roster, scores, categories), metrics, min_sample
    ).select(*CELL_KEY, col("cell").isNotNull().alias("is_real"), "autofail", "score")


def _explode_metrics(
    metrics: Sequence[_CriterionMetric], scoped_basis: str, min_sample: int
) -> Column:
    """Explode to one row per metric. Below ``min_sample``, overall values are null; cell values are only flagged."""
    metric_structs = []
    for criterion, pct, n, from_cell in metrics:
        below_min_sample = n < min_sample
        shown_pct = when(from_cell | ~below_min_sample, pct)
        basis = (
            when(from_cell, "category")
            .when(below_min_sample, "insufficient")
            .otherwise(scoped_basis if criterion.scoped else "behavioural")
        )
        metric_structs.append(
            struct(
                lit(criterion.id).alias("criterion_id"),
                shown_pct.alias("shown_pct"),
                n.alias("n"),
                basis.alias("basis"),
                band(shown_pct).alias("band"),
                (col("autofail") & lit(criterion.can_autofail)).alias("autofail"),
                below_min_sample.alias("below_min_sample"),
            )
        )
    return inline(array(*metric_structs))


def compute_criterion_breakdown(
    roster: DataFrame,
    scores: DataFrame,
    categories: DataFrame,
    criteria: Sequence[Criterion] = policy.CRITERIA,
    min_sample: int = policy.MIN_SAMPLE,
) -> DataFrame:
    """Compute the displayed percentage, sample size and basis for each agent, category and criterion."""
    metrics = [_category_metric(criterion) for criterion in criteria]
    return _build_agent_category_grid(roster, scores, categories).select(
        *CELL_KEY, _explode_metrics(metrics, "inherited", min_sample)
    )


def compute_overall_breakdown(
    roster: DataFrame,
    scores: DataFrame,
    criteria: Sequence[Criterion] = policy.CRITERIA,
    min_sample: int = policy.MIN_SAMPLE,
) -> DataFrame:
    """Like :func:`compute_criterion_breakdown`, but aggregated across categories to one row per agent and criterion."""
    metrics = [_overall_metric(criterion) for criterion in criteria]
    return aggregate_agent_metrics(roster, scores).select(
        "agent_id", _explode_metrics(metrics, "overall", min_sample)
    )
