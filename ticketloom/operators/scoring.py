"""Agent scores, aggregated from cells. A cell is one ``(agent_id, category_id)`` pair.

Four rules apply throughout. Means are weighted by ticket count. Cells below the minimum sample size have
no score. A critical failure (an autofail) excludes only the cell it occurred in. An inherited score is
flagged as inherited.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, when

from ticketloom import policy
from ticketloom.functions.scores import band, weighted_mean
from ticketloom.operators.keyed import count_by, latest_per_key
from ticketloom.operators.ordering import rank_by_percentage
from ticketloom.operators.taxonomy import cross_join_scopes
from ticketloom.scratch import materialize

CELL_KEY = ["agent_id", "category_id"]
CLASS_COLUMNS = ["class_id", "class_name"]


def _has_cell_key() -> Column:
    return col("agent_id").isNotNull() & col("category_id").isNotNull()


def cell_volumes(tickets: DataFrame, count_col: str = "n") -> DataFrame:
    """Count tickets per cell, excluding tickets with a null agent or category."""
    return count_by(tickets.filter(_has_cell_key()), CELL_KEY, count_col)


def get_latest_judgments(judgments: DataFrame) -> DataFrame:
    """Return each cell's latest judgment, with null accuracy for autofails. Also supports streaming input."""
    latest = latest_per_key(
        judgments.filter(_has_cell_key()), CELL_KEY, ["judged_at", "judgment_id"]
    )
    autofail = coalesce("autofail", lit(False))
    return latest.select(
        *CELL_KEY,
        when(~autofail, col("accuracy_pct")).alias("accuracy_pct"),
        autofail.alias("autofail"),
    )


def score_cells(tickets: DataFrame, judgments: DataFrame) -> DataFrame:
    """Count labelled ``tickets`` per cell and join each cell's latest judgment, if any."""
    cells = cell_volumes(tickets).join(
        get_latest_judgments(judgments), CELL_KEY, "left"
    )
    return cells.select(
        *CELL_KEY,
        "accuracy_pct",
        "n",
        coalesce("autofail", lit(False)).alias("autofail"),
    )


def usable_score(min_sample: int = policy.MIN_SAMPLE) -> Column:
    """Return a cell's accuracy if it meets ``min_sample`` and is not an autofail, otherwise null."""
    return when((col("n") >= min_sample) & ~col("autofail"), col("accuracy_pct"))


def filter_usable_cells(
    scores: DataFrame, min_sample: int = policy.MIN_SAMPLE
) -> DataFrame:
    """Return the cells that have a :func:`usable_score`."""
    return scores.filter(
        (col("n") >= min_sample) & ~col("autofail") & col("accuracy_pct").isNotNull()
    )


def mask_and_band_scores(
    scores: DataFrame, min_sample: int = policy.MIN_SAMPLE
) -> DataFrame:
    """Return each cell's score (null if unusable), a ``status`` giving the reason, and its colour band."""
    status = (
        when(col("autofail"), "autofail")
        .when(col("n") < min_sample, "thin")
        .when(col("accuracy_pct").isNull(), "unjudged")
        .otherwise("usable")
    )
    masked_score = usable_score(min_sample)
    return scores.select(
        *CELL_KEY,
        status.alias("status"),
        masked_score.alias("usable_score"),
        band(masked_score).alias("band"),
    )


def agent_coverage(scores: DataFrame) -> DataFrame:
    """Count the categories covered, autofails and tickets per agent."""
    return scores.groupBy("agent_id").agg(
        count("*").alias("categories_covered"),
        count_if("autofail").alias("autofails"),
        F.sum("n").alias("tickets"),
    )


def _aggregate_class_totals(
    scores: DataFrame, categories: DataFrame, min_sample: int
) -> DataFrame:
    score = usable_score(min_sample)
    return (
        scores.join(categories, "category_id")
        .groupBy("agent_id", *CLASS_COLUMNS)
        .agg(
            count("*").alias("category_count"),
            count_if("autofail").alias("autofail_count"),
            F.sum(when(score.isNotNull(), col("n"))).alias("scored_n"),
            weighted_mean(score, col("n")).alias("class_score"),
            F.sum("n").alias("tickets"),
        )
    )


def compute_class_rollup(
    scores: DataFrame, categories: DataFrame, min_sample: int = policy.MIN_SAMPLE
) -> DataFrame:
    """Compute each agent's score per class. A class with no usable cell is kept, with a null score and sample size."""
    return _aggregate_class_totals(scores, categories, min_sample).drop("tickets")


def compute_overall_rollup(class_scores: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Compute each agent's overall score as the weighted mean of their displayed (already rounded) class scores."""
    return class_scores.groupBy("agent_id").agg(
        weighted_mean(col("class_score"), col("scored_n")).alias("overall_score"),
        F.sum("autofail_count").alias("total_autofails"),
        F.sum("scored_n").alias("total_scored_n"),
        *extra_aggs,
    )


def compute_agent_standings(
    scores: DataFrame, categories: DataFrame, min_sample: int = policy.MIN_SAMPLE
) -> DataFrame:
    """Return :func:`compute_overall_rollup` with each agent's total ``tickets``, including unscored ones."""
    return compute_overall_rollup(
        _aggregate_class_totals(scores, categories, min_sample),
        F.sum("tickets").alias("tickets"),
    )


def build_class_drilldown(
    roster: DataFrame,
    scores: DataFrame,
    categories: DataFrame,
    min_sample: int = policy.MIN_SAMPLE,
) -> DataFrame:
    """Build a row per rostered agent and class. Rows with no cells inherit the overall score but no sample size."""
    class_scores = compute_class_rollup(scores, categories, min_sample)
    agents = roster.join(
        compute_overall_rollup(class_scores), "agent_id", "left"
    ).select("agent_id", "overall_score")
    agent_classes = cross_join_scopes(
        agents, categories.select(*CLASS_COLUMNS).distinct()
    )
    has_cells = col("category_count").isNotNull()
    return agent_classes.join(
        class_scores, ["agent_id", *CLASS_COLUMNS], "left"
    ).select(
        "agent_id",
        *CLASS_COLUMNS,
        has_cells.alias("is_real"),
        when(has_cells, col("class_score"))
        .otherwise(col("overall_score"))
        .alias("score"),
        "scored_n",
        coalesce("autofail_count", lit(0)).alias("autofail_count"),
    )


def compare_scoring_methods(
    scores: DataFrame, min_sample: int = policy.MIN_SAMPLE
) -> DataFrame:
    """Compute each agent's plain, weighted and gated mean accuracy, and rank agents by the plain and gated means."""
    accuracy = col("accuracy_pct")
    ticket_count = col("n")
    means = scores.groupBy("agent_id").agg(
        weighted_mean(accuracy, lit(1)).alias("plain_pct"),
        weighted_mean(accuracy, ticket_count).alias("weighted_pct"),
        weighted_mean(usable_score(min_sample), ticket_count).alias("gated_pct"),
    )
    ranked = rank_by_percentage(materialize(means), "plain_pct", "plain_rank")
    return rank_by_percentage(ranked, "gated_pct", "gated_rank")


def get_rostered_cells(scores: DataFrame, roster: DataFrame) -> DataFrame:
    """Return the cells of rostered agents, with the agent's ``name``."""
    return scores.join(roster.select("agent_id", "name"), "agent_id")


def get_agents_by_category(roster: DataFrame, scores: DataFrame) -> DataFrame:
    """Return the rostered agents with a cell in each category, regardless of sample size, and their count."""
    cells = get_rostered_cells(scores, roster).select(
        "category_id", "agent_id", "name", "n"
    )
    return cells.join(
        materialize(count_by(cells, "category_id", "category_agents")), "category_id"
    )
