"""Category alerts. Low scores from several agents in one category suggest a problem with its instruction."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    format_string,
    sort_array,
    struct,
)

from ticketloom import policy
from ticketloom.operators.joins import salted_join
from ticketloom.operators.keyed import count_by
from ticketloom.operators.scoring import get_rostered_cells
from ticketloom.scratch import materialize


def low_cells(
    scores: DataFrame,
    roster: DataFrame,
    below: float = policy.ALERT_THRESHOLD,
    min_sample: int = policy.MIN_SAMPLE,
) -> DataFrame:
    """Return current agents' category scores with at least ``min_sample`` tickets and accuracy under ``below``."""
    return get_rostered_cells(
        scores.filter((col("n") >= min_sample) & (col("accuracy_pct") < below)), roster
    )


def instruction_alerts(
    low_scores: DataFrame, min_agents: int = policy.ALERT_MIN_AGENTS
) -> DataFrame:
    """Return one row per category with at least ``min_agents`` :func:`low_cells`, listing the affected agents."""
    agents = sort_array(collect_list(struct("agent_id", "name", "accuracy_pct")))
    alerts = low_scores.groupBy("category_id").agg(
        count("*").alias("low_agents"), agents.alias("agents")
    )
    return alerts.filter(col("low_agents") >= min_agents)


def build_alert_notices(
    low_scores: DataFrame,
    categories: DataFrame,
    below: float = policy.ALERT_THRESHOLD,
    min_agents: int = policy.ALERT_MIN_AGENTS,
) -> DataFrame:
    """Build a notice to the category's editor for each agent in each alert, from the output of :func:`low_cells`."""
    alerts = count_by(low_scores, "category_id", "low_agents").filter(
        col("low_agents") >= min_agents
    )
    alerts_with_names = materialize(
        alerts.join(
            categories.select("category_id", "category_name"), "category_id", "left"
        )
    )
    notice = format_string(
        f"%s: %s (%s%%) is one of %d agents below {below}%% accuracy. Check the instruction first.",
        coalesce("category_name", "category_id"),
        "name",
        "accuracy_pct",
        "low_agents",
    )
    affected_agents = salted_join(
        low_scores, alerts_with_names, "category_id", "agent_id"
    )
    return affected_agents.select(
        "category_id", "agent_id", "low_agents", notice.alias("notice")
    )
