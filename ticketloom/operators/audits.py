"""Read-only data quality checks on the warehouse, mostly targeting known failure modes in its metrics."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    inline,
    lit,
    struct,
)

from ticketloom import policy
from ticketloom.functions.text import blocked_term, has_leak, is_profane
from ticketloom.operators.alerts import low_cells
from ticketloom.operators.articles import is_filled, is_pending, worst_verdict
from ticketloom.operators.copilot import compute_answer_divergence
from ticketloom.operators.keyed import count_by, find_new_rows, with_count
from ticketloom.operators.labels import (
    backlog,
    choose_labels,
    get_classified_tickets,
    build_hint_proposals,
    get_latest_ids_per_category,
)
from ticketloom.operators.scoring import CELL_KEY, cell_volumes
from ticketloom.operators.snapshots import build_tickets_from_snapshots, with_valid_hint
from ticketloom.operators.taxonomy import filter_to_taxonomy, with_traffic


def compute_control_totals(
    snapshots: DataFrame,
    inquiries: DataFrame,
    classifications: DataFrame,
    categories: DataFrame,
    routes: DataFrame,
    articles: DataFrame,
    scores: DataFrame,
) -> DataFrame:
    """Compute control totals for post-run reconciliation, as ``metric`` and ``n``."""

    def aggregate_metrics(df: DataFrame, **metrics: Column) -> DataFrame:
        totals = df.agg(*[metric.alias(name) for name, metric in metrics.items()])
        return totals.unpivot([], list(metrics), "metric", "n")

    row_count = count("*")
    metric_dfs = [
        aggregate_metrics(
            snapshots, snapshots=row_count, staged_tickets=count_distinct("inquiry_id")
        ),
        aggregate_metrics(
            inquiries, inquiries=row_count, clients=count_distinct("client_name")
        ),
        aggregate_metrics(classifications, classifications=row_count),
        aggregate_metrics(backlog(inquiries, classifications), backlog=row_count),
        aggregate_metrics(categories, categories=row_count),
        aggregate_metrics(routes, routes=row_count),
        aggregate_metrics(
            articles,
            article_slots=row_count,
            filled_articles=count_if(is_filled()),
            pending_articles=count_if(is_pending()),
        ),
        aggregate_metrics(scores, score_cells=row_count),
    ]
    return reduce(lambda acc, df: acc.unionByName(df), metric_dfs)


def find_rejected_hints(snapshots: DataFrame, categories: DataFrame) -> DataFrame:
    """For each hint outside the taxonomy, count its snapshots, its tickets and those tickets with no valid hint."""
    hinted = snapshots.filter(col("category_hint").isNotNull())
    rejected = find_new_rows(
        hinted,
        categories.withColumnRenamed("category_id", "category_hint"),
        ["category_hint"],
    )
    valid_hint_counts = count_by(
        filter_to_taxonomy(hinted, categories, "category_hint"),
        "inquiry_id",
        "valid_hints",
    )
    return (
        count_by(rejected, ["inquiry_id", "category_hint"], "snapshots")
        .join(valid_hint_counts, "inquiry_id", "left")
        .groupBy("category_hint")
        .agg(
            F.sum("snapshots").alias("snapshots"),
            count("*").alias("tickets"),
            count_if(col("valid_hints").isNull()).alias("stranded_tickets"),
        )
    )


def count_label_changes(
    classifications: DataFrame, snapshots: DataFrame, categories: DataFrame
) -> DataFrame:
    """Count the stored labels that would change on reclassification, by old and new category."""
    old_col = "stored_category_id"
    new_col = "fresh_category_id"
    relabelled = choose_labels(
        build_hint_proposals(snapshots), categories
    ).withColumnRenamed("category_id", new_col)
    compared = classifications.withColumnRenamed("category_id", old_col).join(
        relabelled, "inquiry_id"
    )
    transitions = count_by(compared, [old_col, new_col], "tickets")
    # New labels are always valid categories, so the collected list is bounded by the taxonomy size.
    by_old_label = transitions.groupBy(old_col).agg(
        collect_list(struct(new_col, "tickets")).alias("moves"),
        F.sum("tickets").alias("compared"),
    )
    changes = by_old_label.select(old_col, inline("moves"), "compared").filter(
        col(old_col) != col(new_col)
    )
    return changes.withColumn("flip_share", col("tickets") / col("compared"))


def find_inflated_samples(
    snapshots: DataFrame, categories: DataFrame, min_sample: int = policy.MIN_SAMPLE
) -> DataFrame:
    """Count snapshots and tickets per cell, flagging cells where only the snapshot count reaches ``min_sample``."""
    snapshot_counts = cell_volumes(with_valid_hint(snapshots, categories), "naive_n")
    ticket_counts = cell_volumes(
        build_tickets_from_snapshots(snapshots, categories), "true_n"
    )
    false_pass = (col("naive_n") >= min_sample) & (col("true_n") < min_sample)
    return (
        snapshot_counts.join(ticket_counts, CELL_KEY, "full")
        .fillna(0)
        .withColumn("false_pass", false_pass)
    )


def find_profanity_leaks(
    inquiries: DataFrame, classifications: DataFrame, blocklist: str = policy.BLOCKLIST
) -> DataFrame:
    """Find stored tickets containing a blocked term and flag those that appear in the export or example lists."""
    text = col("topic_text")
    profane = inquiries.filter(is_profane(text, blocklist))
    labelled = get_classified_tickets(inquiries, classifications)
    examples = get_latest_ids_per_category(labelled, policy.CATEGORY_EXAMPLES).drop(
        "category_id"
    )
    return (
        profane.select("inquiry_id", blocked_term(text, blocklist).alias("term"))
        .join(classifications, "inquiry_id", "left")
        .join(examples, "inquiry_id", "left")
        .select(
            "inquiry_id",
            "term",
            "category_id",
            col("category_id").isNotNull().alias("exported"),
            col("example_no").isNotNull().alias("shown_as_example"),
        )
    )


def category_health(
    categories: DataFrame,
    articles: DataFrame,
    classifications: DataFrame,
    scores: DataFrame,
    roster: DataFrame,
    pairs: DataFrame,
) -> DataFrame:
    """Report traffic and health indicators per category. Large inputs are aggregated by category before joining."""
    divergence_counts = (
        compute_answer_divergence(pairs)
        .groupBy("category_id")
        .agg(count_if("diverged").alias("diverged_pairs"))
    )
    report = with_traffic(
        categories.join(articles, "category_id", "left"), classifications
    )
    report = with_count(report, low_cells(scores, roster), "category_id", "low_agents")
    return report.join(divergence_counts, "category_id", "left").select(
        "category_id",
        "traffic",
        "low_agents",
        (col("low_agents") >= policy.ALERT_MIN_AGENTS).alias("alert"),
        coalesce("diverged_pairs", lit(0)).alias("diverged_pairs"),
        has_leak(col("body")).alias("leaks"),
        worst_verdict(col("statements.verdict")).alias("legal_status"),
    )
