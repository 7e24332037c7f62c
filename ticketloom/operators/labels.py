"""Labelling tickets within the closed taxonomy, and the backlog of unlabelled tickets."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    desc,
    explode,
    lit,
    map_from_entries,
    sort_array,
    struct,
    try_element_at,
    when,
)

from ticketloom import policy
from ticketloom.functions.text import build_whole_word_pattern, first_matching_label
from ticketloom.operators.joins import is_hot, prefilter_for_join
from ticketloom.operators.keyed import (
    count_by,
    latest_per_key,
    find_new_rows,
    fill_missing_labels,
)
from ticketloom.operators.ordering import top_per_group
from ticketloom.operators.sizing import (
    fits_broadcast,
    fits_one_task,
    repartition_before_expansion,
)
from ticketloom.operators.snapshots import capture_order
from ticketloom.operators.taxonomy import filter_to_taxonomy
from ticketloom.scratch import materialize


def backlog(inquiries: DataFrame, classifications: DataFrame) -> DataFrame:
    """Return the tickets without a label."""
    return find_new_rows(inquiries, classifications, ["inquiry_id"])


def get_classified_tickets(
    inquiries: DataFrame, classifications: DataFrame
) -> DataFrame:
    """Join tickets to their labels, dropping unlabelled tickets."""
    return inquiries.join(classifications, "inquiry_id")


def with_labels(inquiries: DataFrame, classifications: DataFrame) -> DataFrame:
    """Add each ticket's ``category_id``, which is null for backlog tickets."""
    labels = prefilter_for_join(
        classifications.select("inquiry_id", "category_id"), inquiries, ["inquiry_id"]
    )
    return inquiries.join(labels, "inquiry_id", "left")


def build_hint_proposals(snapshots: DataFrame) -> DataFrame:
    """Convert snapshot hints to proposals for :func:`choose_labels`, preferring newer snapshots."""
    return snapshots.select(
        "inquiry_id",
        col("category_hint").alias("category_id"),
        capture_order().alias("preference"),
    )


def choose_labels(
    proposals: DataFrame,
    categories: DataFrame,
    only_for: DataFrame | None = None,
    most_per_ticket: int | None = None,
) -> DataFrame:
    """Select one label per ticket from ``(inquiry_id, category_id)`` proposals, regardless of their source.

    Proposals outside the taxonomy are dropped first, so they never outrank a valid one. The rest are ranked
    by highest ``preference``, if that column exists, and then by highest category id. If ``only_for`` is
    given, proposals are filtered to its ticket ids before ranking.
    ``most_per_ticket`` is an optional upper bound on proposals per ticket, used to skip hot-key detection.
    """
    order_by = ["preference"] if "preference" in proposals.columns else []
    valid = filter_to_taxonomy(
        proposals.select("inquiry_id", "category_id", *order_by), categories
    )

    def select_top_proposals(
        candidates: DataFrame, tickets: DataFrame | None
    ) -> DataFrame:
        candidates = (
            candidates if tickets is None else candidates.join(tickets, "inquiry_id")
        )
        return latest_per_key(
            candidates, ["inquiry_id"], [*order_by, "category_id"]
        ).select("inquiry_id", "category_id")

    if only_for is None or fits_broadcast(only_for):
        return select_top_proposals(valid, only_for)
    # The join and the aggregation share one shuffle. The few hot tickets are pre-aggregated before their own shuffle.
    is_hot_ticket = is_hot(valid, "inquiry_id", most_rows=most_per_ticket)
    non_skewed = valid.filter(~is_hot_ticket)
    if not fits_one_task(non_skewed):
        # Proposals expand to several times their shuffle size while they are sorted for the join.
        non_skewed = repartition_before_expansion(non_skewed, "inquiry_id")
    return select_top_proposals(non_skewed, only_for).unionByName(
        select_top_proposals(
            valid.filter(is_hot_ticket), broadcast(only_for.filter(is_hot_ticket))
        )
    )


def with_hints(tickets: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Add ``hints``: the sorted, distinct hints in each ticket's snapshots, including invalid ones."""
    hinted_snapshots = snapshots.filter(col("category_hint").isNotNull())
    hints = hinted_snapshots.groupBy("inquiry_id").agg(
        sort_array(collect_set("category_hint")).alias("hints")
    )
    return tickets.join(hints, "inquiry_id", "left").withColumn(
        "hints", coalesce("hints", array())
    )


def with_unanimous_hint(tickets: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Add ``hint``: the ticket's snapshot hint if all of its non-null hints are equal, otherwise null."""
    min_hint = F.min("category_hint")
    max_hint = F.max("category_hint")
    hinted_snapshots = snapshots.filter(col("category_hint").isNotNull())
    hints = hinted_snapshots.groupBy("inquiry_id").agg(
        when(min_hint == max_hint, min_hint).alias("hint")
    )
    return tickets.join(hints, "inquiry_id", "left")


def _matched_rule(rules: Sequence[policy.PromotionRule]) -> Column:
    return first_matching_label(
        col("topic_text"), [(rule.category_id, rule.pattern) for rule in rules]
    )


def apply_rules(
    tickets: DataFrame, rules: Sequence[policy.PromotionRule] = policy.PROMOTION_RULES
) -> DataFrame:
    """Add the ``category_id`` of the first rule that matches each ticket's text, or null."""
    return tickets.withColumn("category_id", _matched_rule(rules))


def with_labels_or_rules(
    inquiries: DataFrame,
    classifications: DataFrame,
    rules: Sequence[policy.PromotionRule] = policy.PROMOTION_RULES,
) -> DataFrame:
    """Add ``category_id`` from each ticket's label, falling back to :func:`apply_rules` if it is ``in_backlog``."""
    labels = classifications.select(
        "inquiry_id", "category_id", lit(False).alias("in_backlog")
    )
    joined = inquiries.join(labels, "inquiry_id", "left").fillna(True, ["in_backlog"])
    category = when(col("in_backlog"), _matched_rule(rules)).otherwise(
        col("category_id")
    )
    return joined.withColumn("category_id", category)


def rule_totals(rule_results: DataFrame) -> DataFrame:
    """Return the ticket count and latest ``opened_at`` per ``outcome`` of :func:`apply_rules`."""
    outcome = coalesce("category_id", lit(policy.UNCATEGORIZED)).alias("outcome")
    return rule_results.groupBy(outcome).agg(
        count("*").alias("tickets"), F.max("opened_at").alias("last_opened_at")
    )


def fill_missing_rule_totals(
    totals: DataFrame, rules: Sequence[policy.PromotionRule] = policy.PROMOTION_RULES
) -> DataFrame:
    """Add zero-count rows for the outcomes missing from :func:`rule_totals`."""
    return fill_missing_labels(
        totals, "outcome", [*(rule.category_id for rule in rules), policy.UNCATEGORIZED]
    )


def backlog_digest(
    tickets: DataFrame, themes: Mapping[str, Sequence[str]] = policy.BACKLOG_THEMES
) -> DataFrame:
    """Count tickets per keyword theme (``other`` if none matches), with the backlog total on every row."""
    patterns = [
        (theme, build_whole_word_pattern(keywords))
        for theme, keywords in themes.items()
    ]
    theme = coalesce(first_matching_label(col("topic_text"), patterns), lit("other"))
    counts = count_by(tickets.select(theme.alias("theme")), "theme", "tickets")
    theme_names = list(dict.fromkeys([*themes, "other"]))
    totals = counts.agg(
        F.sum("tickets").alias("backlog_total"),
        map_from_entries(collect_list(struct("theme", "tickets"))).alias("by_theme"),
    )
    exploded = totals.withColumn("theme", explode(lit(theme_names)))
    return exploded.select(
        "theme", try_element_at("by_theme", "theme").alias("tickets"), "backlog_total"
    ).fillna(0)


def get_latest_ids_per_category(labelled_tickets: DataFrame, k: int) -> DataFrame:
    """Return the ids of each category's ``k`` latest tickets, with their rank as ``example_no``."""
    candidates = labelled_tickets.filter(col("category_id").isNotNull()).select(
        "category_id", "inquiry_id", "opened_at"
    )
    latest = top_per_group(
        candidates, ["category_id"], [desc("opened_at"), "inquiry_id"], k, "example_no"
    )
    return latest.select("category_id", "example_no", "inquiry_id")


def get_recent_examples(
    inquiries: DataFrame, labelled_tickets: DataFrame, k: int = policy.CATEGORY_EXAMPLES
) -> DataFrame:
    """Return each category's ``k`` latest tickets. Their ids are selected first to avoid shuffling text."""
    latest_ids = materialize(get_latest_ids_per_category(labelled_tickets, k))
    return latest_ids.join(inquiries, "inquiry_id").select(
        "category_id", "example_no", *inquiries.columns
    )
