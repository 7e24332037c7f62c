"""Jobs that label tickets. Labels are immutable once written, so reruns cannot cause metrics to drift."""

from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_distinct

from ticketloom import policy
from ticketloom.functions.times import timestamp_ntz_literal
from ticketloom.operators import labels
from ticketloom.operators.articles import build_placeholder_articles
from ticketloom.operators.taxonomy import (
    compute_class_distribution,
    build_default_routes,
)
from ticketloom.plans.job import Metrics, job
from ticketloom.scratch import create_literal_table, materialize
from ticketloom.session import run_concurrently
from ticketloom.sources.tables import (
    ARTICLES,
    CATEGORIES,
    CLASSIFICATIONS,
    INQUIRIES,
    LABELLED_TICKETS,
    PROMPT_ROUTES,
    SNAPSHOTS,
    TableFolder,
)
from ticketloom.sources.warehouse import Warehouse, WriteResult

# Takes the unlabelled tickets and returns proposals in the schema ``labels.choose_labels`` expects.
LabelSource = Callable[[DataFrame], DataFrame]

# The materialized join as written by the promotion job. Other readers do not see ``in_backlog``.
_PROMOTED_TICKETS = replace(
    LABELLED_TICKETS, ddl=f"{LABELLED_TICKETS.ddl}, in_backlog boolean"
)


def get_current_backlog(store: Warehouse | TableFolder) -> DataFrame:
    """Return the stored tickets that have no label."""
    return labels.backlog(store[INQUIRIES], store[CLASSIFICATIONS])


def labelled_tickets(warehouse: Warehouse) -> DataFrame:
    """Return tickets left-joined to their labels, reusing the materialized join if neither table has changed."""
    if warehouse.is_current(LABELLED_TICKETS, INQUIRIES, CLASSIFICATIONS):
        return warehouse[LABELLED_TICKETS]
    return LABELLED_TICKETS.conform(
        labels.with_labels(warehouse[INQUIRIES], warehouse[CLASSIFICATIONS])
    )


@job
def join_tickets_to_labels(warehouse: Warehouse) -> Metrics:
    """Materialize the ticket-label join for reuse by scores, profiles, exports and scorecards."""
    if warehouse.is_current(LABELLED_TICKETS, INQUIRIES, CLASSIFICATIONS):
        return {
            "tickets": warehouse.measured(LABELLED_TICKETS).get("rows")
            or warehouse[LABELLED_TICKETS].count()
        }
    return {
        "tickets": warehouse.derive(
            LABELLED_TICKETS, labelled_tickets, INQUIRIES, CLASSIFICATIONS
        ).count
    }


def insert_labels(
    warehouse: Warehouse,
    proposals: DataFrame,
    run_time: datetime,
    most_per_ticket: int | None = None,
) -> WriteResult:
    """Insert the best valid proposal for each loaded ticket that is still unlabelled."""
    backlog_ids = get_current_backlog(warehouse).select("inquiry_id")
    # Until labels exist, the backlog is a plain scan of the tickets and is not worth materializing.
    if warehouse[CLASSIFICATIONS].inputFiles():
        backlog_ids = materialize(backlog_ids)
    new_labels = labels.choose_labels(
        proposals,
        warehouse[CATEGORIES],
        only_for=backlog_ids,
        most_per_ticket=most_per_ticket,
    )
    return warehouse.append(
        CLASSIFICATIONS,
        new_labels.withColumn("classified_at", timestamp_ntz_literal(run_time)),
    )


@job
def classify_new_inquiries(
    warehouse: Warehouse, run_time: datetime, source: LabelSource | None = None
) -> Metrics:
    """Label the backlog from snapshot hints or a custom ``source``, accepting only categories in the taxonomy."""
    max_per_ticket = (
        None if source else warehouse.measured(SNAPSHOTS).get("most_per_ticket")
    )
    proposals = (
        source(get_current_backlog(warehouse))
        if source
        else labels.build_hint_proposals(warehouse[SNAPSHOTS])
    )
    inserted = insert_labels(warehouse, proposals, run_time, max_per_ticket)
    warehouse.write_report(
        "tickets_per_class",
        compute_class_distribution(warehouse[CATEGORIES], warehouse[CLASSIFICATIONS]),
    )
    return {"labelled": inserted.count}


def add_promoted_categories(
    warehouse: Warehouse, rules: Sequence[policy.PromotionRule], run_time: datetime
) -> int:
    """Insert any missing categories for ``rules``, then any missing prompt routes and placeholder articles."""
    rows_by_category = {
        rule.category_id: (
            rule.category_id,
            rule.class_id,
            rule.class_name,
            rule.category_name,
            True,
        )
        for rule in rules
    }
    categories = create_literal_table(
        warehouse.spark, rows_by_category.values(), CATEGORIES.schema
    )
    inserted = warehouse.insert_missing(CATEGORIES, categories)
    placeholders = build_placeholder_articles(
        categories, run_time, policy.PROMOTED_BODY, policy.PROMOTION_AUTHOR
    )
    run_concurrently(
        warehouse.spark,
        lambda: warehouse.insert_missing(
            PROMPT_ROUTES, build_default_routes(categories)
        ),
        lambda: warehouse.insert_missing(ARTICLES, placeholders),
    )
    return inserted.count


@job
def promote_backlog_categories(
    warehouse: Warehouse,
    run_time: datetime,
    rules: Sequence[policy.PromotionRule] = policy.PROMOTION_RULES,
    keep_join: bool = False,
) -> Metrics:
    """Create each rule's category and label the matching backlog tickets. Unmatched tickets stay unlabelled.

    The ``promotion_matches`` report lists each ticket's outcome, and ``promotion_totals`` the count per rule.

    Computing the backlog joins all tickets to their labels. ``keep_join`` materializes that join, including the
    new labels, so :func:`join_tickets_to_labels` can reuse it. No other job may write tickets concurrently.
    """
    if keep_join:
        joined = labels.with_labels_or_rules(
            warehouse[INQUIRIES], warehouse[CLASSIFICATIONS], rules
        )
        write_result = warehouse.replace(_PROMOTED_TICKETS, joined)
        warehouse.measured(LABELLED_TICKETS)["rows"] = write_result.count
        matches = write_result.rows.filter("in_backlog")
    else:
        matches = labels.apply_rules(get_current_backlog(warehouse), rules)
    matches = matches.select("inquiry_id", "category_id", "opened_at")
    new_category_count, matches = run_concurrently(
        warehouse.spark,
        lambda: add_promoted_categories(warehouse, rules, run_time),
        lambda: warehouse.write_report("promotion_matches", matches),
    )
    new_labels = matches.rows.filter(col("category_id").isNotNull()).withColumn(
        "classified_at", timestamp_ntz_literal(run_time)
    )
    totals = labels.fill_missing_rule_totals(labels.rule_totals(matches.rows), rules)
    promoted, _ = run_concurrently(
        warehouse.spark,
        lambda: warehouse.append(CLASSIFICATIONS, new_labels),
        lambda: warehouse.write_report("promotion_totals", totals),
    )
    # Null or duplicate backlog IDs would match too few or too many new labels, so a fresh join would differ.
    if (
        keep_join
        and matches.rows.agg(count_distinct("inquiry_id")).first()[0] == matches.count
    ):
        warehouse.mark_current(LABELLED_TICKETS, INQUIRIES, CLASSIFICATIONS)
    return {
        "new_categories": new_category_count,
        "promoted": promoted.count,
        "remaining": matches.count - promoted.count,
    }
