"""Nested documents for the scorecard and knowledge-base front ends. Data stays flat until this final step.

Every array is bounded by the taxonomy size or a fixed number of examples, so none grows with ticket volume.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    inline,
    lit,
    map_from_entries,
    min_by,
    sort_array,
    struct,
    transform,
    try_element_at,
    when,
)

from ticketloom import policy
from ticketloom.operators.copilot import with_match_pct
from ticketloom.operators.criteria import aggregate_agent_metrics, cell_pct, overall_pct
from ticketloom.operators.keyed import latest_per_key
from ticketloom.operators.labels import get_recent_examples
from ticketloom.operators.sizing import fits_broadcast, repartition_before_expansion
from ticketloom.operators.taxonomy import with_traffic
from ticketloom.policy import Criterion
from ticketloom.scratch import materialize, materialize_with_metrics

# Spark map lookups are linear scans, so above this many categories the examples are joined instead.
MAX_LOOKUP_CATEGORIES = 1_000


def _nest_under_classes(categories: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Group categories by class into an ``items`` array sorted by category name."""
    item = struct(
        col("category_id").alias("id"), col("category_name").alias("name"), *extra_cols
    )
    sorted_items = sort_array(
        collect_list(struct("category_name", "category_id", item.alias("item")))
    )
    return categories.groupBy("class_id").agg(
        F.max("class_name").alias("class_name"), sorted_items["item"].alias("items")
    )


def flatten_classes(documents: DataFrame) -> DataFrame:
    """Flatten a class tree or catalog to one row per category."""
    items = documents.select("class_id", "class_name", inline("items"))
    return items.withColumnsRenamed({"id": "category_id", "name": "category_name"})


def class_tree(
    categories: DataFrame, articles: DataFrame, classifications: DataFrame
) -> DataFrame:
    """Build the navigation tree: categories that have an article, with their traffic, grouped by class."""
    covered_categories = categories.join(articles, "category_id", "left_semi")
    return _nest_under_classes(
        with_traffic(covered_categories, classifications), "traffic"
    )


def kb_catalog(
    categories: DataFrame,
    articles: DataFrame,
    classifications: DataFrame,
    pairs: DataFrame,
) -> DataFrame:
    """Build the catalog by class, with each category's article body, legal basis, traffic and latest example."""
    example = struct(
        "pair_id", "question", "draft", "agent_reply", "reference_answer", "match_pct"
    )
    latest_pairs = with_match_pct(latest_per_key(pairs, ["category_id"], ["pair_id"]))
    entries = (
        with_traffic(categories, classifications)
        .join(articles, "category_id", "left")
        .join(
            latest_pairs.select("category_id", example.alias("example")),
            "category_id",
            "left",
        )
    )
    return _nest_under_classes(
        entries, "traffic", "body", "source", "legal_statement", "example"
    )


def ticket_lists(
    inquiries: DataFrame, labelled: DataFrame, k: int = policy.CATEGORY_EXAMPLES
) -> DataFrame:
    """Collect each category's ``k`` most recent tickets into ``examples``, newest first."""
    ticket = struct(
        "inquiry_id",
        col("client_name").alias("client"),
        col("topic_text").alias("topic"),
        "agent_id",
        "opened_at",
    )
    sorted_examples = sort_array(
        collect_list(struct("example_no", ticket.alias("ticket")))
    )
    examples = get_recent_examples(inquiries, labelled, k)
    return examples.groupBy("category_id").agg(
        sorted_examples["ticket"].alias("examples")
    )


def _with_cells(agents: DataFrame, scores: DataFrame, examples: DataFrame) -> DataFrame:
    """Add each agent's ``cells`` sorted by category, each with its category's ``examples``, if any.

    The same example texts repeat for every agent. When small enough to broadcast, they are looked up last,
    so the sorts for the aggregation and the join process only the cell metrics.
    """

    def collect_and_join_cells(cells: DataFrame, *extra_cols: str) -> DataFrame:
        cell = struct("category_id", "accuracy_pct", "n", *extra_cols)
        per_agent = cells.groupBy("agent_id").agg(
            sort_array(collect_list(cell)).alias("cells")
        )
        # Force a sort-merge join: broadcasting the cells would limit parallelism to the few tasks that read the agents.
        return agents.join(per_agent.hint("merge"), "agent_id", "left")

    def with_examples(cell: Column) -> Column:
        return cell.withField("examples", try_element_at("lookup", cell["category_id"]))

    scores = repartition_before_expansion(scores, "agent_id")
    examples, example_metrics = materialize_with_metrics(examples)
    if example_metrics["rows"] > MAX_LOOKUP_CATEGORIES or not fits_broadcast(examples):
        return collect_and_join_cells(
            scores.join(examples, "category_id", "left"), "examples"
        )
    lookup = examples.agg(
        map_from_entries(collect_list(struct("category_id", "examples")))
    ).scalar()
    return (
        collect_and_join_cells(scores)
        .withColumn("lookup", lookup)
        .withColumn("cells", transform("cells", with_examples))
    )


def agent_scorecards(
    roster: DataFrame,
    scores: DataFrame,
    inquiries: DataFrame,
    labelled: DataFrame,
    criteria: Sequence[Criterion] = policy.CRITERIA,
) -> DataFrame:
    """Build a scorecard per rostered agent with each criterion, its category cells and their recent example tickets."""

    def build_criterion_section(criterion: Criterion) -> Column:
        def build_category_entry(cell: Column) -> Column:
            return struct(
                cell["category_id"].alias("category_id"),
                cell_pct(criterion, cell["accuracy_pct"]).alias("pct"),
                cell["n"].alias("n"),
                coalesce(cell["examples"], array()).alias("examples"),
            )

        autofail_categories = when(
            lit(criterion.can_autofail), col("autofail_categories")
        )
        by_category = when(
            lit(criterion.scoped), transform("cells", build_category_entry)
        )
        return struct(
            lit(criterion.id).alias("criterion_id"),
            lit(criterion.label).alias("label"),
            lit(criterion.derived).alias("derived"),
            overall_pct(criterion).alias("pct"),
            col("sample_total").alias("n"),
            coalesce(autofail_categories, array()).alias("autofail_categories"),
            coalesce(by_category, array()).alias("by_category"),
        )

    # Materializing drops the metrics' partitioning, so Spark shuffles them to match the cells rather than the reverse.
    agent_metrics = materialize(aggregate_agent_metrics(roster, scores))
    agents = _with_cells(
        agent_metrics,
        scores,
        ticket_lists(inquiries, labelled, policy.SCORECARD_EXAMPLES),
    )
    return agents.select(
        "agent_id",
        "name",
        "role",
        "sample_total",
        array(*map(build_criterion_section, criteria)).alias("criteria"),
    )


def build_initial_review_state(articles: DataFrame) -> DataFrame:
    """Build each imported article's initial review state: generalized, with one legal statement and history entry."""
    verdict = when(col("source") == "external", "confirmed").otherwise("internal")
    statement = struct(
        col("legal_statement").alias("statement"), verdict.alias("verdict")
    )
    baseline = struct(
        lit(policy.BASELINE_AUTHOR).alias("who"),
        lit(policy.BASELINE_TIME_LABEL).alias("logged_when"),
        lit(None).cast("string").alias("snapshot_text"),
    )
    return articles.select(
        "category_id",
        "title",
        "body",
        "source",
        lit(True).alias("generalized"),
        array(statement).alias("legal_statements"),
        array(baseline).alias("history"),
        col("shared_block.block_id").alias("shared_block_id"),
    )


def build_shared_block_index(articles: DataFrame) -> DataFrame:
    """Map each shared block to the articles it is ``used_in``, taking its text from the lowest ``category_id``."""
    block_refs = articles.select("category_id", "shared_block.*").filter(
        col("block_id").isNotNull()
    )
    return block_refs.groupBy("block_id").agg(
        min_by("text", "category_id").alias("text"),
        sort_array(collect_list("category_id")).alias("used_in"),
    )
