"""Knowledge-base articles (one per category), their legal status and content checks."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_size,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    isnull,
    lit,
    sort_array,
    split,
    when,
)

from ticketloom import policy
from ticketloom.functions.text import humanize, leaks, sentences
from ticketloom.functions.times import timestamp_ntz_literal
from ticketloom.operators.keyed import merge, fill_missing_labels
from ticketloom.operators.taxonomy import with_traffic

_COVERAGE_STATUSES = ("no_article", "no_category", "external", "internal", "no_source")


def audit_columns(author: str, run_time: datetime) -> dict[str, Column]:
    """Return the audit columns that record who updated an article and when."""
    return {"updated_at": timestamp_ntz_literal(run_time), "updated_by": lit(author)}


def build_placeholder_articles(
    categories: DataFrame,
    run_time: datetime,
    body: str = policy.STUB_BODY,
    author: str = policy.STUB_AUTHOR,
) -> DataFrame:
    """Build a placeholder article for each category, using the category name as its title."""
    placeholders = categories.select(
        "category_id", col("category_name").alias("title"), lit(body).alias("body")
    )
    return placeholders.withColumns(audit_columns(author, run_time))


def apply_article_bodies(
    articles: DataFrame, bodies: DataFrame, author: str, run_time: datetime
) -> DataFrame:
    """Return the full article rows to upsert for ``bodies``, preserving existing titles and curated content."""
    updates = bodies.withColumns(
        {"title": humanize(col("category_id")), **audit_columns(author, run_time)}
    )
    merged = merge(
        articles, updates, ["category_id"], update=["body", "updated_at", "updated_by"]
    )
    return merged.filter(col("outcome") != "kept").drop("outcome")


def is_filled() -> Column:
    """Return whether the article body differs from the default placeholder."""
    return col("body") != policy.STUB_BODY


def is_pending() -> Column:
    """Return whether the article body is a placeholder of any kind."""
    return col("body").startswith(policy.PENDING_PREFIX)


def article_state() -> Column:
    """Return ``missing``, ``pending`` or ``ready`` for a row left-joined to the articles table."""
    body = col("body")
    return (
        when(body.isNull(), "missing")
        .when((body == "") | is_pending(), "pending")
        .otherwise("ready")
    )


def validate_curated(curated: DataFrame, categories: DataFrame) -> DataFrame:
    """Full-join curated articles to categories and set ``outcome`` to ``imported`` or the first failed check."""
    known_categories = categories.select("category_id", lit(True).alias("known"))
    outcome = (
        when(isnull("delivered"), "not_delivered")
        .when(isnull("known"), "unknown_category")
        .when(article_state() != "ready", "no_body")
        .when(col("source").isin("external", "internal"), "imported")
        .otherwise("bad_source")
    )
    joined = curated.withColumn("delivered", lit(True)).join(
        known_categories, "category_id", "full"
    )
    return joined.select(*curated.columns, outcome.alias("outcome"))


def worst_verdict(verdicts: Column) -> Column:
    """Derive an article's legal status from the most severe verdict in the array."""
    return (
        when(array_contains(verdicts, "disputed"), "bad")
        .when(array_contains(verdicts, "unverified"), "warning")
        .when(array_size(verdicts) > 0, "ok")
        .otherwise("unknown")
    )


def legal_status(articles: DataFrame) -> DataFrame:
    """Count each article's statements by verdict and derive its legal status."""
    verdicts = coalesce("statements.verdict", array())

    def count_verdict(target: str) -> Column:
        return array_size(F.filter(verdicts, lambda verdict: verdict == target)).alias(
            target
        )

    return articles.select(
        "category_id",
        array_size(verdicts).alias("statement_count"),
        count_verdict("disputed"),
        count_verdict("unverified"),
        worst_verdict(verdicts).alias("status"),
    )


def content_coverage(
    categories: DataFrame, articles: DataFrame, classifications: DataFrame
) -> DataFrame:
    """Count categories and tickets by article coverage status, including missing and orphaned articles."""
    coverage = (
        when(col("body").isNull(), "no_article")
        .when(col("class_id").isNull(), "no_category")
        .when(col("source").isin("external", "internal"), col("source"))
        .otherwise("no_source")
    )
    totals = (
        with_traffic(categories.join(articles, "category_id", "full"), classifications)
        .groupBy(coverage.alias("coverage"))
        .agg(
            count("*").alias("category_count"),
            sort_array(collect_list("category_id")).alias("category_ids"),
            F.sum("traffic").alias("tickets"),
        )
    )
    all_statuses = fill_missing_labels(totals, "coverage", _COVERAGE_STATUSES)
    return all_statuses.withColumn("category_ids", coalesce("category_ids", array()))


def get_publication_history(articles: DataFrame, events: DataFrame) -> DataFrame:
    """Union imported bodies and publish events as ``category_id, origin, seq, text``, keeping duplicates."""
    imports = articles.select(
        "category_id", lit("import").alias("origin"), col("body").alias("text")
    )
    publish_events = events.filter(col("action") == "publish").select(
        "category_id", lit("publish").alias("origin"), "seq", "text"
    )
    return publish_events.unionByName(imports, allowMissingColumns=True)


def leak_scan(articles: DataFrame, events: DataFrame) -> DataFrame:
    """Scan every published version for placeholders and case numbers. The text is dropped before the shuffle."""
    scanned = (
        get_publication_history(articles, events)
        .withColumn("leaks", leaks(col("text")))
        .drop("text")
        .distinct()
    )
    return scanned.select(
        "category_id",
        "origin",
        "seq",
        (array_size("leaks") == 0).alias("is_clean"),
        "leaks",
    )


def find_shared_passages(
    articles: DataFrame, events: DataFrame, min_words: int = 8
) -> DataFrame:
    """Find sentences that have appeared in two or more articles, as candidates for a shared block."""
    history = get_publication_history(
        articles, events.join(articles, "category_id", "left_semi")
    )
    article_sentences = history.select(
        "category_id", explode(sentences(col("text"))).alias("sentence")
    ).distinct()
    return (
        article_sentences.filter(array_size(split("sentence", " ")) >= min_words)
        .groupBy("sentence")
        .agg(
            count("*").alias("article_count"),
            sort_array(collect_list("category_id")).alias("used_in"),
        )
        .filter(col("article_count") >= 2)
    )
