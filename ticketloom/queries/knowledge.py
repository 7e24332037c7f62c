"""Queries for stored knowledge-base articles and assistant answers."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from ticketloom.operators import articles, copilot
from ticketloom.operators.keyed import union_with_new_flag
from ticketloom.plans import knowledge
from ticketloom.queries import RUN_TIME
from ticketloom.queries import shared_sql as sql
from ticketloom.sources.tables import (
    ANSWER_PAIRS,
    ARTICLE_EVENTS,
    ARTICLES,
    CATEGORIES,
    CLASSIFICATIONS,
    TableFolder,
)
from ticketloom.sources.warehouse import Warehouse

_CORE_COLUMNS = ("category_id", "title", "body", "updated_at", "updated_by")


def create_article_slots(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Insert a placeholder for each category without an article and return all articles with new rows flagged."""
    warehouse = Warehouse.trial(spark, data_dir)
    existing_df = warehouse[ARTICLES]
    knowledge.create_article_slots(warehouse, run_time)
    return union_with_new_flag(existing_df, warehouse.last_written(ARTICLES)).select(
        *_CORE_COLUMNS, "is_new"
    )


ARTICLE_SLOTS_SQL = f"""
SELECT category_id, title, body, updated_at, updated_by, false AS is_new FROM articles
UNION ALL
SELECT category_id, category_name, '(pending content)', {sql.NOW}, 'seed', true
FROM categories ANTI JOIN articles USING (category_id)
"""


def fill_article_bodies(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Return the articles after populating each body with its category's first profanity-free corpus response."""
    warehouse = Warehouse.trial(spark, data_dir)
    knowledge.fill_article_bodies(warehouse, run_time)
    return warehouse[ARTICLES].select(*_CORE_COLUMNS)


FILLED_ARTICLES_SQL = f"""
WITH answers AS (
    SELECT category_id, arg_min(response, row_pos) AS response FROM corpus JOIN categories ON intent = category_id
    WHERE response IS NOT NULL AND {sql.CLEAN_RECORD} GROUP BY category_id)
SELECT category_id, title, body, updated_at, updated_by FROM articles ANTI JOIN answers USING (category_id)
UNION ALL
SELECT category_id, coalesce(title, {sql.humanize("category_id")}), {sql.cleaned("response")}, {sql.NOW},
    'fill_client_articles_text'
FROM answers LEFT JOIN articles USING (category_id)
"""

# Result of creating placeholders and populating their bodies, starting from an empty articles table.
GENERATED_ARTICLES_SQL = f"""
WITH articles AS (
    SELECT category_id, category_name AS title, '(pending content)' AS body, NULL AS updated_at, NULL AS updated_by
    FROM categories)
SELECT category_id, title, body FROM ({FILLED_ARTICLES_SQL})
"""


def leak_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every published article version with any leaked placeholders and case numbers."""
    tables = TableFolder(spark, data_dir)
    return articles.leak_scan(tables[ARTICLES], tables[ARTICLE_EVENTS])


LEAKS_SQL = f"""
SELECT category_id, origin, seq, NOT regexp_matches(text, {sql.LEAK}) AS is_clean,
    regexp_extract_all(text, {sql.LEAK}) AS leaks
FROM (
    SELECT category_id, 'publish' AS origin, seq, coalesce(text, '') AS text
    FROM article_events WHERE action = 'publish'
    UNION SELECT category_id, 'import', NULL, body FROM articles)
"""


def legal_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each imported article's legal status, based on its most severe verdict."""
    return articles.legal_status(TableFolder(spark, data_dir)[ARTICLES])


LEGAL_STATUS_SQL = f"""
SELECT category_id, coalesce(len(statements), 0)::INTEGER AS statement_count,
    coalesce(len([s FOR s IN statements IF s.verdict = 'disputed']), 0)::INTEGER AS disputed,
    coalesce(len([s FOR s IN statements IF s.verdict = 'unverified']), 0)::INTEGER AS unverified,
    {sql.LEGAL_STATUS} AS status
FROM articles
"""


def content_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize article coverage of the taxonomy by source type, with the ticket count for each group."""
    tables = TableFolder(spark, data_dir)
    return articles.content_coverage(
        tables[CATEGORIES], tables[ARTICLES], tables[CLASSIFICATIONS]
    )


CONTENT_COVERAGE_SQL = f"""
WITH ids AS (
    SELECT category_id, CASE WHEN title IS NULL THEN 'no_article' WHEN active IS NULL THEN 'no_category'
        WHEN source IN ('external', 'internal') THEN source ELSE 'no_source' END AS coverage
    FROM categories FULL JOIN articles USING (category_id))
SELECT coverage, count(category_id) AS category_count, list_sort(list_distinct(list(category_id))) AS category_ids,
    coalesce(sum(traffic), 0)::BIGINT AS tickets
FROM (SELECT unnest(['no_article', 'no_category', 'external', 'internal', 'no_source']) AS coverage)
LEFT JOIN (SELECT *, {sql.label_count("ids")} AS traffic FROM ids) USING (coverage) GROUP BY coverage
"""


def shared_passage_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sentences duplicated across articles that could be extracted into a shared block."""
    tables = TableFolder(spark, data_dir)
    return articles.find_shared_passages(tables[ARTICLES], tables[ARTICLE_EVENTS])


SHARED_PASSAGES_SQL = rf"""
WITH texts AS (
    SELECT category_id, body AS text FROM articles
    UNION SELECT category_id, text FROM article_events SEMI JOIN articles USING (category_id) WHERE action = 'publish'),
uses AS (
    SELECT DISTINCT category_id,
        unnest(string_split(regexp_replace({sql.squeezed("text")}, '([.!?]) ', '\1' || chr(10), 'g'), chr(10)))
            AS sentence
    FROM texts)
SELECT sentence, count(*) AS article_count, list(category_id ORDER BY category_id) AS used_in
FROM uses WHERE len(string_split(sentence, ' ')) >= 8 GROUP BY sentence HAVING count(*) >= 2
"""


def answer_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the word overlap between each assistant draft and its reference answer, and flag divergent pairs."""
    return copilot.compute_answer_divergence(TableFolder(spark, data_dir)[ANSWER_PAIRS])


ANSWER_DIVERGENCE_SQL = f"""
SELECT *, coalesce(match_pct < 80, false) AS diverged, {sql.band("match_pct")} AS band
FROM (SELECT pair_id, category_id, {sql.MATCH_PCT} AS match_pct FROM answer_pairs)
"""
