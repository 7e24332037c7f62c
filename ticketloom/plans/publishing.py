"""Jobs that publish JSON documents for the front ends, and the drafting assistant's work queue."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct, url_encode

from ticketloom.operators import documents
from ticketloom.operators.copilot import build_work_queue
from ticketloom.plans.job import Metrics, job
from ticketloom.plans.knowledge import edit_log
from ticketloom.plans.labelling import labelled_tickets
from ticketloom.scratch import materialize, observe_metrics
from ticketloom.session import run_concurrently
from ticketloom.sources.json_files import write_documents
from ticketloom.sources.tables import (
    ANSWER_PAIRS,
    ARTICLES,
    CATEGORIES,
    CLASSIFICATIONS,
    INQUIRIES,
    PROMPT_ROUTES,
    ROSTER,
    SCORES,
    Table,
)
from ticketloom.sources.warehouse import Warehouse

_EXAMPLES_TYPE = "array<struct<inquiry_id:string,client:string,topic:string,agent_id:string,opened_at:timestamp_ntz>>"

CLASS_TREE = Table(
    "class_tree",
    "class_id string, class_name string, items array<struct<id:string,name:string,traffic:bigint>>",
    key=("class_id",),
)
KB_CATALOG = Table(
    "kb_catalog",
    """class_id string, class_name string, items array<struct<
        id:string, name:string, traffic:bigint, body:string, source:string, legal_statement:string,
        example:struct<
            pair_id:bigint, question:string, draft:string, agent_reply:string, reference_answer:string, match_pct:int
        >
    >>""",
    key=("class_id",),
)
SCORECARDS = Table(
    "agent_scorecards",
    f"""agent_id string, name string, role string, sample_total bigint, criteria array<struct<
        criterion_id:string, label:string, derived:boolean, pct:decimal(4,1), n:bigint,
        autofail_categories:array<string>,
        by_category:array<struct<category_id:string, pct:decimal(4,1), n:bigint, examples:{_EXAMPLES_TYPE}>>
    >>""",
    key=("agent_id",),
)
TICKET_LISTS = Table(
    "ticket_lists",
    f"category_id string, examples {_EXAMPLES_TYPE}",
    key=("category_id",),
)
REVIEW_STATE = Table(
    "review_state",
    """category_id string, title string, body string, source string, generalized boolean,
    legal_statements array<struct<statement:string,verdict:string>>,
    history array<struct<who:string,logged_when:string,snapshot_text:string>>, shared_block_id string""",
    key=("category_id",),
)
SHARED_BLOCKS = Table(
    "shared_blocks",
    "block_id string, text string, used_in array<string>",
    key=("block_id",),
)
ARTICLE_DOCUMENTS = Table(
    "articles",
    """category_id string, title string, source string, published string, draft string, draft_pending boolean,
    generalized boolean, reference_confirmed boolean,
    statements array<struct<statement:string,verdict:string,note:string>>, legal_status string,
    block_id string, block_text string, history_entries bigint, last_changed_by string""",
    key=("category_id",),
)
ARTICLE_HISTORY = Table(
    "article_history",
    "category_id string, version_idx int, kind string, seq bigint, who string, ts timestamp_ntz, snapshot_text string",
    key=("category_id", "version_idx"),
)
COPILOT_QUEUE = Table(
    "copilot_queue",
    "inquiry_id string, agent_id string, category_id string, class_id string, class_name string, "
    "category_name string, prompt_key string, copilot_only boolean, article_state string, article_title string, "
    "topic_text string",
    key=("inquiry_id",),
)


@job
def build_class_tree(warehouse: Warehouse, compression: str = "none") -> Metrics:
    """Publish one document per class, listing its categories and their ticket volumes."""
    tree = documents.class_tree(
        warehouse[CATEGORIES], warehouse[ARTICLES], warehouse[CLASSIFICATIONS]
    )
    return {
        "classes": write_documents(
            warehouse, CLASS_TREE, tree, ordered=True, compression=compression
        )
    }


@job
def build_kb_catalog(warehouse: Warehouse) -> Metrics:
    """Publish one document per class, with each category's article and a worked example."""
    catalog = documents.kb_catalog(
        warehouse[CATEGORIES],
        warehouse[ARTICLES],
        warehouse[CLASSIFICATIONS],
        warehouse[ANSWER_PAIRS],
    )
    return {"classes": write_documents(warehouse, KB_CATALOG, catalog, ordered=True)}


@job
def build_agent_scorecards(warehouse: Warehouse, compression: str = "none") -> Metrics:
    """Publish one scorecard per agent in the roster."""
    scorecards = documents.agent_scorecards(
        warehouse[ROSTER],
        warehouse[SCORES],
        warehouse[INQUIRIES],
        labelled_tickets(warehouse),
    )
    return {
        "scorecards": write_documents(
            warehouse, SCORECARDS, scorecards, compression=compression
        )
    }


@job
def build_ticket_lists(warehouse: Warehouse) -> Metrics:
    """Publish one document per category, with its most recent tickets."""
    ticket_lists = documents.ticket_lists(
        warehouse[INQUIRIES], labelled_tickets(warehouse)
    )
    return {
        "categories": write_documents(
            warehouse, TICKET_LISTS, ticket_lists, ordered=True
        )
    }


@job
def seed_review_state(warehouse: Warehouse) -> Metrics:
    """Publish each article's initial review state, and the shared blocks with the articles that use them."""
    articles = warehouse[ARTICLES]
    article_count, block_count = run_concurrently(
        warehouse.spark,
        lambda: write_documents(
            warehouse, REVIEW_STATE, documents.build_initial_review_state(articles)
        ),
        lambda: write_documents(
            warehouse, SHARED_BLOCKS, documents.build_shared_block_index(articles)
        ),
    )
    return {"articles": article_count, "shared_blocks": block_count}


@job
def publish_article_documents(warehouse: Warehouse) -> Metrics:
    """Publish every article with the edit log applied, and the shared blocks with their current text.

    Article history is unbounded, so it is published separately as one document per version, newest first.
    """
    log = edit_log(warehouse)
    current_articles = materialize(log.documents())
    block_struct = struct("block_id", col("block_text").alias("text"))
    shared_blocks = documents.build_shared_block_index(
        current_articles.withColumn("shared_block", block_struct)
    )
    counts = run_concurrently(
        warehouse.spark,
        lambda: write_documents(
            warehouse, ARTICLE_DOCUMENTS, current_articles, ordered=True
        ),
        lambda: write_documents(
            warehouse, ARTICLE_HISTORY, log.history(), ordered=True
        ),
        lambda: write_documents(warehouse, SHARED_BLOCKS, shared_blocks, ordered=True),
    )
    return dict(zip(("articles", "history_entries", "shared_blocks"), counts))


def build_current_queue(warehouse: Warehouse) -> DataFrame:
    """Build the drafting assistant's work queue from the current tables."""
    tables = (INQUIRIES, CLASSIFICATIONS, CATEGORIES, PROMPT_ROUTES, ARTICLES)
    return build_work_queue(*(warehouse[table] for table in tables))


@job
def route_tickets_to_copilot(warehouse: Warehouse) -> Metrics:
    """Write the work queue partitioned by class. It is not repartitioned, so no class bottlenecks on a single task."""
    # Keep class_id in the data files too, since partition directory names cannot represent every string.
    queue, observation = observe_metrics(
        build_current_queue(warehouse).withColumn("class", url_encode("class_id"))
    )
    warehouse.folder("exports", COPILOT_QUEUE.name).write(
        queue.write.format("parquet").partitionBy("class")
    )
    return {"tickets": observation.get["rows"]}


def read_copilot_queue(warehouse: Warehouse) -> DataFrame:
    """Read all class partitions of the most recently written queue."""
    path = warehouse.folder("exports", COPILOT_QUEUE.name).newest()
    return (
        warehouse.spark.read.schema(COPILOT_QUEUE.ddl)
        .parquet(path)
        .select(COPILOT_QUEUE.columns)
    )
