"""Table definitions: schemas, primary keys, required columns and foreign keys. Schemas are never inferred."""

from __future__ import annotations

import os
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from ticketloom.sources import files


@dataclass(frozen=True)
class Table:
    """A table definition. ``parents`` lists the tables that every row must reference by foreign key."""

    name: str
    ddl: str
    key: tuple[str, ...] = ()
    required: tuple[str, ...] = ()
    parents: tuple[Table, ...] = ()

    @cached_property
    def schema(self) -> StructType:
        return StructType.fromDDL(self.ddl)

    @property
    def columns(self) -> list[str]:
        return self.schema.fieldNames()

    def conform(self, df: DataFrame) -> DataFrame:
        """Select and cast columns to match this table's schema, filling missing optional columns with nulls."""
        input_columns = set(df.columns)
        if missing_columns := {*self.key, *self.required} - input_columns:
            raise ValueError(
                f"Rows for {self.name} lack the columns {sorted(missing_columns)}."
            )
        return self._project(df, input_columns)

    def empty(self, spark: SparkSession) -> DataFrame:
        return self._project(spark.range(0).limit(0), set())

    def _project(self, df: DataFrame, input_columns: set[str]) -> DataFrame:
        select_exprs = []
        for field in self.schema:
            source_expr = f"`{field.name}`" if field.name in input_columns else "NULL"
            select_exprs.append(
                f"CAST({source_expr} AS {field.dataType.simpleString()}) AS `{field.name}`"
            )
        return df.selectExpr(*select_exprs)


_TICKET_FIELDS = (
    "inquiry_id string, client_name string, topic_text string, category_hint string, agent_id string, "
    "captured_at timestamp_ntz"
)
CURATED_FIELDS = (
    "source string, legal_statement string, statements array<struct<statement:string,verdict:string,note:string>>, "
    "shared_block struct<block_id:string,text:string>"
)

# Inputs

CORPUS = Table(
    "corpus",
    "row_pos bigint, instruction string, response string, intent string, category string",
    key=("row_pos",),
)
INCOMING_TICKETS = Table(
    "incoming_tickets",
    _TICKET_FIELDS,
    key=("inquiry_id",),
    required=("client_name", "topic_text", "captured_at"),
)
ROSTER = Table(
    "roster",
    "agent_id string, name string, role string, communication_pct decimal(4,1), speed_pct decimal(4,1), "
    "data_quality_pct decimal(4,1)",
    key=("agent_id",),
    required=("name", "role"),
)
JUDGMENTS = Table(
    "judgments",
    "judgment_id bigint, agent_id string, category_id string, accuracy_pct decimal(4,1), autofail boolean, "
    "judged_at timestamp_ntz",
    required=("judgment_id", "judged_at"),
)
ARTICLE_EVENTS = Table(
    "article_events",
    "seq bigint, category_id string, ts timestamp_ntz, who string, action string, text string, idx int",
    required=("seq", "category_id", "ts", "action"),
)
ANSWER_PAIRS = Table(
    "answer_pairs",
    "pair_id bigint, category_id string, question string, draft string, agent_reply string, "
    "reference_answer string",
    key=("pair_id",),
)
PROMPT_TEMPLATES = Table(
    "prompt_templates", "prompt_key string, template string", key=("prompt_key",)
)

# No job produces these tables, so a missing one is an error rather than an empty table.
INPUT_TABLES = (
    CORPUS,
    INCOMING_TICKETS,
    ROSTER,
    JUDGMENTS,
    ARTICLE_EVENTS,
    ANSWER_PAIRS,
)

# Staging

SNAPSHOTS = Table(
    "raw_inquiry_snapshots",
    f"snapshot_id bigint, {_TICKET_FIELDS}",
    key=("snapshot_id",),
    required=("inquiry_id", "client_name", "topic_text", "captured_at"),
)
QUARANTINE = Table(
    "quarantined_tickets", f"{_TICKET_FIELDS}, outcome string", required=("outcome",)
)
CLEAN_CORPUS = Table("clean_corpus", CORPUS.ddl, CORPUS.key)
CORPUS_TICKETS = Table(
    "corpus_tickets",
    "inquiry_id string, category_hint string, row_pos bigint, topic_text string",
    key=("inquiry_id",),
    required=("category_hint", "row_pos", "topic_text"),
)

# Canonical tables

CATEGORIES = Table(
    "categories",
    "category_id string, class_id string, class_name string, category_name string, active boolean",
    key=("category_id",),
    required=("class_id", "class_name", "category_name", "active"),
)
PROMPT_ROUTES = Table(
    "category_prompt_map",
    "category_id string, prompt_key string, copilot_only boolean",
    key=("category_id",),
    required=("prompt_key", "copilot_only"),
    parents=(CATEGORIES,),
)
ARTICLES = Table(
    "articles",
    f"category_id string, title string, body string, updated_at timestamp_ntz, updated_by string, {CURATED_FIELDS}",
    key=("category_id",),
    required=("title", "body", "updated_at", "updated_by"),
    parents=(CATEGORIES,),
)
IMPORTED_BODIES = Table(
    "imported_bodies",
    "category_id string, imported_body string",
    key=("category_id",),
    required=("imported_body",),
    parents=(CATEGORIES,),
)
INQUIRIES = Table(
    "inquiries",
    "inquiry_id string, client_name string, topic_text string, agent_id string, opened_at timestamp_ntz",
    key=("inquiry_id",),
    required=("client_name", "topic_text", "opened_at"),
)
CLASSIFICATIONS = Table(
    "classifications",
    "inquiry_id string, category_id string, classified_at timestamp_ntz",
    key=("inquiry_id",),
    required=("category_id", "classified_at"),
    parents=(CATEGORIES, INQUIRIES),
)

# Derived tables

LABELLED_TICKETS = Table(
    "labelled_tickets",
    f"{INQUIRIES.ddl}, category_id string",
    key=INQUIRIES.key,
    required=INQUIRIES.required,
)
SCORES = Table(
    "agent_category_scores",
    "agent_id string, category_id string, accuracy_pct decimal(4,1), n bigint, autofail boolean",
    key=("agent_id", "category_id"),
    required=("n", "autofail"),
    parents=(CATEGORIES,),
)
CLIENT_PROFILES = Table(
    "client_profile",
    "client_name string, total_inquiries bigint, top_categories array<string>, last_contact timestamp_ntz",
    key=("client_name",),
    required=("total_inquiries",),
)

WAREHOUSE_TABLES = (
    SNAPSHOTS,
    CATEGORIES,
    PROMPT_ROUTES,
    ARTICLES,
    IMPORTED_BODIES,
    INQUIRIES,
    CLASSIFICATIONS,
    SCORES,
    CLIENT_PROFILES,
)


@dataclass(frozen=True)
class TableFolder:
    """A read-only directory with one ``NAME.parquet`` file or subdirectory per table.

    Prompt routes are stored in the ``prompt_key`` column of the categories table.
    ``only`` is an optional allowlist of the table names visible to a warehouse.
    """

    spark: SparkSession
    path: str
    only: Sequence[str] | None = None

    def has(self, table: Table) -> bool:
        return (self.only is None or table.name in self.only) and files.exists(
            self.spark, self.location(table)
        )

    def __getitem__(self, table: Table) -> DataFrame:
        df = self.spark.read.schema(table.ddl).parquet(self.location(table))
        if table is PROMPT_ROUTES:
            return df.filter(col("prompt_key").isNotNull()).withColumn(
                "copilot_only", lit(True)
            )
        return df

    def location(self, table: Table) -> str:
        return os.path.join(
            self.path,
            f"{(CATEGORIES if table is PROMPT_ROUTES else table).name}.parquet",
        )
