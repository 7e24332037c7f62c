"""Jobs that build and maintain the taxonomy and its prompt routes."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from ticketloom.operators import taxonomy
from ticketloom.operators.keyed import count_by
from ticketloom.plans.job import Metrics, job
from ticketloom.scratch import materialize
from ticketloom.sources.tables import (
    CATEGORIES,
    CORPUS,
    PROMPT_ROUTES,
    WAREHOUSE_TABLES,
)
from ticketloom.sources.warehouse import Warehouse


def _derive_categories(warehouse: Warehouse) -> tuple[DataFrame, int]:
    """Write the ``rejected_intents`` report, and return the corpus's categories and the rejected intent count."""
    intents = materialize(taxonomy.map_intents_to_classes(warehouse[CORPUS]))
    rejected = warehouse.write_report(
        "rejected_intents", taxonomy.rejected_intents(intents)
    )
    return taxonomy.build_categories_from_intents(intents), rejected.count


@job
def seed_taxonomy(warehouse: Warehouse) -> Metrics:
    """Rebuild the taxonomy from the corpus, and truncate every table that references it."""
    categories, rejected_count = _derive_categories(warehouse)
    # Truncate child tables first, so an interrupted run never leaves orphaned rows.
    for table in WAREHOUSE_TABLES:
        if CATEGORIES in table.parents:
            warehouse.truncate(table)
    seeded = warehouse.replace(CATEGORIES, categories)
    classes = warehouse.write_report(
        "categories_per_class", count_by(seeded.rows, "class_name", "category_count")
    )
    return {
        "categories": seeded.count,
        "classes": classes.count,
        "rejected_intents": rejected_count,
    }


@job
def upsert_taxonomy(warehouse: Warehouse) -> Metrics:
    """Insert new categories from the corpus and update the names of existing ones. Other tables are unchanged."""
    categories, rejected_count = _derive_categories(warehouse)
    merged = taxonomy.merge_categories(warehouse[CATEGORIES], categories)
    upserted = warehouse.upsert(CATEGORIES, merged.filter(col("outcome") != "kept"))
    return {"upserted": upserted.count, "rejected_intents": rejected_count}


@job
def route_category_prompts(warehouse: Warehouse) -> Metrics:
    """Insert a default prompt route for each category that has none."""
    added = warehouse.insert_missing(
        PROMPT_ROUTES, taxonomy.build_default_routes(warehouse[CATEGORIES])
    )
    return {
        "added": added.count,
        "copilot_only_routes": warehouse[PROMPT_ROUTES].filter("copilot_only").count(),
    }
