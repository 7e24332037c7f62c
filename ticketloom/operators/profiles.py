"""Client profiles: ticket count, top categories and last contact time per client."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    desc,
    sort_array,
    struct,
    when,
)

from ticketloom import policy
from ticketloom.operators.keyed import count_by, find_new_rows
from ticketloom.operators.labels import with_labels
from ticketloom.operators.ordering import top_rows


def client_tallies(labelled_tickets: DataFrame, categories: DataFrame) -> DataFrame:
    """Aggregate the ticket count and last contact time to one row per client and category name.

    The category name is null for tickets outside the taxonomy.
    """
    return (
        labelled_tickets.join(
            categories.select("category_id", "category_name"), "category_id", "left"
        )
        .groupBy("client_name", "category_name")
        .agg(count("*").alias("tickets"), F.max("opened_at").alias("last_contact"))
    )


def build_profiles_from_counts(
    category_counts: DataFrame, k: int = policy.TOP_CATEGORIES
) -> DataFrame:
    """Build one profile per client with their ``k`` most frequent categories, breaking ties by name."""
    sort_key = when(
        col("category_name").isNotNull(), struct(-col("tickets"), "category_name")
    )
    return category_counts.groupBy("client_name").agg(
        F.sum("tickets").alias("total_inquiries"),
        F.slice(sort_array(collect_list(sort_key)), 1, k)["category_name"].alias(
            "top_categories"
        ),
        F.max("last_contact").alias("last_contact"),
    )


def build_profiles_from_tickets(
    labelled_tickets: DataFrame, categories: DataFrame, is_hot_client: Column
) -> DataFrame:
    """Build all profiles with one shuffle of the tickets. ``is_hot_client`` must be a non-null client predicate.

    Most clients have so few tickets per category that pre-aggregating would only add a second shuffle.
    Hot clients are pre-aggregated so that their tickets are never shuffled to a single task.
    """
    subsets = labelled_tickets.filter(~is_hot_client).repartition(
        "client_name"
    ), labelled_tickets.filter(is_hot_client)
    return DataFrame.unionByName(
        *[
            build_profiles_from_counts(client_tallies(subset, categories))
            for subset in subsets
        ]
    )


def client_profiles(
    inquiries: DataFrame, classifications: DataFrame, categories: DataFrame
) -> DataFrame:
    """Return every client's ticket count, most frequent categories and last contact time."""
    return build_profiles_from_counts(
        client_tallies(with_labels(inquiries, classifications), categories)
    )


def build_profiles_for_clients(
    clients: DataFrame,
    inquiries: DataFrame,
    classifications: DataFrame,
    categories: DataFrame,
) -> DataFrame:
    """Build profiles for only the ``client_name`` values in ``clients``, using all of their tickets.

    Spark pushes this filter down to the scan if ``clients`` is small enough to broadcast. Otherwise it runs
    after the aggregation, where each client is a single row and cannot skew the join.
    """
    profiles = client_profiles(inquiries, classifications, categories)
    return profiles.join(clients.select("client_name"), "client_name", "left_semi")


def find_stale_clients(stored_profiles: DataFrame, inquiries: DataFrame) -> DataFrame:
    """Return each ``client_name`` whose stored profile is missing or has an outdated ticket count."""
    totals = count_by(inquiries, "client_name", "total_inquiries")
    return find_new_rows(totals, stored_profiles, totals.columns).select("client_name")


def top_clients(
    inquiries: DataFrame,
    classifications: DataFrame,
    categories: DataFrame,
    k: int = policy.TOP_CLIENTS,
) -> DataFrame:
    """Return the ``k`` clients with the most tickets. Only their tickets are joined to labels."""
    totals = count_by(inquiries, "client_name", "tickets")
    ranked_clients = top_rows(totals, [desc("tickets"), "client_name"], k, "place")
    return (
        build_profiles_for_clients(
            ranked_clients, inquiries, classifications, categories
        )
        .join(ranked_clients, "client_name")
        .select("place", "client_name", "total_inquiries", "top_categories")
    )
