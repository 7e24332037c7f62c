"""Jobs that maintain the client profile table."""

from pyspark.sql import DataFrame

from ticketloom.operators import profiles
from ticketloom.operators.joins import is_hot
from ticketloom.plans.job import Metrics, job
from ticketloom.plans.labelling import labelled_tickets
from ticketloom.scratch import materialize
from ticketloom.sources.tables import (
    CATEGORIES,
    CLASSIFICATIONS,
    CLIENT_PROFILES,
    INQUIRIES,
)
from ticketloom.sources.warehouse import Warehouse

_SOURCE_TABLES = (INQUIRIES, CLASSIFICATIONS, CATEGORIES)


def _recompute_profiles(warehouse: Warehouse) -> DataFrame:
    is_hot_key = is_hot(warehouse[INQUIRIES], "client_name")
    return profiles.build_profiles_from_tickets(
        labelled_tickets(warehouse), warehouse[CATEGORIES], is_hot_key
    )


def current_profiles(warehouse: Warehouse) -> DataFrame:
    """Return the stored profiles, or recompute them if tickets, labels or categories changed since the last rebuild."""
    return (
        warehouse[CLIENT_PROFILES]
        if warehouse.is_current(CLIENT_PROFILES, *_SOURCE_TABLES)
        else _recompute_profiles(warehouse)
    )


@job
def refresh_client_profiles(warehouse: Warehouse) -> Metrics:
    """Rebuild every client's profile."""
    return {
        "profiles": warehouse.derive(
            CLIENT_PROFILES, _recompute_profiles, *_SOURCE_TABLES
        ).count
    }


@job
def merge_client_profiles(
    warehouse: Warehouse, new_tickets: DataFrame | None = None
) -> Metrics:
    """Upsert profiles for the clients in ``new_tickets``, which defaults to all tickets not yet counted.

    Affected profiles are recomputed from all of each client's stored tickets rather than incremented. This makes
    the merge idempotent and lets a category outside the previous top three enter it.
    """
    inquiries = warehouse[INQUIRIES]
    if new_tickets is None:
        affected_clients = profiles.find_stale_clients(
            warehouse[CLIENT_PROFILES], inquiries
        )
    else:
        affected_clients = new_tickets.select("client_name").distinct()
    updated_profiles = profiles.build_profiles_for_clients(
        materialize(affected_clients),
        inquiries,
        warehouse[CLASSIFICATIONS],
        warehouse[CATEGORIES],
    )
    return {"profiles": warehouse.upsert(CLIENT_PROFILES, updated_profiles).count}
