"""Named reports that read the current warehouse tables without modifying them."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from ticketloom.operators import alerts, articles, audits, criteria, labels
from ticketloom.plans.job import Metrics, job
from ticketloom.plans.knowledge import get_baseline_articles, edit_log
from ticketloom.plans.labelling import get_current_backlog, labelled_tickets
from ticketloom.sources.tables import (
    ANSWER_PAIRS,
    ARTICLE_EVENTS,
    ARTICLES,
    CATEGORIES,
    CLASSIFICATIONS,
    ROSTER,
    SCORES,
    Table,
)
from ticketloom.sources.warehouse import Warehouse

Report = Callable[[Warehouse], DataFrame]


def _make_report(operator: Callable[..., DataFrame], *tables: Table) -> Report:
    return lambda warehouse: operator(*(warehouse[table] for table in tables))


_low_cells = _make_report(alerts.low_cells, SCORES, ROSTER)

REPORTS: dict[str, Report] = {
    "composite_score": _make_report(criteria.composite_scores, ROSTER, SCORES),
    "instruction_alerts": lambda warehouse: alerts.instruction_alerts(
        _low_cells(warehouse)
    ),
    "instruction_alert_notices": lambda warehouse: alerts.build_alert_notices(
        _low_cells(warehouse), warehouse[CATEGORIES]
    ),
    "leak_scan": lambda warehouse: articles.leak_scan(
        get_baseline_articles(warehouse), warehouse[ARTICLE_EVENTS]
    ),
    "article_readiness": lambda warehouse: edit_log(warehouse).readiness(),
    "ticket_article_versions": lambda warehouse: edit_log(warehouse).versions_in_force(
        labelled_tickets(warehouse)
    ),
    "legal_status": _make_report(articles.legal_status, ARTICLES),
    "content_coverage": _make_report(
        articles.content_coverage, CATEGORIES, ARTICLES, CLASSIFICATIONS
    ),
    "backlog_digest": lambda warehouse: labels.backlog_digest(
        get_current_backlog(warehouse)
    ),
    "category_health_board": _make_report(
        audits.category_health,
        CATEGORIES,
        ARTICLES,
        CLASSIFICATIONS,
        SCORES,
        ROSTER,
        ANSWER_PAIRS,
    ),
}


@job
def write_report(warehouse: Warehouse, report: str) -> Metrics:
    """Compute a named report, such as ``instruction_alerts``, and write the full result under ``reports/``."""
    return {"rows": warehouse.write_report(report, REPORTS[report](warehouse)).count}
