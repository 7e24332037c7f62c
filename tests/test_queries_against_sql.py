"""Compare each query that has a SQL equivalent with DuckDB's result on the same tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.helpers import assert_matches_sql
from ticketloom.queries import (
    audits,
    corpus,
    criteria,
    edit_log,
    exports,
    full_run,
    intake,
    knowledge,
    labelling,
    profiles,
    publishing,
    scoring,
    taxonomy,
)

SQL_BY_QUERY = {
    full_run.warehouse_full_run: full_run.FULL_RUN_SCORES_SQL,
    full_run.report_on_built_warehouse: full_run.BUILT_WAREHOUSE_REPORTS_SQL,
    taxonomy.seed_taxonomy: taxonomy.SEEDED_TAXONOMY_SQL,
    taxonomy.upsert_taxonomy: taxonomy.MERGED_TAXONOMY_SQL,
    taxonomy.route_category_prompts: taxonomy.PROMPT_ROUTES_SQL,
    taxonomy.class_distribution: taxonomy.CLASS_DISTRIBUTION_SQL,
    taxonomy.reseed_impact: taxonomy.RESEED_IMPACT_SQL,
    corpus.drop_profane_rows: corpus.CLEAN_CORPUS_SQL,
    corpus.clean_response_templates: corpus.CLEANED_RESPONSES_SQL,
    corpus.assign_ticket_ids: corpus.TICKET_IDS_SQL,
    intake.load_inquiries: intake.LOADED_INQUIRIES_SQL,
    intake.load_uncategorized_backlog: intake.UNCATEGORIZED_TICKETS_SQL,
    intake.replay_daily_loads: intake.DAILY_LOADS_SQL,
    intake.snapshot_inflation_audit: intake.SNAPSHOT_INFLATION_SQL,
    labelling.classify_new_inquiries: labelling.CLASSIFIED_INQUIRIES_SQL,
    labelling.promote_backlog_categories: labelling.PROMOTED_TICKETS_SQL,
    labelling.promotion_summary: labelling.PROMOTION_SUMMARY_SQL,
    labelling.unclassified_backlog: labelling.BACKLOG_WITH_HINTS_SQL,
    labelling.backlog_digest: labelling.BACKLOG_DIGEST_SQL,
    labelling.recent_examples: labelling.RECENT_EXAMPLES_SQL,
    profiles.refresh_client_profiles: profiles.CLIENT_PROFILES_SQL,
    profiles.top_clients: profiles.TOP_CLIENTS_SQL,
    scoring.score_agents_from_snapshots: scoring.SCORES_FROM_SNAPSHOTS_SQL,
    scoring.score_agents_by_category: scoring.SCORE_CELLS_SQL,
    scoring.upsert_agent_scores: scoring.MERGED_SCORES_SQL,
    scoring.class_score_rollup: scoring.CLASS_SCORES_SQL,
    scoring.overall_score_rollup: scoring.OVERALL_SCORES_SQL,
    scoring.class_scores_real_or_inherited: scoring.CLASS_DRILLDOWN_SQL,
    scoring.gate_and_band_scores: scoring.GATED_SCORES_SQL,
    scoring.agent_coverage: scoring.AGENT_COVERAGE_SQL,
    scoring.scoring_method_comparison: scoring.METHOD_COMPARISON_SQL,
    scoring.agents_for_category: scoring.CATEGORY_AGENTS_SQL,
    scoring.instruction_alerts: scoring.INSTRUCTION_ALERTS_SQL,
    scoring.instruction_alert_notices: scoring.ALERT_NOTICES_SQL,
    criteria.agent_summary: criteria.AGENT_SUMMARY_SQL,
    criteria.composite_score: criteria.COMPOSITE_SCORES_SQL,
    criteria.composite_by_category: criteria.CATEGORY_COMPOSITES_SQL,
    criteria.criterion_breakdown: criteria.CRITERION_BREAKDOWN_SQL,
    criteria.overall_criterion_breakdown: criteria.OVERALL_BREAKDOWN_SQL,
    knowledge.create_article_slots: knowledge.ARTICLE_SLOTS_SQL,
    knowledge.fill_article_bodies: knowledge.FILLED_ARTICLES_SQL,
    knowledge.leak_scan: knowledge.LEAKS_SQL,
    knowledge.legal_status: knowledge.LEGAL_STATUS_SQL,
    knowledge.content_coverage: knowledge.CONTENT_COVERAGE_SQL,
    knowledge.shared_passage_candidates: knowledge.SHARED_PASSAGES_SQL,
    knowledge.answer_divergence: knowledge.ANSWER_DIVERGENCE_SQL,
    edit_log.resolve_restores: edit_log.RESTORES_SQL,
    edit_log.article_current_text: edit_log.CURRENT_TEXTS_SQL,
    edit_log.article_version_history: edit_log.VERSION_HISTORY_SQL,
    edit_log.article_review_state: edit_log.REVIEW_STATE_SQL,
    edit_log.article_readiness: edit_log.READINESS_SQL,
    edit_log.resolve_shared_blocks: edit_log.SHARED_BLOCKS_SQL,
    edit_log.publish_article_documents: edit_log.ARTICLE_DOCUMENTS_SQL,
    edit_log.ticket_article_versions: edit_log.VERSIONS_IN_FORCE_SQL,
    exports.export_warehouse: exports.EXPORT_MANIFEST_SQL,
    exports.export_articles_csv: exports.ARTICLES_EXPORT_SQL,
    exports.export_classification_csv: exports.CLASSIFICATION_EXPORT_SQL,
    exports.export_scores_csv: exports.SCORES_EXPORT_SQL,
    exports.export_client_profiles_csv: profiles.CLIENT_PROFILES_SQL,
    exports.export_example_tickets_csv: exports.EXAMPLES_EXPORT_SQL,
    publishing.build_class_tree: publishing.CLASS_TREE_SQL,
    publishing.build_kb_catalog: publishing.KB_CATALOG_SQL,
    publishing.build_agent_scorecards: publishing.SCORECARDS_SQL,
    publishing.build_ticket_lists: publishing.TICKET_LISTS_SQL,
    publishing.seed_review_state: publishing.INITIAL_REVIEW_STATE_SQL,
    publishing.route_tickets_to_copilot: publishing.COPILOT_QUEUE_SQL,
    audits.constraint_audit: audits.CONSTRAINT_VIOLATIONS_SQL,
    audits.warehouse_counts: audits.CONTROL_TOTALS_SQL,
    audits.rejected_hints: audits.REJECTED_HINTS_SQL,
    audits.label_flip_audit: audits.LABEL_FLIPS_SQL,
    audits.inflated_sample_audit: audits.INFLATED_SAMPLES_SQL,
    audits.profanity_leak_audit: audits.PROFANITY_LEAKS_SQL,
    audits.category_health_board: audits.CATEGORY_HEALTH_SQL,
}


@pytest.fixture(scope="module")
def comparisons(request, spark):
    """Run this module's selected cases in a thread pool, since tables this small leave most cores idle."""

    def compare(query, data_dir):
        assert_matches_sql(query(spark, data_dir), data_dir, SQL_BY_QUERY[query])

    selected_params = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    cases = [(params["query"], params["tables"]) for params in selected_params]
    pool = ThreadPoolExecutor(4)
    yield {
        case: pool.submit(compare, case[0], request.getfixturevalue(case[1]))
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("query", SQL_BY_QUERY)
@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir", "empty_dir"])
def test_matches_sql(comparisons, query, tables):
    comparisons[query, tables].result()
