"""Derive each article's text, draft, history, approvals and shared block from the edit event log.

The log is delivered at least once and ordered by ``seq`` alone, because editor timestamps are unreliable.
Events for unknown articles or actions are ignored, and null text is treated as empty.
"""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count_distinct,
    isnotnull,
    isnull,
    length,
    lit,
    map_from_entries,
    max_by,
    posexplode,
    sort_array,
    struct,
    transform,
    try_element_at,
    when,
)

from ticketloom import policy
from ticketloom.functions.diff import word_diff
from ticketloom.functions.text import has_leak, text_key
from ticketloom.operators.articles import worst_verdict
from ticketloom.operators.as_of import with_highest_as_of
from ticketloom.operators.joins import prefilter_for_join, salted_join
from ticketloom.operators.keyed import latest_per_key
from ticketloom.operators.sizing import repartition_before_expansion
from ticketloom.operators.versions import SLICE_SIZE, compute_new_versions
from ticketloom.scratch import materialize


def _is_action(*actions: str) -> Column:
    return col("action").isin(*actions)


def _event_text() -> Column:
    return coalesce("text", lit(""))


def get_imported_versions(articles: DataFrame) -> DataFrame:
    """Return version 0 of every article, with its ``text_key`` and ``text``."""
    body = col("body")
    return articles.select(
        "category_id",
        lit(0).cast("bigint").alias("version_no"),
        text_key(body).alias("text_key"),
        body.alias("text"),
    )


def get_published_texts(events: DataFrame) -> DataFrame:
    """Return the ``category_id``, ``text_key`` and ``text`` of every publish event."""
    text = _event_text()
    return events.filter(_is_action("publish")).select(
        "category_id", text_key(text).alias("text_key"), text.alias("text")
    )


def extract_text_edits(events: DataFrame) -> DataFrame:
    """Return the deduplicated events that may change a text, in the schema ``compute_new_versions`` expects."""
    candidates = events.filter(
        _is_action("publish") | (_is_action("restore") & (col("idx") >= 0))
    )
    published_key = when(_is_action("publish"), text_key(_event_text()))
    return candidates.select(
        "category_id", "seq", "idx", published_key.alias("text_key")
    ).distinct()


def _build_text_lookup(
    df: DataFrame, texts: DataFrame, key: str, output_col: str
) -> DataFrame:
    """Build a deduplicated ``(key, output_col)`` text lookup. If ``df`` is small, only its texts are shuffled."""
    renamed = texts.select(col("text_key").alias(key), col("text").alias(output_col))
    return prefilter_for_join(renamed, df, [key]).dropDuplicates([key])


def with_text(
    changes: DataFrame,
    texts: DataFrame,
    key: str,
    output_col: str,
    spread_by: str = "seq",
) -> DataFrame:
    """Add the text referenced by ``key`` as ``output_col``. The join is salted to handle skew from repeated texts."""
    return salted_join(
        changes, _build_text_lookup(changes, texts, key, output_col), key, spread_by
    )


def diff_text_pairs(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """Compute the ``diff`` of each ``pair`` of text keys, partitioning by pair to avoid skew by article."""
    pair_texts = pairs.select("pair", "pair.*")
    for key, text_col in {
        "replaced_key": "old_text",
        "current_key": "new_text",
    }.items():
        pair_texts = with_text(pair_texts, texts, key, text_col, spread_by="pair")
    diff = word_diff(col("old_text"), col("new_text"))
    return repartition_before_expansion(pair_texts, "pair").select(
        "pair", diff.alias("diff")
    )


@dataclass(frozen=True)
class EditLog:
    """Views over imported articles and their edit events. The log is replayed once and reused by all views."""

    articles: DataFrame
    events: DataFrame
    slice_size: int = SLICE_SIZE

    @cached_property
    def _known_events(self) -> DataFrame:
        return self.events.join(self.articles, "category_id", "left_semi")

    @cached_property
    def changes(self) -> DataFrame:
        """One row per publish or restore that took effect."""
        return compute_new_versions(
            get_imported_versions(self.articles),
            extract_text_edits(self._known_events),
            self.slice_size,
        )

    @cached_property
    def _texts(self) -> DataFrame:
        return (
            get_imported_versions(self.articles)
            .drop("version_no")
            .unionByName(get_published_texts(self.events))
        )

    @cached_property
    def _authors(self) -> DataFrame:
        return (
            self.events.filter(_is_action("publish", "restore"))
            .select("seq", "action", "who", "ts")
            .distinct()
        )

    @cached_property
    def _newest(self) -> DataFrame:
        imported = get_imported_versions(self.articles).drop("text")
        changed = self.changes.select(
            *imported.columns, col("seq").alias("changed_seq")
        )
        versions = changed.unionByName(imported, allowMissingColumns=True)
        return materialize(latest_per_key(versions, ["category_id"], ["version_no"]))

    @cached_property
    def published(self) -> DataFrame:
        """Each article's ``published`` text and the ``changed_seq`` of the event that set it, if any."""
        texts = _build_text_lookup(self._newest, self._texts, "text_key", "published")
        return self._newest.join(texts, "text_key").select(
            "category_id", "published", "changed_seq"
        )

    def restores(self) -> DataFrame:
        """Return every restore event with an ``applied`` flag and the restored and replaced texts."""
        outcomes = (
            self._known_events.filter(_is_action("restore"))
            .select("seq", "category_id")
            .distinct()
        )
        applied = self.changes.filter("is_restore")
        for text_col, key in {
            "restored_text": "text_key",
            "replaced_text": "replaced_key",
        }.items():
            outcomes = outcomes.join(
                with_text(applied, self._texts, key, text_col).select("seq", text_col),
                "seq",
                "left",
            )
        return outcomes.select(
            "seq",
            "category_id",
            isnotnull("restored_text").alias("applied"),
            "restored_text",
            "replaced_text",
        )

    def current_text(self) -> DataFrame:
        """Return each article's published text and draft. The draft defaults to the published text."""
        latest_draft = max_by(
            struct("seq", when(_is_action("save_draft"), _event_text()).alias("draft")),
            "seq",
        )
        draft_events = self.events.filter(
            _is_action("save_draft", "discard", "publish")
        )
        drafts = (
            draft_events.groupBy("category_id")
            .agg(latest_draft.alias("last"))
            .select("category_id", "last.*")
        )
        is_draft_current = col("changed_seq").isNull() | (
            col("seq") > col("changed_seq")
        )
        draft = coalesce(when(is_draft_current, col("draft")), "published")
        return self.published.join(drafts, "category_id", "left").select(
            "category_id",
            "published",
            draft.alias("draft"),
            (draft != col("published")).alias("draft_pending"),
        )

    def history(self) -> DataFrame:
        """Return each article's changes and the texts they replaced, indexed newest first with the import last."""
        version_counts = materialize(
            self.changes.groupBy("category_id").agg(
                F.max("version_no").alias("versions")
            )
        )
        edits = (
            with_text(self.changes, self._texts, "replaced_key", "snapshot_text")
            .join(self._authors, "seq")
            .join(version_counts, "category_id")
            .withColumn(
                "version_idx", (col("versions") - col("version_no")).cast("int")
            )
            .select(
                "category_id",
                "version_idx",
                col("action").alias("kind"),
                "seq",
                "who",
                "ts",
                "snapshot_text",
            )
        )
        baselines = self.articles.join(version_counts, "category_id", "left").select(
            "category_id",
            coalesce("versions", lit(0)).cast("int").alias("version_idx"),
            lit("baseline").alias("kind"),
            lit(policy.BASELINE_AUTHOR).alias("who"),
        )
        return edits.unionByName(baselines, allowMissingColumns=True)

    def diffs(self) -> DataFrame:
        """Compute a word diff of every non-empty replaced text against the article's published text."""
        current_keys = self._newest.select(
            "category_id", col("text_key").alias("current_key")
        )
        changes = self.changes.filter(length("replaced_key") > 0).select(
            "seq", "category_id", "replaced_key"
        )
        pair = struct("replaced_key", "current_key").alias("pair")
        change_pairs = salted_join(changes, current_keys, "category_id", "seq").select(
            "seq", "category_id", pair
        )
        pair_diffs = materialize(
            diff_text_pairs(change_pairs.select("pair").distinct(), self._texts)
        )
        return salted_join(change_pairs, pair_diffs, "pair", "seq").select(
            "seq", "category_id", "diff.*"
        )

    def versions_in_force(self, labelled_tickets: DataFrame) -> DataFrame:
        """Return the article version and state as of ``opened_at`` for each ticket whose category has an article.

        The effective version is the change with the highest ``seq`` dated no later than the ticket, or the
        imported body if there is none. Its ``article_state`` is ``pending``, ``leaking`` or ``ready``.
        """
        text = col("text")
        state = when((text == "") | text.startswith(policy.PENDING_PREFIX), "pending")
        state = state.when(has_leak(text), "leaking").otherwise("ready")
        changes = with_text(
            self.changes,
            self._texts.withColumn("text", state),
            "text_key",
            "changed_state",
        )
        changes = materialize(changes.join(self._authors, "seq"))
        imported = materialize(
            get_imported_versions(self.articles).select(
                "category_id", state.alias("first_state")
            )
        )

        tickets = labelled_tickets.select(
            "inquiry_id", "category_id", "agent_id", col("opened_at").alias("ts")
        )
        tickets = materialize(
            salted_join(tickets, imported, "category_id", "inquiry_id")
        )
        ticket_versions = with_highest_as_of(
            tickets, changes, "category_id", "ts", "seq", "inquiry_id"
        )
        return salted_join(
            ticket_versions,
            changes.select("seq", "who", "changed_state"),
            "seq",
            "inquiry_id",
            "left",
        ).select(
            "inquiry_id",
            "category_id",
            "agent_id",
            col("seq").alias("version_seq"),
            col("who").alias("changed_by"),
            coalesce("changed_state", "first_state").alias("article_state"),
        )

    def documents(self) -> DataFrame:
        """Return the editor view of each article: its texts, approvals, statements, shared block and last author."""
        last_change = self._newest.select(
            "category_id", "version_no", col("changed_seq").alias("seq")
        )
        authors = prefilter_for_join(self._authors, last_change, ["seq"])
        documents = self._reviewed().join(
            self.articles.select("category_id", "title", "source"), "category_id"
        )
        for view in (
            self.current_text(),
            self.shared_blocks(),
            last_change.join(authors, "seq", "left"),
        ):
            documents = documents.join(view, "category_id")
        return documents.select(
            *["category_id", "title", "source", "published", "draft", "draft_pending"],
            *[
                "generalized",
                "reference_confirmed",
                "statements",
                "block_id",
                "block_text",
            ],
            worst_verdict(col("statements.verdict")).alias("legal_status"),
            (col("version_no") + 1).alias("history_entries"),
            when(isnull("seq"), policy.BASELINE_AUTHOR)
            .otherwise(col("who"))
            .alias("last_changed_by"),
        )

    def review_state(self) -> DataFrame:
        """Return the approvals in effect at the end of the log, with the ``verdicts`` of the legal statements."""
        verdicts = col("statements.verdict").alias("verdicts")
        return self._reviewed().select(
            "category_id", "generalized", verdicts, "reference_confirmed"
        )

    def _reviewed(self) -> DataFrame:
        """Return the approvals and the legal ``statements``, with their notes, at the end of the log.

        A publish that changes the text invalidates ``generalized`` and, for an article based on an external
        regulation, every verdict. A confirmation applies only if it comes after the last such publish.
        """
        invalidations = (
            self.changes.filter(~col("is_restore"))
            .groupBy("category_id")
            .agg(F.max("seq").alias("voided"))
        )
        flags = (
            self.events.filter(_is_action("confirm_general", "toggle_reference"))
            .groupBy("category_id")
            .agg(
                F.max(when(_is_action("confirm_general"), col("seq"))).alias(
                    "confirmed"
                ),
                count_distinct(when(_is_action("toggle_reference"), col("seq"))).alias(
                    "toggles"
                ),
            )
        )
        statements = self.articles.select(
            "category_id", posexplode("statements").alias("idx", "statement")
        )
        legal_confirmations = (
            self.events.filter(_is_action("confirm_legal"))
            .groupBy("category_id", "idx")
            .agg(F.max("seq").alias("seq"))
            .join(statements, ["category_id", "idx"])
            .groupBy("category_id")
            .agg(map_from_entries(collect_list(struct("idx", "seq"))).alias("legal"))
        )
        invalidated_seq = col("voided")
        legal_invalidated_seq = when(col("source") == "external", invalidated_seq)

        def apply_review(statement: Column, idx: Column) -> Column:
            verdict = when(legal_invalidated_seq.isNotNull(), "unverified").otherwise(
                statement["verdict"]
            )
            note = when(
                legal_invalidated_seq.isNotNull(), policy.RECHECK_NOTE
            ).otherwise(statement["note"])
            confirmed_seq = try_element_at("legal", idx)
            is_newly_confirmed = (
                confirmed_seq >= coalesce(legal_invalidated_seq, confirmed_seq)
            ) & ~verdict.eqNullSafe("confirmed")
            confirmed_note = concat_ws(
                " ", when(note != "", note), lit(policy.CONFIRMED_NOTE)
            )
            return struct(
                statement["statement"].alias("statement"),
                when(is_newly_confirmed, "confirmed")
                .otherwise(verdict)
                .alias("verdict"),
                when(is_newly_confirmed, confirmed_note).otherwise(note).alias("note"),
            )

        state = self.articles
        for event_summary in (invalidations, flags, legal_confirmations):
            state = state.join(event_summary, "category_id", "left")
        return state.select(
            "category_id",
            coalesce(
                col("confirmed") > invalidated_seq, invalidated_seq.isNull()
            ).alias("generalized"),
            coalesce(transform("statements", apply_review), array()).alias(
                "statements"
            ),
            (coalesce("toggles", lit(0)) % 2 == 0).alias("reference_confirmed"),
        )

    def readiness(self) -> DataFrame:
        """Return the three editorial statuses, each ``ok``, ``warn`` or ``unk``. A leak overrides ``generalized``."""
        legal_verdict = worst_verdict(col("verdicts"))
        generalized = (
            when(has_leak(col("published")), "warn")
            .when(col("generalized"), "ok")
            .otherwise("unk")
        )
        return (
            self.review_state()
            .join(self.published, "category_id")
            .select(
                "category_id",
                generalized.alias("generalized_status"),
                when(legal_verdict == "ok", "ok")
                .when(legal_verdict == "unknown", "unk")
                .otherwise("warn")
                .alias("law_status"),
                when(col("reference_confirmed"), "ok")
                .otherwise("unk")
                .alias("reference_status"),
            )
        )

    def shared_blocks(self) -> DataFrame:
        """Return each article's shared block with its latest edit from any article, and the other articles using it."""
        article_blocks = self.articles.select("category_id", "shared_block.*")
        saves = self.events.filter(_is_action("save_block")).select(
            "category_id", "seq", _event_text().alias("edit")
        )
        blocks = (
            article_blocks.filter(col("block_id").isNotNull())
            .join(
                latest_per_key(saves, ["category_id"], ["seq"]), "category_id", "left"
            )
            .groupBy("block_id")
            .agg(
                F.max("seq").alias("edited_seq"),
                max_by("edit", "seq").alias("edit"),
                sort_array(collect_list("category_id")).alias("used_in"),
            )
        )
        return article_blocks.join(blocks, "block_id", "left").select(
            "category_id",
            "block_id",
            when(col("block_id").isNotNull(), coalesce("edit", "text")).alias(
                "block_text"
            ),
            "edited_seq",
            coalesce(array_remove("used_in", col("category_id")), array()).alias(
                "also_used_in"
            ),
        )
