"""Jobs that call a language model. Responses are cached, so later runs never repeat a successful request.

Failed calls are stored with their failure reason and retried on the next run. Each task makes one call at
a time. There is one task per core, unless ``parallel_calls`` sets a concurrency limit.
"""

from collections import Counter
from dataclasses import dataclass, field
from datetime import datetime
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_prepend,
    col,
    concat,
    count,
    count_if,
    expr,
    isnotnull,
    isnull,
    lit,
    nullif,
    pmod,
    sha2,
    to_json,
    when,
    xxhash64,
)

from ticketloom.functions.text import has_leak, text_key
from ticketloom.learning import prompting
from ticketloom.learning.language_models import LanguageModel
from ticketloom.operators.joins import salted_join
from ticketloom.operators.keyed import find_new_rows
from ticketloom.plans.job import Metrics, job
from ticketloom.plans.labelling import get_current_backlog, insert_labels
from ticketloom.plans.publishing import build_current_queue
from ticketloom.scratch import materialize, materialize_with_metrics, observe_metrics
from ticketloom.sources.tables import (
    ARTICLES,
    CATEGORIES,
    PROMPT_ROUTES,
    PROMPT_TEMPLATES,
    Table,
)
from ticketloom.sources.warehouse import Warehouse

MODEL_ANSWERS = Table(
    "model_answers",
    "question_key binary, model string, answer string, failure string",
    required=("question_key",),
)
REPLY_DRAFTS = Table(
    "reply_drafts",
    "inquiry_id string, agent_id string, category_id string, prompt_key string, copilot_only boolean, "
    "status string, draft string, model string",
    key=("inquiry_id",),
)

QUESTIONS_PER_WRITE = 100_000


class ModelUnavailableError(RuntimeError):
    """Raised when consecutive failures open the circuit breaker. All responses received so far are persisted."""


@dataclass(frozen=True)
class _ModelRunner:
    """Sends requests to one model and tracks the ``asked``, ``answered`` and ``failed`` counts."""

    warehouse: Warehouse
    model: LanguageModel
    parallel_calls: int | None
    questions_per_write: int
    counts: Counter = field(
        default_factory=lambda: Counter(asked=0, answered=0, failed=0)
    )

    def with_answers(self, tickets: DataFrame, prompts: DataFrame) -> DataFrame:
        """Add the model's ``answer`` for each ticket's text, using the prompt for the ticket's ``topic``.

        Tickets with the same prompt and text are deduplicated into one request. A ticket with no prompt has a
        null ``question_key``, and one whose request failed has a key but a null answer.
        """
        prompt_id = sha2(to_json(array_prepend("wording", self.model.name)), 256)
        prompts = materialize(prompts.withColumn("prompt_id", prompt_id))
        tickets_with_prompts = salted_join(
            tickets, prompts.drop("wording"), "topic", "inquiry_id", "left"
        )
        question_key = text_key(concat("prompt_id", "topic_text")).alias("question_key")
        keyed_tickets = materialize(
            tickets_with_prompts.select(*tickets.columns, question_key)
        )

        requests = (
            keyed_tickets.select(
                "question_key", "topic", col("topic_text").alias("message")
            )
            .dropna()
            .distinct()
        )
        cache_misses = find_new_rows(requests, self._answers(), ["question_key"])
        pending, metrics = materialize_with_metrics(
            cache_misses.join(self._failed(), "question_key", "left")
        )
        num_batches = ceil(metrics["rows"] / self.questions_per_write)
        pending = pending.withColumn(
            "piece", pmod(xxhash64("question_key"), lit(max(num_batches, 1)))
        )
        if num_batches > 1:
            pending = materialize(pending.orderBy("piece"))
        for batch_no in range(num_batches):
            self._ask(pending.filter(col("piece") == batch_no), prompts)
        return salted_join(
            keyed_tickets, self._answers(), "question_key", "inquiry_id", "left"
        )

    def _answers(self) -> DataFrame:
        return (
            self.warehouse[MODEL_ANSWERS]
            .filter(isnull("failure"))
            .select("question_key", "answer")
        )

    def _failed(self) -> DataFrame:
        failed_calls = self.warehouse[MODEL_ANSWERS].filter(
            col("failure") != prompting.CIRCUIT_OPEN_MESSAGE
        )
        return failed_calls.select(
            "question_key", lit(True).alias("failed_before")
        ).distinct()

    def _ask(self, requests: DataFrame, prompts: DataFrame) -> None:
        """Send one batch of requests and persist the responses, so an interruption loses at most this batch."""
        num_partitions = (
            self.parallel_calls or self.warehouse.spark.sparkContext.defaultParallelism
        )
        requests_with_prompts = requests.dropDuplicates(["question_key"]).join(
            prompts, "topic"
        )
        # Keep requests with the same prompt adjacent so the model server can reuse its prompt cache.
        partitioned = requests_with_prompts.repartition(
            num_partitions
        ).sortWithinPartitions("topic")
        responses = prompting.query_model(
            self.model,
            partitioned.withColumn(
                "instructions", expr("array_join(wording, message)")
            ),
        )
        responses, observation = observe_metrics(
            responses.withColumn("model", lit(self.model.name)),
            failed=count("failure"),
            not_asked=count_if(col("failure") == prompting.CIRCUIT_OPEN_MESSAGE),
            reason=F.max(nullif("failure", lit(prompting.CIRCUIT_OPEN_MESSAGE))),
        )
        num_requests = self.warehouse.append(MODEL_ANSWERS, responses).count
        self.counts.update(
            asked=num_requests,
            answered=num_requests - observation.get["failed"],
            failed=observation.get["failed"],
        )
        if observation.get["not_asked"]:
            raise ModelUnavailableError(
                f"{self.model.name} keeps failing with {observation.get['reason']}: {dict(self.counts)}"
            )


@job
def classify_with_language_model(
    warehouse: Warehouse,
    model: LanguageModel,
    run_time: datetime,
    parallel_calls: int | None = None,
    questions_per_write: int = QUESTIONS_PER_WRITE,
) -> Metrics:
    """Predict each unlabelled ticket's class, then its category within that class, and store that as the label.

    No prompt lists the whole taxonomy, so it may be of any size. Only a category of the predicted class is accepted.
    The ``model_labels`` report has each ticket's ``outcome``: ``labelled``, ``no_category`` or ``model_failed``.
    """
    runner = _ModelRunner(warehouse, model, parallel_calls, questions_per_write)
    categories = warehouse[CATEGORIES]
    call_failed = isnotnull("question_key") & isnull("answer")
    backlog = get_current_backlog(warehouse).select(
        "inquiry_id", "topic_text", lit("").alias("topic")
    )
    class_predictions = runner.with_answers(
        backlog, prompting.build_class_prompt(categories)
    )
    class_predictions = class_predictions.select(
        "inquiry_id",
        "topic_text",
        col("answer").alias("topic"),
        call_failed.alias("class_failed"),
    )
    category_predictions = runner.with_answers(
        class_predictions, prompting.build_category_prompts(categories)
    )

    join_condition = (col("topic") == col("class_id")) & (
        col("answer") == col("category_id")
    )
    outcome = when(isnotnull("category_id"), "labelled").when(
        call_failed | col("class_failed"), "model_failed"
    )
    results = category_predictions.join(categories, join_condition, "left").select(
        "inquiry_id",
        "category_id",
        outcome.otherwise("no_category").alias("outcome"),
        lit(model.name).alias("model"),
    )
    inserted_labels = insert_labels(
        warehouse, warehouse.write_report("model_labels", results).rows, run_time
    )
    return {**runner.counts, "labelled": inserted_labels.count}


@job
def draft_agent_replies(
    warehouse: Warehouse,
    model: LanguageModel,
    parallel_calls: int | None = None,
    questions_per_write: int = QUESTIONS_PER_WRITE,
) -> Metrics:
    """Draft a reply to every classified ticket from its category's article. Drafts are for agents and are never sent.

    Instructions come from the routes' ``prompt_templates``. Each ticket gets either a draft with the status
    ``for_review``, or a status explaining why there is no draft.
    """
    runner = _ModelRunner(warehouse, model, parallel_calls, questions_per_write)
    prompts = prompting.build_drafting_prompts(
        warehouse[ARTICLES], warehouse[PROMPT_ROUTES], warehouse[PROMPT_TEMPLATES]
    )
    responses = runner.with_answers(
        build_current_queue(warehouse).withColumn("topic", col("category_id")), prompts
    )
    status = (
        when(col("article_state") != "ready", concat(lit("article_"), "article_state"))
        .when(isnull("question_key"), "article_leaks")
        .when(isnull("answer"), "model_failed")
        .when(col("answer") == "", "no_answer")
        .when(has_leak(col("answer")), "draft_leaks")
        .otherwise("for_review")
    )
    is_usable = col("status") == "for_review"
    results = responses.withColumns({"status": status, "model": lit(model.name)})
    drafts = REPLY_DRAFTS.conform(
        results.withColumn("draft", when(is_usable, col("answer")))
    )
    drafts, observation = observe_metrics(drafts, drafted=count_if(is_usable))
    write_result = warehouse.replace(REPLY_DRAFTS, drafts)
    return {
        "tickets": write_result.count,
        **runner.counts,
        "drafted": observation.get["drafted"],
    }
