"""Tests for jobs that call a language model, using stub models, canned responses and a dummy API key."""

import io
import json
from unittest import mock

import pytest

from tests.helpers import connect_duckdb, create_df, stopping_at, to_sorted_tuples
from ticketloom.learning import prompting
from ticketloom.learning.language_models import ChatEndpoint
from ticketloom.plans import assistant
from ticketloom.queries import assistant as queries
from ticketloom.queries.publishing import COPILOT_QUEUE_SQL
from ticketloom.scratch import create_literal_table
from ticketloom.sources.tables import (
    ARTICLES,
    CATEGORIES,
    CLASSIFICATIONS,
    INQUIRIES,
    PROMPT_ROUTES,
    PROMPT_TEMPLATES,
)


def model(complete_fn, model_name="scripted"):
    class StubModel:
        name = model_name
        complete = staticmethod(complete_fn)

    return StubModel()


def make_stub_model(category_fn, model_name="scripted"):
    """Return a stub model that always picks class ``x`` and delegates the category choice to ``category_fn``."""
    return model(
        lambda prompt, message: (
            "x" if "one class" in prompt else category_fn(prompt, message)
        ),
        model_name,
    )


def answered(succeeded, failed=0):
    return {"asked": succeeded + failed, "answered": succeeded, "failed": failed}


def categories(*names):
    return [(name, "x", "X", name.title(), True) for name in names]


def test_only_valid_category_ids_become_labels_and_responses_are_cached(
    warehouse_of, now
):
    texts = {
        "done": "pay",
        "a": "ship",
        "b": "ship",
        "c": "Ship",
        "d": "invented",
        "e": "",
    }
    warehouse = warehouse_of(
        {
            CATEGORIES: categories("ship", "pay"),
            INQUIRIES: [
                (ticket_id, "client", text, None, now)
                for ticket_id, text in texts.items()
            ],
            CLASSIFICATIONS: [("done", "ship", now)],
        }
    )
    echo_model = make_stub_model(
        lambda prompt, message: f" {message}\n" if "pay: Pay\nship: " in prompt else ""
    )
    assert assistant.classify_with_language_model(
        warehouse, echo_model, now
    ) == answered(8) | {"labelled": 2}
    same_name_model = make_stub_model(lambda *_: "pay")
    assert assistant.classify_with_language_model(
        warehouse, same_name_model, now
    ) == answered(0) | {"labelled": 0}
    newer_model = make_stub_model(lambda *_: "pay", "newer")
    assert assistant.classify_with_language_model(
        warehouse, newer_model, now
    ) == answered(6) | {"labelled": 3}
    labels = dict(to_sorted_tuples(warehouse[CLASSIFICATIONS].drop("classified_at")))
    assert labels == {
        "done": "ship",
        "a": "ship",
        "b": "ship",
        "c": "pay",
        "d": "pay",
        "e": "pay",
    }


def test_large_taxonomy_uses_hierarchical_classification(warehouse_of, now):
    taxonomy = [
        (f"c{n}", f"k{n % 60}", "Class", f"Topic {n}", True) for n in range(6000)
    ]
    texts = {
        "a": "k59 c5999",
        "b": "k0 c0",
        "other class": "k1 c0",
        "no class": "none c0",
    }
    warehouse = warehouse_of(
        {
            CATEGORIES: taxonomy,
            INQUIRIES: [
                (ticket_id, "client", text, None, now)
                for ticket_id, text in texts.items()
            ],
        }
    )
    short_context_model = model(
        lambda prompt, message: (
            message.split()["one category" in prompt]
            if prompt.count("\n") < 110
            else None
        )
    )
    assert assistant.classify_with_language_model(
        warehouse, short_context_model, now
    ) == answered(7) | {"labelled": 2}
    assert to_sorted_tuples(warehouse[CLASSIFICATIONS]) == [
        ("a", "c5999", now),
        ("b", "c0", now),
    ]


def test_counts_failures_and_preserves_responses_across_failures_and_crashes(
    warehouse_of, now
):
    tickets = [(f"{n:02}", "client", f"text {n}", None, now) for n in range(12)]
    warehouse = warehouse_of({CATEGORIES: categories("ship"), INQUIRIES: tickets})
    faulty_model = make_stub_model(
        lambda _, message: {}["choices"] if message == "text 0" else "ship"
    )
    with stopping_at(assistant.MODEL_ANSWERS.name, write=2):
        assistant.classify_with_language_model(
            warehouse, faulty_model, now, questions_per_write=6
        )
    saved_count = warehouse[assistant.MODEL_ANSWERS].count()
    assert 0 < saved_count < 12

    assert assistant.classify_with_language_model(
        warehouse, faulty_model, now
    ) == answered(23 - saved_count, 1) | {"labelled": 11}
    assert to_sorted_tuples(
        warehouse[assistant.MODEL_ANSWERS].select("failure").dropna()
    ) == [("KeyError('choices')",)]
    assert to_sorted_tuples(warehouse.report("model_labels"))[0] == (
        "00",
        None,
        "model_failed",
        "scripted",
    )
    healthy_model = make_stub_model(lambda *_: "ship")
    assert assistant.classify_with_language_model(
        warehouse, healthy_model, now
    ) == answered(1) | {"labelled": 1}


def test_template_placeholders_are_not_substituted_recursively(spark, now):
    templates = {
        "both": "$1 {ticket} {x} {article} {ticket}",
        "blank": " ",
        "missing": None,
    }
    articles_df = create_df(
        spark,
        ARTICLES,
        [(name, name, r"Say {ticket} \1", now, "seed") for name in templates],
    )
    templates_df = create_df(
        spark,
        PROMPT_TEMPLATES,
        [(f"draft_{name}", template) for name, template in templates.items()],
    )
    article = "\n---\nSay {ticket} \\1\n---\n"
    assert dict(
        to_sorted_tuples(
            prompting.build_drafting_prompts(
                articles_df, PROMPT_ROUTES.empty(spark), templates_df
            )
        )
    ) == {
        "both": ("$1 ", f" {{x}} {article} ", ""),
        "blank": (prompting.DRAFTING_PROMPT + article,),
        "missing": (prompting.DRAFTING_PROMPT + article,),
    }


def test_drafts_use_only_valid_articles(warehouse_of, now):
    bodies = {
        "sound": "Wait two days.",
        "pending": "(pending content)",
        "leaky": "As in case #1234.",
    }
    tickets = [
        ("sound", "hello"),
        ("sound", "{{Name}}"),
        ("sound", ""),
        ("sound", "fail"),
    ]
    tickets += [(label, "hello") for label in ("pending", "leaky", "bare", None)]
    warehouse = warehouse_of(
        {
            CATEGORIES: categories(*bodies, "bare"),
            ARTICLES: [
                (name, name, body, now, "seed") for name, body in bodies.items()
            ],
            PROMPT_TEMPLATES: [("draft_sound", "Be brief.")],
            INQUIRIES: [
                (str(n), "client", text, "a", now)
                for n, (_, text) in enumerate(tickets)
            ],
            CLASSIFICATIONS: [
                (str(n), label, now) for n, (label, _) in enumerate(tickets) if label
            ],
        }
    )
    echo_model = model(
        lambda prompt, message: (
            None if message == "fail" else message and prompt + message
        )
    )
    assert assistant.draft_agent_replies(warehouse, echo_model) == answered(
        3, failed=1
    ) | {"tickets": 7, "drafted": 1}
    assert [
        row[4:7] for row in to_sorted_tuples(warehouse[assistant.REPLY_DRAFTS])
    ] == [
        (True, "for_review", "Be brief.\n---\nWait two days.\n---\nhello"),
        (True, "draft_leaks", None),
        (True, "no_answer", None),
        (True, "model_failed", None),
        (True, "article_pending", None),
        (True, "article_leaks", None),
        (True, "article_missing", None),
    ]


def _create_questions_df(spark, messages):
    rows = [(message.encode(), "instructions", message) for message in messages]
    return create_literal_table(
        spark, rows, "question_key binary, instructions string, message string"
    ).coalesce(1)


def test_retries_failed_calls_and_records_failure_after_max_attempts(spark):
    calls = []

    def flaky_complete(_prompt, message):
        calls.append(message)
        if calls.count(message) <= int(message):
            raise TimeoutError
        return "answered"

    responses_df = prompting.query_model(
        model(flaky_complete),
        _create_questions_df(spark, "023"),
        attempts=3,
        first_wait=0,
    )
    assert to_sorted_tuples(responses_df) == [
        (b"0", "answered", None),
        (b"2", "answered", None),
        (b"3", None, "TimeoutError()"),
    ]


def test_unavailable_model_fails_the_job(warehouse_of, now):
    def raise_quota_error(*_):
        raise RuntimeError("out of credit")

    tickets = [(str(n), "client", f"text {n}", None, now) for n in range(30)]
    warehouse = warehouse_of({CATEGORIES: categories("ship"), INQUIRIES: tickets})
    with pytest.raises(assistant.ModelUnavailableError, match="out of credit"):
        assistant.classify_with_language_model(
            warehouse, model(raise_quota_error), now, parallel_calls=1
        )


def test_permanently_failing_requests_do_not_block_others(warehouse_of, now):
    tickets = [(str(n), "client", f"text {n}", None, now) for n in range(30)]
    warehouse = warehouse_of({CATEGORIES: categories("ship"), INQUIRIES: tickets})
    faulty_model = model(
        lambda prompt, message: {"new": "x" if "one class" in prompt else "ship"}[
            message
        ]
    )
    with pytest.raises(assistant.ModelUnavailableError):
        assistant.classify_with_language_model(
            warehouse, faulty_model, now, parallel_calls=1
        )
    for _ in range(2):
        metrics = assistant.classify_with_language_model(
            warehouse, faulty_model, now, parallel_calls=1
        )
        assert metrics == answered(0, failed=30) | {"labelled": 0}
    warehouse.append(
        INQUIRIES,
        create_df(warehouse.spark, INQUIRIES, [("30", "client", "new", None, now)]),
    )
    metrics = assistant.classify_with_language_model(
        warehouse, faulty_model, now, parallel_calls=1
    )
    assert metrics == answered(2, failed=30) | {"labelled": 1}


def test_chat_endpoint_request_and_response():
    response = io.BytesIO(
        json.dumps({"choices": [{"message": {"content": "ship"}}]}).encode()
    )
    # The URL and API key are dummy values.
    endpoint = ChatEndpoint(
        "https://models.example/v1/chat/completions",
        "small",
        {"Authorization": "Bearer made-up"},
    )
    with mock.patch("urllib.request.urlopen", return_value=response) as mock_urlopen:
        assert endpoint.complete("Choose.", "Where is it?") == "ship"
    request = mock_urlopen.call_args.args[0]
    assert request.get_header(
        "Authorization"
    ) == "Bearer made-up" and "made-up" not in repr(endpoint)
    assert [message["content"] for message in json.loads(request.data)["messages"]] == [
        "Choose.",
        "Where is it?",
    ]


def test_offline_labels_mostly_agree_with_hints(spark, sample_dir):
    hints_sql = "SELECT inquiry_id, category_id FROM raw_inquiry_snapshots JOIN categories ON category_hint = category_id"
    hints = set(connect_duckdb(sample_dir).sql(hints_sql).fetchall())
    labels = to_sorted_tuples(
        queries.classify_with_language_model(spark, sample_dir)
        .dropna()
        .drop("outcome", "model")
    )
    labels_with_hints = [label for label in labels if label[0] in dict(hints)]
    assert (
        len(hints.intersection(labels_with_hints)) >= 0.8 * len(labels_with_hints) > 30
    )


def test_offline_drafts_quote_their_category_article(spark, sample_dir):
    conn = connect_duckdb(sample_dir)
    bodies = dict(conn.sql("SELECT category_id, body FROM articles").fetchall())
    drafts = queries.draft_agent_replies(spark, sample_dir).collect()
    queue = conn.sql(COPILOT_QUEUE_SQL).fetchall()
    assert sorted(row.inquiry_id for row in drafts) == sorted(row[0] for row in queue)
    excerpts = [
        (row.draft.removeprefix("Thank you for your message."), row.category_id)
        for row in drafts
        if row.draft
    ]
    assert excerpts and all(
        set(draft.split()) <= set(bodies[category].split())
        for draft, category in excerpts
    )
