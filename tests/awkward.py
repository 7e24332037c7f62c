"""Small edge-case tables: ties, nulls, duplicates, unusual text, and a skewed key holding a third of the rows.

All names and texts are synthetic test data, including the profane and corrupted ones.
"""

import random
from datetime import datetime, timedelta
from decimal import Decimal

from ticketloom.sources import tables
from ticketloom.sources.tables import Table

# A table folder stores prompt routes as an extra column of the categories table.
ROUTED_CATEGORIES = Table("categories", f"{tables.CATEGORIES.ddl}, prompt_key string")

CATEGORY_ROWS = [
    ("track_order", "order", "Orders", "Track", True, None),
    ("cancel_order", "order", "Orders", "Cancel", True, "tuned"),
    ("Cancel_order", "order", "Orders, old", "Cancel", False, ""),
    ("set_up_VAT", "invoice", "Invoicing", ' "VAT", set-up ', True, None),
    ("café_voucher", "a/b=c", "Invoicing", "Café\r\nvoucher", True, None),
    ("formal_complaint_filing", "feedback", "Feedback", "\U0001f642", True, None),
    ("", "", "", "", True, None),
    ("unused", "007", "Unused", "\uff5e", False, None),
]
CATEGORY_ID_VALUES = [row[0] for row in CATEGORY_ROWS[:-1]] + ["gone", "track_order "]
AGENTS = ["ana", "Ana", "bo", "cy", "", "left,the\ndesk"]
CLIENTS = [
    "Guest",
    "guest",
    " Guest",
    "",
    "Zoé",
    "Zoe\u0301",
    'O"Neil, Pat',
    "#1",
    "NULL",
    "\U0001f642",
    "\uff5e",
]
TEXT_FRAGMENTS = [
    "where is my parcel",
    "please cancel this order",
    "what time can I call",
    "what time\ncan I call",
    "what TIME\rcan I reach you",
    "hours " + "x" * 23 + " speak",
    "hours " + "x" * 24 + " speak",
    "I want to FILE a complaint",
    "the défile ended in a claim",
    "profile complaint",
    "hotline_1 phone2 téléphone",
    "your Phone, please",
    "goddamn form",
    "SCRAP it",
    "assist with my password",
    "éass assé",
    "(ass)",
    "Order {{Order Number}} for {{Name}}",
    "{{a {{Invoice Number}} }} {{}} {{open",
    "see #123, #12 or #\u0661\u0662\u0663",
    'say "hi", C:\\new\\',
    "a < b && c > d",
    "One two three four five six seven eight.",
    "This sentence is shared by more than one article!",
    "请问 ΟΔΟΣ Straße",
    "",
    "...",
]
SEPARATORS = [" ", "  ", "\t", "\r\n", "\u00a0", "\u2003", ". "]
PERCENTS = [
    None,
    *map(
        Decimal,
        "0.0 0.1 44.9 53.0 54.9 55.0 59.9 60.0 70.2 70.3 79.9 80.0 100.0".split(),
    ),
]
ACTIONS = 4 * ["publish", "restore"]
ACTIONS += [
    "save_draft",
    "discard",
    "confirm_general",
    "confirm_legal",
    "toggle_reference",
    "save_block",
    "PUBLISH",
]


def generate_edge_case_tables(seed: int) -> dict[Table, list[tuple]]:
    """Generate rows for every input table. Only key and required-column constraints are guaranteed to hold."""
    rng = random.Random(seed)
    choice = rng.choice

    def maybe_null(value: object) -> object:
        return None if rng.random() < 0.15 else value

    def skewed_choice(values: list) -> object:
        return values[0] if rng.random() < 1 / 3 else choice(values)

    def make_text() -> str:
        return choice(SEPARATORS).join(
            rng.choices(TEXT_FRAGMENTS, k=choice([1, 1, 2, 3]))
        )

    def make_timestamp() -> datetime:
        # The first timestamp falls in New York's daylight saving time gap.
        base_time = choice(
            [datetime(2026, 3, 8, 2), datetime(2026, 7, 1), datetime(2026, 8, 1)]
        )
        return base_time + timedelta(microseconds=choice([-1, 0, 0, 1, 1_800_000_000]))

    def sample_ids(count: int) -> list[int]:
        return rng.sample(range(-5, count * 3), count)

    def make_snapshot() -> tuple:
        hint = maybe_null(skewed_choice([*CATEGORY_ID_VALUES, "uncategorized"]))
        return (
            skewed_choice(tickets),
            skewed_choice(CLIENTS),
            make_text(),
            hint,
            maybe_null(skewed_choice(AGENTS)),
            make_timestamp(),
        )

    def add_duplicates(rows: list[tuple]) -> list[tuple]:
        return rng.sample(
            rows + rng.choices(rows, k=len(rows) // 5), len(rows) + len(rows) // 5
        )

    def make_article(category: str) -> tuple:
        verdicts = rng.choices(
            ["confirmed", "internal", "unverified", "disputed", "DISPUTED", None],
            k=choice([0, 1, 3]),
        )
        statements = [
            maybe_null({"statement": make_text(), "verdict": verdict, "note": None})
            for verdict in verdicts
        ]
        block = {
            "block_id": maybe_null(choice(["b1", "b1", ""])),
            "text": maybe_null(make_text()),
        }
        body = choice([*versions, "(pending content)", "(pending content, really)"])
        source = choice(["external", "external", "internal", "External", None])
        return (
            category,
            make_text(),
            body,
            make_timestamp(),
            "editor",
            source,
            maybe_null(make_text()),
            maybe_null(statements),
            maybe_null(block),
        )

    def make_event(seq: int) -> tuple:
        idx = choice([0, 0, 0, 1, 1, 2, 7, -1, 2**31 - 1, None])
        return (
            seq,
            skewed_choice(CATEGORY_ID_VALUES),
            make_timestamp(),
            maybe_null("editor"),
            choice(ACTIONS),
            maybe_null(choice(versions)),
            idx,
        )

    tickets = [f"INQ-{number}" for number in range(600)] + ["", "inq-1"]
    versions = ["", *(make_text() for _ in range(8))]
    intents = [
        *CATEGORY_ID_VALUES,
        "complaint",
        "contact_customer_service",
        "_odd__NAME",
    ]
    codes = ["ORDER", "ORDER", "REFUND", "INVOICE", "CONTACT", "order", "OTHER"]
    score_keys = [
        (agent, category) for agent in AGENTS for category in CATEGORY_ID_VALUES
    ]
    return {
        tables.CORPUS: [
            (
                pos,
                maybe_null(make_text()),
                maybe_null(make_text()),
                maybe_null(skewed_choice(intents)),
                maybe_null(choice(codes)),
            )
            for pos in sample_ids(300)
        ],
        tables.INCOMING_TICKETS: add_duplicates(
            [tuple(map(maybe_null, make_snapshot())) for _ in range(200)]
        ),
        tables.SNAPSHOTS: [(row_id, *make_snapshot()) for row_id in sample_ids(900)],
        tables.INQUIRIES: [
            (
                ticket,
                skewed_choice([*CLIENTS, ticket]),
                make_text(),
                maybe_null(skewed_choice(AGENTS)),
                make_timestamp(),
            )
            for ticket in rng.sample(tickets, 400)
        ],
        tables.CLASSIFICATIONS: [
            (ticket, skewed_choice(CATEGORY_ID_VALUES), make_timestamp())
            for ticket in rng.sample(tickets, 380)
        ],
        ROUTED_CATEGORIES: CATEGORY_ROWS,
        tables.ROSTER: [
            (agent, make_text(), "Adviser", *rng.choices(PERCENTS, k=3))
            for agent in [*AGENTS[:-1], "new"]
        ],
        tables.SCORES: [
            (
                *key,
                choice(PERCENTS),
                choice([0, 3, 14, 15, 15, 30, 10**6, 10**6 + 1, 10**17]),
                rng.random() < 0.1,
            )
            for key in rng.sample(score_keys, 36)
        ],
        tables.JUDGMENTS: add_duplicates(
            [
                (
                    row_id,
                    *map(maybe_null, choice(score_keys)),
                    choice(PERCENTS),
                    maybe_null(rng.random() < 0.15),
                    make_timestamp(),
                )
                for row_id in sample_ids(150)
            ]
        ),
        tables.ARTICLES: [
            make_article(category)
            for category in CATEGORY_ID_VALUES[:5] + CATEGORY_ID_VALUES[6:8]
        ],
        tables.ARTICLE_EVENTS: add_duplicates(
            [make_event(seq) for seq in sample_ids(250)]
        ),
        tables.ANSWER_PAIRS: [
            (
                row_id,
                maybe_null(skewed_choice(CATEGORY_ID_VALUES)),
                *(maybe_null(choice(versions)) for _ in range(4)),
            )
            for row_id in sample_ids(80)
        ],
    }
