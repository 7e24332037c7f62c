"""Test column expressions against hand-computed values and exact arithmetic. All text inputs are synthetic."""

import html
import math
import random
import re
from datetime import datetime
from decimal import Decimal
from fractions import Fraction

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col

from tests.brute_force import table_diff
from ticketloom.functions import scores, text
from ticketloom.functions.diff import compare_texts
from ticketloom.functions.times import hour_start, timestamp_ntz_literal
from ticketloom.policy import PROMOTION_RULES
from ticketloom.scratch import create_literal_table


def assert_maps(spark, column_fn, expected, value_type="string"):
    input_df = create_literal_table(
        spark, [(value,) for value in expected], f"value {value_type}"
    )
    assert dict(input_df.select("value", column_fn(col("value"))).collect()) == expected


def test_humanize_capitalises_only_the_first_letter(spark):
    assert_maps(
        spark,
        text.humanize,
        {"set_up_VAT": "Set up vat", "école": "École", "_x": " x", "": "", None: None},
    )


def test_blocklist_matches_substrings_but_requires_word_boundaries_for_short_term(
    spark,
):
    expected = {
        "goddamn": True,
        "SCRAP": True,
        "an ass.": True,
        "assist, password": False,
        "éass": False,
        None: False,
    }
    assert_maps(spark, text.is_profane, expected)
    assert_maps(
        spark,
        text.blocked_term,
        {"SCRAP, damn": "crap", "asshole": "asshole", "fine": None},
    )


@pytest.mark.parametrize(
    "blocklist", [r"heck|\bdarn\b", r"(h|d)(eck|arn)\b", r"x?heck|darn$"]
)
def test_blocklist_accepts_custom_regex(spark, blocklist):
    expected = {"HECK": True, "oh darn": True, "darning": False, "damn": False}
    assert_maps(spark, lambda value: text.is_profane(value, blocklist), expected)


def test_clean_template_fills_known_placeholders_strips_others_and_normalizes_whitespace(
    spark,
):
    expected = {
        "Order {{Order Number}} for {{Name}} ok": "Order ORD-48213 for ok",
        "\t{{Invoice Number}}\u00a0\r\n": "INV-77042",
        "{{order number}}": "",
        "{{a {{Order Number}}\n}}!": "!",
        "{{}} {{open": "{{}} {{open",
    }
    assert_maps(spark, text.clean_template, expected)


def test_leaks_extracts_placeholders_and_long_ascii_numbers(spark):
    expected = {
        "#123 {{A}} #123": ["#123", "{{A}}", "#123"],
        "#12 {{}} ORD-48213 #١٢٣": [],
        None: [],
    }
    assert_maps(spark, text.leaks, expected)


def test_first_matching_rule_takes_precedence(spark):
    rules = [(rule.category_id, rule.pattern) for rule in PROMOTION_RULES]
    expected = {
        "what time can I call to lodge a claim": "support_hours_inquiry",
        "I want to FILE a complaint": "formal_complaint_filing",
        "time\rto call": "support_hours_inquiry",
        "time\nto call": None,
        "call me any time": None,
        "profile complaint": None,
    }
    assert_maps(spark, lambda value: text.first_matching_label(value, rules), expected)


def test_phrases_overlap_and_skip_short_words(spark):
    expected = {
        "Gift-wrapping, TORE a hole; gift wrapping": [
            "gift wrapping",
            "wrapping tore",
            "hole gift",
        ],
        "\U00010428\U00010429 four": [],
        "": [],
    }
    assert_maps(spark, text.phrases, expected)


def test_bands_and_compliance_at_boundary_values(spark):
    bands = {"80.0": "ok", "79.9": "warn", "55.0": "warn", "54.9": "bad"}
    assert_maps(
        spark,
        scores.band,
        {None: "muted", **{Decimal(k): v for k, v in bands.items()}},
        scores.PERCENT_TYPE,
    )
    values = [None, Decimal("52.9"), Decimal("78.7")]
    assert_maps(
        spark,
        scores.cell_compliance,
        dict(zip(values, [None, 45, Decimal("70.7")])),
        scores.PERCENT_TYPE,
    )
    assert_maps(
        spark,
        scores.overall_compliance,
        dict(zip(values, [None, 50, 70])),
        scores.PERCENT_TYPE,
    )


def test_divide_half_up_matches_exact_arithmetic(spark):
    rng = random.Random(0)
    pairs = [(a, b) for a in range(-7, 8) for b in range(-4, 5)]
    pairs += [
        (rng.randrange(-(10**18), 10**18), rng.randrange(1, 10**17)) for _ in range(200)
    ]
    quotients_df = create_literal_table(spark, pairs, "a bigint, b bigint").withColumn(
        "rounded", scores.divide_half_up(col("a"), col("b"))
    )
    for a, b, rounded in quotients_df.collect():
        magnitude = math.floor(abs(Fraction(a, b)) + Fraction(1, 2)) if b else None
        assert rounded == (magnitude if a * b >= 0 else -magnitude)


def test_hour_start_preserves_hour_in_dst_gap(spark):
    hour = hour_start(timestamp_ntz_literal(datetime(2026, 3, 8, 2, 59, 59, 999999)))
    assert (
        spark.range(1).select(hour.cast("string")).first()[0] == "2026-03-08 02:00:00"
    )


def test_diff_emits_deletions_before_insertions():
    assert compare_texts("pay in 14 days", "pay in 30 days") == (
        6,
        1,
        1,
        "pay in <del>14</del><ins>30</ins> days",
    )


diff_texts = st.lists(
    st.sampled_from(["a ", "b ", "c", " ", "\n", "\u00a0", "\x1c", "<del>", "&amp;"])
).map("".join)


@given(diff_texts, diff_texts)
def test_diff_matches_brute_force_and_round_trips_both_texts(old, new):
    *counts, markup = compare_texts(old, new)
    assert (*counts, markup) == table_diff(old, new)
    assert html.unescape(re.sub(r"<ins>[^<]*</ins>|</?del>", "", markup)) == old
    assert html.unescape(re.sub(r"<del>[^<]*</del>|</?ins>", "", markup)) == new


def test_diff_handles_texts_longer_than_one_block():
    rng = random.Random(0)
    old, new = (" ".join(rng.choices("abcdefgh", k=count)) for count in (1100, 300))
    assert compare_texts(old, new) == table_diff(old, new)
