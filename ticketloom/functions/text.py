"""Text expressions: display names, tokenization, blocklist matching, placeholders and keyword rules."""

import re
from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    concat,
    lit,
    lower,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    regexp_substr,
    replace,
    sha2,
    split,
    substr,
    substring,
    translate,
    trim,
    unhex,
    upper,
    when,
)

from ticketloom import policy

_WORD_CHARACTERS = r"\p{L}\p{N}"
_LEAK_PATTERN = f"{policy.PLACEHOLDER}|{policy.CASE_NUMBER}"

# Case-insensitive, with Unicode character classes and word boundaries; a dot matches anything but a line feed.
_RULE_FLAGS = "(?iUd)"

# Shorter words are not informative enough to label a theme.
KEYWORD_MIN_LENGTH = 4


def humanize(identifier: Column) -> Column:
    """Convert an identifier to sentence case, e.g. ``set_up_VAT`` to ``Set up vat``."""
    spaced = translate(identifier, "_", " ")
    return concat(upper(substring(spaced, 1, 1)), lower(substr(spaced, lit(2))))


def normalise_whitespace(text: Column) -> Column:
    """Replace each run of Unicode whitespace with one space and trim both ends."""
    return trim(regexp_replace(text, r"(?U)\s+", " "))


def words(text: Column) -> Column:
    """Tokenize text into lowercase alphanumeric words, preserving order."""
    return regexp_extract_all(lower(text), lit(f"[{_WORD_CHARACTERS}]+"), 0)


def phrases(text: Column) -> Column:
    """Extract the distinct bigrams in which both words meet the minimum keyword length."""
    normalised = regexp_replace(lower(text), f"[^{_WORD_CHARACTERS}]+", " ")
    keyword_pattern = f"[^ ]{{{KEYWORD_MIN_LENGTH},}}"
    # Capture inside a lookahead so that bigrams can overlap.
    return array_distinct(
        regexp_extract_all(
            normalised, lit(f"(?<![^ ])(?=({keyword_pattern} {keyword_pattern}))"), 1
        )
    )


def sentences(text: Column) -> Column:
    """Split text into sentences after each ``.``, ``!`` or ``?`` followed by whitespace."""
    return split(normalise_whitespace(text), r"(?<=[.!?]) ")


def _blocklist_regex(blocklist: str) -> str:
    """Build the blocklist regex, adding a first-character lookahead if the blocklist is a plain list of terms.

    The lookahead rejects most positions with one comparison instead of one per term, which makes the
    scan about three times as fast.
    """
    term_matches = [
        re.fullmatch(r"(?:\\b)?(\w)\w*(?:\\b)?", term) for term in blocklist.split("|")
    ]
    lookahead = (
        f"(?=[{''.join(sorted({match[1] for match in term_matches}))}])"
        if all(term_matches)
        else ""
    )
    return f"{_RULE_FLAGS}{lookahead}(?:{blocklist})"


def is_profane(text: Column, blocklist: str = policy.BLOCKLIST) -> Column:
    """Return whether the text contains a blocked term. Null text returns false."""
    return text.isNotNull() & text.rlike(_blocklist_regex(blocklist))


def blocked_term(text: Column, blocklist: str = policy.BLOCKLIST) -> Column:
    """Return the first blocked term in the text, lowercased, or null if there is none."""
    return lower(regexp_substr(text, lit(_blocklist_regex(blocklist))))


def _fill_placeholders(text: Column, values: Mapping[str, str]) -> Column:
    for placeholder, value in values.items():
        text = replace(text, lit(placeholder), lit(value))
    return text


def clean_template(
    text: Column, values: Mapping[str, str] = policy.PLACEHOLDER_VALUES
) -> Column:
    """Render a template as plain text: fill known placeholders, remove unknown ones and normalise whitespace."""
    return normalise_whitespace(
        regexp_replace(_fill_placeholders(text, values), policy.PLACEHOLDER, "")
    )


def count_unknown_placeholders(
    text: Column, values: Mapping[str, str] = policy.PLACEHOLDER_VALUES
) -> Column:
    """Count the placeholders that :func:`clean_template` removes because they have no value."""
    return regexp_count(_fill_placeholders(text, values), lit(policy.PLACEHOLDER))


def leaks(text: Column) -> Column:
    """Extract placeholders and case numbers, both of which indicate client-specific text."""
    return regexp_extract_all(coalesce(text, lit("")), lit(_LEAK_PATTERN), 0)


def has_leak(text: Column) -> Column:
    """Return whether :func:`leaks` finds any match."""
    return text.isNotNull() & text.rlike(_LEAK_PATTERN)


def build_whole_word_pattern(keywords: Iterable[str]) -> str:
    """Build a regex matching any of the keywords with no adjacent letter, digit or underscore."""
    word_char = f"[{_WORD_CHARACTERS}_]"
    return f"(?<!{word_char})(?:{'|'.join(map(re.escape, keywords))})(?!{word_char})"


def first_matching_label(text: Column, rules: Iterable[tuple[str, str]]) -> Column:
    """Return the label of the first ``(label, pattern)`` rule that matches, ignoring case, or null."""
    candidate_labels = [
        when(text.rlike(_RULE_FLAGS + pattern), label) for label, pattern in rules
    ]
    return coalesce(*candidate_labels, lit(None).cast("string"))


def text_key(text: Column) -> Column:
    """Hash text with SHA-256 into a compact key for comparisons and shuffles. Empty text maps to an empty key."""
    return unhex(when(text == "", "").otherwise(sha2(text, 256)))
