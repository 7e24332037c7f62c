"""DuckDB expressions and subqueries shared by the ``*_SQL`` statements."""

NOW = "TIMESTAMP '2026-09-01 00:00:00'"

# DuckDB's \b and \s are ASCII-only, so use explicit Unicode character classes.
NON_WORD = r"[^\pL\pM\p{Nd}\p{Pc}]"
WHITESPACE = r"'[\t-\r\x{85}\pZ]+'"
PROFANITY = (
    f"'(?i)fuck|shit|damn|(^|{NON_WORD})ass($|{NON_WORD})|asshole|bitch|crap|bastard'"
)
PLACEHOLDER = r"'\{\{[^}]+\}\}'"
LEAK = r"'\{\{[^}]+\}\}|#[0-9]{3,}'"


def profane(text: str) -> str:
    return f"coalesce(regexp_matches({text}, {PROFANITY}), false)"


def words(text: str) -> str:
    return rf"regexp_extract_all(lower({text}), '[\pL\pN]+')"


def humanize(identifier: str) -> str:
    return f"replace(upper({identifier}[1]) || lower({identifier}[2:]), '_', ' ')"


def filled(text: str) -> str:
    return f"replace(replace({text}, '{{{{Order Number}}}}', 'ORD-48213'), '{{{{Invoice Number}}}}', 'INV-77042')"


def squeezed(text: str) -> str:
    return f"trim(regexp_replace({text}, {WHITESPACE}, ' ', 'g'), ' ')"


def cleaned(text: str) -> str:
    return squeezed(f"regexp_replace({filled(text)}, {PLACEHOLDER}, '', 'g')")


def rounded(dividend: str, divisor: str) -> str:
    """Return SQL for the quotient rounded to the nearest integer, with ties rounded away from zero."""
    return f"(sign({dividend}) * ((2 * abs({dividend}) + {divisor}) // nullif(2 * {divisor}, 0)))"


def mean(pct: str, weight: str, condition: str = "true") -> str:
    """Return SQL for a weighted mean, computed with exact arithmetic and rounded to one decimal place."""
    filter_clause = f"FILTER ({condition} AND {pct} IS NOT NULL)"
    return f"({rounded(f'sum(({pct} * 10)::HUGEINT * {weight}) {filter_clause}', f'sum({weight}) {filter_clause}')} * 0.1)::DECIMAL(4,1)"


def band(score: str) -> str:
    return f"""CASE WHEN {score} >= 80 THEN 'ok' WHEN {score} >= 55 THEN 'warn' WHEN {score} < 55 THEN 'bad'
        ELSE 'muted' END"""


def _words_within_distance(
    first_pattern: str, max_gap: int, second_pattern: str
) -> str:
    """Return a predicate matching two whole words on one line of topic_text, at most ``max_gap`` characters apart."""
    separator = NON_WORD[:-1] + r"\n]"
    gap_pattern = f"{separator}(.{{0,{max_gap - 2}}}{separator})?"
    return f"regexp_matches(topic_text, '(?i)(^|{NON_WORD})({first_pattern}){gap_pattern}({second_pattern})($|{NON_WORD})')"


PROMOTED_CATEGORY = f"""CASE
    WHEN {_words_within_distance("hours?|time", 25, "call|reach|contact|speak")} THEN 'support_hours_inquiry'
    WHEN {_words_within_distance("lodge|file|filing", 20, "complaint|claim|reclamation")} THEN 'formal_complaint_filing' END"""

CLEAN_RECORD = f"NOT {profane('instruction')} AND NOT {profane('response')}"
USABLE_CELL = "n >= 15 AND NOT autofail AND accuracy_pct IS NOT NULL"
NEWEST_FIRST = "ORDER BY captured_at DESC, snapshot_id DESC"

MATCH_PCT = f"""CASE WHEN draft IS NOT NULL AND reference_answer IS NOT NULL THEN {
    rounded(
        f"(100 * len(list_intersect({words('draft')}, {words('reference_answer')})))",
        f"len(list_distinct({words('draft')} || {words('reference_answer')}))",
    )
}::INTEGER END"""

LEGAL_STATUS = """CASE WHEN coalesce(len(statements), 0) = 0 THEN 'unknown'
    WHEN list_contains([s.verdict FOR s IN statements], 'disputed') THEN 'bad'
    WHEN list_contains([s.verdict FOR s IN statements], 'unverified') THEN 'warning' ELSE 'ok' END"""

BACKLOG = "(SELECT * FROM inquiries ANTI JOIN classifications USING (inquiry_id))"

# Latest category hint per ticket, ignoring hints that are not in the taxonomy.
HINTED_LABELS = f"""(
    SELECT inquiry_id, category_id FROM raw_inquiry_snapshots JOIN categories ON category_hint = category_id
    QUALIFY row_number() OVER (PARTITION BY inquiry_id {NEWEST_FIRST}) = 1)"""

LATEST_SNAPSHOTS = f"""(
    SELECT * FROM raw_inquiry_snapshots QUALIFY row_number() OVER (PARTITION BY inquiry_id {NEWEST_FIRST}) = 1)"""

# Classified tickets ranked within each category, most recent first.
RANKED_TICKETS = """(
    SELECT *, row_number() OVER (PARTITION BY category_id ORDER BY opened_at DESC, inquiry_id)::INTEGER AS example_no
    FROM inquiries JOIN classifications USING (inquiry_id))"""

LATEST_JUDGMENTS = """(
    SELECT agent_id, category_id, coalesce(autofail, false) AS autofail,
        CASE WHEN autofail THEN NULL ELSE accuracy_pct END AS accuracy_pct
    FROM judgments
    QUALIFY row_number() OVER (PARTITION BY agent_id, category_id ORDER BY judged_at DESC, judgment_id DESC) = 1)"""


def label_count(outer_table: str) -> str:
    """Return a correlated subquery that counts the labels for each category in ``outer_table``."""
    return f"(SELECT count(*) FROM classifications labels WHERE labels.category_id = {outer_table}.category_id)"
