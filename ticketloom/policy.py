"""The support desk's business rules: thresholds, weights, word lists and fixed strings.

Operators use these values as defaults, so a desk with different rules can override them.
"""

from typing import NamedTuple

# Minimum number of tickets required to display a score or include it in an average.
MIN_SAMPLE = 15

# Colour band thresholds for percentages.
OK_THRESHOLD = 80
WARN_THRESHOLD = 55

# A category is flagged when at least this many agents score below this accuracy in it.
ALERT_MIN_AGENTS = 2
ALERT_THRESHOLD = 60

# A draft diverges from the confirmed answer when their word overlap is below this percentage.
DIVERGENCE_THRESHOLD = 80

# Instruction compliance is not measured. It is derived as accuracy minus an offset, with a lower bound.
COMPLIANCE_OFFSET = 8
COMPLIANCE_CELL_FLOOR = 45
COMPLIANCE_OVERALL_FLOOR = 50

# Size limits for the lists shown to editors and team leads.
TOP_CATEGORIES = 3
TOP_CLIENTS = 5
SCORECARD_EXAMPLES = 6
CATEGORY_EXAMPLES = 8


class Criterion(NamedTuple):
    """A weighted component of an agent's composite score. A scoped criterion also has a value per category."""

    id: str
    label: str
    weight_pct: int
    scoped: bool = False
    can_autofail: bool = False
    derived: bool = False


# The five criteria of the composite score, with their weights in percent.
CRITERIA = (
    Criterion("accuracy", "Accuracy & criticality", 35, scoped=True, can_autofail=True),
    Criterion("instruction", "Instruction compliance", 25, scoped=True, derived=True),
    Criterion("communication", "Communication", 20),
    Criterion("speed", "First response speed", 10),
    Criterion("dataQuality", "Classification data quality", 10),
)

# Maps the source file's class codes to display names.
CLASS_NAMES = {
    "ACCOUNT": "Account",
    "CANCEL": "Cancellations",
    "CONTACT": "Contact & Escalation",
    "DELIVERY": "Delivery",
    "FEEDBACK": "Feedback",
    "INVOICE": "Invoicing",
    "ORDER": "Orders",
    "PAYMENT": "Payment",
    "REFUND": "Refunds",
    "SHIPPING": "Shipping",
    "SUBSCRIPTION": "Subscriptions",
}

# Profanity pattern used to exclude text from the warehouse. Terms match as substrings to catch compounds,
# except the shortest, which needs word boundaries to avoid blocking "password" and "assist".
BLOCKLIST = r"fuck|shit|damn|\bass\b|asshole|bitch|crap|bastard"

# Template placeholder pattern, example values for two placeholders, and case number pattern.
PLACEHOLDER = r"\{\{[^}]+\}\}"
PLACEHOLDER_VALUES = {
    "{{Order Number}}": "ORD-48213",
    "{{Invoice Number}}": "INV-77042",
}
CASE_NUMBER = r"#[0-9]{3,}"


class PromotionRule(NamedTuple):
    """A category to create from the backlog, and the regex that matches its tickets."""

    category_id: str
    class_id: str
    class_name: str
    category_name: str
    pattern: str


# Backlog themes to promote to categories. The first matching rule wins.
PROMOTION_RULES = (
    PromotionRule(
        "support_hours_inquiry",
        "contact",
        "Contact & Escalation",
        "Support hours inquiry",
        r"\b(hours?|time)\b.{0,25}\b(call|reach|contact|speak)\b",
    ),
    PromotionRule(
        "formal_complaint_filing",
        "feedback",
        "Feedback",
        "Formal complaint filing",
        r"\b(lodge|file|filing)\b.{0,20}\b(complaint|claim|reclamation)\b",
    ),
)

# Keywords for each theme in the backlog digest. The first matching theme wins.
BACKLOG_THEMES = {
    "phone_number": ("phone", "telephone", "hotline"),
    "formal_claim": ("claim", "complaint", "reclamation"),
    "reach_support": ("reach", "contact", "support"),
}

# The category hint for tickets that fit no category, and the broad intents that may contain such tickets.
UNCATEGORIZED = "uncategorized"
BROAD_INTENTS = ("complaint", "contact_customer_service")

# Formats of generated ids.
TICKET_ID_FORMAT = "INQ-%05d"
BACKLOG_TICKET_ID_FORMAT = "INQ-UNCAT-%04d"
PROMPT_KEY_PREFIX = "draft_"

# Placeholder bodies for unwritten articles, and their common prefix.
STUB_BODY = "(pending content)"
PROMOTED_BODY = "(pending content -- newly promoted, not yet written)"
PENDING_PREFIX = "(pending content"

# Authors recorded for articles written by jobs.
STUB_AUTHOR = "seed"
FILL_AUTHOR = "fill_client_articles_text"
PROMOTION_AUTHOR = "finalize_new_categories"
EDIT_LOG_AUTHOR = "edit_log"

# The initial history entry for every imported article.
BASELINE_AUTHOR = "Knowledge base import"
BASELINE_TIME_LABEL = "initial export"

# Notes recorded on a legal statement when its article's text changes and when it is manually confirmed.
RECHECK_NOTE = "Needs re-check -- the instruction text changed since this citation was last confirmed."
CONFIRMED_NOTE = "Confirmed manually, this session."
