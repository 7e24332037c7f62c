"""Discover topics in the ticket backlog by proposing keyword rules and clustering similar tickets."""

from collections.abc import Collection
from itertools import accumulate, count

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import IDF, ElementwiseProduct, HashingTF
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_contains,
    array_distinct,
    array_size,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    desc,
    explode,
    length,
    lit,
    sort_array,
    struct,
    transform,
    when,
)

from ticketloom.functions.text import KEYWORD_MIN_LENGTH, phrases, words
from ticketloom.operators.keyed import count_by
from ticketloom.operators.ordering import top_per_group
from ticketloom.scratch import (
    create_literal_table,
    materialize,
    materialize_with_metrics,
)

# Feature hashing fixes the centroid size without dropping any word. Each word is hashed to two features, so it
# still contributes if one of them collides with a very common word.
DIMENSIONS = 1 << 15

# A low-weight feature added to every ticket, since cosine distance is undefined for an all-zero vector.
_EVERY_TICKET, _FAINT = "", 1e-3

_TICKETS_PER_TASK = 200_000


def _filter_uncovered(
    ticket_phrases: DataFrame, selected: Collection[str]
) -> DataFrame:
    for phrase in selected:
        ticket_phrases = ticket_phrases.filter(~array_contains("phrases", phrase))
    return ticket_phrases


def _get_top_phrases(ticket_phrases: DataFrame, limit: int) -> list[Row]:
    exploded = ticket_phrases.select(explode("phrases").alias("phrase"), "tickets")
    counts = exploded.groupBy("phrase").agg(F.sum("tickets").alias("tickets"))
    return counts.orderBy(desc("tickets"), "phrase").take(limit)


def propose_keywords(
    tickets: DataFrame, max_rules: int = 10, min_tickets: int = 2, shortlist: int = 100
) -> DataFrame:
    """Propose ordered keyword rules by greedy set cover, always picking the phrase in the most uncovered tickets.

    Counts can only decrease as tickets are covered. Tickets are therefore aggregated by their combination of
    the most frequent phrases, and rules are selected from that much smaller table while its top count exceeds
    that of the best phrase outside the shortlist. Only when it does not are all phrases recounted.
    """
    ticket_phrases = tickets.select(
        phrases(col("topic_text")).alias("phrases"), lit(1).alias("tickets")
    )
    ticket_phrases, metrics = materialize_with_metrics(ticket_phrases)
    selected: dict[str, int] = {}
    while len(selected) < max_rules:
        uncovered = _filter_uncovered(ticket_phrases, selected)
        top_phrases = [
            row
            for row in _get_top_phrases(uncovered, shortlist + 1)
            if row.tickets >= min_tickets
        ]
        if not top_phrases:
            break
        threshold = (
            top_phrases.pop().tickets
            if len(top_phrases) > shortlist
            else min_tickets - 1
        )
        shortlisted = sort_array(
            F.filter(
                "phrases",
                lambda phrase: phrase.isin([row.phrase for row in top_phrases]),
            )
        )
        combinations = materialize(
            count_by(
                uncovered.select(shortlisted.alias("phrases")), "phrases", "tickets"
            )
        )
        accepted = top_phrases[:1]
        while accepted:
            selected.update(accepted)
            candidates = (
                _get_top_phrases(_filter_uncovered(combinations, selected), 1)
                if len(selected) < max_rules
                else []
            )
            accepted = [row for row in candidates if row.tickets > threshold]

    remaining = [metrics["rows"] - covered for covered in accumulate(selected.values())]
    rules = zip(count(1), selected, selected.values(), remaining)
    return create_literal_table(
        tickets.sparkSession,
        rules,
        "round_no int, phrase string, tickets bigint, remaining bigint",
    )


def with_features(tokenized: DataFrame, dimensions: int = DIMENSIONS) -> DataFrame:
    """Add ``features``: all of each ticket's ``terms``, hashed and weighted by inverse document frequency."""
    hasher = HashingTF(
        inputCol="marked_terms",
        outputCol="present",
        numFeatures=dimensions,
        binary=True,
    )
    doubled_terms = concat(
        "terms", transform("terms", lambda term: concat(term, lit(" ")))
    )
    hashed = hasher.transform(
        tokenized.withColumn("marked_terms", array_append(doubled_terms, _EVERY_TICKET))
    )
    weights = IDF(minDocFreq=2, inputCol="present").fit(hashed).idf.toArray().copy()
    weights[hasher.indexOf(_EVERY_TICKET)] = _FAINT
    scaler = ElementwiseProduct(
        scalingVec=Vectors.dense(weights), inputCol="present", outputCol="features"
    )
    return scaler.transform(hashed)


def cluster_tickets(
    tickets: DataFrame, max_themes: int = 20, seed: int = 1, passes: int = 12
) -> DataFrame:
    """Return each ticket's ``inquiry_id``, distinct words as ``terms``, and 1-based ``theme_id`` (null if no words).

    Themes are k-means clusters under cosine distance. Partitioning and sort order depend only on the ticket ids
    and count, so the seeded initialisation is independent of how the input was partitioned.
    """
    terms = sort_array(array_distinct(words(col("topic_text"))))
    has_words = array_size("terms") > 0
    tokenized, metrics = materialize_with_metrics(
        tickets.select("inquiry_id", terms.alias("terms")), worded=count_if(has_words)
    )
    if metrics["worded"] < 2:
        return tokenized.withColumn("theme_id", when(has_words, 1))
    vectorized = with_features(tokenized)
    num_partitions = max(8, metrics["worded"] // _TICKETS_PER_TASK)
    training = (
        vectorized.filter(has_words)
        .repartition(num_partitions, "inquiry_id")
        .sortWithinPartitions("inquiry_id")
    )
    model = KMeans(
        k=max_themes, seed=seed, maxIter=passes, distanceMeasure="cosine"
    ).fit(training.select("features"))
    theme_id = when(has_words, col("prediction") + 1)
    return model.transform(vectorized).select(
        "inquiry_id", "terms", theme_id.alias("theme_id")
    )


def describe_themes(
    clustered: DataFrame, tickets: DataFrame, keywords: int = 5, examples: int = 3
) -> DataFrame:
    """Return the size, most frequent keywords and a few example tickets of each theme from :func:`cluster_tickets`."""
    assigned = clustered.filter(col("theme_id").isNotNull())

    def collect_by_rank(
        ranked: DataFrame, value_col: str, output_col: str
    ) -> DataFrame:
        return ranked.groupBy("theme_id").agg(
            sort_array(collect_list(struct("place", value_col)))[value_col].alias(
                output_col
            )
        )

    theme_words = assigned.select("theme_id", explode("terms").alias("word")).filter(
        length("word") >= KEYWORD_MIN_LENGTH
    )
    top_words = top_per_group(
        count_by(theme_words, ["theme_id", "word"], "uses"),
        ["theme_id"],
        [desc("uses"), "word"],
        keywords,
        "place",
    )
    example_ids = materialize(
        top_per_group(
            assigned.drop("terms"), ["theme_id"], ["inquiry_id"], examples, "place"
        )
    )
    example_rows = example_ids.join(tickets, "inquiry_id").withColumn(
        "example", struct("inquiry_id", "topic_text")
    )
    return (
        count_by(assigned, "theme_id", "tickets")
        .join(collect_by_rank(top_words, "word", "keywords"), "theme_id", "left")
        .join(collect_by_rank(example_rows, "example", "examples"), "theme_id")
        .withColumn("keywords", coalesce("keywords", array()))
    )
