"""Entry points that take ``(spark, data_dir)`` and run a corpus operator on a full table with production settings.

``data_dir`` contains ``documents``, ``labels``, ``embeddings`` and ``pages`` as ``NAME.parquet``. Output files go
to the shared checkpoint directory. Tokenizers are loaded from ``TOKENIZER_DIR`` unless a directory is given.
Queries expressible in SQL are followed by a DuckDB ``*_SQL`` reference query that the tests compare against.
"""

import os
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    btrim,
    col,
    crc32,
    element_at,
    lit,
    sha2,
    size,
    to_json,
)

from ticketloom.llm.jaccard import find_near_duplicate_components
from ticketloom.llm.language import fit_language_model
from ticketloom.llm.maxscore import quantize, top_inner_products
from ticketloom.llm.mixing import Mixture, round_robin_weights
from ticketloom.llm.pieces import PieceModel
from ticketloom.llm.pivots import find_near_duplicate_vectors
from ticketloom.llm.sharding import document_bytes, write_shards
from ticketloom.llm.token_files import read_document_spans, write_token_files
from ticketloom.llm.toxicity import TOXICITY_THRESHOLD, fit_toxicity_model
from ticketloom.llm.warc import read_warc, resolve_revisits, write_warc
from ticketloom.operators.sizing import repartition_small_input
from ticketloom.scratch import new_scratch_path

SENTENCEPIECE_MODEL = "piece_bpe_32k.model"
WORD_TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 2
SHARD_BYTES = 16 << 20
TRAINING_MIXTURE = Mixture(round_robin_weights([3, 1, 2]), scale=1.5, max_epochs=2)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def resolve_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def _texts(documents: DataFrame) -> DataFrame:
    return repartition_small_input(documents).select("doc_id", "text")


def _in_fold(fold: int, of: int) -> Column:
    """Check whether the CRC-32 of ``doc_id`` as a string, modulo ``of``, is ``fold``. Null ids are in no fold."""
    return (crc32(col("doc_id").cast("string")) % of).eqNullSafe(fold)


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of every document, holding out a quarter of them from training."""
    documents = read_table(spark, data_dir, "documents")
    is_held_out = _in_fold(2, of=4)
    model = fit_language_model(documents.filter(~is_held_out))
    predictions = _texts(documents).select(
        "doc_id", model.identify("text").alias("found")
    )
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), "found.*"
    ).withColumnRenamed("lang", "lang_pred")


def deduplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Connect same-label vectors with a cosine similarity of at least 0.93 and keep one per connected component."""
    return find_near_duplicate_vectors(read_table(spark, data_dir, "embeddings"))


def encode_sentence_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning its token count, both digests and the source bytes covered."""
    model = PieceModel.load(resolve_tokenizer_path(SENTENCEPIECE_MODEL, tokenizer_dir))
    texts = _texts(read_table(spark, data_dir, "documents"))
    encoded = texts.select(
        "doc_id", model.encode("text", round_trip=True).alias("pieces")
    ).select("doc_id", "pieces.*")
    return encoded.select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(btrim(to_json("ids"), lit("[]")), 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
        (element_at("offsets", -1) - element_at("offsets", 1))
        .cast("long")
        .alias("covered_bytes"),
    )


def pack_token_files(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write all documents as Arrow files of token ids, then read back each document's span and checksum."""
    documents = read_table(spark, data_dir, "documents")
    output_dir = new_scratch_path(spark, "tokens")
    write_token_files(
        documents,
        output_dir,
        resolve_tokenizer_path(WORD_TOKENIZER, tokenizer_dir),
        END_OF_DOCUMENT_ID,
        by_word=True,
    )
    return read_document_spans(spark, output_dir)


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to shards of at most 16 MiB, then read back the shard assignments and sizes."""
    shards = write_shards(
        read_table(spark, data_dir, "documents"),
        new_scratch_path(spark, "shards"),
        SHARD_BYTES,
    )
    assignments = shards.select(
        "doc_id",
        col(shards.columns[-1]).alias("shard"),
        document_bytes().alias("bytes"),
    )
    return assignments.withColumn(
        "shard_bytes", F.sum("bytes").over(Window.partitionBy("shard"))
    )


def join_similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents whose five-word shingles have a Jaccard similarity of at least 0.75."""
    return find_near_duplicate_components(read_table(spark, data_dir, "documents"))


DOCUMENT_COMPONENTS_SQL = r"""
WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^ \t-\r]+'
    ) AS words
    FROM documents),
placed AS (
    SELECT doc_id, len(words) AS length, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM worded),
shingled AS (
    SELECT DISTINCT doc_id, string_agg(word, ' ') OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING) AS shingle
    FROM placed QUALIFY place <= greatest(length - 4, 1)),
sets AS (SELECT doc_id, count(shingle) AS n_shingles FROM documents LEFT JOIN shingled USING (doc_id) GROUP BY ALL),
held AS (SELECT * FROM shingled JOIN sets USING (doc_id)),
links AS (
    SELECT one.doc_id AS a, other.doc_id AS b FROM held one JOIN held other USING (shingle)
    GROUP BY a, b, one.n_shingles, other.n_shingles
    HAVING 100 * count(*) >= 75 * (one.n_shingles + other.n_shingles - count(*))),
reached AS (SELECT doc_id, doc_id AS other FROM sets UNION SELECT doc_id, b FROM reached JOIN links ON other = a)
SELECT doc_id, n_shingles, min(other) AS component_id FROM sets JOIN reached USING (doc_id) GROUP BY ALL
"""


def score_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity, holding out the labels of a third of them from training."""
    documents = read_table(spark, data_dir, "documents")
    is_held_out = _in_fold(1, of=3)
    model = fit_toxicity_model(
        documents, read_table(spark, data_dir, "labels").filter(~is_held_out)
    )
    scored = _texts(documents).select(
        "doc_id", is_held_out.alias("held_out"), model.score("text").alias("score")
    )
    return scored.withColumn(
        "predicted", (col("score") >= TOXICITY_THRESHOLD).cast("int")
    )


def archive_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC files, with revisit records for duplicate payloads, then read every record back."""
    output_dir = new_scratch_path(spark, "archives")
    write_warc(
        repartition_small_input(read_table(spark, data_dir, "pages")),
        output_dir,
        datetime.now(UTC),
    )
    records = resolve_revisits(read_warc(spark, output_dir))
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


ARCHIVED_PAGES_SQL = """
WITH payloads AS (
    SELECT page_id, coalesce(html, '') AS payload, max(page_id) OVER (PARTITION BY coalesce(html, '')) AS response_id
    FROM pages)
SELECT page_id, strlen(payload) AS payload_bytes,
    array_to_string([
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ234567'[
            (('0x' || substr(hex, n // 8 * 10 + 1, 10))::BIGINT >> (35 - n % 8 * 5)) % 32 + 1
        ] FOR n IN range(32)
    ], '') AS payload_digest,
    if(page_id = response_id, 'response', 'revisit') AS record_type, nullif(response_id, page_id) AS refers_to
FROM (SELECT *, sha1(payload) AS hex FROM payloads)
"""


def search_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five other vectors by quantized inner product for each vector whose id is divisible by 50."""
    embeddings = read_table(spark, data_dir, "embeddings")
    vectors = embeddings.select(
        "vec_id", quantize(col("embedding"), scale=256).alias("terms")
    )
    return top_inner_products(vectors.filter(col("vec_id") % 50 == 0), vectors, k=5)


TOP_INNER_PRODUCTS_SQL = """
WITH vectors AS (
    SELECT vec_id, [floor(256 * x::DOUBLE)::BIGINT FOR x IN embedding] AS terms FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)),
scores AS (
    SELECT asking.vec_id AS query_id, other.vec_id,
        coalesce(list_sum([pair[1] * pair[2] FOR pair IN list_zip(asking.terms, other.terms)]), 0)::BIGINT AS score
    FROM vectors asking JOIN vectors other ON asking.vec_id <> other.vec_id WHERE asking.vec_id % 50 = 0)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INTEGER AS rank, vec_id, score
FROM scores QUALIFY rank <= 5
"""


def mix_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan a mixture of 150% of the total word count, with round-robin source weights 3, 1, 2 and a two-epoch cap."""
    plan = TRAINING_MIXTURE.plan(
        repartition_small_input(read_table(spark, data_dir, "documents"))
    )
    sampled_size = (col("size") * col("copies")).alias("taken")
    return plan.select(
        "doc_id", "size", "source_size", "target", sampled_size, "copies", "source"
    )
