"""Five-stage pipeline that turns raw documents into token ids for training.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. Intermediate results
are materialized to the shared checkpoint directory, so losing an executor recomputes at most part of one stage.
"""

import sys

from pyspark.sql import DataFrame, SparkSession

from ticketloom.llm.jaccard import drop_near_duplicates
from ticketloom.llm.language import fit_language_model, filter_identified
from ticketloom.llm.pieces import PieceModel
from ticketloom.llm.queries import (
    SENTENCEPIECE_MODEL,
    TRAINING_MIXTURE,
    read_table,
    resolve_tokenizer_path,
)
from ticketloom.llm.rows import freeing_shuffles
from ticketloom.llm.toxicity import drop_toxic, fit_toxicity_model
from ticketloom.operators.sizing import repartition_small_input
from ticketloom.scratch import materialize
from ticketloom.session import get_spark


def filter_by_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text is null, contains no letters, or has an ambiguous language prediction.

    The language model is fitted on ``docs`` itself. Documents with a null ``lang`` are classified like any other.
    """
    return filter_identified(repartition_small_input(docs), fit_language_model(docs))


def filter_by_toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a model fitted on the ``labels`` in ``sf_dir``. Null and empty texts are kept."""
    model = fit_toxicity_model(
        read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels")
    )
    return drop_toxic(repartition_small_input(docs), model)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the smallest id in each group. Identical rows are kept once."""
    return drop_near_duplicates(docs)


def mix_to_target_weights(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Downsample or upsample documents so each source, including null, reaches its target share of the words."""
    return TRAINING_MIXTURE.mix(docs)


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return ``doc_id``, ``source``, SentencePiece ``ids`` and byte ``offsets`` per row. Null texts yield no ids."""
    pieces = (
        PieceModel.load(resolve_tokenizer_path(SENTENCEPIECE_MODEL))
        .encode("text")
        .alias("pieces")
    )
    return (
        repartition_small_input(docs)
        .select("doc_id", "source", pieces)
        .select("doc_id", "source", "pieces.*")
    )


STAGES = [
    ("language_id", filter_by_language),
    ("toxicity", filter_by_toxicity),
    ("near_duplicates", remove_near_duplicates),
    ("source_mixing", mix_to_target_weights),
    ("sentencepiece", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        with freeing_shuffles(spark):
            docs = materialize(stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    if len(sys.argv) != 3:
        sys.exit("Usage: corpus_pipeline.py DATA_FOLDER NEW_OUTPUT_FOLDER")
    run(get_spark(), sys.argv[1]).write.parquet(sys.argv[2])
