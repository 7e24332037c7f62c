"""Estimate agent and category effects to separate instruction quality from agent performance.

Each usable accuracy is modelled as the overall mean plus an agent effect plus a category effect, fitted by
least squares weighted by sample size. A ridge penalty, equivalent to adding that many average tickets,
shrinks every effect towards zero and makes the solution unique.
"""

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, lit, struct

from ticketloom import policy
from ticketloom.operators.scoring import filter_usable_cells
from ticketloom.scratch import (
    create_literal_table,
    materialize,
    materialize_with_metrics,
)

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Up to this many categories, the system fits in a small dense matrix and is solved directly.
DIRECT_SOLVE_LIMIT = 1000

_TOLERANCE = 1e-13
_MAX_ITERATIONS = 1000


def _compute_schur_correction(
    cells: DataFrame, num_categories: int, penalty: float
) -> np.ndarray:
    """Compute the term subtracted from the category equations when the agent effects are eliminated.

    The last column is the right-hand side. Each agent contributes an outer product over their categories.
    These are summed per partition as matrix products, which avoids exploding category pairs into rows.
    """
    agents = cells.groupBy("agent_id").agg(
        collect_list(struct("place", "weight")).alias("cells"),
        F.sum("excess").alias("excess"),
        (F.sum("weight") + penalty).alias("diagonal"),
    )

    def sum_outer_products(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        partial_sum = np.zeros((num_categories, num_categories + 1))
        for batch in batches:
            agent_cells = batch["cells"].flatten()
            agent_matrix = np.zeros((len(batch), num_categories + 1))
            agent_indices = np.repeat(
                np.arange(len(batch)), batch["cells"].value_lengths()
            )
            agent_matrix[agent_indices, agent_cells.field("place")] = agent_cells.field(
                "weight"
            )
            agent_matrix[:, num_categories] = batch["excess"]
            partial_sum += (
                agent_matrix[:, :num_categories].T / batch["diagonal"].to_numpy()
            ) @ agent_matrix
        nonzero_indices = np.flatnonzero(partial_sum)
        yield pa.record_batch(
            {"entry": nonzero_indices, "value": partial_sum.flat[nonzero_indices]}
        )

    totals = (
        agents.mapInArrow(sum_outer_products, "entry bigint, value double")
        .groupBy("entry")
        .agg(F.sum("value"))
        .toArrow()
    )
    correction = np.zeros((num_categories, num_categories + 1))
    correction.flat[totals[0].to_numpy()] = totals[1].to_numpy()
    return correction


def _solve_directly(cells: DataFrame, categories: list, penalty: float) -> DataFrame:
    """Solve for category effects using the Schur complement of the normal equations, in one pass over the cells."""
    spark = cells.sparkSession
    category_ids = [row.category_id for row in categories]
    category_index = create_literal_table(
        spark, enumerate(category_ids), "place int, category_id string"
    )
    correction = _compute_schur_correction(
        cells.join(category_index, "category_id"), len(category_ids), penalty
    )
    schur_complement = (
        np.diag([row.weight + penalty for row in categories]) - correction[:, :-1]
    )
    effects = np.linalg.solve(
        schur_complement,
        np.array([row.excess for row in categories]) - correction[:, -1],
    )
    return create_literal_table(
        spark, zip(category_ids, effects.tolist()), "category_id string, effect double"
    )


def _solve_iteratively(cells: DataFrame, penalty: float) -> DataFrame:
    """Solve for category effects using preconditioned conjugate gradients, keeping all vectors in DataFrames."""
    agent, category = (
        struct(lit(kind).alias("kind"), col(f"{kind}_id").alias("id"))
        for kind in ("agent", "category")
    )
    edges = cells.select(
        agent.alias("node"), category.alias("other"), "weight", "excess"
    )
    edges = edges.unionByName(edges.toDF("other", "node", "weight", "excess"))
    x, r, p, q, diagonal = map(col, ("x", "r", "p", "q", "diagonal"))
    state = edges.groupBy("node").agg(
        (F.sum("weight") + penalty).alias("diagonal"), F.sum("excess").alias("r")
    )
    state = materialize(state.withColumns({"x": lit(0.0), "p": r / diagonal}))

    residual_threshold = None
    for _ in range(_MAX_ITERATIONS):
        off_diagonal_terms = edges.join(
            state.select(col("node").alias("other"), "p"), "other"
        )
        off_diagonal_terms = off_diagonal_terms.groupBy("node").agg(
            F.sum(col("weight") * p).alias("pull")
        )
        state, inner_products = materialize_with_metrics(
            state.join(off_diagonal_terms, "node")
            .withColumn("q", diagonal * p + col("pull"))
            .drop("pull"),
            pq=F.sum(p * q),
            rr=F.sum(r * r / diagonal),
            rq=F.sum(r * q / diagonal),
            qq=F.sum(q * q / diagonal),
        )
        residual_threshold = (
            inner_products["rr"] * _TOLERANCE**2
            if residual_threshold is None
            else residual_threshold
        )
        if inner_products["rr"] <= residual_threshold:
            solution = state.filter(col("node.kind") == "category")
            return solution.select(
                col("node.id").alias("category_id"), x.alias("effect")
            )
        alpha = inner_products["rr"] / inner_products["pq"]
        beta = max(
            0.0,
            1
            - (2 * alpha * inner_products["rq"] - alpha**2 * inner_products["qq"])
            / inner_products["rr"],
        )
        state = state.withColumns({"x": x + alpha * p, "r": r - alpha * q}).withColumn(
            "p", r / diagonal + beta * p
        )
    raise ArithmeticError(
        f"The effects did not converge in {_MAX_ITERATIONS} iterations."
    )


def fit_agent_category_effects(
    scores: DataFrame,
    penalty: float = policy.MIN_SAMPLE,
    direct_limit: int = DIRECT_SOLVE_LIMIT,
) -> DataFrame:
    """Return the usable sample size, raw mean and adjusted mean for each agent and each category.

    Agent means are adjusted for category effects, and category means for agent effects.
    """
    n = col("n")
    accuracy = col("accuracy_pct").cast("double")
    raw_mean = F.sum(n * accuracy) / F.sum(n)
    cells, metrics = materialize_with_metrics(
        filter_usable_cells(scores), mean=raw_mean
    )
    overall_mean = metrics["mean"] or 0.0
    cells = cells.withColumns(
        {"weight": n.cast("double"), "excess": n * (accuracy - overall_mean)}
    )

    totals = cells.groupBy("category_id").agg(
        F.sum("weight").alias("weight"), F.sum("excess").alias("excess")
    )
    categories = totals.orderBy("category_id").take(direct_limit + 1)
    if len(categories) <= direct_limit:
        fitted = cells.join(_solve_directly(cells, categories, penalty), "category_id")
    else:
        fitted = cells.join(_solve_iteratively(cells, penalty), "category_id")

    def summarize(kind: str, effect: Column) -> DataFrame:
        return fitted.groupBy(
            lit(kind).alias("kind"), col(f"{kind}_id").alias("subject_id")
        ).agg(
            F.sum(n).alias("scored_n"),
            raw_mean.alias("raw_pct"),
            (overall_mean + effect).alias("adjusted_pct"),
        )

    agent_effect = F.sum(col("excess") - n * col("effect")) / (F.sum(n) + penalty)
    return summarize("agent", agent_effect).unionByName(
        summarize("category", F.max("effect"))
    )
