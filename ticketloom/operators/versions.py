"""Replay publish and restore edits into numbered article versions.

An article's versions are numbered from 0, its imported text. A publish adds a version if it changes the
text. A restore adds a copy of the version ``idx + 1`` positions back, unless that is missing or empty. Whether
an edit applies therefore depends on the preceding edits, which a window function cannot express.

The log may be heavily skewed towards one article, so each article's edits are split into slices of bounded
size and replayed speculatively in parallel. Each slice records its assumptions about the preceding
versions. A join then validates those assumptions against the output of the earlier slices, and slices with
a mismatch are replayed with the corrected values until no mismatches remain. The first slice depends on no
other slice, so by induction the result equals that of a serial replay. A publish removes most of a slice's
dependence on earlier state, so replay usually converges in two or three passes regardless of the number of
slices. The worst case is an unbroken chain of restores, which takes one pass for each slice it spans.

Only 32-byte text keys are processed; the texts themselves are never shuffled.
"""

import sys
from collections.abc import Sequence

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    coalesce,
    col,
    count,
    explode,
    expr,
    least,
    lit,
    sequence,
)
from pyspark.sql.pandas.types import from_arrow_schema

from ticketloom.operators.keyed import count_by
from ticketloom.operators.ordering import number_rows
from ticketloom.scratch import materialize, materialize_with_metrics

# Serialize this module's code with each task so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

SLICE_SIZE = 200_000

# Number of recent stored versions prefetched for an article's first slice.
_RECENT_VERSIONS = 1024
# Extra versions fetched on either side of a requested version, in case the slice's replay shifts slightly.
_MARGIN = 16

_SLICE_KEY = ["category_id", "slice_no"]

# Each row is either a change, numbered by `version_no`, or an assumption that `text_key` is `depth` versions back.
_REPLAY_SCHEMA = pa.schema(
    {
        "category_id": pa.string(),
        "slice_no": pa.int64(),
        "assumed_start": pa.int64(),
        "seq": pa.int64(),
        "is_restore": pa.bool_(),
        "version_no": pa.int64(),
        "text_key": pa.binary(),
        "replaced_key": pa.binary(),
        "depth": pa.int64(),
    }
)
_CHANGE_COLUMNS = [
    "category_id",
    "version_no",
    "seq",
    "is_restore",
    "text_key",
    "replaced_key",
]


def _build_replay_table(constants: dict, **columns: Sequence) -> pa.Table:
    """Build a replay table from ``columns``, repeating ``constants`` on every row and filling the rest with nulls."""
    for field in _REPLAY_SCHEMA:
        fill_value = pa.scalar(constants.get(field.name), field.type)
        columns.setdefault(field.name, pa.repeat(fill_value, len(columns["text_key"])))
    return pa.table(columns, _REPLAY_SCHEMA)


def _replay_slice(key: tuple, edits: pa.Table, earlier: pa.Table) -> pa.Table:
    """Replay one slice, starting from the latest version in ``earlier``, a subset of the preceding versions."""
    category_id, slice_no = (part.as_py() for part in key)
    known_versions = dict(
        zip(earlier["version_no"].to_pylist(), earlier["text_key"].to_pylist())
    )
    start_version = max(known_versions, default=slice_no * SLICE_SIZE)
    assumptions = {}

    def get_prior_key(depth: int) -> bytes | None:
        """Return an earlier version's key, recording an assumption unless the first slice knows it from history."""
        version_no = start_version - depth
        prior_key = (
            known_versions.get(version_no, b"unknown %d" % version_no)
            if version_no >= 0
            else None
        )
        if slice_no > 0 or (version_no >= 0 and version_no not in known_versions):
            assumptions[depth] = prior_key
        return prior_key

    sorted_edits = edits.sort_by("seq")
    text_keys, applied_mask = [get_prior_key(0)], []
    for idx, published_key in zip(
        sorted_edits["idx"].to_pylist(), sorted_edits["text_key"].to_numpy()
    ):
        if published_key is None:
            position = len(text_keys) - 2 - idx
            text_key = (
                text_keys[position] if position >= 0 else get_prior_key(-position)
            )
            applied_mask.append(bool(text_key))
        else:
            text_key = published_key
            applied_mask.append(text_key != text_keys[-1])
        if applied_mask[-1]:
            text_keys.append(text_key)

    applied_edits = sorted_edits.filter(pa.array(applied_mask, pa.bool_()))
    slice_metadata = {
        "category_id": category_id,
        "slice_no": slice_no,
        "assumed_start": start_version,
    }
    changes = _build_replay_table(
        slice_metadata,
        seq=applied_edits["seq"],
        is_restore=applied_edits["text_key"].is_null(),
        version_no=range(start_version + 1, start_version + len(text_keys)),
        text_key=text_keys[1:],
        replaced_key=text_keys[:-1],
    )
    return pa.concat_tables(
        [
            changes,
            _build_replay_table(
                slice_metadata,
                depth=list(assumptions),
                text_key=list(assumptions.values()),
            ),
        ]
    )


def _replay(edits: DataFrame, earlier: DataFrame) -> DataFrame:
    # Both sides may derive from the same table; fresh column IDs avoid ambiguous references.
    left, right = (df.toDF(*df.columns).groupBy(*_SLICE_KEY) for df in (edits, earlier))
    return left.cogroup(right).applyInArrow(
        _replay_slice, from_arrow_schema(_REPLAY_SCHEMA)
    )


def _assign_slices(edits: DataFrame, slice_size: int) -> DataFrame:
    """Add ``slice_no``, starting at 0 for each article. Only articles that need more than one slice are sorted."""
    edits, metrics = materialize_with_metrics(edits)
    skewed_keys = (
        count_by(edits, "category_id", "edits")
        .where(col("edits") > slice_size)
        .select("category_id")
    )
    first_slice_no = lit(0).cast("bigint")
    if metrics["rows"] <= slice_size or skewed_keys.isEmpty():
        return edits.withColumn("slice_no", first_slice_no)
    skewed_keys = materialize(skewed_keys)
    numbered_edits = number_rows(
        edits.join(skewed_keys, "category_id"), ["category_id", "seq"], "edit_no"
    )
    offsets = materialize(
        numbered_edits.groupBy("category_id").agg(F.min("edit_no").alias("first_no"))
    )
    sliced_edits = numbered_edits.join(offsets, "category_id").select(
        *edits.columns, expr(f"(edit_no - first_no) div {slice_size}").alias("slice_no")
    )
    return (
        edits.join(skewed_keys, "category_id", "left_anti")
        .withColumn("slice_no", first_slice_no)
        .unionByName(sliced_edits)
    )


def _compute_slice_start_versions(
    replayed: DataFrame, head_versions: DataFrame
) -> DataFrame:
    """Compute the current version number at the start of each slice. The window input is one row per slice."""
    preceding_window = (
        Window.partitionBy("category_id")
        .orderBy("slice_no")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    version_counts = (
        replayed.groupBy(*_SLICE_KEY)
        .agg(count("version_no").alias("added"))
        .join(head_versions, "category_id")
    )
    return version_counts.select(
        *_SLICE_KEY,
        (col("head") + coalesce(F.sum("added").over(preceding_window), lit(0))).alias(
            "start"
        ),
    )


def _replay_until_converged(
    replayed: DataFrame, edits: DataFrame, history: DataFrame, head_versions: DataFrame
) -> DataFrame:
    """Replay slices with invalid assumptions until none remain, and return the changes with final version numbers."""
    version_key = ["category_id", "version_no"]
    while True:
        replayed_with_start = replayed.join(
            materialize(_compute_slice_start_versions(replayed, head_versions)),
            _SLICE_KEY,
        )
        adjusted_version_no = col("version_no") - col("assumed_start") + col("start")
        changes = (
            replayed_with_start.where(col("depth").isNull())
            .withColumn("version_no", adjusted_version_no)
            .select(_CHANGE_COLUMNS)
        )
        versions = history.unionByName(changes.select(history.columns))

        assumptions = replayed_with_start.where(col("depth").isNotNull()).select(
            *_SLICE_KEY,
            "start",
            (col("start") - col("depth")).alias("version_no"),
            col("text_key").alias("guess"),
        )
        mismatches = assumptions.join(versions, version_key, "left").where(
            ~col("guess").eqNullSafe(col("text_key"))
        )
        invalid_slices, metrics = materialize_with_metrics(
            mismatches.select(*_SLICE_KEY).distinct()
        )
        if not metrics["rows"]:
            return changes

        nearby_versions = sequence(
            col("version_no") - _MARGIN, least(col("version_no") + _MARGIN, "start")
        )
        lookup_version_no = explode(array_append(nearby_versions, col("start")))
        lookup_keys = (
            assumptions.join(invalid_slices, _SLICE_KEY)
            .select(*_SLICE_KEY, lookup_version_no.alias("version_no"))
            .distinct()
        )
        recomputed = _replay(
            edits.join(invalid_slices, _SLICE_KEY),
            lookup_keys.join(versions, version_key),
        )
        replayed = materialize(
            replayed.join(invalid_slices, _SLICE_KEY, "left_anti").unionByName(
                recomputed
            )
        )


def compute_new_versions(
    history: DataFrame, edits: DataFrame, slice_size: int = SLICE_SIZE
) -> DataFrame:
    """Compute the versions that ``edits`` add to ``history``.

    ``history`` has ``category_id, version_no, text_key``: every edited article's latest version, and all older
    ones that its restores can reference.
    ``edits`` has distinct rows of ``category_id, seq, idx, text_key``: a publish has a key, which is empty
    for empty text, and a restore has a null key and a non-negative ``idx``. The result has one row per
    applied edit: ``category_id, version_no, seq, is_restore, text_key, replaced_key``.
    """
    edits = _assign_slices(edits, slice_size)
    history = history.select("category_id", "version_no", "text_key")
    head_versions = history.groupBy("category_id").agg(
        F.max("version_no").alias("head")
    )
    recent_versions = history.join(head_versions, "category_id").where(
        col("version_no") > col("head") - _RECENT_VERSIONS
    )
    first_pass = _replay(
        edits, recent_versions.withColumn("slice_no", lit(0).cast("bigint"))
    )
    replayed, metrics = materialize_with_metrics(first_pass, guesses=count("depth"))
    return (
        _replay_until_converged(replayed, edits, history, head_versions)
        if metrics["guesses"]
        else replayed.select(_CHANGE_COLUMNS)
    )
