"""Exact Jaccard similarity self-join of texts on their word shingles, using adaptive prefix filtering.

1. Deduplicate identical texts and hash-partition them into chunks of a few megabytes (the ``lot`` column).
2. Count every shingle in the corpus. Counts are pre-aggregated per chunk, so no shingle becomes a hot key.
3. Sort each text's shingles by ascending frequency and choose its prefix length. Shingles unique to one text are
   dropped, and a text with too many of them cannot match any other. This prunes most texts.
4. Assign each text to the buckets of its prefix shingles, where candidate pairs need several prefix matches
   before they are verified (see ``prefixes``). A shingle's bucket is keyed by its representative: the most
   typical text that indexes it.
5. Split large buckets into blocks, each processed with the representative. Only texts still outside the bucket's
   largest component are then compared with all blocks, so a huge group of near-duplicates takes linear work
   without losing connectivity.

Shingles are compared by 64-bit hashes.
"""

from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    explode,
    isnull,
    lit,
    octet_length,
    pmod,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from ticketloom.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    from_list_array,
    find_run_offsets,
    value_counts,
)
from ticketloom.llm.components import connected_components
from ticketloom.llm.prefixes import (
    JaccardSimilarity,
    count_block_edges,
    find_block_edges,
)
from ticketloom.llm.rows import fingerprint, freeing_shuffles
from ticketloom.llm.words import WORD_CHARACTER
from ticketloom.llm.workers import map_batches, iter_text_slices
from ticketloom.operators.joins import salted_join
from ticketloom.operators.ordering import top_per_group
from ticketloom.scratch import materialize, materialize_with_metrics
from ticketloom.session import get_shuffle_partitions

_CHUNK_BYTES = 8 << 20
_BYTES_PER_ROW = 64
# Node id layout, from high to low bits: the text's percentage of rare shingles, its chunk id, its index in the chunk.
_LOT_BITS, _PLACE_BITS = 32, 24
# A block holds about this many sets, or fewer if they have more than ``_SHINGLES_PER_SET`` shingles each.
SETS_PER_BLOCK = 512
_SHINGLES_PER_SET = 2000


def _text_key() -> Column:
    """Return a fingerprint of the text. Texts without words match nothing, so they are keyed by ``doc_id`` instead."""
    by_text = when(col("text").rlike(WORD_CHARACTER), concat(lit("text "), "text"))
    return fingerprint(
        by_text.otherwise(concat_ws(" ", lit("document"), "doc_id"))
    ).alias("key")


def _deduplicate_texts[T: (pa.Table, pa.RecordBatch)](rows: T) -> T:
    keys = rows["key"].unique().sort()
    return rows.take(pc.index_in(keys, rows["key"]))


def _shingle_chunk(chunk: pa.Table, similarity: JaccardSimilarity) -> list[np.ndarray]:
    return [
        shingles
        for _, texts in iter_text_slices(chunk["text"].combine_chunks())
        for shingles in similarity.shingles(texts)
    ]


def _count_chunk_shingles(
    chunk: pa.Table, similarity: JaccardSimilarity, num_shards: int
) -> pa.Table:
    """Count a chunk's shingles, emitting one row per shard (``counter``), assigned by the high 32 bits of the hash.

    Only the low 32 bits are shuffled. Shingles that collide on them are counted together, which can only
    overestimate their frequency, so no match is lost.
    """
    hashes, counts = value_counts(
        np.concatenate(_shingle_chunk(_deduplicate_texts(chunk), similarity))
    )
    shard_ids = (hashes >> 32).astype(np.int64) * num_shards >> 32
    offsets = find_run_offsets(shard_ids)
    columns = {
        "counter": shard_ids[offsets[:-1]],
        "lot": pa.repeat(chunk["lot"][0], len(offsets) - 1),
        "marks": to_list_array(hashes.astype(np.int32), offsets),
        "counts": to_list_array(counts.astype(np.float32), offsets),
    }
    return pa.table(columns)


def _aggregate_shingle_counts(reports: pa.Table) -> pa.Table:
    """Replace each chunk's partial shingle counts with corpus-wide totals, preserving their order."""
    hashes, offsets = from_list_array(reports["marks"])
    shingle_ids = np.unique(hashes, return_inverse=True)[1]
    totals = np.bincount(shingle_ids, from_list_array(reports["counts"])[0]).astype(
        np.float32
    )
    return reports.select(["counter", "lot"]).append_column(
        "counts", to_list_array(totals[shingle_ids], offsets)
    )


def _order_shingles_by_frequency(
    chunk: pa.Table, global_counts: pa.Table, similarity: JaccardSimilarity
) -> pa.Table:
    """Return the shared shingles, rarest first, and the prefix lengths of each text that could have a match.

    The first ``indexed`` shared shingles form the indexing prefix, which larger sets probe. The first ``probing``
    form the probing prefix, used to look up smaller sets.
    """
    chunk = _deduplicate_texts(chunk)
    sets = _shingle_chunk(chunk, similarity)
    sizes = np.array([len(shingles) for shingles in sets])
    totals = from_list_array(global_counts.sort_by("counter")["counts"])[0].astype(
        np.int64
    )
    all_frequencies = totals[np.unique(np.concatenate(sets), return_inverse=True)[1]]
    shared, (required_matches, rare_pct) = [
        shingles[:0] for shingles in sets
    ], np.zeros((2, len(sets)), np.int64)
    for i, frequencies in enumerate(np.split(all_frequencies, np.cumsum(sizes)[:-1])):
        num_shared = np.count_nonzero(frequencies > 1)
        if num_shared and num_shared >= similarity.smallest_partner(sizes[i]):
            order = np.argsort(frequencies, kind="stable")
            shared[i], required_matches[i] = sets[i][
                order[-num_shared:]
            ], similarity.matches_to_require(frequencies[order])
            rare_pct[i] = ceil(
                100 * np.mean(2 * frequencies <= frequencies[order[len(order) // 2]])
            )
    lengths = np.array([len(shingles) for shingles in shared])
    columns = {
        "key": chunk["key"],
        "node": (rare_pct << _LOT_BITS | chunk["lot"][0].as_py()) << _PLACE_BITS
        | np.arange(len(chunk)),
        "size": sizes,
        "shared": to_list_array(
            np.concatenate(shared).view(np.int64), lengths_to_offsets(lengths)
        ),
        "indexed": lengths - similarity.overlap(sizes, sizes) + 1,
        "probing": lengths - similarity.smallest_partner(sizes) + 1,
        "matches": required_matches,
    }
    return pa.table(columns)


def _build_shingle_sets(
    docs: DataFrame, similarity: JaccardSimilarity, text_bytes: int
) -> DataFrame:
    """Build each distinct text's shingle set (steps 1 to 3). Both passes over the chunks reuse the same shuffle."""
    num_partitions = get_shuffle_partitions(docs.sparkSession)
    num_chunks = max(
        ceil(text_bytes / _CHUNK_BYTES),
        2 * docs.sparkSession.sparkContext.defaultParallelism,
    )
    keyed = docs.select(_text_key(), "text")
    batch_deduplicated = map_batches(
        keyed,
        lambda batches: map(_deduplicate_texts, batches),
        "key binary, text string",
    )
    with_chunk_id = batch_deduplicated.withColumn(
        "lot", pmod(xxhash64("key"), lit(num_chunks)).cast("int")
    )
    chunks = top_per_group(
        with_chunk_id.repartitionById(num_partitions, "lot"),
        ["lot", "key"],
        ["key"],
        1,
        "copy",
    ).drop("copy")

    partial_counts = chunks.groupBy("lot").applyInArrow(
        lambda chunk: _count_chunk_shingles(chunk, similarity, num_chunks),
        "counter long, lot int, marks array<int>, counts array<float>",
    )
    global_counts = partial_counts.groupBy("counter").applyInArrow(
        _aggregate_shingle_counts, "counter long, lot int, counts array<float>"
    )
    cogrouped = chunks.groupBy("lot").cogroup(
        global_counts.repartitionById(num_partitions, "lot").groupBy("lot")
    )
    return cogrouped.applyInArrow(
        lambda chunk, counts: _order_shingles_by_frequency(chunk, counts, similarity),
        "key binary, node long, size long, shared array<long>, indexed long, probing long, matches long",
    )


def _postings(sets: DataFrame) -> DataFrame:
    """Map the shingle at each position (``place``) in a node's prefix to its ``bucket``."""
    prefixes = posexplode(F.slice("shared", 1, col("probing").cast("int"))).alias(
        "place", "shingle"
    )
    load = F.ceil(size("shared") / _SHINGLES_PER_SET).alias("load")
    postings = sets.select("node", "indexed", load, prefixes)
    shingle_stats = postings.groupBy("shingle").agg(
        F.min(when(col("place") < col("indexed"), col("node"))).alias("bucket"),
        count("*").alias("holders"),
    )
    shingle_buckets = materialize(
        shingle_stats.filter("bucket IS NOT NULL AND holders > 1").drop("holders")
    )
    flagged_postings = postings.select(
        "shingle", "place", "node", "load", (col("indexed") > 0).alias("findable")
    )
    return salted_join(flagged_postings, shingle_buckets, "shingle", "node").drop(
        "shingle"
    )


def _get_bucket_members(postings: DataFrame, block_sets: int) -> DataFrame:
    """Return each ``node`` of each ``bucket``, with its ``block`` and the bucket's number of ``blocks``."""
    return _assign_blocks(materialize(postings.drop("place").distinct()), block_sets)


def _assign_blocks(members: DataFrame, block_sets: int) -> DataFrame:
    block_counts = members.groupBy("bucket").agg(
        F.ceil(F.sum("load") / block_sets).alias("blocks")
    )
    joined = salted_join(
        members,
        materialize(block_counts.filter("blocks > 1")),
        "bucket",
        "node",
        "left",
    ).fillna(1, ["blocks"])
    return joined.withColumn("block", pmod(xxhash64("bucket", "node"), "blocks"))


def _find_edges(
    tiles: DataFrame, sets: DataFrame, similarity: JaccardSimilarity
) -> DataFrame:
    """Find edges between similar sets within each ``tile`` of a bucket."""
    tile_sets = tiles.join(sets.select("node", "size", "shared", "matches"), "node")
    partitioned = tile_sets.repartition(
        get_shuffle_partitions(sets.sparkSession), "bucket", "tile"
    )
    return partitioned.groupBy("bucket", "tile").applyInArrow(
        lambda tile: find_block_edges(tile, similarity), "a long, b long"
    )


def _with_component(nodes: DataFrame, labels: DataFrame) -> DataFrame:
    return nodes.join(labels, "node", "left").withColumn(
        "component", coalesce("component", "node")
    )


def _build_ring_tiles(members: DataFrame) -> DataFrame:
    """Tile each block with the next and the bucket's representative. This covers all pairs for up to three blocks."""
    block = col("block")
    num_blocks = col("blocks")
    tiles = (
        when(num_blocks <= 2, lit([0]))
        .when(col("node") == col("bucket"), sequence(lit(0), num_blocks - 1))
        .otherwise(array(block, (block + 1) % num_blocks))
    )
    return members.select(
        "bucket", explode(tiles).alias("tile"), "node", col("node").alias("component")
    )


def _grid_tiles(probes: DataFrame, targets: DataFrame, block_sets: int) -> DataFrame:
    """Tile each probe with every target in its bucket, unless neither has an indexing prefix (``findable``)."""

    def split_into_blocks(members: DataFrame, target_is_indexed: Column) -> DataFrame:
        sub_buckets = members.withColumn("half", target_is_indexed).withColumn(
            "bucket", struct("bucket", "half")
        )
        return materialize(
            _assign_blocks(
                sub_buckets.select("bucket", "node", "load", "component"), block_sets
            )
        )

    def replicate_to_tiles(
        side: DataFrame, other_side: DataFrame, *tile_cols: str
    ) -> DataFrame:
        other_block_counts = materialize(
            other_side.select("bucket", col("blocks").alias("to_meet")).distinct()
        )
        other_block = explode(sequence(lit(0), col("to_meet") - 1))
        replicated = salted_join(side, other_block_counts, "bucket", "node").withColumn(
            "other", other_block
        )
        return replicated.select(
            "bucket", array(*tile_cols).alias("tile"), "node", "component"
        )

    probes = split_into_blocks(
        probes, explode(array_distinct(array(lit(True), ~col("findable"))))
    )
    targets = split_into_blocks(targets, col("findable"))
    return replicate_to_tiles(probes, targets, "block", "other").union(
        replicate_to_tiles(targets, probes, "other", "block")
    )


def _find_set_components(
    sets: DataFrame, postings: DataFrame, similarity: JaccardSimilarity, block_sets: int
) -> DataFrame:
    """Return the ``component`` of each ``node`` that has an edge (steps 4 and 5)."""
    members, member_metrics = materialize_with_metrics(
        _get_bucket_members(postings, block_sets), blocks=F.max("blocks")
    )
    labels = connected_components(
        _find_edges(_build_ring_tiles(members), sets, similarity)
    )
    if (member_metrics["blocks"] or 0) <= 3:
        return labels
    large_buckets = materialize(_with_component(members.filter("blocks > 3"), labels))
    sizes = large_buckets.groupBy("bucket", "component").count()
    largest_components = materialize(
        sizes.groupBy("bucket").agg(
            F.max(struct("count", "component"))["component"].alias("main")
        )
    )
    outliers, outlier_metrics = materialize_with_metrics(
        salted_join(large_buckets, largest_components, "bucket", "node").filter(
            "component != main"
        )
    )
    if not outlier_metrics["rows"]:
        return labels
    return connected_components(
        _find_edges(
            _grid_tiles(outliers, large_buckets, block_sets), sets, similarity
        ).union(labels)
    )


def _count_edges(
    sets: DataFrame, postings: DataFrame, similarity: JaccardSimilarity, block_sets: int
) -> DataFrame:
    """Return ``n_links`` per ``key``, weighting sets by their ``copies``. All block pairs in a bucket are compared."""
    members = postings.groupBy("bucket", "node", "load").agg(
        collect_list("place").alias("places")
    )
    other_block = explode(sequence(lit(0), col("blocks") - 1))
    paired = _assign_blocks(materialize(members), block_sets).withColumn(
        "other", other_block
    )
    tiles = paired.withColumn("tile", sort_array(array("block", "other"))).drop(
        "load", "blocks"
    )
    tile_sets = tiles.join(
        sets.filter("matches > 0").select(
            "node", "size", "shared", "matches", "copies"
        ),
        "node",
    )
    by_tile = tile_sets.repartition(
        get_shuffle_partitions(sets.sparkSession), "bucket", "tile"
    ).groupBy("bucket", "tile")
    partial_counts = by_tile.applyInArrow(
        lambda tile: count_block_edges(tile, similarity), "node long, links long"
    )
    edge_counts = sets.join(
        partial_counts.groupBy("node").agg(F.sum("links").alias("links")),
        "node",
        "left",
    )
    n_links = when(col("size") > 0, zeroifnull("links") + col("copies") - 1).otherwise(
        0
    )
    return edge_counts.select("key", n_links.alias("n_links"))


def _cluster_documents(
    docs: DataFrame,
    similarity: JaccardSimilarity,
    block_sets: int,
    count_links: bool = False,
) -> tuple[DataFrame, DataFrame]:
    """Return each row's text ``key``, and for each key its set ``size`` and the ``first`` document of its component."""
    with freeing_shuffles(docs.sparkSession):
        keyed = docs.select("doc_id", _text_key(), octet_length("text").alias("bytes"))
        rows, metrics = materialize_with_metrics(keyed, bytes=F.sum("bytes"))
        sets = materialize(
            _build_shingle_sets(
                docs,
                similarity,
                (metrics["bytes"] or 0) + _BYTES_PER_ROW * metrics["rows"],
            )
        )
        candidates = sets.filter("matches > 0")
        postings = _postings(candidates)
        labels = _find_set_components(candidates, postings, similarity, block_sets)
        min_doc_ids = rows.groupBy("key").agg(F.min("doc_id").alias("doc_id"))
        texts = materialize(
            _with_component(sets.select("key", "node", "size"), labels).join(
                min_doc_ids, "key"
            )
        )
        first_doc = F.min(
            struct(isnull("doc_id").alias("unnamed"), "doc_id", "key")
        ).alias("first")
        clusters = salted_join(
            texts, texts.groupBy("component").agg(first_doc), "component", "key"
        )
        clusters = clusters.select("key", "size", "first")
        if count_links:
            weighted = sets.join(
                materialize(rows.groupBy("key").agg(count("*").alias("copies"))), "key"
            )
            clusters = clusters.join(
                _count_edges(weighted, postings, similarity, block_sets), "key"
            )
        return rows.drop("bytes"), materialize(clusters)


def find_near_duplicate_components(
    docs: DataFrame,
    similarity: JaccardSimilarity = JaccardSimilarity(),
    block_sets: int = SETS_PER_BLOCK,
    count_links: bool = False,
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id in its connected component.

    A-Z are lower-cased, and a text with too few words becomes a single shingle. A text that is null or has no
    words matches nothing. Every row is matched on its own text, even if it duplicates another row or id. Rows
    with a null id are matched normally, but nulls are skipped when choosing the component id. Other columns
    are ignored.

    ``count_links`` adds ``n_links``, the number of other rows that each row matches directly. Pairs are not
    emitted, but each must be compared, so a large group of non-identical near-duplicates takes quadratic work.
    """
    rows, clusters = _cluster_documents(docs, similarity, block_sets, count_links)
    output_cols = [
        col("size").alias("n_shingles"),
        col("first.doc_id").alias("component_id"),
    ]
    components = clusters.select(
        "key", *output_cols, *(["n_links"] if count_links else [])
    )
    return salted_join(rows, components, "key", "doc_id").select(
        "doc_id", *components.columns[1:]
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: JaccardSimilarity = JaccardSimilarity(),
    block_sets: int = SETS_PER_BLOCK,
) -> DataFrame:
    """Keep the row with the smallest id in each component, with all its columns. Ties are broken by hash.

    Rows without words are deduplicated by id only.
    """
    _, clusters = _cluster_documents(docs, similarity, block_sets)
    rows = docs.select(struct("*").alias("row"), "doc_id", _text_key())
    order = [asc_nulls_last("doc_id"), xxhash64(col("row").cast("string"))]
    duplicate_keys = clusters.filter(col("key") != col("first.key")).select("key")
    return (
        top_per_group(rows, ["key"], order, 1, "copy")
        .join(duplicate_keys, "key", "left_anti")
        .select("row.*")
    )
