"""Near-duplicate detection using MinHash LSH, signature and exact checks, and connected components.

Any two documents that share an LSH bucket are either compared or already connected, without
generating a row per pair or requiring a whole bucket to fit in one task:

1. Documents with identical shingle sets are represented by the one with the lowest id.
2. Each bucket's most central member becomes its leader. A document is compared with its anchor
   (its most frequent leader) and with the rest of its cell (a bounded partition of that anchor's
   documents). This connects a near-duplicate group of any size at linear cost.
3. Buckets that still span several cells and components are compared exhaustively, one pair of
   blocks at a time. Blocks within the same component are skipped, as are blocks of texts with too
   many unique shingles to reach the threshold, such as pages that share a template.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quoteloom.llm.frames import join_skewed_aggregate, deduplicate_by_id, filter_by_ids
from quoteloom.llm.minhash import (
    EDGE_SCHEMA,
    PROFILE_SCHEMA,
    SKETCH_SCHEMA,
    MinHash,
    find_tile_edges,
    unpacked_shingles,
)
from quoteloom.llm.words import apply_text_udf
from quoteloom.operators.components import find_connected_components
from quoteloom.session import materialize

# A document's load is its shingle count plus this overhead, which caps the documents per block.
_BASE_LOAD = 1_000
BLOCK_LOAD = 2_000_000

# A leader's weight counts a document once per shared bucket, so it overestimates the actual load.
_CELL_BLOCKS = 4

# Above this many blocks in a bucket, counting its shingles is cheaper than comparing the blocks.
_LARGE_BUCKET_BLOCKS = 3

# Overlap levels (the ``prospect`` column). A pair can match only if its sum is >= _UNCOUNTED.
_NONE, _SLIM, _GOOD, _UNCOUNTED = range(4)


def near_duplicate_groups(
    docs: DataFrame, minhash: MinHash = MinHash(), block_load: int = BLOCK_LOAD
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each document.

    The component id is the lowest id in the document's connected component of similar texts, and
    the document with that id is kept. Edges are verified on the full shingle sets. ``block_load``
    sets how many shingles are compared per block; it affects performance, not the result.

    A null text or one without words has no shingles and forms its own group. Texts are never
    truncated. Rows with a null id are dropped, duplicate ids are deduplicated to the text that
    sorts last, and other columns are ignored. Empty input returns an empty result.
    """
    return _compute_groups(
        deduplicate_by_id(docs.select("doc_id", "text")), minhash, block_load
    )


def drop_near_duplicates(
    docs: DataFrame, minhash: MinHash = MinHash(), block_load: int = BLOCK_LOAD
) -> DataFrame:
    """Return the retained row of each group from ``near_duplicate_groups``, with all columns."""
    unique_docs = deduplicate_by_id(docs)
    duplicates = _compute_groups(
        unique_docs.select("doc_id", "text"), minhash, block_load
    ).filter(~F.col("kept"))
    return filter_by_ids(
        unique_docs, materialize(duplicates.select("doc_id"), "duplicates"), "left_anti"
    )


def _compute_groups(texts: DataFrame, minhash: MinHash, block_load: int) -> DataFrame:
    sketches = _with_initial_components(
        _materialize_features(texts, apply_text_udf(minhash.sketches, SKETCH_SCHEMA))
    )
    candidates = _find_bucket_collisions(
        sketches.filter("doc_id = component AND n_shingles > 0"), block_load
    )
    profiles = _materialize_features(
        filter_by_ids(texts, candidates, "left_semi"),
        apply_text_udf(minhash.profiles, PROFILE_SCHEMA),
    )

    roots = _roots(_assign_cell_tiles(candidates), profiles, minhash)
    groups = _relabel_components(sketches, roots)
    unresolved = _unsettled(_relabel_components(candidates, roots), block_load)
    if not unresolved.isEmpty():
        assignments = _assign_block_tiles(
            _with_overlap_bounds(unresolved, profiles, minhash.percent), block_load
        )
        groups = _relabel_components(groups, _roots(assignments, profiles, minhash))
    return groups.select(
        "doc_id",
        "n_shingles",
        F.col("component").alias("component_id"),
        (F.col("doc_id") == F.col("component")).alias("kept"),
    )


def _materialize_features(texts: DataFrame, features_col: Column) -> DataFrame:
    features = texts.select("doc_id", features_col.alias("record")).select(
        "doc_id", "record.*"
    )
    return materialize(features, "minhash")


def _with_initial_components(sketches: DataFrame) -> DataFrame:
    """Initialise ``component`` to the lowest id among documents with the same shingle set."""
    duplicate_sets = (
        sketches.filter("n_shingles > 0")
        .groupBy("set_digest")
        .agg(F.min("doc_id").alias("component"), F.count("*").alias("copies"))
        .filter("copies > 1")
    )
    joined = join_skewed_aggregate(
        sketches, duplicate_sets.drop("copies"), "set_digest", "left"
    )
    return joined.withColumn("component", F.coalesce("component", "doc_id"))


def _find_bucket_collisions(representatives: DataFrame, block_load: int) -> DataFrame:
    """Return the documents that share an LSH bucket, with those ``buckets`` and their leaders.

    A document's weight is the total load of its shared buckets, and a bucket's leader is its
    highest-weight member. The ``anchor`` is a document's most frequent leader; the ``hub`` is its
    highest-weight leader.
    """
    members = _explode_buckets(
        representatives.withColumn("load", F.col("n_shingles") + _BASE_LOAD)
    )
    shared_buckets = (
        members.groupBy("bucket")
        .agg(F.count("*").alias("size"), F.sum("load").alias("crowd"))
        .filter("size > 1")
    )
    buckets = F.collect_list("bucket").alias("buckets")
    weighted_docs = (
        join_skewed_aggregate(members, shared_buckets, "bucket")
        .groupBy("doc_id", "load")
        .agg(F.sum("crowd").alias("weight"), buckets)
    )
    members = _explode_buckets(materialize(weighted_docs, "crowded"))
    leaders = members.groupBy("bucket").agg(
        F.max(F.struct("weight", "doc_id")).alias("leader")
    )
    docs_with_leaders = (
        join_skewed_aggregate(members, leaders, "bucket")
        .groupBy("doc_id", "load")
        .agg(
            F.mode("leader", True).alias("anchor"),
            F.max("leader").doc_id.alias("hub"),
            buckets,
        )
    )
    n_cells = F.ceil(F.col("anchor.weight") / (_CELL_BLOCKS * block_load))
    assignment_cols = {
        "cell": F.xxhash64("anchor.doc_id", F.pmod(F.xxhash64("doc_id"), n_cells)),
        "anchor": F.col("anchor.doc_id"),
        "component": F.col("doc_id"),
    }
    return materialize(docs_with_leaders.withColumns(assignment_cols), "crowded")


def _assign_cell_tiles(candidates: DataFrame) -> DataFrame:
    """Assign each cell's documents and their anchor to one comparison tile."""
    assignments = candidates.select(
        F.col("cell").alias("tile"),
        F.explode(F.array("doc_id", "anchor")).alias("doc_id"),
    )
    return assignments.distinct().withColumns(
        {"node": F.col("doc_id"), "side": F.col("doc_id")}
    )


def _unsettled(candidates: DataFrame, block_load: int) -> DataFrame:
    """Filter to the documents and buckets that may still yield an edge between components."""
    members = _explode_buckets(candidates)
    is_mixed = (F.min("component") < F.max("component")) & (
        F.min("cell") < F.max("cell")
    )
    is_large = F.sum("load") > _LARGE_BUCKET_BLOCKS * block_load
    buckets = members.groupBy("bucket").agg(
        is_mixed.alias("mixed"), is_large.alias("large")
    )
    unresolved = (
        join_skewed_aggregate(members, buckets.filter("mixed"), "bucket")
        .groupBy("doc_id", "load", "hub", "cell", "component")
        .agg(
            F.collect_list("bucket").alias("buckets"),
            F.max("large").alias("in_large_bucket"),
        )
    )
    return materialize(unresolved, "unsettled")


def _with_overlap_bounds(
    unresolved: DataFrame, profiles: DataFrame, percent: int
) -> DataFrame:
    """Add ``prospect``, an overlap level that prunes large buckets without false negatives.

    Documents in different components can only share shingles that occur in multiple components.
    A document with too few of these to reach the threshold gets ``_NONE``. It gets ``_SLIM`` if it
    has too few to match a document with as many unshared shingles, so two ``_SLIM`` documents
    never match.
    """
    large_bucket_docs = unresolved.filter("in_large_bucket").select(
        "doc_id", "component"
    )
    if large_bucket_docs.isEmpty():
        return unresolved.withColumn("prospect", F.lit(_UNCOUNTED))
    shingle = F.explode(F.arrow_udf(unpacked_shingles, "array<bigint>")("shingles"))
    doc_shingles = large_bucket_docs.join(profiles, "doc_id").select(
        "doc_id", "component", shingle.alias("shingle")
    )
    shingle_flags = doc_shingles.groupBy("shingle").agg(
        (F.min("component") < F.max("component")).alias("spread")
    )
    shared_counts = (
        join_skewed_aggregate(doc_shingles, shingle_flags.filter("spread"), "shingle")
        .groupBy("doc_id")
        .count()
    )

    n_shared = F.col("count")
    n_shingles = F.col("load") - _BASE_LOAD
    overlap_level = (
        F.when(n_shared.isNull(), _UNCOUNTED)
        .when(100 * n_shared < percent * n_shingles, _NONE)
        .when(100 * n_shared < percent * (2 * n_shingles - n_shared), _SLIM)
        .otherwise(_GOOD)
    )
    joined = unresolved.join(shared_counts, "doc_id", "left").withColumn(
        "prospect", overlap_level
    )
    return materialize(joined.drop("count"), "unsettled")


def _assign_block_tiles(unresolved: DataFrame, block_load: int) -> DataFrame:
    """Assign colliding documents to one tile per pair of blocks whose partitions share a bucket."""
    members = _explode_buckets(_partition_hub_documents(unresolved, block_load))
    partition_info = F.struct("party", "blocks", "prospect").alias("met")
    bucket_partitions = members.select("bucket", partition_info).distinct()
    doc_block = F.xxhash64("party", F.pmod(F.xxhash64("doc_id"), "blocks"))
    comparisons = (
        join_skewed_aggregate(members, bucket_partitions, "bucket")
        .filter(~F.col("connected") | (F.col("party") != F.col("met.party")))
        .filter(F.col("prospect") + F.col("met.prospect") >= _UNCOUNTED)
        .select("doc_id", "component", "cell", doc_block.alias("own"), "met")
        .distinct()
        .withColumn("block", F.explode(F.sequence(F.lit(0), F.col("met.blocks") - 1)))
    )
    doc_block = F.col("own")
    other_block = F.xxhash64("met.party", "block")
    return comparisons.select(
        F.xxhash64(
            F.least(doc_block, other_block), F.greatest(doc_block, other_block)
        ).alias("tile"),
        "doc_id",
        F.col("component").alias("node"),
        F.when(doc_block == other_block, F.col("cell"))
        .otherwise(doc_block)
        .alias("side"),
    )


def _partition_hub_documents(unresolved: DataFrame, block_load: int) -> DataFrame:
    """Split each hub's documents into partitions (``party``) and count the ``blocks`` in each.

    A component larger than one block gets its own partition, flagged ``connected``; the remaining
    documents share another. Documents with different overlap levels never share a partition.
    """
    loads = unresolved.groupBy("hub", "component").agg(F.sum("load").alias("load"))
    large_components = loads.filter(F.col("load") > block_load).select(
        "hub", "component", F.lit(True).alias("connected")
    )
    component = F.when(F.col("connected"), F.col("component"))
    partitioned = (
        join_skewed_aggregate(
            unresolved, large_components, ["hub", "component"], "left"
        )
        .fillna({"connected": False})
        .withColumn("party", F.xxhash64("hub", "prospect", component))
    )
    block_counts = partitioned.groupBy("party").agg(
        F.ceil(F.sum("load") / block_load).alias("blocks")
    )
    return join_skewed_aggregate(
        partitioned, block_counts.filter("blocks > 1"), "party", "left"
    ).fillna({"blocks": 1})


def _roots(assignments: DataFrame, profiles: DataFrame, minhash: MinHash) -> DataFrame:
    """Find similarity edges within each tile, then connected components by star contraction."""
    percent = minhash.percent
    min_matches = minhash.least_agreement
    tiles = assignments.join(profiles, "doc_id").groupBy("tile")
    edges = tiles.applyInArrow(
        lambda tile: find_tile_edges(tile, percent, min_matches), EDGE_SCHEMA
    )
    return find_connected_components(edges)


def _relabel_components(docs: DataFrame, roots: DataFrame) -> DataFrame:
    joined = docs.join(
        roots.withColumnRenamed("node", "component"), "component", "left"
    )
    return joined.withColumn("component", F.coalesce("root", "component")).drop("root")


def _explode_buckets(docs: DataFrame) -> DataFrame:
    return docs.withColumn("bucket", F.explode("buckets")).drop("buckets")
