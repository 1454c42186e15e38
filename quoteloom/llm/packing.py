"""Best-fit packing of documents into training sequences, keeping related documents apart.

As in Ding et al., "Fewer Truncations Improve Language Modeling" (2024), only documents longer than
a sequence are split. No sequence contains two pieces from the same source or duplicate cluster.
Pieces are hash-partitioned into shards by id, so a skewed source or cluster is spread across all
shards, and each shard is packed independently.
"""

from __future__ import annotations

import math
from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Hashable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quoteloom.llm.frames import deduplicate_by_id, text_or_empty
from quoteloom.llm.tokens import Tokenizer
from quoteloom.llm.words import apply_text_udf
from quoteloom.session import materialize, register_pickle_by_value, get_parallelism

register_pickle_by_value(__name__)

CAPACITY = 2_048
SHARD_PIECES = 8_192

_PLACEMENT_SCHEMA = (
    "doc_id bigint, piece bigint, token_start bigint, n_tokens bigint, source string, "
    "cluster string, bin_id bigint, bin_offset bigint"
)


def pack_documents(
    docs: DataFrame,
    tokenizer: Tokenizer,
    capacity: int = CAPACITY,
    cluster: Column | None = None,
    shard_pieces: int = SHARD_PIECES,
) -> DataFrame:
    """Pack all tokens of ``docs`` (``doc_id``, ``text``, ``source``) into bins of ``capacity``.

    Returns one row per piece: ``doc_id``, ``piece``, ``token_start``, ``n_tokens``, ``source``,
    ``cluster``, ``bin_id`` and ``bin_offset``. By default, texts that are equal ignoring case form
    a cluster; pass the ``component_id`` of near duplicates to keep those apart as well.

    A null or empty text yields only the end-of-text token, and a long text is split into full bins
    plus a remainder. A null source or cluster never conflicts. Equal-sized pieces are placed in id
    order, and ties between bins go to the oldest. Rows with a null id are dropped, the rest are
    deduplicated by id, and other columns are ignored. Empty input returns no rows.
    """
    if capacity < 1:
        raise ValueError("capacity must be positive")
    cluster = F.xxhash64(F.lower(text_or_empty())) if cluster is None else cluster
    projected = docs.select(
        F.col("doc_id").cast("long"),
        "text",
        F.col("source").cast("string"),
        cluster.cast("string").alias("cluster"),
    )
    token_counts = deduplicate_by_id(projected).withColumn(
        "total", apply_text_udf(tokenizer.count, "bigint")
    )
    pieces = _split_into_pieces(
        materialize(token_counts.drop("text"), "token-counts"), capacity
    )
    n_shards = max(math.ceil(pieces.count() / shard_pieces), 1)
    return (
        pieces.withColumn(
            "shard", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(n_shards))
        )
        .repartition(min(n_shards, get_parallelism(docs.sparkSession)), "shard")
        .groupBy("shard")
        .applyInArrow(lambda shard: _pack_shard(shard, capacity), _PLACEMENT_SCHEMA)
    )


def packed_sequences(
    docs: DataFrame, placements: DataFrame, tokenizer: Tokenizer
) -> DataFrame:
    """Return the ordered ``doc_ids`` and unpadded ``token_ids`` for each ``bin_id``."""
    doc_placements = placements.groupBy("doc_id").agg(
        F.collect_list(
            F.struct("bin_id", "bin_offset", "token_start", "n_tokens")
        ).alias("plan")
    )
    encoded = (
        deduplicate_by_id(docs.select("doc_id", "text"))
        .join(doc_placements, "doc_id")
        .withColumn("tokens", apply_text_udf(tokenizer.encode, "array<int>"))
        .select("doc_id", "tokens", F.inline("plan"))
    )
    tokens = F.slice("tokens", F.col("token_start") + 1, F.col("n_tokens")).alias(
        "tokens"
    )
    pieces = F.sort_array(F.collect_list(F.struct("bin_offset", "doc_id", "tokens")))
    return (
        encoded.select("bin_id", "bin_offset", "doc_id", tokens)
        .groupBy("bin_id")
        .agg(
            pieces.doc_id.alias("doc_ids"), F.flatten(pieces.tokens).alias("token_ids")
        )
    )


def pack_best_fit(
    sizes: Sequence[int],
    sources: Sequence[Hashable],
    clusters: Sequence[Hashable],
    capacity: int,
) -> list[tuple[int, int]]:
    """Assign pieces in order to the best-fitting conflict-free bin; return (bin, offset) pairs."""
    open_bins: list[tuple[int, int, int, int]] = (
        []
    )  # residual, bin id, source mask, cluster mask
    placements, n_bins = [], 0
    for size, source_bit, cluster_bit in zip(sizes, _bits(sources), _bits(clusters)):
        for i in range(bisect_left(open_bins, (size,)), len(open_bins)):
            residual, bin_id, source_mask, cluster_mask = open_bins[i]
            if not (source_mask & source_bit or cluster_mask & cluster_bit):
                del open_bins[i]
                break
        else:
            residual = capacity
            bin_id = n_bins
            source_mask = 0
            cluster_mask = 0
            n_bins += 1
        placements.append((bin_id, capacity - residual))
        if residual > size:
            updated_bin = (
                residual - size,
                bin_id,
                source_mask | source_bit,
                cluster_mask | cluster_bit,
            )
            insort(open_bins, updated_bin)
    return placements


def _bits(values: Sequence[Hashable]) -> list[int]:
    """Map each repeated value to its own bit flag. Nulls and unique values map to 0."""
    repeated = (
        value
        for value, count in Counter(values).items()
        if count > 1 and value is not None
    )
    bits = {value: 1 << position for position, value in enumerate(repeated)}
    return [bits.get(value, 0) for value in values]


def _split_into_pieces(token_counts: DataFrame, capacity: int) -> DataFrame:
    piece_indices = F.sequence(F.lit(0), F.floor((F.col("total") - 1) / capacity))
    start = F.col("piece") * capacity
    return token_counts.withColumn("piece", F.explode(piece_indices)).select(
        "doc_id",
        "piece",
        start.alias("token_start"),
        F.least(F.col("total") - start, F.lit(capacity)).alias("n_tokens"),
        "source",
        "cluster",
    )


def _pack_shard(shard: pa.Table, capacity: int) -> pa.Table:
    sort_keys = [
        ("n_tokens", "descending"),
        ("doc_id", "ascending"),
        ("piece", "ascending"),
    ]
    pieces = shard.sort_by(sort_keys).drop_columns("shard")
    columns = (pieces[name].to_pylist() for name in ("n_tokens", "source", "cluster"))
    local_bin_ids, offsets = zip(*pack_best_fit(*columns, capacity))
    base_bin_id = shard["shard"][0].as_py() << 32
    bin_ids = pa.array([base_bin_id + local_id for local_id in local_bin_ids])
    return pieces.append_column("bin_id", bin_ids).append_column(
        "bin_offset", pa.array(offsets)
    )
