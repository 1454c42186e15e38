"""Learn a tree of path templates per host, level by level, using built-in Spark functions.

Sibling branches are generalised at each level. Many rare siblings are treated as a path variable
and become ``*``. Siblings with enough labels and no significant difference in their ratio of
unwanted pages merge into one branch, ``{first..last}``. Subtrees of merged branches also merge.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quoteloom.llm.frames import join_skewed_aggregate
from quoteloom.session import materialize

# Matches numbers, and long hexadecimal IDs that contain a digit.
_NUMBER_OR_ID_PATTERN = (
    r"(?<![0-9A-Za-z-])(?=[A-Fa-f-]*+\d)[0-9A-Fa-f-]{12,}+(?![A-Za-z])|\d+"
)

_COUNTS = ("urls", "labelled", "unwanted")
_RARE, _BANDS = -1, 4


@dataclass(frozen=True)
class TreeSettings:
    """Thresholds for merging branches and rejecting templates.

    ``max_depth``: maximum tree depth; the last level treats the rest of a path as one segment.
    ``min_support``: URLs needed for a branch not to be rare, and labels to merge or reject it.
    ``min_variants``: rare sibling branches needed to infer a path variable.
    ``max_z``: maximum z-score of a branch against the pooled ratio of the group it merges into.
    ``smoothing``: weight of the prior (the global unwanted ratio), as a pseudocount of labels.
    ``min_purity``: smoothed unwanted ratio at or above which a template is rejected.
    """

    max_depth: int = 6
    min_support: int = 5
    min_variants: int = 8
    max_z: float = 2.0
    smoothing: float = 2.0
    min_purity: float = 0.8


def path_shape(path: Column, max_depth: int) -> Column:
    """Split a path into segments, replacing numbers and IDs with ``*``."""
    trimmed = F.btrim(F.regexp_replace(path, "/+", "/"), F.lit("/"))
    return F.split(
        F.regexp_replace(trimmed, _NUMBER_OR_ID_PATTERN, "*"), "/", max_depth
    )


def learn_templates(urls: DataFrame, settings: TreeSettings) -> DataFrame:
    """Learn templates from rows of ``host``, ``shape`` and ``unwanted`` (null if unlabelled).

    Returns one row per host and shape, with its ``template`` and that template's ``purity`` and
    ``rejected`` flag. URLs are pre-aggregated by shape to avoid skew from large hosts.
    """
    shape_counts = urls.groupBy("host", "shape").agg(
        F.count("*").alias("urls"),
        F.count("unwanted").alias("labelled"),
        F.count_if("unwanted").alias("unwanted"),
    )
    shapes = materialize(shape_counts.withColumn("template", F.lit("")), "url-shapes")
    depth, global_ratio = shapes.agg(F.max(F.size("shape")), _unwanted_ratio()).first()
    for level in range(depth or 0):
        shapes = materialize(_extend_templates(shapes, level, settings), "url-shapes")

    prior_count = settings.smoothing * (global_ratio or 0.0)
    purity = F.try_divide(
        F.sum("unwanted") + prior_count, F.sum("labelled") + settings.smoothing
    )
    is_rejected = (F.sum("labelled") >= settings.min_support) & (
        purity >= settings.min_purity
    )
    template_stats = shapes.groupBy("host", "template").agg(
        purity.alias("purity"), is_rejected.alias("rejected")
    )
    return join_skewed_aggregate(
        shapes.drop(*_COUNTS), template_stats, ["host", "template"]
    )


def _extend_templates(
    shapes: DataFrame, level: int, settings: TreeSettings
) -> DataFrame:
    """Append one generalised segment to the template of every shape that reaches this level."""
    branch_keys = ["host", "template", "segment"]
    segments = shapes.withColumn("segment", F.get("shape", level))
    branches = (
        segments.filter(F.col("segment").isNotNull())
        .groupBy(*branch_keys)
        .agg(*(F.sum(column).alias(column) for column in _COUNTS))
    )
    joined = join_skewed_aggregate(
        segments, _merge_branches(branches, settings), branch_keys, "left"
    )
    template = F.concat_ws("/", "template", F.coalesce("merged", "segment"))
    return joined.withColumn("template", template).drop("segment", "merged")


def _merge_branches(branches: DataFrame, settings: TreeSettings) -> DataFrame:
    """Return the branches to merge, with their replacement segment in ``merged``."""
    ratio = F.try_divide("unwanted", "labelled")
    ratio_band = F.least(F.floor(ratio * _BANDS), F.lit(_BANDS - 1))
    min_support = settings.min_support
    band = F.when(F.col("urls") < min_support, _RARE).when(
        F.col("labelled") >= min_support, ratio_band
    )
    band_keys = ["host", "template", "band"]
    banded = branches.withColumn("band", band).filter(F.col("band").isNotNull())
    band_stats = banded.groupBy(*band_keys).agg(
        F.count("*").alias("branches"),
        _unwanted_ratio().alias("pooled"),
        F.format_string("{%s..%s}", F.min("segment"), F.max("segment")).alias("range"),
    )
    pooled_ratio = F.col("pooled")
    is_rare = F.col("band") == _RARE
    std_error = F.sqrt(
        F.try_divide(pooled_ratio * (1 - pooled_ratio), F.col("labelled"))
    )
    merged_segment = F.when(
        is_rare & (F.col("branches") >= settings.min_variants), "*"
    ).when(
        ~is_rare & (F.abs(ratio - pooled_ratio) <= settings.max_z * std_error),
        F.col("range"),
    )
    joined = join_skewed_aggregate(banded, band_stats.filter("branches > 1"), band_keys)
    return joined.select(
        "host", "template", "segment", merged_segment.alias("merged")
    ).dropna()


def _unwanted_ratio() -> Column:
    return F.try_divide(F.sum("unwanted"), F.sum("labelled"))
