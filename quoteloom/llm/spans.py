"""Column expressions for spans: arrays of structs with ``start`` and an exclusive ``end``."""

from __future__ import annotations

import codecs

from pyspark.sql import Column
from pyspark.sql import functions as F

from quoteloom.llm.frames import let


def merge_spans(spans: Column, start: str = "start", end: str = "end") -> Column:
    """Merge overlapping or adjacent spans into sorted, disjoint spans."""

    def merge_sorted(starts: Column, ends: Column) -> Column:
        # With both arrays sorted independently, a start after the previous end marks a gap.
        new_starts = F.filter(starts, lambda x, i: (i == 0) | (x > F.get(ends, i - 1)))
        new_ends = F.filter(
            ends, lambda x, i: F.coalesce(F.get(starts, i + 1) > x, F.lit(True))
        )
        return F.zip_with(
            new_starts,
            new_ends,
            lambda a, b: F.struct(a.alias("start"), b.alias("end")),
        )

    return let(
        F.sort_array(spans[start]),
        lambda starts: let(
            F.sort_array(spans[end]), lambda ends: merge_sorted(starts, ends)
        ),
    )


def total_span_length(disjoint_spans: Column) -> Column:
    """Return the total length of disjoint spans."""
    return F.aggregate(
        disjoint_spans, F.lit(0).cast("long"), lambda acc, x: acc + x.end - x.start
    )


def replace_spans(text: Column, disjoint_spans: Column, marker: str) -> Column:
    """Replace each span in ``text`` with ``marker``. Offsets are zero-based code point indices."""

    def replace(spans: Column, utf32: Column) -> Column:
        starts = F.array_prepend(spans.end, 0)
        ends = F.concat(spans.start, F.array(F.length(text)))
        parts = F.zip_with(
            starts, ends, lambda a, b: utf32.substr(4 * a + 1, 4 * (b - a))
        )
        with_bom = F.transform(
            parts, lambda part: F.concat(F.lit(codecs.BOM_UTF32_BE), part)
        )
        return F.array_join(
            F.transform(with_bom, lambda part: F.decode(part, "UTF-32")), marker
        )

    # Slicing UTF-8 by code point scans from the start of the text; UTF-32 allows random access.
    return let(
        disjoint_spans,
        lambda spans: F.when(
            F.size(spans) > 0,
            let(F.encode(text, "UTF-32"), lambda utf32: replace(spans, utf32)),
        ).otherwise(text),
    )
