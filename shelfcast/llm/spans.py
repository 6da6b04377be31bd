"""Column expressions for text spans: structs with a ``start`` and an exclusive ``end``, measured in code points.

The expressions are evaluated per row without Python UDFs and scale to texts with many spans.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Decoding strips one leading byte order mark, so prepend one to each slice to preserve any in the text itself.
_BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}".encode("utf-32-be")


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once regardless of how often ``func`` references it."""
    return F.transform(F.array(value), func)[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the inclusive prefix scan of an array in O(log n) passes."""

    def scan_step(acc: Column, step: Column) -> Column:
        stride = F.call_function("shiftleft", F.lit(1), step)
        return F.transform(
            acc,
            lambda value, index: F.when(index < stride, value).otherwise(
                combine(acc[index - stride], value)
            ),
        )

    def scan(array: Column) -> Column:
        return F.aggregate(
            F.sequence(F.lit(0), F.log2(F.size(array) + 1).cast("int")),
            array,
            scan_step,
        )

    return let(values, scan)


def locate_matches(
    text: Column, pattern: str, build_result: Callable[[Column, Column], Column]
) -> Column:
    """Return ``build_result(match, end)`` for each leftmost non-overlapping regex match, or null if there are none."""

    def locate(matches: Column) -> Column:
        gaps = F.slice(F.split(text, pattern), 1, F.size(matches))
        lengths = F.zip_with(
            gaps, matches, lambda gap, match: F.length(gap) + F.length(match)
        )
        ends = prefix_scan(lengths, lambda acc, x: acc + x)
        return F.when(F.size(matches) > 0, F.zip_with(matches, ends, build_result))

    return let(F.regexp_extract_all(text, F.lit(pattern), 0), locate)


def replace_spans(text: Column, spans: Column, replacement: str) -> Column:
    """Replace each span in ``text``, merging overlapping or adjacent spans. ``spans`` must be sorted by start."""

    def rebuild_text(utf32_bytes: Column, starts: Column, max_ends: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            slice_bytes = F.substring(utf32_bytes, 4 * start + 1, 4 * (end - start))
            return F.decode(F.concat(F.lit(_BYTE_ORDER_MARK), slice_bytes), "UTF-32")

        def get_preceding_gap(start: Column, index: Column) -> Column:
            prev_end = F.get(max_ends, index - 1)
            return F.when(index == 0, slice_text(F.lit(0), start)).when(
                start > prev_end, slice_text(prev_end, start)
            )

        suffix = slice_text(F.element_at(max_ends, -1), F.length(text))
        return F.array_join(
            F.concat(F.transform(starts, get_preceding_gap), F.array(suffix)),
            replacement,
        )

    def replace(span_array: Column) -> Column:
        # UTF-32 uses a fixed four bytes per code point, which allows random access when slicing.
        inputs = F.struct(
            F.encode(text, "UTF-32").alias("wide"),
            span_array["start"].alias("starts"),
            prefix_scan(span_array["end"], F.greatest).alias("reached"),
        )
        replaced_text = let(
            inputs,
            lambda fields: rebuild_text(
                fields["wide"], fields["starts"], fields["reached"]
            ),
        )
        return F.when(F.size(span_array) > 0, replaced_text).otherwise(text)

    return let(spans, replace)
