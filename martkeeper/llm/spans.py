"""Spans of a text as arrays of (start, end, kind), in built-in functions only.

Positions count code points and ends are exclusive. Each function takes time in proportion to the text and to the
number of spans, up to a logarithm, so a text that is full of them doesn't stall its task.
"""

from codecs import BOM_UTF32_BE
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from martkeeper.operators.columns import let


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Each element combined with all before it. The reach doubles at every step."""

    def widen(partial: Column, step: Column) -> Column:
        reach = F.call_function("shiftleft", F.lit(1), step)
        return F.transform(
            partial,
            lambda own, i: F.when(i < reach, own).otherwise(
                combine(partial[i - reach], own)
            ),
        )

    return F.aggregate(
        F.sequence(F.lit(0), F.log2(F.size(values) + 1).cast("int")), values, widen
    )


def find_match_spans(text: Column, pattern: str) -> Column:
    """The leftmost non-overlapping matches of a pattern that never matches nothing, as (start, end, value)."""

    def locate(values: Column) -> Column:
        gaps = F.when(F.size(values) > 0, F.split(text, pattern)).otherwise(values)
        strides = F.zip_with(
            gaps,
            values,
            lambda gap, value: F.length(gap).cast("bigint") + F.length(value),
        )

        def span(value: Column, end: Column) -> Column:
            return F.struct(
                (end - F.length(value)).alias("start"),
                end.alias("end"),
                value.alias("value"),
            )

        ends = let(
            strides, lambda steps: prefix_scan(steps, lambda before, own: before + own)
        )
        return let(
            ends,
            lambda known: F.transform(values, lambda value, i: span(value, known[i])),
        )

    return let(F.regexp_extract_all(text, F.lit(pattern), 0), locate)


def redact_spans(text: Column, spans: Column, mask: str = "[REDACTED]") -> Column:
    """The text with ``mask`` for each stretch that ``spans``, ordered by start, cover; without any, unchanged."""

    def rebuild(units: Column, covered: Column) -> Column:
        def between(start: Column, end: Column) -> Column:
            # In UTF-32 a position is found without a scan. The explicit byte-order mark protects a leading U+FEFF.
            part = F.substring(
                units, (4 * start + 1).cast("int"), (4 * (end - start)).cast("int")
            )
            return F.decode(F.concat(F.lit(BOM_UTF32_BE), part), "UTF-32")

        def up_to(span: Column, i: Column) -> Column:
            resume = F.when(i > 0, covered[i - 1]).otherwise(0)
            return F.when(
                span["start"] >= resume,
                F.concat(between(resume, span["start"]), F.lit(mask)),
            )

        return F.concat(
            F.array_join(F.transform(spans, up_to), ""),
            between(F.array_max(covered), F.length(text)),
        )

    reach = prefix_scan(F.transform(spans, lambda span: span["end"]), F.greatest)
    masked = let(
        F.encode(F.make_valid_utf8(text), "UTF-32"),
        lambda units: let(reach, lambda r: rebuild(units, r)),
    )
    return F.when(F.size(spans) > 0, masked).otherwise(text)


def filter_by_kind(spans: Column, *kinds: str) -> Column:
    return F.filter(spans, lambda span: span["kind"].isin(*kinds))


def format_spans(spans: Column) -> Column:
    """The spans as ``kind:start:end``, joined by commas."""
    parts = F.transform(
        spans, lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"])
    )
    return F.array_join(parts, ",")
