"""Native expressions that find, combine and replace spans of a text.

A span is a struct with ``start`` and ``end``, counted in code points from 0, the end exclusive. All of these take
close to linear time, also for a very long text with a great many spans.
"""

from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_prepend,
    concat,
    element_at,
    greatest,
    length,
    lit,
    regexp_extract_all,
    size,
    sort_array,
    split,
    substr,
    transform,
    when,
    zip_with,
)

from stubatlas.llm.expressions import let, build_struct, prefix_scan

_PAGE_CHARS = 512


def regex_spans(text: Column, pattern: str) -> Column:
    """The leftmost non-overlapping matches as (start, end, value). The pattern must not match the empty string."""

    def locate(values: Column) -> Column:
        gaps = when(
            size(values) > 0, F.slice(split(text, pattern), 1, size(values))
        ).otherwise(values)
        ends = prefix_scan(
            zip_with(gaps, values, lambda gap, value: length(gap) + length(value)), add
        )
        return zip_with(
            values,
            ends,
            lambda value, end: build_struct(
                start=end - length(value), end=end, value=value
            ),
        )

    return let(regexp_extract_all(text, lit(pattern), 0), locate)


def paginate_text(text: Column) -> Column:
    """The text in pages of equal length, for ``excerpt``. A plain substring would walk UTF-8 from its beginning."""
    return regexp_extract_all(text, lit(f"(?s).{{1,{_PAGE_CHARS}}}+"), 0)


def paged_substring(pages: Column, start: Column, end: Column) -> Column:
    """The part of a ``paged`` text from ``start`` up to ``end``, which may lie beyond the text."""
    first, last = ((position / _PAGE_CHARS).cast("int") for position in (start, end))
    return substr(
        array_join(F.slice(pages, first + 1, last - first + 1), ""),
        start % _PAGE_CHARS + 1,
        end - start,
    )


def drop_nested_spans(spans: Column) -> Column:
    """Those of the spans that lie within no other, by start."""

    def keep(items: Column) -> Column:
        return let(
            prefix_scan(array_prepend(items.end, 0), greatest),
            lambda covered: F.filter(items, lambda span, at: span.end > covered[at]),
        )

    ordered = sort_array(
        transform(
            spans,
            lambda span: build_struct(start=span.start, back=-span.end, span=span),
        )
    ).span
    return let(
        ordered, lambda items: when(size(items) > 1, keep(items)).otherwise(items)
    )


def add_uncovered_spans(spans: Column, further: Column) -> Column:
    """All ``spans``, and those of ``further`` that lie within none of them, by start."""

    def tagged(items: Column, is_further: bool) -> Column:
        return transform(
            items,
            lambda span: build_struct(
                start=span.start, is_further=lit(is_further), span=span
            ),
        )

    def keep(items: Column) -> Column:
        ends = transform(
            items, lambda item: when(item.is_further, 0).otherwise(item.span.end)
        )
        return let(
            prefix_scan(ends, greatest),
            lambda covered: F.filter(
                items, lambda item, at: ~item.is_further | (item.span.end > covered[at])
            ),
        )

    return let(
        sort_array(concat(tagged(spans, False), tagged(further, True))), keep
    ).span


def replace_spans(text: Column, spans: Column, placeholder: str) -> Column:
    """The text with one placeholder for each run of touching or overlapping spans. Null stays null."""

    def rewrite(ordered: Column, pages: Column, covered: Column) -> Column:
        def up_to(span: Column, at: Column) -> Column:
            kept = paged_substring(pages, covered[at], span.start)
            return when(
                (at == 0) | (span.start > covered[at]), concat(kept, lit(placeholder))
            )

        rest = substr(text, element_at(covered, -1) + 1)
        return concat(array_join(transform(ordered, up_to), ""), rest)

    def replace(ordered: Column) -> Column:
        parts = build_struct(
            pages=paginate_text(text),
            covered=prefix_scan(array_prepend(ordered.end, 0), greatest),
        )
        rewritten = let(
            parts, lambda bound: rewrite(ordered, bound.pages, bound.covered)
        )
        return when(size(ordered) > 0, rewritten).otherwise(text)

    return let(
        sort_array(
            transform(spans, lambda span: build_struct(start=span.start, end=span.end))
        ),
        replace,
    )
