"""Column expressions for finding, extracting and replacing text spans.

A span is a struct with zero-based code point offsets `start` (inclusive) and `end` (exclusive).
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    concat,
    greatest,
    lit,
    size,
    sort_array,
    split,
    substring,
    transform,
    when,
    zip_with,
)

from ballotgrid.functions.columns import record
from ballotgrid.llm.expressions import last, let, find_matches, prefix_scan

_PAGE_SIZE = 1_024


def find_spans(text: Column, pattern: str) -> Column:
    """Return the leftmost non-overlapping matches of `pattern` as spans with the matched `value`."""

    def to_spans(matches: Column) -> Column:
        gaps = F.slice(split(text, pattern), 1, size(matches))
        ends = prefix_scan(
            zip_with(gaps, matches, lambda gap, value: F.length(gap) + F.length(value)),
            lambda a, b: a + b,
        )
        return zip_with(
            matches,
            F.slice(ends, 2, size(matches)),
            lambda value, end: record(
                {"start": end - F.length(value), "end": end, "value": value}
            ),
        )

    return let(find_matches(text, pattern), to_spans)


def split_into_pages(text: Column) -> Column:
    """Split the text into fixed-size pages, so `paged_substring` need not scan from the start as `substring` does."""
    return find_matches(text, f"(?s).{{1,{_PAGE_SIZE}}}+")


def paged_substring(pages: Column, start: Column, end: Column) -> Column:
    """Return the code points [`start`, `end`) of a paged text, or an empty string if `end` <= `start`."""
    length = greatest(end - start, lit(0))
    covering_pages = F.slice(
        pages,
        (start / _PAGE_SIZE).cast("int") + 1,
        (length / _PAGE_SIZE).cast("int") + 2,
    )
    return substring(array_join(covering_pages, ""), start % _PAGE_SIZE + 1, length)


def replace_spans(
    text: Column, spans: Column, replacement: Callable[[Column, Column], Column]
) -> Column:
    """Replace each span in the text with `replacement(span, length)`.

    Spans may overlap. `length` counts only the code points not covered by an earlier span, and a span
    with no such code points gets no replacement.
    """

    def rebuild_text(sorted_spans: Column, max_ends: Column, pages: Column) -> Column:
        def build_fragment(span: Column, index: Column) -> Column:
            prev_end = max_ends[index]
            length = span["end"] - greatest(span["start"], prev_end)
            return concat(
                paged_substring(pages, prev_end, span["start"]),
                when(length > 0, replacement(span, length)),
            )

        suffix = paged_substring(pages, last(max_ends), F.length(text))
        return concat(array_join(transform(sorted_spans, build_fragment), ""), suffix)

    def replace_sorted_spans(sorted_spans: Column) -> Column:
        running_max_ends = prefix_scan(sorted_spans["end"], greatest)
        return let(
            running_max_ends,
            lambda max_ends: let(
                split_into_pages(text),
                lambda pages: rebuild_text(sorted_spans, max_ends, pages),
            ),
        )

    sortable_spans = transform(
        spans,
        lambda span: record(
            {"start": span["start"], "longest": -span["end"], "span": span}
        ),
    )
    return when(
        size(spans) > 0, let(sort_array(sortable_spans)["span"], replace_sorted_spans)
    ).otherwise(text)
