"""Building blocks for SQL expressions over arrays."""

from freightmart.functions.binding import let


def prefix_scan(combine_template: str, values: str) -> str:
    """Build SQL for an inclusive prefix scan of a bound array in log n passes, using a template like ``"{} + {}"``."""
    strides = f"transform(sequence(0, CAST(log2(size({values}) + 1) AS INT)), pass -> shiftleft(1, pass))"
    step_expr = f"if(place < reach, total, {combine_template.format('totals[place - reach]', 'total')})"
    return f"aggregate({strides}, {values}, (totals, reach) -> transform(totals, (total, place) -> {step_expr}))"


def merge_spans(spans: str) -> str:
    """Build SQL that merges overlapping or adjacent ``(start, end)`` spans. The input must be sorted by start."""
    return let(
        "zip_with(opening, closing, (opener, closer) -> named_struct('start', opener.start, 'end', closer))",
        parts=spans,
        part_ends="parts.end",
        reached=prefix_scan("greatest({}, {})", "part_ends"),
        opening="filter(parts, (part, i) -> i = 0 OR part.start > reached[i - 1])",
        closing="filter(reached, (so_far, i) -> i = size(parts) - 1 OR parts[i + 1].start > so_far)",
    )


def between(spans: str, length: str, slice_template: str) -> str:
    """Build SQL that extracts the gaps before, between and after the disjoint spans in a bound array.

    ``slice_template`` is formatted with a 1-based start position and a length.
    """
    gap_expr = slice_template.format(
        "CAST(gap_start + 1 AS INT)", "CAST(gap_end - gap_start AS INT)"
    )
    starts = f"array_prepend({spans}.end, 0L)"
    ends = f"array_append({spans}.start, CAST({length} AS BIGINT))"
    return f"zip_with({starts}, {ends}, (gap_start, gap_end) -> {gap_expr})"
