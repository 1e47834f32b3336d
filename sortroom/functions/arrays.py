"""Array helpers that scale linearly with array length, regardless of the source text's length."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``body``, like a let binding.

    Otherwise, an expression referenced inside an array lambda is recomputed for every element.
    """
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def or_empty(items: Column | str) -> Column:
    """Coalesce a null array to an empty array."""
    return F.coalesce(items, F.array())


def sorted_list(item: Column | str) -> Column:
    """Aggregate a group's non-null items into a sorted array."""
    return F.sort_array(F.collect_list(item))


def collect_list_ordered(position: Column | str, item: Column) -> Column:
    """Collect a group's items ordered by ``position``, skipping rows with a null position."""
    position = F.col(position) if isinstance(position, str) else position
    entry = F.struct(position.alias("position"), item.alias("item"))
    return sorted_list(F.when(position.isNotNull(), entry))["item"]


def sorted_distinct(items: Column) -> Column:
    """Sort and deduplicate an array, avoiding ``array_distinct``'s pairwise struct comparisons."""
    return bind(
        F.sort_array(items),
        lambda ordered: F.filter(
            ordered, lambda item, i: ~item.eqNullSafe(F.get(ordered, i - 1))
        ),
    )


def group_consecutive(items: Column, field: str) -> Column:
    """Split an array of structs into runs of consecutive elements with the same ``field`` value."""

    def split_runs(structs: Column) -> Column:
        def mark_run_start(item: Column, i: Column) -> Column:
            return F.when(~item[field].eqNullSafe(F.get(structs, i - 1)[field]), i)

        def slice_runs(starts: Column) -> Column:
            def slice_run(start: Column, i: Column) -> Column:
                end = F.coalesce(F.get(starts, i + 1), F.size(structs))
                return F.slice(structs, start + 1, end - start)

            return F.transform(starts, slice_run)

        return bind(F.array_compact(F.transform(structs, mark_run_start)), slice_runs)

    return bind(items, split_runs)


def end_offsets(strings: Column) -> Column:
    """Return each string's end offset in their concatenation. The strings must be non-empty.

    Spark has no prefix sum over arrays, so this flattens a descending sequence from each string's
    length to 1 and returns the 1-based positions of the ones.
    """
    chars_remaining = F.flatten(
        F.transform(strings, lambda s: F.sequence(F.length(s), F.lit(1)))
    )
    return F.array_compact(
        F.transform(chars_remaining, lambda n, i: F.when(n == 1, i + 1))
    )
