"""Deduplicate runs of lines across a corpus, using only built-in Spark functions.

The algorithm is winnowing (Schleimer, Wilkerson and Aiken, 2003). A window is a run that meets the
minimum length, and its fingerprint is the line with the smallest hash. Identical windows select the
same line, so duplicate runs are guaranteed to share a fingerprint. Positions are joined on their
fingerprint, and each match is extended in both directions to all the windows that selected it.

Positions are never compared pairwise. Each window is compared only with its first occurrence, so
even a line that appears in a third of all documents costs no more per occurrence than any other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sortroom.folders import materialize
from sortroom.functions.arrays import bind
from sortroom.llm.columns import fingerprint, unique_column_name, word_count
from sortroom.operators.scaling import join_lookup, with_computed

_WHITESPACE_CHARS = " \t\r\x0b\x0c"


def remove_repeated_runs(
    documents: DataFrame,
    *,
    min_lines: int = 3,
    min_words: int | None = 50,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Remove sufficiently long runs of lines that duplicate a run starting earlier in the corpus.

    A run qualifies if it has at least ``min_lines`` lines or at least ``min_words`` words. Runs are
    ordered by id (nulls last), then by position in the text. Lines are split on LF, trimmed and
    compared by 128-bit hash. Blank lines are ignored when matching; those between two lines are
    removed along with the preceding line. The first occurrence of a line is always kept.

    Every row is returned with its cleaned text and ``removed_lines``, the zero-based numbers of the
    removed lines. Null text stays null, and a text with all lines removed becomes empty. Rows with
    the same id and text count as one document and get the same result; different texts sharing an
    id are ordered by hash. An existing ``removed_lines`` column is overwritten; all other columns
    are preserved.
    """
    if min_lines < 1:
        raise ValueError("min_lines must be at least 1")
    doc_key = F.struct(
        F.col(id_column).isNull().alias("has_no_id"),
        F.col(id_column).alias("id"),
        F.xxhash64(text_column).alias("text_hash"),
    )
    hashed = documents.select(
        doc_key.alias("doc"), _hash_lines(text_column).alias("lines")
    )
    hashed = materialize(hashed)
    matches = _find_shared_fingerprints(hashed, min_lines, min_words)
    runs = materialize(
        _extend_matches(hashed.join(matches, "doc"), min_lines, min_words)
    )
    return _remove_lines(
        documents, doc_key, text_column, materialize(_find_duplicate_lines(runs))
    )


def _count_line_words(line: Column) -> Column:
    """Count the words in a trimmed, non-blank line, with a fast path for single-spaced text."""
    is_irregular = F.contains(line, F.lit("  "))
    for char in _WHITESPACE_CHARS.replace(" ", ""):
        is_irregular |= F.contains(line, F.lit(char))
    space_count = F.octet_length(line) - F.octet_length(F.replace(line, F.lit(" ")))
    return F.when(is_irregular, word_count(line)).otherwise(space_count + 1)


def _hash_lines(text_column: str) -> Column:
    """Hash the non-blank lines. ``through`` extends each over any blank lines before the next."""

    def trim_and_number(line: Column, pos: Column) -> Column:
        return F.struct(
            F.btrim(line, F.lit(_WHITESPACE_CHARS)).alias("text"), pos.alias("number")
        )

    def build_line_structs(lines: Column) -> Column:
        return F.transform(
            lines,
            lambda line, pos: F.struct(
                fingerprint(line["text"]).alias("hash"),
                line["number"].alias("number"),
                F.coalesce(F.get(lines, pos + 1)["number"] - 1, line["number"]).alias(
                    "through"
                ),
                _count_line_words(line["text"]).alias("words"),
            ),
        )

    all_lines = F.transform(F.split(text_column, "\n"), trim_and_number)
    return bind(
        F.filter(all_lines, lambda line: line["text"] != ""), build_line_structs
    )


def _local_minimum_extent(pos: Column, step: int, min_lines: int) -> Column:
    """Count the adjacent lines before (-1) or after (1) ``pos`` over which its hash is the minimum.

    Ties go to the earlier line. The count is capped at ``min_lines`` - 1, as no window is wider.
    """
    line_hash = F.col("lines")[pos]["hash"]["high"]
    extent = F.when(F.lit(False), 0)
    for offset in range(min_lines - 1):
        other_hash = F.get("lines", pos + step * (offset + 1))["hash"]["high"]
        is_smaller = other_hash <= line_hash if step < 0 else other_hash < line_hash
        extent = extent.when(F.coalesce(is_smaller, F.lit(True)), offset)
    return extent.otherwise(min_lines - 1)


def _meets_min_length(
    first: Column, last: Column, min_lines: int, min_words: int | None
) -> Column:
    """Check whether ``lines`` from ``first`` to ``last`` (inclusive) meets the minimum length."""
    has_min_lines = last - first + 1 >= min_lines
    if min_words is None:
        return has_min_lines
    total_words = F.aggregate(
        F.sequence(first, last),
        F.lit(0).cast("long"),
        lambda acc, i: acc + F.col("lines")[i]["words"],
    )
    return has_min_lines | (total_words >= min_words)


def _window_bounds(pos: Column, min_lines: int) -> tuple[Column, Column]:
    """Return the bounds within which every window containing ``pos`` selects it as fingerprint."""
    return pos - _local_minimum_extent(pos, -1, min_lines), pos + _local_minimum_extent(
        pos, 1, min_lines
    )


def _windows_with_minimum_at(
    pos: Column, min_lines: int, min_words: int | None
) -> Column:
    """Return the windows of the ``lines`` column whose minimum hash is at ``pos``."""
    lines, (lower_bound, upper_bound) = F.col("lines"), _window_bounds(pos, min_lines)

    def build_windows_from(first: Column) -> Column:
        end_positions = F.sequence(pos, F.least(first + min_lines - 1, upper_bound))
        return F.transform(
            F.filter(
                end_positions,
                lambda last: _meets_min_length(first, last, min_lines, min_words),
            ),
            lambda last: F.transform(F.sequence(first, last), lambda i: lines[i]),
        )

    return F.flatten(F.transform(F.sequence(lower_bound, pos), build_windows_from))


def _find_shared_fingerprints(
    hashed: DataFrame, min_lines: int, min_words: int | None
) -> DataFrame:
    """Return, per document, the indexes of fingerprints that occur more than once in the corpus."""

    def hash_if_selected(line: Column, pos: Column) -> Column:
        is_selected = _meets_min_length(
            *_window_bounds(pos, min_lines), min_lines, min_words
        )
        return F.when(is_selected, F.xxhash64(line["hash"]))

    fingerprints = hashed.select(
        "doc", F.posexplode(F.transform("lines", hash_if_selected)).alias("at", "print")
    )
    fingerprints = materialize(fingerprints.filter(F.col("print").isNotNull()))
    shared = fingerprints.groupBy("print").count().filter("count > 1").select("print")
    matches = join_lookup(
        fingerprints, shared, "print", "semi", spread_by=["doc", "at"]
    )
    return matches.groupBy("doc").agg(F.collect_set("at").alias("matches"))


def _extend_matches(
    matched: DataFrame, min_lines: int, min_words: int | None
) -> DataFrame:
    """Expand each matched fingerprint into one row per window that selects it."""
    windows = F.transform(
        "matches", lambda pos: _windows_with_minimum_at(pos, min_lines, min_words)
    )
    return matched.select("doc", F.explode(F.flatten(windows)).alias("run")).select(
        fingerprint("run.hash").alias("content"),
        F.struct("doc", F.array_min("run.number").alias("line")).alias("start"),
        F.array_max("run.through").alias("last_line"),
    )


def _find_duplicate_lines(runs: DataFrame) -> DataFrame:
    """Return, per document, the line numbers in runs that duplicate an earlier run.

    Overlapping windows are merged here, so a duplicate run of any length is removed in full.
    """
    first_occurrences = runs.groupBy("content").agg(
        F.min("start").alias("first"), F.count("*").alias("n")
    )
    repeated_runs = join_lookup(
        runs, first_occurrences.filter("n > 1"), "content", spread_by="start"
    )
    line_number = F.explode(F.sequence("start.line", "last_line")).alias("line")
    duplicates = repeated_runs.filter("start > first").select("start.doc", line_number)
    return duplicates.groupBy("doc").agg(
        F.sort_array(F.collect_set("line")).alias("removed_lines")
    )


def _remove_lines(
    documents: DataFrame, doc_key: Column, text_column: str, removals: DataFrame
) -> DataFrame:
    join_key = unique_column_name(documents, "_doc")
    lines_column = unique_column_name(documents, "_lines")
    df = documents.withColumn(join_key, doc_key).drop("removed_lines")
    # The removals grow with the corpus, so force a sort-merge join rather than a broadcast.
    df = df.join(
        removals.withColumnRenamed("doc", join_key).hint("merge"), join_key, "left"
    )
    is_changed = F.col("removed_lines").isNotNull()
    df = with_computed(
        df, **{lines_column: F.when(is_changed, F.split(text_column, "\n"))}
    )
    retained_indexes = F.array_except(
        F.sequence(F.lit(0), F.size(lines_column) - 1), "removed_lines"
    )
    cleaned = F.array_join(
        F.transform(retained_indexes, lambda i: F.col(lines_column)[i]), "\n"
    )
    return df.withColumns(
        {
            text_column: F.when(is_changed, cleaned).otherwise(F.col(text_column)),
            "removed_lines": F.coalesce("removed_lines", F.array().cast("array<int>")),
        }
    ).drop(join_key, lines_column)
