"""Corpus-wide deduplication of runs of lines, detected by winnowing line hashes.

Winnowing is from Schleimer, Wilkerson and Aiken, "Winnowing: Local Algorithms for Document
Fingerprinting" (2003).
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_except,
    array_join,
    array_min,
    btrim,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    element_at,
    flatten,
    get,
    greatest,
    inline,
    isnull,
    lit,
    octet_length,
    posexplode,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from hooptrace.llm.corpus import bind, document_key, pack_columns, text_or_empty
from hooptrace.operators.skew import with_group_totals
from hooptrace.storage import stage


@dataclass(frozen=True)
class _RunThreshold:
    """Minimum size, in lines or bytes, for a slice of the ``lines`` array to count as a run."""

    min_lines: int
    min_bytes: int

    def admits(self, span: Column) -> Column:
        total_bytes = aggregate(span, lit(0), lambda acc, line: acc + line["bytes"])
        return (size(span) >= self.min_lines) | (total_bytes >= self.min_bytes)


def drop_repeated_runs(
    docs: DataFrame, min_lines: int = 2, min_bytes: int = 200, min_documents: int = 5
) -> DataFrame:
    """Remove duplicate runs from each row's ``text``; add ``removed_lines`` and ``removed_runs``.

    A run is a span of at least ``min_lines`` lines or ``min_bytes`` bytes. A single line of any
    length also counts if it appears in at least ``min_documents`` documents, which distinguishes
    boilerplate from lines that a few documents share by chance. A run is removed if the same lines
    also start earlier, either in a document with a smaller id or in the same document, so the
    first occurrence of every line is kept. Lines are trimmed and compared by 64-bit hash. Blank
    lines are ignored when matching and are removed only between removed lines. ``removed_runs``
    holds zero-based ``first`` and ``last`` line numbers.

    1. Use the minimum hash of each minimal run as a fingerprint, so all copies of a run share one.
    2. Join positions on their fingerprint and discard those with no match.
    3. Extend each match in both directions, up to the range covered by the next fingerprint.
       Positions with matching extensions are compared with the earliest one rather than pairwise,
       so the cost stays linear regardless of how often a line occurs.
    4. Merge the later, overlapping extensions into complete runs and remove them.
    5. Compute each line's exact document frequency and remove later copies of frequent lines.

    Null and empty texts are returned unchanged. Rows with the same id and text are treated as one
    document and get the same result. Null ids sort first, and texts that share an id are ordered
    by hash. Existing result columns are overwritten.
    """
    if min(min_lines, min_bytes, min_documents) < 1:
        raise ValueError("a run needs at least one line, one byte and one document")
    threshold = _RunThreshold(min_lines, min_bytes)
    hashed = stage(
        docs.select(document_key(), _hash_lines(text_or_empty()).alias("lines"))
    )
    extensions = stage(
        _extend_matches(
            hashed.join(_find_shared_fingerprints(hashed, threshold), "key"), threshold
        )
    )
    duplicates = _find_duplicate_run_lines(extensions).unionByName(
        _find_frequent_line_duplicates(hashed, min_documents)
    )
    result_columns = ["text", "removed_lines", "removed_runs"]
    keyed_docs = docs.select(
        document_key(), pack_columns(docs, without=result_columns), "text"
    )
    removed_numbers = coalesce("removed", array().cast("array<int>"))
    cleaned = keyed_docs.join(
        _collect_removed_line_numbers(duplicates), "key", "left"
    ).select(
        "fields",
        when(isnull("removed"), col("text"))
        .otherwise(_remove_lines(removed_numbers))
        .alias("text"),
        size(removed_numbers).alias("removed_lines"),
        _group_consecutive_lines(removed_numbers).alias("removed_runs"),
    )
    return cleaned.select("fields.*", *result_columns)


def _hash_lines(text: Column) -> Column:
    """Return a struct of ``hash``, ``place``, ``number`` and ``bytes`` for each non-blank line.

    ``place`` is the one-based position among non-blank lines, and ``number`` is the zero-based line
    number in the original text.
    """
    trimmed = transform(
        split(text, "\n"),
        lambda line, line_number: struct(
            btrim(line, lit(" \t\r\f\v")).alias("line"), line_number.alias("number")
        ),
    )
    return transform(
        F.filter(trimmed, lambda entry: entry["line"] != ""),
        lambda entry, index: struct(
            xxhash64(entry["line"]).alias("hash"),
            (index + 1).alias("place"),
            entry["number"].alias("number"),
            octet_length(entry["line"]).alias("bytes"),
        ),
    )


def _find_shared_fingerprints(hashed: DataFrame, threshold: _RunThreshold) -> DataFrame:
    """Return each document's positions (``places``) of fingerprints also selected elsewhere."""

    def window_minimum(line: Column) -> Column:
        widths = range(1, threshold.min_lines + 1)
        windows = array([F.slice("lines", line["place"], width) for width in widths])
        return array_min(get(F.filter(windows, threshold.admits), 0))

    positions = array_distinct(
        array_compact(transform("lines", window_minimum)["place"])
    )
    selected = hashed.select(
        "key",
        inline(transform(positions, lambda position: element_at("lines", position))),
    )
    shared = with_group_totals(
        selected.select("key", "place", "hash"),
        ["hash"],
        [count("*").alias("positions")],
        ["key", "place"],
        lambda fingerprints: fingerprints.filter(col("positions") > 1),
    )
    return shared.groupBy("key").agg(collect_set("place").alias("places"))


def _extend_matches(matches: DataFrame, threshold: _RunThreshold) -> DataFrame:
    """Expand each matched position into all candidate runs of at most ``min_lines`` lines."""
    windows = [
        (offset, width)
        for width in range(1, threshold.min_lines + 1)
        for offset in range(width)
    ]

    def build_run_struct(run: Column) -> Column:
        return struct(
            run[0]["hash"].alias("head"),
            xxhash64(run["hash"]).alias("run"),
            run[0]["place"].alias("first"),
            run["number"].alias("numbers"),
        )

    def build_candidate_runs(position: Column) -> Column:
        spans = [
            F.slice("lines", greatest(position - offset, lit(1)), width)
            for offset, width in windows
        ]
        return transform(F.filter(array(spans), threshold.admits), build_run_struct)

    return matches.select(
        "key", inline(flatten(transform("places", build_candidate_runs)))
    ).distinct()


def _find_duplicate_run_lines(extensions: DataFrame) -> DataFrame:
    """Return ``key``, ``place`` and ``number`` for lines in runs with an earlier occurrence."""
    position = struct("key", "first")
    duplicate_runs = with_group_totals(
        extensions,
        ["head", "run"],
        [F.min(position).alias("earliest"), count("*").alias("copies")],
        ["key", "first"],
        lambda runs: runs.filter(col("copies") > 1),
    )
    return (
        duplicate_runs.filter(position != col("earliest"))
        .select("key", "first", posexplode("numbers").alias("step", "number"))
        .select("key", (col("first") + col("step")).alias("place"), "number")
    )


def _find_frequent_line_duplicates(hashed: DataFrame, min_documents: int) -> DataFrame:
    """Return ``key``, ``place`` and ``number`` for later copies of lines found in many documents."""
    position = struct("key", "place")
    frequent_lines = with_group_totals(
        hashed.select("key", inline("lines")).drop("bytes"),
        ["hash"],
        [F.min(position).alias("earliest"), count_distinct("key").alias("documents")],
        ["key", "place"],
        lambda lines: lines.filter(col("documents") >= min_documents),
    )
    return frequent_lines.filter(position != col("earliest")).select(
        "key", "place", "number"
    )


def _collect_removed_line_numbers(duplicates: DataFrame) -> DataFrame:
    """Collect the sorted line numbers to remove per document, including enclosed blank lines."""
    lines = sort_array(collect_set(struct("place", "number")))
    return duplicates.groupBy("key").agg(
        bind(lines, _include_enclosed_blank_lines).alias("removed")
    )


def _include_enclosed_blank_lines(lines: Column) -> Column:
    """Return the line numbers of the sorted ``lines``, filling gaps that are entirely blank."""

    def fill_blank_gap(line: Column, index: Column) -> Column:
        next_line = get(lines, index + 1)
        gap_end = when(next_line["place"] == line["place"] + 1, next_line["number"] - 1)
        return sequence(line["number"], gap_end.otherwise(line["number"]))

    return flatten(transform(lines, fill_blank_gap))


def _remove_lines(removed_numbers: Column) -> Column:
    """Remove the lines with the given line numbers from ``text``."""

    def join_remaining_lines(lines: Column) -> Column:
        remaining_numbers = array_except(
            sequence(lit(0), size(lines) - 1), removed_numbers
        )
        return array_join(
            transform(remaining_numbers, lambda number: lines[number]), "\n"
        )

    return bind(split("text", "\n"), join_remaining_lines)


def _group_consecutive_lines(line_numbers: Column) -> Column:
    """Collapse sorted line numbers into inclusive ranges of consecutive lines."""
    starts = array_except(
        line_numbers, transform(line_numbers, lambda number: number + 1)
    )
    ends = array_except(
        line_numbers, transform(line_numbers, lambda number: number - 1)
    )
    return zip_with(
        starts,
        ends,
        lambda first, last: struct(first.alias("first"), last.alias("last")),
    )
