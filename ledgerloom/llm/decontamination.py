"""Finds benchmark passages in a corpus by winnowing (Schleimer, Wilkerson and Aiken, 2003).

In each span of `span_size` words, the k-gram with the lowest hash is selected as a fingerprint. The
choice depends only on the span, so texts that share a span also share a fingerprint. Document
fingerprints are joined with benchmark fingerprints, and each match is extended to the surrounding
windows, which are compared word for word. Items shorter than a window use a smaller span size.

A fixed-size bitmap filters out most fingerprints before the join, so texts are never shuffled.
The implementation uses only Spark SQL.
"""

import string

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.sql import exprs, let, literals
from ledgerloom.llm.corpus import ROW_KEY, join_results, select_keyed_texts
from ledgerloom.operators.joins import lookup_join
from ledgerloom.storage.scratch import stage

# The broadcast bitmap has at most 2 ** (BITMAP_BITS - 6) rows of 64 bits.
BITMAP_BITS = 26

# A `mark` packs a k-gram's hash into the high bits and its position into the low bits, so taking
# the minimum yields both.
_POSITION_BITS = 31
_POSITION = f"int(mark & {2**_POSITION_BITS - 1})"
_FINGERPRINT = f"shiftrightunsigned(mark, {_POSITION_BITS})"
_BITMAP_ROW = f"shiftright(fingerprint & {2**BITMAP_BITS - 1}, 6)"
_BITMAP_BIT = "shiftleft(1L, int(fingerprint & 63))"

# Replacing separators with spaces and splitting on them is far cheaper than matching each word.
_SEPARATORS = "".join(char for char in map(chr, range(128)) if not char.isalnum())
_TRANSLATE_ARGS = (
    string.ascii_uppercase + _SEPARATORS,
    string.ascii_lowercase + " " * len(_SEPARATORS),
)
_WORDS = f"array_remove(split(translate(text, {literals(_TRANSLATE_ARGS)}), ' '), '') AS words"


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, window: int = 10
) -> DataFrame:
    """Return `doc_id`, `n_words`, `n_hit`, `hits` and `item_ids` for every document row.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lower-cased. A window
    is any `window` consecutive words of a benchmark item, or the whole item if it is shorter.
    `hits` lists the word ranges (`end` exclusive) that match a window, `n_hit` counts the words
    they cover, and `item_ids` lists the matching items as sorted strings.

    A null or empty text has no words, in either input. Rows with null or duplicate ids are searched
    like any other. Benchmark rows with the same `item_id` count as one item, and a null `item_id`
    is reported as ''. An empty corpus returns no rows, an empty benchmark produces no hits, and
    extra columns are ignored.
    """
    rows, matches = _find_benchmark_matches(docs, benchmark, window)
    words_covered = (
        "aggregate(hits, struct(0L AS total, 0 AS upto), (seen, hit) -> struct("
        "seen.total + greatest(hit.end - greatest(hit.start, seen.upto), 0) AS total, "
        "greatest(seen.upto, hit.end) AS upto)).total"
    )
    return rows.join(matches, ROW_KEY, "left").selectExpr(
        "doc_id",
        "bigint(n_words) AS n_words",
        f"coalesce({words_covered}, 0) AS n_hit",
        "coalesce(hits, array()) AS hits",
        "coalesce(item_ids, array()) AS item_ids",
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = 10
) -> DataFrame:
    """Drop the rows for which `find_contamination` reports hits, preserving all columns."""
    _, matches = _find_benchmark_matches(docs, benchmark, window)
    return join_results(docs, matches.select(ROW_KEY), "left_anti")


def _winnow_fingerprints(words: str, span_size: int) -> str:
    """Build SQL that winnows an array of words into distinct packed (hash, position) values."""
    k = span_size // 2 + 1
    kgram_hash = (
        f"xxhash64({span_size}, {', '.join(f'{words}[place + {n}]' for n in range(k))})"
    )
    packed_hashes = (
        f"transform(sequence(0, size({words}) - {k}), "
        f"place -> {kgram_hash} & {-(2**_POSITION_BITS)}L | place)"
    )
    span_hashes = ", ".join(f"grams[place + {n}]" for n in range(span_size - k + 1))
    span_minima = f"transform(sequence(0, size({words}) - {span_size}), place -> least({span_hashes}))"
    fingerprints = (
        packed_hashes
        if k == span_size
        else let(f"array_distinct({span_minima})", grams=packed_hashes)
    )
    return f"IF(size({words}) < {span_size}, array(), {fingerprints})"


def _build_benchmark_windows(benchmark: DataFrame, window: int) -> DataFrame:
    """Return each distinct `phrase` with its `items` and the `fingerprint` at word offset `lead`."""
    span_sizes = [window >> shift for shift in range(window.bit_length())]
    slices = (
        f"transform(sequence(1, greatest(size(words) - {window - 1}, 1)), "
        f"place -> slice(words, place, {window}))"
    )
    when_clauses = (
        f"WHEN size(run) >= {n} THEN array({n}, {_winnow_fingerprints('run', n)}[0])"
        for n in span_sizes
    )
    return (
        benchmark.selectExpr("coalesce(string(item_id), '') AS item", _WORDS)
        .selectExpr("item", f"explode({slices}) AS run")
        .filter("array_size(run) > 0")
        .groupBy("run")
        .agg(F.collect_set("item").alias("items"))
        .selectExpr("*", f"CASE {' '.join(when_clauses)} END AS chosen")
        .selectExpr("run", "items", "int(chosen[0]) AS reach", "chosen[1] AS mark")
        .selectExpr(
            "array_join(run, ' ') AS phrase",
            "items",
            "reach",
            f"{_FINGERPRINT} AS fingerprint",
            f"struct({_POSITION} AS lead, size(run) AS length) AS extent",
        )
    )


def _probe_bitmap(docs: DataFrame, windows: DataFrame, window: int) -> DataFrame:
    """Return the document fingerprints that pass the bitmap filter, with their surrounding words.

    Every document row also produces one sentinel row with a null fingerprint.
    """
    span_sizes = sorted(
        row.reach for row in windows.select("reach").distinct().collect()
    )
    fingerprint_arrays = ", ".join(
        [
            "array(bigint(NULL))",
            *(_winnow_fingerprints("words", span_size) for span_size in span_sizes),
        ]
    )
    bitmap = windows.groupBy(F.expr(f"{_BITMAP_ROW} AS bitmap_row")).agg(
        F.expr(f"bit_or({_BITMAP_BIT}) AS bits")
    )
    id_columns = [*ROW_KEY, "doc_id"]
    return (
        select_keyed_texts(docs)
        .selectExpr(*id_columns, _WORDS)
        .selectExpr("*", f"concat({fingerprint_arrays}) AS marks")
        # With plain `explode`, the optimiser would infer a filter that recomputes `marks`.
        .selectExpr(*id_columns, "words", "explode_outer(marks) AS mark")
        .selectExpr(
            *id_columns,
            "words",
            f"{_FINGERPRINT} AS fingerprint",
            f"{_POSITION} AS position",
        )
        .join(F.broadcast(bitmap), F.expr(f"bitmap_row = {_BITMAP_ROW}"), "left")
        .filter(f"fingerprint IS NULL OR bits & {_BITMAP_BIT} <> 0")
        .withColumn("skipped", F.expr(f"greatest(position - {window}, 0)"))
        .selectExpr(
            "* EXCEPT (words, bitmap_row, bits)",
            "size(words) AS n_words",
            f"slice(words, skipped + 1, position - skipped + {window}) AS around",
        )
    )


def _find_benchmark_matches(
    docs: DataFrame, benchmark: DataFrame, window: int
) -> tuple[DataFrame, DataFrame]:
    """Return all rows with their `n_words`, and the `hits` and `item_ids` per matched `ROW_KEY`."""
    windows = stage(_build_benchmark_windows(benchmark, window))
    probes = stage(_probe_bitmap(docs, windows, window))
    extents = windows.groupBy("fingerprint").agg(
        F.collect_set("extent").alias("extents")
    )
    candidates = probes.filter("fingerprint IS NOT NULL")
    candidate_phrases = (
        lookup_join(
            candidates, extents, ["fingerprint"], spread_by="row_id", how="inner"
        )
        .selectExpr("*", "inline(extents)")
        .filter("lead <= position AND position - lead + length <= n_words")
        .selectExpr(
            *ROW_KEY,
            "struct(position - lead AS start, position - lead + length AS end) AS hit",
            "array_join(slice(around, position - lead - skipped + 1, length), ' ') AS phrase",
        )
    )
    benchmark_phrases = windows.select("phrase", "items")
    matches = (
        lookup_join(
            candidate_phrases,
            benchmark_phrases,
            ["phrase"],
            spread_by="row_id",
            how="inner",
        )
        .groupBy(ROW_KEY)
        .agg(
            *exprs(
                "sort_array(collect_set(hit)) AS hits",
                "sort_array(array_distinct(flatten(collect_set(items)))) AS item_ids",
            )
        )
    )
    return probes.filter("fingerprint IS NULL"), matches
