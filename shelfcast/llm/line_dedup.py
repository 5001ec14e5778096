"""Line-level deduplication: remove boilerplate lines that recur across many distinct sites.

A line repeated within one site may be real content, whereas a line shared by many sites is
typically a notice, licence or menu. Only built-in Spark functions are used, and lines are shuffled
only as 64-bit hashes.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_size,
    btrim,
    coalesce,
    col,
    collect_set,
    count_distinct,
    hll_sketch_agg,
    hll_sketch_estimate,
    lit,
    nullif,
    posexplode,
    sequence,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from shelfcast.columns import column
from shelfcast.llm.texts import document_key, unique_column_name
from shelfcast.operators.skew import SkewedKeys, salted_join
from shelfcast.storage import materialize

# Whitespace trimmed from both ends of a line before comparison.
PADDING = " \t\r\N{NO-BREAK SPACE}"

# An estimate is trusted only if it is at least this many standard errors from the threshold.
_STANDARD_ERRORS = 6


def _split_lines(text: str) -> Column:
    return split(nullif(column(text), lit("")), "\n")


def _remove_lines(text: str, line_nos: Column) -> Column:
    def join_remaining_lines(lines: Column) -> Column:
        remaining_line_nos = array_except(
            sequence(lit(0), array_size(lines) - 1), line_nos
        )
        return array_join(
            transform(remaining_line_nos, lambda line_no: lines[line_no]), "\n"
        )

    # Bind the lines to a lambda argument so the text is split only once. With a plain column, a
    # downstream filter could make Spark re-evaluate the split for every line.
    return transform(array(_split_lines(text)), join_remaining_lines)[0]


def line_occurrences(
    docs: DataFrame, *, text: str = "text", site: str = "source", doc_id: str = "doc_id"
) -> DataFrame:
    """List the non-blank lines as ``document``, ``site_hash``, ``line_no`` and ``line_hash``."""
    doc_key = document_key(doc_id, text)
    site_hash = xxhash64(column(site))
    keyed = docs.select(doc_key, site_hash, _split_lines(text)).toDF(
        "document", "site_hash", "lines"
    )
    lines = keyed.select(
        "document", "site_hash", posexplode("lines").alias("line_no", "line")
    )
    trimmed = btrim("line", lit(PADDING))
    return (
        lines.filter(trimmed != "")
        .withColumn("line_hash", xxhash64(trimmed))
        .drop("line")
    )


def _join_occurrences_to_lines(
    occurrences: DataFrame, lines: DataFrame, skewed_keys: SkewedKeys
) -> DataFrame:
    with_salt_key = occurrences.withColumn("place", xxhash64("document", "line_no"))
    return salted_join(with_salt_key, lines, skewed_keys, "place", "inner")


def find_boilerplate_lines(
    occurrences: DataFrame, skewed_keys: SkewedKeys, min_sites: int, sketch_bits: int
) -> DataFrame:
    """Return ``line_hash`` and ``first_id`` (lowest doc id) of lines on ``min_sites`` or more sites.

    Distinct sites per line are estimated by merging per-task HyperLogLog sketches, so a line uses
    at most ``2 ** sketch_bits`` bytes regardless of its site count. An exact distinct count runs
    only for lines whose estimate is too close to the threshold to trust.
    """
    margin = 1 + min_sites * _STANDARD_ERRORS * 1.04 / math.sqrt(2**sketch_bits)
    estimates = occurrences.groupBy("line_hash").agg(
        hll_sketch_estimate(hll_sketch_agg("site_hash", sketch_bits)).alias("sites"),
        F.min("document.id").alias("first_id"),
    )
    candidates = materialize(estimates.filter(col("sites") >= min_sites - margin))
    is_certain = col("sites") >= min_sites + margin
    verified = (
        _join_occurrences_to_lines(
            occurrences, candidates.filter(~is_certain), skewed_keys
        )
        .groupBy("line_hash", "first_id")
        .agg(count_distinct("site_hash").alias("sites"))
        .filter(col("sites") >= min_sites)
    )
    return materialize(
        candidates.filter(is_certain).unionByName(verified).drop("sites")
    )


def strip_boilerplate_lines(
    docs: DataFrame,
    *,
    text: str = "text",
    site: str = "source",
    doc_id: str = "doc_id",
    min_sites: int = 10,
    spare_first: bool = False,
    sketch_bits: int = 12,
) -> DataFrame:
    """Add ``clean_text``: the text without the lines found on at least ``min_sites`` sites.

    Also adds the line counts ``n_lines`` and ``n_removed``. Existing columns with these three names
    are replaced. With ``spare_first``, a line is kept in the lowest-id document containing it, so
    that an article mirrored by many sites is not lost altogether.

    Lines are split on line feeds and trimmed for comparison. Blank lines are always kept. A null
    or empty text has no lines and is left unchanged. All null sites count as one site. All rows
    are returned, including duplicates and those with a null id.
    """
    if min_sites < 1:
        raise ValueError("min_sites must be at least 1")
    occurrences = materialize(
        line_occurrences(docs, text=text, site=site, doc_id=doc_id)
    )
    skewed_keys = SkewedKeys.find(occurrences, ["line_hash"])
    boilerplate = find_boilerplate_lines(
        occurrences, skewed_keys, min_sites, sketch_bits
    )
    to_remove = _join_occurrences_to_lines(occurrences, boilerplate, skewed_keys)
    if spare_first:
        to_remove = to_remove.filter(~col("document.id").eqNullSafe(col("first_id")))
    removals_by_doc = to_remove.groupBy("document").agg(
        collect_set("line_no").alias("line_nos")
    )

    removal_col = unique_column_name(docs, "removal")
    joined = docs.join(
        removals_by_doc.select(struct("*").alias(removal_col)),
        document_key(doc_id, text) == col(removal_col)["document"],
        "left",
    )
    removed_line_nos = col(removal_col)["line_nos"]
    stripped_text = when(
        removed_line_nos.isNotNull(), _remove_lines(text, removed_line_nos)
    )
    output_columns = {
        "clean_text": coalesce(stripped_text, column(text)),
        "n_lines": coalesce(array_size(_split_lines(text)), lit(0)).cast("long"),
        "n_removed": coalesce(array_size(removed_line_nos), lit(0)).cast("long"),
    }
    return joined.withColumns(output_columns).drop(removal_col)
