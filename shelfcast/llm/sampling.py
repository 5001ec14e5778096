"""Size-limited sampling of labelled texts for classifier training."""

from __future__ import annotations

from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    crc32,
    create_map,
    lit,
    octet_length,
    shiftrightunsigned,
    xxhash64,
)

from shelfcast.columns import column
from shelfcast.llm.texts import sanitize_text
from shelfcast.session import create_small_dataframe
from shelfcast.storage import materialize

MAX_LABELS = 1_000


@dataclass(frozen=True)
class SampleLimits:
    """Maximum row count and total text size, in bytes, of a training sample."""

    rows: int = 4_000
    bytes: int = 16 << 20


def in_fold(doc_id: str, fold: int, folds: int) -> Column:
    """Check whether the CRC-32 of the id, cast to string, modulo ``folds`` equals ``fold``."""
    return (crc32(column(doc_id).cast("string")) % folds).eqNullSafe(fold)


def draw_sample(
    docs: DataFrame,
    label: str,
    labels: DataFrame | None = None,
    bound: SampleLimits = SampleLimits(),
    *,
    text: str = "text",
    doc_id: str = "doc_id",
) -> list[tuple[str, Any]]:
    """Return a roughly class-balanced sample of (full text, label) pairs in pseudorandom order.

    The ``label`` column comes from ``labels``, joined on id, if given, and otherwise from ``docs``.
    Rows with no text or label are skipped, and texts are deduplicated. Sampling uses a hash of the
    text, so it is independent of ids and partitioning. Only hashes are shuffled during selection.
    """
    digest = xxhash64(column(text)).alias("digest")
    metadata = [digest, octet_length(column(text)).alias("bytes")]
    label_column = column(label).alias("label")
    key = column(doc_id).alias("id")
    if labels is None:
        index = docs.select(label_column, *metadata)
    else:
        index = (
            labels.select(key, label_column)
            .join(docs.select(key, *metadata), "id")
            .drop("id")
        )
    sample = _select_sample(
        materialize(index.filter("label IS NOT NULL AND bytes > 0").distinct()), bound
    )

    digests = create_small_dataframe(
        docs.sparkSession, [(row.digest,) for row in sample], "digest bigint"
    )
    matched = docs.select(digest, column(text).alias("text")).join(
        broadcast(digests), "digest"
    )
    text_by_digest = dict(
        matched.select("digest", sanitize_text("text")).distinct().collect()
    )
    return [(text_by_digest[row.digest], row.label) for row in sample]


def _select_sample(index: DataFrame, bound: SampleLimits) -> list:
    counts = index.groupBy("label").count().take(MAX_LABELS + 1)
    if len(counts) > MAX_LABELS:
        raise ValueError(f"a classifier can tell at most {MAX_LABELS} labels apart")
    if not counts:
        return []
    label_count = create_map(*(lit(value) for row in counts for value in row))[
        col("label")
    ]
    # A uniform hash scaled by the label's row count approximates the row's rank within that label.
    rank = shiftrightunsigned("digest", 1).cast("double") * label_count
    is_oversized = col("bytes") > bound.bytes // 16
    sample, remaining_bytes = [], bound.bytes
    for row in index.orderBy(is_oversized, rank, "label").take(bound.rows):
        if row.bytes <= remaining_bytes:
            sample.append(row)
            remaining_bytes -= row.bytes
    return sample
