"""Distributed exact top-k maximum inner product search.

Vectors are hash-partitioned into shards, each indexed with a ball tree. Shards are searched in
rounds of increasing size. Each query's kth best score so far is passed to every shard in the next
round as an initial pruning threshold, and only hits that meet it are returned.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    forall,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from shelfcast.columns import column
from shelfcast.llm.ball_tree import BallTree
from shelfcast.operators.keyed import top_per_key
from shelfcast.session import get_shuffle_partitions, create_small_dataframe
from shelfcast.storage import materialize

_HITS_SCHEMA = "query_id bigint, vec_id bigint, score double"
_ROUND_GROWTH_FACTOR = 8
_QUERIES_PER_TRAVERSAL = 1_024


def top_inner_products(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    *,
    vec_id: str = "vec_id",
    vector: str = "embedding",
    exclude_self: bool = True,
    shard_rows: int = 16_384,
    block_rows: int = 262_144,
) -> DataFrame:
    """Return each query's top k hits as ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``.

    Both inputs need an integer id and a vector; other columns are ignored. Ties are broken by
    lowest id, and a query with fewer than k candidates returns them all. ``exclude_self`` skips the
    query's own id. Scores are doubles, exact for integer vectors as long as sums stay below 2**53.

    Rows with a null id, a null vector, or a null or non-finite component are dropped. Rows are
    deduplicated by id, keeping the minimum vector. Shorter vectors are zero-padded.

    Each task holds one shard of about ``shard_rows`` vectors in memory and streams one block of
    about ``block_rows`` queries through it.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    spark = vectors.sparkSession
    vectors, queries = (
        materialize(_clean_vectors(df, vec_id, vector)) for df in (vectors, queries)
    )
    num_shards = max(math.ceil(vectors.count() / shard_rows), 1)
    num_blocks = max(math.ceil(queries.count() / block_rows), 1)
    vectors = vectors.withColumns(
        {"shard": _hash_bucket(num_shards), "is_query": lit(False)}
    )
    queries = queries.withColumns(
        {"block": _hash_bucket(num_blocks), "is_query": lit(True)}
    )

    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _search_shards(batches, k, exclude_self)

    top_k = create_small_dataframe(spark, [], f"{_HITS_SCHEMA}, rank int")
    for shard_ids in _iter_shard_rounds(num_shards):
        thresholds = top_k.filter(col("rank") == k).selectExpr(
            "query_id AS id", "score AS floor"
        )
        query_df = queries.join(thresholds, "id", "left").withColumn(
            "shard", _explode_range(shard_ids)
        )
        shard_df = vectors.filter(col("shard").between(shard_ids[0], shard_ids[-1]))
        inputs = shard_df.withColumn(
            "block", _explode_range(range(num_blocks))
        ).unionByName(query_df, True)
        num_partitions = min(
            2 * len(shard_ids) * num_blocks, 4 * get_shuffle_partitions(spark)
        )
        partitioned = inputs.repartition(num_partitions, "shard", "block")
        hits = partitioned.sortWithinPartitions(
            "shard", "block", "is_query"
        ).mapInArrow(search, _HITS_SCHEMA)
        merged = top_k.drop("rank").unionByName(hits)
        top_k = materialize(
            top_per_key(merged, ["query_id"], [desc("score"), "vec_id"], k, "rank")
        )
    return top_k.select("query_id", "rank", "vec_id", "score")


def _clean_vectors(df: DataFrame, vec_id: str, vector: str) -> DataFrame:
    typed_df = df.select(
        column(vec_id).cast("long"), column(vector).cast("array<double>")
    )
    is_finite = forall("vector", lambda component: F.abs(component) < math.inf)
    valid_df = typed_df.toDF("id", "vector").filter(col("id").isNotNull() & is_finite)
    return valid_df.groupBy("id").agg(F.min("vector").alias("vector"))


def _hash_bucket(num_buckets: int) -> Column:
    return pmod(xxhash64("id"), lit(num_buckets)).cast("int")


def _explode_range(values: range) -> Column:
    return explode(sequence(lit(values[0]), lit(values[-1])))


def _iter_shard_rounds(num_shards: int) -> Iterator[range]:
    start, end = 0, 1
    while start < num_shards:
        yield range(start, min(end, num_shards))
        start, end = end, end * _ROUND_GROWTH_FACTOR


def _split_batches_by_key(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[tuple, pa.RecordBatch]]:
    """Split batches into size-limited chunks that share a ``(shard, block, is_query)`` key."""
    for batch in batches:
        keys = np.column_stack(
            [np.asarray(batch[name]) for name in ("shard", "block", "is_query")]
        )
        is_boundary = np.diff(keys, axis=0, prepend=-1).any(axis=1)
        is_boundary[::_QUERIES_PER_TRAVERSAL] = True
        for start, end in pairwise([*np.flatnonzero(is_boundary), len(keys)]):
            yield tuple(keys[start]), batch.slice(start, end - start)


def _to_matrix(
    vectors: pa.Array | pa.ChunkedArray, width: int | None = None
) -> np.ndarray:
    lengths = np.asarray(pc.list_value_length(vectors))
    matrix = np.zeros((len(vectors), max(lengths.max(), width or 0)))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = np.asarray(
        pc.list_flatten(vectors)
    )
    return matrix[:, :width]


def _search_shards(
    batches: Iterable[pa.RecordBatch], k: int, exclude_self: bool
) -> Iterator[pa.RecordBatch]:
    """Build and query a ball tree for each (shard, block). Vectors must precede queries."""
    indexed_key = tree = None
    for (*key, is_query), chunks in groupby(
        _split_batches_by_key(batches), key=itemgetter(0)
    ):
        if not is_query:
            shard = pa.Table.from_batches(chunk for _, chunk in chunks)
            indexed_key = key
            tree = BallTree(np.asarray(shard["id"]), _to_matrix(shard["vector"]))
        elif key == indexed_key:
            for _, chunk in chunks:
                ids = np.asarray(chunk["id"])
                thresholds = np.asarray(chunk["floor"].fill_null(-math.inf))
                queries = _to_matrix(chunk["vector"], tree.vectors.shape[1])
                rows, vec_ids, scores = tree.search(
                    queries, k, thresholds, ids if exclude_self else None
                )
                yield pa.record_batch(
                    [ids[rows], vec_ids, scores], ["query_id", "vec_id", "score"]
                )
