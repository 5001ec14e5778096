"""Near-duplicate document clustering with MinHash LSH and connected components.

1. Documents with identical shingle sets are linked directly, and only one representative is
   processed further.
2. Documents that share an LSH bucket are candidates. Each is compared only with the bucket's
   lowest id (the centre of a star graph), so a bucket of n documents costs n - 1 comparisons.
3. That misses edges between two members that are both dissimilar to their centre. Stars that
   still span several components are therefore compared exhaustively, in tiles of bounded size.

Every edge is verified on the full shingle sets.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    make_valid_utf8,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)
from xxhash import xxh3_128_digest

from shelfcast.columns import column
from shelfcast.llm.components import connected_components, with_group_minimum
from shelfcast.llm.minhash import MinHash
from shelfcast.llm.texts import unique_column_name, with_text_results
from shelfcast.operators.keyed import top_per_key
from shelfcast.operators.skew import SkewedKeys, salted_join
from shelfcast.storage import materialize

# Approximate limits on the number of shingles and documents per block.
BLOCK_SHINGLES = 500_000
_BLOCK_DOCUMENTS = 500


def duplicate_groups(
    docs: DataFrame,
    minhash: MinHash = MinHash(),
    *,
    text: str = "text",
    doc_id: str = "doc_id",
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for every row of ``docs``.

    ``component_id`` is the lowest id in the connected component, and the document with that id is
    kept. Ids must be integers, and other columns are ignored. Full texts are compared. Rows with a
    null id, a null text or no words match nothing and are kept. Rows that share an id are versions
    of one document, so a match on any version applies to all of them.
    """
    rows = docs.select(
        column(doc_id).cast("long").alias("doc_id"), column(text).alias("text")
    )
    rows = rows.withColumn("version", xxhash64("text"))
    signatures = materialize(_with_signatures(rows, minhash).drop("text"))
    eligible = signatures.filter("doc_id IS NOT NULL AND n_shingles > 0")

    exact_duplicates = materialize(
        _build_star_edges(eligible.select("fingerprint", "doc_id"), "fingerprint")
    )
    representatives = eligible.join(
        exact_duplicates, ["doc_id", "fingerprint"], "left_anti"
    )
    bucketed = representatives.select(explode("buckets").alias("bucket"), "doc_id")
    pairs = materialize(
        _build_star_edges(bucketed, "bucket").select("doc_id", "centre").distinct()
    )

    candidates = pairs.select(
        explode(array("doc_id", "centre")).alias("doc_id")
    ).distinct()
    sizes = (
        eligible.join(candidates, "doc_id")
        .select("doc_id", "version", "n_shingles")
        .distinct()
    )
    texts = materialize(
        rows.join(sizes, ["doc_id", "version"]).distinct().drop("version")
    )

    star_components = connected_components(
        _verify_candidate_pairs(pairs, texts, minhash)
    )
    missed_edges = _find_missed_edges(
        pairs, star_components, texts, minhash, block_shingles
    )
    components = connected_components(
        star_components.union(missed_edges).union(
            exact_duplicates.select("doc_id", "centre")
        )
    )

    component_id = coalesce("component", "doc_id")
    return signatures.join(components, col("doc_id") == col("node"), "left").select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        col("component").isNull().alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    minhash: MinHash = MinHash(),
    *,
    text: str = "text",
    doc_id: str = "doc_id",
) -> DataFrame:
    """Keep the lowest-id document in each of ``duplicate_groups``, preserving all columns.

    Rows with the same id and text are deduplicated to one row.
    """
    groups = duplicate_groups(docs, minhash, text=text, doc_id=doc_id)
    key, version, rank = (
        unique_column_name(docs, name) for name in ("key", "version", "copy")
    )
    duplicate_ids = groups.filter("NOT kept").select(col("doc_id").alias(key))
    keyed = docs.withColumns(
        {key: column(doc_id).cast("long"), version: xxhash64(column(text))}
    )
    tiebreaker = struct(*(column(name) for name in docs.columns if name != text)).cast(
        "string"
    )
    deduplicated = top_per_key(
        keyed.join(duplicate_ids, key, "left_anti"),
        [key, version],
        [tiebreaker],
        1,
        rank,
    )
    return deduplicated.drop(key, version, rank)


def _with_signatures(docs: DataFrame, minhash: MinHash) -> DataFrame:
    def compute_signatures(texts: Sequence[str]) -> Iterator[tuple]:
        for shingles in map(minhash.shingles, texts):
            buckets = minhash.buckets(shingles) if shingles.size else None
            yield len(shingles), xxh3_128_digest(shingles.tobytes()), buckets

    schema = "n_shingles bigint, fingerprint binary, buckets array<bigint>"
    return with_text_results(docs, "text", compute_signatures, schema)


def _build_star_edges(docs: DataFrame, key: str) -> DataFrame:
    """Pair each document with the lowest id for its key (``centre``), excluding self-pairs."""
    with_centre = with_group_minimum(docs, key, "doc_id", "centre", drop_lone=True)
    return with_centre.filter("doc_id != centre")


def _verify_candidate_pairs(
    pairs: DataFrame, texts: DataFrame, minhash: MinHash
) -> DataFrame:
    def compare(
        doc_texts: Sequence[str], centre_texts: Sequence[str]
    ) -> Iterator[tuple[bool]]:
        cached_shingles = lru_cache(16)(minhash.shingles)
        for a, b in zip(
            map(minhash.shingles, doc_texts), map(cached_shingles, centre_texts)
        ):
            intersection = np.intersect1d(a, b, assume_unique=True)
            yield (minhash.are_linked(len(intersection), len(a) + len(b)),)

    centres = texts.select(
        col("doc_id").alias("centre"),
        make_valid_utf8("text").alias("centre_text"),
        col("n_shingles").alias("centre_shingles"),
    )
    skewed_keys = SkewedKeys.find(pairs, ["centre"])
    text_pairs = salted_join(
        pairs.join(texts, "doc_id"), centres, skewed_keys, "doc_id", "inner"
    )
    size_cols = "n_shingles", "centre_shingles"
    comparable = text_pairs.filter(
        least(*size_cols) / greatest(*size_cols) >= minhash.threshold
    )
    compared = with_text_results(
        comparable, "text", compare, "linked boolean", col("centre_text")
    )
    return compared.filter("linked").select("doc_id", "centre")


def _find_missed_edges(
    members: DataFrame,
    components: DataFrame,
    texts: DataFrame,
    minhash: MinHash,
    block_shingles: int,
) -> DataFrame:
    """Find near-duplicate edges between separate components within the same star.

    Buckets with the same centre form one star, so a document is not shuffled once per band. A
    star's largest component needs no internal comparisons. Members outside it fill the first
    ``outsider_blocks`` blocks, and a tile pairs one of those blocks with any later block.
    """
    load = col("n_shingles") / block_shingles + 1 / _BLOCK_DOCUMENTS
    decimal_load = least(F.sum(load), lit(1)).cast("decimal(9, 8)")
    loads = texts.groupBy("doc_id").agg(decimal_load.alias("load"))
    labelled = loads.join(
        components.withColumnRenamed("node", "doc_id"), "doc_id", "left"
    )
    labelled = labelled.withColumn("component", coalesce("component", "doc_id"))
    blocks = _assign_blocks(members.join(labelled, "doc_id"))

    large_stars = blocks.filter("outsider_blocks > 1")
    if not large_stars.isEmpty():
        unmatchable = _find_unmatchable_docs(
            texts.join(large_stars, "doc_id", "left_semi"), minhash
        )
        pruned = large_stars.join(unmatchable, "doc_id", "left_anti")
        remaining = blocks.filter("outsider_blocks = 1").unionByName(pruned)
        blocks = _assign_blocks(
            remaining.select("centre", "doc_id", "load", "component")
        )

    block = col("block")
    outsider_blocks = col("outsider_blocks")
    partner_limit = when(block < outsider_blocks, col("blocks")).otherwise(
        outsider_blocks
    )
    paired = blocks.join(texts, "doc_id").withColumn(
        "partner", explode(array_remove(sequence(lit(0), partner_limit - 1), block))
    )
    tiles = paired.select(
        "centre",
        least("block", "partner").alias("first"),
        greatest("block", "partner").alias("second"),
        (block < col("partner")).alias("is_centre"),
        "component",
        make_valid_utf8("text").alias("text"),
    )

    def find_edges(tile: pa.Table) -> pa.Table:
        return _find_tile_edges(tile, minhash)

    return tiles.groupBy("centre", "first", "second").applyInArrow(
        find_edges, "a bigint, b bigint"
    )


def _assign_blocks(members: DataFrame) -> DataFrame:
    """Keep multi-component stars and hash-partition their members into blocks of load about 1."""
    members = materialize(members)
    component_loads = members.groupBy("centre", "component").agg(
        F.sum("load").alias("load")
    )
    outsider_blocks = ceil(F.sum("load") - F.max("load")).cast("long")
    stars = component_loads.groupBy("centre").agg(
        F.max(struct("load", "component"))["component"].alias("largest"),
        outsider_blocks.alias("outsider_blocks"),
        (outsider_blocks + ceil(F.max("load")).cast("long")).alias("blocks"),
    )
    skewed_keys = SkewedKeys.find(members, ["centre"])
    joined = salted_join(
        members, stars.filter("outsider_blocks > 0"), skewed_keys, "doc_id", "inner"
    )
    doc_hash = xxhash64("doc_id")
    offset = col("outsider_blocks")
    block_in_largest = offset + pmod(doc_hash, col("blocks") - offset)
    block = when(col("component") == col("largest"), block_in_largest).otherwise(
        pmod(doc_hash, offset)
    )
    return materialize(joined.withColumn("block", block).drop("largest"))


def _find_unmatchable_docs(texts: DataFrame, minhash: MinHash) -> DataFrame:
    """Return the documents with too many unshared shingles to match any other in ``texts``.

    A passage quoted by many unrelated documents puts them all in one bucket. Counting shingle
    frequencies prunes them in linear time, whereas tiles would need all-pairs comparisons.
    """

    def compute_shingles(documents: Sequence[str]) -> Iterator[tuple[np.ndarray]]:
        return ((minhash.shingles(text).view(np.int64),) for text in documents)

    shingled = with_text_results(
        texts, "text", compute_shingles, "shingles array<bigint>"
    )
    doc_freqs = (
        shingled.select("doc_id", explode("shingles").alias("shingle"))
        .groupBy("shingle")
        .agg(count("*").alias("holders"), F.min("doc_id").alias("doc_id"))
    )
    unshared_counts = (
        doc_freqs.filter("holders = 1").groupBy("doc_id").agg(count("*").alias("own"))
    )
    sizes = texts.groupBy("doc_id").agg(
        count("*").alias("versions"), F.max("n_shingles").alias("size")
    )
    similarity_upper_bound = (col("size") - col("own")) / col("size")
    doc_stats = sizes.filter("versions = 1").join(unshared_counts, "doc_id")
    return doc_stats.filter(similarity_upper_bound < minhash.threshold).select("doc_id")


def _find_tile_edges(tile: pa.Table, minhash: MinHash) -> pa.Table:
    """Compare each centre with all documents in the tile; return one edge per component merge."""
    shingle_sets = [minhash.shingles(text) for text in tile["text"].to_pylist()]
    sizes = np.array([len(shingles) for shingles in shingle_sets])
    offsets = np.cumsum(sizes) - sizes
    vocabulary, shingle_ids = np.unique(
        np.concatenate(shingle_sets), return_inverse=True
    )
    components = np.array(tile["component"])
    edges = []
    for centre in np.flatnonzero(tile["is_centre"]):
        centre_component = components[centre]
        if (components == centre_component).all():
            break
        in_centre = np.zeros(len(vocabulary), np.int32)
        in_centre[shingle_ids[offsets[centre] : offsets[centre] + sizes[centre]]] = 1
        n_shared = np.add.reduceat(in_centre[shingle_ids], offsets)
        is_match = minhash.are_linked(n_shared, sizes + sizes[centre])
        to_merge = np.setdiff1d(components[is_match], centre_component)
        edges += [(centre_component, other) for other in to_merge]
        components = np.where(
            np.isin(components, to_merge), centre_component, components
        )
    return pa.table(list(np.array(edges, np.int64).reshape(-1, 2).T), names=["a", "b"])
