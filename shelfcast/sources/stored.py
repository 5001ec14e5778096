"""A keyed, versioned Parquet table whose updates leave existing files intact for readers."""

from __future__ import annotations

import json
import re
from collections import Counter
from collections.abc import Callable, Collection, Iterator, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, pmod, xxhash64
from pyspark.sql.types import StructType

from shelfcast import storage
from shelfcast.operators.keyed import last_per_key
from shelfcast.session import get_shuffle_partitions, create_small_dataframe
from shelfcast.sources.outputs import OutputFolder

_VERSION, _BUCKET = "_version", "_bucket"


class StoredTable:
    """A merge-on-read table: a snapshot plus versioned change sets. The latest row per key wins.

    Each write goes to its own directory and becomes visible only after Spark commits it, so an
    interrupted write leaves the previous version readable. Rows are hash-partitioned into buckets
    on the first key column. The bucket count is the number of shuffle partitions at the first
    write. An upsert writes only its input rows, a lookup reads only the matching buckets, and each
    bucket is compacted independently after ``compact_after`` change sets. Keys must be non-null,
    and concurrent writers are not supported.
    """

    compact_after = 16

    def __init__(self, folder: OutputFolder, keys: Sequence[str]):
        self.folder = folder
        self.keys = list(keys)
        self._written: set[str] = set()

    def exists(self, before: int | None = None) -> bool:
        """Return whether a committed version exists, optionally one earlier than ``before``."""
        return any(self._committed(before))

    def next_version(self) -> int:
        """Return the version number for the next write."""
        return next((_parse_version(name) + 1 for name in self._committed()), 0)

    def replace(self, rows: DataFrame) -> DataFrame:
        """Write ``rows`` as a new full snapshot and return a scan of the written rows."""
        return self._write("snapshot", self.next_version(), rows)

    def create_if_new(self, build_initial_df: Callable[[], DataFrame]) -> StoredTable:
        """Initialize the table from ``build_initial_df()`` if it has no commits, and return it."""
        if not self.exists():
            self.replace(build_initial_df())
        return self

    def upsert(self, rows: DataFrame, version: int | None = None) -> DataFrame:
        """Upsert ``rows``, which must have unique keys, and return a scan of the written rows.

        Streaming jobs pass the batch ID as ``version``, so that a replayed batch replaces its
        first attempt.
        """
        version = self.next_version() if version is None else version
        written_df = self._write("changes", version, rows)
        live_parts = self._live_parts(
            self._buckets_in(_format_version_name("changes", version))
        )
        change_counts = Counter(
            bucket for name, bucket in live_parts if name.endswith("changes")
        )
        if to_compact := {
            bucket
            for bucket, count in change_counts.items()
            if count >= self.compact_after
        }:
            self._write("compacted", version, self.read_buckets(to_compact))
        return written_df

    def read(
        self, matching: DataFrame | None = None, before: int | None = None
    ) -> DataFrame:
        """Return the current rows, or the table state prior to version ``before``.

        ``matching`` filters the result to its key values. It must contain the first key column
        and may contain the others.
        """
        if matching is None:
            return self.read_buckets(range(self._layout()[0]), before)
        df = self.read_buckets(self.buckets_of(matching), before)
        return df.join(matching.distinct(), matching.columns, "left_semi").select(
            *df.columns
        )

    @property
    def bucket(self) -> Column:
        """The expression that computes a row's bucket ID from the first key column."""
        return _hash_bucket(self.keys[0], self._layout()[0])

    def buckets_of(self, rows: DataFrame) -> set[int]:
        """Return the distinct bucket IDs of ``rows``."""
        return {bucket for (bucket,) in rows.select(self.bucket).distinct().collect()}

    def read_buckets(
        self, buckets: Collection[int], before: int | None = None
    ) -> DataFrame:
        """Like ``read``, but return all rows in ``buckets``, scanning only their files."""
        parts = list(self._live_parts(buckets, before))
        schema = self._layout()[1]
        change_parts = [part for part in parts if part[0].endswith("changes")]
        base_df = self._scan(sorted(set(parts) - set(change_parts)), schema).drop(
            _VERSION
        )
        if not change_parts:
            return base_df
        changes_df = self._scan(change_parts, schema)
        if len({name for name, _ in change_parts}) > 1:
            changes_df = last_per_key(changes_df, self.keys, _VERSION)
        return changes_df.drop(_VERSION).unionByName(
            base_df.join(changes_df, self.keys, "left_anti")
        )

    def expire(self) -> list[str]:
        """Delete the superseded versions written by this instance.

        Return the paths of superseded versions from earlier runs, which can be deleted once no
        reader needs them.
        """
        if not self.exists():
            return []
        live_versions = {name for name, _ in self._live_parts(range(self._layout()[0]))}
        latest, *older = self._committed()
        # Keep the latest snapshot: it masks earlier versions even in buckets where it has no rows.
        latest_snapshot = next(
            (name for name in (latest, *older) if name.endswith("snapshot")), None
        )
        superseded = set(older) - live_versions - {latest_snapshot}
        for name in sorted(superseded & self._written):
            for path in (name, f"_layouts/{name}"):
                storage.delete_owned_path(self.folder.spark, self.folder.path_of(path))
        return [
            self.folder.path_of(name) for name in sorted(superseded - self._written)
        ]

    def _write(self, kind: str, version: int, rows: DataFrame) -> DataFrame:
        spark = self.folder.spark
        name = _format_version_name(kind, version)
        num_buckets = (
            self._layout()[0] if self.exists() else get_shuffle_partitions(spark)
        )
        rows = rows.withColumn(_VERSION, lit(version).cast("long"))
        if not self.folder.has(name):
            layout = json.dumps([num_buckets, rows.schema.jsonValue()])
            storage.write_text(spark, self.folder.path_of(f"_layouts/{name}"), layout)
        bucketed_df = rows.withColumn(_BUCKET, _hash_bucket(self.keys[0], num_buckets))
        repartitioned_df = bucketed_df.repartition(num_buckets, _BUCKET)
        self._written.add(name)
        return self.folder.write_parquet(name, repartitioned_df, [_BUCKET]).drop(
            _VERSION, _BUCKET
        )

    def _layout(self) -> tuple[int, StructType]:
        """Read the stored bucket count and schema, which can't be inferred from an empty version."""
        for name in self._committed():
            path = self.folder.path_of(f"_layouts/{name}")
            num_buckets, schema = json.loads(storage.read_text(self.folder.spark, path))
            return num_buckets, StructType.fromJson(schema)
        raise FileNotFoundError(f"nothing has been committed to {self.folder.path}")

    def _scan(self, parts: Sequence[tuple[str, int]], schema: StructType) -> DataFrame:
        if not parts:
            return create_small_dataframe(self.folder.spark, [], schema.toDDL())
        paths = (
            self.folder.path_of(f"{name}/{_BUCKET}={bucket}") for name, bucket in parts
        )
        return self.folder.spark.read.schema(schema).parquet(*paths)

    def _committed(self, before: int | None = None) -> Iterator[str]:
        """Yield the names of the committed versions, newest first."""
        for name in reversed(storage.list_names(self.folder.spark, self.folder.path)):
            is_version = re.fullmatch(r"[0-9]+-(snapshot|changes|compacted)", name)
            is_in_range = is_version and (
                before is None or _parse_version(name) < before
            )
            if is_in_range and self.folder.has(name):
                yield name

    def _buckets_in(self, name: str) -> set[int]:
        entries = storage.list_names(self.folder.spark, self.folder.path_of(name))
        return {
            int(entry.partition("=")[2])
            for entry in entries
            if entry.startswith(_BUCKET)
        }

    def _live_parts(
        self, buckets: Collection[int], before: int | None = None
    ) -> Iterator[tuple[str, int]]:
        """Yield (version name, bucket) back to each bucket's latest snapshot or compaction."""
        remaining_buckets = set(buckets)
        for name in self._committed(before):
            version_buckets = self._buckets_in(name) & remaining_buckets
            yield from ((name, bucket) for bucket in version_buckets)
            if name.endswith("compacted"):
                remaining_buckets -= version_buckets
            if name.endswith("snapshot") or not remaining_buckets:
                return


def _hash_bucket(key: str, num_buckets: int) -> Column:
    return pmod(xxhash64(col(key).cast("string")), lit(num_buckets))


def _format_version_name(kind: str, version: int) -> str:
    return f"{version:010d}-{kind}"


def _parse_version(name: str) -> int:
    return int(name.partition("-")[0])
