"""Tests for file I/O, output folders, versioned tables and the checkpoint directory."""

from __future__ import annotations

import datetime
import math
from types import SimpleNamespace

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException
from pyspark.sql.functions import lit, raise_error, spark_partition_id

from shelfcast import storage
from shelfcast.session import create_small_dataframe
from shelfcast.sources.csv_files import read_csv, read_csv_text
from shelfcast.sources.outputs import OutputFolder
from shelfcast.sources.stored import StoredTable
from shelfcast.sources.tables import read_table
from tests.support import collect_column


@pytest.fixture
def output(spark, tmp_path):
    return OutputFolder(spark, str(tmp_path))


def make_key_value_df(spark, **values):
    return create_small_dataframe(spark, list(values.items()), "key string, value int")


def with_injected_failure(df):
    return df.repartition(1).withColumn(
        "value", raise_error(lit("stopped")).cast("int")
    )


@settings(max_examples=10, deadline=None, derandomize=True)
@given(
    st.lists(st.none() | st.text(alphabet='a ,"\\\r\n\t#\0😀') | st.text(), max_size=40)
)
@example(
    ["", None, " ", "NA", "null", '""', '"\0', "\r", "\r\n", "\\", "#", "x" * 100_000]
)
def test_csv_export_round_trips_strings(spark, texts):
    rows = [(text, idx, text) for idx, text in enumerate(texts)]
    df = create_small_dataframe(spark, rows, "a string, n int, b string")
    exported_df = OutputFolder.for_job(spark, "export").export_csv("texts", df)
    assert exported_df.orderBy("n").collect() == df.collect()


def test_csv_export_round_trips_numeric_and_temporal_types(spark, output):
    timestamp = datetime.datetime(2018, 11, 4, 0, 30, 0, 123456)
    rows = [
        (1, 0.1 + 0.2, datetime.date(1, 1, 1), timestamp),
        (2**62, -math.inf, None, None),
    ]
    df = create_small_dataframe(
        spark, rows, "n bigint, x double, day date, moment timestamp_ntz"
    )
    assert output.export_csv("values", df).orderBy("n").toArrow() == df.toArrow()


def test_second_write_overwrites_previous_output(spark, output):
    output.write_csv("table", make_key_value_df(spark, a=1, b=2), partition_by=["key"])
    assert output.export_csv("table", make_key_value_df(spark, c=3)).collect() == [
        ("c", 3)
    ]


def test_externally_written_table_is_not_overwritten(spark, output, tmp_path):
    make_key_value_df(spark, theirs=1).write.parquet(str(tmp_path / "table"))
    with pytest.raises(FileExistsError):
        output.write_parquet("table", make_key_value_df(spark, ours=2))
    assert output.read_parquet("table").collect() == [("theirs", 1)]


def test_read_csv_infers_types_and_parses_null_tokens(spark, tmp_path):
    path = tmp_path / "table.csv"
    path.write_text(
        'whole,gappy,real,word,day\n1,NA,1e3,"a,""b""",2024-01-31\n2,4,.5,7,\n'
    )
    df = read_csv(spark, path, {"day": "date"}, position="line")
    types = [dtype for _, dtype in df.drop("line").dtypes]
    assert types == ["bigint", "double", "double", "string", "date"]
    assert df.orderBy("line").collect() == [
        (1, 1, None, 1000, 'a,"b"', datetime.date(2024, 1, 31)),
        (2, 2, 4, 0.5, "7", None),
    ]
    with pytest.raises(PySparkException, match="word is no double"):
        read_csv(spark, path, {"word": "double"}).collect()


@pytest.mark.parametrize(
    ("other", "complaint"),
    [("b,a\n2,1\n", "FAILED_READ_FILE"), ("a,b\n1,2,3\n", "too many fields")],
)
def test_read_csv_rejects_misaligned_columns(spark, tmp_path, other, complaint):
    # The second file is intentionally invalid.
    (tmp_path / "1.csv").write_text("a,b\n1,2\n")
    (tmp_path / "2.csv").write_text(other)
    with pytest.raises(Exception, match=complaint):
        read_csv(spark, tmp_path).collect()


@pytest.mark.parametrize("multi_line", [False, True])
def test_missing_fields_are_null_padded_and_extra_fields_rejected(
    spark, tmp_path, multi_line
):
    path = tmp_path / "table.csv"
    path.write_text('a,b,c\n1,2,3\n4,"5,6,7"\n8\n')
    rows = read_csv_text(spark, path, "line", multi_line).orderBy("line").collect()
    assert rows == [(1, "1", "2", "3"), (2, "4", "5,6,7", None), (3, "8", None, None)]
    # The last line intentionally has an extra field.
    path.write_text("a,b,c\n1,2,3\n4,5,6,\n")
    with pytest.raises(PySparkException, match="too many fields"):
        read_csv_text(spark, path, multi_line=multi_line).count()


def test_external_spark_csv_is_read_in_multiple_partitions(spark, tmp_path, set_conf):
    spark.range(0, 3000, 1, 1).write.csv(str(tmp_path / "theirs"), header=True)
    set_conf("spark.sql.files.maxPartitionBytes", 2000)
    partition_ids_df = (
        read_csv_text(spark, tmp_path / "theirs")
        .select(spark_partition_id())
        .distinct()
    )
    assert partition_ids_df.count() > 1


def test_rows_are_numbered_across_files_and_splits(spark, tmp_path, set_conf):
    for name, numbers in {
        "a": range(1, 50),
        "b": range(50, 3000),
        "c": range(3000, 3500),
    }.items():
        (tmp_path / f"{name}.csv").write_text("\n".join(["number", *map(str, numbers)]))
    set_conf("spark.sql.files.maxPartitionBytes", 2000)
    df = read_csv(spark, tmp_path, position="line")
    assert collect_column(df, "line", "number") == list(range(1, 3500))


def test_raw_files_are_read_line_by_line(spark, tmp_path):
    folder = tmp_path / "export_lines.csv"
    folder.mkdir()
    (folder / "sheet_1 +ż.csv").write_bytes(b"a,b\r\n\n1,2\n")
    lines = (
        read_table(spark, str(tmp_path), "export_lines").orderBy("line_id").collect()
    )
    texts = enumerate(["a,b\r", "", "1,2"], start=1)
    assert lines == [
        (line_id, "sheet_1 +ż.csv", "sheet", text) for line_id, text in texts
    ]
    with pytest.raises(FileNotFoundError, match="deliveries"):
        read_table(spark, str(tmp_path), "deliveries")


def test_compaction_preserves_latest_row_per_key(spark, output):
    table = StoredTable(output, ["key"])
    expected = {"a": 0, "z": 0}
    table.compact_after = 2
    table.replace(make_key_value_df(spark, **expected))
    for changes in ({"a": 1}, {"b": 2, "a": None}, {"b": 3}, {"c": 4}, {}):
        table.upsert(make_key_value_df(spark, **changes))
        expected |= changes
        assert sorted(table.read().collect()) == sorted(expected.items())
    assert output.has("0000000002-compacted")
    assert dict(table.read(before=3).collect()) == {"a": None, "b": 2, "z": 0}
    assert table.read(
        matching=make_key_value_df(spark, b=0).select("key")
    ).collect() == [("b", 3)]


def test_single_key_lookup_and_compaction_touch_only_one_bucket(
    spark, output, tmp_path
):
    table = StoredTable(output, ["key"])
    table.compact_after = 2
    table.replace(
        make_key_value_df(spark, **{f"k{number}": number for number in range(100)})
    )
    (bucket,) = table.buckets_of(make_key_value_df(spark, k7=0))
    for value in (-1, -2):
        table.upsert(make_key_value_df(spark, k7=value))
        matched_df = table.read(matching=make_key_value_df(spark, k7=0).select("key"))
        assert matched_df.collect() == [("k7", value)]
        assert {path.split("/")[-2] for path in matched_df.inputFiles()} == {
            f"_bucket={bucket}"
        }
    assert len(list(tmp_path.glob("*-snapshot/_bucket=*"))) == 8
    assert [path.name for path in tmp_path.glob("*-compacted/_bucket=*")] == [
        f"_bucket={bucket}"
    ]
    assert table.read().count() == 100


def test_expire_deletes_only_versions_written_by_same_instance(spark, output, tmp_path):
    StoredTable(output, ["key"]).upsert(make_key_value_df(spark, a=0))
    table = StoredTable(output, ["key"])
    table.compact_after = 3
    for value in (1, 2, 3):
        table.upsert(make_key_value_df(spark, a=value))
    assert table.expire() == [str(tmp_path / "0000000000-changes")]
    remaining_versions = sorted(path.name[9:] for path in tmp_path.glob("0*"))
    assert remaining_versions == ["0-changes", "2-compacted", "3-changes"]
    assert table.read().collect() == [("a", 3)]


@pytest.mark.parametrize("write", [StoredTable.replace, StoredTable.upsert])
def test_failed_write_leaves_versioned_table_readable(spark, output, write):
    table = StoredTable(output, ["key"])
    table.replace(make_key_value_df(spark, a=1))
    with pytest.raises(PySparkException, match="stopped"):
        write(table, with_injected_failure(make_key_value_df(spark, a=2)))
    assert table.read().collect() == [("a", 1)]
    write(table, make_key_value_df(spark, a=3))
    assert table.read().collect() == [("a", 3)]


def test_materialize_writes_to_checkpoint_dir(spark):
    (path,) = storage.materialize(make_key_value_df(spark, a=1)).inputFiles()
    assert spark.conf.get("spark.checkpoint.dir") in path


def test_cluster_requires_explicit_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        storage.get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))
