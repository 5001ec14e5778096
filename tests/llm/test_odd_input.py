"""Test all document operators and pipeline stages on edge-case input."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql.functions import col, when

import corpus_pipeline
from shelfcast.llm.decontamination import with_contamination
from shelfcast.llm.language import fit_language_model, with_language
from shelfcast.llm.line_dedup import strip_boilerplate_lines
from shelfcast.llm.near_duplicates import drop_near_duplicates, duplicate_groups
from shelfcast.llm.packing import Packing, pack_pieces
from shelfcast.llm.quality import fit_quality_model, with_quality
from shelfcast.llm.secret_scan import with_secrets
from shelfcast.llm.toxicity import fit_toxicity_model, with_toxicity
from shelfcast.session import run_concurrently, create_small_dataframe
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    make_edge_case_documents,
    make_text,
    with_conflicting_columns,
)

ALL_IDS = [row[0] for row in EDGE_CASE_ROWS]


def labels(docs):
    rows = [
        (1, 1, 1),
        (4, 1, 0),
        (4, 1, 0),
        (5, None, None),
        (6, 0, 1),
        (None, 0, 0),
        (99, 1, 1),
    ]
    return with_conflicting_columns(
        create_small_dataframe(
            docs.sparkSession, rows, "doc_id bigint, quality int, toxic int"
        )
    )


def benchmark(docs):
    rows = [(None, make_text(20, 1)), (1, None), (2, "?")]
    return with_conflicting_columns(
        create_small_dataframe(docs.sparkSession, rows, "item_id bigint, text string")
    )


def all_ids_except(*ids):
    return list((Counter(ALL_IDS) - Counter(ids)).elements())


OPERATORS = {
    "lines": (lambda docs: strip_boilerplate_lines(docs, min_sites=2), ALL_IDS),
    "groups": (duplicate_groups, ALL_IDS),
    "duplicates": (drop_near_duplicates, all_ids_except(4, 5)),
    "secrets": (with_secrets, ALL_IDS),
    "toxicity": (
        lambda docs: with_toxicity(docs, fit_toxicity_model(docs, labels(docs))),
        ALL_IDS,
    ),
    "quality": (
        lambda docs: with_quality(docs, fit_quality_model(docs, labels(docs))),
        ALL_IDS,
    ),
    "language": (lambda docs: with_language(docs, fit_language_model(docs)), ALL_IDS),
    "benchmark": (lambda docs: with_contamination(docs, benchmark(docs)), ALL_IDS),
    "packing": (lambda docs: pack_pieces(docs, Packing()).filter("start = 0"), ALL_IDS),
}


def get_sorted_rows(table, columns):
    return sorted(map(repr, table.select(columns).to_pylist()))


def run_on_edge_cases(spark, operator):
    """Return the output for the edge-case rows, after checking extra columns and empty input."""
    docs = make_edge_case_documents(spark)
    result, wide_result, empty_result = run_concurrently(
        spark,
        lambda: operator(docs).toArrow(),
        lambda: operator(with_conflicting_columns(docs)).toArrow(),
        lambda: operator(documents(spark, [])).toArrow(),
    )
    assert get_sorted_rows(wide_result, result.column_names) == get_sorted_rows(
        result, result.column_names
    )
    for name in set(wide_result.column_names) - set(result.column_names):
        assert set(wide_result[name].to_pylist()) == {"theirs"}
    assert (len(empty_result), empty_result.column_names) == (0, result.column_names)
    return result


@pytest.mark.parametrize("name", OPERATORS)
def test_operators_return_expected_ids_for_edge_case_rows(spark, name):
    operator, expected_ids = OPERATORS[name]
    assert Counter(run_on_edge_cases(spark, operator)["doc_id"].to_pylist()) == Counter(
        expected_ids
    )


@pytest.mark.parametrize(
    ("name", "expected_ids"),
    [
        ("language_id", all_ids_except(1, 2, 3, 6)),
        ("line_dedup", ALL_IDS),
        ("near_dedup", all_ids_except(4, 5)),
        ("decontamination", ALL_IDS),
    ],
)
def test_filter_stages_do_not_modify_retained_edge_case_rows(
    spark, small_dir, name, expected_ids
):
    def run_stage(docs):
        labeled_df = docs.withColumn("lang", when(col("lang").isNotNull(), "en"))
        return dict(corpus_pipeline.STAGES)[name](spark, labeled_df, small_dir)

    result = run_on_edge_cases(spark, run_stage)
    assert result.column_names == corpus_pipeline.DOCUMENT_COLUMNS
    assert Counter(result["doc_id"].to_pylist()) == Counter(expected_ids)
    input_rows = {(*row[:2], *row[3:]) for row in EDGE_CASE_ROWS}
    assert {
        tuple(row.values()) for row in result.drop_columns("lang").to_pylist()
    } <= input_rows


def test_packing_stage_packs_every_edge_case_row(spark, small_dir):
    packed = run_on_edge_cases(
        spark, lambda docs: corpus_pipeline.pack_sequences(spark, docs, small_dir)
    )
    pieces = (zip(row["doc_ids"], row["starts"]) for row in packed.to_pylist())
    assert Counter(
        doc_id for row in pieces for doc_id, start in row if start == 0
    ) == Counter(ALL_IDS)


def test_invalid_utf8_is_read_as_replacement_characters(spark):
    # The first byte is intentionally invalid UTF-8, and the password is fake.
    docs = spark.sql(
        "SELECT concat(CAST(X'FF' AS string), ' password=12345678') AS text"
    )
    assert with_secrets(docs).select("redacted_text").first()[0] == "� <SECRET>"
