"""Test boilerplate removal based on the number of distinct sites that contain each line."""

from __future__ import annotations

import re

import pytest

from shelfcast.llm.line_dedup import strip_boilerplate_lines
from shelfcast.operators.skew import SKEW_THRESHOLD_SETTING
from shelfcast.session import create_small_dataframe
from tests.llm.corpus import documents
from tests.support import collect_column

PAGE_SCHEMA = "doc_id bigint, source string, text string"


def test_threshold_counts_distinct_sites_not_occurrences(spark):
    rows = [
        (1, "a", "menu\nhouse style\n\nown words\nmenu"),
        (2, "a", "house style"),
        (3, "a", "house style"),
        (4, "b", "\n\t menu\r\nhouse style\n"),
        (5, None, "menu"),
        (6, None, "\nMenu"),
        (7, "c", None),
        (8, "c", ""),
    ]
    cleaned_df = strip_boilerplate_lines(
        create_small_dataframe(spark, rows, PAGE_SCHEMA), min_sites=3
    ).orderBy("doc_id")
    assert cleaned_df.select("clean_text", "n_lines", "n_removed").collect() == [
        ("house style\n\nown words", 5, 2),
        ("house style", 1, 0),
        ("house style", 1, 0),
        ("\nhouse style\n", 4, 1),
        ("", 1, 1),
        ("\nMenu", 2, 0),
        (None, 0, 0),
        ("", 0, 0),
    ]


def test_can_keep_first_copy_of_mirrored_article(spark):
    cleaned_df = strip_boilerplate_lines(
        documents(spark, ["one\ntwo"] * 3), min_sites=2, spare_first=True
    )
    assert collect_column(cleaned_df, "clean_text", "doc_id") == ["one\ntwo", "", ""]


@pytest.mark.usefixtures("uncoalesced")
@pytest.mark.parametrize("sketch_bits", [4, 8])
def test_threshold_is_exact_regardless_of_sketch_precision(
    spark, set_conf, sketch_bits
):
    set_conf(SKEW_THRESHOLD_SETTING, 500)
    site_counts = [5, 100, *range(290, 311), 1500]
    rows = [
        (n, f"s{n}", "\n".join(str(count) for count in site_counts if n < count))
        for n in range(1500)
    ]
    cleaned_df = strip_boilerplate_lines(
        create_small_dataframe(spark, rows, PAGE_SCHEMA),
        min_sites=300,
        sketch_bits=sketch_bits,
    )
    expected = [
        "\n".join(str(count) for count in site_counts if n < count < 300)
        for n in range(1500)
    ]
    assert collect_column(cleaned_df, "clean_text", "doc_id") == expected


def test_cleans_and_filters_document_with_many_lines(spark):
    unique_text = "\n".join(map(str, range(200_000)))
    cleaned_df = strip_boilerplate_lines(
        documents(spark, [f"{unique_text}\nmenu", "menu"]), min_sites=2
    )
    assert collect_column(cleaned_df.where("clean_text != ''"), "clean_text") == [
        unique_text
    ]


def test_query_plan_has_no_python_udfs(spark, capsys):
    strip_boilerplate_lines(documents(spark, ["a"])).explain()
    assert not re.search("Python|Arrow|Pandas", capsys.readouterr().out)
