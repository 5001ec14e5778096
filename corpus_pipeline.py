"""From raw documents to packed training sequences.

Run it as ``python corpus_pipeline.py DATA_FOLDER OUTPUT_FOLDER``. Each stage reads the output of
the previous stage and is written to Parquet before the next one starts.
"""

from __future__ import annotations

import argparse

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, length, when

from shelfcast.llm.decontamination import with_contamination
from shelfcast.llm.language import fit_language_model, filter_by_language
from shelfcast.llm.line_dedup import strip_boilerplate_lines
from shelfcast.llm.near_duplicates import drop_near_duplicates
from shelfcast.llm.packing import Packing, assemble_sequences, pack_pieces
from shelfcast.session import create_session
from shelfcast.sources.outputs import OutputFolder
from shelfcast.sources.tables import read_table
from shelfcast.storage import materialize

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def _apply_clean_text(docs: DataFrame, changed: Column) -> DataFrame:
    """Replace ``text`` with ``clean_text`` and recompute ``n_chars`` for the changed rows."""
    n_chars = when(changed, length("clean_text")).otherwise(col("n_chars"))
    replaced = docs.withColumns({"text": col("clean_text"), "n_chars": n_chars})
    return replaced.select(DOCUMENT_COLUMNS)


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents confidently classified as one of the languages labelled in the corpus.

    Texts that are null, contain no letters or match no single language are dropped. Unlabelled
    documents are classified too, but if the corpus has no labels at all, the result is empty.
    """
    docs = docs.select(DOCUMENT_COLUMNS)
    return filter_by_language(docs, fit_language_model(docs))


def remove_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines shared by many sources, except from the first document that contains them.

    A document is dropped only if this leaves it blank. Null and empty texts pass through unchanged.
    """
    cleaned = strip_boilerplate_lines(docs, spare_first=True)
    changed = col("n_removed") > 0
    return _apply_clean_text(
        cleaned.filter(~changed | col("clean_text").rlike(r"(?U)\S")), changed
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each near-duplicate cluster and deduplicate identical rows.

    Texts without words are never treated as near duplicates.
    """
    return drop_near_duplicates(docs.select(DOCUMENT_COLUMNS))


def remove_benchmark_text(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop contaminated documents and remove benchmark passages from the rest.

    Texts with no benchmark match, including null and empty texts, pass through unchanged.
    """
    annotated = with_contamination(docs, read_table(spark, sf_dir, "benchmark"))
    return _apply_clean_text(annotated.filter("NOT contaminated"), col("n_hit") > 0)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all documents into padded token id sequences. A null text yields only the end token."""
    packing = Packing()
    return assemble_sequences(pack_pieces(docs, packing), packing)


STAGES = [
    ("language_id", identify_languages),
    ("line_dedup", remove_boilerplate),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_benchmark_text),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the packed sequences.

    If ``output_dir`` is set, each stage's output is saved there under the stage name. Columns
    outside the ``documents`` schema are ignored, and empty input produces empty output.
    """
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        result = stage(spark, docs, sf_dir)
        if output_dir:
            docs = OutputFolder(spark, output_dir).write_parquet(name, result)
        else:
            docs = materialize(result)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "input", help="the folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="the folder to write each stage's result to")
    arguments = parser.parse_args()
    run(create_session(), arguments.input, arguments.output).show()
