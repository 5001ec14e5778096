"""Test the jobs against their reference SQL, and the pipeline on a corpus with known defects."""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from shelfcast.llm import jobs, jobs_sql
from shelfcast.llm.packing import default_tokenizer
from shelfcast.session import run_concurrently, create_small_dataframe
from tests.llm.corpus import documents, make_text
from tests.support import assert_same_rows, run_sql, collect_column


@pytest.mark.parametrize(
    "job",
    [
        jobs.boilerplate_removal,
        jobs.nearest_embeddings,
        jobs.near_duplicate_groups,
        jobs.benchmark_contamination,
    ],
)
def test_job_matches_sql(spark, medium_dir, job):
    statement = getattr(jobs_sql, job.__name__.upper())
    assert_same_rows(
        *run_concurrently(
            spark,
            lambda: job(spark, medium_dir),
            lambda: run_sql(statement, medium_dir),
        )
    )


def test_every_conversation_is_formatted(spark, small_dir):
    formatted_df = jobs.formatted_conversations(spark, small_dir)
    counts_df = formatted_df.selectExpr("conv_id", "size(loss_spans) AS answers")
    reference_sql = "SELECT conv_id, count_if(role = 'assistant')::INT AS answers FROM conversations GROUP BY 1"
    assert_same_rows(counts_df, run_sql(reference_sql, small_dir))


def test_pipeline_drops_expected_document_per_stage_and_packs_the_rest(spark, tmp_path):
    clean_texts = [make_text(300, seed) for seed in range(12)]
    benchmark_text = make_text(14, 50)
    texts = [f"{text}\nall rights reserved" for text in clean_texts]
    texts += ["1234 5678", "all rights reserved", f"{clean_texts[3]} and more"]
    texts += [
        f"{make_text(20, 51)} {benchmark_text}",
        f"{make_text(400, 52)} {benchmark_text}",
    ]
    documents(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    benchmark = create_small_dataframe(
        spark, [(1, benchmark_text)], "item_id bigint, text string"
    )
    benchmark.write.parquet(str(tmp_path / "benchmark.parquet"))

    sequences = corpus_pipeline.run(
        spark, str(tmp_path), str(tmp_path / "out")
    ).collect()

    remaining_ids = list(range(len(texts)))
    for (stage_name, _), dropped_id in zip(corpus_pipeline.STAGES, (12, 13, 14, 15)):
        remaining_ids.remove(dropped_id)
        stage_df = spark.read.parquet(str(tmp_path / "out" / stage_name))
        assert (
            collect_column(stage_df.filter("n_chars = length(text)"), "doc_id")
            == remaining_ids
        )
    tokens_by_doc = defaultdict(dict)
    for row in sequences:
        for doc_id, start, piece in zip(
            row.doc_ids, row.starts, np.split(row.input_ids, np.cumsum(row.lengths))
        ):
            tokens_by_doc[doc_id].update(enumerate(piece, start))
    tokenizer = Tokenizer.from_file(default_tokenizer())
    decoded_texts = {
        doc_id: tokenizer.decode([tokens[i] for i in range(len(tokens) - 1)])
        for doc_id, tokens in tokens_by_doc.items()
    }
    assert decoded_texts == {
        **dict(enumerate(clean_texts)),
        0: texts[0],
        16: f"{make_text(400, 52)} ",
    }
