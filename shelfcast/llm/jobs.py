"""Jobs that run each operator on a full table in a data directory and return a report.

The directory holds ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id,
quality, toxic), ``benchmark`` (item_id, text), ``embeddings`` (vec_id, embedding) and
``conversations`` (conv_id, turn, role, text), each as ``<name>.parquet``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    floor,
    sha2,
    size,
    transform,
    when,
)

from shelfcast.llm.chat import format_conversations
from shelfcast.llm.decontamination import with_contamination
from shelfcast.llm.language import fit_language_model, with_language
from shelfcast.llm.line_dedup import strip_boilerplate_lines
from shelfcast.llm.minhash import MinHash
from shelfcast.llm.near_duplicates import duplicate_groups
from shelfcast.llm.packing import Packing, default_tokenizer, pack_pieces
from shelfcast.llm.quality import fit_quality_model, with_quality
from shelfcast.llm.reply_trees import transcripts_to_trees
from shelfcast.llm.sampling import in_fold
from shelfcast.llm.search import top_inner_products
from shelfcast.llm.secret_scan import SHAPE_RULES, with_secrets
from shelfcast.llm.toxicity import fit_toxicity_model, with_toxicity
from shelfcast.sources.tables import read_table


def boilerplate_removal(
    spark: SparkSession, data_dir: str, *, min_sites: int = 10
) -> DataFrame:
    """Remove lines found in at least ``min_sites`` distinct sources from every document."""
    cleaned = strip_boilerplate_lines(
        read_table(spark, data_dir, "documents"), min_sites=min_sites
    )
    return cleaned.select(
        "doc_id", "n_lines", "n_removed", col("clean_text").alias("text")
    )


def formatted_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format every conversation for training, with a loss mask over the assistant's messages."""
    return format_conversations(
        transcripts_to_trees(read_table(spark, data_dir, "conversations"))
    )


def nearest_embeddings(
    spark: SparkSession,
    data_dir: str,
    *,
    k: int = 20,
    query_every: int = 20,
    scale: int = 64,
) -> DataFrame:
    """Find the exact k nearest neighbours of each query, as ground truth for a faster index.

    Queries are the embeddings whose id is a multiple of ``query_every``. Components are scaled and
    floored to integers, so that scores and ties are exact.
    """
    quantized = transform(
        col("embedding").cast("array<double>"),
        lambda x: when(F.abs(x) < float("inf"), floor(scale * x)),
    )
    vectors = read_table(spark, data_dir, "embeddings").withColumn(
        "embedding", quantized
    )
    neighbours = top_inner_products(
        vectors, vectors.filter(col("vec_id") % query_every == 0), k
    )
    return neighbours.withColumn("score", col("score").try_cast("long"))


def near_duplicate_groups(
    spark: SparkSession, data_dir: str, *, shingle_words: int = 4
) -> DataFrame:
    """Assign every document to a near-duplicate group and flag the one to keep in each."""
    return duplicate_groups(
        read_table(spark, data_dir, "documents"), MinHash(shingle_words)
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and locate the secrets in every document without exposing their values.

    ``spans`` lists all of them as kind:start:end. ``base_sha256`` is a digest of the same list for
    the kinds that have no checksum.
    """

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        formatted = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(formatted, ",")

    kinds = [rule.kind for rule in SHAPE_RULES]
    return with_secrets(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}") for kind in kinds),
        sha2(format_spans(filter_by_kind(*kinds)), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
    )


def _classify_by_threshold(
    scored: DataFrame, score_col: str, held_out: Column, threshold: float
) -> DataFrame:
    predicted = (col(score_col) >= threshold).cast("int").alias("predicted")
    return scored.select(
        "doc_id", held_out.alias("held_out"), col(score_col).alias("score"), predicted
    )


def toxicity_scores(
    spark: SparkSession, data_dir: str, *, threshold: float = 0.7
) -> DataFrame:
    """Score every document for toxicity, holding out a third of the labels for evaluation."""
    docs = read_table(spark, data_dir, "documents")
    held_out = in_fold("doc_id", 1, folds=3)
    model = fit_toxicity_model(
        docs, read_table(spark, data_dir, "labels").filter(~held_out)
    )
    return _classify_by_threshold(
        with_toxicity(docs, model), "toxicity_score", held_out, threshold
    )


def quality_scores(
    spark: SparkSession, data_dir: str, *, threshold: float = 0.3
) -> DataFrame:
    """Score every document for quality, holding out a fifth of the labels for evaluation."""
    docs = read_table(spark, data_dir, "documents")
    held_out = in_fold("doc_id", 0, folds=5)
    model = fit_quality_model(
        docs, read_table(spark, data_dir, "labels").filter(~held_out)
    )
    return _classify_by_threshold(
        with_quality(docs, model), "quality_score", held_out, threshold
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language, holding out a fifth of them for evaluation."""
    docs = read_table(spark, data_dir, "documents")
    held_out = in_fold("doc_id", 0, folds=5)
    predictions = with_language(docs, fit_language_model(docs.filter(~held_out)))
    score = col("lang_score").alias("score")
    return predictions.select("doc_id", held_out.alias("held_out"), "lang_pred", score)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report every document's overlap with the benchmark and the items it matches."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return with_contamination(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def packing_manifest(
    spark: SparkSession,
    data_dir: str,
    *,
    tokenizer: str | None = None,
    max_length: int = 2048,
) -> DataFrame:
    """List each document chunk's packed sequence and offset, with a checksum of its token ids."""
    packing = Packing(tokenizer or default_tokenizer(), max_length, id_bytes=4)
    chunks = pack_pieces(
        read_table(spark, data_dir, "documents"), packing, reduce_ids=crc32
    )
    checksum = col("ids").alias("ids_crc32")
    return chunks.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )
