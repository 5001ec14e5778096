"""Test the three classifiers against brute-force references and for accuracy on held-out labels."""

from __future__ import annotations

import itertools
import random
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, when

from shelfcast.llm import jobs, language, quality, toxicity
from shelfcast.llm.sampling import SampleLimits, draw_sample, in_fold
from shelfcast.session import run_concurrently, create_small_dataframe
from shelfcast.sources.tables import read_table
from tests.llm.corpus import LONG_TEXT, documents, make_text, words
from tests.support import assert_same_rows, collect_column

LANGUAGE_TAGGED_SCHEMA = "doc_id bigint, text string, lang string"
LABEL_SCHEMA = "doc_id bigint, quality int, toxic int"


def test_sample_is_bounded_balanced_and_independent_of_partitioning(spark):
    rows = [
        (n, make_text(10, n), "rare" if n % 10 == 0 else "common") for n in range(2000)
    ]
    docs = create_small_dataframe(
        spark,
        rows + [(n, "copied", "rare") for n in range(2000)],
        LANGUAGE_TAGGED_SCHEMA,
    )
    sample = draw_sample(docs, "lang", bound=SampleLimits(rows=200))
    assert (
        len(set(sample)) == 200
        and 80 < Counter(lang for _, lang in sample)["rare"] < 120
    )
    assert (
        draw_sample(docs.repartition(3), "lang", bound=SampleLimits(rows=200)) == sample
    )
    byte_limited_sample = draw_sample(docs, "lang", bound=SampleLimits(bytes=3000))
    assert 2900 < sum(len(text) for text, _ in byte_limited_sample) <= 3000


@pytest.mark.parametrize(
    ("job", "truth", "predicted", "fold", "folds"),
    [
        (jobs.toxicity_scores, "toxic", "predicted", 1, 3),
        (jobs.quality_scores, "quality", "predicted", 0, 5),
        (jobs.language_predictions, "lang", "lang_pred", 0, 5),
    ],
)
class TestHeldOut:
    def test_overall_and_per_class_accuracy(
        self, spark, large_dir, job, truth, predicted, fold, folds
    ):
        docs, labels = (
            read_table(spark, large_dir, name) for name in ("documents", "labels")
        )
        ground_truth_df = docs.drop("text").join(labels, "doc_id", "left")
        rows = (
            job(spark, large_dir).join(ground_truth_df, "doc_id").toArrow().to_pandas()
        )
        assert len(rows) == docs.count() and rows.score.between(0, 1).all()
        assert list(rows.held_out) == [
            zlib.crc32(b"%d" % doc_id) % folds == fold for doc_id in rows.doc_id
        ]
        held_out = rows[rows.held_out].dropna(subset=truth)
        assert (held_out[truth] == held_out[predicted]).mean() > 0.99
        if truth == "toxic":
            # Some corrupted sample documents are labeled toxic but no longer contain toxic words.
            held_out = held_out[(held_out.quality == 1) | (held_out.toxic == 0)]
        assert (held_out[truth] == held_out[predicted]).groupby(
            held_out[truth]
        ).mean().min() > 0.97

    def test_held_out_labels_do_not_leak_into_scores(
        self, spark, medium_dir, tmp_path, job, truth, predicted, fold, folds
    ):
        for name in ("documents", "labels"):
            df = read_table(spark, medium_dir, name)
            if truth in df.columns:
                wrong_label = lit("xx") if truth == "lang" else 1 - col(truth)
                is_held_out = in_fold("doc_id", fold, folds)
                df = df.withColumn(
                    truth, when(is_held_out, wrong_label).otherwise(col(truth))
                )
            df.write.parquet(str(tmp_path / f"{name}.parquet"))
        assert_same_rows(
            *run_concurrently(
                spark, lambda: job(spark, tmp_path), lambda: job(spark, medium_dir)
            )
        )


def test_kernel_counts_shared_ngrams_of_all_lengths():
    texts = ["Banana", "bandana", "żółć 😀", "a"]
    ngrams = [
        {t.lower()[i : i + n] for n in (1, 2, 3) for i in range(len(t))} for t in texts
    ]
    ngram_hashes = [language.hash_char_ngrams(text, 3) for text in texts[:3]]
    vocab = language.NgramVocabulary(np.unique(np.concatenate(ngram_hashes)), 3)
    landmarks = np.column_stack(
        [np.isin(vocab.grams, hashes) / len(hashes) ** 0.5 for hashes in ngram_hashes]
    )
    expected = [
        [len(a & b) / (len(a) * len(b)) ** 0.5 for b in ngrams[:3]] for a in ngrams
    ]
    np.testing.assert_allclose(vocab.product(texts, landmarks), expected, rtol=1e-5)


def test_rejects_texts_in_unknown_languages(spark):
    alphabets = {"aa": "abcdefg", "bb": "aeotuvw"}
    doc_langs = enumerate(itertools.islice(itertools.cycle(alphabets), 60))
    rows = [(n, " ".join(words(40, n, alphabets[lang])), lang) for n, lang in doc_langs]
    model = language.fit_language_model(
        create_small_dataframe(spark, rows, LANGUAGE_TAGGED_SCHEMA), landmarks=20
    )
    held_out_texts = [" ".join(words(8, 99, letters)) for letters in alphabets.values()]
    docs = documents(spark, [*held_out_texts, None, "", "12 + 3", "привет"])
    predicted = language.with_language(docs, model).orderBy("doc_id").collect()
    assert [row.lang_pred for row in predicted[:5]] == ["aa", "bb", "und", "und", "und"]
    assert [row.lang_score for row in predicted[2:]] == [0, 0, 0, 0]
    assert collect_column(language.filter_by_language(docs, model), "doc_id") == [0, 1]
    assert collect_column(
        language.filter_by_language(docs, model, languages=["bb"]), "doc_id"
    ) == [1]


def test_predicts_majority_language_of_repetitive_text_with_foreign_quote():
    alphabets = {"aa": "abcdefg", "bb": "aeotuvw"}
    sample = [
        (" ".join(words(40, n, alphabets[lang])), lang)
        for n in range(30)
        for lang in alphabets
    ]
    model = language.fit_on_sample(sample, longest_gram=4, landmarks=20, ridge=0.01)
    text = " ".join(words(60, 99, alphabets["bb"]) + words(6, 99, alphabets["aa"]) * 50)
    ((predicted, score),) = model.predict([text])
    assert predicted == "aa" and 0.6 < score < 0.9


def test_language_is_undetermined_without_training_labels(spark):
    docs = create_small_dataframe(spark, [(1, "word", None)], LANGUAGE_TAGGED_SCHEMA)
    assert language.with_language(docs, language.fit_language_model(docs)).first()[
        3:
    ] == ("und", 0)


def test_marginals_match_sum_over_all_label_sequences():
    rng = np.random.default_rng(0)
    lengths = [1, 0, 7, 2, 5]
    emissions = rng.uniform(0.1, 1, (15, 2))
    transitions = rng.uniform(0.1, 3, (2, 2))
    expected = []
    for chain in np.split(emissions, np.cumsum(lengths)):
        label_sequences = np.array(
            list(itertools.product((0, 1), repeat=len(chain))), int
        )
        weights = chain[np.arange(len(chain)), label_sequences].prod(axis=1)
        weights *= transitions[label_sequences[:, :-1], label_sequences[:, 1:]].prod(
            axis=1
        )
        expected += list(weights @ label_sequences / weights.sum())
    *_, marginals = quality.Chains(lengths).forward_backward(emissions, transitions)
    np.testing.assert_allclose(marginals[:, 1], expected)


def test_crf_gradient_matches_finite_differences():
    rng = np.random.default_rng(1)
    chains = quality.Chains([4, 1, 6])
    features = rng.normal(size=(11, 3))
    labels = rng.integers(0, 2, 11)
    base_params = rng.normal(size=7)

    def loss(params):
        model = quality.QualityModel(params[:3], params[3:].reshape(2, 2))
        return quality.chain_loss(model, chains, features, labels)

    numerical_grad = [
        (loss(base_params + step)[0] - loss(base_params - step)[0]) / 2e-6
        for step in np.eye(7) * 1e-6
    ]
    np.testing.assert_allclose(loss(base_params)[1], numerical_grad, rtol=1e-5)


def test_quality_score_is_fraction_of_characters_in_good_lines(spark):
    def make_good_line(seed):
        return f"{make_text(12, seed).capitalize()}."

    def make_bad_line(seed):
        return " | ".join(words(10, seed))

    texts = [
        "\n".join(
            map(make_good_line if n % 3 else make_bad_line, range(9 * n, 9 * n + 4))
        )
        for n in range(200)
    ]
    labels = create_small_dataframe(
        spark, [(n, int(n % 3 > 0), 0) for n in range(200)], LABEL_SCHEMA
    )
    model = quality.fit_quality_model(documents(spark, texts), labels)
    lines = [*map(make_good_line, range(5000, 8000)), *map(make_bad_line, range(1000))]
    scored_df = quality.with_quality(
        documents(spark, ["\n\n".join(lines), None, "", " \n"]), model
    )
    mixed_row, *blank_rows = (
        scored_df.orderBy("doc_id").select("quality_score", "line_scores").collect()
    )
    assert list(np.rint(mixed_row.line_scores)) == [1] * 3000 + [0] * 1000
    assert mixed_row.quality_score == pytest.approx(
        len("".join(lines[:3000])) / len("".join(lines)), abs=0.01
    )
    assert blank_rows == [(0, [])] * 3


@pytest.mark.parametrize(
    "dictionary_bytes", [1 << 10, 1 << 16], ids=["trained", "verbatim"]
)
def test_detects_sparse_insults_in_benign_text(dictionary_bytes):
    # These insults are made up.
    rng = random.Random(0)
    insults = ["zzyx", "wqqv", "jjovex", "xwyzzle"]

    def make_toxic_text(seed):
        return " ".join(rng.sample(words(100, seed) + rng.choices(insults, k=3), 103))

    sample = [
        (make_toxic_text(n), 1) if n % 2 else (make_text(100, n), 0) for n in range(200)
    ]
    model = toxicity.fit_on_sample(
        sample, window_words=24, dictionary_bytes=dictionary_bytes
    )
    assert (
        min(
            score
            for score, _ in model.score([make_toxic_text(n) for n in range(300, 350)])
        )
        > 0.9
    )
    assert (
        max(
            score
            for score, _ in model.score([make_text(100, n) for n in range(300, 350)])
        )
        < 0.1
    )
    (_, windows), empty_result = model.score([f"{LONG_TEXT} ZZYX!", "?!"])
    assert list(windows) == [180_000] and empty_result[0] == 0


def test_scores_default_to_one_half_without_training_labels(spark):
    docs = documents(spark, ["Some words."])
    labels = create_small_dataframe(spark, [], LABEL_SCHEMA)
    scored_df = quality.with_quality(docs, quality.fit_quality_model(docs, labels))
    row = toxicity.with_toxicity(
        scored_df, toxicity.fit_toxicity_model(docs, labels)
    ).first()
    assert (row.quality_score, row.toxicity_score) == (0.5, 0.5)
