"""Tests for the language identification and quality models, and for training data sampling."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from barwright.llm import jobs
from barwright.llm.gru import PADDING, ByteGru
from barwright.llm.language import identify_languages, train_language_model
from barwright.llm.quality import (
    FtrlParams,
    extract_ngram_features,
    score_quality,
    train_quality_model,
)
from barwright.llm.sampling import collect_labelled_sample
from barwright.llm.tables import read_table
from barwright.session import create_local_frame
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    collect_by_id,
    make_numbered_documents_df,
    generate_text,
    add_conflicting_columns,
)

# Two synthetic languages that share an alphabet and differ only in letter order.
SYLLABLES_BY_LABEL = {"up": "abc bcd cde", "down": "cba dcb edc"}


@pytest.fixture(scope="module")
def language_model(spark):
    languages = ["up"] * 50 + ["down"] * 10
    rows = [
        (n, generate_text(n, 30, SYLLABLES_BY_LABEL[lang]), lang)
        for n, lang in enumerate(languages)
    ]
    rows += [
        (None, "abc", "lost"),
        (70, None, "lost"),
        (71, "123", "lost"),
        (72, "abc", None),
    ]
    docs_df = create_local_frame(
        spark, rows * 2, "doc_id bigint, text string, lang string"
    )
    return train_language_model(docs_df, steps=80)


def test_backpropagation_matches_numerical_gradients():
    rng = np.random.default_rng(1)
    network = ByteGru(
        *(weights.astype(float) for weights in ByteGru.untrained(3, 2, rng))
    )
    windows = rng.integers(0, 3, (6, 4)).astype(np.uint8)
    labels = np.array([0, 1, 1, 0])
    windows[4:, 1] = PADDING
    for weights, gradient in zip(network, network.gradients(windows, labels)[1]):
        perturbation = 1e-6 * rng.normal(size=weights.shape)
        losses = []
        for step in (perturbation, -2 * perturbation, perturbation):
            weights += step
            losses.append(network.gradients(windows, labels)[0])
        assert (losses[0] - losses[1]) / 2 == pytest.approx(
            (gradient * perturbation).sum(), rel=1e-5
        )


def test_prediction_uses_bidirectional_context_and_ignores_padding():
    network = ByteGru.untrained(4, 3, np.random.default_rng(1))

    def predict_second_byte(*codes):
        return network.probabilities(np.array(codes, np.uint8)[:, None])[1]

    assert np.array_equal(
        predict_second_byte(1, 2, 3), predict_second_byte(1, 2, 3, PADDING, PADDING)
    )
    assert not np.allclose(predict_second_byte(1, 2, 3), predict_second_byte(9, 2, 3))
    assert not np.allclose(predict_second_byte(1, 2, 3), predict_second_byte(1, 2, 9))


def test_language_score_averages_over_all_bytes(spark, language_model):
    prefix = generate_text(1, 2_000, SYLLABLES_BY_LABEL["up"])
    suffix = generate_text(2, 60_000, SYLLABLES_BY_LABEL["down"])
    rows = collect_by_id(
        identify_languages(
            make_numbered_documents_df(spark, [prefix, prefix + suffix]), language_model
        )
    )
    assert (rows[0].lang_pred, rows[1].lang_pred) == ("up", "down")
    assert language_model.languages == ("down", "up")
    probabilities = language_model.label_bytes(prefix + suffix)
    assert (
        probabilities[: len(prefix), 1].mean() > 0.9
        and probabilities[len(prefix) :, 0].mean() > 0.9
    )
    assert rows[1].score == pytest.approx(probabilities[:, 0].mean(), abs=1e-4)


def test_texts_without_letters_are_undetermined(spark, language_model):
    texts = [*EDGE_CASE_TEXTS, "12 + 3"]
    docs_df = add_conflicting_columns(
        make_numbered_documents_df(spark, texts)
    ).withColumn("score", F.lit("mine"))
    result_df = identify_languages(docs_df, language_model)
    for doc_id, row in collect_by_id(result_df).items():
        has_letter = any(map(str.isalpha, texts[doc_id] or ""))
        assert (row.lang_pred != "und") == has_letter == (0.5 <= row.score <= 1)
    assert_conflicting_columns_preserved(result_df)


def test_models_handle_empty_training_data(spark):
    empty_df = make_numbered_documents_df(spark, [])
    docs_df = make_numbered_documents_df(spark, ["some text"])
    empty_language_model = train_language_model(
        empty_df.withColumn("lang", F.lit("en"))
    )
    assert identify_languages(docs_df, empty_language_model).first()[2:] == ("und", 0)
    assert identify_languages(empty_df, empty_language_model).collect() == []
    empty_quality_model = train_quality_model(
        docs_df, empty_df.withColumn("quality", F.lit(1))
    )
    assert score_quality(docs_df, empty_quality_model).first().score == pytest.approx(
        0.88, abs=0.001
    )
    assert score_quality(empty_df, empty_quality_model).collect() == []


def test_ftrl_update_matches_manual_calculation():
    example = (np.array([3, 5]), np.array([1.0, 0.01]), 0)
    weights = FtrlParams(alpha=0.5, beta=1, l1=0.1, l2=0.2, epochs=1).fit([example])
    gradient = 1 / (1 + np.exp(-2))
    assert weights[3] == pytest.approx(-(gradient - 0.1) / ((1 + gradient) / 0.5 + 0.2))
    assert np.count_nonzero(weights) == 1


def test_features_are_independent_of_other_texts_in_batch():
    texts = ["a a B", "B b!", *EDGE_CASE_TEXTS]
    indexes, values, offsets = extract_ngram_features(pa.array(texts))
    for text, start, stop in zip(texts, offsets, offsets[1:]):
        text_features = extract_ngram_features(pa.array([text], pa.string()))
        assert np.array_equal(text_features.indexes, indexes[start:stop])
        assert np.array_equal(text_features.values, values[start:stop])
        assert start == stop or (text_features.values**2).sum() == pytest.approx(1)


def test_quality_model_generalizes_to_unseen_vocabulary(spark):
    def make_variants(text):
        """Return the text followed by three synthetic corruptions of it."""
        return [
            text,
            text.upper(),
            text.replace(" ", "### "),
            f"{text.split()[0]} " * 40,
        ]

    docs_df = make_numbered_documents_df(
        spark,
        [text for seed in range(60) for text in make_variants(generate_text(seed, 40))],
    )
    labels_df = docs_df.select(
        "doc_id", (F.col("doc_id") % 4 == 0).cast("int").alias("quality")
    )
    invalid_labels_df = create_local_frame(
        spark, [(None, 1), (0, None), (1, 7)], "doc_id bigint, quality int"
    )
    model = train_quality_model(
        docs_df.union(docs_df), labels_df.union(labels_df).union(invalid_labels_df)
    )
    unseen_texts = make_variants(generate_text(1, 40, "zu xe wy")) + [
        generate_text(1, 700_000),
        *EDGE_CASE_TEXTS,
    ]
    scored_df = score_quality(
        add_conflicting_columns(make_numbered_documents_df(spark, unseen_texts)), model
    ).drop("text")
    scores = [row.score for _, row in sorted(collect_by_id(scored_df).items())]
    assert [score > 0.7 for score in scores[:5]] == [True, False, False, False, True]
    assert scores[5] == scores[6] == scores[7] and all(
        0 <= score <= 1 for score in scores
    )
    assert_conflicting_columns_preserved(scored_df)


def test_sampling_respects_size_limits_and_keeps_rare_labels(spark):
    docs_df = make_numbered_documents_df(
        spark, [f"{doc_id:010}" for doc_id in range(2000)] + ["x" * 10_000]
    )
    labels_df = docs_df.select("doc_id", (F.col("doc_id") >= 1990).alias("label"))
    row_limited_sample = collect_labelled_sample(
        docs_df, labels_df, 100, 100_000, balanced=True
    )
    assert sorted(row.label for row in row_limited_sample) == [False] * 50 + [True] * 10
    assert (
        collect_labelled_sample(
            docs_df.repartition(7), labels_df, 100, 100_000, balanced=True
        )
        == row_limited_sample
    )
    assert (
        len(collect_labelled_sample(docs_df, labels_df, 100, 300, balanced=False)) == 30
    )


def test_accuracy_on_held_out_documents(spark, sample_dir):
    def compute_accuracy(predictions_df, table_name, is_correct_expr):
        held_out_df = predictions_df.filter("held_out").join(
            read_table(spark, sample_dir, table_name), "doc_id"
        )
        return held_out_df.agg(F.avg(F.expr(is_correct_expr).cast("int"))).first()[0]

    assert (
        compute_accuracy(
            jobs.languages(spark, sample_dir), "documents", "lang = lang_pred"
        )
        > 0.97
    )
    assert (
        compute_accuracy(
            jobs.compute_quality_scores(spark, sample_dir),
            "labels",
            "quality = predicted",
        )
        > 0.97
    )
