import numpy as np
import pyarrow as pa
import pytest

from civicsky.llm import language_id, queries
from civicsky.llm.byte_network import Architecture, ByteNetwork, split_byte_windows
from tests.llm.corpora import (
    collect_by_id,
    documents,
    generate_words,
    with_conflicting_columns,
)

# Three synthetic languages, distinguishable by their alphabets.
ALPHABETS = {"aa": "aeioutnsr", "bb": "aeioukpmlö", "cc": "абвгдежз"}
LABELLED_DOCS = [
    (n, generate_words(n, 60, letters), lang)
    for n, (lang, letters) in enumerate([*ALPHABETS.items()] * 30)
]


@pytest.fixture(scope="module")
def classifier(spark):
    invalid_rows = [(100, "text", None), (101, None, "dd"), (102, "123", "dd")]
    return language_id.train_language_classifier(
        documents(spark, LABELLED_DOCS + invalid_rows), max_examples=45, steps=200
    )


def test_classifies_held_out_documents_accurately(spark, typical):
    labels_df = queries.read_table(spark, typical, "documents")
    held_out_df = (
        queries.predicted_languages(spark, typical)
        .filter("held_out")
        .join(labels_df, "doc_id")
    )
    accuracy, min_score, max_score = held_out_df.selectExpr(
        "avg(int(lang_pred = lang))", "min(score)", "max(score)"
    ).first()
    assert accuracy > 0.97 and 0 <= min_score <= max_score <= 1


def test_prediction_uses_full_text(spark, classifier):
    text = generate_words(0, 5_000, ALPHABETS["aa"]) + generate_words(
        1, 50_000, ALPHABETS["bb"].upper()
    )
    row = language_id.identify_languages(
        documents(spark, [(1, text, "aa")]), classifier
    ).first()
    assert row.lang_pred == "bb" and 0.8 < row.score < 0.95


def test_texts_without_letters_are_undetermined(spark, classifier):
    predictions = collect_by_id(
        language_id.identify_languages(
            documents(spark, enumerate([None, "", "12 ?! 😀 €", "中"])), classifier
        )
    )
    assert [
        (predictions[n]["lang_pred"], predictions[n]["score"]) for n in range(3)
    ] == [("und", 0)] * 3
    assert (
        classifier.languages == tuple(ALPHABETS)
        and predictions[3]["lang_pred"] in ALPHABETS
    )


def test_training_ignores_ids_row_order_and_duplicates(spark, classifier):
    reordered_df = documents(
        spark,
        [(None, text, lang) for _, text, lang in LABELLED_DOCS[::-1] * 2],
        partitions=5,
    )
    retrained = language_id.train_language_classifier(
        with_conflicting_columns(reordered_df), max_examples=45, steps=200
    )
    for name, values in retrained.network.weights.items():
        assert np.array_equal(values, classifier.network.weights[name])


def test_filter_by_language_returns_matching_rows_unchanged(spark, classifier):
    docs = with_conflicting_columns(
        documents(spark, [*LABELLED_DOCS[:3], LABELLED_DOCS[0], (None, "42")])
    )
    filtered_df = language_id.filter_by_language(
        docs, classifier, languages=["aa", "cc"]
    )
    assert sorted(filtered_df.collect()) == sorted(
        docs.filter("doc_id IN (0, 2)").collect()
    )


def test_untrained_classifier_predicts_undetermined_and_drops_only_texts_without_letters(
    spark,
):
    untrained = language_id.train_language_classifier(documents(spark, []))
    docs = documents(spark, [(1, "text"), (2, "42")])
    assert sorted(language_id.identify_languages(docs, untrained).collect()) == [
        (1, "und", 0),
        (2, "und", 0),
    ]
    assert [
        row.doc_id for row in language_id.filter_by_language(docs, untrained).collect()
    ] == [1]
    assert (
        language_id.identify_languages(documents(spark, []), untrained).collect() == []
    )


def test_cross_entropy_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    network = ByteNetwork(Architecture(window_bytes=16, filters=3), 3, rng)
    network.weights = {
        name: values.astype(np.float64) for name, values in network.weights.items()
    }
    network.weights["filter_biases"] += 0.1
    windows = split_byte_windows(pa.array(["some text here", "größer", "мир"]), 16)[0]
    labels = np.arange(3)

    def compute_loss():
        return -np.log(network.probabilities(windows)[np.arange(3), labels]).mean()

    for name, gradient in network.gradients(windows, labels).items():
        loss_before = compute_loss()
        step = rng.normal(0, 1e-7, gradient.shape) * (gradient != 0)
        network.weights[name] += step
        assert compute_loss() - loss_before == pytest.approx(
            (gradient * step).sum(), rel=1e-3
        )
