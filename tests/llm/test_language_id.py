"""Tests for language identification. The languages are synthetic, and related ones share most of their syllables."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.support import create_documents_df
from tests.support.compare import collect_rows
from tripflow.llm.language_id import (
    FAMILY_BY_LANGUAGE,
    OneVsOneClassifier,
    fit_language_model,
    predict_languages,
    extract_text_features,
)

SCHEMA = "doc_id long, text string, lang string"
SYLLABLES = {
    "es": "la de ra ta co ción ñ",
    "pt": "la de ra ta co ção ã",
    "it": "la de ra ta co zione gli",
    "de": "en er ge st sch ung",
    "nl": "en er ge st ij aa",
    "xx": "ко ра ни ст",
}


def generate_text(language: str, seed: int, n_words: int = 40) -> str:
    rng = random.Random(f"{language}{seed}")
    return " ".join(
        "".join(rng.choices(SYLLABLES[language].split(), k=rng.randint(1, 3)))
        for _ in range(n_words)
    )


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (seed, generate_text(language, seed), language)
        for language in SYLLABLES
        for seed in range(40)
    ]
    edge_case_rows = [
        (None, generate_text("es", 1), "es"),
        (1, None, "fi"),
        (2, "123", "fi"),
        (3, generate_text("de", 99), None),
        *rows[:5],
    ]
    return fit_language_model(
        create_documents_df(spark, rows + edge_case_rows, SCHEMA), sample_per_class=30
    )


def test_fits_one_language_classifier_per_family(model):
    assert model.families.classes == ("germanic", "romance", "xx")
    assert [classifier.classes for classifier in model.languages] == [
        ("de", "nl"),
        ("es", "it", "pt"),
        ("xx",),
    ]
    assert [
        len(classifier.weights) for classifier in (model.families, *model.languages)
    ] == [3, 1, 3, 0]


def test_classifies_held_out_texts_regardless_of_existing_label(spark, model):
    rows = [
        (language, generate_text(language, seed), "de")
        for language in SYLLABLES
        for seed in range(100, 130)
    ]
    predictions = collect_rows(
        predict_languages(
            create_documents_df(spark, rows, "truth string, text string, lang string"),
            model,
            keep=["truth"],
        )
    )
    assert (
        np.mean([label == predicted for label, predicted, _, _ in predictions]) > 0.98
    )
    assert all(0.5 < score <= 1 for _, _, score, _ in predictions)


def test_model_matches_reference_one_vs_one_svm(spark):
    rows = [
        (seed, generate_text(language, seed), language)
        for language in ("es", "pt", "it", "de")
        for seed in range(12)
    ]
    features = extract_text_features(
        pa.array([text[:length] for _, text, _ in rows for length in (None, 32)])
    ).astype(float)
    languages = np.repeat([language for *_, language in rows], 2)
    families = np.array([FAMILY_BY_LANGUAGE[language] for language in languages])

    def fit_reference_svm(
        labels: np.ndarray, positive_class: str, negative_class: str
    ) -> np.ndarray:
        """Solve the primal SVM with Newton's method: repeated ridge regression on the rows within the margin."""
        signs = (labels == positive_class) * 1.0 - (labels == negative_class)
        weights = np.zeros(features.shape[1])
        ridge = np.array(
            [np.sum(signs == sign) / np.sum(signs != 0) / 4 for sign in signs]
        )
        for _ in range(15):
            in_margin = (signs != 0) & (signs * (features @ weights) < 1)
            gram = features[in_margin] @ features[in_margin].T + np.diag(
                ridge[in_margin]
            )
            weights = features[in_margin].T @ np.linalg.solve(gram, signs[in_margin])
        return weights

    family_weights = fit_reference_svm(families, "germanic", "romance")
    pair_weights = {
        pair: fit_reference_svm(languages, *pair)
        for pair in combinations(["es", "it", "pt"], 2)
    }
    model = fit_language_model(create_documents_df(spark, rows, SCHEMA))
    for fitted, reference in zip(
        [*model.families.weights, *model.languages[1].weights],
        [family_weights, *pair_weights.values()],
    ):
        assert np.linalg.norm(fitted - reference) < 0.05 * np.linalg.norm(reference)
    texts = pa.array(
        [
            generate_text(language, seed)
            for language in ("es", "pt", "it", "de")
            for seed in range(50, 70)
        ]
    )
    votes = (
        Counter(pair[int(weights @ row < 0)] for pair, weights in pair_weights.items())
        for row in extract_text_features(texts)
    )
    expected = [
        "de" if family_weights @ row > 0 else max(counts, key=counts.get)
        for row, counts in zip(extract_text_features(texts), votes)
    ]
    assert model.classify(texts)[0].to_pylist() == expected


def test_handles_edge_case_duplicate_and_long_texts(spark, model):
    long_text = generate_text("de", 1, 200) + " " + generate_text("pt", 1, 200_000)
    rows = [
        (1, None, None),
        (2, "", "es"),
        (3, "12 € !", "es"),
        (None, long_text, None),
        *[(4, generate_text("nl", 7).upper(), None)] * 2,
    ]
    predictions = collect_rows(
        predict_languages(create_documents_df(spark, rows, SCHEMA), model).select(
            "doc_id", "lang_pred", "score", "family"
        )
    )
    assert predictions[:3] == [(doc_id, "und", 0.0, None) for doc_id in (1, 2, 3)]
    assert [(doc_id, language) for doc_id, language, _, _ in predictions[3:]] == [
        (None, "pt"),
        (4, "nl"),
        (4, "nl"),
    ]


def test_features_are_independent_of_other_texts_in_batch():
    assert np.array_equal(
        extract_text_features(pa.array(["zz", "a b", "é"]))[1],
        extract_text_features(pa.array(["a b"]))[0],
    )


def test_tie_predicts_first_class_with_half_confidence():
    class_index, confidence = OneVsOneClassifier(("a", "b"), np.zeros((1, 3))).decide(
        np.ones((1, 3))
    )
    assert (class_index[0], confidence[0]) == (0, 0.5)


def test_handles_zero_one_and_too_many_languages(spark):
    empty_df = create_documents_df(spark, [], SCHEMA)
    english_df = create_documents_df(spark, [(1, "text", "en")], SCHEMA)
    assert collect_rows(
        predict_languages(english_df, fit_language_model(empty_df), keep=[])
    ) == [("und", 0.0, None)]
    assert collect_rows(
        predict_languages(
            english_df, english_model := fit_language_model(english_df), keep=[]
        )
    ) == [("en", 1.0, "germanic")]
    assert collect_rows(predict_languages(empty_df, english_model)) == []
    with pytest.raises(ValueError, match="more than 0 labels"):
        fit_language_model(english_df, max_languages=0)
