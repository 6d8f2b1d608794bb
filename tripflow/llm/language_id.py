"""Hierarchical language identification: predict the language family, then the language within it.

Each level votes among one-vs-one linear SVMs over hashed byte n-grams of the full text. The Spanish/Portuguese
classifier therefore learns only the features that distinguish those two, not the ones that separate both from German.
Binary classifiers are trained in parallel tasks; prediction is a single pass with no shuffle.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    floor,
    log2,
    row_number,
    shiftrightunsigned,
    xxhash64,
)

from tripflow.llm.arrays import to_byte_buffer, iter_chunks, offsets_to_segment_ids
from tripflow.llm.frames import to_valid_utf8, with_computed_columns

UNDETERMINED = "und"

# ISO 639-1 codes grouped by language family branch. Any unlisted label is treated as its own family.
LANGUAGE_FAMILIES = {
    "baltic": "lt lv",
    "celtic": "br cy ga gd",
    "dravidian": "kn ml ta te",
    "finno-ugric": "et fi hu",
    "germanic": "af da de en fo fy is lb nb nl nn no sv",
    "indo-aryan": "bn gu hi mr ne pa ur",
    "iranian": "fa ku ps tg",
    "malayo-polynesian": "id jv ms su tl",
    "romance": "ca es fr gl it oc pt ro",
    "semitic": "am ar he mt",
    "slavic": "be bg bs cs hr mk pl ru sk sl sr uk",
    "turkic": "az kk ky tr tt uz",
}
FAMILY_BY_LANGUAGE = {
    language: family
    for family, languages in LANGUAGE_FAMILIES.items()
    for language in languages.split()
}

_FEATURE_BITS = 12
_LONGEST_GRAM = 4
_EXCERPT_CHARS = 32
_ROWS_AT_ONCE = 512
_PENALTY = 4.0
_TOLERANCE = 0.05
_MAX_EPOCHS = 100
_SHARPNESS = 4.0
_ASCII_LETTERS_ONLY = np.array(
    [byte if byte > 127 or chr(byte).isalpha() else 32 for byte in range(256)],
    np.uint32,
)


@dataclass(frozen=True)
class OneVsOneClassifier:
    """Linear classifier with one weight row (bias last) per class pair, in `itertools.combinations` order."""

    classes: tuple[str, ...]
    weights: np.ndarray

    def decide(self, features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each row's predicted class index and a confidence based on its smallest pairwise margin.

        Tied votes are broken by confidence, then by class name.
        """
        votes = np.zeros((len(features), len(self.classes)))
        min_margins = np.full(votes.shape, np.inf)
        for (a, b), margin in zip(
            combinations(range(len(self.classes)), 2), self.weights @ features.T
        ):
            for class_idx, class_margin in ((a, margin), (b, -margin)):
                votes[:, class_idx] += class_margin > 0
                min_margins[:, class_idx] = np.minimum(
                    min_margins[:, class_idx], class_margin
                )
        confidence = 0.5 + 0.5 * np.tanh(0.5 * _SHARPNESS * min_margins)
        predicted = np.argmax(votes + confidence / 2, axis=1)
        return predicted, confidence[np.arange(len(predicted)), predicted]


@dataclass(frozen=True)
class LanguageModel:
    """Two-level model with one `languages` classifier per class in `families`. Both are empty without training data."""

    families: OneVsOneClassifier
    languages: tuple[OneVsOneClassifier, ...]

    def classify(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray, pa.Array]:
        language = np.full(len(texts), UNDETERMINED, object)
        family = np.full(len(texts), None, object)
        score = np.zeros(len(texts))
        valid_rows = np.flatnonzero(
            pc.match_substring_regex(texts, r"\pL").fill_null(False)
        )
        if len(valid_rows) and self.languages:
            features = extract_text_features(texts.take(valid_rows))
            family_ids, family_confidence = self.families.decide(features)
            for family_id in np.unique(family_ids):
                mask = family_ids == family_id
                classifier = self.languages[family_id]
                predicted, confidence = classifier.decide(features[mask])
                language[valid_rows[mask]] = np.array(classifier.classes, object)[
                    predicted
                ]
                family[valid_rows[mask]], score[valid_rows[mask]] = (
                    self.families.classes[family_id],
                    family_confidence[mask] * confidence,
                )
        return pa.array(language, pa.string()), score, pa.array(family, pa.string())


def fit_language_model(
    docs: DataFrame,
    text_column: str = "text",
    label_column: str = "lang",
    sample_per_class: int = 1000,
    family_by_language: Mapping[str, str] = FAMILY_BY_LANGUAGE,
    max_languages: int = 500,
) -> LanguageModel:
    """Train a language model on the deduplicated texts that have a label and contain at least one letter.

    Each class of a binary classifier uses at most `sample_per_class` texts, selected by smallest hash and included both
    in full and as a short excerpt. Raises ValueError for more than `max_languages` labels, because model size is
    quadratic in the label count.
    """
    labelled_df = docs.select(
        to_valid_utf8(label_column).alias("language"),
        to_valid_utf8(text_column).alias("text"),
    )
    labelled_df = labelled_df.filter(
        (col("language") != UNDETERMINED) & col("text").rlike(r"\p{L}")
    )
    labelled_df = labelled_df.withColumn(
        "draw", shiftrightunsigned(xxhash64("text"), 1)
    )
    hash_thresholds = dict(
        _compute_sampling_thresholds(labelled_df, sample_per_class)
        .limit(max_languages + 1)
        .collect()
    )
    if len(hash_thresholds) > max_languages:
        raise ValueError(
            f"The column {label_column} has more than {max_languages} labels"
        )

    languages_by_family: dict[str, list[str]] = {}
    for language in sorted(hash_thresholds):
        languages_by_family.setdefault(
            family_by_language.get(language, language), []
        ).append(language)
    languages_by_family = dict(sorted(languages_by_family.items()))
    class_maps = [
        languages_by_family,
        *(
            {language: [language] for language in languages}
            for languages in languages_by_family.values()
        ),
    ]
    class_pairs = [
        pair for class_map in class_maps for pair in combinations(class_map.values(), 2)
    ]
    weights = _fit_pairwise_classifiers(
        labelled_df, hash_thresholds, class_pairs, sample_per_class
    )
    split_indices = np.cumsum(
        [len(class_map) * (len(class_map) - 1) // 2 for class_map in class_maps]
    )
    family_classifier, *language_classifiers = (
        OneVsOneClassifier(tuple(class_map), pair_weights)
        for class_map, pair_weights in zip(class_maps, np.split(weights, split_indices))
    )
    return LanguageModel(family_classifier, tuple(language_classifiers))


def predict_languages(
    docs: DataFrame,
    model: LanguageModel,
    text_column: str = "text",
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Return the `keep` columns (all by default) plus lang_pred, score and family, predicted from the text alone.

    The score, from 0 to 1, is the product of the family and language confidences; about 0.5 or less is ambiguous. Texts
    that are null or contain no letters get `und`, score 0 and a null family, as do all texts if the model is empty.
    """
    schema = "lang_pred string, score double, family string"
    return with_computed_columns(
        docs,
        to_valid_utf8(text_column),
        model.classify,
        schema,
        keep,
        max_rows=_ROWS_AT_ONCE,
    )


def extract_text_features(texts: pa.Array) -> np.ndarray:
    """Return the square roots of the hashed n-gram frequencies (unit L2 norm per row), followed by a bias feature."""
    padding = " " * _LONGEST_GRAM
    data, offsets = to_byte_buffer(
        pc.binary_join_element_wise(
            padding, pc.utf8_lower(texts.cast(pa.string())), padding, ""
        )
    )
    data = _ASCII_LETTERS_ONLY.take(data)
    row_offsets = offsets_to_segment_ids(offsets) << _FEATURE_BITS
    counts = np.zeros(len(texts) << _FEATURE_BITS)
    ngrams = np.zeros_like(data)
    is_blank = np.ones(len(data), bool)
    for shift in range(_LONGEST_GRAM):
        next_bytes = data[shift:]
        ngrams = ngrams[: len(next_bytes)] << 8 | next_bytes
        is_blank = is_blank[: len(next_bytes)] & (next_bytes == 32)
        hashes = ngrams * np.uint32(0x9E3779B1)
        buckets = (hashes ^ hashes >> 15) * np.uint32(0x85EBCA6B) >> (
            32 - _FEATURE_BITS
        )
        counts += np.bincount(
            row_offsets[: len(buckets)] + buckets, ~is_blank, len(counts)
        )
    counts = counts.reshape(len(texts), -1).astype(np.float32)
    frequencies = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
    return np.hstack([np.sqrt(frequencies), np.full((len(texts), 1), 0.1, np.float32)])


def fit_svm(features: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Fit a class-balanced linear SVM with squared hinge loss by dual coordinate descent (Hsieh et al., 2008)."""
    class_fraction = np.where(labels > 0, np.mean(labels > 0), np.mean(labels < 0))
    regularization = class_fraction / _PENALTY
    hessian_diag = np.einsum("ij,ij->i", features, features) + regularization
    weights = np.zeros(features.shape[1], np.float32)
    duals = np.zeros(len(labels))
    rng = np.random.default_rng(0)
    for _ in range(_MAX_EPOCHS):
        max_gradient = 0.0
        for row in rng.permutation(len(labels)).tolist():
            gradient = (
                labels[row] * (features[row] @ weights)
                - 1
                + regularization[row] * duals[row]
            )
            if duals[row] > 0 or gradient < 0:
                step = max(-gradient / hessian_diag[row], -duals[row])
                duals[row] += step
                weights += np.float32(step * labels[row]) * features[row]
                max_gradient = max(max_gradient, abs(gradient))
        if max_gradient < _TOLERANCE:
            break
    return weights


def _compute_sampling_thresholds(
    labelled_df: DataFrame, sample_per_class: int
) -> DataFrame:
    """Return a hash threshold per language that selects up to `sample_per_class` distinct texts, plus at most ~10%.

    Hashes are counted in log-scale buckets, so each language is reduced to a few hundred rows before the window.
    """
    hashes_df = labelled_df.select("language", "draw").distinct()
    buckets_df = hashes_df.groupBy(
        "language", floor(8 * log2(col("draw") + 1.0)).alias("band")
    )
    buckets_df = buckets_df.agg(count("*").alias("texts"), F.max("draw").alias("draw"))
    preceding_count = F.sum("texts").over(
        Window.partitionBy("language").orderBy("band")
    ) - col("texts")
    selected_df = buckets_df.withColumn("earlier", preceding_count).filter(
        col("earlier") < sample_per_class
    )
    return selected_df.groupBy("language").agg(F.max("draw"))


def _fit_pairwise_classifiers(
    labelled_df: DataFrame,
    hash_thresholds: dict[str, int],
    class_pairs: list,
    sample_per_class: int,
) -> np.ndarray:
    """Fit one weight row per class pair. Each class is a list of languages that split its sample quota evenly."""
    weights = np.zeros((len(class_pairs), (1 << _FEATURE_BITS) + 1), np.float32)
    if not class_pairs:
        return weights
    spark = labelled_df.sparkSession
    thresholds_table = pa.table(
        {"language": list(hash_thresholds), "last_draw": list(hash_thresholds.values())}
    )
    assignments = [
        {
            "language": language,
            "duel": pair_id,
            "sign": sign,
            "quota": max(1, sample_per_class // len(languages)),
        }
        for pair_id, pair in enumerate(class_pairs)
        for sign, languages in zip((1, -1), pair)
        for language in languages
    ]
    examples_df = (
        labelled_df.join(broadcast(spark.createDataFrame(thresholds_table)), "language")
        .filter("draw <= last_draw")
        .groupBy("language", "draw")
        .agg(F.min("text").alias("text"))
        .withColumn(
            "turn", row_number().over(Window.partitionBy("language").orderBy("draw"))
        )
        .join(
            broadcast(spark.createDataFrame(pa.Table.from_pylist(assignments))),
            "language",
        )
        .filter("turn <= quota")
    )
    for pair_id, weight_bytes in (
        examples_df.groupBy("duel")
        .applyInArrow(_fit_binary_classifier, "duel long, weights binary")
        .collect()
    ):
        weights[pair_id] = np.frombuffer(weight_bytes, np.float32)
    return weights


def _fit_binary_classifier(examples: pa.Table) -> pa.Table:
    full_texts = examples.sort_by(
        [("language", "ascending"), ("turn", "ascending")]
    ).select(["text", "sign"])
    excerpts = full_texts.set_column(
        0,
        full_texts.field(0),
        pc.utf8_slice_codeunits(full_texts["text"], 0, _EXCERPT_CHARS),
    )
    training_set = pa.concat_tables([full_texts, excerpts])
    features = np.empty((len(training_set), (1 << _FEATURE_BITS) + 1), np.float32)
    offset = 0
    for chunk in iter_chunks(training_set.to_batches(), "text", max_rows=_ROWS_AT_ONCE):
        features[offset : offset + len(chunk)] = extract_text_features(chunk["text"])
        offset += len(chunk)
    return pa.table(
        {
            "duel": examples["duel"][:1],
            "weights": [fit_svm(features, training_set["sign"].to_numpy()).tobytes()],
        }
    )
