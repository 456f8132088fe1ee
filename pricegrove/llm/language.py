"""Hierarchical language identification: predict the language family, then the language within it.

Both stages use one-vs-one voting of linear SVMs over hashed byte n-grams. A classifier trained on only two related
languages can focus on the features that distinguish them, and the second stage runs only the classifiers of the
predicted family.
"""

import math
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricegrove.llm.arrays import (
    make_translation_table,
    run_indices,
    to_binary_array,
    iter_text_blocks,
    utf8_buffers,
)
from pricegrove.llm.corpus import documents, sample_per_label, materialize_table
from pricegrove.session import MODEL_BYTES

UNDETERMINED = "und"

# Maps ISO 639-1 codes to language families. Any other label is treated as its own family.
LANGUAGE_FAMILIES = {
    code: family
    for family, codes in {
        "germanic": "af da de en fo fy is lb nb nl nn no sv",
        "romance": "ca es fr gl it la oc pt ro",
        "slavic": "be bg bs cs hr mk pl ru sk sl sr uk",
        "baltic": "lt lv",
        "celtic": "br cy ga gd",
        "indo-iranian": "bn fa gu hi mr ne pa ps ur",
        "uralic": "et fi hu",
        "turkic": "az kk ky tr tt uz",
        "semitic": "am ar he mt",
        "dravidian": "kn ml ta te",
        "austronesian": "id jv ms su tl",
    }.items()
    for code in codes.split()
}

_FEATURE_BITS = 13
_NUM_FEATURES = 1 << _FEATURE_BITS
_NGRAM_SIZES = (2, 3, 4)
_PADDING = b"   "
_TRANSLATION_TABLE = make_translation_table(
    bytes(byte for byte in range(128) if not bytes([byte]).isalpha()), lower_case=True
)
_LETTER_PATTERN = r"\p{L}"
_FAMILY_CLASSIFIER_ID = -1


@dataclass(frozen=True)
class LanguageModel:
    """The languages of each family, and the weights of the within-family and between-family classifiers.

    Each weight matrix has one row per pair of classes, in ``itertools.combinations`` order.
    """

    families: list[list[str]]
    weights: dict[int, np.ndarray]


def fit_language_model(
    labelled: DataFrame,
    examples_per_language: int = 1000,
    families: Mapping[str, str] = LANGUAGE_FAMILIES,
    cost: float = 10.0,
    id_column: str = "doc_id",
    text_column: str = "text",
    language_column: str = "lang",
) -> LanguageModel:
    """Train on the full text of at most ``examples_per_language`` documents per language.

    Each classifier is fitted in its own task, on about that many examples per class. ``cost`` is the SVM penalty C,
    which trades off training error against the margin. Rows with a null label, a null id or no letters are ignored.
    """
    spark = labelled.sparkSession
    docs = documents(labelled, id_column, text_column, lang=language_column).where(
        F.col("text").rlike(_LETTER_PATTERN)
    )
    sample = sample_per_label(docs, "lang", examples_per_language).select(
        "lang", "draw", "text"
    )
    examples = materialize_table(
        sample.mapInArrow(_vectorise, "lang string, draw int, vector binary"),
        "language-examples",
    )
    max_classifiers = MODEL_BYTES.of(spark) // (4 * _NUM_FEATURES)
    languages_by_family: dict[str, list[str]] = {}
    for (language,) in sorted(
        examples.select("lang").distinct().head(max_classifiers + 2)
    ):
        languages_by_family.setdefault(families.get(language, language), []).append(
            language
        )
    language_groups = list(languages_by_family.values())
    if (
        math.comb(len(language_groups), 2)
        + sum(math.comb(len(family), 2) for family in language_groups)
        > max_classifiers
    ):
        raise ValueError(
            f"So many languages need more than {MODEL_BYTES.key} allows; group them into families."
        )

    assignments = spark.createDataFrame(
        list(_entries(language_groups, examples_per_language)),
        "family int, pair int, sign int, lang string, quota int",
    )
    classifiers = (
        examples.join(F.broadcast(assignments), "lang")
        .where("draw <= quota")
        .groupBy("family", "pair")
        .applyInArrow(
            lambda table: _fit_linear_svm(table, cost),
            "family int, pair int, weights binary",
        )
    )
    weights: dict[int, list[np.ndarray]] = {
        family: [] for family in range(_FAMILY_CLASSIFIER_ID, len(language_groups))
    }
    for family, _, weight_bytes in sorted(classifiers.collect()):
        weights[family].append(np.frombuffer(weight_bytes, np.float32))
    return LanguageModel(
        language_groups,
        {
            family: np.reshape(rows, (-1, _NUM_FEATURES))
            for family, rows in weights.items()
        },
    )


def identify_languages(
    df: DataFrame,
    model: LanguageModel,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return ``doc_id``, ``lang_pred`` and a 0-1 ``score`` that increases with the predicted class's minimum margins.

    Predictions use the full text and no other input. Ties are broken by the larger sum of margins, then by name.
    Null texts and texts without letters get ``und`` with score 0, as do all texts if the model has no languages.
    Rows with a null id are dropped, and duplicate ids keep the row with the greatest text.
    """
    docs = documents(df, id_column, text_column).withColumn(
        "lettered", F.col("text").rlike(_LETTER_PATTERN)
    )
    predict = partial(
        _predict, model.families, df.sparkSession.sparkContext.broadcast(model.weights)
    )
    return docs.mapInArrow(predict, "doc_id long, lang_pred string, score double")


def _entries(
    families: list[list[str]], examples_per_class: int
) -> Iterator[tuple[int, int, int, str, int]]:
    """Yield the positive and negative languages of each binary classifier, with a training example quota for each."""
    classes_by_family = {_FAMILY_CLASSIFIER_ID: families} | {
        i: [[name] for name in family] for i, family in enumerate(families)
    }
    for family, classes in classes_by_family.items():
        for pair_id, class_pair in enumerate(combinations(classes, 2)):
            for sign, languages in zip((1, -1), class_pair):
                yield from (
                    (
                        family,
                        pair_id,
                        sign,
                        name,
                        math.ceil(examples_per_class / len(languages)),
                    )
                    for name in languages
                )


def _extract_features(texts: pa.Array) -> np.ndarray:
    """Return one unit vector per text: the square roots of the relative frequencies of its hashed byte n-grams."""
    # Padding marks text boundaries and prevents n-grams from spanning adjacent texts.
    data, offsets = utf8_buffers(
        pc.binary_join_element_wise(_PADDING, texts.cast(pa.binary()), _PADDING, b"")
    )
    byte_windows = np.ndarray(
        len(data),
        "<u4",
        data.tobytes().translate(_TRANSLATION_TABLE) + _PADDING,
        strides=(1,),
    ).copy()
    row_offsets = run_indices(np.diff(offsets)) << _FEATURE_BITS
    counts = np.zeros(len(texts) << _FEATURE_BITS, np.int32)
    for size in _NGRAM_SIZES:
        np.add.at(
            counts,
            row_offsets
            + ((byte_windows & (1 << 8 * size) - 1) * 0x9E3779B1 >> 32 - _FEATURE_BITS),
            np.int32(1),
        )
    totals = (len(_NGRAM_SIZES) * np.diff(offsets)).astype(np.float32)
    return np.sqrt(counts.reshape(len(texts), -1).astype(np.float32) / totals[:, None])


def _vectorise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in iter_text_blocks(batches, max_rows=64):
        vectors = _extract_features(block["text"]).astype(np.float16)
        packed = to_binary_array(vectors, np.arange(len(block) + 1) * vectors[0].nbytes)
        yield block.drop_columns("text").append_column("vector", packed)


def _fit_linear_svm(examples: pa.Table, cost: float, max_epochs: int = 200) -> pa.Table:
    """Fit a class-balanced linear SVM with squared hinge loss by dual coordinate descent (Hsieh et al., 2008)."""
    examples = examples.sort_by([("lang", "ascending"), ("draw", "ascending")])
    signs = examples["sign"].to_numpy()
    signed_features = (
        utf8_buffers(examples["vector"].combine_chunks())[0]
        .view(np.float16)
        .reshape(len(signs), -1)
        .astype(np.float32)
    )
    signed_features *= signs[:, None]
    kernel = signed_features @ signed_features.T
    kernel[np.diag_indices(len(signs))] += (
        np.where(signs > 0, np.mean(signs > 0), np.mean(signs < 0)) / cost
    )
    duals = np.zeros(len(signs), np.float32)
    rng = np.random.default_rng(0)
    for _ in range(max_epochs):
        previous_duals = duals.copy()
        for i in rng.permutation(len(signs)):
            duals[i] = max(duals[i] + (1 - kernel[i] @ duals) / kernel[i, i], 0)
        if np.abs(duals - previous_duals).max() < 1e-2:
            break
    return (
        examples.select(["family", "pair"])
        .slice(0, 1)
        .append_column("weights", [[(duals @ signed_features).tobytes()]])
    )


def _predict(
    families: list[list[str]], weights: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for block in iter_text_blocks(batches, max_rows=64):
        predictions = np.full(len(block), UNDETERMINED, object)
        scores = np.zeros(len(block))
        if families:
            vectors = _extract_features(block["text"])
            has_letters = block["lettered"].to_numpy(zero_copy_only=False)
            family_ids, family_scores = _vote_one_vs_one(
                vectors, weights.value[_FAMILY_CLASSIFIER_ID], len(families)
            )
            for family in np.unique(family_ids[has_letters]).tolist():
                mask = has_letters & (family_ids == family)
                language_ids, language_scores = _vote_one_vs_one(
                    vectors[mask], weights.value[family], len(families[family])
                )
                predictions[mask], scores[mask] = (
                    np.array(families[family], object)[language_ids],
                    family_scores[mask] * language_scores,
                )
        yield pa.record_batch(
            {
                "doc_id": block["doc_id"],
                "lang_pred": pa.array(predictions, pa.string()),
                "score": scores,
            }
        )


def _vote_one_vs_one(
    vectors: np.ndarray, weights: np.ndarray, num_classes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return, for each vector, the class with the most pairwise votes and its minimum margin mapped to [0, 1]."""
    margins = np.zeros((len(vectors), num_classes, num_classes))
    margins[:, *np.triu_indices(num_classes, 1)] = vectors @ weights.T
    margins -= margins.transpose(0, 2, 1)
    votes = (margins > 0).sum(axis=2)
    predictions = np.where(
        votes == votes.max(axis=1, keepdims=True), margins.sum(axis=2), -np.inf
    ).argmax(axis=1)
    margins[:, *np.diag_indices(num_classes)] = np.inf
    return (
        predictions,
        (1 + np.tanh(2 * margins[np.arange(len(vectors)), predictions].min(axis=1)))
        / 2,
    )
