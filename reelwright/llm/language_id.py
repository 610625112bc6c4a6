"""Nearest-centroid language identification using TF-IDF character n-gram vectors.

Each text is represented as an L2-normalized vector of hashed 1- to 3-grams. Spherical k-means fits
several centroids per language to cover different scripts, genres and lengths. A text is rejected if
it is much farther from its nearest centroid than that language's training texts of similar length.
"""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelwright.llm.arrays import sizes_to_offsets, find_run_offsets, text_slices
from reelwright.llm.columns import (
    add_arrow_columns,
    pack_rows,
    unpack_rows,
    sanitize_utf8,
)
from reelwright.llm.sampling import bounded_sample

UNDETERMINED = "und"
FEATURE_BITS = 16
N_FEATURES = 1 << FEATURE_BITS
MAX_NGRAM = 3

_TEXTS_PER_GROUP = 10
_LENGTH_CLASSES = 8
_KMEANS_STEPS = 10


@dataclass(frozen=True)
class Vectors:
    """Sparse row vectors in coordinate (COO) format. ``lengths`` holds the letter count of each text."""

    rows: np.ndarray
    features: np.ndarray
    weights: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, idf: np.ndarray | None = None) -> "Vectors":
        """Build L2-normalized vectors for up to 65,536 texts, using log-scaled term frequencies."""
        letters, rows, lengths = _extract_letters(texts)
        keys = []
        hashes = np.zeros(len(letters) + 1, np.uint32)
        for order in range(MAX_NGRAM):
            hashes = (hashes[:-1] ^ hashes[:-1] >> 15 ^ letters[order:]) * np.uint32(
                0x9E3779B1
            )
            end_rows = rows[order:]
            keys.append(
                (end_rows << FEATURE_BITS | hashes >> 32 - FEATURE_BITS)[
                    end_rows == rows[: len(end_rows)]
                ]
            )
        keys = np.sort(np.concatenate(keys))
        offsets = find_run_offsets(keys)
        rows, features = np.divmod(keys[offsets[:-1]].astype(np.int64), N_FEATURES)
        weights = (1 + np.log(np.diff(offsets))) * (1 if idf is None else idf[features])
        return cls(
            rows,
            features,
            weights / np.sqrt(np.bincount(rows, weights**2))[rows],
            lengths,
        )

    def dot(self, dense: np.ndarray) -> np.ndarray:
        """Return dot products as a matrix with one row per dense vector and one column per text."""
        return np.array(
            [
                np.bincount(
                    self.rows, self.weights * vec[self.features], len(self.lengths)
                )
                for vec in dense
            ]
        )

    def sums(self, group_ids: np.ndarray, n_groups: int) -> np.ndarray:
        """Sum rows by group into a dense matrix, excluding rows whose group id is ``n_groups``."""
        flat_indices = group_ids[self.rows] * N_FEATURES + self.features
        return np.bincount(
            flat_indices, self.weights, (n_groups + 1) * N_FEATURES
        ).reshape(-1, N_FEATURES)[:-1]


@dataclass(frozen=True)
class Language:
    """A language's L2-normalized centroids and its expected cosine similarity by text length."""

    name: str
    centroids: np.ndarray
    lengths: np.ndarray
    usual_cosines: np.ndarray


@dataclass(frozen=True)
class LanguageModel:
    idf: np.ndarray
    languages: tuple[Language, ...]

    def predict(self, texts: pa.Array, min_closeness: float) -> list[np.ndarray]:
        vectors = Vectors.of(texts, self.idf)
        predictions = np.full(len(texts), UNDETERMINED, object)
        best = np.full(len(texts), -1.0)
        expected = np.zeros(len(texts))
        for language in self.languages:
            cosines = vectors.dot(language.centroids).max(axis=0)
            is_closer = (cosines > best) & (vectors.lengths > 0)
            predictions[is_closer], best[is_closer] = language.name, cosines[is_closer]
            expected[is_closer] = np.interp(
                vectors.lengths[is_closer], language.lengths, language.usual_cosines
            )
        scores = best.clip(0, 1)
        return [
            predictions,
            scores,
            (vectors.lengths == 0) | (scores < min_closeness * expected),
        ]


def fit_language_model(
    docs: DataFrame,
    *,
    centroids: int = 4,
    max_documents: int = 2000,
    broadcast_bytes: int = 1 << 30,
    text_col: str = "text",
    lang_col: str = "lang",
) -> LanguageModel:
    """Fit a model on documents that have a language label and at least one letter.

    Document frequencies and per-language mean vectors are computed over all such documents. Each
    language is then clustered in a single task, fitting up to ``centroids`` centroids on at most
    ``max_documents`` distinct texts. Texts closer to another language's mean are treated as
    mislabelled and excluded from clustering. Each centroid takes 256 KiB, and their total size must
    fit in ``broadcast_bytes``.
    """
    labelled = docs.select(
        F.col(lang_col).cast("string").alias("lang"),
        sanitize_utf8(text_col).alias("text"),
    )
    labelled = labelled.filter(F.isnotnull("lang") & F.col("text").rlike(r"\p{L}"))
    max_languages = broadcast_bytes // (4 * N_FEATURES * centroids)
    lang_counts = sorted(labelled.groupBy("lang").count().take(max_languages + 1))
    if len(lang_counts) > max_languages:
        raise ValueError(
            f"{lang_col} has over {max_languages} values, so raise broadcast_bytes or lower centroids"
        )
    names = [name for name, _ in lang_counts]

    feature_counts = labelled.mapInArrow(
        partial(_count_features, names), "cell bigint, n_docs bigint, weight double"
    )
    totals = (
        feature_counts.groupBy("cell").agg(F.sum("n_docs"), F.sum("weight")).toArrow()
    )
    flat_indices, n_docs, weights = (column.to_numpy() for column in totals.columns)
    doc_frequencies = np.bincount(flat_indices % N_FEATURES, n_docs, N_FEATURES)
    idf = 1 + np.log(
        (1 + sum(count for _, count in lang_counts)) / (1 + doc_frequencies)
    )
    means = _l2_normalize(
        np.bincount(flat_indices, weights, len(names) * N_FEATURES).reshape(
            -1, N_FEATURES
        )
        * idf
    )

    sample = bounded_sample(labelled, max_documents, per="lang")
    schema = "name string, centroids array<float>, lengths array<double>, usual_cosines array<double>"
    fitted = sample.groupBy("lang").applyInArrow(
        lambda tbl: _fit_centroids(tbl, names, means, idf, centroids), schema
    )
    languages = []
    for name, *list_fields in zip(*fitted.toArrow().sort_by("name").columns):
        flat_centroids, *curve = (np.array(field.values) for field in list_fields)
        languages.append(
            Language(name.as_py(), flat_centroids.reshape(-1, N_FEATURES), *curve)
        )
    return LanguageModel(idf, tuple(languages))


def identify_languages(
    docs: DataFrame,
    model: LanguageModel,
    *,
    min_closeness: float = 0.5,
    text_col: str = "text",
) -> DataFrame:
    """Add ``lang_pred``, ``score`` (cosine similarity) and ``rejected``, based only on the full text.

    A text is rejected if its score is below ``min_closeness`` times the expected similarity. Rejected
    texts are still assigned their nearest language, with ties broken by name order. Null texts and
    texts without letters are labelled ``und``, score 0 and are rejected. A model with no languages
    labels every text ``und`` but rejects only those that are null or have no letters.
    """

    def predict(batches: Iterator[pa.Array]) -> Iterator[list]:
        return (model.predict(texts, min_closeness) for texts in text_slices(batches))

    return add_arrow_columns(
        docs,
        [sanitize_utf8(text_col)],
        "lang_pred string, score double, rejected boolean",
        predict,
    )


def keep_known_languages(
    docs: DataFrame, model: LanguageModel, *, text_col: str = "text", **options
) -> DataFrame:
    """Filter out documents rejected by ``identify_languages`` and return the rest unchanged."""
    predictions = identify_languages(
        pack_rows(docs, F.col(text_col).alias("text")), model, **options
    )
    return unpack_rows(predictions.filter(~F.col("rejected")), docs)


def _extract_letters(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Normalize texts to lowercase letters and marks, with a single space around each word.

    Return the code points, their row indices and the letter count per row.
    """
    padded = [f" {text} " for text in pc.fill_null(texts, "").to_numpy(False)]
    code_points = np.frombuffer("".join(padded).encode("utf-32-le"), np.uint32)
    sizes = [len(text) for text in padded]
    char_counts = np.bincount(code_points)
    char_map = np.full(len(char_counts), ord(" "), np.uint32)
    is_letter = np.zeros(len(char_counts), bool)
    for character in regex.findall(
        r"[\p{L}\p{M}]", "".join(map(chr, np.flatnonzero(char_counts)))
    ):
        char_map[ord(character)], is_letter[ord(character)] = (
            ord(character.lower()[0]),
            character.isalpha(),
        )
    letters = char_map[code_points]
    starts = sizes_to_offsets(sizes)[:-1]
    keep_mask = letters != ord(" ")
    keep_mask[1:] |= keep_mask[:-1].copy()
    keep_mask[starts] = True
    rows = np.repeat(np.arange(len(padded), dtype=np.uint32), sizes)
    return (
        letters[keep_mask],
        rows[keep_mask],
        np.add.reduceat(is_letter[code_points], starts, dtype=np.int64),
    )


def _count_features(
    names: list[str], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Aggregate document counts and total weights by language and feature within a partition."""
    totals = defaultdict(lambda: np.zeros((2, N_FEATURES)))
    for batch in batches:
        for name in batch["lang"].unique():
            for texts in text_slices(
                [batch["text"].filter(pc.equal(batch["lang"], name))]
            ):
                vectors = Vectors.of(texts)
                totals[name.as_py()] += [
                    np.bincount(vectors.features, w, N_FEATURES)
                    for w in (None, vectors.weights)
                ]
    for name, (n_docs, weights) in totals.items():
        seen = np.flatnonzero(n_docs)
        flat_indices = names.index(name) * N_FEATURES + seen
        yield pa.record_batch(
            {
                "cell": flat_indices,
                "n_docs": n_docs[seen].astype(np.int64),
                "weight": weights[seen],
            }
        )


def _fit_centroids(
    sample: pa.Table, names: list[str], means: np.ndarray, idf: np.ndarray, max_k: int
) -> pa.Table:
    name = sample["lang"][0].as_py()
    chunks = [
        Vectors.of(texts, idf) for texts in text_slices(sample["text"].sort().chunks)
    ]
    lengths = np.concatenate([chunk.lengths for chunk in chunks])
    splits = sizes_to_offsets([len(chunk.lengths) for chunk in chunks])[1:-1]

    def dot(dense: np.ndarray) -> np.ndarray:
        return np.hstack([chunk.dot(dense) for chunk in chunks])

    inliers = np.flatnonzero(dot(means).argmax(axis=0) == names.index(name))
    inliers = inliers if len(inliers) else np.arange(len(lengths))
    inliers = inliers[np.argsort(lengths[inliers], kind="stable")]
    n_groups = max(1, len(inliers) // _TEXTS_PER_GROUP)

    # Initialize clusters by binning on text length. Excluded texts get the sentinel id n_clusters.
    n_clusters = min(max_k, n_groups)
    cluster_ids = np.full(len(lengths), n_clusters)
    assignments = np.arange(len(inliers)) * n_clusters // len(inliers)
    for _ in range(_KMEANS_STEPS):
        cluster_ids[inliers] = assignments
        sums = sum(
            chunk.sums(ids, n_clusters)
            for chunk, ids in zip(chunks, np.split(cluster_ids, splits))
        )
        assignments = dot(_l2_normalize(sums)).argmax(axis=0)[inliers]
        if np.array_equal(assignments, cluster_ids[inliers]):
            break

    # Use leave-one-out similarity: including a text in its own centroid inflates its score relative to unseen texts.
    products = dot(sums)
    is_member = cluster_ids == np.arange(n_clusters)[:, None]
    squared_norms = (sums**2).sum(axis=1, keepdims=True) - is_member * (
        2 * products - 1
    )
    cosines = ((products - is_member) / np.sqrt(np.maximum(squared_norms, 1))).max(
        axis=0
    )
    length_bins = np.array_split(inliers, min(_LENGTH_CLASSES, n_groups))
    # Anchor the curve at zero, since a few letters are not enough to rule out any language.
    curve = {"lengths": lengths, "usual_cosines": cosines}
    curve = {
        key: [[0.0, *(np.median(values[indices]) for indices in length_bins)]]
        for key, values in curve.items()
    }
    return pa.table(
        {
            "name": [name],
            "centroids": [_l2_normalize(sums[sums.any(axis=1)]).ravel()],
            **curve,
        }
    )


def _l2_normalize(dense: np.ndarray) -> np.ndarray:
    return (
        dense / np.maximum(np.linalg.norm(dense, axis=1, keepdims=True), 1e-12)
    ).astype(np.float32)
