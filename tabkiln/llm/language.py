"""Two-stage language identification: predict the language family, then the language within that family.

Both stages use one-versus-one linear support vector machines (SVMs) over hashed byte n-grams of the words. An SVM
trained on just two related languages can focus on the few features that distinguish them.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Callable, Collection, Iterator, Mapping
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col

from tabkiln.functions import sql
from tabkiln.llm.arrays import (
    CHUNK_BYTES,
    slice_by_bytes,
    framed_bytes,
    letter_byte_mask,
    counts_to_offsets,
    pack_bytes_at,
)
from tabkiln.llm.calibration import Calibration
from tabkiln.llm.frames import (
    map_texts,
    sample_per_label,
    text_expr,
    unused_column_name,
    with_fields,
)
from tabkiln.llm.svm import Example, OneVersusOne, train_svm
from tabkiln.primitives.batches import local_table, to_matrix
from tabkiln.runtime import DEFAULT_SEED, materialize

UNDETERMINED = "und"

FEATURE_BITS = 14
FEATURES = 2**FEATURE_BITS
NGRAM_MASKS = np.array([[0xFFFF], [0xFFFFFF], [0xFFFFFFFF]], np.uint32)
FIBONACCI_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
ROWS_PER_MATRIX = 128

# Augment each sampled text with excerpts of these word counts, since short texts are the hardest to classify.
EXCERPT_WORDS = (2, 5, 20)
MAX_LANGUAGES = 256
MAX_SVMS = 4096


def ngram_vectors(texts: pa.Array) -> np.ndarray:
    """Return the square roots of the relative frequencies of each text's hashed 2-, 3- and 4-byte n-grams.

    A text with no letters gets a zero vector.
    """
    data, offsets = framed_bytes(pc.utf8_lower(texts))
    letters = data * letter_byte_mask(data)
    vectors = np.zeros((len(texts), FEATURES), np.float32)
    for vector, text in zip(vectors, np.split(letters, offsets[1:-1])):
        for start in range(0, len(text), CHUNK_BYTES):
            chunk = text[start : start + CHUNK_BYTES + 3]
            windows = pack_bytes_at(
                chunk, np.flatnonzero(chunk[1 : CHUNK_BYTES + 1] > 0), 4
            )
            ngram_hashes = (
                windows & NGRAM_MASKS
            ) * FIBONACCI_HASH_MULTIPLIER >> 32 - FEATURE_BITS
            vector += np.bincount(ngram_hashes.ravel(), minlength=FEATURES).astype(
                np.float32
            )
    vectors /= np.maximum(vectors.sum(axis=1, keepdims=True), 1)
    return np.sqrt(vectors, out=vectors)


@dataclass(frozen=True)
class LanguageIdentifier:
    """Trains a `LanguageModel` on a uniform sample of `sample_size` distinct texts per language, one task per SVM.

    `families` maps each language to a family name; an unmapped language forms its own family. If `families` is None,
    the L languages are clustered into about sqrt(L) families by n-gram similarity. Rows with a null language or no
    letters are ignored. `cost` is the SVM penalty parameter C, which trades training error against margin width.
    """

    families: Mapping[str, str] | None = None
    sample_size: int = 800
    cost: float = 2.0
    seed: int = DEFAULT_SEED
    text_col: str = "text"
    language_col: str = "lang"

    def fit(self, documents: DataFrame) -> LanguageModel:
        label_expr = f"CAST({sql.ident(self.language_col)} AS STRING) AS label"
        labelled = documents.selectExpr(
            label_expr, f"{text_expr(self.text_col)} AS item"
        ).filter(col("item").rlike(r"\p{L}"))
        sample = sample_per_label(labelled, self.sample_size, self.seed).repartition(
            "label", "rank"
        )
        schema = "label string, rank int, features array<int>, values array<float>"
        examples = materialize(sample.mapInArrow(_build_training_examples, schema))

        languages = [
            row.label
            for row in examples.select("label")
            .distinct()
            .limit(MAX_LANGUAGES + 1)
            .collect()
        ]
        if len(languages) > MAX_LANGUAGES:
            raise ValueError(
                f"Column {self.language_col} has more than {MAX_LANGUAGES} languages"
            )
        families = self._families(sorted(languages), examples)
        class_sets = [
            families,
            *([[language] for language in family] for family in families),
        ]
        pairs_by_classifier = [list(combinations(classes, 2)) for classes in class_sets]
        svm_weights = self._train(
            examples, [pair for pairs in pairs_by_classifier for pair in pairs]
        )
        weights_by_classifier = np.split(
            svm_weights, np.cumsum(list(map(len, pairs_by_classifier)))[:-1]
        )
        between, *within = (
            OneVersusOne(len(classes), weights)
            for classes, weights in zip(class_sets, weights_by_classifier)
        )
        return LanguageModel(families, between, within, self.text_col)

    def _families(self, languages: list[str], examples: DataFrame) -> list[list[str]]:
        if self.families is not None:
            languages_by_family = defaultdict(list)
            for language in languages:
                languages_by_family[self.families.get(language, (language,))].append(
                    language
                )
            return list(languages_by_family.values())
        centroids = (
            examples.groupBy("label")
            .applyInArrow(_compute_centroid, "label string, centre array<double>")
            .toArrow()
        )
        clusters = _cluster_centroids(
            to_matrix(centroids.sort_by("label")["centre"], FEATURES)
        )
        return [[languages[member] for member in cluster] for cluster in clusters]

    def _train(
        self, examples: DataFrame, pairs: list[tuple[list[str], list[str]]]
    ) -> np.ndarray:
        """Train a calibrated SVM for each pair of language sets, splitting `sample_size` evenly within each set."""
        if len(pairs) > MAX_SVMS:
            raise ValueError(
                f"The families call for {len(pairs)} machines; make them more even in size"
            )
        assignments = [
            (svm_id, language, side, math.ceil(self.sample_size / len(languages)))
            for svm_id, pair in enumerate(pairs)
            for languages, side in zip(pair, (1, -1))
            for language in languages
        ]
        assignments_df = local_table(
            examples.sparkSession,
            assignments,
            "machine int, label string, side int, quota int",
        )
        cost, seed = self.cost, self.seed

        def train(rows: pa.Table) -> pa.Table:
            return pa.table(
                {
                    "machine": rows["machine"][:1],
                    "weights": [_train_calibrated_svm(rows, cost, seed)],
                }
            )

        training_rows = examples.join(broadcast(assignments_df), "label").filter(
            "rank <= quota"
        )
        trained = (
            training_rows.groupBy("machine")
            .applyInArrow(train, "machine int, weights array<float>")
            .toArrow()
        )
        return to_matrix(trained.sort_by("machine")["weights"], FEATURES + 1)


@dataclass(frozen=True)
class LanguageModel:
    """Fitted language identifier. `between` predicts the family, and `within` has a language classifier per family."""

    families: list[list[str]]
    between: OneVersusOne
    within: list[OneVersusOne]
    text_col: str

    def transform(self, documents: DataFrame) -> DataFrame:
        """Add the predicted `language` and its `language_score`, P(family) * P(language | family).

        Texts are never truncated. The result is 'und' with score 0 if the text is null or has no letters, or if the
        model has no languages. Ties go to the name that sorts first. Predictions depend only on the text, so duplicate
        rows get the same result and no shuffle is needed. Other columns pass through; empty input gives empty output.
        """
        return with_fields(documents, self._verdict(documents))

    def keep(
        self,
        documents: DataFrame,
        min_score: float = 0.65,
        languages: Collection[str] | None = None,
    ) -> DataFrame:
        """Filter to documents in `languages` (default: all trained languages) that score at least `min_score`."""
        allowed_languages = [
            name
            for family in self.families
            for name in family
            if languages is None or name in languages
        ]
        temp_col = unused_column_name(documents)
        is_accepted = col(temp_col)["language"].isin(allowed_languages) & (
            col(temp_col)["language_score"] >= min_score
        )
        return (
            documents.withColumn(temp_col, self._verdict(documents))
            .filter(is_accepted)
            .drop(temp_col)
        )

    def _verdict(self, documents: DataFrame) -> Column:
        families = self.families
        weights = [classifier.machines for classifier in (self.between, *self.within)]
        broadcast_weights = documents.sparkSession.sparkContext.broadcast(weights)

        def make_predict_fn() -> Callable[[pa.Array], pa.Array]:
            classifiers = list(
                map(
                    OneVersusOne,
                    map(len, [families, *families]),
                    broadcast_weights.value,
                )
            )
            return lambda texts: pa.concat_arrays(
                [
                    _identify_languages(texts[rows], families, *classifiers)
                    for rows in slice_by_bytes(texts, max_rows=ROWS_PER_MATRIX)
                ]
            )

        return map_texts(
            self.text_col,
            make_predict_fn,
            "struct<language: string, language_score: double>",
        )


def _identify_languages(
    texts: pa.Array,
    families: list[list[str]],
    between: OneVersusOne,
    *within: OneVersusOne,
) -> pa.Array:
    languages = np.full(len(texts), UNDETERMINED, object)
    scores = np.zeros(len(texts))
    if families:
        vectors = ngram_vectors(texts).astype(float)
        family_ids, family_probs = between.decide(vectors)
        family_ids[~vectors.any(axis=1)] = -1
        for family_id in np.unique(family_ids[family_ids >= 0]):
            rows = family_ids == family_id
            language_ids, language_probs = within[family_id].decide(vectors[rows])
            languages[rows], scores[rows] = (
                np.array(families[family_id], object)[language_ids],
                family_probs[rows] * language_probs,
            )
    return pa.StructArray.from_arrays(
        [pa.array(languages, pa.string()), scores], ["language", "language_score"]
    )


def _build_training_examples(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield sparse feature vectors for the sampled texts and for excerpts taken at different offsets."""
    for input_batch in batches:
        for rows in slice_by_bytes(input_batch["item"], max_rows=ROWS_PER_MATRIX):
            batch = input_batch[rows]
            tokenized = [text.split() for text in batch["item"].to_pylist()]
            parts = len(EXCERPT_WORDS) + 1
            excerpts = (
                pa.array(
                    [
                        " ".join(words[len(words) * i // parts :][:length])
                        for words in tokenized
                    ]
                )
                for i, length in enumerate(EXCERPT_WORDS, 1)
            )
            for vectors in map(ngram_vectors, [batch["item"], *excerpts]):
                counts, nonzero_indices = np.count_nonzero(
                    vectors, axis=1
                ), np.flatnonzero(vectors > 0)
                parts = (nonzero_indices % FEATURES).astype(np.int32), vectors.take(
                    nonzero_indices
                )
                features, values = (
                    pa.ListArray.from_arrays(
                        counts_to_offsets(counts).astype(np.int32), x
                    )
                    for x in parts
                )
                columns = {
                    "label": batch["label"],
                    "rank": batch["rank"],
                    "features": features,
                    "values": values,
                }
                yield pa.record_batch(columns).filter(counts > 0)


def _compute_centroid(rows: pa.Table) -> pa.Table:
    features, values = (
        rows[name].combine_chunks().flatten().to_numpy()
        for name in ("features", "values")
    )
    total = np.bincount(features, values, FEATURES)
    return pa.table(
        {"label": rows["label"][:1], "centre": [total / np.linalg.norm(total)]}
    )


def _cluster_centroids(centroids: np.ndarray) -> list[list[int]]:
    """Group n centroids into about sqrt(n) clusters using average-linkage clustering on cosine similarity."""
    clusters = [[member] for member in range(len(centroids))]
    similarities = centroids @ centroids.T
    while len(clusters) > math.ceil(math.sqrt(len(centroids))):
        member_weights = np.array(
            [
                np.bincount(cluster, minlength=len(centroids)) / len(cluster)
                for cluster in clusters
            ]
        )
        linkage_scores = np.triu(
            member_weights @ similarities @ member_weights.T + 1, 1
        )
        i, j = divmod(int(linkage_scores.argmax()), len(clusters))
        clusters[i] = sorted(clusters[i] + clusters.pop(j))
    return clusters


def _train_calibrated_svm(rows: pa.Table, cost: float, seed: int) -> np.ndarray:
    """Train an SVM and scale its weights to output log-odds, calibrating with a preliminary SVM on a 25% holdout."""
    examples = [
        (
            rank,
            Example(
                features.values.to_numpy().astype(np.intp),
                values.values.to_numpy().astype(float),
                side,
            ),
        )
        for rank, side, features, values in zip(
            rows["rank"].to_pylist(),
            rows["side"].to_pylist(),
            rows["features"],
            rows["values"],
        )
    ]
    # Sort so the result is deterministic regardless of input row order.
    examples.sort(
        key=lambda ranked: (ranked[0], ranked[1].side, ranked[1].features.tobytes())
    )
    train_set, holdout_set = (
        [example for rank, example in examples if (rank % 4 == 0) == is_holdout]
        for is_holdout in (False, True)
    )
    weights = train_svm(train_set, FEATURES, cost, seed)
    calibration_set = (
        holdout_set
        if len({example.side for example in holdout_set}) == 2
        else train_set
    )
    margins = np.array(
        [
            [side * (weights.take(features) @ values + weights[-1])]
            for features, values, side in calibration_set
        ]
    )
    # Mirror the margins across both classes so calibration preserves the SVM's decision boundary.
    calibration = Calibration.fit(
        np.vstack([margins, -margins]), np.repeat([1, 0], len(margins))
    )
    return (
        max(calibration.slopes[0], 0)
        * train_svm(train_set + holdout_set, FEATURES, cost, seed)
    ).astype(np.float32)
