"""Test executor-side kernels against reference implementations on generated input."""

import re
from itertools import combinations

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tabkiln.llm import edits
from tabkiln.llm.arrays import (
    balanced_slices,
    characters,
    counts_to_offsets,
    plain_words,
    mix64,
    spaced_words,
)
from tabkiln.llm.calibration import Calibration, sigmoid
from tabkiln.llm.deletions import RollingHashes
from tabkiln.llm.svm import Example, OneVersusOne, train_svm
from tests.llm.corpus import edit_distance, words_of

TEXTS = st.lists(
    st.text("abAB1é漢𝒳 \t\n\x0b\x00\x85.’", max_size=40), min_size=1, max_size=5
)
TOKENS = st.lists(st.integers(1, 3), max_size=9)
thorough = settings(max_examples=300, deadline=None, derandomize=True)


@thorough
@given(TEXTS)
def test_tokenizers_match_regex_reference_and_hash_without_collisions(texts):
    references = {
        spaced_words: words_of,
        plain_words: lambda text: re.findall(r"[^\W_]+", text.lower()),
        characters: lambda text: list("".join(words_of(text))),
    }
    for tokenize, reference in references.items():
        tokens, expected = tokenize(pa.array(["skipped", *texts])[1:]), list(
            map(reference, texts)
        )
        decoded = [token.decode() for token in tokens.spellings().to_pylist()]
        assert tokens.counts.tolist() == list(map(len, expected)) and decoded == sum(
            expected, []
        )
        assert (
            len(set(decoded))
            == len(set(tokens.hashes()))
            == len(set(zip(decoded, tokens.hashes())))
        )


def test_slices_are_balanced_by_size():
    slices = balanced_slices(
        np.array([4, 4, 4, 50, 0, 0, 0, 0, 9]), limit=10, max_rows=3
    )
    assert [(part.start, part.stop) for part in slices] == [
        (0, 2),
        (2, 3),
        (3, 4),
        (4, 7),
        (7, 9),
    ]


@thorough
@given(TOKENS, TOKENS)
def test_edit_distances_match_dynamic_programming_reference(left, right):
    assert edits.edit_distance(np.array(left), np.array(right)) == edit_distance(
        left, right
    )
    if left:
        distance, start, end = edits.closest_passage(left, right, len(left))
        assert (
            distance
            == edit_distance(left, right, anywhere=True)
            == edit_distance(left, right[start:end])
        )
        assert edits.closest_passage(left, right, distance - 1) is None


@thorough
@given(TOKENS, TOKENS, st.integers(0, 3))
def test_near_duplicates_share_a_segment_and_deletion_variants_are_complete(
    left, right, max_edits
):
    sequences = [[1] * (max_edits + 1) + left, right + [1] * (max_edits + 1)]
    hashes = RollingHashes(
        mix64(np.array(sum(sequences, []), np.uint64)),
        counts_to_offsets(list(map(len, sequences))),
        max_edits,
    )
    left_segments, right_segments = map(set, hashes.segments(np.array([True, True])))
    assert left_segments & right_segments or edit_distance(*sequences) > max_edits

    keyed_variants = [
        (tuple(np.delete(sequences[seq_index], gaps + np.arange(len(gaps)))), key)
        for level in hashes.variants()
        for seq_index, key, gaps in zip(*level)
    ]
    expected = [
        variant
        for seq in sequences
        for k in range(max_edits + 1)
        for variant in combinations(seq, len(seq) - k)
    ]
    assert sorted(variant for variant, _ in keyed_variants) == sorted(expected)
    assert (
        len(set(keyed_variants))
        == len(set(expected))
        == len({key for _, key in keyed_variants})
    )


def test_svm_converges_to_objective_minimum():
    rng = np.random.default_rng(0)
    x = rng.normal(size=(200, 6)) / 3
    labels = np.where(x[:, 0] - x[:, 1] + rng.normal(size=200) / 5 > 0.1, 1, -1)
    weights = train_svm(
        [Example(np.arange(6), row, label) for row, label in zip(x, labels)],
        6,
        cost=0.5,
        seed=0,
    )
    design = np.column_stack([x, np.ones(200)])
    gradient = weights - design.T @ (
        labels * np.maximum(1 - labels * (design @ weights), 0)
    )
    assert np.abs(gradient).max() < 0.02 * np.abs(design.T @ labels).max()


def test_pairwise_coupling_recovers_class_probability_from_consistent_odds():
    class_probs = [0.2, 0.5, 0.3]
    pairwise_weights = np.array(
        [[0.0, np.log(p_i / p_j)] for p_i, p_j in combinations(class_probs, 2)]
    )
    predictions, probabilities = OneVersusOne(3, pairwise_weights).decide(
        np.zeros((1, 1))
    )
    assert predictions.tolist() == [1] and np.allclose(probabilities, 0.5)


def test_calibration_recovers_known_sigmoid_parameters():
    rng = np.random.default_rng(0)
    scores = rng.normal(size=(20_000, 1))
    calibration = Calibration.fit(
        scores, rng.random(20_000) < sigmoid(3 * scores[:, 0] - 1)
    )
    assert np.allclose([*calibration.slopes, calibration.intercept], [3, -1], atol=0.1)
