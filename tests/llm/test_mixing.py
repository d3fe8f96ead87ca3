import math
import random
from collections import Counter

import pytest

from tabkiln.llm.mixing import SourceMixer
from tabkiln.llm.queries import cyclic_source_weights
from tests.llm.corpus import documents, collect_checked_rows, words_of

SCHEMA = "doc_id bigint, text string, source string"


def expected_source_targets(sizes, weights, budget, max_repeats):
    """Allocate the word budget by weight, capping sources at their repeat limit and redistributing the excess."""
    targets, uncapped = dict.fromkeys(sizes, 0), {
        source for source in sizes if weights.get(source)
    }
    while uncapped:
        words_per_weight = (budget - sum(targets.values())) / sum(
            weights[source] for source in uncapped
        )
        capped = {
            source
            for source in uncapped
            if words_per_weight * weights[source] > max_repeats * sizes[source]
        }
        if not capped:
            return targets | {
                source: words_per_weight * weights[source] for source in uncapped
            }
        targets |= {source: max_repeats * sizes[source] for source in capped}
        uncapped -= capped
    return targets


@pytest.fixture(scope="module")
def skewed(spark):
    rng = random.Random(0)
    sources = (
        ["hot"] * 700 + ["mid"] * 150 + [None] * 60 + ["tiny"] * 5 + ["unwanted"] * 20
    )
    rows = [
        (doc_id, "w " * int(rng.paretovariate(1.5) * 10), source)
        for doc_id, source in enumerate(sources)
    ]
    return documents(
        spark,
        [*rows, (1000, None, "blank"), (1001, " \n", "mid"), (None, "a\tb", "mid")],
        SCHEMA,
    )


@pytest.mark.parametrize("share", [0.3, 1.0, 50.0])
def test_allocation_matches_source_targets_and_sampling_rates(skewed, share):
    weights = {"hot": 1, "mid": 2, None: 1.5, "tiny": 4, "blank": 3, "absent": 9}
    rows = collect_checked_rows(SourceMixer(weights, share).allocate(skewed))
    sizes, allocated_words = Counter(), Counter()
    for row in rows:
        sizes[row.source] += len(words_of(row.text))
        allocated_words[row.source] += len(words_of(row.text)) * row.copies
    targets = expected_source_targets(sizes, weights, share * sizes.total(), 3)
    for row in rows:
        sampling_rate = targets[row.source] / (sizes[row.source] or 1)
        assert (
            row.n_words == len(words_of(row.text))
            and row.source_words == sizes[row.source]
        )
        assert row.target_words == pytest.approx(targets[row.source])
        assert math.floor(sampling_rate) <= row.copies <= math.ceil(sampling_rate)
    for source, target in targets.items():
        assert abs(allocated_words[source] - target) <= max(
            row.n_words for row in rows if row.source == source
        )


def test_mix_matches_allocation_after_repartitioning(skewed, no_broadcast):
    mixer = SourceMixer(cyclic_source_weights(skewed))
    allocated = {
        (row.doc_id, copy + 1)
        for row in collect_checked_rows(mixer.allocate(skewed))
        for copy in range(row.copies)
    }
    emitted = [
        (row.doc_id, row["copy"])
        for row in collect_checked_rows(mixer.mix(skewed.repartition(5)))
    ]
    assert len(emitted) == len(allocated) and set(emitted) == allocated


def test_cyclic_weights_are_assigned_in_code_point_order(spark):
    docs_df = documents(
        spark, [(1, "x", source) for source in ["b", None, "B", "é", "a", "b"]], SCHEMA
    )
    assert dict(cyclic_source_weights(docs_df).collect()) == {
        "B": 1,
        "a": 2,
        "b": 3,
        "é": 1,
        None: 2,
    }


def test_handles_duplicate_rows_long_texts_and_empty_input(spark):
    mixer = SourceMixer({"a": 1, "b": 1})
    rows = [
        (1, "x " * 100_000, "a"),
        (1, "x " * 100_000, "a"),
        (2, "y " * 600_000, "b"),
    ]
    allocated = collect_checked_rows(mixer.allocate(documents(spark, rows, SCHEMA)))
    assert [(row.target_words, row.copies) for row in allocated[:2]] == [
        (400_000, 2)
    ] * 2
    assert mixer.mix(documents(spark, [], SCHEMA)).collect() == []
