import pytest

from tabkiln.llm.line_dedup import LineDeduplicator
from tests.llm.corpus import (
    BLANK_TEXTS,
    TextGenerator,
    documents,
    edit_distance,
    collect_checked_rows,
    words_of,
)


def brute_force_line_dedup(texts, deduplicator):
    seen, results = set(), []

    def is_near_duplicate(tokens, other):
        meets_min_tokens = min(len(tokens), len(other)) >= deduplicator.min_tokens
        similar_length = abs(len(tokens) - len(other)) <= deduplicator.max_edits
        return (
            meets_min_tokens
            and similar_length
            and edit_distance(tokens, other) <= deduplicator.max_edits
        )

    for text in texts:
        retained_lines = []
        exact_lines = []
        near_lines = []
        for line_number, line in enumerate((text or "").split("\n")):
            tokens = tuple(
                words_of(line)
                if deduplicator.unit == "word"
                else "".join(words_of(line))
            )
            if tokens and tokens in seen:
                exact_lines.append(line_number)
            elif any(is_near_duplicate(tokens, other) for other in seen):
                near_lines.append(line_number)
            else:
                retained_lines.append(line)
            seen.add(tokens)
        results.append((text and "\n".join(retained_lines), exact_lines, near_lines))
    return results


def make_colliding_texts():
    """Generate texts from a tiny vocabulary, so lines often share a deletion variant without being near duplicates."""
    generator = TextGenerator(2, "abé", vocabulary=5)
    base_lines = [generator.words(length) for length in (0, 1, 4, 5, 6, 7, 8, 8, 12)]

    def make_line():
        return generator.rng.choice([" ", "  "]).join(
            generator.edited(
                generator.rng.choice(base_lines), generator.rng.randint(0, 3)
            )
        )

    return [
        *BLANK_TEXTS,
        *(
            generator.rng.choice(["\n", "\r\n"]).join(make_line() for _ in range(6))
            for _ in range(50)
        ),
    ]


def cleaned(deduplicator, docs_df):
    return [
        (row.text, row.exact_lines, row.near_lines)
        for row in collect_checked_rows(deduplicator.clean(docs_df))
    ]


@pytest.mark.parametrize(
    "settings", [LineDeduplicator(), LineDeduplicator(2, "character", 10)], ids=str
)
def test_line_dedup_matches_brute_force(spark, settings):
    texts = make_colliding_texts()
    expected = brute_force_line_dedup(texts, settings)
    assert any(near_lines for *_, near_lines in expected)
    assert cleaned(settings, documents(spark, enumerate(texts))) == expected


def test_two_word_edits_with_broadcast_disabled(spark, no_broadcast):
    texts = make_colliding_texts()
    deduplicator = LineDeduplicator(max_edits=2, min_tokens=5)
    assert cleaned(
        deduplicator, documents(spark, enumerate(texts))
    ) == brute_force_line_dedup(texts, deduplicator)


def test_handles_templated_lines_large_documents_and_duplicate_or_null_ids(spark):
    long_line = "la " * 30_000
    many_lines = "\n".join(f"line {number}" for number in range(20_000))
    rows = [
        (number, f"posted by user{number} on the first of May")
        for number in range(10, 2000)
    ]
    rows += [
        (1, long_line),
        (2, long_line + "la"),
        (3, many_lines),
        (4, many_lines + "\nend"),
        (5, "twice"),
        (5, "twice"),
        (None, "twice\nx"),
    ]
    rows += [(6, None), (7, " \n"), (8, "twice\n\n")]
    docs_df = documents(spark, rows)
    deduped_df = LineDeduplicator().deduplicate(docs_df)
    expected = [
        (1, long_line),
        (3, many_lines),
        (4, "end"),
        *[(5, "twice")] * 2,
        (6, None),
        (7, " \n"),
        rows[0],
        (None, "x"),
    ]
    assert (
        deduped_df.columns == docs_df.columns
        and [row[:2] for row in collect_checked_rows(deduped_df)] == expected
    )


def test_heavily_duplicated_row_is_compared_only_once(spark):
    docs_df = spark.range(200_000).selectExpr(
        "id % 2 AS doc_id", "concat('one two three four five ', id % 2) AS text"
    )
    assert LineDeduplicator().deduplicate(docs_df).groupBy(
        "doc_id"
    ).count().collect() == [(0, 100_000)]


def test_clean_overwrites_existing_output_columns(spark):
    deduplicator = LineDeduplicator(max_edits=0)
    docs_df = documents(spark, [(1, "a\nb\na")]).selectExpr(
        "*", "array(0) AS exact_lines", "array(1) AS near_lines"
    )
    assert cleaned(deduplicator, docs_df) == [("a\nb", [2], [])]


def test_empty_input(spark):
    assert cleaned(LineDeduplicator(), documents(spark, [])) == []
