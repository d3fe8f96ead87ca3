"""Small synthetic corpora and reference implementations for testing the operators."""

import random
import re

from pyspark.sql.functions import lit

from tabkiln.primitives.batches import local_table

# Names that collide with the operators' internal columns.
CONFLICTING_COLUMNS = [
    *(
        "key",
        "_key",
        "_salt",
        "id",
        "document",
        "document_key",
        "size",
        "content",
        "label",
        "rank",
        "first",
        "links",
    ),
    *(
        "component",
        "lines",
        "i",
        "found",
        "place",
        "_range",
        "_group",
        "original",
        "revisit",
        "a.b",
        "____________",
    ),
]
BLANK_TEXTS = [None, "", " \t\r\n"]


def documents(spark, rows, schema="doc_id bigint, text string"):
    """Build a three-partition DataFrame with extra passthrough columns that every operator must preserve."""
    return (
        local_table(spark, rows, schema)
        .repartition(3)
        .withColumns({name: lit("mine") for name in CONFLICTING_COLUMNS})
    )


def collect_checked_rows(df):
    """Collect the rows sorted by ID and assert that the passthrough columns are unchanged."""
    rows = sorted(df.collect(), key=lambda row: (row[0] is None, row[0]))
    assert all(row[name] == "mine" for row in rows for name in CONFLICTING_COLUMNS)
    return rows


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


class TextGenerator:
    """Seeded generator of random words and texts."""

    def __init__(self, seed, alphabet="abcdefghijklmnoprstuvwé", vocabulary=3000):
        self.rng = random.Random(seed)
        self.vocabulary = [
            "".join(self.rng.choices(alphabet, k=self.rng.randint(2, 11)))
            for _ in range(vocabulary)
        ]

    def words(self, count):
        return self.rng.choices(self.vocabulary, k=count)

    def text(self, count):
        return " ".join(self.words(count))

    def edited(self, words, n_edits):
        words = list(words)
        for _ in range(n_edits):
            pos, (n_removed, n_added) = self.rng.randrange(
                len(words) or 1
            ), self.rng.choice([(0, 1), (1, 0), (1, 1)])
            words[pos : pos + n_removed] = self.words(n_added)
        return words


def edit_distance(pattern, text, anywhere=False):
    """Return the Levenshtein distance. With `anywhere`, return the minimum distance to any substring of the text."""
    row = [0] * (len(text) + 1) if anywhere else list(range(len(text) + 1))
    for i, pattern_token in enumerate(pattern, 1):
        prev_row, row = row, [i]
        for j, text_token in enumerate(text):
            row.append(
                min(
                    prev_row[j] + (pattern_token != text_token),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return min(row) if anywhere else row[-1]


def components(nodes, edges):
    """Map each node to the set of nodes in its connected component."""
    component_by_node = {node: {node} for node in nodes}
    for src, dst in edges:
        if component_by_node[src] is not component_by_node[dst]:
            merged = component_by_node[src] | component_by_node[dst]
            component_by_node.update(dict.fromkeys(merged, merged))
    return component_by_node
