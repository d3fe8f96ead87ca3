import os
import random
from pathlib import Path

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tabkiln.llm.token_counts import (
    count_tokens,
    load_encoder,
    find_safe_boundary,
    split_safely,
)
from tests.llm.corpus import BLANK_TEXTS, TextGenerator, documents, collect_checked_rows
from tests.support import get_executed_plan

VOCABULARIES = ["byte_bpe_50k.json", "word_bpe_49k.json", "piece_bpe_32k.model"]
TEXT_FRAGMENTS = [
    *"aZé漢。，1.,;'_ \t\n",
    "  ",
    "\r\n",
    "'s",
    "'ll",
    "word",
    " the",
    "é",
    " ",
    "💳",
    "<|endoftext|>",
]


def vocabulary(name):
    return Path(os.environ["TOKENIZER_DIR"], name)


def whole_text_counts(path, texts):
    if path.suffix == ".model":
        return list(
            map(len, SentencePieceProcessor(model_file=str(path)).encode(texts))
        )
    tokenizer = Tokenizer.from_file(str(path))
    return [
        len(encoded.ids)
        for encoded in tokenizer.encode_batch(texts, add_special_tokens=False)
    ]


@pytest.mark.parametrize("name", VOCABULARIES)
def test_splitting_at_every_safe_boundary_preserves_token_counts(spark, name):
    rng = random.Random(0)
    texts = [
        *BLANK_TEXTS,
        *("".join(rng.choices(TEXT_FRAGMENTS, k=60)) for _ in range(400)),
        TextGenerator(0).text(20_000),
        "x" * 9000,
    ]
    docs_df = documents(
        spark, [*enumerate(texts), (None, "twice over"), (None, "twice over")]
    )
    rows = collect_checked_rows(
        count_tokens(docs_df, vocabulary(name), piece_characters=1, batch_bytes=200)
    )
    assert [row.n_tokens for row in rows] == whole_text_counts(
        vocabulary(name), [row.text or "" for row in rows]
    )


@pytest.mark.parametrize("name", VOCABULARIES)
def test_long_texts_are_split_into_small_chunks(name):
    boundary = find_safe_boundary(
        load_encoder(vocabulary(name).suffix, vocabulary(name).read_bytes())
    )
    assert max(map(len, split_safely(TextGenerator(0).text(5000), boundary, 100))) < 120


def test_count_tokens_avoids_shuffle_and_handles_empty_input_and_invalid_utf8(spark):
    path = vocabulary(VOCABULARIES[0])
    assert count_tokens(documents(spark, []), path).collect() == []
    counts_df = count_tokens(
        spark.range(1).selectExpr(
            "CAST(X'61FF' AS STRING) AS text", "'stale' AS n_tokens"
        ),
        path,
    )
    assert "Exchange" not in get_executed_plan(counts_df)
    assert list(counts_df.select("n_tokens").first()) == whole_text_counts(path, ["a�"])
