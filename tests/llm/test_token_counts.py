import json
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from stockflow.errors import ConfigurationError
from stockflow.llm.queries import WORD_TOKENIZER, document_token_counts, read_table
from stockflow.llm.token_counts import MergeTable, TokenCounter, count_tokens
from stockflow.llm.vocabularies import vocabulary_path
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    column,
    documents,
    with_conflicting_columns,
)

EDGE_CASE_FRAGMENTS = [
    "<|endoftext|>",
    "<|ENDOFTEXT|>",
    "'s",
    "'LL",
    " ",
    "  ",
    "\n",
    "\x1c",
    "\x85",
    "\xa0",
    "İ",
    "ΟΔΟΣ",
    "é",
]
TEXTS = st.lists(
    st.sampled_from([*EDGE_CASE_FRAGMENTS, "aaaa", "The", "½", "7", "!"])
    | st.text(max_size=4)
).map("".join)


@pytest.fixture(scope="module", params=[WORD_TOKENIZER, "byte_bpe_50k.json"])
def both(request):
    path = vocabulary_path(request.param)
    return TokenCounter(Path(path).read_bytes()), Tokenizer.from_file(path)


def reference_token_counts(texts):
    tokenizer = Tokenizer.from_file(vocabulary_path(WORD_TOKENIZER))
    return [
        len(encoding)
        for encoding in tokenizer.encode_batch(
            [text or "" for text in texts], add_special_tokens=False
        )
    ]


def test_merges_lowest_rank_first_with_leftmost_tie_break():
    assert MergeTable([("b", "c"), ("a", "b"), ("c", "d")]).count(b"abcd") == 3
    assert MergeTable([("a", "a"), ("a", "b")]).count(b"aaab") == 2


@settings(database=None, deadline=None, max_examples=500)
@given(TEXTS)
def test_counts_match_reference_tokenizer(both, text):
    counter, tokenizer = both
    assert counter.count(text.encode()) == len(
        tokenizer.encode(text, add_special_tokens=False)
    )


def test_counts_match_reference_tokenizer_for_latin_characters(both):
    counter, tokenizer = both
    for text in (f"{c} A{c}b {c}{c}'s!{c}1" for c in map(chr, range(0x370))):
        assert counter.count(text.encode()) == len(
            tokenizer.encode(text, add_special_tokens=False)
        ), ascii(text)


def test_rejects_unsupported_tokenizer():
    tokenizer_config = json.loads(
        Path(vocabulary_path(WORD_TOKENIZER)).read_bytes()
    ) | {"pre_tokenizer": None}
    with pytest.raises(ConfigurationError):
        TokenCounter(json.dumps(tokenizer_config).encode())


def test_handles_edge_case_rows(spark):
    path = Path(vocabulary_path(WORD_TOKENIZER)).as_uri()
    counts_df = count_tokens(
        with_conflicting_columns(documents(spark, EDGE_CASE_TEXTS), "n_tokens"), path
    )
    assert column(counts_df, "n_tokens") == reference_token_counts(EDGE_CASE_TEXTS)
    assert count_tokens(documents(spark, []), path).isEmpty()


def test_counts_match_reference_tokenizer_on_sample_data(spark, sample_dir):
    texts = column(read_table(spark, sample_dir, "documents"), "text")
    expected = [
        (len(text.encode()), n, n > 2048)
        for text, n in zip(texts, reference_token_counts(texts), strict=True)
    ]
    assert [
        row[1:] for row in sorted(document_token_counts(spark, sample_dir).collect())
    ] == expected
