"""Tests that the backtracking BPE encoder and the decoder match the ``tokenizers`` library."""

import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers.models import BPE

from logweir.llm.bpe import (
    BacktrackingEncoder,
    Vocabulary,
    with_decoded_text,
    with_token_ids,
)
from logweir.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER
from logweir.llm.word_cache import TOKEN_IDS_TYPE, WordCache
from tests.helpers import frame, collect_rows
from tests.llm.corpora import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    encode_with_library,
    library_tokenizer,
    prose,
    tokenizer_file,
)

FRAGMENTS = [
    *" \n\t\r.,'aAsé7-\x85\xa0\u2003\u0301",
    "  ",
    "the",
    "'ll",
    "<|endoftext|>",
    "🙂",
]
tricky_texts = st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join)


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary.from_file(tokenizer_file(BYTE_TOKENIZER))


@pytest.fixture(scope="module")
def encoder(vocabulary):
    return BacktrackingEncoder(vocabulary)


@settings(deadline=None, database=None, max_examples=500)
@given(st.one_of(st.text(), tricky_texts, st.text("aein-=0", max_size=200)))
def test_encode_matches_library_for_arbitrary_text(encoder, text):
    assert encoder.encode(text) == encode_with_library(BYTE_TOKENIZER, text)


def test_encode_matches_library_for_concatenated_tokens(encoder):
    rng = random.Random(0)
    decode = library_tokenizer(BYTE_TOKENIZER).decode
    for _ in range(5_000):
        text = decode(rng.choices(range(50_256), k=3)).replace(" ", "")
        assert encoder.encode(text) == encode_with_library(BYTE_TOKENIZER, text)


@pytest.mark.parametrize("seed", range(20))
def test_encode_matches_library_for_random_merge_tables(seed):
    rng = random.Random(seed)
    token_to_id = {"a": 0, "b": 1}
    merge_pairs = []
    while len(merge_pairs) < 15:
        left, right = rng.choices(list(token_to_id), k=2)
        if left + right not in token_to_id and len(left + right) < 8:
            token_to_id[left + right] = len(token_to_id)
            merge_pairs.append((left, right))
    merges = np.array(
        [
            (token_to_id[left], token_to_id[right], token_to_id[left + right])
            for left, right in merge_pairs
        ]
    )
    encoder = BacktrackingEncoder(Vocabulary(token_to_id, merges, {}))
    reference_model = BPE(token_to_id, merge_pairs)
    for _ in range(100):
        text = "".join(rng.choices("ab", k=30))
        assert encoder.encode(text) == [
            token.id for token in reference_model.tokenize(text)
        ]


@pytest.mark.parametrize("name", [BYTE_TOKENIZER, WORD_TOKENIZER])
@settings(deadline=None, database=None, max_examples=300)
@given(texts=st.lists(tricky_texts, max_size=5))
def test_word_cache_matches_full_text_encoding(name, texts):
    cache = WordCache(
        lambda words: pa.array(
            [encode_with_library(name, word) for word in words], TOKEN_IDS_TYPE
        )
    )
    for batch in (texts, texts[::-1]):
        encoded = cache.encode(pa.array(["skipped", *batch])[1:])
        assert encoded.to_pylist() == [
            encode_with_library(name, text) for text in batch
        ]


def test_documents_round_trip_without_truncation(spark, vocabulary):
    texts = [*EDGE_CASE_TEXTS, prose(100_000), "ab" * 100_000]
    result_df = with_decoded_text(
        with_token_ids(documents(spark, texts), vocabulary), vocabulary
    )
    assert collect_rows(result_df, "doc_id", "token_ids", "decoded", "lossless") == [
        (doc_id, encode_with_library(BYTE_TOKENIZER, text), text or "", True)
        for doc_id, text in enumerate(texts)
    ]


def test_decode_matches_library_for_invalid_utf8_and_unknown_ids(spark, vocabulary):
    sequences = [
        encode_with_library(BYTE_TOKENIZER, "🙂x")[1:],
        [64, 99_999, 50_256],
        [],
    ]
    tokens_df = frame(
        spark,
        "n int, token_ids array<int>",
        enumerate([*sequences, None, [None, -1, 64]]),
    )
    decode = library_tokenizer(BYTE_TOKENIZER).decode
    expected = [
        *(decode(token_ids, skip_special_tokens=False) for token_ids in sequences),
        "",
        "a",
    ]
    assert collect_rows(
        with_decoded_text(tokens_df, vocabulary), "n", "decoded"
    ) == list(enumerate(expected))


def test_encode_handles_duplicate_rows_conflicting_columns_and_empty_input(
    spark, vocabulary
):
    docs_df = frame(
        spark, f"{DOCUMENT_SCHEMA}, token_ids string", [(None, "a", "old")] * 2
    )
    assert (
        collect_rows(with_token_ids(docs_df, vocabulary))
        == [(None, "a", [64], True)] * 2
    )
    assert collect_rows(with_token_ids(documents(spark, []), vocabulary)) == []


def test_vocabulary_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        Vocabulary.from_file(tokenizer_file(WORD_TOKENIZER))
