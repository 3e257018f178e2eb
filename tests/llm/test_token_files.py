"""Tests for rANS coding and token files: round trips, ordering and corruption detection."""

from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from logweir.llm.queries import WORD_TOKENIZER
from logweir.llm.rans import RansCoder
from logweir.llm.token_files import (
    TokenBlock,
    decode_block,
    encode_block,
    read_token_files,
    write_token_files,
)
from tests.helpers import frame, collect_rows, collect_values
from tests.llm.corpora import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    encode_with_library,
    prose,
    tokenizer_file,
)


def write(docs, output_dir, **options):
    write_token_files(
        docs, output_dir, tokenizer_file(WORD_TOKENIZER), end_id=2, **options
    )


@settings(deadline=None, database=None, max_examples=40)
@given(st.lists(st.integers(0, 70_000)), st.integers(1, 700))
def test_rans_round_trips_arbitrary_symbols(pattern, repeats):
    symbols = np.array(pattern * repeats, np.int32)
    coder = RansCoder.for_counts(np.bincount(symbols, minlength=1))
    assert (coder.decode(*coder.encode(symbols), len(symbols)) == symbols).all()


def test_encoded_size_is_close_to_entropy():
    symbols = np.random.default_rng(0).zipf(1.3, 300_000) % 5_000
    counts = np.bincount(symbols)
    states, words = RansCoder.for_counts(counts).encode(symbols)
    entropy_bits = -np.log2(counts[symbols] / len(symbols)).sum()
    assert len(states) > 100
    assert entropy_bits < 8 * (states.nbytes + words.nbytes) < 1.02 * entropy_bits


def test_rejects_mismatched_frequency_table():
    coder = RansCoder.for_counts(np.array([5, 1, 0]))
    mismatched_coder = RansCoder.for_counts(np.ones(3, int))
    with pytest.raises(ValueError, match="missing"):
        coder.encode(np.array([2]))
    content = encode_block(
        TokenBlock(np.array([7]), np.array([2]), np.array([0, 1])), coder
    )
    with pytest.raises(ValueError, match="another frequency table"):
        decode_block(content, mismatched_coder)


@pytest.mark.parametrize("by_word", [True, False])
def test_token_files_round_trip_in_doc_id_order(spark, tmp_path, by_word):
    texts = [*EDGE_CASE_TEXTS, prose(30_000), *(prose(50, seed) for seed in range(40))]
    rows = [((-7) ** (i % 20) + i, text) for i, text in enumerate(texts)]
    output_dir = str(tmp_path / "with space é")
    docs_df = frame(spark, DOCUMENT_SCHEMA, rows)
    write(docs_df, output_dir, by_word=by_word, block_tokens=99, blocks_per_file=3)

    expected, offset = [], 0
    for doc_id, text in sorted(rows):
        expected.append(
            (doc_id, offset, [*encode_with_library(WORD_TOKENIZER, text), 2])
        )
        offset += len(expected[-1][2])
    assert collect_rows(read_token_files(spark, output_dir)) == expected
    assert len(list(Path(output_dir).glob("*.rans"))) > 5
    subset_df = read_token_files(
        spark, output_dir, doc_ids=(expected[9][0], expected[12][0])
    )
    assert collect_rows(subset_df) == expected[9:13]


def test_write_keeps_duplicate_doc_ids_and_drops_null_doc_ids(spark, output):
    rows = [(1, "a", "x"), (1, "a", None), (None, "b", "y"), (0, None, "z")]
    write(frame(spark, f"{DOCUMENT_SCHEMA}, ids string", rows), output)
    actual = collect_rows(read_token_files(spark, output), "doc_id", "start")
    assert actual == [(0, 0), (1, 1), (1, 3)]


def test_empty_input_writes_empty_output_that_cannot_be_overwritten(spark, output):
    write(documents(spark, []), output)
    assert collect_rows(read_token_files(spark, output)) == []
    with pytest.raises(FileExistsError):
        write(documents(spark, ["a"]), output)


def test_read_ignores_orphan_files_and_detects_corruption(spark, output):
    write(documents(spark, [prose(100)]), output)
    (token_file,) = Path(output).glob("*.rans")
    content = bytearray(token_file.read_bytes())
    Path(output, "left-by-a-lost-task.rans").write_bytes(content)
    assert collect_values(read_token_files(spark, output), "doc_id") == [0]
    content[len(content) // 2] ^= 1
    token_file.write_bytes(content)
    with pytest.raises(Exception, match="checksum"):
        read_token_files(spark, output).collect()
