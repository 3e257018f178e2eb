"""Byte-level BPE encoding by backtracking (van Antwerpen and Neubeck, 2024), and decoding.

A token sequence is a valid BPE encoding if and only if every adjacent pair in it is, so the
encoder never applies merges. It greedily takes the longest matching token that is compatible with
the previous one, and backtracks when there is none. Failed positions are never retried, which
makes the running time linear in the length of the text.
"""

import json
import math
import re
from dataclasses import dataclass
from pathlib import Path
from typing import Self

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf
from tokenizers.pre_tokenizers import ByteLevel

from logweir.llm.batches import (
    WorkerSingleton,
    binary_array,
    flatten_bytes,
    list_lengths,
    flatten_lists,
    lengths_to_offsets,
    chunk_by_size,
    sanitize_text,
    with_struct_fields,
)
from logweir.llm.word_cache import TOKEN_IDS_TYPE, WordCache

# Byte-level vocabularies map printable bytes to themselves and the rest to U+0100 onwards.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_NON_PRINTABLE_BYTES = [byte for byte in range(256) if byte not in _PRINTABLE_BYTES]
_CODEPOINT_TO_BYTE = {
    0x100 + index: byte for index, byte in enumerate(_NON_PRINTABLE_BYTES)
}
_SPACE_CHAR = chr(0x100 + _NON_PRINTABLE_BYTES.index(ord(" ")))
_PLAIN_WORD_PATTERN = re.compile(" [A-Za-z]+")
# These limits keep a worker's caches and buffers to about the size of the encoder's lookup tables.
_PAIR_CACHE_SIZE = 2**16
_WORD_CACHE_BYTES = 4 * 2**20
_ENCODE_CHUNK_SIZE = 2**20
_DECODE_CHUNK_SIZE = 2**17


@dataclass(frozen=True)
class Vocabulary:
    """The token ids, merge rules and added tokens of a byte-level BPE tokenizer."""

    ids: dict[str, int]
    merges: np.ndarray
    added: dict[str, int]

    @classmethod
    def from_file(cls, path: str) -> Self:
        """Load a ``tokenizers`` JSON file, ignoring its truncation and padding settings."""
        config = json.loads(Path(path).read_text(encoding="utf-8"))
        if not _is_plain_byte_level(config):
            raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
        model = config["model"]
        ids = model["vocab"]
        pairs = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        )
        merges = [(ids[left], ids[right], ids[left + right]) for left, right in pairs]
        added_tokens = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        return cls(ids, np.array(merges, np.int32), added_tokens)

    def offset_table(self) -> pa.Array:
        """Return the bytes of all tokens as a contiguous binary array indexed by token id."""
        id_to_bytes = {
            token_id: token.translate(_CODEPOINT_TO_BYTE).encode("latin-1")
            for token, token_id in self.ids.items()
            if token not in self.added
        }
        id_to_bytes |= {
            token_id: token.encode() for token, token_id in self.added.items()
        }
        return pa.array(
            [
                id_to_bytes.get(token_id, b"")
                for token_id in range(max(id_to_bytes) + 1)
            ],
            pa.binary(),
        )


class BacktrackingEncoder:
    """A BPE encoder that produces the same token ids as applying the vocabulary's merges."""

    def __init__(self, vocabulary: Vocabulary):
        self._added = vocabulary.added
        longest_first = sorted(self._added, key=len, reverse=True)
        self._added_pattern = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        self._splitter = ByteLevel(add_prefix_space=False)
        self._compatible: dict[int, bool] = {}
        self._pair_ranks: dict[tuple[int, int], int] = {}
        # Maps each token id to the (rank, left id, right id) of the merge that produces it.
        self._made = {
            token_id: (-1, token_id, token_id)
            for token, token_id in vocabulary.ids.items()
            if len(token) == 1
        }
        for rank, (left, right, token_id) in enumerate(vocabulary.merges.tolist()):
            # Skip unreachable merges, whose two inputs can never be adjacent.
            if (
                left in self._made
                and right in self._made
                and self._stay_apart(left, right)
            ):
                self._pair_ranks[left, right] = rank
                self._made[token_id] = (rank, left, right)

        ids = {
            token: token_id
            for token, token_id in vocabulary.ids.items()
            if token_id in self._made
        }
        self._lengths = {token_id: len(token) for token, token_id in ids.items()}
        self._shorter = {
            token_id: _longest_prefix(token, ids) for token, token_id in ids.items()
        }
        # On reversed text, the automaton yields the tokens that start at a position, longest first.
        self._backwards = ahocorasick.Automaton()
        for token, token_id in ids.items():
            self._backwards.add_word(token[::-1], token_id)
        self._backwards.make_automaton()

    def encode(self, text: str) -> list[int]:
        if _PLAIN_WORD_PATTERN.fullmatch(text) and not self._added_pattern.search(text):
            return self._encode_piece(_SPACE_CHAR + text[1:])
        ids = []
        for part in self._added_pattern.split(text):
            if part in self._added:
                ids.append(self._added[part])
            else:
                for piece, _ in self._splitter.pre_tokenize_str(part):
                    ids += self._encode_piece(piece)
        return ids

    def _encode_piece(self, piece: str) -> list[int]:
        """Encode one pre-tokenized piece. Positions are zero-based indices from its end."""
        lengths = self._lengths
        prefix_ids = self._shorter
        pair_cache = self._compatible
        longest_matches = dict(reversed(list(self._backwards.iter(piece[::-1]))))
        token_ids, failed_positions = [], set()
        position = len(piece) - 1
        token_id = longest_matches[position]
        while True:
            is_valid = position - lengths[token_id] not in failed_positions
            if is_valid and token_ids:
                is_valid = pair_cache.get(token_ids[-1] << 32 | token_id)
                if is_valid is None:
                    is_valid = self._learn_pair(token_ids[-1], token_id)
            if is_valid:
                token_ids.append(token_id)
                position -= lengths[token_id]
                if position < 0:
                    return token_ids
                token_id = longest_matches[position]
            elif (token_id := prefix_ids[token_id]) is None:
                failed_positions.add(position)
                token_id = token_ids.pop()
                position += lengths[token_id]

    def _learn_pair(self, left: int, right: int) -> bool:
        if len(self._compatible) >= _PAIR_CACHE_SIZE:
            self._compatible.clear()
        return self._compatible.setdefault(
            left << 32 | right, self._stay_apart(left, right)
        )

    def _stay_apart(self, left: int, right: int) -> bool:
        """Return whether BPE-encoding the concatenated bytes of two tokens yields the same pair.

        Their merges are undone in reverse order. The pair is incompatible if, at any step, a merge
        across the token boundary takes priority over the next merge within either token.
        """
        rank_limit = math.inf
        while self._pair_ranks.get((left, right), math.inf) >= rank_limit:
            left_rank, _, left_tail = self._made[left]
            right_rank, right_head, _ = self._made[right]
            if left_rank > right_rank:
                left, rank_limit = left_tail, left_rank
            elif right_rank >= 0:
                # Merges of equal rank are applied left to right.
                right, rank_limit = right_head, right_rank + 1
            else:
                return True
        return False


def with_token_ids(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Tokenize the full ``text``, adding or replacing ``token_ids`` and ``lossless``.

    ``lossless`` is true if the ids decode back to the text. Null text yields no ids. An added token
    such as ``<|endoftext|>`` is encoded as its own id wherever it occurs in the text. Rows are
    encoded independently, without a shuffle.
    """
    codec = WorkerSingleton(docs.sparkSession, lambda: _Codec(vocabulary))

    @arrow_udf("token_ids array<int>, lossless boolean")
    def encode_batch(texts: pa.Array) -> pa.Array:
        token_ids, decoded = codec.get().round_trip(texts)
        columns = [token_ids, pc.equal(decoded, texts)]
        return pa.StructArray.from_arrays(columns, ["token_ids", "lossless"])

    return with_struct_fields(docs, encode_batch(sanitize_text("text")))


def with_decoded_text(df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode ``token_ids`` to text, adding or replacing the ``decoded`` column.

    A null array decodes to an empty string, unknown and null ids are skipped, and invalid UTF-8
    sequences are replaced with U+FFFD.
    """
    token_bytes = vocabulary.offset_table()
    decode_table = WorkerSingleton(df.sparkSession, lambda: token_bytes)

    @arrow_udf("string")
    def decode_batch(token_ids: pa.Array) -> pa.Array:
        return _decode(token_ids, decode_table.get())

    return df.withColumn("decoded", decode_batch("token_ids"))


def with_round_trip(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Encode like `with_token_ids` and decode like `with_decoded_text` in a single Python UDF.

    Adds or replaces ``packed_ids``, as little-endian unsigned 32-bit integers, and ``decoded``.
    """
    codec = WorkerSingleton(docs.sparkSession, lambda: _Codec(vocabulary))

    @arrow_udf("packed_ids binary, decoded string")
    def round_trip(texts: pa.Array) -> pa.Array:
        token_ids, decoded = codec.get().round_trip(texts)
        columns = [binary_array(*flatten_lists(token_ids)), decoded]
        return pa.StructArray.from_arrays(columns, ["packed_ids", "decoded"])

    return with_struct_fields(docs, round_trip(sanitize_text("text")))


class _Codec:
    """Per-worker state for encoding and decoding text batches."""

    def __init__(self, vocabulary: Vocabulary):
        encode = BacktrackingEncoder(vocabulary).encode
        self._cache = WordCache(
            lambda words: pa.array(list(map(encode, words)), TOKEN_IDS_TYPE),
            cached_bytes=_WORD_CACHE_BYTES,
            portion_bytes=_ENCODE_CHUNK_SIZE,
        )
        self._table = vocabulary.offset_table()

    def round_trip(self, texts: pa.Array) -> tuple[pa.Array, pa.Array]:
        """Return each text's token ids and the text decoded from them."""
        token_ids = self._cache.encode(texts)
        return token_ids, _decode(token_ids, self._table)


def _decode(token_ids: pa.Array, table: pa.Array) -> pa.Array:
    chunks = chunk_by_size(list_lengths(token_ids), _DECODE_CHUNK_SIZE)
    return pa.concat_arrays(
        [_decode_chunk(token_ids[chunk], table) for chunk in chunks]
    )


def _decode_chunk(token_ids: pa.Array, table: pa.Array) -> pa.Array:
    ids = token_ids.flatten().fill_null(-1).to_numpy()
    data, offsets = flatten_bytes(
        table.take(pa.array(ids, mask=(ids < 0) | (ids >= len(table))))
    )
    texts = binary_array(data, offsets[lengths_to_offsets(list_lengths(token_ids))])
    try:
        return texts.cast(pa.string())
    except pa.ArrowInvalid:
        return pa.array(
            [text.decode(errors="replace") for text in texts.to_pylist()], pa.string()
        )


def _longest_prefix(token: str, ids: dict[str, int]) -> int | None:
    prefixes = (token[:end] for end in range(len(token) - 1, 0, -1))
    return next((ids[prefix] for prefix in prefixes if prefix in ids), None)


def _is_plain_byte_level(config: dict) -> bool:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    model_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    token_options = ("single_word", "lstrip", "rstrip")
    return (
        (model.get("type"), pre_tokenizer.get("type")) == ("BPE", "ByteLevel")
        and pre_tokenizer.get("use_regex", True)
        and not (config["normalizer"] or pre_tokenizer["add_prefix_space"])
        and not any(model.get(option) for option in model_options)
        and not any(
            token[key] for token in config["added_tokens"] for key in token_options
        )
        and all(char in model["vocab"] for char in ByteLevel.alphabet())
    )
