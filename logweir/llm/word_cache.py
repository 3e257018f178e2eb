"""Word-level tokenization cache that avoids re-encoding repeated words."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from logweir.llm.batches import binary_array, flatten_bytes, list_array, chunk_texts

TOKEN_IDS_TYPE = pa.list_(pa.int32())

_NEW_BYTES_PER_CALL = 2**12

# ASCII whitespace, plus the UTF-8 lead bytes of all other whitespace characters.
_MAY_START_WHITESPACE = np.isin(
    np.arange(256), list(b"\t\n\v\f\r\x1c\x1d\x1e\x1f \xc2\xe1\xe2\xe3")
)
_IS_LOWERCASE = np.isin(np.arange(256), range(ord("a"), ord("z") + 1))


class WordCache:
    """Encodes texts word by word, calling ``encode_words`` only on cache misses.

    Text is split before a space or line feed that is not followed by more whitespace, and between
    a lowercase letter and a period or comma. This gives the same token IDs as encoding the whole
    text, provided the tokenizer also splits at those boundaries. The first words seen are cached,
    up to ``cached_bytes``; given typical word frequencies, these include the common ones. Peak
    memory, including token IDs and the chunk being processed, is about eight times that size.
    """

    def __init__(
        self,
        encode_words: Callable[[list[str]], pa.Array],
        cached_bytes: int = 12 * 2**20,
        portion_bytes: int = 5 * 2**20,
    ):
        self._encode_words = encode_words
        self._cached_bytes = cached_bytes
        self._portion_bytes = portion_bytes
        self._words = pa.array([], pa.string())
        self._ids = pa.array([], TOKEN_IDS_TYPE)

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return a list of token IDs for each text."""
        encoded = []
        for chunk in chunk_texts(texts, self._portion_bytes):
            encoded.append(self._encode_portion(texts[chunk]))
            # Arrow would otherwise retain the chunk's buffers for the lifetime of the worker.
            pa.default_memory_pool().release_unused()
        return pa.concat_arrays(encoded)

    def _encode_portion(self, texts: pa.Array) -> pa.Array:
        words, word_offsets = _split_words(texts)
        dict_encoded = words.dictionary_encode()
        token_ids = self._ids_of(dict_encoded.dictionary).take(dict_encoded.indices)
        return list_array(token_ids.values, token_ids.offsets.to_numpy()[word_offsets])

    def _ids_of(self, distinct_words: pa.Array) -> pa.Array:
        # Look up cached words in the input, rather than the reverse, for a smaller hash table.
        matches = pc.index_in(self._words, distinct_words)
        indices = np.full(len(distinct_words), -1)
        indices[matches.drop_null().to_numpy()] = pc.indices_nonzero(matches.is_valid())
        new_words = distinct_words.filter(indices < 0)
        indices[indices < 0] = len(self._words) + np.arange(len(new_words))

        chunks = chunk_texts(new_words, _NEW_BYTES_PER_CALL)
        new_ids = (self._encode_words(new_words[chunk].to_pylist()) for chunk in chunks)
        ids = pa.concat_arrays([self._ids, *new_ids])
        if self._words.nbytes + new_words.nbytes <= self._cached_bytes:
            self._words, self._ids = pa.concat_arrays([self._words, new_words]), ids
        return ids.take(indices)


def _split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return a flat array of words, leading spaces included, and each text's offsets into it."""
    data, offsets = flatten_bytes(texts)
    left, right = data[:-1], data[1:]
    is_boundary = np.zeros(len(data) + 1, bool)
    spaces = np.flatnonzero((left == ord(" ")) | (left == ord("\n")))
    is_boundary[spaces] = ~_MAY_START_WHITESPACE[right[spaces]]
    # Ignore the lookahead at a text's last byte, since it reads from the next text.
    is_boundary[offsets[1:] - 1] = False
    before_punctuation = np.flatnonzero((right == ord(".")) | (right == ord(",")))
    is_boundary[before_punctuation + 1] = _IS_LOWERCASE[left[before_punctuation]]
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return binary_array(data, boundaries).view(pa.string()), np.searchsorted(
        boundaries, offsets
    )
