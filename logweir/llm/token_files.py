"""Read and write a corpus's token ids as entropy-coded binary files.

An output folder contains one ``.freq`` file with the frequency table shared by all blocks,
``.rans`` files of blocks, and a Parquet ``index`` with one checkpoint per block. A block holds
whole documents and depends only on the frequency table, so blocks can be decoded in parallel.
Block layout (little-endian):

    magic "RANS" | u32 CRC-32 of the table | u32 documents | u32 lanes | u32 words
    i64 doc_id per document, then u32 token count per document
    u64 initial state per lane
    u32 encoded words
    u32 CRC-32 of all preceding bytes
"""

import os
import struct
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import batched
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, crc32, lit
from tokenizers import Tokenizer

from logweir.llm.batches import (
    WorkerSingleton,
    binary_array,
    flatten_bytes,
    list_array,
    flatten_lists,
    lengths_to_offsets,
    chunk_by_size,
    sanitize_text,
)
from logweir.llm.files import (
    BinaryFolder,
    binary_folder,
    index_path,
    create_output_folder,
)
from logweir.llm.rans import RansCoder
from logweir.llm.word_cache import TOKEN_IDS_TYPE, WordCache
from logweir.operators.ordered import group_ordered, running_sum
from logweir.sources.folders import Folder
from logweir.sources.intermediate import materialize

_MAGIC = b"RANS"
_HEADER_FORMAT = "<4sIIII"
_CHECKPOINTS_SCHEMA = """
    file string, offset bigint, n_bytes bigint, n_tokens bigint,
    first_doc_id bigint, last_doc_id bigint"""


@dataclass(frozen=True)
class TokenBlock:
    """The ids, token counts and concatenated tokens of consecutive documents."""

    doc_ids: np.ndarray
    lengths: np.ndarray
    tokens: np.ndarray


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int,
    *,
    by_word: bool = True,
    block_tokens: int = 2**21,
    blocks_per_file: int = 32,
) -> None:
    """Tokenize each ``text``, append ``end_id``, and write the ids in ascending ``doc_id`` order.

    A null or empty text produces only ``end_id``. Rows with a duplicate ``doc_id`` are all written,
    ordered by a checksum of their token ids. Rows with a null ``doc_id`` are dropped. Empty input
    produces an empty index, and other columns are ignored.

    Args:
        tokenizer_path: Path to a ``tokenizers`` JSON file on the driver.
        by_word: Encode each distinct word once and cache the result. Disable this for tokenizers
            that do not split on the same boundaries as `WordCache`.
    """
    spark = docs.sparkSession
    output = create_output_folder(spark, folder)
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
    vocab_size = (
        max(end_id, *Tokenizer.from_str(tokenizer_json).get_vocab().values()) + 1
    )
    id_dtype = np.min_scalar_type(vocab_size - 1).newbyteorder("<")

    tokenized_df = materialize(
        _tokenise(docs, tokenizer_json, end_id, id_dtype, by_word), "zstd"
    )
    coder = RansCoder.for_counts(_count_ids(tokenized_df, id_dtype, vocab_size))
    freq_file = output.add(".freq", _serialize_frequencies(coder))

    def write_files(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoded_blocks = _iter_encoded_blocks(
            batches, _read_coder(output, freq_file), id_dtype, block_tokens
        )
        for file_index, blocks in enumerate(batched(encoded_blocks, blocks_per_file)):
            contents, *block_stats = zip(*blocks)
            file_name = output.add(".rans", b"".join(contents), file_index)
            sizes = np.array([len(content) for content in contents])
            columns = [
                [file_name] * len(sizes),
                lengths_to_offsets(sizes)[:-1],
                sizes,
                *block_stats,
            ]
            yield pa.record_batch(
                list(map(pa.array, columns)), _CHECKPOINTS_SCHEMA.split()[::2]
            )

    sort_keys = ["doc_id", crc32("ids")]
    sorted_df = tokenized_df.repartitionByRange(*sort_keys).sortWithinPartitions(
        *sort_keys
    )
    checkpoints_df = materialize(sorted_df.mapInArrow(write_files, _CHECKPOINTS_SCHEMA))
    token_offset = running_sum(col("n_tokens"), inclusive=False)
    index_df = (
        group_ordered(checkpoints_df, [], ["file", "offset"])
        .add(start=token_offset)
        .rows()
    )
    with Folder(spark, index_path(folder)).staged() as path:
        index_df.withColumn("table", lit(freq_file)).write.parquet(path)


def read_token_files(
    spark: SparkSession,
    folder: str,
    doc_ids: tuple[int, int] | None = None,
    packed: bool = False,
) -> DataFrame:
    """Read each document's ``doc_id``, ``start`` (global token offset) and ``token_ids``.

    If ``doc_ids`` gives an inclusive (first, last) range, only overlapping blocks are read. A
    checksum mismatch fails the job. With ``packed``, token ids are returned as binary
    (little-endian uint32) instead of an array.
    """
    source = binary_folder(spark, folder)

    def read_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = None
        for checkpoint in (row for batch in batches for row in batch.to_pylist()):
            coder = coder or _read_coder(source, checkpoint["table"])
            with source.open(checkpoint["file"]) as file:
                content = file.read_at(checkpoint["n_bytes"], checkpoint["offset"])
            block = decode_block(content, coder)
            offsets = lengths_to_offsets(block.lengths)
            yield pa.record_batch(
                {
                    "doc_id": block.doc_ids,
                    "start": checkpoint["start"] + offsets[:-1],
                    "token_ids": (binary_array if packed else list_array)(
                        block.tokens, offsets
                    ),
                }
            )

    index_df = spark.read.parquet(index_path(folder))
    doc_filter = lit(True)
    if doc_ids:
        first_id, last_id = doc_ids
        index_df = index_df.filter(
            (col("last_doc_id") >= first_id) & (col("first_doc_id") <= last_id)
        )
        doc_filter = col("doc_id").between(first_id, last_id)
    n_partitions = max(spark.sparkContext.defaultParallelism, index_df.count() // 8)
    blocks_df = index_df.repartition(n_partitions)
    schema = (
        f"doc_id bigint, start bigint, token_ids {'binary' if packed else 'array<int>'}"
    )
    return blocks_df.mapInArrow(read_blocks, schema).filter(doc_filter)


def encode_block(block: TokenBlock, coder: RansCoder) -> bytes:
    states, words = coder.encode(block.tokens)
    sizes = len(block.doc_ids), len(states), len(words)
    body = b"".join(
        [
            struct.pack(
                _HEADER_FORMAT,
                _MAGIC,
                zlib.crc32(_serialize_frequencies(coder)),
                *sizes,
            ),
            block.doc_ids.astype("<i8"),
            block.lengths.astype("<u4"),
            states.astype("<u8"),
            words.astype("<u4"),
        ]
    )
    return body + zlib.crc32(body).to_bytes(4, "little")


def decode_block(content: bytes, coder: RansCoder) -> TokenBlock:
    body = content[:-4]
    checksum = int.from_bytes(content[-4:], "little")
    if not body.startswith(_MAGIC) or zlib.crc32(body) != checksum:
        raise ValueError("the block fails its checksum")
    _, table_checksum, n_docs, n_lanes, n_words = struct.unpack_from(
        _HEADER_FORMAT, body
    )
    if table_checksum != zlib.crc32(_serialize_frequencies(coder)):
        raise ValueError("the block was coded with another frequency table")
    layout = np.dtype(
        f"({n_docs},)<i8, ({n_docs},)<u4, ({n_lanes},)<u8, ({n_words},)<u4"
    )
    (fields,) = np.frombuffer(body, layout, offset=struct.calcsize(_HEADER_FORMAT))
    doc_ids, lengths, states, words = (fields[name].copy() for name in layout.names)
    return TokenBlock(doc_ids, lengths, coder.decode(states, words, int(lengths.sum())))


def _tokenise(
    docs: DataFrame, tokenizer_json: str, end_id: int, id_dtype: np.dtype, by_word: bool
) -> DataFrame:
    """Tokenize documents into ``ids``, packed as the narrowest type that fits the vocabulary."""

    def build_encoder():
        # Spark already runs one task per core.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        tokenizer = Tokenizer.from_str(tokenizer_json)
        tokenizer.no_truncation()
        tokenizer.no_padding()

        def encode(texts: list[str]) -> pa.Array:
            encodings = tokenizer.encode_batch_fast(texts, add_special_tokens=False)
            return pa.array([encoding.ids for encoding in encodings], TOKEN_IDS_TYPE)

        def encode_documents(texts: pa.Array) -> pa.Array:
            return pa.concat_arrays([encode([text.as_py()]) for text in texts])

        return WordCache(encode).encode if by_word else encode_documents

    encoder = WorkerSingleton(docs.sparkSession, build_encoder)

    @arrow_udf("binary")
    def tokenize_udf(texts: pa.Array) -> pa.Array:
        ids, offsets = flatten_lists(encoder.get()(texts))
        terminated_ids = np.insert(ids.astype(id_dtype), offsets[1:], end_id)
        return binary_array(terminated_ids, offsets + np.arange(len(offsets)))

    valid_df = docs.filter(col("doc_id").isNotNull())
    doc_id = col("doc_id").cast("bigint")
    return valid_df.select(doc_id, tokenize_udf(sanitize_text("text")).alias("ids"))


def _count_ids(
    tokenized_df: DataFrame, id_dtype: np.dtype, vocab_size: int
) -> np.ndarray:
    """Count occurrences of each token id. Partial and final counts have at most one row per id."""

    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(vocab_size, np.int64)
        for batch in batches:
            np.add.at(counts, flatten_bytes(batch["ids"])[0].view(id_dtype), 1)
        yield pa.record_batch({"id": np.flatnonzero(counts), "n": counts[counts > 0]})

    partial_counts_df = tokenized_df.select("ids").mapInArrow(
        count_partition, "id bigint, n bigint"
    )
    totals = partial_counts_df.groupBy("id").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(vocab_size, np.int64)
    counts[totals["id"].to_numpy()] = totals["n"].to_numpy()
    return counts


def _iter_encoded_blocks(
    batches: Iterable[pa.RecordBatch],
    coder: RansCoder,
    id_dtype: np.dtype,
    block_tokens: int,
) -> Iterator[tuple[bytes, int, int, int]]:
    """Yield each block's encoded bytes, token count, and first and last ``doc_id``."""
    for batch in batches:
        data, offsets = flatten_bytes(batch["ids"])
        doc_ids = batch["doc_id"].to_numpy()
        lengths = np.diff(offsets) // id_dtype.itemsize
        for chunk in chunk_by_size(lengths, block_tokens):
            tokens = data[offsets[chunk.start] : offsets[chunk.stop]].view(id_dtype)
            block = TokenBlock(doc_ids[chunk], lengths[chunk], tokens)
            yield encode_block(block, coder), len(tokens), block.doc_ids[
                0
            ], block.doc_ids[-1]


def _serialize_frequencies(coder: RansCoder) -> bytes:
    return coder.frequencies.astype("<u4").tobytes()


def _read_coder(folder: BinaryFolder, freq_file: str) -> RansCoder:
    with folder.open(freq_file) as file:
        return RansCoder(np.frombuffer(file.read(), "<u4").astype(np.int64))
