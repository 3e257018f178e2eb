"""Five-stage pipeline that cleans and tokenizes raw documents for training.

    spark-submit corpus_pipeline.py DATA_DIR OUTPUT

``DATA_DIR`` contains the ``documents``, ``labels`` and ``benchmark`` tables. Each stage takes the
session, the previous stage's output and that directory. The first four stages only filter rows
and preserve all input columns, regardless of name. Empty input produces empty output.
Each stage writes a Parquet table to ``OUTPUT``. Rerun the command to resume an interrupted run.
"""

import argparse
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, size, struct

from logweir.llm import queries
from logweir.llm.bpe import Vocabulary, with_token_ids
from logweir.llm.decontamination import drop_contaminated
from logweir.llm.jaccard_join import drop_near_duplicates
from logweir.llm.quality import score_quality
from logweir.llm.tables import ensure_parallelism, read_corpus_table
from logweir.llm.toxicity import score_toxicity
from logweir.session import build_session
from logweir.sources.folders import Folder, scratch_scope, new_temp_path


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a lexicon trained on ``labels``. Rows with null text are kept."""
    scored = score_toxicity(
        _pack_rows(docs), queries.build_toxicity_lexicon(spark, sf_dir)
    )
    return scored.filter(col("predicted") == 0).select("row.*")


def remove_junk(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality documents using a compression-based model. Null text is scored as empty."""
    scored = score_quality(_pack_rows(docs), queries.build_quality_model(spark, sf_dir))
    return scored.filter(col("predicted") == 1).select("row.*")


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per near-duplicate group, choosing the smallest ``doc_id``.

    Documents with no words are always kept.
    """
    return drop_near_duplicates(ensure_parallelism(docs))


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that overlap with the ``benchmark`` table. Rows with null text are kept."""
    return drop_contaminated(
        ensure_parallelism(docs), read_corpus_table(spark, sf_dir, "benchmark")
    )


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents and return ``doc_id``, ``token_ids``, ``n_tokens`` and ``lossless``.

    ``lossless`` is true if the ids decode back to the original text. Null text yields no tokens.
    """
    vocabulary = Vocabulary.from_file(queries.tokenizer_path(queries.BYTE_TOKENIZER))
    encoded = with_token_ids(ensure_parallelism(docs), vocabulary)
    n_tokens = size("token_ids").cast("bigint").alias("n_tokens")
    return encoded.select("doc_id", "token_ids", n_tokens, "lossless")


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("toxicity", remove_toxic),
    ("quality", remove_junk),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("bpe_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on ``documents`` and return the final stage's output.

    Each stage's output is written atomically under its name in ``output`` (default: a new temp
    directory) and read back. Its intermediate tables are deleted after the commit. Existing
    outputs are reused as is, so use a different output directory when the input changes.
    """
    output_dir = Folder(spark, output or new_temp_path(spark))
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage_dir = output_dir / name
        if not stage_dir.exists():
            with scratch_scope(), stage_dir.staged() as staging_path:
                stage(spark, docs, sf_dir).write.parquet(staging_path)
        docs = spark.read.parquet(stage_dir.path)
    return docs


def _pack_rows(docs: DataFrame) -> DataFrame:
    """Select ``text`` and the full row as a struct, to avoid collisions with classifier columns."""
    return ensure_parallelism(docs).select("text", struct("*").alias("row"))


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn raw documents into training tokens."
    )
    parser.add_argument(
        "data_dir", help="a folder with documents, labels and benchmark"
    )
    parser.add_argument(
        "output", help="a folder for the stages' results, the last being token ids"
    )
    arguments = parser.parse_args()
    run(build_session(), arguments.data_dir, arguments.output)
