"""Command-line entry point for the corpus queries."""

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from logweir.cli import add_commands, run_command
from logweir.llm import queries

QUERIES = (
    queries.archived_pages,
    queries.url_verdicts,
    queries.document_languages,
    queries.toxicity_scores,
    queries.quality_scores,
    queries.near_duplicate_groups,
    queries.document_fingerprints,
    queries.benchmark_overlap,
    queries.bpe_digests,
    queries.token_file_contents,
)


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run a corpus query over a directory of tables, and show or save its result."""
    parser = argparse.ArgumentParser(prog="python -m logweir.llm")
    add_commands(parser, QUERIES, "QUERY")
    run_command(parser, argv, spark)


if __name__ == "__main__":
    main()
