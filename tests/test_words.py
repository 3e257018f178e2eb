"""Tests for running word counts on synthetic documents."""

from collections import Counter

from logweir.operators.words import running_word_counts
from logweir.session import ONE_TASK_BYTES
from tests.helpers import frame, collect_rows


def make_text(num_words):
    return " ".join(f"w{n * n % 7}" for n in range(num_words))


def test_running_counts_match_python_reference_on_long_duplicate_and_null_texts(
    spark, both_plans
):
    documents = [(n, make_text(n)) for n in (129, 0, 1, 63, 64, 65, 128)]
    documents += [
        (65, make_text(65)),
        (64, "w1 other"),
        (None, make_text(70)),
        (2, None),
        (3, "  "),
    ]
    occurrences = [
        (doc_id, word_no, word)
        for doc_id, text in documents
        for word_no, word in enumerate((text or "").split(), 1)
    ]
    expected, word_counts = [], Counter()
    for doc_id, word_no, word in sorted(
        occurrences, key=lambda row: (row[0] is not None, row)
    ):
        word_counts[word] += 1
        expected.append((doc_id, word_no, word, word_counts[word]))
    assert (
        collect_rows(running_word_counts(frame(spark, "documents", documents)))
        == expected
    )


def test_running_counts_materialize_text_in_multi_word_chunks(spark, configure):
    configure({ONE_TASK_BYTES.key: -1})
    counts_df = running_word_counts(frame(spark, "documents", [(1, make_text(10_000))]))
    assert counts_df.count() == 10_000
    assert 50 < spark.read.parquet(*counts_df.inputFiles()).count() < 500
