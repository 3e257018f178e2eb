"""Tests that benchmark n-gram matches are detected and removed, leaving other content unchanged."""

import re

import pytest

from logweir.llm import decontamination
from logweir.llm.decontamination import (
    build_contamination_report,
    remove_contaminated_spans,
    drop_contaminated,
)
from logweir.session import BROADCAST_BYTES
from logweir.sources.intermediate import materialize
from tests.helpers import frame, physical_plan, collect_rows
from tests.llm.corpora import DOCUMENT_SCHEMA, EDGE_CASE_TEXTS, documents, prose, words

BENCHMARK_SCHEMA = "item_id bigint, text string"
QUESTION = words(14, seed=1)
BENCHMARK_ITEMS = [
    (10, " ".join(QUESTION)),
    (9, " ".join(QUESTION[4:]).upper()),
    (3, "Short, item 42"),
    (3, "école"),
    (None, "no id here"),
    (4, " ?! "),
    (5, None),
]


def reference_contamination(text):
    def tokenize(value):
        return re.findall(rb"[0-9a-z\x80-\xff]+", (value or "").encode().lower())

    doc_words = tokenize(text)
    matched_positions = set()
    matched_item_ids = set()
    for item_id, item_words in (
        (item_id, tokenize(item_text)) for item_id, item_text in BENCHMARK_ITEMS
    ):
        ngram_size = min(len(item_words), 10)
        ngrams = [
            item_words[start : start + ngram_size]
            for start in range(len(item_words) - ngram_size + 1)
        ]
        for start in range(len(doc_words)):
            if item_words and doc_words[start : start + ngram_size] in ngrams:
                matched_positions |= set(range(start, start + ngram_size))
                matched_item_ids.add(item_id)
    return len(doc_words), sorted(matched_positions), sorted(matched_item_ids - {None})


@pytest.fixture
def benchmark(spark):
    return frame(spark, BENCHMARK_SCHEMA, BENCHMARK_ITEMS)


def test_report_matches_brute_force_ngram_scan(spark, benchmark, both_plans):
    texts = [
        *EDGE_CASE_TEXTS,
        "".join(f"short{chr(code)}item{chr(code)}42 " for code in range(256)),
        " ".join(QUESTION[:9]),
        "-".join(QUESTION[:10]).title(),
        f"{prose(20_000)} {' '.join(QUESTION)}",
        "short item 42 SHORT_ITEM\n42; short item",
        "short item 421",
        "there is no id here",
    ]
    expected = [
        (doc_id, *reference_contamination(text)) for doc_id, text in enumerate(texts)
    ]
    assert (
        collect_rows(build_contamination_report(documents(spark, texts), benchmark))
        == expected
    )
    assert [len(row[2]) for row in expected[-6:]] == [0, 10, 14, 6, 0, 3]


def test_removes_only_contaminated_documents_or_spans(spark, benchmark, both_plans):
    schema = f"{DOCUMENT_SCHEMA}, words int, row string"
    contaminated_text = "  Keep THIS: short item 42! And this."
    clean_rows = [
        (None, "fine", 2, None),
        (1, "fine", 1, "a"),
        (1, "fine", 1, "a"),
        (2, None, 3, "b"),
    ]
    docs_df = frame(
        spark,
        schema,
        [
            *clean_rows,
            (1, contaminated_text, 4, "c"),
            (None, contaminated_text, 5, "d"),
        ],
    )
    assert collect_rows(drop_contaminated(docs_df, benchmark)) == clean_rows
    actual = collect_rows(remove_contaminated_spans(docs_df, benchmark))
    expected_text = "  Keep THIS: And this."
    assert [row for row in actual if row not in clean_rows] == [
        (None, expected_text, 5, "d"),
        (1, expected_text, 4, "c"),
    ]
    assert len(actual) == 6


def test_removes_spans_with_any_ascii_separator(spark, benchmark):
    separators = [chr(code) for code in range(128) if not chr(code).isalnum()]
    texts = [sep.join(["", "Né", "short", "item", "42", "end"]) for sep in separators]
    actual = collect_rows(remove_contaminated_spans(documents(spark, texts), benchmark))
    assert actual == list(enumerate(f"{sep}Né{sep}end" for sep in separators))


def test_prefilters_most_ngrams_when_benchmark_exceeds_broadcast_limit(
    spark, configure, monkeypatch
):
    materialized_dfs = []

    def materialize_spy(df):
        materialized_dfs.append(materialize(df))
        return materialized_dfs[-1]

    monkeypatch.setattr(decontamination, "materialize", materialize_spy)
    # Only a quarter of the 1,000 hashes fit within this broadcast limit.
    configure({BROADCAST_BYTES.key: 4_000})
    benchmark_df = frame(
        spark, BENCHMARK_SCHEMA, [(i, prose(29, seed=i)) for i in range(50)]
    )
    docs_df = documents(spark, [prose(30_000, seed=99), f"Quoted: {prose(29, seed=7)}"])
    actual = collect_rows(build_contamination_report(docs_df, benchmark_df))
    assert actual == [(0, 30_000, [], []), (1, 30, [*range(1, 30)], [7])]
    assert sum(df.count() for df in materialized_dfs) < 2_000


def test_report_handles_empty_documents_or_benchmark(spark, benchmark):
    assert (
        collect_rows(build_contamination_report(documents(spark, []), benchmark)) == []
    )
    empty_benchmark_df = frame(spark, BENCHMARK_SCHEMA, [])
    assert collect_rows(
        build_contamination_report(documents(spark, ["a b"]), empty_benchmark_df)
    ) == [(0, 2, [], [])]


def test_plan_uses_broadcast_hash_join_without_python_udfs(
    spark, benchmark, monkeypatch
):
    monkeypatch.setattr(decontamination, "materialize", lambda df: df)
    plan = physical_plan(drop_contaminated(documents(spark, ["a"]), benchmark))
    assert "BroadcastHashJoin [xxhash64" in plan
    assert not re.search("EvalPython|InPandas|InArrow|Cartesian|NestedLoop", plan)
