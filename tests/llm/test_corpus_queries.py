"""Integration tests for the built-in corpus queries and the pipeline, using the sample tables."""

import hashlib
import zlib

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit, raise_error

import corpus_pipeline
from logweir.llm import queries, queries_sql
from logweir.llm.__main__ import main
from logweir.sources.folders import Folder
from logweir.sources.intermediate import materialize
from tests.helpers import assert_same_rows, frame, collect_rows, run_sql, collect_values
from tests.llm.corpora import DOCUMENT_SCHEMA, encode_with_library


@pytest.fixture(scope="module")
def tables(data_root):
    return data_root / "sf0.01"


def get_values_by_id(data_dir, table_name, column):
    table = pq.read_table(data_dir / f"{table_name}.parquet")
    return dict(sorted(zip(table.column(0).to_pylist(), table[column].to_pylist())))


def pack_token_ids(token_ids):
    return np.array(token_ids, "<u4").tobytes()


@pytest.mark.parametrize(
    "name", ["near_duplicate_groups", "benchmark_overlap", "url_verdicts"]
)
def test_query_matches_reference_sql(spark, tables, name):
    result_df = getattr(queries, name)(spark, str(tables))
    assert_same_rows(
        result_df.toArrow(), run_sql(getattr(queries_sql, name.upper()), tables)
    )


def test_token_file_contents_match_library_encoding(spark, tables):
    expected, offset = [], 0
    for doc_id, text in get_values_by_id(tables, "documents", "text").items():
        token_ids = [*encode_with_library(queries.WORD_TOKENIZER, text), 2]
        expected.append(
            (doc_id, offset, len(token_ids), zlib.crc32(pack_token_ids(token_ids)))
        )
        offset += len(token_ids)
    assert collect_rows(queries.token_file_contents(spark, str(tables))) == expected


def test_bpe_digests_match_library_encoding_and_original_text(spark, tables):
    expected = []
    for doc_id, text in get_values_by_id(tables, "documents", "text").items():
        token_ids = encode_with_library(queries.BYTE_TOKENIZER, text)
        digests = (
            hashlib.sha256(data).hexdigest()
            for data in (pack_token_ids(token_ids), text.encode())
        )
        expected.append((doc_id, len(token_ids), *digests))
    assert collect_rows(queries.bpe_digests(spark, str(tables))) == expected


def test_cli_archives_all_pages_without_truncation(spark, tables, tmp_path):
    archive_dir = tmp_path / "archive"
    report_dir = tmp_path / "report"
    path_args = [
        f"--data-dir={tables}",
        f"--output={archive_dir}",
        f"--save={report_dir}",
    ]
    main(["archived-pages", *path_args], spark)
    expected_sizes = [
        (page_id, len(html.encode()))
        for page_id, html in get_values_by_id(tables, "pages", "html").items()
    ]
    assert (
        collect_rows(spark.read.parquet(str(report_dir)), "page_id", "payload_bytes")
        == expected_sizes
    )
    assert list(archive_dir.glob("*.warc.zst"))


def test_equal_texts_have_equal_fingerprints(spark, tables):
    texts = get_values_by_id(tables, "documents", "text")
    rows = collect_rows(queries.document_fingerprints(spark, str(tables)))
    assert (
        len({(texts[doc_id], digest) for doc_id, digest in rows})
        == len(set(texts.values()))
        < len(rows)
    )


@pytest.mark.parametrize(
    ("query", "label"),
    [(queries.toxicity_scores, "toxic"), (queries.quality_scores, "quality")],
)
def test_per_class_recall_on_held_out_documents(spark, data_root, query, label):
    data_dir = data_root / "sf0.1"
    labels = get_values_by_id(data_dir, "labels", label)
    scored_rows = collect_rows(
        query(spark, str(data_dir)), "doc_id", "held_out", "predicted"
    )
    assert all(
        held_out == (zlib.crc32(str(doc_id).encode()) % 4 == 2)
        for doc_id, held_out, _ in scored_rows
    )
    for true_label in (0, 1):
        predictions = [
            pred
            for doc_id, held_out, pred in scored_rows
            if held_out and labels.get(doc_id) == true_label
        ]
        assert predictions.count(true_label) > 0.9 * len(predictions) > 50


def test_language_accuracy_on_held_out_documents(spark, tables):
    languages = get_values_by_id(tables, "documents", "lang")
    held_out_df = queries.document_languages(spark, str(tables)).filter("held_out")
    is_correct = [
        languages[doc_id] == pred
        for doc_id, pred in collect_rows(held_out_df, "doc_id", "lang_pred")
    ]
    assert sum(is_correct) > 0.98 * len(is_correct) > 100


def test_pipeline_filters_deduplicates_and_encodes_documents(spark, tables):
    texts = get_values_by_id(tables, "documents", "text")
    encoded_df = corpus_pipeline.run(spark, str(tables))
    assert all(collect_values(encoded_df, "lossless"))
    tokens_by_doc = dict(collect_rows(encoded_df, "doc_id", "token_ids"))
    assert all(
        token_ids == encode_with_library(queries.BYTE_TOKENIZER, texts[doc_id])
        for doc_id, token_ids in tokens_by_doc.items()
    )

    groups = run_sql(queries_sql.NEAR_DUPLICATE_GROUPS, tables).to_pylist()
    overlap = run_sql(queries_sql.BENCHMARK_OVERLAP, tables).to_pylist()
    contaminated_ids = {row["doc_id"] for row in overlap if row["contaminated"]}
    assert contaminated_ids and not contaminated_ids & tokens_by_doc.keys()
    assert len({texts[doc_id] for doc_id in tokens_by_doc}) == len(tokens_by_doc)

    toxicity_labels = get_values_by_id(tables, "labels", "toxic")
    quality_labels = get_values_by_id(tables, "labels", "quality")
    singleton_ids = {
        row["doc_id"] for row in groups if not row["n_links"]
    } - contaminated_ids
    clean_ids = {
        doc_id
        for doc_id in quality_labels
        if quality_labels[doc_id] and not toxicity_labels[doc_id]
    }
    assert len(clean_ids & singleton_ids & tokens_by_doc.keys()) > 0.97 * len(
        clean_ids & singleton_ids
    )
    assert len((quality_labels.keys() - clean_ids) & tokens_by_doc.keys()) < 0.15 * len(
        quality_labels.keys() - clean_ids
    )


def test_interrupted_pipeline_resumes_and_cleans_up_intermediate_tables(
    spark, tables, output, monkeypatch
):
    materialized_dfs = []

    def filter_english(spark, docs_df, sf_dir):
        materialized_dfs.append(materialize(docs_df.filter("lang = 'en'")))
        return materialized_dfs[-1]

    def run_with_final_select(column):
        stages = [
            ("english", filter_english),
            ("last", lambda _, docs_df, __: docs_df.select(column)),
        ]
        monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
        return corpus_pipeline.run(spark, str(tables), output)

    with pytest.raises(Exception, match="interrupted"):
        run_with_final_select(raise_error("interrupted").cast("bigint").alias("doc_id"))
    english_ids = [
        doc_id
        for doc_id, lang in get_values_by_id(tables, "documents", "lang").items()
        if lang == "en"
    ]
    assert collect_values(run_with_final_select("doc_id"), "doc_id") == english_ids
    (english_df,) = materialized_dfs
    assert not any(
        Folder.of_uri(spark, file).exists() for file in english_df.inputFiles()
    )


def test_stages_handle_edge_case_rows_and_preserve_conflicting_columns(spark, tables):
    toxicity_labels = get_values_by_id(tables, "labels", "toxic")
    quality_labels = get_values_by_id(tables, "labels", "quality")
    texts = get_values_by_id(tables, "documents", "text")
    text = next(
        texts[doc_id]
        for doc_id in quality_labels
        if quality_labels[doc_id]
        and not toxicity_labels[doc_id]
        and len(texts[doc_id]) > 2_000
    )
    rows = [(1, text), (1, text), (2, text), (None, text), (3, None), (4, "")]
    conflicting_columns = (
        "score",
        "predicted",
        "row",
        "component_id",
        "words",
        "token_ids",
    )
    docs_df = frame(spark, DOCUMENT_SCHEMA, rows).withColumns(
        {name: lit(name) for name in conflicting_columns}
    )
    *filter_stages, encode_stage = (stage for _, stage in corpus_pipeline.STAGES)
    for stage in filter_stages:
        docs_df = materialize(stage(spark, docs_df, str(tables)))
    assert collect_rows(docs_df) == [
        (None, text, *conflicting_columns),
        (1, text, *conflicting_columns),
    ]
    assert collect_values(encode_stage(spark, docs_df, str(tables)), "doc_id") == [
        None,
        1,
    ]


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_returns_no_rows_for_empty_input(spark, data_root, name, stage):
    assert (
        collect_rows(
            stage(spark, frame(spark, DOCUMENT_SCHEMA, []), str(data_root / "sf0.001"))
        )
        == []
    )
