"""Tests for the corpus jobs and pipeline, using production settings on the sample tables."""

from __future__ import annotations

import math
import re
import zlib

import pytest

import corpus_pipeline
from casebook.llm import queries, queries_sql
from casebook.llm.__main__ import main
from casebook.llm.simhash import find_near_duplicate_groups
from casebook.sources.tables import create_literal_df
from tests.helpers import (
    assert_matches_sql,
    assert_rows_equal,
    crash_in,
    get_parquet_mtimes,
    get_query_plan,
    run_duckdb_query,
)
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    ascii_lower,
    numbered,
    with_conflicting_columns,
)

LICENSE_FAMILIES = {
    "mit license": "mit",
    "apache license": "apache",
    "general public license": "gpl",
}


@pytest.fixture(scope="module")
def larger_dir(sample_dir):
    return sample_dir.removesuffix("sf0.01") + "sf0.1"


def fold(doc_id, n_folds):
    return zlib.crc32(str(doc_id).encode()) % n_folds


def write_documents_dir(directory, docs):
    docs.write.parquet(str(directory / "documents.parquet"))
    labels = create_literal_df(docs.sparkSession, [], "doc_id bigint, toxic int")
    labels.write.parquet(str(directory / "labels.parquet"))
    return str(directory)


def test_license_family_counts_include_suppressed_matches(spark, sample_dir, tmp_path):
    texts = [
        text for (text,) in run_duckdb_query(sample_dir, "SELECT text FROM documents")
    ]
    # This license notice is synthetic test data.
    texts += [
        None,
        "Lesser General Public License; not released under MIT-License. MIT license",
    ]
    scanned = queries.scan_licenses(
        spark, write_documents_dir(tmp_path, numbered(spark, texts))
    )
    for text, row in zip(texts, sorted(scanned.collect()), strict=True):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))
        ngrams = (
            (n, " ".join(words[n : n + k])) for n in range(len(words)) for k in (2, 3)
        )
        matches = {
            n: LICENSE_FAMILIES[ngram]
            for n, ngram in ngrams
            if ngram in LICENSE_FAMILIES
        }
        position_range = min(matches, default=None), max(matches, default=None)
        assert row[1:6] == (
            len(words),
            len(matches),
            *position_range,
            ",".join(sorted({*matches.values()})),
        )
        assert {*matches.values()} <= {*row.labels.split(",")}
    assert (row.labels, row.resolved_labels) == ("gpl,lgpl,mit", "lgpl,mit")


def test_url_filter_matches_sql(spark, larger_dir):
    assert_matches_sql(
        queries.filter_urls(spark, larger_dir), queries_sql.FILTER_URLS, larger_dir
    )


@pytest.mark.parametrize(
    ("job", "columns"),
    [
        (queries.scan_licenses, "doc_id:bigint,text:string"),
        (queries.filter_urls, "page_id:bigint,url:string"),
        (queries.score_toxicity, "doc_id:bigint,text:string"),
        (queries.identify_languages, "doc_id:bigint,text:string"),
    ],
)
def test_scoring_plan_has_one_pruned_scan_one_udf_and_no_shuffle(
    spark, sample_dir, job, columns
):
    plan = get_query_plan(job(spark, sample_dir))
    assert re.findall(r"ReadSchema: struct<(.*)>", plan) == [columns]
    assert len(re.findall(r"\) ArrowEvalPython", plan)) == 1 and "Exchange" not in plan


def test_toxicity_recall_and_false_positive_rate_on_held_out_set(spark, larger_dir):
    labels = dict(run_duckdb_query(larger_dir, "SELECT doc_id, toxic FROM labels"))
    pdf = queries.score_toxicity(spark, larger_dir).toPandas()
    assert (pdf.held_out == [fold(doc_id, 3) == 1 for doc_id in pdf.doc_id]).all()
    flag_rate_by_label = (
        pdf[pdf.held_out].groupby(pdf.doc_id.map(labels)).predicted.mean()
    )
    assert flag_rate_by_label[0] < 0.005 and flag_rate_by_label[1] > 0.8


def test_language_identification_accuracy_on_held_out_set(spark, sample_dir):
    labels = dict(run_duckdb_query(sample_dir, "SELECT doc_id, lang FROM documents"))
    pdf = queries.identify_languages(spark, sample_dir).toPandas()
    assert (pdf.held_out == [fold(doc_id, 5) == 0 for doc_id in pdf.doc_id]).all()
    assert (pdf.lang_pred == pdf.doc_id.map(labels))[pdf.held_out].mean() > 0.99


def test_each_source_is_within_one_document_of_its_target(spark, sample_dir):
    pdf = queries.mix_sources(spark, sample_dir).toPandas()
    sources = pdf.groupby("source").agg(
        {"taken": "sum", "target": "max", "size": "max"}
    )
    assert sources.target.sum() == pytest.approx(1.5 * pdf["size"].sum())
    assert ((sources.taken - sources.target).abs() < sources["size"]).all()
    assert pdf.doc_id.is_unique and (pdf.taken <= 2 * pdf["size"]).all()


def test_embedding_groups_match_sql(spark, larger_dir):
    groups = queries.group_near_embeddings(spark, larger_dir)
    assert_matches_sql(groups, queries_sql.GROUP_NEAR_EMBEDDINGS, larger_dir)


def test_cli_writes_chats_with_all_turns(spark, sample_dir, tmp_path):
    main(["format_chats", sample_dir, str(tmp_path)])
    chats = spark.read.parquet(str(tmp_path / "result")).select("conv_id", "n_turns")
    assert_rows_equal(
        chats,
        run_duckdb_query(
            sample_dir, "SELECT conv_id, count(*) FROM conversations GROUP BY 1"
        ),
    )


def test_duplicate_texts_have_same_fingerprint(spark, sample_dir):
    docs = queries.read_corpus_table(spark, sample_dir)
    rows = (
        queries.fingerprint_documents(spark, sample_dir).join(docs, "doc_id").collect()
    )
    assert len({(row.text, *row.fingerprint) for row in rows}) == len(
        {row.text for row in rows}
    )


def test_pipeline_chains_stages_and_resumes_after_failure(spark, sample_dir, tmp_path):
    with crash_in(queries, "packed_pieces"):
        corpus_pipeline.run(spark, sample_dir, str(tmp_path))
    mtimes_before_resume = get_parquet_mtimes(tmp_path)
    chunks = corpus_pipeline.run(spark, sample_dir, str(tmp_path)).toPandas()
    assert mtimes_before_resume.items() < get_parquet_mtimes(tmp_path).items()
    (run_dir,) = tmp_path.glob("input-*")
    stages = [
        spark.read.parquet(str(run_dir / name))
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    non_toxic, language_filtered, deduplicated, mixed = stages
    docs = queries.read_corpus_table(spark, sample_dir)
    assert all(stage.dtypes == docs.dtypes for stage in stages)
    scores = queries.score_toxicity(spark, sample_dir)
    assert_rows_equal(
        non_toxic.select("doc_id"), scores.where("predicted = 0").select("doc_id")
    )
    assert (
        docs.count()
        > non_toxic.count()
        >= language_filtered.count()
        > 0.99 * non_toxic.count()
    )
    groups = (
        find_near_duplicate_groups(language_filtered).select("component_id").distinct()
    )
    assert_rows_equal(deduplicated.select("doc_id"), groups)
    assert (
        mixed.subtract(deduplicated).isEmpty()
        and mixed.count() > 1.3 * deduplicated.count()
    )
    assert_rows_equal(mixed.select("doc_id"), zip(chunks.doc_id[chunks.piece == 0]))
    assert chunks.sequence_id.nunique() <= 1.005 * math.ceil(chunks.length.sum() / 2048)


@pytest.mark.parametrize("lang", ["en", None])
def test_stages_handle_nulls_duplicates_and_column_conflicts(spark, tmp_path, lang):
    texts = [None, "", "12 !", "one two", "one two", "long " * 50_000]
    rows = [(n, text, lang, None) for n, text in enumerate(texts)] * 2 + [
        (None, "x", None, "s")
    ]
    docs = input_df = with_conflicting_columns(
        create_literal_df(spark, rows, DOCUMENTS_SCHEMA)
    )
    data_dir = write_documents_dir(tmp_path, docs)
    row_counts = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, data_dir).checkpoint()
        assert docs.dtypes == input_df.dtypes
        row_counts.append(docs.where("language = 'mine' AND toxicity = 'mine'").count())
    assert row_counts[:3] == ([13, 7, 3] if lang else [13, 13, 5])
    assert (
        corpus_pipeline.pack(spark, docs, data_dir).where("piece = 0").count()
        == row_counts[3]
        > 0
    )


def test_pipeline_handles_empty_input(spark, tmp_path):
    result = corpus_pipeline.run(
        spark,
        write_documents_dir(tmp_path, create_literal_df(spark, [], DOCUMENTS_SCHEMA)),
    )
    assert result.collect() == [] and result.columns[-2:] == ["sequence_id", "offset"]
