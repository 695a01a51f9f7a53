"""Check the corpus queries on full tables against SQL, the tokenizer libraries and held-out labels."""

import hashlib
import html
import re

import duckdb
import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from meterworks.llm import queries
from meterworks.llm.__main__ import main
from meterworks.llm.tables import BYTE_BPE, WORD_BPE, resolve_tokenizer_path
from meterworks.plain_sql import statement
from meterworks.runtime import run_concurrently
from tests.helpers import assert_same_rows, roc_auc
from tests.llm.corpora import (
    TABLES,
    is_held_out,
    get_table_path,
    build_tiktoken_encoding,
)

EXACT_QUERIES = (
    queries.benchmark_overlap,
    queries.near_duplicates,
    queries.repeated_passages,
    queries.texts_without_boilerplate,
    queries.nearest_vectors,
)
MODEL_QUERIES = (queries.document_languages, queries.document_quality)
ALL_QUERIES = (
    *EXACT_QUERIES,
    *MODEL_QUERIES,
    queries.document_token_counts,
    queries.page_texts,
    queries.token_round_trip,
)


def run(spark, data_dir, query_fns):
    """Run the queries concurrently to save time and return their Arrow results keyed by query."""
    results = run_concurrently(
        spark,
        *(
            lambda query=query: query(spark, str(data_dir)).toArrow()
            for query in query_fns
        )
    )
    return dict(zip(query_fns, results, strict=True))


@pytest.fixture(scope="module")
def results(spark, medium_dir):
    return run(spark, medium_dir, ALL_QUERIES)


@pytest.fixture(scope="module")
def beside(results, medium_dir):
    """Return a function that joins a query's result to an input table."""
    return (
        lambda query, table: results[query]
        .to_pandas()
        .merge(pd.read_parquet(get_table_path(medium_dir, table)))
    )


@pytest.mark.parametrize("query", EXACT_QUERIES, ids=lambda query: query.__name__)
def test_result_matches_reference_sql(results, medium_dir, query):
    connection = duckdb.connect()
    for table in TABLES:
        connection.read_parquet(get_table_path(medium_dir, table)).create_view(table)
    assert_same_rows(
        results[query], connection.sql(statement(query.__name__)).to_arrow_table()
    )


def test_language_model_is_accurate_on_held_out_documents(beside):
    docs = beside(queries.document_languages, "documents")
    assert list(docs.held_out) == list(map(is_held_out, docs.doc_id))
    assert (docs.lang_pred == docs.lang)[docs.held_out].mean() > 0.98
    assert docs.score.between(0, 1).all()


def test_quality_model_is_accurate_on_held_out_documents(beside):
    docs = beside(queries.document_quality, "labels").query("held_out")
    assert list(docs.predicted) == list(docs.score >= 0.3)
    assert (docs.predicted == docs.quality).mean() > 0.95
    assert roc_auc(docs.quality, docs.score) > 0.98


def test_held_out_labels_do_not_leak_into_training(
    spark, results, medium_dir, tmp_path
):
    for table, column, wrong_label in (
        ("documents", "lang", "xx"),
        ("labels", "quality", 0),
    ):
        table_pdf = pd.read_parquet(get_table_path(medium_dir, table))
        table_pdf.loc[table_pdf.doc_id.map(is_held_out), column] = wrong_label
        table_pdf.to_parquet(get_table_path(tmp_path, table))
    for query, result in run(spark, tmp_path, MODEL_QUERIES).items():
        assert_same_rows(result, results[query])


def test_token_counts_match_tokenizers_library(beside):
    docs = beside(queries.document_token_counts, "documents")
    encodings = Tokenizer.from_file(resolve_tokenizer_path(WORD_BPE)).encode_batch(
        list(docs.text), add_special_tokens=False
    )
    assert list(docs.n_tokens) == list(map(len, encodings))
    assert list(docs.over_limit) == list(docs.n_tokens > 2048)


def test_round_trip_digests_match_tiktoken_and_source_text(beside):
    reference_encoding = build_tiktoken_encoding(BYTE_BPE)
    for doc in beside(queries.token_round_trip, "documents").itertuples():
        ids = np.array(reference_encoding.encode_ordinary(doc.text), "<u4")
        assert (doc.n_tokens, doc.ids_sha256) == (
            len(ids),
            hashlib.sha256(ids).hexdigest(),
        )
        assert doc.decoded_sha256 == hashlib.sha256(doc.text.encode()).hexdigest()


def test_page_texts_match_article_content(beside):
    for page in beside(queries.page_texts, "pages").itertuples():
        article = re.search("<article>(.*)</article>", page.html, re.DOTALL)[1]
        assert page.text == " ".join(
            html.unescape(re.sub("<[^>]*>", " ", article)).split()
        )


def test_empty_tables_return_empty_results(spark, results, medium_dir, tmp_path):
    for table in TABLES:
        pq.write_table(
            pq.read_schema(get_table_path(medium_dir, table)).empty_table(),
            get_table_path(tmp_path, table),
        )
    for query, result in run(spark, tmp_path, ALL_QUERIES).items():
        assert_same_rows(result, results[query].slice(0, 0))


def test_cli_writes_query_result(results, medium_dir, tmp_path):
    main(["nearest-vectors", "--data", medium_dir, "--out", str(tmp_path / "out")])
    assert_same_rows(pq.read_table(tmp_path / "out"), results[queries.nearest_vectors])
