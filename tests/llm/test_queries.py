"""Validate the corpus queries on a test dataset against DuckDB, the SentencePiece library or held-out labels."""

from functools import cache

import duckdb
import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor

from tests.llm.support import split_words
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.session import data_folder
from tripflow.llm import queries, queries_sql
from tripflow.llm.vocabularies import resolve_model_path

SQL_BY_QUERY = {
    queries.exact_copy_groups: queries_sql.EXACT_DUPLICATE_GROUPS,
    queries.near_copy_components: queries_sql.NEAR_DUPLICATE_COMPONENTS,
    queries.archived_pages: queries_sql.ARCHIVED_PAYLOADS,
    queries.nearest_embeddings: queries_sql.TOP_K_INNER_PRODUCTS,
    queries.repeated_passage_removal: queries_sql.WORDS_AFTER_SUBSTRING_DEDUP,
    queries.document_quality: queries_sql.QUALITY_FILTER_RESULTS,
}


@pytest.fixture
def folder():
    return data_folder("sf0.01")


@cache
def select(folder: str, sql: str):
    connection = duckdb.connect()
    for table_name in ("documents", "pages", "embeddings"):
        connection.execute(
            f"CREATE VIEW {table_name} AS FROM read_parquet('{folder}/{table_name}.parquet')"
        )
    return connection.sql(sql).to_arrow_table()


def read_column_by_doc_id(folder: str, column: str) -> dict:
    return dict(collect_rows(select(folder, f"SELECT doc_id, {column} FROM documents")))


@pytest.mark.parametrize("query", SQL_BY_QUERY, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(spark, folder, query):
    actual = query(spark, folder).toArrow()
    expected = select(folder, SQL_BY_QUERY[query])
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert_same_rows(collect_rows(actual), collect_rows(expected))


def test_page_main_text_matches_article_element(spark, folder):
    article_expr = "regexp_extract(html, '(?s)<article>(.*)</article>', 1)"
    article_expr = f"regexp_replace(regexp_replace({article_expr}, '</?(p|h1|br)>', chr(1), 'g'), '<[^>]*>', '', 'g')"
    decoded_expr = f"replace(replace(replace(replace({article_expr}, '&quot;', '\"'), '&lt;', '<'), '&gt;', '>'), '&amp;', '&')"
    expected = dict(
        collect_rows(select(folder, f"SELECT page_id, {decoded_expr} FROM pages"))
    )
    actual = queries.page_main_text(spark, folder).collect()
    blocks = {
        page_id: (" ".join(block.split()) for block in text.split("\x01"))
        for page_id, text in expected.items()
    }
    assert {row.page_id: row.text for row in actual} == {
        page_id: "\n".join(filter(None, blocks[page_id])) for page_id in blocks
    }
    assert all(row.n_chars == len(row.text) for row in actual)


def test_token_ids_match_sentencepiece_library(spark, folder):
    tokenizer = SentencePieceProcessor(model_file=resolve_model_path())
    expected = [
        (doc_id, ids := tokenizer.encode(text), len(ids), True)
        for doc_id, text in read_column_by_doc_id(folder, "text").items()
    ]
    assert sorted(collect_rows(queries.document_token_ids(spark, folder))) == sorted(
        expected
    )


def test_token_count_is_at_least_word_count(spark, folder):
    actual = queries.document_token_counts(spark, folder).collect()
    assert {row.doc_id: row.n_words for row in actual} == {
        doc_id: len(split_words(text))
        for doc_id, text in read_column_by_doc_id(folder, "text").items()
    }
    assert all(row.n_unknown <= row.n_words <= row.n_tokens for row in actual)


def test_language_predictions_match_held_out_labels(spark, folder):
    labels = read_column_by_doc_id(folder, "lang")
    predictions = queries.document_languages(spark, folder).collect()
    assert len(predictions) == len(labels)
    assert 0.2 < np.mean([row.held_out for row in predictions]) < 0.3
    assert (
        np.mean(
            [row.lang_pred == labels[row.doc_id] for row in predictions if row.held_out]
        )
        > 0.98
    )


def test_sources_are_weighted_by_square_root_of_size(spark, folder):
    source_sizes = dict(
        collect_rows(
            select(folder, "SELECT source, count(*) FROM documents GROUP BY source")
        )
    )
    block_counts = dict(
        queries.source_mixture(spark, folder)
        .filter("selected")
        .select("source", "slot")
        .distinct()
        .groupBy("source")
        .count()
        .collect()
    )
    blocks_per_weight = sum(block_counts.values()) / sum(
        size**0.5 for size in source_sizes.values()
    )
    assert all(
        abs(block_counts[source] - blocks_per_weight * size**0.5) < 1.01
        for source, size in source_sizes.items()
    )
