import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from corpus_pipeline import DOCUMENT_COLUMNS, PIPELINE_STAGES
from tests.llm.support import create_documents_df
from tests.llm.test_language_id import generate_text
from tests.support.compare import collect_rows
from tripflow.llm.frames import materialize
from tripflow.sources import storage

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def make_document(
    doc_id: int | None,
    text: str | None,
    language: str | None = "es",
    source: str | None = "hot",
) -> tuple:
    return doc_id, text, language, source, None if text is None else len(text)


def test_each_stage_drops_only_expected_rows(spark):
    clean_rows = [
        make_document(doc_id, generate_text("es", doc_id, 150)) for doc_id in range(100)
    ]
    clean_rows += [
        make_document(
            doc_id,
            generate_text("de", doc_id, 150),
            "de",
            ("a", "b", "c", None)[doc_id % 4],
        )
        for doc_id in range(100, 132)
    ]
    clean_rows += [make_document(200, generate_text("de", 0, 100_000), None, "a")]
    non_alpha_rows = [
        make_document(300, None),
        make_document(301, ""),
        make_document(302, "4 8 15"),
    ]
    duplicates = [
        make_document(-1, clean_rows[0][1]),
        clean_rows[1],
        make_document(None, generate_text("es", 999)),
    ]
    near_duplicates = [
        make_document(400 + n, f"{clean_rows[2][1]} la{n}") for n in range(3)
    ]
    docs = create_documents_df(
        spark, clean_rows + non_alpha_rows + duplicates + near_duplicates, SCHEMA
    )
    stage_outputs = []
    for name, stage in PIPELINE_STAGES[:-1]:
        docs = materialize(stage(spark, docs, ""), name)
        assert docs.columns == DOCUMENT_COLUMNS
        stage_outputs.append(docs.collect())

    language_filter_ids, exact_dedup_ids, near_dedup_ids, mixed_ids = (
        {row.doc_id for row in rows} for rows in stage_outputs
    )
    assert language_filter_ids == {
        row[0] for row in clean_rows + duplicates + near_duplicates
    }
    assert exact_dedup_ids == {row[0] for row in clean_rows + near_duplicates} and len(
        stage_outputs[1]
    ) == len(exact_dedup_ids)
    assert near_dedup_ids == {row[0] for row in clean_rows}
    assert {row.lang for row in stage_outputs[0] if row.doc_id == 200} == {"de"}
    assert mixed_ids == near_dedup_ids and len(stage_outputs[3]) == len(near_dedup_ids)
    encoded_rows = PIPELINE_STAGES[-1][1](spark, docs, "").collect()
    assert {
        row.doc_id
        for row in encoded_rows
        if row.round_trip and row.n_tokens == len(row.token_ids) > 0
    } == mixed_ids


@pytest.mark.parametrize(
    ("number", "kept"),
    [
        (0, [None, 3, 3]),
        (1, [2, 3]),
        (2, [1, 2, 3]),
        (3, [1, 2, 3]),
        (4, [None, 1, 2, 3, 3]),
    ],
)
def test_each_stage_handles_nulls_in_every_column(spark, number, kept):
    rows = [
        (None, "text", None, None, None),
        (1, None, None, None, None),
        (2, "", None, None, None),
        *[(3, "text", None, None, None)] * 2,
    ]
    result_df = PIPELINE_STAGES[number][1](
        spark, create_documents_df(spark, rows, SCHEMA), ""
    )
    assert (
        sorted(
            (doc_id for (doc_id,) in collect_rows(result_df.select("doc_id"))),
            key=lambda doc_id: doc_id or 0,
        )
        == kept
    )


def test_run_handles_empty_input_and_cleans_up_intermediate_tables(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(storage, "shared_folder", lambda _: str(tmp_path))
    types = [pa.int64(), pa.string(), pa.string(), pa.string(), pa.int64()]
    pq.write_table(
        pa.schema(zip(DOCUMENT_COLUMNS, types)).empty_table(),
        tmp_path / "documents.parquet",
    )
    result_df = corpus_pipeline.run(spark, str(tmp_path))
    assert (result_df.columns, collect_rows(result_df)) == (
        ["doc_id", "token_ids", "n_tokens", "round_trip"],
        [],
    )
    assert [
        folder.name.partition("-")[0] for folder in (tmp_path / "tripflow").iterdir()
    ] == ["sentencepiece"]


def test_mix_sources_preserves_source_counts_in_large_corpus(spark):
    source_expr = "if(id % 3 = 0, 'hot', string(int(sqrt(id % 361)))) AS source"
    docs = spark.range(900_000).selectExpr(
        "id AS doc_id", "'a' AS text", "'en' AS lang", source_expr, "1L AS n_chars"
    )
    source_counts = dict(docs.groupBy("source").count().collect())
    assert (
        dict(
            corpus_pipeline.mix_sources(spark, docs, "")
            .groupBy("source")
            .count()
            .collect()
        )
        == source_counts
    )


def test_mix_sources_keeps_long_tail_documents_and_interleaves_by_weight(spark):
    source_expr = "if(id < 30000, 'large ' || id % 3, string(id)) AS source"
    docs = spark.range(31_000).selectExpr(
        "id AS doc_id", "'a' AS text", "'en' AS lang", source_expr, "1L AS n_chars"
    )
    assert sorted(
        corpus_pipeline.mix_sources(spark, docs, "").toArrow()["doc_id"].to_pylist()
    ) == list(range(31_000))
    weighted_df = corpus_pipeline.mix_sources(
        spark, docs, "", {"large 0": 1, "large 1": 2}, budget=240
    )
    assert (
        weighted_df.toArrow()["source"].to_pylist()
        == [f"large {n}" for n in (1, 0, 1) for _ in range(8)] * 10
    )
