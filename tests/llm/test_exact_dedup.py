from pyspark.sql.functions import col, expr, input_file_name, lit

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    deduplicate_by_max_value,
)
from tests.support.compare import assert_same_rows, collect_rows
from tripflow.llm import exact_dedup
from tripflow.llm.exact_dedup import find_exact_duplicates, assign_text_ids


def brute_force_exact_duplicates(rows) -> list[tuple]:
    texts = deduplicate_by_max_value(rows)
    groups = {
        doc_id: [other_id for other_id in texts if texts[other_id] == text]
        for doc_id, text in texts.items()
    }
    return [
        (doc_id, max(group), len(group), doc_id == max(group))
        for doc_id, group in groups.items()
    ]


def test_handles_edge_case_rows_and_single_block_differences(spark):
    block_texts = [
        "aaaa",
        "aaaabbbb",
        "bbbbaaaa",
        "aaaabbbbc",
        "aaaabbbbaaaa",
        "aaaa" * 4,
        "aaaa" * 5,
        "aaaa" * 4 + "b",
        "aaaé",
    ]
    rows = list(
        enumerate(
            [text for text in EDGE_CASE_TEXTS if len(text or "") < 20] * 2
            + block_texts * 2,
            start=-3,
        )
    )
    rows += [(None, "a"), (100, "twice"), (100, "twice"), (101, "a"), (101, "twice")]
    assert_same_rows(
        find_exact_duplicates(create_documents_df(spark, rows), block_bytes=4),
        brute_force_exact_duplicates(rows),
    )


def test_distinguishes_long_texts_differing_in_last_byte(spark):
    rows = list(enumerate("x" * 3_000_000 + suffix for suffix in "aba"))
    assert_same_rows(
        find_exact_duplicates(create_documents_df(spark, rows), block_bytes=1 << 20),
        brute_force_exact_duplicates(rows),
    )


def test_duplicates_across_partitions_and_batches_share_text_id(spark, settings):
    settings(
        adaptive_coalescePartitions_enabled=False, execution_arrow_maxRecordsPerBatch=7
    )
    docs = spark.range(600).select(
        col("id").alias("key"),
        expr("if(id % 2 = 0, 'hot', string(id % 40))").alias("body"),
    )
    text_ids_df = assign_text_ids(docs, "key", "body")
    assert sorted(
        count for _, count in text_ids_df.groupBy("name").count().collect()
    ) == [15] * 20 + [300]
    assert (
        max(
            count
            for _, count in text_ids_df.groupBy(input_file_name()).count().collect()
        )
        < 200
    )


def test_distinguishes_blocks_with_colliding_hashes(spark, settings, monkeypatch):
    settings(
        adaptive_coalescePartitions_enabled=False, execution_arrow_maxRecordsPerBatch=3
    )
    monkeypatch.setattr(exact_dedup.F, "xxhash64", lambda _: lit(0))
    rows = [(doc_id, f"text {doc_id % 7}") for doc_id in range(80)]
    assert_same_rows(
        find_exact_duplicates(create_documents_df(spark, rows)),
        brute_force_exact_duplicates(rows),
    )


def test_empty_input_returns_empty_result(spark):
    result_df = find_exact_duplicates(create_documents_df(spark, []))
    assert (result_df.columns, collect_rows(result_df)) == (
        ["doc_id", "keep_id", "group_size", "kept"],
        [],
    )
