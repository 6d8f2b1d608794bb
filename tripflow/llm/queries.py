"""Queries that run the LLM data operators on a directory of Parquet tables: `documents`, `pages` and `embeddings`."""

from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, crc32, length, lit, sha1, sha2, size

from tripflow.llm import mixing, warc
from tripflow.llm.exact_dedup import find_exact_duplicates
from tripflow.llm.frames import select_unique_documents
from tripflow.llm.html_extraction import extract_main_text
from tripflow.llm.jaccard_join import find_near_duplicates
from tripflow.llm.language_id import fit_language_model, predict_languages
from tripflow.llm.quality_rules import evaluate_quality
from tripflow.llm.sentencepiece_codec import encode
from tripflow.llm.substring_dedup import remove_repeated_spans
from tripflow.llm.token_counts import count_tokens
from tripflow.llm.top_k_search import top_k_inner_products
from tripflow.sources import storage


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return spark.read.parquet(
        storage.literal_pattern(storage.join_path(data_dir, f"{table_name}.parquet"))
    )


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text, with its length in code points and the path it was extracted from."""
    extracted_df = extract_main_text(read_table(spark, data_dir, "pages"))
    return extracted_df.select(
        "page_id",
        "url",
        "text",
        length("text").cast("long").alias("n_chars"),
        "path",
        "by_consensus",
    )


def tokenize_documents(docs: DataFrame) -> DataFrame:
    """Return each row's doc_id, SentencePiece token ids, token count, and whether the ids decode to the input text."""
    encoded_df = encode(
        docs.select("doc_id", "text", _text_sha256()),
        keep=["doc_id", "text_sha256"],
        with_decoded=True,
    )
    round_trip = sha2("decoded", 256) == col("text_sha256")
    return encoded_df.select(
        "doc_id",
        "token_ids",
        size("token_ids").cast("long").alias("n_tokens"),
        round_trip.alias("round_trip"),
    )


def document_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each document as SentencePiece token ids, with a round-trip decoding check."""
    return tokenize_documents(storage.spread(read_table(spark, data_dir, "documents")))


def exact_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's canonical copy, exact-duplicate group size, and the SHA-256 of its text."""
    docs = read_table(spark, data_dir, "documents")
    digests_df = select_unique_documents(docs, "doc_id", "text").select(
        "doc_id", _text_sha256()
    )
    return find_exact_duplicates(docs).join(digests_df, "doc_id")


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words and subword tokens in each document, for budgeting a training run."""
    return count_tokens(
        storage.spread(read_table(spark, data_dir, "documents")), keep=["doc_id"]
    )


def near_copy_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate cluster, using Jaccard similarity >= 0.85 over 4-word shingles."""
    docs = read_table(spark, data_dir, "documents")
    return find_near_duplicates(
        docs, shingle_words=4, threshold=0.85, count_links=False
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives, read them back, and return each record's metadata."""
    archive_dir = storage.join_path(storage.scratch_folder(spark, "archives"), "crawl")
    warc.write_archives(read_table(spark, data_dir, "pages"), archive_dir)
    payload_metrics = {
        "payload_bytes": length("payload").cast("long"),
        "payload_digest": sha1("payload"),
    }
    records_df = warc.read_archives(spark, archive_dir, payload_metrics).drop(
        "url", "date", "archive"
    )
    resolved_df = warc.resolve_revisits(records_df, list(payload_metrics))
    return resolved_df.select(
        "page_id", *payload_metrics, "record_type", "refers_to", "status"
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 5 inner products for every 50th vector, with components quantized to integer units of 1/256."""
    quantize_expr = "transform(embedding, x -> if(abs(x) < double('inf'), floor(256 * double(x)), NULL)) AS embedding"
    vectors_df = read_table(spark, data_dir, "embeddings").selectExpr(
        "vec_id", quantize_expr
    )
    return top_k_inner_products(vectors_df.filter("vec_id % 50 = 0"), vectors_df, k=5)


def repeated_passage_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-word spans seen in an earlier document; return the word counts and a digest of the remaining text."""
    deduplicated_df = remove_repeated_spans(
        read_table(spark, data_dir, "documents"), window_words=50
    )
    return deduplicated_df.select(
        "doc_id", "n_words", "n_removed", sha2("text", 256).alias("kept_sha256")
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the documents from training to measure accuracy."""
    held_out = crc32(col("doc_id").cast("string")) % 4 == 2
    docs = read_table(spark, data_dir, "documents").withColumn("held_out", held_out)
    return predict_languages(
        docs,
        fit_language_model(docs.filter(~col("held_out"))),
        keep=["doc_id", "held_out"],
    )


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a corpus-sized training order, weighting each source by the square root of its row count."""
    docs = read_table(spark, data_dir, "documents")
    row_counts = mixing.count_rows_by_source(docs)
    total_blocks = ceil(sum(row_counts.values()) / mixing.BLOCK_ROWS)
    return mixing.mix_sources(
        docs,
        mixing.compute_temperature_weights(row_counts),
        total_blocks,
        max_epochs=None,
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return five quality metrics per document, whether it is too short or repetitive, and whether all rules pass."""
    metric_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    evaluated_df = evaluate_quality(
        storage.spread(read_table(spark, data_dir, "documents")),
        keep=["doc_id"],
        report=metric_columns,
    )
    return evaluated_df.selectExpr(
        "doc_id",
        *metric_columns,
        "n_words < 50 OR 2 * n_repeat_words > n_words AS base_failed",
        "kept",
    )


def _text_sha256():
    return sha2(coalesce(col("text").cast("string"), lit("")), 256).alias("text_sha256")
