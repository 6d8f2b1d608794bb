"""Corpus pipeline from raw documents to token ids: language filter, exact and near dedup, source mixing, tokenization.

Each stage takes (spark, docs, sf_dir) and processes all of `docs`. All but the last return only the document columns.
Empty input produces empty output. Stages that compare documents drop rows with a null id and deduplicate by id,
keeping the row with the greatest text. Texts are never truncated, so a task needs memory for a small multiple of its
longest text.
"""

from collections.abc import Callable, Sequence
from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, expr

from tripflow.llm import mixing
from tripflow.llm.exact_dedup import find_exact_duplicates
from tripflow.llm.frames import deduplicate_by_id, materialize, materialize_to
from tripflow.llm.jaccard_join import find_near_duplicates
from tripflow.llm.language_id import UNDETERMINED, fit_language_model, predict_languages
from tripflow.llm.queries import read_table, tokenize_documents
from tripflow.sources import storage

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]
MIN_LANGUAGE_SCORE = 0.5


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language classifier on the labelled documents, drop low-confidence rows, and fill in missing labels.

    Null texts and texts with no letters are dropped. If no document has a label, the remaining rows are unchanged.
    """
    docs = docs.select(DOCUMENT_COLUMNS)
    model = fit_language_model(docs)
    if not model.languages:
        return docs.filter(col("text").rlike(r"\p{L}"))
    is_confident = (col("lang_pred") != UNDETERMINED) & (
        col("score") >= MIN_LANGUAGE_SCORE
    )
    confident_df = predict_languages(docs, model).filter(is_confident)
    return confident_df.withColumn("lang", coalesce("lang", "lang_pred")).select(
        DOCUMENT_COLUMNS
    )


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate identical texts, keeping the largest id. Null text is treated as an empty string."""
    docs = _prepare_documents(docs)
    return _exclude_documents(docs, find_exact_duplicates(docs).filter("NOT kept"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id per near-duplicate cluster (5-word shingles, Jaccard >= 0.8). Blank texts are kept."""
    docs = _prepare_documents(docs)
    components_df = find_near_duplicates(
        docs, shingle_words=5, threshold=0.8, count_links=False
    )
    return _exclude_documents(docs, components_df.filter("component_id != doc_id"))


def mix_sources(
    spark: SparkSession,
    docs: DataFrame,
    sf_dir: str,
    weights: mixing.Weights | None = None,
    budget: int | None = None,
    max_sources: int = mixing.MAX_SOURCES,
) -> DataFrame:
    """Interleave the sources so that each is less than one block from its target share in every prefix of the output.

    By default each source is weighted by its size, and every document appears exactly once. With custom `weights` or
    a different document `budget`, sources are truncated or repeated to fit. Documents with a null source are treated
    as a separate source. Scheduling ties are broken by source name.
    """
    docs = _prepare_documents(docs)
    block_counts = mixing.count_blocks_by_source(
        mixing.count_rows_by_source(docs, max_sources=max_sources)
    )
    total_blocks = (
        sum(block_counts.values())
        if budget is None
        else ceil(budget / mixing.BLOCK_ROWS)
    )
    max_epochs = 1 if weights is None and budget is None else None
    positions_df = mixing.mix_sources(
        docs, weights or block_counts, total_blocks, max_epochs=max_epochs
    ).filter("selected")
    mixed_df = docs.join(
        materialize(positions_df.select("doc_id", "position"), "mixture").hint(
            "shuffle_hash"
        ),
        "doc_id",
    )
    # Partition by the known position range: a global sort would rerun the text join just to sample range boundaries.
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    partition_id = expr(
        f"int(position div {total_blocks * mixing.BLOCK_ROWS // num_partitions + 1})"
    )
    return (
        mixed_df.repartitionById(num_partitions, partition_id)
        .sortWithinPartitions("position")
        .select(DOCUMENT_COLUMNS)
    )


def encode_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row, returning doc_id, token_ids, n_tokens and round_trip. Null text yields no token ids."""
    return tokenize_documents(docs)


PIPELINE_STAGES = [
    ("language_id", keep_known_languages),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("mixing", mix_sources),
    ("sentencepiece", encode_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the pipeline on the `documents` table in `sf_dir`. Each stage writes Parquet for the next stage to read."""
    return _run_stages(PIPELINE_STAGES, spark, sf_dir)


def _run_stages(
    stages: Sequence[tuple[str, Callable]], spark: SparkSession, sf_dir: str
) -> DataFrame:
    """Run the stages in order, releasing each stage's input and intermediate tables once its output is written."""
    if not stages:
        return read_table(spark, sf_dir, "documents")
    *upstream_stages, (name, stage) = stages
    output_dir = storage.scratch_folder(spark, name)
    with storage.scratch_scope(spark):
        return materialize_to(
            stage(spark, _run_stages(upstream_stages, spark, sf_dir), sf_dir),
            output_dir,
        )


def _prepare_documents(docs: DataFrame) -> DataFrame:
    return deduplicate_by_id(docs.select(DOCUMENT_COLUMNS), "doc_id")


def _exclude_documents(docs: DataFrame, excluded_df: DataFrame) -> DataFrame:
    return docs.join(
        materialize(excluded_df.select("doc_id"), "dropped"), "doc_id", "left_anti"
    )
