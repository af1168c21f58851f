"""Pipeline that turns raw documents into packed training sequences.

Each stage is a function of ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory. All stages but
the last return the retained documents with the schema unchanged. ``run`` materializes each result as Parquet on
shared storage and reads it back, so no stage is recomputed.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32, length

from sirena.llm import decontamination, line_dedup, packing, quality, simhash
from sirena.llm.queries import TRAINING_TOKENIZER
from sirena.llm.tokenization import resolve_tokenizer_path
from sirena.sources.tables import read_table
from sirena.storage import materialize


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the prose quality rules, including null and empty texts. Rules apply per row."""
    return quality.drop_low_quality(docs)


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near-duplicate lines, keeping the first occurrence, and recompute ``n_chars``.

    Documents with no remaining lines are dropped, but null and empty texts pass through. Rows with the same id
    and text get the same result.
    """
    deduplicated_df = line_dedup.drop_repeated_lines(docs)
    if "n_chars" not in docs.columns:
        return deduplicated_df
    return deduplicated_df.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the rows with the smallest id in each near-duplicate cluster. Null and empty texts form one cluster."""
    return simhash.drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain all or part of a ``benchmark`` item. Checks are per row; null texts are kept."""
    return decontamination.drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ids, their checksum and its position in a training sequence.

    A null or empty text yields a chunk containing only the end-of-text token.
    """
    packed_df = packing.pack_documents(docs, resolve_tokenizer_path(TRAINING_TOKENIZER))
    return packed_df.select(
        "doc_id",
        "piece",
        "start",
        "length",
        crc32("ids").alias("ids_crc32"),
        "sequence_id",
        "offset",
        "ids",
    )


STAGES = [
    ("quality_rules", keep_good_quality),
    ("line_dedup", remove_repeated_lines),
    ("simhash_near_dedup", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table. Returns no rows if the table is empty or fully filtered out."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
