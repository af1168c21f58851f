"""Predefined corpus queries over a directory of Parquet tables: ``query(spark, data_dir) -> DataFrame``.

They read ``documents`` (``doc_id``, ``text``, ``lang``, ``source``), ``pages`` (``page_id``, ``url``, ``html``) and
``benchmark`` (``item_id``, ``text``). Each ``*_SQL`` constant is an independent DuckDB reference query for part of a
result.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    crc32,
    lower,
    lpad,
    size,
    sort_array,
)

from sirena import storage
from sirena.llm import (
    decontamination,
    language,
    licenses,
    line_dedup,
    packing,
    quality,
    simhash,
    warc,
)
from sirena.llm.tokenization import resolve_tokenizer_path
from sirena.session import run_concurrently
from sirena.sources.tables import read_table

TRAINING_TOKENIZER = "word_bpe_49k.json"


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag each document for benchmark contamination and list the leaked items and their locations."""
    documents, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    annotated = decontamination.with_leaks(
        documents.select("doc_id", "text"), benchmark
    )
    return annotated.select(
        "doc_id",
        (size("leaks") > 0).alias("contaminated"),
        size("leaks").alias("n_leaks"),
        array_min("leaks.distance").alias("min_distance"),
        "leaks",
    )


def archived_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all pages to WARC files, with revisit records for duplicate payloads, then read back and index them."""
    archive_dir = output_dir or f"{storage.create_scratch_folder(spark)}/archives"
    archives = warc.write_archives(
        warc.build_page_chunks(read_table(spark, data_dir, "pages")), archive_dir
    )
    return warc.build_record_index(warc.read_archives(archives))


ARCHIVED_PAGES_SQL = """
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes, sha256(coalesce(html, '')) AS payload_digest FROM pages
), firsts AS (
    SELECT *, if(payload_bytes >= 100, min(page_id) OVER (PARTITION BY payload_digest), page_id) AS first
    FROM payloads
)
SELECT page_id, payload_bytes, payload_digest, if(first = page_id, 'response', 'revisit') AS record_type,
    nullif(first, page_id) AS refers_to
FROM firsts
"""


def corpus_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify the language of each page (from text, markup and URL) and each document (from text and source).

    Each row has either a ``page_id`` or a ``doc_id``. The text model is trained on the labels of all documents, so
    document rows can reveal suspect labels but do not measure accuracy.
    """
    documents = read_table(spark, data_dir, "documents")
    model = language.TextModel.fit(documents)
    page_languages, document_languages = run_concurrently(
        spark,
        lambda: language.identify_languages(
            read_table(spark, data_dir, "pages"), model
        ),
        lambda: language.identify_document_languages(documents, model),
    )
    combined = page_languages.unionByName(document_languages, allowMissingColumns=True)
    return combined.select("doc_id", *page_languages.columns).drop("probabilities")


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document piece's placement in the training sequences, with a checksum instead of its token ids."""
    documents = read_table(spark, data_dir, "documents")
    pieces = packing.tokenize_into_pieces(
        documents, resolve_tokenizer_path(TRAINING_TOKENIZER, tokenizer_dir)
    )
    checksummed = pieces.withColumn("ids_crc32", crc32("ids")).drop("ids")
    return packing.pack_pieces(checksummed, packing.choose_stream_count(documents))


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that duplicate an earlier line, exactly or within 5% edit distance (minimum limit: two edits)."""
    deduplicated = line_dedup.deduplicate_lines(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    return deduplicated.select(
        "doc_id", "text", size("removed_lines").alias("n_removed"), "removed_lines"
    )


def _join_distinct_labels(labels: Column | str) -> Column:
    return array_join(sort_array(array_distinct(labels)), ",")


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the license phrases (the base matches) and license notices detected in each document."""
    return licenses.scan_licenses(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        size("phrases").cast("long").alias("n_base"),
        array_min("phrases.start_word").alias("first_word"),
        array_max("phrases.start_word").alias("last_word"),
        _join_distinct_labels("phrases.label").alias("base_labels"),
        _join_distinct_labels("labels").alias("labels"),
        "score",
        "spans",
    )


LICENSE_PHRASES_SQL = r"""
WITH texts AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM documents
), numbered AS (
    SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS start FROM texts
), places AS (
    SELECT doc_id, start, CASE
        WHEN word || ' ' || lead(word) OVER w = 'cc by' THEN 'cc-by'
        WHEN word || ' ' || lead(word) OVER w || ' ' || lead(word, 2) OVER w = 'general public license' THEN 'gpl'
        WHEN word || ' ' || lead(word) OVER w || ' ' || lead(word, 2) OVER w = 'all rights reserved' THEN 'reserved'
    END AS label
    FROM numbered WINDOW w AS (PARTITION BY doc_id ORDER BY start)
    QUALIFY label IS NOT NULL
)
SELECT doc_id, any_value(len(words)) AS n_words, count(label) AS n_base, min(start) AS first_word,
    max(start) AS last_word, coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
FROM texts LEFT JOIN places USING (doc_id)
GROUP BY doc_id
"""


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash in hexadecimal and the smallest id in its near-duplicate group."""
    groups = simhash.near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize the quality rule results for all documents and apply the base and prose policies."""
    rule_results = storage.materialize(
        quality.evaluate_rules(read_table(spark, data_dir, "documents"))
    )
    verdicts = quality.apply_policy(rule_results).withColumn(
        "base_failed", ~quality.passes_policy(quality.BASE_POLICY)
    )
    leading_cols = [
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
    ]
    return verdicts.select(
        *leading_cols,
        *(column for column in verdicts.columns if column not in leading_cols),
    )


BASE_QUALITY_SQL = r"""
WITH texts AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words,
        len(regexp_extract_all(coalesce(text, ''), '[#*$%&|<>]')) AS n_symbols,
        [line FOR line IN string_split(coalesce(text, ''), chr(10))
         IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
), numbered AS (
    SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS start FROM texts
), windows AS (
    SELECT doc_id, start,
        list(word) OVER (PARTITION BY doc_id ORDER BY start ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING) AS five
    FROM numbered
), repeated AS (
    SELECT doc_id, start FROM windows WHERE len(five) = 5 QUALIFY count(*) OVER (PARTITION BY doc_id, five) > 1
), covered AS (
    SELECT doc_id, count(DISTINCT place) AS n
    FROM (SELECT doc_id, unnest(range(start, start + 5)) AS place FROM repeated)
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(length(array_to_string(words, '')), 0) AS word_chars, n_symbols,
    len(lines) - len(list_distinct(lines)) AS n_dup_lines, coalesce(n, 0) AS n_repeat_words,
    n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed
FROM texts LEFT JOIN covered USING (doc_id)
"""


def quality_rule_ablations(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each rule of each quality policy, count the documents that fail it and those rejected by it alone."""
    return quality.compute_rule_ablations(
        quality.evaluate_rules(read_table(spark, data_dir, "documents"))
    )
