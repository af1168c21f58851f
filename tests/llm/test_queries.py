"""Test the corpus queries against their reference SQL, and the pipeline end to end. Inline texts are synthetic."""

import pytest

import corpus_pipeline
from sirena.llm import queries
from sirena.storage import materialize
from tests.llm.corpus import COLLIDING_COLUMNS, random_text, with_colliding_columns
from tests.support import assert_matches_sql, assert_rows_equal, get_data_dir

ITEM = random_text(25, "item")
BANNER = random_text(8, "banner")
LONG = random_text(6000, "long")
TEXTS = {
    1: f"{random_text(80, 1)}\n{BANNER}",
    2: f"{BANNER}.\n{random_text(80, 2)} cc by. All rights reserved",
    3: LONG,
    4: f"{LONG} with just a few more words",
    5: LONG,
    6: f"{random_text(40, 6)} {ITEM.title()} {random_text(40, 7)}",
    7: "buy now " * 50,
    8: None,
    9: "",
    10: LONG[:15_000]
    + LONG[15_000:].replace(" ", "\n", 1)
    + " with just a few more words",
}
DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def write_tables(spark, data_dir, texts):
    rows = [
        (doc_id, text, None, "web", len(text or "")) for doc_id, text in texts.items()
    ]
    documents = spark.createDataFrame(rows, DOCUMENTS_SCHEMA).coalesce(2)
    documents.write.parquet(f"{data_dir}/documents.parquet")
    documents.selectExpr(
        "doc_id AS page_id", "source AS url", "text AS html"
    ).write.parquet(f"{data_dir}/pages.parquet")
    spark.createDataFrame([(1, ITEM)], "item_id long, text string").write.parquet(
        f"{data_dir}/benchmark.parquet"
    )
    return str(data_dir)


@pytest.fixture(scope="module")
def corpus_dir(spark, tmp_path_factory):
    return write_tables(spark, tmp_path_factory.mktemp("corpus"), TEXTS)


@pytest.mark.parametrize("tables", ["sample", "made up"])
@pytest.mark.parametrize(
    "query, statement, columns",
    [
        (queries.archived_pages, queries.ARCHIVED_PAGES_SQL, 5),
        (queries.license_report, queries.LICENSE_PHRASES_SQL, 6),
        (queries.quality_verdicts, queries.BASE_QUALITY_SQL, 7),
    ],
    ids=["archives", "licences", "quality"],
)
def test_query_matches_reference_sql(
    spark, corpus_dir, tables, query, statement, columns
):
    data_dir = get_data_dir("sf0.01") if tables == "sample" else corpus_dir
    result = query(spark, data_dir)
    assert_matches_sql(result.select(result.columns[:columns]), statement, data_dir)


def test_each_stage_filters_expected_documents_and_preserves_columns(spark, corpus_dir):
    null_id_docs = spark.createDataFrame(
        [(None, random_text(30, "no id"), None, None, None)] * 2, DOCUMENTS_SCHEMA
    )
    docs = with_colliding_columns(
        spark.read.parquet(f"{corpus_dir}/documents.parquet").union(null_id_docs)
    )
    expected_ids_by_stage = [
        [1, 2, 3, 4, 5, 6, 10],
        [1, 2, 3, 6, 10],
        [1, 2, 3, 6],
        [1, 2, 3],
    ]
    for (_, stage), ids in zip(corpus_pipeline.STAGES, expected_ids_by_stage):
        input_docs, docs = docs, materialize(stage(spark, docs, corpus_dir))
        assert docs.dtypes == input_docs.dtypes
        assert_rows_equal(
            [(row.doc_id, *row[5:]) for row in docs.collect()],
            [(n, *COLLIDING_COLUMNS) for n in (*ids, None, None)],
        )
    unique_line = TEXTS[2].split("\n")[1]
    assert docs.filter("doc_id = 2").select("text", "n_chars").first() == (
        unique_line,
        len(unique_line),
    )
    packed = corpus_pipeline.pack_sequences(spark, docs, corpus_dir)
    assert_rows_equal(
        packed.filter("piece = 0").select("doc_id"),
        [(1,), (2,), (3,), (None,), (None,)],
    )


def test_later_stages_accept_null_and_empty_texts(spark, corpus_dir):
    blank_docs = spark.read.parquet(f"{corpus_dir}/documents.parquet").filter(
        "doc_id IN (8, 9)"
    )
    results = [
        stage(spark, blank_docs, corpus_dir).collect()
        for _, stage in corpus_pipeline.STAGES
    ]
    assert [sorted(row.doc_id for row in rows) for rows in results] == [
        [],
        [8, 9],
        [8],
        [8, 9],
        [8, 9],
    ]


def test_pipeline_handles_empty_input(spark, tmp_path):
    packed = corpus_pipeline.run(spark, write_tables(spark, tmp_path, {}))
    assert packed.collect() == [] and packed.columns[:2] == ["doc_id", "piece"]
