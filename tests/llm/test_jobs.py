"""Test the built-in jobs against reference SQL and on empty tables, and the pipeline on targeted cases."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import length, lit

import corpus_pipeline
from layered_mart.llm import jobs
from layered_mart.llm.__main__ import main
from tests.llm.corpora import make_documents, generate_words
from tests.sql_check import assert_results_equal, collect_result, query

NON_SQL_COLUMNS = {
    jobs.benchmark_overlap: [],
    jobs.repeated_passages: [],
    jobs.quality_verdicts: ["kept", "reason"],
    jobs.url_verdicts: ["verdict", "mined_rule"],
}
JOBS_WITHOUT_SQL = [
    jobs.simhash_groups,
    jobs.token_counts,
    jobs.packing_plan,
    jobs.surrogate_texts,
    jobs.token_file_index,
]


@pytest.fixture(scope="module")
def empty_corpus(test_data, tmp_path_factory):
    folder = tmp_path_factory.mktemp("corpus")
    for name in ("documents", "benchmark", "pages", "labels"):
        schema = pq.read_schema(test_data / "sf0.001" / f"{name}.parquet")
        pq.write_table(schema.empty_table(), folder / f"{name}.parquet")
    return str(folder)


@pytest.mark.parametrize("job", NON_SQL_COLUMNS)
def test_job_matches_reference_sql(spark, test_data, job):
    expected = query(test_data / "sf0.001", jobs.get_expected_sql(job.__name__))
    assert_results_equal(
        collect_result(job(spark, str(test_data / "sf0.001"))),
        expected,
        NON_SQL_COLUMNS[job],
    )


@pytest.mark.parametrize(
    "job", [*NON_SQL_COLUMNS, *JOBS_WITHOUT_SQL, corpus_pipeline.run]
)
def test_empty_input_returns_empty_result(spark, empty_corpus, job):
    assert job(spark, empty_corpus).collect() == []


def test_cli_writes_complete_job_output(spark, test_data, tmp_path):
    main(
        [
            "formatted_chats",
            str(test_data / "sf0.001"),
            "--output",
            str(tmp_path / "chats"),
        ],
        spark,
    )
    num_turns = (
        spark.read.parquet(str(tmp_path / "chats")).agg(F.sum("n_turns")).first()[0]
    )
    assert (
        num_turns
        == pq.read_metadata(test_data / "sf0.001" / "conversations.parquet").num_rows
    )


def test_each_stage_handles_its_target_case_and_preserves_columns(spark, tmp_path):
    clean_text = " ".join(generate_words(1, 5000))
    question = " ".join(generate_words(2, 30))
    # The email address is synthetic.
    pii_text = " ".join([*generate_words(3, 40), "jo@example.com"])
    texts = [
        clean_text,
        None,
        "spam " * 100,
        clean_text.upper(),
        f"{question} and its answer",
        pii_text,
        pii_text,
    ]
    conflicting_columns = [
        "kept",
        "row",
        "identity",
        "spans",
        "replaced",
        "length",
        "a.b",
    ]
    docs = make_documents(spark, texts, [0, 1, 2, 3, 4, 5, 5]).withColumn(
        "n_chars", length("text").cast("bigint")
    )
    docs = docs.withColumns(dict.fromkeys(conflicting_columns, lit("own")))
    pq.write_table(
        pa.table({"item_id": [1], "text": [question]}), tmp_path / "benchmark.parquet"
    )
    input_dtypes, results = docs.dtypes, []
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        stage(spark, docs, str(tmp_path)).write.parquet(str(tmp_path / name))
        docs = spark.read.parquet(str(tmp_path / name))
        results.append(docs.orderBy("doc_id").collect())
    ids_by_stage = [[row.doc_id for row in rows] for rows in results]
    assert ids_by_stage[:4] == [[0, 3, 4, 5, 5], [0, 4, 5], [0, 5], [0, 5]] and set(
        ids_by_stage[4]
    ) == {0, 5}
    clean_row, pii_row = results[3]
    assert (
        clean_row.text == clean_text
        and "@" in pii_row.text
        and "jo@example.com" not in pii_row.text
    )
    assert all(
        row.n_chars == len(row.text)
        and {row[name] for name in conflicting_columns} == {"own"}
        for row in results[3]
    )


def test_pipeline_retains_most_high_quality_documents_and_fills_sequences(
    spark, test_data
):
    folder = test_data / "sf0.01"
    chunks = corpus_pipeline.run(spark, str(folder)).drop("ids").collect()
    labels = query(folder, "SELECT doc_id, quality FROM labels").rows
    packed_ids = {row.doc_id for row in chunks}
    high_quality_ids, low_quality_ids = (
        {row.doc_id for row in labels if row.quality == quality} for quality in (1, 0)
    )
    assert len(high_quality_ids & packed_ids) > 0.8 * len(high_quality_ids) and len(
        low_quality_ids & packed_ids
    ) < 0.2 * len(low_quality_ids)
    assert sum(row.length for row in chunks) > 0.99 * 4096 * len(
        {row.sequence_id for row in chunks}
    )
