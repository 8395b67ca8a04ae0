"""Test that results are unchanged when tasks fail after producing their output and are retried."""

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import TaskContext

import corpus_pipeline
from layered_mart.llm import columns, token_files
from layered_mart.llm.jobs import BYTE_VOCABULARY
from layered_mart.llm.tokenizer import Encoder, Vocabulary
from tests.llm.corpora import make_documents, generate_overlapping_texts, generate_words


def fail_first_attempts(monkeypatch, module, name, marker_dir):
    """Patch a generator to fail after its last item on each task's first attempt, leaving a file in ``marker_dir``."""
    original = getattr(module, name)

    def yield_then_fail(*args):
        yield from original(*args)
        if TaskContext.get().attemptNumber() == 0:
            (marker_dir / f"{TaskContext.get().taskAttemptId()}.lost").touch()
            raise OSError("this failure is made up for the test")

    monkeypatch.setattr(module, name, yield_then_fail)


def test_shards_from_failed_attempts_are_not_read_or_counted(
    spark, tmp_path, monkeypatch
):
    texts = generate_overlapping_texts(1, 50)
    vocabulary = Vocabulary.read(BYTE_VOCABULARY)
    path = tmp_path / "tokens"
    fail_first_attempts(monkeypatch, token_files, "_write_shard", tmp_path)
    manifest = token_files.write_token_files(
        make_documents(spark, texts), str(path), vocabulary, 0
    )
    rows = token_files.read_token_files(spark, str(path)).orderBy("start").collect()
    assert (
        len(list(path.glob("shards/*.zst")))
        == 2 * len(list(tmp_path.glob("*.lost")))
        > 0
    )
    assert [row.ids for row in rows] == Encoder(vocabulary).encode(
        pa.array(texts), 0
    ).to_pylist()
    assert (manifest["documents"], manifest["tokens"]) == (
        len(texts),
        sum(row.n_tokens for row in rows),
    )


def test_pipeline_output_is_unchanged_by_task_retries(spark, tmp_path, monkeypatch):
    # The email addresses are synthetic.
    texts = [
        " ".join([*generate_words(seed % 25, 300), f"user{seed % 5}@example.com"])
        for seed in range(30)
    ]
    pq.write_table(
        pa.table({"doc_id": range(len(texts)), "text": texts}),
        tmp_path / "documents.parquet",
    )
    pq.write_table(
        pa.table({"item_id": [1], "text": [texts[7][:400]]}),
        tmp_path / "benchmark.parquet",
    )
    baseline = sorted(corpus_pipeline.run(spark, str(tmp_path)).collect())
    fail_first_attempts(monkeypatch, columns, "slices", tmp_path)
    assert sorted(corpus_pipeline.run(spark, str(tmp_path)).collect()) == baseline
    assert {row.doc_id for row in baseline} == set(range(25)) - {7}
    assert len(list(tmp_path.glob("*.lost"))) >= len(corpus_pipeline.STAGES)
