"""Pipeline stages on rows whose doc_id is null or repeats."""

from __future__ import annotations

import corpus_pipeline

SCHEMA = "doc_id long, source string, text string, n_chars long"


def documents(spark, rows: list[tuple]):
    return spark.createDataFrame([(doc_id, "host", text, len(text)) for doc_id, text in rows], SCHEMA)


def remaining(docs) -> list[tuple]:
    return sorted(((row.doc_id, row.text) for row in docs.collect()), key=str)


def prose(name: str) -> str:
    return " ".join(f"{name}{i}" for i in range(60))


def test_quality_rules_judge_rows_not_ids(spark):
    good = [(None, prose("a")), (7, prose("b"))]
    docs = documents(spark, [*good, (None, "short"), (7, "short too")])
    assert remaining(corpus_pipeline.keep_good_documents(spark, docs, "")) == sorted(good, key=str)


def test_one_near_copy_stays_whatever_the_ids(spark):
    different = [(None, prose("a")), (None, prose("b")), (7, prose("c")), (7, prose("d")), (3, prose("e"))]
    docs = documents(spark, [*different, (None, prose("a")), (None, prose("e")), (5, prose("e"))])
    assert remaining(corpus_pipeline.keep_one_near_copy(spark, docs, "")) == sorted(different, key=str)


def test_benchmark_passages_are_dropped_by_row(spark, tmp_path):
    spark.createDataFrame([(1, prose("leak"))], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    clean = [(None, prose("a")), (7, prose("b"))]
    docs = documents(spark, [*clean, (None, prose("leak")), (7, prose("leak"))])
    assert remaining(corpus_pipeline.drop_benchmark_passages(spark, docs, str(tmp_path))) == sorted(clean, key=str)


def test_secrets_are_redacted_by_row(spark):
    """The password below is made up for the test."""
    docs = documents(spark, [(None, "my password=abc123xyz here"), (7, "my password=abc123xyz here"), (7, "calm words and nothing else")])
    clean = "my [secret] here"
    assert remaining(corpus_pipeline.redact_secrets(spark, docs, "")) == sorted([(None, clean), (7, clean), (7, "calm words and nothing else")], key=str)


def test_boilerplate_lines_leave_the_text(spark):
    shared = "Subscribe to our letter today"
    own = [(i, f"{prose(f'p{i}x')}\n{shared}\n  {prose(f'q{i}x')}") for i in range(30)]
    docs = documents(spark, own)
    kept = corpus_pipeline.keep_good_documents(spark, docs, "").collect()
    assert {(row.doc_id, row.text) for row in kept} == {(i, text.replace(f"{shared}\n", "")) for i, text in own}
    assert all(row.n_chars == len(row.text) for row in kept)


def test_all_stages_on_odd_rows(spark, tmp_path):
    """Null texts, missing and repeated ids, more columns, and a table without rows; the password is made up."""
    spark.createDataFrame([(1, prose("leak"))], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    texts = [(1, prose("a")), (1, prose("b")), (None, prose("c")), (4, None), (5, ""), (6, prose("leak")), (7, prose("a")), (8, prose("d") + " password=abc123xyz")]
    rows = [(doc_id, "host", text, 0, "kept", [1]) for doc_id, text in texts]
    schema = "doc_id long, source string, text string, n_chars long, _row_key string, _lines array<int>"
    for name, given, expected in (("some", rows, {1, None, 8}), ("none", [], set())):
        folder = tmp_path / name
        spark.createDataFrame(given, schema).write.parquet(str(folder / "documents.parquet"))
        spark.read.parquet(str(tmp_path / "benchmark.parquet")).write.parquet(str(folder / "benchmark.parquet"))
        packed = corpus_pipeline.run(spark, str(folder)).collect()
        assert {row.doc_id for row in packed} == expected
        assert len(packed) == (4 if given else 0)
