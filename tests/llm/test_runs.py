"""Test interrupting and resuming a multi-stage pipeline run."""

import pytest
from pyspark.sql.functions import lit, raise_error, upper

from hooptrace.llm.runs import run_stages
from hooptrace.storage import Location, shared_root, stage
from tests.llm.support import row_multiset


def add_documents(spark, data_dir, id_range):
    null_string = lit(None).cast("string")
    columns = {
        "text": lit("text"),
        "lang": null_string,
        "source": null_string,
        "n_chars": lit(4),
    }
    docs = (
        spark.range(id_range.start, id_range.stop, numPartitions=1)
        .toDF("doc_id")
        .withColumns(columns)
    )
    docs.write.parquet(f"{data_dir}/documents.parquet", mode="append")


@pytest.fixture
def calls():
    return []


@pytest.fixture
def run(spark, tmp_path, calls):
    def run_pipeline(text_fn=upper):
        def filter_even_ids(spark, docs, data_dir):
            calls.append("even")
            return stage(docs).filter("doc_id % 2 = 0")

        def transform_text(spark, docs, data_dir):
            calls.append("loud")
            return docs.withColumn("text", text_fn("text"))

        stages = [("even", filter_even_ids), ("loud", transform_text)]
        results = run_stages(spark, stages, str(tmp_path), f"{tmp_path}/out")
        return row_multiset(results["loud"], "doc_id", "text")

    return run_pipeline


def test_resumes_from_stage_with_failed_write(spark, tmp_path, run, calls):
    add_documents(spark, tmp_path, range(4))
    with pytest.raises(Exception, match="disk lost"):
        run(lambda text: raise_error("disk lost").cast("string"))
    assert run() == run() == {(0, "TEXT"): 1, (2, "TEXT"): 1}
    assert calls == ["even", "loud", "loud"]


def test_writes_new_tables_when_documents_or_labels_change(spark, tmp_path, run, calls):
    add_documents(spark, tmp_path, range(0))
    assert run() == {}
    add_documents(spark, tmp_path, range(2))
    assert run() == {(0, "TEXT"): 1}
    spark.range(1).write.parquet(f"{tmp_path}/labels.parquet")
    run()
    assert calls == ["even", "loud"] * 3
    assert len(list((tmp_path / "out").iterdir())) == 6


def test_cleans_up_scratch_space(spark, tmp_path, run):
    add_documents(spark, tmp_path, range(4))
    scratch = Location(spark, shared_root(spark))
    before = set(scratch.names())
    run()
    assert set(scratch.names()) == before


def test_rejects_duplicate_stage_names(spark, tmp_path):
    with pytest.raises(ValueError, match="name of its own"):
        run_stages(spark, [("same", None)] * 2, str(tmp_path), str(tmp_path))
