import pytest

import corpus_pipeline


@pytest.fixture
def folder(spark, tmp_path):
    for table in ("documents", "benchmark"):
        add_rows(spark, tmp_path, table, 0, 6)
    return str(tmp_path)


@pytest.fixture
def started(monkeypatch):
    """Patch in two stub stages and record their names as they start. The second fails on its first attempt."""
    stage_names = []

    def make_stage(name, condition):
        def apply(spark, docs, sf_dir):
            stage_names.append(name)
            if stage_names == ["even", "positive"]:
                return docs.filter("assert_true(doc_id < 4, 'interrupted') IS NULL")
            return docs.filter(condition)

        return name, apply

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [make_stage("even", "doc_id % 2 = 0"), make_stage("positive", "doc_id > 0")],
    )
    return stage_names


def add_rows(spark, folder, table, start, stop):
    spark.range(start, stop, numPartitions=1).toDF("doc_id").write.parquet(
        f"{folder}/{table}.parquet", "append"
    )


def test_pipeline_resumes_after_failure_and_reruns_on_new_input(
    spark, folder, started, outputs
):
    def run():
        return sorted(
            row.doc_id
            for row in corpus_pipeline.run(spark, folder, outputs.folder.path).collect()
        )

    with pytest.raises(Exception, match="interrupted"):
        run()
    assert run() == run() == [2, 4]
    assert started == ["even", "positive", "positive"]

    add_rows(spark, folder, "documents", 6, 8)
    assert run() == [2, 4, 6]
    add_rows(spark, folder, "benchmark", 6, 8)
    assert run() == [2, 4, 6]
    assert started[3:] == ["even", "positive"] * 2
    assert outputs.read_table("even").count() == 4
