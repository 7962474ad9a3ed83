from pathlib import Path

import pytest

import corpus_pipeline
from hourbridge.llm.bpe import decode_token_ids
from hourbridge.llm.queries import read_table
from tests.llm.corpora import documents, edited, generate_prose
from tests.support import index_by_key


@pytest.fixture
def folder(spark, tmp_path):
    labels = [(key, int(key < 30)) for key in range(45)]
    spark.createDataFrame(labels, "doc_id bigint, quality int").write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    documents(spark, [generate_prose(500, 20)]).toDF("item_id", "text").write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )
    return str(tmp_path)


def test_pipeline_applies_every_stage_and_resumes_on_rerun(spark, folder, monkeypatch):
    clean = [generate_prose(seed, 60 + 5 * seed) for seed in range(30)]
    low_quality = [
        generate_prose(seed, 100).replace(" ", "$$$ ") for seed in range(30, 45)
    ]
    # The password is a dummy test value.
    with_secret = f"{generate_prose(50, 150)} password=made-up-for-the-test"
    contaminated = f"{generate_prose(51, 100)} {generate_prose(500, 12)}"
    docs = documents(
        spark,
        [
            *clean,
            *low_quality,
            clean[3],
            edited(clean[29], 1, 2),
            contaminated,
            with_secret,
            None,
        ],
        clashing=True,
    )
    docs.selectExpr("*", "bigint(length(text)) AS n_chars").write.parquet(
        f"{folder}/documents.parquet"
    )

    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    staged_before = set(checkpoint_dir.glob("staged-*"))

    result = corpus_pipeline.run(spark, folder, f"{folder}/out")

    assert set(checkpoint_dir.glob("staged-*")) == staged_before
    redacted = f"{generate_prose(50, 150)} [SECRET]"
    decoded = index_by_key(
        result.withColumn("text", decode_token_ids(spark, "ids")),
        "doc_id",
        "text",
        "n_chars",
    )
    assert decoded == {
        key: (text, len(text)) for key, text in [*enumerate(clean), (48, redacted)]
    }
    stage_dfs = [
        read_table(spark, f"{folder}/out", name)
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert [df.count() for df in stage_dfs] == [34, 32, 31, 31]
    assert all(
        df.dtypes == read_table(spark, folder, "documents").dtypes for df in stage_dfs
    )

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [(name, None) for name, _ in corpus_pipeline.STAGES]
    )
    assert corpus_pipeline.run(spark, folder, f"{folder}/out").count() == 31
    documents(spark, ["a late arrival"]).write.mode("append").parquet(
        f"{folder}/documents.parquet"
    )
    with pytest.raises(ValueError, match="other input"):
        corpus_pipeline.run(spark, folder, f"{folder}/out")


def test_empty_corpus_produces_empty_output(spark, folder):
    documents(spark, []).write.parquet(f"{folder}/documents.parquet")

    assert corpus_pipeline.run(spark, folder).count() == 0
