import random
import re

import pytest

import corpus_pipeline
from tests.llm.corpora import apply_random_edits, generate_text
from thumbscale import session
from thumbscale.session import materialize_as_parquet

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, kept string, key long, row long"
RNG = random.Random(8)
QUESTION = generate_text(RNG, 15)


@pytest.fixture
def folder(spark, tmp_path):
    benchmark = spark.createDataFrame(
        [(1, QUESTION), (None, None)], "item_id long, text string"
    )
    benchmark.write.parquet(f"{tmp_path}/benchmark.parquet")
    return str(tmp_path)


def test_applies_each_stage_and_preserves_clean_documents(spark, folder):
    original = generate_text(RNG, 200)
    texts = {
        0: generate_text(RNG, 60_000),
        1: "BUY $$$ NOW " * 30,
        2: None,
        3: "",
        4: original,
        5: apply_random_edits(RNG, original, 1),
        6: f"{generate_text(RNG, 40)} {QUESTION}",
        7: f"{generate_text(RNG, 40)} me@example.org",
        None: generate_text(RNG, 30),
    }
    rows = [
        (doc_id, text, None, None, text and len(text) or None, "mine", 1, None)
        for doc_id, text in texts.items()
    ]
    docs, ids_by_stage = spark.createDataFrame([*rows, rows[4]], SCHEMA), []
    input_dtypes = docs.dtypes
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        docs = materialize_as_parquet(stage(spark, docs, folder), name)
        ids_by_stage.append(
            sorted((row.doc_id for row in docs.select("doc_id").collect()), key=str)
        )
    assert ids_by_stage == [
        [0, 4, 4, 5, 6, 7, None],
        [0, 4, 6, 7, None],
        *[[0, 4, 7, None]] * 3,
    ]

    output_by_id = {row.doc_id: row for row in docs.collect()}
    assert output_by_id[0][:8] == rows[0] and output_by_id[4][:8] == rows[4]
    assert output_by_id[7].text.endswith(" [EMAIL]") and output_by_id[7].n_chars == len(
        output_by_id[7].text
    )
    assert all(
        row.round_trip_ok and row.n_tokens == len(row.token_ids) > 0
        for row in output_by_id.values()
    )


def test_tasks_use_at_most_one_python_worker(spark, folder, monkeypatch):
    python_node_counts = []
    original_write = session._written

    def write_spy(df, path):
        python_node_counts.append(
            len(
                re.findall(
                    "MapInArrow|EvalPython",
                    df._jdf.queryExecution().sparkPlan().toString(),
                )
            )
        )
        return original_write(df, path)

    monkeypatch.setattr(session, "_written", write_spy)
    rng = random.Random(9)
    original = generate_text(rng, 200)
    rows = [
        (doc_id, text, *(None,) * 6)
        for doc_id, text in enumerate([original, apply_random_edits(rng, original, 1)])
    ]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{folder}/documents.parquet")
    assert [row.doc_id for row in corpus_pipeline.run(spark, folder).collect()] == [0]
    assert max(python_node_counts) == 1


def test_empty_corpus_returns_no_rows(spark, folder):
    spark.createDataFrame([], SCHEMA).write.parquet(f"{folder}/documents.parquet")
    assert corpus_pipeline.run(spark, folder).collect() == []


@pytest.mark.parametrize(("number", "n_rows"), list(enumerate([0, 2, 3, 3, 3])))
def test_each_stage_handles_all_null_rows(spark, folder, number, n_rows):
    _, stage = corpus_pipeline.STAGES[number]
    rows = [(None,) * 8, (None,) * 8, (1, "", *(None,) * 6)]
    assert (
        len(stage(spark, spark.createDataFrame(rows, SCHEMA), folder).collect())
        == n_rows
    )
