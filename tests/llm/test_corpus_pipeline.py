import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.llm.support import EDGE_CASE_TEXTS, read_sample_rows
from tests.support import assert_same_rows, rows_of
from wayclock.llm.queries import read_table
from wayclock.runtime import materialize

JUNK, COPY, QUOTE, LEAK = range(10_000, 10_004)


def write_corpus(folder, sample_folder: str, docs: list[dict]) -> str:
    """Copy the sample labels and benchmark, and write `docs` with an extra `score` column."""
    for name in ("labels", "benchmark"):
        pq.write_table(
            pq.read_table(f"{sample_folder}/{name}.parquet"), folder / f"{name}.parquet"
        )
    schema = pq.read_schema(f"{sample_folder}/documents.parquet").append(
        pa.field("score", "int8")
    )
    table = pa.Table.from_pylist([{**doc, "score": 7} for doc in docs], schema)
    pq.write_table(table, folder / "documents.parquet")
    return str(folder)


@pytest.fixture
def planted_folder(tmp_path, sample_folder):
    """Write the sample plus a synthetic case per stage, edge-case texts and a duplicate row."""
    docs = read_sample_rows(sample_folder, "documents")
    good_ids = {
        row["doc_id"]
        for row in read_sample_rows(sample_folder, "labels")
        if row["quality"]
    }
    good_docs = [
        doc for doc in docs if doc["doc_id"] in good_ids and len(doc["text"]) > 2000
    ]
    benchmark_text = max(
        (row["text"] for row in read_sample_rows(sample_folder, "benchmark")), key=len
    )
    texts = [
        " ".join(f"{word}!!" for word in good_docs[0]["text"].upper().split()),
        good_docs[0]["text"].replace(" ", "  ", 1),
        f"{good_docs[1]['text'][:900]} {benchmark_text}",
        f"{good_docs[2]['text'][:1200]} password: made.up-value",
        *EDGE_CASE_TEXTS,
    ]
    injected_docs = [{"doc_id": n, "text": text} for n, text in enumerate(texts, JUNK)]
    return write_corpus(
        tmp_path, sample_folder, [*docs, *injected_docs, good_docs[3], {}]
    )


def test_each_stage_processes_previous_stage_output(spark, planted_folder):
    docs = read_table(spark, planted_folder, "documents")
    input_dtypes, outputs = docs.dtypes, {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        docs = materialize(stage(spark, docs, planted_folder), name)
        outputs[name] = rows_of(docs)
    ids = {name: [row["doc_id"] for row in rows] for name, rows in outputs.items()}

    injected_ids = [
        set(stage_ids) & {JUNK, COPY, QUOTE, LEAK} for stage_ids in ids.values()
    ]
    assert injected_ids[:4] == [{COPY, QUOTE, LEAK}, {QUOTE, LEAK}, {LEAK}, {LEAK}]
    assert len(set(ids["near_duplicates"])) == len(ids["near_duplicates"])
    assert (
        len(ids["decontamination"]) == len(ids["secrets"]) > 0.75 * len(ids["quality"])
    )
    (redacted,) = (row for row in outputs["secrets"] if row["doc_id"] == LEAK)
    assert redacted["text"].endswith("password: [SECRET]") and redacted[
        "n_chars"
    ] == len(redacted["text"])
    assert set(ids["mixing"]) < set(ids["secrets"])
    assert {(row["copy"], row["score"]) for row in outputs["mixing"]} == {
        (0, 7),
        (1, 7),
        (2, 7),
    }
    assert_same_rows(corpus_pipeline.run(spark, planted_folder), outputs["mixing"])


def test_empty_corpus_produces_empty_output(spark, tmp_path, sample_folder):
    assert corpus_pipeline.run(
        spark, write_corpus(tmp_path, sample_folder, [])
    ).isEmpty()
