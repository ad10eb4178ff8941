from __future__ import annotations

import pyarrow as pa
import pyarrow.parquet as pq

import corpus_pipeline
from tests.llm.corpora import replace_random_words, generate_text
from tests.llm.test_bpe import library
from tests.llm.test_toxicity import make_labelled_rows

DOCUMENTS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "spans": pa.string(),
        "n_chars": pa.int64(),
    }
)


def write_data_folder(folder, texts: dict, labels: dict) -> str:
    lengths = [None if text is None else len(text) for text in texts.values()]
    columns = [list(texts), list(texts.values()), [None] * len(texts), lengths]
    pq.write_table(
        pa.table(columns, schema=DOCUMENTS_SCHEMA), folder / "documents.parquet"
    )
    schema = pa.schema({"doc_id": pa.int64(), "toxic": pa.int32()})
    pq.write_table(
        pa.table([list(labels), list(labels.values())], schema=schema),
        folder / "labels.parquet",
    )
    return str(folder)


def test_each_stage_processes_output_of_previous_stage(spark, tmp_path, monkeypatch):
    passage = generate_text(1, 60)
    original = generate_text(2, 200)
    texts = {doc_id: text for doc_id, text, _ in make_labelled_rows()}
    texts |= {
        1: original,
        2: original.replace(" ", "\t"),
        3: replace_random_words(original, 0, 2),
        4: None,
        5: "",
    }
    texts |= {
        6: f"{generate_text(6, 90)}<{passage}>",
        7: f"[{passage}]{generate_text(7, 90)}",
        8: f"{generate_text(8, 20)} blockhead",
    }
    labels = {doc_id: label for doc_id, _, label in make_labelled_rows()}
    stage_inputs = []

    def capture_input(stage_fn):
        return lambda session, docs, folder: stage_inputs.append(
            docs.toArrow()
        ) or stage_fn(session, docs, folder)

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [(name, capture_input(f)) for name, f in corpus_pipeline.STAGES],
    )

    plan = corpus_pipeline.run(
        spark, write_data_folder(tmp_path, texts, labels)
    ).collect()

    ids = [set(table["doc_id"].to_pylist()) for table in stage_inputs]
    toxic_ids = {8, *(doc_id for doc_id, label in labels.items() if label)}
    assert [before - after for before, after in zip(ids, ids[1:], strict=False)] == [
        toxic_ids,
        {2, 5},
        {3},
        set(),
    ]
    assert all(table.schema == DOCUMENTS_SCHEMA for table in stage_inputs)
    texts |= {6: f"{generate_text(6, 90)}<>", 7: f"[]{generate_text(7, 90)}"}
    for row in stage_inputs[-1].to_pylist():
        assert row["text"] == texts[row["doc_id"]] and row["n_chars"] == (
            row["text"] and len(row["text"])
        )
    assert {row.doc_id: row.n_tokens for row in plan} == {
        n: len(library().encode(texts[n] or "")) + 1 for n in ids[-1]
    }


def test_handles_empty_input(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_data_folder(tmp_path, {}, {})).collect() == []
    )
