"""End-to-end tests for the corpus pipeline, using synthetic clean and spam documents."""

from __future__ import annotations

import pyarrow as pa
import pyarrow.parquet as pq

import corpus_pipeline
from raincheck.llm.tables import load_default_piece_model
from raincheck.llm.tokenization import decode
from raincheck.runtime.scratch import materialize
from tests.llm.corpus import CONFLICTING_COLUMNS, EDGE_CASE_TEXTS, generate_text

DOCUMENT_SCHEMA = pa.struct(
    [("doc_id", pa.int64()), ("text", pa.string()), ("source", pa.string())]
)
LABEL_SCHEMA = pa.struct([("doc_id", pa.int64()), ("quality", pa.int32())])


def write_dataset(data_dir, rows, labels) -> str:
    docs_table = pa.Table.from_struct_array(pa.array(rows, DOCUMENT_SCHEMA))
    for name in CONFLICTING_COLUMNS:
        docs_table = docs_table.append_column(name, pa.repeat(name, len(rows)))
    pq.write_table(docs_table, data_dir / "documents.parquet")
    pq.write_table(
        pa.Table.from_struct_array(pa.array(labels, LABEL_SCHEMA)),
        data_dir / "labels.parquet",
    )
    return str(data_dir)


def test_each_stage_drops_expected_documents(spark, tmp_path):
    clean = [
        (n, generate_text(n, 600), "abcde"[n % 5] if n < 30 else "hot")
        for n in range(90)
    ]
    spam = [(100 + n, f"BUY{n}!! " * 600, "a") for n in range(20)]
    duplicates = [
        (200, clean[0][1], "a"),
        (201, clean[1][1].replace(" ", "  ", 1), "b"),
    ]
    labels = [(doc_id, int(doc_id < 100)) for doc_id, *_ in clean + spam]
    data_dir = write_dataset(tmp_path, clean + spam + duplicates, labels)

    docs_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    columns, ids_by_stage = docs_df.columns, []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = materialize(stage(spark, docs_df, data_dir))
        assert docs_df.columns == columns
        ids_by_stage.append({row.doc_id for row in docs_df.collect()})
    assert ids_by_stage[:3] == [
        {*range(90), 200, 201},
        {*range(1, 90), 200, 201},
        {*range(1, 90), 200},
    ]

    encoded_df = corpus_pipeline.tokenize(spark, docs_df, data_dir).orderBy("sequence")
    rows = encoded_df.select(
        "doc_id", decode("token_ids", load_default_piece_model()), "source"
    ).collect()
    # The five small sources are exhausted after six 10-row periods; the seventh starts with "hot".
    assert len(rows) == 61 and set(map(tuple, rows)) <= {*clean, *duplicates}
    assert all(
        [row.source for row in rows[n : n + 2]].count("hot") == 1
        for n in range(0, 60, 2)
    )


def test_pipeline_handles_edge_case_rows(spark, tmp_path):
    rows = [
        (n, text, None)
        for n, text in enumerate([*EDGE_CASE_TEXTS, generate_text(0, 100_000)])
    ]
    rows += [(None, "no id", "a"), (50, "repeated row", "a"), (50, "repeated row", "a")]
    result = corpus_pipeline.run(
        spark, write_dataset(tmp_path, rows, [(None, None)])
    ).collect()
    assert sorted(row.doc_id or 0 for row in result) == [0, 1, 3, 4, 5, 6, 50]
    assert all(row[name] == name for row in result for name in CONFLICTING_COLUMNS)


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_dataset(tmp_path, [], [])).collect() == []
