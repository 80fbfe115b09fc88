from random import Random

import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from riskloom.llm.packing import PACKING_TOKENIZER
from riskloom.llm.tokens import get_tokenizer_path
from riskloom.sources.folders import Folder
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    document,
    ids_of,
    generate_prose,
)
from tests.support import create_df


def run(spark, tmp_path, rows) -> Folder:
    input_dir = Folder(spark, str(tmp_path))
    output_dir = Folder(spark, str(tmp_path / "out"))
    documents = create_df(spark, DOCUMENT_SCHEMA, rows).selectExpr(
        "*", "bigint(length(text)) AS n_chars"
    )
    documents.write.parquet(f"{input_dir.path}/documents.parquet")
    labels = create_df(spark, "doc_id long, quality int", [(n, 1) for n in range(100)])
    labels.write.parquet(f"{input_dir.path}/labels.parquet")
    corpus_pipeline.run(spark, input_dir.path, output_dir.path)
    return output_dir


def test_each_stage_consumes_previous_stage_output(spark, tmp_path):
    random = Random(15)
    clean = {
        n: generate_prose(random, 3000 if n == 1 else 90) for n in [*range(100), None]
    }
    passage = generate_prose(random, 55)
    # The text with id 202 is deliberately corrupted.
    injected = {
        200: clean[0],
        201: clean[1] + " again",
        202: generate_prose(random, 90).replace(" ", " | "),
        203: passage,
    }
    injected |= {2: f"{clean[2]}\n{passage}", 3: f"{passage} {clean[3]}"}
    texts = clean | injected | dict(enumerate(EDGE_CASE_TEXTS, 300))
    output_dir = run(
        spark, tmp_path, [document(*row) for row in [*texts.items(), (4, clean[4])]]
    )

    tables = [
        spark.read.parquet((output_dir / name).current().path)
        for name, _ in corpus_pipeline.STAGES
    ]
    assert (
        tables[0].schema == tables[1].schema == tables[2].schema
        and "odd.name" in tables[0].columns
    )
    filtered, deduplicated, trimmed, pieces = (table.collect() for table in tables)
    assert {row.doc_id for row in filtered} == {*clean, 200, 201, 203}
    assert len(deduplicated) == len(clean) + 1 and {
        row.doc_id for row in deduplicated
    } == {*clean, 203}
    assert {row.doc_id: row.text.strip() for row in trimmed} == clean
    assert all(row.n_chars == len(row.text) for row in trimmed)
    packed_ids = {doc_id: [] for doc_id in clean}
    for piece in sorted(pieces, key=lambda piece: piece.start):
        packed_ids[piece.doc_id] += ids_of(piece.ids)
    tokenizer = Tokenizer.from_file(get_tokenizer_path(PACKING_TOKENIZER))
    for doc_id, text in clean.items():
        assert packed_ids[doc_id] == [
            *tokenizer.encode(text, add_special_tokens=False).ids,
            2,
        ]


def test_interrupted_run_resumes_after_last_completed_stage_with_empty_output(
    spark, tmp_path, monkeypatch
):
    started_stages = []
    failing_stages = ["substring_dedup"]

    def wrap_stage(name, stage):
        def run_stage(*args):
            started_stages.append(name)
            if name in failing_stages:
                raise InterruptedError
            return stage(*args)

        return name, run_stage

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [wrap_stage(*stage) for stage in corpus_pipeline.STAGES],
    )
    with pytest.raises(InterruptedError):
        run(spark, tmp_path, [document(1, None)])
    started_stages[:], failing_stages[:] = [], []
    assert (
        corpus_pipeline.run(spark, str(tmp_path), str(tmp_path / "out")).collect() == []
    )
    assert started_stages == ["substring_dedup", "packing"]

    new_labels = create_df(spark, "doc_id long, quality int", [(500, 0)])
    new_labels.write.mode("append").parquet(f"{tmp_path}/labels.parquet")
    failing_stages.append("quality_rules")
    with pytest.raises(InterruptedError):
        corpus_pipeline.run(spark, str(tmp_path), str(tmp_path / "out"))


@pytest.mark.parametrize(
    ("stage", "ids_left"),
    [
        (corpus_pipeline.keep_one_of_each_group, [1, 3, None]),
        (corpus_pipeline.cut_repeated_passages, [1, 2, None]),
        (corpus_pipeline.pack, [1, 2, 3, 3, None]),
    ],
)
def test_downstream_stages_handle_nulls_empty_text_and_duplicates(
    spark, stage, ids_left
):
    duplicate = document(3, generate_prose(Random(1), 60))
    rows = [
        document(1, None, None, None),
        document(2, ""),
        duplicate,
        duplicate,
        document(None, generate_prose(Random(2), 60)),
    ]
    result = stage(spark, create_df(spark, DOCUMENT_SCHEMA, rows), "unused")
    assert sorted((row.doc_id for row in result.collect()), key=str) == ids_left
