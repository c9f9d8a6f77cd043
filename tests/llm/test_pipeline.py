from __future__ import annotations

import os
from pathlib import Path

import tokenizers
from pyspark.sql.functions import length, lit

import corpus_pipeline
from tests.comparing import assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    create_documents_df,
    generate_text,
    with_conflicting_columns,
    replace_words,
)


def write_corpus(spark, corpus_dir: Path, rows, benchmark_items=()) -> str:
    docs = create_documents_df(spark, rows).withColumns(
        {"lang": lit(None).cast("string"), "n_chars": length("text")}
    )
    with_conflicting_columns(docs).write.parquet(str(corpus_dir / "documents.parquet"))
    create_documents_df(
        spark, enumerate(benchmark_items), "item_id long, text string"
    ).write.parquet(str(corpus_dir / "benchmark.parquet"))
    create_documents_df(spark, [], "doc_id long, quality int, toxic int").write.parquet(
        str(corpus_dir / "labels.parquet")
    )
    return str(corpus_dir)


def test_each_stage_drops_only_expected_documents(spark, any_limits, tmp_path):
    footer = "Subscribe to our letter for more stories like this."
    benchmark_item = generate_text(99, 25)
    clean_rows = [
        (100 + seed, f"{generate_text(100 + seed, 120, line_words=30)}\n{footer}")
        for seed in range(40)
    ]
    low_quality_rows = [
        (200 + seed, " $$$ ".join(generate_text(200 + seed).upper().split()))
        for seed in range(6)
    ]
    duplicate_rows = [
        (300, clean_rows[0][1]),
        (301, generate_text(7, 200)),
        (302, replace_words(generate_text(7, 200), [50, 120])),
    ]
    rows = [
        *clean_rows,
        *low_quality_rows,
        *duplicate_rows,
        (303, f"{generate_text(8)} {replace_words(benchmark_item, [12])}"),
        *EDGE_CASE_ROWS[:9],
    ]
    corpus_dir = write_corpus(spark, tmp_path, rows, [benchmark_item])

    docs, dropped_ids_by_stage = (
        spark.read.parquet(f"{corpus_dir}/documents.parquet"),
        {},
    )
    for name, stage_fn in corpus_pipeline.STAGES[:-1]:
        stage_fn(spark, docs, corpus_dir).write.parquet(str(tmp_path / name))
        input_df, docs = docs, spark.read.parquet(str(tmp_path / name))
        assert docs.schema == input_df.schema
        dropped_ids_by_stage[name] = {
            row.doc_id
            for row in input_df.select("doc_id")
            .exceptAll(docs.select("doc_id"))
            .collect()
        }
    assert dropped_ids_by_stage == {
        "quality_classifier": {*range(200, 206), 1, 2, 3, 4, None},
        "line_dedup": {300},
        "jaccard_join": {302, 5},
        "benchmark_decontamination": {303},
    }
    retained_rows = docs.collect()
    assert [row.doc_id for row in retained_rows if footer in row.text] == [100]
    assert all(row.n_chars == len(row.text) for row in retained_rows)

    reference = tokenizers.Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    )
    expected = [
        (row.doc_id, reference.encode(row.text, add_special_tokens=False).ids)
        for row in retained_rows
    ]
    assert_same_rows(
        corpus_pipeline.run(spark, corpus_dir),
        [(doc_id, ids, len(ids)) for doc_id, ids in expected],
    )


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    actual_df = corpus_pipeline.run(spark, write_corpus(spark, tmp_path, []))
    assert (actual_df.columns, actual_df.collect()) == (
        ["doc_id", "token_ids", "n_tokens"],
        [],
    )
