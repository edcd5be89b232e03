from collections import Counter

import pytest

import corpus_pipeline
from conferente.llm import records
from conferente.runtime.scratch import materialize
from tests.llm.corpora import (
    TOXIC_WORDS,
    EDGE_CASE_TEXTS,
    TextGenerator,
    make_toxic_text,
    write_data_folder,
    make_documents_df,
    to_tuples,
)


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    text_gen = TextGenerator(8)
    benchmark_item = text_gen.text(40)
    clean = [(i, text_gen.text(60), "ab"[i % 2]) for i in range(300)]
    edge_cases = [(300 + i, text, None) for i, text in enumerate(EDGE_CASE_TEXTS[2:])]
    leaked = [(400 + i, f"{text_gen.text(80)} {benchmark_item}", "a") for i in range(5)]
    duplicates = [
        (500 + i, text.title().replace("É", "é"), "b") for i, text, _ in clean[:20]
    ]
    duplicates += [
        clean[0],
        (None, clean[1][1], "a"),
        (520, None, None),
        (521, "", "a"),
    ]
    toxic = [(600 + i, make_toxic_text(text_gen, TOXIC_WORDS), "a") for i in range(50)]
    labels = [(row[0], int(row in toxic)) for row in clean[:200] + toxic[:35]]
    folder = write_data_folder(tmp_path, labels=labels, benchmark=[(0, benchmark_item)])

    docs = input_df = make_documents_df(
        spark, clean + edge_cases + leaked + duplicates + toxic
    )
    expected_by_stage = [
        clean + edge_cases + leaked + duplicates,
        clean + edge_cases + leaked,
        clean + edge_cases,
    ]
    for (_, stage), expected in zip(
        corpus_pipeline.STAGES, expected_by_stage, strict=False
    ):
        docs = materialize(stage(spark, docs, folder))
        assert docs.dtypes == input_df.dtypes
        assert Counter(to_tuples(docs.select("doc_id", "text", "source"))) == Counter(
            expected
        )

    mixed = materialize(corpus_pipeline.mix_sources(spark, docs, folder))
    assert mixed.dtypes == input_df.dtypes
    source_counts = dict(to_tuples(mixed.groupBy("source").count()))
    assert source_counts["a"] / source_counts["b"] == pytest.approx(5 / 2, rel=0.02)
    written = corpus_pipeline.write_tokens(spark, mixed, folder)
    assert Counter(to_tuples(written.select("doc_id"))) == Counter(
        to_tuples(mixed.select("doc_id"))
    )


def test_run_writes_dataset_with_contiguous_offsets(spark, corpus, tmp_path):
    folder = str(tmp_path / "tokens")
    report = sorted(
        to_tuples(corpus_pipeline.run(spark, corpus, folder)), key=lambda row: row[1]
    )
    end_offsets = [start + n_tokens for _, start, n_tokens, _ in report]
    assert [row[1] for row in report] == [0, *end_offsets][:-1]
    assert records.read_index(spark, folder).count() == len(report)
