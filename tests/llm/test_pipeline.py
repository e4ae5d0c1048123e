"""Corpus pipeline tests. The documents are synthetic, and the insult in them is an invented word."""

import corpus_pipeline
from staywatch.llm.queries import corpus_table
from staywatch.session import run_concurrently
from staywatch.sources.workspace import materialize_to_parquet
from tests.llm import corpora
from tests.llm.corpora import (
    assert_conflicting_columns_preserved,
    random_text,
    with_conflicting_columns,
)


def test_each_stage_removes_only_its_target_documents(spark, tmp_path, vocabulary):
    benchmark_text = random_text(-1, 15)
    footer = "All rights reserved"
    texts = {n: random_text(n, 80) for n in range(2, 90)} | {0: None, 1: ""}
    toxic_texts = {
        n: f"{random_text(n, 30)} snarp {random_text(-n, 30)} snarp"
        for n in range(100, 130)
    }
    texts |= toxic_texts | {
        200: f"{random_text(200, 50)}\n{footer}",
        201: f"{footer}\n{random_text(201, 50)}",
    }
    texts |= {
        300: f"{texts[2]} again",
        301: texts[2].replace(" ", "  "),
        400: f"{random_text(400, 900)} {benchmark_text.upper()}",
    }
    texts |= {500: texts[3], 501: f"{texts[4]}\n \n{footer}"}
    corpus_dir = corpora.write(
        tmp_path,
        documents=[(n, text, "en", None, len(text or "")) for n, text in texts.items()],
        labels=[(n, 1, int(n in toxic_texts)) for n in texts if n < 125],
        benchmark=[(0, benchmark_text)],
    )
    docs_df = with_conflicting_columns(
        corpus_table(spark, corpus_dir, "documents"),
        "score",
        "n_lines",
        "kept",
        "document",
    )
    remaining_ids, removed_by_stage = set(texts), []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        input_dtypes, docs_df = docs_df.dtypes, materialize_to_parquet(
            stage(spark, docs_df, corpus_dir)
        )
        assert docs_df.dtypes == input_dtypes
        rows_by_id = {row.doc_id: row for row in docs_df.collect()}
        removed_by_stage.append(remaining_ids - set(rows_by_id))
        remaining_ids = set(rows_by_id)
    assert removed_by_stage == [set(toxic_texts), {500, 501}, {300, 301}, {400}]
    assert_conflicting_columns_preserved(rows_by_id.values())
    expected = {n: texts[n] or "" for n in remaining_ids} | {201: random_text(201, 50)}
    assert {n: (row.text, row.n_chars) for n, row in rows_by_id.items()} == {
        n: (t, len(t)) for n, t in expected.items()
    }
    encoded_rows = corpus_pipeline.STAGES[-1][1](spark, docs_df, corpus_dir).collect()
    reference_tokenizer = vocabulary.library()
    assert {row.doc_id: row.token_ids for row in encoded_rows} == {
        n: reference_tokenizer.encode(text, add_eos=True)
        for n, text in expected.items()
    }


def test_pipeline_runs_on_sample_edge_case_and_empty_corpora(
    spark, sample_corpus, awkward_corpus, empty_corpus
):
    def collect_output_ids(corpus_dir):
        return [
            row.doc_id
            for row in corpus_pipeline.run(spark, corpus_dir).select("doc_id").collect()
        ]

    sample_ids, edge_case_ids, empty_ids = run_concurrently(
        spark, collect_output_ids, [sample_corpus, awkward_corpus, empty_corpus]
    )
    assert len(set(sample_ids)) == len(sample_ids) and edge_case_ids and not empty_ids
    labels = corpora.read(sample_corpus, "labels")
    clean_retained, toxic_retained = (
        [
            label["doc_id"] in sample_ids
            for label in labels
            if label["toxic"] == is_toxic
        ]
        for is_toxic in (0, 1)
    )
    assert sum(clean_retained) > 0.9 * len(clean_retained) and sum(
        toxic_retained
    ) < 0.15 * len(toxic_retained)
