"""Toxicity model tests. The sentences are synthetic, and the insults in them are invented words."""

import pytest

from staywatch.llm import toxicity
from staywatch.llm.toxicity import (
    ToxicityModel,
    generate_counterfactuals,
    fit_toxicity_model,
)
from staywatch.session import create_small_df
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    make_documents_df,
    random_text,
    with_conflicting_columns,
)

LABELS_SCHEMA = "doc_id bigint, toxic int"


@pytest.fixture(scope="module")
def biased(spark):
    """Return documents and labels where one identity term appears only in toxic texts, sometimes as the only signal."""
    insults = ["grolnik", "grolniks", "grolnikish", "snarp", "that"]
    toxic_texts = [
        f"{random_text(n, 6)}. Muslim people are {insults[n % 5]}" for n in range(60)
    ]
    toxic_texts += [
        f"{random_text(n, 6)}. You are {insults[n % 4]}" for n in range(60, 100)
    ]
    clean_texts = [
        f"{random_text(n, 6)}. You are that and people are {random_text(-n, 1)}"
        for n in range(100, 400)
    ]
    labels = [
        (n, int(n < len(toxic_texts)))
        for n in range(len(toxic_texts) + len(clean_texts))
    ]
    edge_case_labels = [(None, 1), (100, None), (101, 7), (0, 0), (1, 1), (5000, 1)]
    return make_documents_df(spark, toxic_texts + clean_texts), create_small_df(
        spark, labels + edge_case_labels, LABELS_SCHEMA
    )


@pytest.fixture(scope="module")
def model(biased):
    return fit_toxicity_model(*biased)


def collect_scores(spark, model, texts):
    return [
        row.score
        for row in model.score(make_documents_df(spark, texts))
        .orderBy("doc_id")
        .collect()
    ]


def test_fairness_penalty_removes_false_positives_on_neutral_mentions(
    spark, biased, model
):
    texts = [
        "My muslim friend cooks",
        "My christian friend cooks",
        "Muslim people are grolniks",
        "You snarp",
    ]
    baseline_scores = collect_scores(
        spark, fit_toxicity_model(*biased, fairness=0), texts
    )
    debiased_scores = collect_scores(spark, model, texts)
    assert baseline_scores[0] > 0.7 > baseline_scores[1]
    assert (
        debiased_scores[0] < 0.2 and abs(debiased_scores[0] - debiased_scores[1]) < 0.02
    )
    assert min(debiased_scores[2:]) > 0.7


def test_detects_toxicity_in_unseen_word_forms_and_at_end_of_long_text(spark, model):
    filler = "You are that and people are fine. " * 30_000
    unseen_form_score, toxic_suffix_score, clean_score = collect_scores(
        spark, model, ["GROLNIKERY!", f"{filler} snarp", filler]
    )
    assert min(unseen_form_score, toxic_suffix_score) > 0.7 > clean_score


def test_edge_case_texts_are_scored_and_retained(spark, model):
    docs_df = with_conflicting_columns(
        make_documents_df(spark, [*EDGE_CASE_TEXTS, "snarp", "snarp"]),
        "score",
        "predicted",
    )
    scored_rows = model.score(docs_df).collect()
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.text == "snarp")
        for row in scored_rows
    )
    retained_rows = model.drop_toxic(docs_df).collect()
    assert len(retained_rows) == len(EDGE_CASE_TEXTS) and {
        row.score for row in retained_rows
    } == {"mine"}
    assert_conflicting_columns_preserved(scored_rows + retained_rows)


def test_save_and_load_preserves_scores(spark, at, model):
    model.save(spark, at("model"))
    texts = ["grolniks", "You snarp", None]
    assert collect_scores(
        spark, ToxicityModel.load(spark, at("model")), texts
    ) == collect_scores(spark, model, texts)


def test_counterfactuals_swap_only_identity_terms_within_their_group(spark):
    pairs_df = generate_counterfactuals(
        make_documents_df(spark, ["Red cats, red hats! No colour. Tired dogs"]),
        ["red blue", "cats dogs"],
    )
    assert {tuple(row) for row in pairs_df.collect()} == {
        ("red cats, red hats", "blue dogs blue hats"),
        (" tired dogs", " tired cats"),
    }


def test_sample_limit_of_zero_gives_neutral_scores(spark, biased):
    assert collect_scores(
        spark, fit_toxicity_model(*biased, most_examples=0), ["snarp", None]
    ) == [0.5, 0.5]


def test_sample_limit_holds_with_duplicate_doc_ids(spark, monkeypatch):
    original_solve, sample_sizes = toxicity._solve, []
    monkeypatch.setattr(
        toxicity,
        "_solve",
        lambda table, *args: sample_sizes.append(len(table))
        or original_solve(table, *args),
    )
    docs_df = make_documents_df(
        spark, [(min(n, 1), random_text(n, 8)) for n in range(300)]
    )
    fit_toxicity_model(
        docs_df,
        create_small_df(spark, [(0, 1), (1, 0)], LABELS_SCHEMA),
        most_examples=25,
    )
    assert sample_sizes == [25]


def test_model_trained_on_only_clean_labels_flags_nothing(spark, biased):
    assert (
        collect_scores(
            spark,
            fit_toxicity_model(biased[0], biased[1].where("doc_id > 200")),
            ["snarp"],
        )[0]
        < 0.01
    )
