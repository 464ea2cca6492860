"""Tests for the toxicity classifier chain. The abusive terms in these documents are synthetic test data."""

import random

import numpy as np
import pytest

from deskpulse.llm import classifier_chain
from deskpulse.llm.arrays import mix64
from deskpulse.llm.queries import read_corpus_table
from deskpulse.llm.toxicity import fit_toxicity
from deskpulse.llm.vocabulary import Vocabulary
from tests.llm.corpora import EDGE_CASE_TEXTS, generate_text, table

LABEL_SCHEMA = "doc_id long, toxic int"


def test_recall_and_false_positive_rate_on_holdout_set(spark, samples):
    docs_df, labels_df = (
        read_corpus_table(spark, str(samples / "sf0.1"), name)
        for name in ("documents", "labels")
    )
    model = fit_toxicity(
        docs_df, labels_df.where("doc_id % 3 > 0"), max_training_rows=2_500
    )
    rows = (
        model.score(docs_df).join(labels_df.where("doc_id % 3 = 0"), "doc_id").collect()
    )
    # Some low-quality documents are labelled toxic even though they no longer contain any abusive terms.
    assert np.mean([row.is_toxic for row in rows if row.toxic == 1]) > 0.85
    assert (
        np.mean([row.is_toxic for row in rows if row.toxic == 1 and row.quality == 1])
        > 0.95
    )
    assert np.mean([row.is_toxic for row in rows if row.toxic == 0]) < 0.005


def test_model_trained_on_small_sample_generalizes_to_another_corpus(spark, samples):
    train_tables, eval_tables = (
        [
            read_corpus_table(spark, str(samples / scale), name)
            for name in ("documents", "labels")
        ]
        for scale in ("sf0.01", "sf0.1")
    )
    unseen_df = eval_tables[0].join(train_tables[0].select("text"), "text", "left_anti")
    rows = (
        fit_toxicity(*train_tables)
        .score(unseen_df)
        .join(eval_tables[1], "doc_id")
        .collect()
    )
    assert np.mean([row.is_toxic for row in rows if row.toxic == 1]) > 0.7
    assert np.mean([row.is_toxic for row in rows if row.toxic == 0]) < 0.005


def test_predictive_feature_is_retained_among_many_stronger_features(spark):
    rng = random.Random(2)
    toxic_terms = [f"{i:05d}x" for i in range(6_000)]
    texts = [" ".join(rng.sample(toxic_terms, len(toxic_terms))) for _ in range(20)]
    texts += [f"{generate_text(rng, 30)} zorch zorch" for _ in range(10)] + [
        generate_text(rng, 30) for _ in range(200)
    ]
    labels = {doc_id: int(doc_id < 30) for doc_id in range(len(texts))}
    model = fit_toxicity(
        table(spark, enumerate(texts)),
        table(spark, labels, LABEL_SCHEMA),
        categories=["toxic"],
    )
    assert model.vocabulary.n_columns > len(toxic_terms)
    assert [
        row.doc_id
        for row in model.keep_clean(
            table(spark, {1: "zorch zorch", 2: "hello"})
        ).collect()
    ] == [2]


@pytest.mark.parametrize(("bits", "strangers_taken"), [(20, 0), (4, 5_000)])
def test_vocabulary_has_bounded_size_and_covers_all_features(
    spark, bits, strangers_taken
):
    known_features, unseen_features = np.split(mix64(np.arange(10_000)), 2)
    rows = [
        (feature, float(i))
        for i, feature in enumerate(known_features.view(np.int64).tolist())
    ]
    vocabulary, evidence = Vocabulary.gather(
        table(spark, rows, "feature long, evidence double"), bits
    )
    columns = vocabulary.columns(known_features)
    assert len(vocabulary.slots) <= 3 * 2**bits
    assert (columns >= 0).all() and (
        evidence[columns] >= np.arange(len(known_features))
    ).all()
    assert (vocabulary.columns(unseen_features) >= 0).sum() == strangers_taken


def test_predicts_categories_and_handles_edge_case_rows(spark):
    rng = random.Random(1)
    toxic_phrases = {0: "idiot blorf moron blorf", 1: "kill zorch hurt zorch"}
    texts = {
        doc_id: f"{generate_text(rng, 40)} {toxic_phrases.get(doc_id % 6, '')}"
        for doc_id in range(300)
    }
    labels = [(doc_id, int(doc_id % 6 in toxic_phrases)) for doc_id in range(310)] + [
        (0, 0),
        (0, None),
        (2, None),
        (None, 1),
    ]
    docs_df = table(
        spark, [*texts.items(), (0, texts[0]), (None, "idiot"), (300, None), (306, "")]
    )
    model = fit_toxicity(docs_df, table(spark, labels, LABEL_SCHEMA))

    text_with_toxic_suffix = " ".join(
        [generate_text(rng, 20_000), *[toxic_phrases[0]] * 100]
    )
    unseen_texts = [
        "BLORF, you idiot",
        "zorch zorch zorch kill",
        generate_text(rng, 30_000),
        text_with_toxic_suffix,
    ]
    rows = [
        *enumerate(unseen_texts + EDGE_CASE_TEXTS),
        (0, unseen_texts[0]),
        (None, unseen_texts[1]),
    ]
    scored = model.score(table(spark, rows)).collect()
    assert [row.doc_id for row in scored] == [doc_id for doc_id, _ in rows]
    toxic_predictions = [
        (row.doc_id, row.p_insult > row.p_threat) for row in scored if row.is_toxic
    ]
    assert toxic_predictions == [
        (0, True),
        (1, False),
        (3, True),
        (0, True),
        (None, False),
    ]
    assert model.keep_clean(table(spark, rows)).count() == len(rows) - len(
        toxic_predictions
    )


@pytest.mark.parametrize("texts", [{}, {1: "all good"}])
def test_flags_nothing_without_toxic_training_examples(spark, texts):
    model = fit_toxicity(table(spark, texts), table(spark, {1: 0}, LABEL_SCHEMA))
    assert not model.score(table(spark, {1: "idiot"})).first().is_toxic
    assert model.score(table(spark, {})).isEmpty()


def test_downstream_classifiers_train_on_out_of_fold_predictions():
    rng, n = np.random.default_rng(1), 400
    random_labels = rng.integers(0, 2, n).astype(float)
    labels = np.column_stack([random_labels, random_labels])
    folds = np.arange(n) % 4

    # One feature per row lets the first classifier memorize random labels, which must not leak into the second.
    identity_features = classifier_chain.SparseMatrix(
        np.arange(n), np.arange(n), np.ones(n), n, n
    )
    chain_weights, out_of_fold = classifier_chain.fit(
        identity_features, labels, folds, penalty=0.05
    )
    assert (
        (classifier_chain.predict(chain_weights, identity_features)[:, 0] > 0.5)
        == random_labels
    ).all()
    assert np.abs(out_of_fold[:, 0] - 0.5).max() < 0.1

    predictive_features = classifier_chain.SparseMatrix(
        np.arange(n), np.zeros(n, int), random_labels, n, 1
    )
    chain_weights, out_of_fold = classifier_chain.fit(
        predictive_features, labels, folds, penalty=0.05
    )
    assert ((out_of_fold > 0.5) == labels).all() and chain_weights[1][-2] > 1
