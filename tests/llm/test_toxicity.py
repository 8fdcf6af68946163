"""Toxicity classifier tests. All insults and threats are synthetic test data."""

import random

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, pmod, when, xxhash64

from aislewise.llm.corpus import read_corpus_table
from aislewise.llm.logistic import SparseRows, fit_logistic, sigmoid
from aislewise.llm.toxicity import classify, drop_flagged, fit_chain
from tests.llm.support import edge_case_documents, random_text
from tests.support import data_dir, collect_sorted_rows, table

EXAMPLES_SCHEMA = "doc_id long, text string, insult int, threat int, toxic int"
CATEGORIES = ["insult", "threat", "toxic"]


def make_labeled_comments(spark, seed, count):
    rng, rows = random.Random(seed), []
    for doc_id in range(count):
        insult = rng.random() < 0.2
        threat = rng.random() < 0.2
        words = random_text(rng, rng.randint(20, 120)).split()
        words += rng.choices(["Dolt", "oaf", "nitwit"], k=3 * insult) + rng.choices(
            ["smite", "maim"], k=3 * threat
        )
        rows.append(
            (
                doc_id,
                " ".join(rng.sample(words, len(words))),
                int(insult),
                int(threat),
                int(insult or threat),
            )
        )
    return table(spark, rows, EXAMPLES_SCHEMA)


@pytest.fixture(scope="module")
def chain(spark):
    """Fit a classifier chain on comments where only a subset has a ``toxic`` label."""
    examples_df = make_labeled_comments(spark, 1, 800).withColumn(
        "toxic", when(col("doc_id") < 200, col("toxic"))
    )
    return fit_chain(
        examples_df.union(table(spark, [{}, {"insult": 0}], EXAMPLES_SCHEMA)),
        CATEGORIES,
    )


def test_predicts_all_categories_on_unseen_text_and_last_model_uses_earlier_predictions(
    spark, chain
):
    held_out_df = make_labeled_comments(spark, 2, 400)
    predicted, actual = (
        np.array(collect_sorted_rows(df, "doc_id", *CATEGORIES))
        for df in (classify(held_out_df, chain), held_out_df)
    )
    assert (predicted == actual).mean(axis=0).min() >= 0.97
    assert [len(model.weights) - len(chain.terms) for model in chain.links] == [1, 2, 3]
    assert (chain.links[-1].weights[-2:] > 0).all()


def test_later_model_gives_low_weight_to_overfitted_earlier_model(spark):
    noise = pmod(xxhash64("doc_id"), lit(2))
    chain = fit_chain(
        make_labeled_comments(spark, 3, 300).withColumns(
            {"insult": noise, "toxic": noise}
        ),
        ["insult", "toxic"],
    )
    assert chain.links[1].weights[-1] < 0.5


def test_held_out_accuracy_on_sample_corpus(spark):
    docs_df, labels_df = (
        read_corpus_table(spark, data_dir("sf0.1"), name)
        for name in ("documents", "labels")
    )
    examples_df = docs_df.join(labels_df, "doc_id").withColumn(
        "spam", 1 - col("quality")
    )
    chain = fit_chain(examples_df.filter("doc_id % 4 > 0"), ["spam", "toxic"])
    held_out_df = examples_df.filter("doc_id % 4 = 0")
    predictions_df = classify(held_out_df, chain).select(
        "doc_id", col("toxic").cast("int").alias("flagged")
    )
    flag_rates = dict(
        collect_sorted_rows(
            predictions_df.join(labels_df, "doc_id").groupBy("toxic").avg("flagged")
        )
    )
    assert flag_rates[1] >= 0.9 and flag_rates[0] <= 0.01


def test_edge_case_rows_are_scored_and_retained(spark, chain):
    docs_df = edge_case_documents(spark)
    assert (
        collect_sorted_rows(classify(docs_df, chain), "toxic")
        == [(False,)] * docs_df.count()
    )
    assert collect_sorted_rows(
        drop_flagged(docs_df, chain, CATEGORIES)
    ) == collect_sorted_rows(docs_df)
    assert classify(docs_df.limit(0), chain).isEmpty()


def test_flags_nothing_without_training_examples(spark):
    comments_df = make_labeled_comments(spark, 2, 20)
    assert (
        drop_flagged(
            comments_df, fit_chain(comments_df.limit(0), CATEGORIES), CATEGORIES
        ).count()
        == 20
    )


def test_fit_logistic_converges_to_zero_gradient():
    rng = np.random.default_rng(0)
    dense = rng.normal(size=(500, 4))
    labels = rng.random(500) < sigmoid(dense @ [2, -1, 0, 0.5])
    features = SparseRows(*np.zeros((3, 0), int), 500, 0).beside(dense)
    weights = fit_logistic(features, labels, np.ones(500), np.ones(4))
    assert dense.T @ (sigmoid(dense @ weights) - labels) + weights == pytest.approx(
        np.zeros(4), abs=0.2
    )
