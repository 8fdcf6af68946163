import random
import statistics
from collections import Counter

import pytest
from pyspark.sql.functions import col, lit, when

from aislewise.errors import MissingDataError
from aislewise.ml import examples, features, metrics, sampling
from aislewise.ml.examples import ExampleSettings
from aislewise.ml.reorder_model import materialize_training_set
from aislewise.plans import marts_sql, training, training_sql
from tests.odd_tables import make_edge_case_facts, write_tables
from tests.support import (
    get_query_plan,
    collect_records,
    collect_sorted_rows,
    run_sql,
    table,
)

PRODUCTS_SCHEMA = (
    "product_id long, product_name string, line_count long, avg_cart_position double"
)
SCORED_SCHEMA = "label int, probability double, split_name string"


def customers(spark, count, favourites):
    defaults = {
        "order_count": lit(3),
        "weighted_basket": lit(2.5),
        "reorder_pct": lit(50.0),
    }
    return (
        spark.range(count)
        .toDF("user_id")
        .withColumns(defaults | {"top_products": lit(favourites)})
    )


@pytest.fixture
def products(spark):
    names = ["a", "b", "c", "", "e", "a", "g"]
    return table(
        spark,
        [(n, name, 100 - n, 1.0) for n, name in enumerate(names)],
        PRODUCTS_SCHEMA,
    )


class TestSampling:
    def test_sample_has_exact_size_and_depends_only_on_keys_and_seed(self, spark):
        ids_df = spark.range(10_000)
        sampled = collect_sorted_rows(sampling.sample(ids_df, "id", 3000))
        assert len(set(sampled)) == 3000 and statistics.mean(
            n for (n,) in sampled
        ) == pytest.approx(5000, abs=200)
        assert (
            collect_sorted_rows(sampling.sample(ids_df.repartition(7), "id", 3000))
            == sampled
        )
        assert (
            collect_sorted_rows(sampling.sample(ids_df, "id", 3000, seed=1)) != sampled
        )

    def test_stratified_split_holds_out_lowest_hashes_per_label(self, spark):
        label = when(col("id") < 2, 2).when(col("id") < 105, 1).otherwise(0)
        df = spark.range(100_108).withColumns(
            {"label": label, "ticket": sampling.sampling_hash(42, "split", "id")}
        )
        rows = collect_sorted_rows(
            sampling.stratified_split(df.repartition(5), ["id"]),
            "label",
            "ticket",
            "split_name",
        )
        splits = {
            label: [name for row_label, _, name in rows if row_label == label]
            for label in range(3)
        }
        assert splits == {
            0: ["test"] * 20_001 + ["train"] * 80_002,
            1: ["test"] * 21 + ["train"] * 82,
            2: ["train"] * 2,
        }

    def test_popular_negatives_are_uniform_over_eligible_pairs(self, spark, products):
        negatives_df = examples.popular_negatives(
            customers(spark, 6000, ["b", "x"]), products, ExampleSettings(pool_size=6)
        )
        ids = [
            product_id
            for *_, product_id in collect_sorted_rows(
                negatives_df, "user_id", "draw_no", "product_id"
            )
        ]
        pair_counts = Counter(zip(ids[::2], ids[1::2]))
        assert set(pair_counts) == {
            (first, second)
            for first in (0, 2, 3, 4)
            for second in (0, 2, 3, 4)
            if first != second
        }
        assert all(400 < count < 600 for count in pair_counts.values())

    @pytest.mark.parametrize(
        ("favourites", "expected"), [(["a"], [(1, "b")]), (["a", "b"], [])]
    )
    def test_popular_negatives_stop_when_pool_is_exhausted(
        self, spark, products, favourites, expected
    ):
        negatives_df = examples.popular_negatives(
            customers(spark, 1, favourites), products, ExampleSettings(pool_size=2)
        )
        assert collect_sorted_rows(negatives_df, "draw_no", "product_name") == expected

    def test_random_negatives_drop_favourites_without_resampling(self, spark, products):
        def count_negatives(favourite):
            negatives_df = examples.random_negatives(
                customers(spark, 3, [favourite]), products.filter("product_id > 0")
            )
            return Counter(
                name for (name,) in collect_sorted_rows(negatives_df, "product_name")
            )

        first, second = count_negatives("x")
        assert count_negatives("x") == {first: 3, second: 3} and count_negatives(
            first
        ) == {second: 3}

    def test_training_raises_on_empty_mart(self, spark, products):
        with pytest.raises(MissingDataError):
            materialize_training_set(customers(spark, 0, ["a"]), products)


class TestJobsOnEdgeCaseTables:
    @pytest.fixture
    def tables(self, tmp_path):
        return write_tables(tmp_path, {"order_facts": make_edge_case_facts()})

    def test_training_set_unions_all_example_kinds_with_mart_features(
        self, spark, tables
    ):
        training_df = training.training_set(spark, tables)
        subsets = {
            "positive": run_sql(training_sql.POSITIVE_EXAMPLES, tables),
            "popular": training.popular_negatives(spark, tables),
            "random": training.random_negatives(spark, tables),
        }
        for kind, subset in subsets.items():
            columns = ["user_id", "product_id", "product_name", "label"]
            assert (
                collect_sorted_rows(
                    training_df.filter(col("example_kind") == kind), *columns
                )
                == collect_sorted_rows(subset, *columns)
                != []
            )
        profiles = {
            row["user_id"]: row
            for row in run_sql(marts_sql.CUSTOMER_PROFILES, tables).to_pylist()
        }
        stats = {
            row["product_id"]: row
            for row in run_sql(marts_sql.PRODUCT_STATS, tables).to_pylist()
        }
        for row in collect_records(training_df):
            profile, product = profiles[row["user_id"]], stats[row["product_id"]]
            expected = [profile[name] for name in features.CUSTOMER_FEATURES]
            expected += [product["line_count"], product["avg_cart_position"]]
            assert [row[name] for name in features.BASE_FEATURES] == expected
            assert row["label"] == (product["product_name"] in profile["top_products"])

    def test_sample_includes_all_customers_for_small_input(self, spark, tables):
        expected = collect_sorted_rows(
            run_sql(marts_sql.CUSTOMER_PROFILES, tables),
            "user_id",
            "order_count",
            "line_count",
        )
        assert collect_sorted_rows(training.sample_customers(spark, tables)) == expected

    def test_every_purchased_pair_is_labelled_and_split(self, spark, tables):
        rows = collect_sorted_rows(training.stratified_split(spark, tables))
        pairs = run_sql(
            "SELECT user_id, product_id, max(reordered = 1)::INT FROM order_facts GROUP BY ALL",
            tables,
        )
        assert [row[:3] for row in rows] == collect_sorted_rows(pairs)
        split_sizes = Counter(row[2:] for row in rows)
        assert all(
            abs(split_sizes[label, "test"] * 4 - split_sizes[label, "train"]) <= 2
            for label in (0, 1)
        )


class TestFeatures:
    def test_imputes_nulls_with_exact_median(self, spark):
        rows = [
            (1, 5, None),
            (2, 5, None),
            (3, 9, None),
            (4, None, None),
            (None, None, None),
        ]
        imputed_df = features.impute_medians(
            table(spark, rows, "a long, b long, c long"), ["a", "b", "c"]
        )
        expected = [
            (1, 5, None, 1),
            (2, 5, None, 1),
            (2.5, 5, None, 3),
            (3, 9, None, 1),
            (4, 5, None, 2),
        ]
        assert collect_sorted_rows(imputed_df) == expected

    def test_medians_are_exact_with_many_duplicates(self, spark, set_conf):
        set_conf("spark.sql.adaptive.enabled", "false")
        rng = random.Random(2)
        rows = [(rng.choice([0.5, rng.random()]), rng.gauss(0, 1)) for _ in range(1000)]
        expected = dict(zip("ab", map(statistics.median, zip(*rows))))
        assert (
            features.compute_medians(
                table(spark, rows, "a double, b double"), ["a", "b"]
            )
            == expected
        )

    def test_scaling_uses_population_stddev_of_training_rows(self, spark):
        schema = "a double, constant double, absent double"
        training_df = table(
            spark, [(1.0, 0.1, None), (5.0, 0.1, None), (None, 0.1, None)], schema
        )
        scaling = features.Scaling.fit(training_df, training_df.columns)
        assert collect_sorted_rows(
            scaling.apply(table(spark, [(7.0, 2.1, 1.0), (None, 0.1, None)], schema))
        ) == [
            (2.0, 2.0, None),
            (None, 0.0, None),
        ]


class TestMetrics:
    def test_roc_auc_matches_pairwise_comparison(self, spark):
        rng = random.Random(4)
        rows = [
            (n % 2, round(rng.random() ** (2 - n % 2), 1), "test") for n in range(200)
        ]
        concordance = [
            (a > b) + (a == b) / 2 for x, a, _ in rows for y, b, _ in rows if x > y
        ]
        assert metrics.roc_auc(table(spark, rows, SCORED_SCHEMA)).first()[
            0
        ] == pytest.approx(statistics.mean(concordance))

    @pytest.mark.parametrize(
        ("rows", "expected"),
        [
            (
                [(1, 0.9, "train"), (1, 0.5, "test"), (0, 0.5, "test")],
                (1, 0.5, 1, 0, 1, 0, 0, 0, 0, 0.5, "overfit"),
            ),
            ([(1, 0.6, "test")], (None, 1, 0, 0, 0, 1, 1, 1, 1, None, "leakage")),
            ([], (None, None, 0, 0, 0, 0, 0, 0, 0, None, "acceptable")),
        ],
    )
    def test_undefined_metrics_and_verdicts(self, spark, rows, expected):
        assert collect_sorted_rows(
            metrics.evaluate(table(spark, rows, SCORED_SCHEMA))
        ) == [expected]

    def test_confusion_matrix_includes_zero_count_cells(self, spark):
        matrix_df = metrics.confusion_matrix(
            table(spark, [(0, 0.7, "test")] * 2, SCORED_SCHEMA)
        )
        assert collect_sorted_rows(matrix_df) == [
            (0, 0, "tn", 0),
            (0, 1, "fp", 2),
            (1, 0, "fn", 0),
            (1, 1, "tp", 0),
        ]


def test_popular_negatives_sample_without_replacement_or_copying_pool(spark, products):
    profiles_df = customers(spark, 200, ["e", "x", "", "e"])
    hash_cols = [
        sampling.sampling_hash(42, f"draw_{number}", "user_id") for number in range(3)
    ]
    expected = []
    for user, *hashes in profiles_df.select("user_id", *hash_cols).collect():
        remaining = ["a", "b", "c", "g"]
        expected += [
            (user, draw, remaining.pop(hash_value % len(remaining)))
            for draw, hash_value in enumerate(hashes, 1)
        ]
    negatives_df = examples.popular_negatives(
        profiles_df, products, ExampleSettings(popular_draws=3)
    )
    assert (
        collect_sorted_rows(negatives_df, "user_id", "draw_no", "product_name")
        == expected
    )
    assert "array_except" not in get_query_plan(negatives_df)
