"""End-to-end workflow tests using the Python API and the CLI."""

from collections import Counter

import pytest

from aislewise.cli import main
from aislewise.ml.candidates import generate_candidates
from aislewise.plans import ingest_sql, quality_sql, standing, workflows, workflows_sql
from aislewise.streaming.totals import DailyKpis
from aislewise.warehouse import Warehouse
from tests.odd_tables import make_edge_case_facts, make_edge_case_tables, write_tables
from tests.support import assert_same_rows, data_dir, collect_sorted_rows, run_sql


@pytest.fixture
def tables(tmp_path):
    return write_tables(tmp_path, make_edge_case_tables())


@pytest.mark.parametrize(
    ("job", "sql"),
    [
        (workflows.topic_to_marts, workflows_sql.TOPIC_TO_MARTS),
        (
            standing.incremental_profile_refresh,
            workflows_sql.INCREMENTAL_PROFILE_REFRESH,
        ),
    ],
    ids=["topic_to_marts", "incremental_profile_refresh"],
)
def test_rerun_is_idempotent(spark, folder, tables, job, sql):
    job(spark, tables, (folder / "out").path)
    assert_same_rows(job(spark, tables, (folder / "out").path), run_sql(sql, tables))


def test_files_to_recommendations_recovers_after_failed_run(
    spark, folder, tables, monkeypatch
):
    with monkeypatch.context() as patch, pytest.raises(TypeError):
        patch.setattr(Warehouse, "train_reorder_model", None)
        workflows.files_to_recommendations(spark, tables, (folder / "out").path)
    customers = collect_sorted_rows(
        workflows.files_to_recommendations(spark, tables, (folder / "out").path)
    )

    new_counts_sql = f"""
    SELECT coalesce(user_id, 0), count(*) FROM ({ingest_sql.INGEST_ORDER_FILES})
    JOIN ({ingest_sql.ORDER_HEADER_SNAPSHOT}) USING (order_id) GROUP BY ALL"""
    new_counts = Counter(dict(collect_sorted_rows(run_sql(new_counts_sql, tables))))
    existing_counts = Counter(row["user_id"] for row in make_edge_case_facts())
    candidate_pairs = set(
        collect_sorted_rows(
            generate_candidates(*Warehouse(folder / "out").model_marts()),
            "user_id",
            "product_id",
        )
    )
    assert [row[0] for row in customers] == sorted(new_counts + existing_counts)
    for user_id, _, line_count, new_line_count, result_count, product_ids in customers:
        assert (line_count, new_line_count) == (
            existing_counts[user_id] + new_counts[user_id],
            new_counts[user_id],
        )
        assert (
            result_count
            == len(
                {(user_id, product_id) for product_id in product_ids} & candidate_pairs
            )
            == 10
        )


class TestCommandLine:
    @pytest.fixture
    def run(self, spark, folder):
        return lambda *args: main(["--warehouse", (folder / "out").path, *args], spark)

    def test_daily_operations_end_to_end(self, run, folder, tables, tmp_path, capsys):
        (tmp_path / "landing").mkdir()
        records = "".join(f"3,{order_id}\n" for order_id in range(250, 290))
        (tmp_path / "landing" / "a.csv").write_text(f"product_id,order_id\n{records}")
        lookup_args = [
            "--catalog",
            tables,
            "--headers",
            f"{tables}/order_headers.parquet",
        ]
        for args in (
            ["load-history", f"{tables}/order_facts.parquet"],
            ["add-column", "channel", "unknown"],
            ["route-files", f"{tmp_path}/landing", "--once"],
            ["ingest", *lookup_args, "--once", "--max-messages", "1000"],
            ["repair", "--catalog", tables],
            ["refresh-marts"],
            ["backfill", f"{tables}/order_lines.parquet", "late", *lookup_args],
            ["inspect-marts"],
            ["compact"],
            ["choose", "bakery", "--department", "baker's shelf"],
            ["watch", "open_dashboard", "--once"],
            ["show-choice", "bakery"],
            [
                "watch-stock",
                f"{tables}/stock_levels.parquet",
                f"{tables}/deliveries.parquet",
                "--once",
            ],
            ["watch", "daily_kpis", "--once"],
            ["tail", "--once"],
            ["run", "sales.top_products", tables],
            [
                "dashboard",
                "--department",
                "baker's shelf",
                "--first-date",
                "2025-02-01",
            ],
            ["check-quality", "--basket-lines", "5"],
            [
                "sql",
                "SELECT upper(max(channel)) FROM order_facts WHERE aisle = :a",
                "--parameter",
                "a",
                "fruit",
            ],
        ):
            assert run(*args) == 0, args
        assert "UNKNOWN" in capsys.readouterr().out
        warehouse = Warehouse(folder / "out")
        fact_count = warehouse.facts.read().count()
        assert fact_count > len(make_edge_case_facts())
        for totals_df in (
            DailyKpis(warehouse.folder / "daily_kpis").read(),
            warehouse.marts.read("customer_profiles"),
        ):
            assert totals_df.agg({"line_count": "sum"}).first()[0] == fact_count

    def test_loading_different_history_requires_new_batch_name(
        self, run, folder, tables
    ):
        first_path = f"{tables}/order_facts.parquet"
        second_path = f"{data_dir('sf0.001')}/order_facts.parquet"
        load_args = [
            [first_path],
            [first_path],
            [second_path],
            [second_path, "--batch", "more"],
        ]
        assert [run("load-history", *args) for args in load_args] == [0, 0, 1, 0]
        assert (
            Warehouse(folder / "out").facts.read().count()
            == folder.spark.read.parquet(first_path, second_path).count()
        )

    def test_results_are_written_atomically(self, run, spark, tables, tmp_path, capsys):
        run("load-history", f"{tables}/order_facts.parquet")
        assert (
            run(
                "sql",
                "SELECT * FROM order_facts",
                "--rows",
                "2",
                "--output",
                f"{tmp_path}/all",
            )
            == 0
        )
        assert_same_rows(
            spark.read.parquet(f"{tmp_path}/all"),
            run_sql("SELECT * FROM order_facts", tables),
        )
        assert f"wrote {len(make_edge_case_facts())} rows" in capsys.readouterr().out

        assert run("check-quality", "--output", f"{tmp_path}/quality") == 0
        expected_daily_orders = run_sql(quality_sql.DAILY_ORDERS, tables)
        assert_same_rows(
            spark.read.parquet(f"{tmp_path}/quality/daily_orders"),
            expected_daily_orders,
        )
        assert "only showing" not in capsys.readouterr().out

        assert (
            run("run", "sales.sales_kpis", tables, "--output", f"{tmp_path}/kpis") == 0
        )
        assert spark.read.parquet(f"{tmp_path}/kpis").first().line_count == len(
            make_edge_case_facts()
        )

        paths_before = set(tmp_path.iterdir())
        failing_sql = "SELECT 1 div (order_id - 999) FROM order_facts"
        for statement, output_name in [
            ("SELEC", "bad"),
            (failing_sql, "bad"),
            ("SELECT 1", "all"),
        ]:
            assert run("sql", statement, "--output", f"{tmp_path}/{output_name}") == 1
        assert set(tmp_path.iterdir()) == paths_before and spark.read.parquet(
            f"{tmp_path}/all"
        ).count() == len(make_edge_case_facts())

    @pytest.mark.parametrize(
        "words",
        [
            ["train"],
            ["recommend"],
            ["inspect-marts"],
            ["refresh-marts"],
            ["dashboard"],
            ["load-history", "/x"],
        ],
    )
    def test_failed_command_returns_nonzero_exit_code(self, run, words):
        assert run(*words) == 1
