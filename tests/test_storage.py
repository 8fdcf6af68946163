import random
from datetime import date, timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import assert_true, lit, spark_partition_id

from aislewise.errors import (
    AislewiseError,
    InvalidDataError,
    MissingDataError,
    WriteConflictError,
)
from aislewise.operators import marts
from aislewise.operators.filters import Selection
from aislewise.schemas import FACT_SCHEMA, LONG, PRODUCT_TEXT_COLUMNS, TEXT, schema
from aislewise.sources import versions
from aislewise.sources.batch_log import BatchLog
from aislewise.sources.fact_table import FactTable
from aislewise.sources.keyed_table import KeyedTable, UpsertCounts
from aislewise.sources.mart_store import MartStore
from tests.support import (
    assert_same_rows,
    utc_time,
    make_fact,
    get_query_plan,
    collect_records,
    collect_sorted_rows,
    table,
)

UNKNOWN = dict.fromkeys(PRODUCT_TEXT_COLUMNS, "Inconnu")
DIMENSION_SCHEMA = (
    "product_id long, product_name string, aisle string, department string"
)


def inject_task_failure(df):
    """Wrap the DataFrame so that evaluating it causes a task failure."""
    return df.repartition(2).filter(
        assert_true(spark_partition_id() < 0, "made-up failure").isNull()
    )


class TestFolders:
    def test_failed_append_leaves_no_data_and_can_be_retried(
        self, spark, folder, tmp_path
    ):
        log = BatchLog(folder, schema(id=LONG))
        with pytest.raises(Exception, match="made-up failure"):
            log.append(inject_task_failure(spark.range(5)), "a")
        assert log.read().isEmpty() and not list(tmp_path.rglob("*.parquet"))
        assert log.append(spark.range(5), "a") and not log.append(spark.range(9), "a")
        assert log.read().count() == 5

    def test_rejects_path_traversal_in_batch_name(self, spark, folder):
        with pytest.raises(InvalidDataError):
            BatchLog(folder, schema(id=LONG)).append(spark.range(1), "../elsewhere")

    def test_concurrent_publish_raises_write_conflict(self, folder):
        slow_writer = versions.VersionStore(folder)
        fast_writer = versions.VersionStore(folder)
        with slow_writer.draft() as draft, pytest.raises(WriteConflictError):
            fast_writer.publish_notes({"by": "fast"})
            slow_writer.publish(draft, after=None)
        assert slow_writer.notes() == {"by": "fast"}

    def test_snapshot_remains_readable_after_later_writes(self, spark, folder):
        writer = versions.VersionStore(folder)
        with writer.next_version() as draft:
            draft.write_json(
                versions.METADATA_FILE, versions.write_version(draft, spark.range(3))
            )
        snapshot_df = versions.Snapshot(folder).read()
        for _ in range(50):
            writer.publish_notes({})
        assert snapshot_df.count() == 3

    def test_writer_deletes_only_its_own_expired_versions(self, folder):
        versions.VersionStore(folder).publish_notes({})
        writer = versions.VersionStore(folder, retention=timedelta(0))
        for _ in range(4):
            writer.publish_notes({})
        assert [int(name[1:]) for name in folder.names("v")] == [1, 5]

    def test_discard_rejects_externally_created_folder(self, folder):
        with pytest.raises(AislewiseError, match="not made by this run"):
            folder.discard()
        assert folder.exists()


class TestKeyedTable:
    @pytest.fixture
    def stored(self, spark, folder):
        keyed_table = KeyedTable(folder, "k")
        keyed_table.upsert(
            table(spark, [(1, "a", 10), (2, "b", 20)], "k long, name string, n long")
        )
        return keyed_table

    def test_upsert_overwrites_only_supplied_columns_including_nulls(
        self, spark, stored
    ):
        assert stored.upsert(
            table(spark, [(2, None), (3, 30)], "k long, n long")
        ) == UpsertCounts(1, 1)
        expected = [
            (1, "a", 10, "kept"),
            (2, "b", None, "updated"),
            (3, None, 30, "inserted"),
        ]
        assert collect_sorted_rows(stored.read(outcome="outcome")) == expected

    def test_empty_or_replayed_upsert_is_noop(self, spark, stored):
        stored.upsert(table(spark, [(1, 11)], "k long, n long"), batch="b1")
        assert stored.upsert(table(spark, [], "k long, n long")).changed == 0
        assert (
            stored.upsert(table(spark, [(1, 12)], "k long, n long"), batch="b1").changed
            == 0
        )
        assert collect_sorted_rows(stored.read(), "n") == [(11,), (20,)]

    def test_failed_upsert_raises_and_leaves_table_unchanged(self, spark, stored):
        for rows in ([(1, 1), (1, 2)], [(None, 1)]):
            with pytest.raises(Exception, match="null or repeated key"):
                stored.upsert(table(spark, rows, "k long, n long"))
        with pytest.raises(Exception, match="made-up failure"):
            stored.upsert(inject_task_failure(stored.read()))
        with pytest.raises(InvalidDataError):
            stored.upsert(spark.range(1))
        assert collect_sorted_rows(stored.read()) == [(1, "a", 10), (2, "b", 20)]

    def test_large_table_lookup_pushes_down_key_range(self, spark, folder, as_if_huge):
        keys_df = table(
            spark,
            [(utc_time(f"04-05 13:{minute}:00"),) for minute in range(10, 20)],
            "k timestamp",
        )
        keyed_table = KeyedTable(folder, "k")
        keyed_table.upsert(keys_df)
        matched_df = keyed_table.look_up(keys_df.limit(2))
        assert "LessThanOrEqual(k," in get_query_plan(matched_df)
        assert_same_rows(matched_df, keys_df.limit(2))

    def test_small_upserts_match_dict_semantics_with_few_full_rewrites(
        self, spark, folder
    ):
        rng = random.Random(3)
        keyed_table = KeyedTable(folder, "k")
        expected = {}
        for step in range(8):
            column = rng.choice("ab") if step else "a"
            updates = [
                (key, rng.choice([step, None]))
                for key in rng.sample(range(25), 3 if step else 20)
            ]
            counts = keyed_table.upsert(
                table(spark, updates, f"k long, {column} long"), few=True
            )
            assert counts.updated == sum(
                key in expected for key, _ in updates
            ) and counts.changed == len(updates)
            for key, value in updates:
                expected.setdefault(key, {"k": key, "a": None, "b": None})[
                    column
                ] = value
            assert {
                row["k"]: {"b": None} | row
                for row in collect_records(keyed_table.read())
            } == expected
        assert len((folder / "full").names("v")) == 2


class TestFactTable:
    @pytest.fixture
    def facts(self, spark, folder):
        fact_table = FactTable(folder)
        rows = [
            make_fact(),
            make_fact(),
            make_fact(event_time=utc_time("01-31 23:59:59")),
            make_fact(**UNKNOWN),
            make_fact(product_id=11, **UNKNOWN),
        ]
        fact_table.append(table(spark, rows, FACT_SCHEMA), "first")
        return fact_table

    def test_new_table_is_empty_with_fact_schema(self, folder):
        with pytest.raises(MissingDataError):
            FactTable(folder).read()
        FactTable(folder).create()
        assert (
            FactTable(folder).read().schema == FACT_SCHEMA
            and FactTable(folder).read().isEmpty()
        )

    def test_append_is_idempotent_and_preserves_duplicate_lines(self, spark, facts):
        batch_df = table(spark, [make_fact(), make_fact()], FACT_SCHEMA)
        assert facts.append(batch_df, "second") and not facts.append(batch_df, "second")
        assert facts.read().count() == 7

    def test_append_rejects_schema_mismatches_and_nulls(self, spark, facts):
        valid_df = table(spark, [make_fact()], FACT_SCHEMA)
        null_aisle_df = table(spark, [make_fact(), make_fact(aisle=None)], FACT_SCHEMA)
        for invalid_df in (
            valid_df.drop("dow"),
            valid_df.withColumn("x", lit(1)),
            valid_df.withColumn("dow", lit("0")),
            null_aisle_df,
        ):
            with pytest.raises(InvalidDataError):
                facts.append(invalid_df, "bad")
        assert facts.read().count() == 5

    def test_files_are_sorted_by_event_time_and_order_id(self, spark, folder, tmp_path):
        rows = [
            make_fact(event_time=utc_time(f"03-0{9 - n % 7} 00:00:00"), order_id=-n)
            for n in range(50)
        ]
        FactTable(folder).append(table(spark, rows, FACT_SCHEMA), "a")
        arrow_tables = [
            pq.ParquetFile(path).read() for path in tmp_path.rglob("*.parquet")
        ]
        assert sum(map(len, arrow_tables)) == 50
        assert all(
            rows
            == rows.sort_by([("event_time", "ascending"), ("order_id", "ascending")])
            for rows in arrow_tables
        )

    def test_date_filter_prunes_month_partitions(self, facts):
        january_df = facts.read(
            Selection(first_date=date(2025, 1, 31), last_date=date(2025, 1, 31))
        )
        assert january_df.count() == 1
        assert (
            "<= 2025-01"
            in get_query_plan(january_df).split("PartitionFilters")[1].splitlines()[0]
        )

    def test_add_column_applies_default_without_rewriting_files(
        self, spark, folder, facts, tmp_path
    ):
        files_before = set(tmp_path.rglob("*.parquet"))
        facts.add_column("channel", TEXT, "unknown")
        facts.add_column("channel", TEXT, "unknown")
        assert set(tmp_path.rglob("*.parquet")) == files_before
        facts.append(
            table(
                spark,
                [make_fact(channel="app"), make_fact()],
                schema(FACT_SCHEMA, channel=TEXT),
            ),
            "second",
        )
        assert collect_sorted_rows(
            FactTable(folder).read().groupBy("channel").count()
        ) == [("app", 1), ("unknown", 6)]
        for name in ("channel", "hour", "Two Words"):
            with pytest.raises(InvalidDataError):
                facts.add_column(name, LONG, 0)

    def test_repairs_are_cumulative_and_cover_later_appends(self, spark, facts):
        dimension_df = table(spark, [(10, "Apple", None, "produce")], DIMENSION_SCHEMA)
        assert collect_sorted_rows(
            facts.repair_unknown_products(dimension_df), "product_id", "repaired"
        ) == [(10, True), (11, False)]
        after_first_repair = facts.read().toArrow()
        facts.repair_unknown_products(dimension_df)
        assert_same_rows(facts.read(), after_first_repair)

        facts.append(
            table(spark, [make_fact(product_id=11, **UNKNOWN)], FACT_SCHEMA), "second"
        )
        assert facts.read().filter("product_name = 'Inconnu'").count() == 2
        facts.repair_unknown_products(
            table(
                spark,
                [(10, "Renamed", "a", "b"), (11, "Milk", "a", "b")],
                DIMENSION_SCHEMA,
            )
        )
        assert collect_sorted_rows(facts.read().groupBy("product_name").count()) == [
            ("Apple", 1),
            ("Banana", 3),
            ("Milk", 2),
        ]

    def test_failed_repair_leaves_table_unchanged(self, spark, facts):
        before_repair = facts.read().toArrow()
        with pytest.raises(Exception, match="made-up failure"):
            facts.repair_unknown_products(
                inject_task_failure(
                    table(spark, [(10, "a", "b", "c")], DIMENSION_SCHEMA)
                )
            )
        assert_same_rows(facts.read(), before_repair)


class TestMartStore:
    MONDAY, TUESDAY = utc_time("05-05 00:00:00"), utc_time("05-06 00:00:00")
    FACT_ROWS = [
        make_fact(user_id=1),
        make_fact(user_id=2),
        make_fact(user_id=3, order_id=2, product_id=11),
    ]

    @pytest.fixture
    def store(self, spark, folder):
        store = MartStore(folder)
        store.refresh(table(spark, self.FACT_ROWS, FACT_SCHEMA), self.MONDAY)
        return store

    def test_reading_empty_store_raises(self, folder):
        for read in (
            MartStore(folder).row_counts,
            lambda: MartStore(folder).scan("product_stats"),
        ):
            with pytest.raises(MissingDataError):
                read()

    def test_refresh_timestamps_upserted_rows_and_retains_others(self, spark, store):
        store.refresh(
            table(spark, [make_fact(user_id=1), make_fact(user_id=4)], FACT_SCHEMA),
            self.TUESDAY,
        )
        store.refresh(table(spark, [], FACT_SCHEMA))
        update_times = collect_sorted_rows(
            store.read("customer_profiles"), "user_id", "updated_at"
        )
        assert update_times == [
            (1, self.TUESDAY),
            (2, self.MONDAY),
            (3, self.MONDAY),
            (4, self.TUESDAY),
        ]
        assert collect_sorted_rows(store.row_counts())[0] == (
            "customer_profiles",
            4,
            0,
            4,
        )

    def test_partial_refresh_preserves_row_counts_of_other_marts(self, spark, store):
        store.refresh(
            table(spark, [make_fact(user_id=1)], FACT_SCHEMA),
            names=["customer_profiles"],
        )
        assert [row[1:3] for row in collect_sorted_rows(store.row_counts())] == [
            (3, 1),
            (1, 1),
            (2, 2),
            (1, 1),
        ]

    def test_incremental_refresh_updates_only_customers_in_affected_orders(
        self, spark, store
    ):
        new_rows = [make_fact(user_id=1, product_name="Milk")]
        combined_df = table(spark, self.FACT_ROWS + new_rows, FACT_SCHEMA)
        for _ in range(2):
            assert store.refresh_profiles(
                combined_df, table(spark, new_rows, FACT_SCHEMA), self.TUESDAY
            ) == UpsertCounts(0, 2)
        profiles_df = store.read("customer_profiles")
        assert collect_sorted_rows(profiles_df, "user_id", "updated_at") == [
            (1, self.TUESDAY),
            (2, self.TUESDAY),
            (3, self.MONDAY),
        ]
        assert_same_rows(
            profiles_df.drop("updated_at"), marts.customer_profiles(combined_df)
        )
