from types import SimpleNamespace

import pytest

from aislewise.errors import AislewiseError, InvalidDataError, MissingDataError
from aislewise.session import create_scratch_folder, scratch_scope, get_shared_root
from aislewise.sources.catalog_csv import read_catalog
from aislewise.sources.header_jdbc import JdbcHeaderReader
from aislewise.sources.tables import Tables
from aislewise.sources.topics import KafkaTopic, ParquetTopic, from_kafka_records
from tests.support import utc_time, collect_sorted_rows, table


@pytest.fixture
def catalog_files(tmp_path):
    products = 'aisle_id,note,product_name,department_id,product_id\n1,x," a, ""b""\nc\\",,10\n,,"",2,11\n'
    aisles = "aisle,aisle_id\r\ncrème ,1\r\n"
    files = {
        "products": products,
        "aisles": aisles,
        "departments": "department_id,department\n",
    }
    for name, content in files.items():
        (tmp_path / f"{name}.csv").write_bytes(content.encode())
    return tmp_path


def test_catalog_resolves_columns_by_name_and_preserves_text(catalog_files, folder):
    catalog = read_catalog(folder)
    assert collect_sorted_rows(catalog.products) == [
        (10, ' a, "b"\nc\\', 1, None),
        (11, None, None, 2),
    ]
    assert collect_sorted_rows(catalog.aisles) == [(1, "crème ")]
    assert catalog.departments.isEmpty()


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_catalog_preserves_embedded_newlines_with_lf_and_crlf(
    catalog_files, folder, line_end
):
    lines = ["aisle_id,aisle", '1,"a\r\nb"', '2,"c\nd\re"', "3,plain", "4,", "", ""]
    (catalog_files / "aisles.csv").write_bytes(line_end.join(lines).encode())
    assert collect_sorted_rows(read_catalog(folder).aisles) == [
        (1, "a\r\nb"),
        (2, "c\nd\re"),
        (3, "plain"),
        (4, None),
    ]


def test_catalog_load_raises_on_missing_column(catalog_files, folder):
    (catalog_files / "aisles.csv").write_text("aisle_id,name\n1,fruit\n")
    with pytest.raises(InvalidDataError, match="aisle"):
        read_catalog(folder)


def test_catalog_load_raises_on_missing_file_or_table(spark, folder):
    for load in (lambda: read_catalog(folder), Tables(spark, folder.path).catalog):
        with pytest.raises(MissingDataError, match="products"):
            load()


def test_publish_is_idempotent_and_assigns_unique_increasing_offsets(spark, folder):
    topic = ParquetTopic(folder)
    for batch_id in ("z", "z", "a"):
        rows = [(utc_time("05-01 00:00:00"), batch_id.encode())] * 9
        topic.publish(
            table(spark, rows, "msg_time timestamp, payload binary"), batch_id
        )
    messages = collect_sorted_rows(
        topic.read(), "msg_offset", "partition_id", "payload"
    )
    assert len(set(messages)) == 18
    assert [payload for *_, payload in messages] == [b"z"] * 9 + [b"a"] * 9


def test_kafka_reader_options_and_record_mapping(spark):
    # Placeholder address; no connection is made.
    topic = KafkaTopic(spark, "broker.invalid:9092", "lines")
    assert topic.reader_options()["startingOffsets"] == "earliest"
    latest_options = topic.reader_options(20, latest=True)
    assert (
        latest_options["startingOffsets"],
        latest_options["maxOffsetsPerTrigger"],
    ) == ("latest", "20")
    kafka_schema = "value binary, partition int, offset long, timestamp timestamp"
    records_df = table(
        spark, [(b"{}", 3, 40, utc_time("05-01 00:00:00"))], kafka_schema
    )
    assert collect_sorted_rows(from_kafka_records(records_df)) == [
        (3, 40, utc_time("05-01 00:00:00"), b"{}")
    ]


def test_jdbc_scan_is_partitioned_by_order_id_with_custom_schema(spark):
    # Placeholder address; no connection is made.
    reader = JdbcHeaderReader(
        spark, "jdbc:postgresql://db.invalid/shop", "headers", connections=4
    )
    options = reader.scan_options(10, 90)
    assert [
        options[name] for name in ("partitionColumn", "lowerBound", "numPartitions")
    ] == ["order_id", "10", "4"]
    assert "order_id BIGINT" in options["customSchema"]
    assert "partitionColumn" not in reader.scan_options(None, None)


def test_scratch_folder_is_created_under_shared_root(spark):
    assert create_scratch_folder(spark).path.startswith(get_shared_root(spark))


def test_scratch_scope_cleans_up_only_its_own_folders(spark):
    outer = create_scratch_folder(spark)
    with scratch_scope():
        inner = create_scratch_folder(spark)
        assert inner.exists()
    assert outer.exists() and not inner.exists()


def test_shared_root_raises_on_cluster_without_checkpoint_dir():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(AislewiseError, match="spark.checkpoint.dir"):
        get_shared_root(cluster_session)
