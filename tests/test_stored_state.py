"""The stored export state under reopening, damage and similar paths; exact values of parsed cells."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from mazorca.functions.numbers import comma_decimal
from mazorca.functions.text import fold_accents
from mazorca.operators.upsert import ExportUpsertStore
from mazorca.session import is_local
from mazorca.sources.tables import MissingSourceError, read_table

FEED = ("id_exportacion BIGINT, id_pais BIGINT, id_periodo BIGINT, peso STRING, fob STRING, archivo STRING, "
        "recibido TIMESTAMP_NTZ")


def feed(spark, ids, file="a.csv", fob="1,5"):
    when = dt.datetime(2024, 1, 2)
    return spark.createDataFrame([(i, 1, 1, "2", fob, file, when) for i in ids], FEED)


def test_reopened_store_keeps_its_bucket_count(spark, tmp_path):
    root = str(tmp_path / "store")
    ExportUpsertStore(spark, root, buckets=4).merge_deliveries(feed(spark, range(40)))
    again = ExportUpsertStore(spark, root, buckets=8)
    assert again.buckets == 4
    spark.sql(f"DROP TABLE {again._table_name(0)}")  # a new session does not know the table
    again.merge_deliveries(feed(spark, range(20, 50), "b.csv"))
    assert sorted(r[0] for r in again.fact().select("id_exportacion").collect()) == list(range(50))


def test_stores_with_the_same_end_of_path_stay_apart(spark, tmp_path):
    tail = "x" * 90
    one, two = (ExportUpsertStore(spark, str(tmp_path / d / tail), buckets=2) for d in "ab")
    one.merge_deliveries(feed(spark, [1]))
    two.merge_deliveries(feed(spark, [2]))
    assert [s.fact().first()["id_exportacion"] for s in (one, two)] == [1, 2]


def test_unreadable_commit_log_is_an_error(spark, tmp_path):
    root = tmp_path / "store"
    store = ExportUpsertStore(spark, str(root), buckets=2)
    store.merge_deliveries(feed(spark, range(10)))
    for marker in (root / "_commits").glob("*.parquet"):
        (root / "_commits" / f".{marker.name}.crc").unlink()
        marker.write_bytes(b"made up damage")
    with pytest.raises(Exception, match="(?i)parquet|footer|magic"):
        store.merge_deliveries(feed(spark, [99], "b.csv"))


def test_long_and_fine_numbers_keep_their_value(spark):
    texts = ["1234567890123456789", "0,0000001", "0,12345678", "1.234,5"]
    rows = spark.createDataFrame([(t,) for t in texts], "t STRING").select(comma_decimal("t").cast("double")).collect()
    assert [r[0] for r in rows] == [1234567890123456789.0, 1e-7, 0.12345678, 1234.5]


def test_accents_fold_beyond_the_latin_blocks(spark):
    row = spark.range(1).select(fold_accents(F.lit("Tỹ ñandú")).alias("t")).first()
    assert row.t == "Ty nandu"


def test_missing_source_is_named(spark, tmp_path):
    with pytest.raises(MissingSourceError, match="paises"):
        read_table(spark, str(tmp_path), "paises")
    assert is_local("local[4]") and not is_local("local-cluster[2,1,1024]") and not is_local("yarn")
