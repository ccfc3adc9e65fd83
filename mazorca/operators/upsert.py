"""The current-state country export fact, merged delivery by delivery.

The stored state holds one row per export id (its current version), written as a
table bucketed by ``id_exportacion``. A merge reduces the new rows to one winner per
id, full-outer-joins them with the stored state and keeps the greater version of each
id. Because the state is read with its bucketing, the join shuffles only the new rows:
the state, which grows with the whole history, is read once and written once per merge
but never reshuffled.

The rule is a maximum, so the result depends only on the set of merged files, not on
their order or grouping, and merging a file twice changes nothing. Each merge writes a
complete new state version and commits it together with the list of files it merged,
using :class:`~mazorca.operators.batches.BatchLog`.

Optionally a merge also maintains totals per (country, period): each replaced version
is subtracted and each winning version added, so the totals follow corrections without
being summed again over the whole state.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from mazorca.operators.batches import BatchLog
from mazorca.operators.feed import CURRENT_COLUMNS, VERSION_ORDER, latest_versions, parse_feed
from mazorca.session import path_exists

STATE_SCHEMA = ("id_exportacion BIGINT, id_pais BIGINT, id_periodo BIGINT, peso STRING, fob STRING, archivo STRING, "
                "recibido TIMESTAMP_NTZ, pais BIGINT, peso_v DECIMAL(38,10), fob_v DECIMAL(38,10)")
FILES_SCHEMA = "archivo STRING"
TOTALS_STATE_SCHEMA = "id_pais BIGINT, id_periodo BIGINT, fob_s DECIMAL(38,10), peso_s DECIMAL(38,10), filas BIGINT"
KEY = "id_exportacion"


def fact_view(state: DataFrame) -> DataFrame:
    """The stored state as the country export fact with delivery columns."""
    return state.select("id_exportacion", F.col("pais").alias("id_pais"), "id_periodo",
                        F.col("peso_v").cast("double").alias("peso_t_miles"),
                        F.col("fob_v").cast("double").alias("fob_usd_miles"), "archivo", "recibido")


def totals_view(totals: DataFrame) -> DataFrame:
    """Stored exact totals as FOB and weight in DOUBLE, with their row counts."""
    return totals.select("id_pais", "id_periodo", F.col("fob_s").cast("double").alias("fob_total"),
                         F.col("peso_s").cast("double").alias("peso_total"), "filas")


def _newer(new: str, old: str) -> Column:
    """True where the version in ``new`` beats the one in ``old`` (or there is no old)."""
    n = F.struct(*[F.col(f"{new}.{c}") for c in VERSION_ORDER])
    o = F.struct(*[F.col(f"{old}.{c}") for c in VERSION_ORDER])
    return F.col(f"{old}.{KEY}").isNull() | (F.col(f"{new}.{KEY}").isNotNull() & (n > o))


class ExportUpsertStore:
    """Current export fact stored under ``root`` (on shared storage).

    ``buckets`` sets the bucketing of a new store; it should give state files of a few
    hundred MB at the expected size. The store keeps the number, and reopening it uses the
    kept one whatever is asked for."""

    def __init__(self, spark: SparkSession, root: str, buckets: int | None = None):
        self.spark = spark
        self.log = BatchLog(spark, root)
        self.buckets = self._kept_buckets(buckets or int(spark.conf.get("spark.sql.shuffle.partitions")))
        self._tag = hashlib.sha256(self.log.root.encode()).hexdigest()[:32]

    def _kept_buckets(self, wanted: int) -> int:
        """The bucket count written with the store, after writing ``wanted`` into a new one."""
        layout = f"{self.log.root}/_layout"
        if not path_exists(self.spark, layout):
            self.spark.range(1).select(F.lit(wanted).alias("buckets")).write.parquet(layout)
        return self.spark.read.parquet(layout).first()[0]

    # -- stored versions
    def _table_name(self, batch: int) -> str:
        return f"export_state_{self._tag}_{batch}"

    def _state_path(self, batch: int) -> str:
        return f"{self.log.root}/state/b={batch}"

    def _state_table(self, batch: int) -> DataFrame:
        """The state written by ``batch``, read through a bucketed catalog table so the
        planner knows it is already partitioned by export id."""
        name = self._table_name(batch)
        if not self.spark.catalog.tableExists(name):
            self.spark.sql(f"CREATE TABLE {name} ({STATE_SCHEMA}) USING parquet CLUSTERED BY ({KEY}) "
                           f"SORTED BY ({KEY}) INTO {self.buckets} BUCKETS LOCATION '{self._state_path(batch)}'")
        return self.spark.table(name)

    def _write_state(self, batch: int, df: DataFrame) -> None:
        name = self._table_name(batch)
        self.spark.sql(f"DROP TABLE IF EXISTS {name}")
        (df.write.mode("overwrite").bucketBy(self.buckets, KEY).sortBy(KEY)
         .option("path", self._state_path(batch)).saveAsTable(name))

    def state(self) -> DataFrame:
        done = self.log.committed()
        if not done:
            return self.spark.createDataFrame([], STATE_SCHEMA)
        return self._state_table(done[-1])

    def merged_files(self) -> DataFrame:
        return self.log.read("files", FILES_SCHEMA)

    def totals(self) -> DataFrame:
        return self.log.latest("totals", TOTALS_STATE_SCHEMA)

    # -- merging
    def merge_rows(self, rows: DataFrame, batch: int, files: DataFrame | None = None,
                   with_totals: bool = False) -> bool:
        """Merge raw feed rows as batch ``batch``; a committed batch is skipped."""
        done = self.log.committed()
        if batch in done:
            return False
        new = latest_versions(parse_feed(rows)).select(*CURRENT_COLUMNS)
        if not done:
            self._write_state(batch, new)
            if with_totals:
                self.log.write("totals", batch, _sum_by_country_period(new, 1))
        else:
            old = self._state_table(done[-1])
            j = old.alias("o").join(new.alias("n"), F.col(f"o.{KEY}") == F.col(f"n.{KEY}"), "full_outer")
            j = j.withColumn("_take", _newer("n", "o"))
            merged = j.select(*[F.when(F.col("_take"), F.col(f"n.{c}")).otherwise(F.col(f"o.{c}")).alias(c)
                                for c in CURRENT_COLUMNS])
            self._write_state(batch, merged)
            if with_totals:
                # Replaced versions leave the totals and winning versions enter them. This
                # evaluates the join a second time (the state is scanned again, still
                # without a shuffle) and writes only per-(country, period) sums.
                changed = j.filter(F.col("_take") & F.col(f"n.{KEY}").isNotNull())
                delta = _sum_by_country_period(changed.select("n.*"), 1).unionByName(
                    _sum_by_country_period(changed.filter(F.col(f"o.{KEY}").isNotNull()).select("o.*"), -1))
                self.log.write("totals", batch, _add_totals(self.log.read("totals", TOTALS_STATE_SCHEMA,
                                                                            done[-1:]), delta))
        if files is not None:
            self.log.write("files", batch, files)
        self.log.commit(batch)
        return True

    def merge_deliveries(self, feed: DataFrame, with_totals: bool = False) -> int:
        """Merge every delivery file of ``feed`` that is not merged yet, as one batch.

        Returns the number of files merged (0 on a rerun over merged files)."""
        new_files = feed.select("archivo").distinct().join(self.merged_files(), "archivo", "left_anti")
        n = new_files.count()
        if n == 0:
            return 0
        done = self.log.committed()
        batch = (done[-1] + 1) if done else 0
        rows = feed.join(new_files, "archivo", "left_semi")
        self.merge_rows(rows, batch, new_files, with_totals)
        return n

    def fact(self) -> DataFrame:
        return fact_view(self.state())


def _sum_by_country_period(versions: DataFrame, sign: int) -> DataFrame:
    signed = lambda total: total if sign > 0 else -total  # a product would cost decimals
    return versions.groupBy(F.col("pais").alias("id_pais"), "id_periodo").agg(
        signed(F.sum("fob_v")).cast("decimal(38,10)").alias("fob_s"),
        signed(F.sum("peso_v")).cast("decimal(38,10)").alias("peso_s"),
        signed(F.count(F.lit(1))).cast("long").alias("filas"))


def _add_totals(totals: DataFrame, delta: DataFrame) -> DataFrame:
    """Add signed per-(country, period) changes to exact totals; groups left with no
    row disappear. Both inputs are per-group sums, bounded by countries x periods."""
    both = totals.unionByName(delta).groupBy("id_pais", "id_periodo").agg(
        F.sum("fob_s").cast("decimal(38,10)").alias("fob_s"), F.sum("peso_s").cast("decimal(38,10)").alias("peso_s"),
        F.sum("filas").cast("long").alias("filas"))
    return both.filter(F.col("filas") > 0)


def country_export_upsert(spark: SparkSession, base_dir: str, store_dir: str | None = None) -> DataFrame:
    """Merge all delivery files of the export feed into the current-state fact and return it."""
    from mazorca.plans.common import source
    from mazorca.session import scratch_dir

    store = ExportUpsertStore(spark, store_dir or scratch_dir(spark, "export-upsert"))
    store.merge_deliveries(source(spark, base_dir, "exportaciones_pais"))
    return store.fact()
