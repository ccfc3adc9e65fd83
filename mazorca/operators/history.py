"""Every version of each export record, with the time span in which it was valid.

The store keeps what each delivery said about an id, one row per id and arrival, in layers: a
base and the deliveries merged since. A merge writes its own rows only; once there are many
layers they are merged into a new base. A row that repeats the one before it opens no version but
is kept, since a late file may still come between the two. The versions follow from the set of
rows alone, so the order in which files are merged doesn't matter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from mazorca.functions.numbers import comma_double_or_zero
from mazorca.operators.batches import BatchLog
from mazorca.plans.common import source
from mazorca.session import list_names, scratch_dir

ARRIVALS = "id_exportacion BIGINT, recibido TIMESTAMP_NTZ, fob DOUBLE, peso DOUBLE, id_pais BIGINT, id_periodo BIGINT"
MOST_LAYERS = 16
_VALUES = ["fob", "peso", "id_pais", "id_periodo"]


def _one_per_arrival(rows: DataFrame) -> DataFrame:
    """Of the rows of one id and arrival, the one with the largest values counts."""
    best = rows.groupBy("id_exportacion", "recibido").agg(F.max(F.struct(*_VALUES)).alias("v"))
    return best.select("id_exportacion", "recibido", "v.*")


def arrivals_of(feed: DataFrame) -> DataFrame:
    return _one_per_arrival(feed.select(
        "id_exportacion", "recibido", comma_double_or_zero("fob").alias("fob"), comma_double_or_zero("peso").alias("peso"),
        F.coalesce("id_pais", F.lit(0)).cast("long").alias("id_pais"), F.col("id_periodo").cast("long")))


def versions_of(arrivals: DataFrame) -> DataFrame:
    """The versions that the arrivals open, each valid until the next one of its id."""
    one = Window.partitionBy("id_exportacion").orderBy("recibido")
    values = F.struct(*_VALUES)
    opened = arrivals.withColumn("_same", F.lag(values).over(one).eqNullSafe(values)).filter(~F.col("_same"))
    until = F.lead("recibido").over(one)
    return opened.select(
        "id_exportacion", F.row_number().over(one).alias("version"), "id_pais", "id_periodo",
        F.col("peso").alias("peso_t_miles"), F.col("fob").alias("fob_usd_miles"),
        F.col("recibido").alias("valido_desde"), until.alias("valido_hasta"), until.isNull().alias("vigente"))


class ExportHistory:
    """The stored history under ``root``, on shared storage."""

    def __init__(self, spark: SparkSession, root: str, most_layers: int = MOST_LAYERS):
        self.spark, self.most_layers = spark, most_layers
        self.log = BatchLog(spark, root)

    def layers(self) -> list[int]:
        """The committed batches that count: the last base and all after it."""
        done = self.log.committed()
        bases = {int(name.split("=")[1]) for name in list_names(self.spark, f"{self.log.root}/bases")}.intersection(done)
        return [b for b in done if not bases or b >= max(bases)]

    def arrivals(self) -> DataFrame:
        return _one_per_arrival(self.log.read("arrivals", ARRIVALS, self.layers()))

    def merged_files(self) -> DataFrame:
        return self.log.read("files", "archivo STRING", self.layers())

    def merge(self, feed: DataFrame) -> int:
        """Add the delivery files that are not merged yet and return their number. Readers see a
        merge once it is committed; one that stopped before is done again by the next call."""
        new = feed.select("archivo").distinct().join(self.merged_files(), "archivo", "left_anti")
        number = max(self.log.committed(), default=-1) + 1
        self.log.write("files", number, new)
        new = self.log.read("files", "archivo STRING", [number])
        files = new.count()
        if files:
            self.log.write("arrivals", number, arrivals_of(feed.join(new, "archivo", "left_semi")))
            self.log.commit(number)
            if len(self.layers()) > self.most_layers:
                self.compact()
        return files

    def compact(self) -> None:
        """Write all layers as a new base. The old ones stay for readers that still use them."""
        number = max(self.log.committed()) + 1
        self.log.write("arrivals", number, self.arrivals())
        self.log.write("files", number, self.merged_files())
        self.log.write("bases", number, self.spark.range(1))
        self.log.commit(number)

    def publish(self) -> DataFrame:
        """Write the current versions as a Parquet table of their own and return it."""
        number = max(self.log.committed(), default=-1)
        versions = versions_of(self.arrivals())
        self.log.write("versions", number, versions)
        return self.log.read("versions", versions.schema, [number])


def as_of(versions: DataFrame, moment) -> DataFrame:
    """The one valid version of each id delivered by ``moment``."""
    return versions.filter((F.col("valido_desde") <= F.lit(moment)) & (F.col("vigente") | (F.col("valido_hasta") > F.lit(moment))))


def export_version_history(spark: SparkSession, base_dir: str, store_dir: str | None = None) -> DataFrame:
    """Merge all delivery files into the stored history and return every version."""
    history = ExportHistory(spark, store_dir or scratch_dir(spark, "export-history"))
    history.merge(source(spark, base_dir, "exportaciones_pais"))
    return history.publish()
