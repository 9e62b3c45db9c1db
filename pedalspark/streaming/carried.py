"""What was last known of every station at the end of each day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pedalspark.session import checkpointed
from pedalspark.sinks.writers import path_exists, replace_partitions

DAY_KEY_FORMAT = "yyyyMMdd"


def day_key(col: str):
    """The calendar day as text, as the state tables are laid out by it."""
    return F.date_format(F.col(col), DAY_KEY_FORMAT)


class CarriedState:
    """A ``value`` for each station, carried forward from day to day, under ``path``.

    Each day's partition holds all stations known by its end, also those without readings on that day. So whoever goes on from a
    day reads the one partition before it, however long the history is. Stations with a NULL id are one station.
    """

    def __init__(self, spark: SparkSession, path: str, value_type: str):
        self.spark, self.path = spark, path
        self.schema = f"station_id string, value {value_type}, no_stations boolean, day_key string"

    def _days(self) -> list[str]:
        """The stored days, read from the names of their folders."""
        if not path_exists(self.spark, self.path):
            return []
        path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(self.path)
        files = path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        names = [status.getPath().getName() for status in files.listStatus(path)]
        return sorted(name.split("=", 1)[1] for name in names if name.startswith("day_key="))

    def _at(self, day: str | None) -> DataFrame:
        if day is None:
            return self.spark.createDataFrame([], self.schema).drop("no_stations")
        stored = self.spark.read.schema(self.schema).parquet(self.path)
        return stored.where((F.col("day_key") == day) & ~F.col("no_stations")).drop("no_stations")

    def before(self, day: str) -> DataFrame:
        """What was known before ``day``: ``station_id, value, day_key``."""
        return self._at(max((d for d in self._days() if d < day), default=None))

    def newest(self) -> DataFrame:
        """What is known now."""
        return self._at(max(self._days(), default=None))

    def replace_from(self, latest: DataFrame, days: list[str]) -> None:
        """Carry the state through ``days``, all days from the first of them on.

        ``latest`` has a row (``station_id, value, day_key``) for each station and day with readings.
        """
        days = sorted(days)
        known = self.before(days[0]).unionByName(latest.select("station_id", "value", "day_key"))
        later = F.lead("day_key").over(Window.partitionBy("station_id").orderBy("day_key"))
        valid = F.filter(
            F.array(*map(F.lit, days)), lambda d: (d >= F.col("day_key")) & (d < F.coalesce("later", F.lit("99999999")))
        )
        carried = known.withColumn("later", later).select("station_id", "value", F.explode(valid).alias("day_key"))
        # A row of its own keeps the partition of a day by whose end no station is known any more.
        marks = self.spark.createDataFrame([(d,) for d in days], "day_key string").withColumn("no_stations", F.lit(True))
        state = carried.withColumn("no_stations", F.lit(False)).unionByName(marks, allowMissingColumns=True)
        replace_partitions(checkpointed(state), self.path, ["day_key"])
