"""Incrementally update activity counts and zone transitions from a stream of vehicle position fixes.

Fixes may be duplicated or arrive arbitrarily late, so a watermark cannot bound in-memory state. State is
stored in Parquet instead, partitioned by UTC day. Each batch reads only the partitions it needs.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    bool_or,
    col,
    count,
    count_distinct,
    desc,
    expr,
    lag,
    lead,
    lit,
    max_by,
    rank,
)

from mapweave.functions.sphere import is_valid_lon_lat
from mapweave.functions.time import utc_day_number, utc_hour
from mapweave.operators.balance import adaptive_join
from mapweave.operators.grid import ShapeIndex
from mapweave.operators.ordering import with_sequence
from mapweave.operators.spatial_join import (
    Locator,
    select_join_columns,
    spatial_join,
    with_points,
)
from mapweave.operators.summaries import stack
from mapweave.storage import materialize
from mapweave.streaming.tables import (
    MergeOnReadTable,
    PartitionedTable,
    StreamedResult,
    get_partition_values,
)

_FIX_COLUMNS = ["fix_id", "device_id", "observed_at", "day"]
_DEVICE_DAY_KEYS = ["device_id", "day"]


class _FixStore(PartitionedTable):
    """Table of valid, deduplicated fixes, with a column identifying their area or zone."""

    def __init__(self, spark: SparkSession, path: str, location_ddl: str):
        schema = f"fix_id bigint, device_id bigint, observed_at timestamp, {location_ddl}, day int, batch bigint"
        super().__init__(spark, path, schema, "day", "batch")

    def record(
        self,
        batch_df: DataFrame,
        batch_id: int,
        locate: Callable[[DataFrame], DataFrame],
    ) -> list[int]:
        """Deduplicate valid fixes, enrich the new ones with ``locate`` and store them. Return the batch's days."""
        valid_fixes = batch_df.where(
            col("observed_at").isNotNull() & is_valid_lon_lat("lon", "lat")
        )
        valid_fixes = valid_fixes.withColumn(
            "day", utc_day_number("observed_at")
        ).select(*_FIX_COLUMNS, "lon", "lat")
        days = get_partition_values(valid_fixes, "day")
        if days:
            existing_fixes = self.read(days).where(col("batch") < batch_id)
            new_fixes = valid_fixes.dropDuplicates(["fix_id"]).join(
                existing_fixes, "fix_id", "left_anti"
            )
            new_fixes = materialize(
                with_points(new_fixes, "lon", "lat").drop("lon", "lat"), "fixes"
            )
            self.replace(
                locate(new_fixes)
                .drop("geometry", "bbox")
                .withColumn("batch", lit(batch_id))
            )
        return days


class _ActiveDayIndex(MergeOnReadTable):
    """Bitmap index of the days on which each device has fixes, with one row per device and 64-day period."""

    def __init__(self, spark: SparkSession, path: str):
        def merge_bitmaps(df: DataFrame) -> DataFrame:
            return df.groupBy("device_id", "period").agg(bit_or("days").alias("days"))

        super().__init__(
            spark,
            path,
            "device_id bigint, period int, days bigint",
            merge_bitmaps,
            compact_every=16,
        )

    def mark(self, device_days: DataFrame, batch_id: int) -> None:
        """Mark a batch's ``(device_id, day)`` pairs as active."""
        bitmaps = device_days.selectExpr(
            "device_id",
            "shiftright(day, 6) AS period",
            "shiftleft(1L, day & 63) AS days",
        )
        self.add(bitmaps, batch_id)

    def around(self, device_days: DataFrame) -> DataFrame:
        """Return each of ``device_days`` along with that device's previous and next active days.

        The input day and the next active day are flagged as ``affected``.
        """
        periods = adaptive_join(
            self.read(),
            device_days.select("device_id").distinct(),
            "device_id",
            "left_semi",
        )
        set_bits = periods.selectExpr("*", "explode(sequence(0, 63)) AS bit").where(
            "getbit(days, bit) = 1"
        )
        active_days = set_bits.selectExpr(
            "device_id", "64 * period + bit AS day", "false AS given"
        )
        days = stack(active_days, device_days.withColumn("given", lit(True)))
        days = days.groupBy(*_DEVICE_DAY_KEYS).agg(bool_or("given").alias("given"))
        window = Window.partitionBy("device_id").orderBy("day")
        is_affected = col("given") | lag("given", default=False).over(window)
        flagged_days = days.withColumns(
            {"affected": is_affected, "precedes": lead("given").over(window)}
        )
        return flagged_days.where("affected OR precedes").select(
            *_DEVICE_DAY_KEYS, "affected"
        )


def _get_latest_daily_fixes(fixes: DataFrame) -> DataFrame:
    window = Window.partitionBy(*_DEVICE_DAY_KEYS).orderBy(
        desc("observed_at"), desc("fix_id")
    )
    return (
        fixes.withColumn("place", rank().over(window)).where("place = 1").drop("place")
    )


def _column_ddl(df: DataFrame, name: str) -> str:
    return f"{name} {df.schema[name].dataType.simpleString()}"


class HourlyActivity(StreamedResult):
    """Counts of fixes and distinct devices per area and UTC hour.

    Each fix is assigned to the containing area with the smallest ``area_key``, or to null if no area contains it.
    """

    def __init__(self, path: str, areas: DataFrame, area_key: str):
        super().__init__(path)
        spark = areas.sparkSession
        area_ddl = _column_ddl(areas, area_key)
        self.locator = Locator(select_join_columns(areas, area_key), area_key)
        self.area_key = area_key
        self.ledger = _FixStore(spark, f"{path}/fixes", area_ddl)
        schema = (
            f"{area_ddl}, hour_start timestamp, fixes bigint, devices bigint, day int"
        )
        self.counts = PartitionedTable(spark, f"{path}/counts", schema, "day")

    def update(self, batch_df: DataFrame, batch_id: int) -> None:
        if days := self.ledger.record(
            batch_df, batch_id, lambda fixes: self.locator.locate(fixes, "fix_id")
        ):
            hourly = self.ledger.read(days).groupBy(
                "day", self.area_key, utc_hour("observed_at").alias("hour_start")
            )
            self.counts.replace(
                hourly.agg(
                    count("*").alias("fixes"),
                    count_distinct("device_id").alias("devices"),
                )
            )

    def read(self) -> DataFrame:
        return self.counts.read().drop("day")


class ZoneTransitions(StreamedResult):
    """The fixes at which a device entered or exited a zone, evaluated in event-time order.

    A late fix affects its own day and possibly the device's next active day. A bitmap index identifies those
    days and the previous active day, so only those partitions are read and only that device is recomputed.
    Only changes are written: new transitions, and null transitions that act as tombstones for earlier rows.
    """

    def __init__(self, path: str, zones: DataFrame, zone_key: str):
        super().__init__(path)
        spark = zones.sparkSession
        zone_ddl = _column_ddl(zones, zone_key)
        self.zones = ShapeIndex(select_join_columns(zones, zone_key))
        self.zone_key = zone_key
        # Each fix has one row with a null zone, plus one row per containing zone.
        self.ledger = _FixStore(spark, f"{path}/fixes", zone_ddl)
        self.calendar = _ActiveDayIndex(spark, f"{path}/calendar")
        schema = f"transition string, {self.ledger.schema}"
        self.changes = PartitionedTable(
            spark, f"{path}/transitions", schema, "day", "batch"
        )

    def update(self, batch_df: DataFrame, batch_id: int) -> None:
        device_fixes = batch_df.where("device_id IS NOT NULL")
        days = self.ledger.record(
            device_fixes,
            batch_id,
            lambda fixes: stack(fixes, spatial_join(fixes, self.zones)),
        )
        updated_days = (
            self.ledger.read(days)
            .where(col("batch") == batch_id)
            .select(*_DEVICE_DAY_KEYS)
        )
        self.calendar.mark(updated_days, batch_id)
        nearby_days = materialize(self.calendar.around(updated_days), "nearby-days")
        affected_days = nearby_days.where("affected")
        if not (days := get_partition_values(affected_days, "day")):
            return
        state_df = stack(
            self.ledger.read(days).withColumn("is_fix", lit(True)),
            self.changes.read(days)
            .where(col("batch") < batch_id)
            .withColumn("is_fix", lit(False)),
        )
        state_df = materialize(
            adaptive_join(state_df, affected_days, _DEVICE_DAY_KEYS, "left_semi"),
            "device-days",
        )
        # The fix before an affected day only provides the initial state. Drop its day so it emits no transition.
        preceding_fixes = materialize(
            self._last_fixes(nearby_days.where("NOT affected")).drop("day"), "lead-ins"
        )
        recomputed_df = self._transitions(
            stack(state_df.where("is_fix"), preceding_fixes)
        ).where("day IS NOT NULL")
        existing_df = self._current(state_df.where("NOT is_fix")).withColumnRenamed(
            "transition", "was"
        )
        merged = stack(recomputed_df, existing_df).groupBy(*_FIX_COLUMNS, self.zone_key)
        merged = merged.agg(
            F.max("transition").alias("transition"), F.max("was").alias("was")
        )
        self.changes.replace(
            merged.where("NOT transition <=> was")
            .drop("was")
            .withColumn("batch", lit(batch_id))
        )

    def read(self) -> DataFrame:
        current_df = self._current(self.changes.read())
        return current_df.select(
            "fix_id", self.zone_key, "device_id", "observed_at", "transition"
        )

    def _current(self, changes: DataFrame) -> DataFrame:
        latest = changes.groupBy(*_FIX_COLUMNS, self.zone_key).agg(
            max_by("transition", "batch").alias("transition")
        )
        return latest.where("transition IS NOT NULL")

    def _last_fixes(self, device_days: DataFrame) -> DataFrame:
        fixes = self.ledger.read(get_partition_values(device_days, "day"))
        return _get_latest_daily_fixes(
            adaptive_join(fixes, device_days, _DEVICE_DAY_KEYS, "left_semi")
        )

    def _transitions(self, df: DataFrame) -> DataFrame:
        """Sum +1 for each zone of a fix and -1 for each zone of the previous fix. A nonzero sum is a transition."""
        fixes = df.where(col(self.zone_key).isNull()).select(*_FIX_COLUMNS)
        zone_matches = df.where(col(self.zone_key).isNotNull()).select(
            col("fix_id").alias("visit"), self.zone_key
        )
        sequenced_fixes = with_sequence(
            fixes, ["device_id"], ["observed_at", "fix_id"], "fix_id"
        )
        # A device's first fix has no predecessor, so it references itself with sign 0 to avoid null join keys.
        visits_expr = "stack(2, fix_id, 1, coalesce(previous, fix_id), -int(position > 1)) AS (visit, sign)"
        return (
            sequenced_fixes.selectExpr(*_FIX_COLUMNS, visits_expr)
            .join(zone_matches, "visit")
            .groupBy(*_FIX_COLUMNS, self.zone_key)
            .agg(
                expr(
                    "CASE sum(sign) WHEN 1 THEN 'enter' WHEN -1 THEN 'exit' END AS transition"
                )
            )
            .where("transition IS NOT NULL")
        )
