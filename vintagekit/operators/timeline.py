"""The area-by-year panel and the outlook over time, from the points at which an area's values changed.

An area's panel rows can change only when one of its own versions begins. So its rows are worked out
at these points alone and kept as versions with an interval; any view of a moment, or of every
moment, is then a join with these intervals.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vintagekit.operators import marts
from vintagekit.specs import PANEL, PanelSpec

AT = "change_ts"


def panel_versions(population: DataFrame, labour: DataFrame, panel: PanelSpec = PANEL) -> DataFrame:
    """The panel's rows with ``change_ts`` and ``until_ts``: from when and until when a row read so.

    ``population`` and ``labour`` are type-2 histories. A row that only moves to another release
    without any other change is a new version, too. ``until_ts`` is null for current rows.
    """
    points = population.select("cma_dguid", "valid_from_ts").union(labour.select("cma_dguid", "valid_from_ts")).distinct().select(
        F.col("cma_dguid").alias("area"), F.col("valid_from_ts").alias(AT))

    def valid(history: DataFrame) -> DataFrame:
        return history.join(points, (F.col("area") == F.col("cma_dguid")) & (F.col("valid_from_ts") <= F.col(AT))
                            & (F.col("valid_to_ts").isNull() | (F.col(AT) < F.col("valid_to_ts")))).drop("area")

    rows = marts.panel_mart(valid(population), valid(labour), panel, by=(AT,))
    values = [c for c in rows.columns if c not in (AT, "cma_dguid", "ref_year")]
    order = Window.partitionBy("cma_dguid", "ref_year").orderBy(AT)
    compared = rows.withColumn("values", F.struct(*values)).withColumn("before", F.lag("values").over(order))
    changed = compared.filter(F.col("before").isNull() | ~F.col("values").eqNullSafe(F.col("before")))
    return changed.select(*rows.columns, F.lead(AT).over(order).alias("until_ts"), F.col("before").isNull().alias("is_new"))


def change_feed(versions: DataFrame) -> DataFrame:
    """Every panel row that was added (INSERT) or changed (UPDATE), with the time of the change."""
    kind = F.when(F.col("is_new"), F.lit("INSERT")).otherwise(F.lit("UPDATE"))
    rest = [c for c in versions.columns if c not in (AT, "cma_dguid", "ref_year", "until_ts", "is_new")]
    return versions.select(AT, "cma_dguid", "ref_year", kind.alias("change_type"), *rest)


def outlook_over_time(versions: DataFrame, instants: DataFrame, panel: PanelSpec = PANEL) -> DataFrame:
    """The outlook at each of the ``instants`` (one timestamp column): ``as_of_ts`` and the outlook's columns.

    Only the rows of the baseline year and of the latest year at that moment are looked up.
    """
    instants = instants.toDF("as_of_ts").distinct()
    first_seen = versions.groupBy("ref_year").agg(F.min(AT).alias("first_ts"))
    latest = instants.join(first_seen, F.col("first_ts") <= F.col("as_of_ts")).groupBy("as_of_ts").agg(F.max("ref_year").alias("latest_year"))
    needed = latest.select("as_of_ts", F.explode(F.array_distinct(F.array("latest_year", F.lit(panel.baseline_year)))).alias("year"))
    rows = versions.join(needed, (F.col("year") == F.col("ref_year")) & (F.col(AT) <= F.col("as_of_ts"))
                         & (F.col("until_ts").isNull() | (F.col("as_of_ts") < F.col("until_ts"))))
    return marts.outlook(rows.drop(AT, "until_ts", "is_new", "year"), panel, by=("as_of_ts",))
