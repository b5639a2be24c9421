"""Serving marts: current views, area dimension, labour pivot, area-by-year panel, outlook.

All are pure DataFrame functions over the type-2 histories. With columns in ``by``, such as an
instant, they make one mart for each of their values at once. Cross-area figures (latest
year, medians) are computed as one-row aggregates and joined back by broadcast, never as
an unpartitioned window, so no step funnels the panel into a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vintagekit.functions import div_round_half_up
from vintagekit.specs import LABOUR, PANEL, POPULATION, DatasetSpec, PanelSpec


def current_view(history: DataFrame, spec: DatasetSpec) -> DataFrame:
    """Current rows of a history, without hash, validity bounds and flag."""
    cols = [*spec.key_cols, "cma_name", "province_name", spec.measure_col, "unit", "source_release_ts", "batch_id"]
    return history.filter(F.col("is_current")).select(*cols)


def as_of_view(history: DataFrame, spec: DatasetSpec, instant) -> DataFrame:
    """Versions valid at ``instant``: valid_from <= T < valid_to (open end for current ones)."""
    t = F.lit(instant).cast("timestamp")
    valid = (F.col("valid_from_ts") <= t) & (F.col("valid_to_ts").isNull() | (t < F.col("valid_to_ts")))
    return history.filter(valid)


def conform_dimension(*currents: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """One row per area: code = last 3 characters; name and province are independent maxima."""
    names = None
    for c in currents:
        part = c.select(*by, "cma_dguid", "cma_name", "province_name")
        names = part if names is None else names.unionByName(part)
    return names.groupBy(*by, "cma_dguid").agg(
        F.max("cma_name").alias("cma_name"), F.max("province_name").alias("province_name")
    ).select(*by, "cma_dguid", F.expr("right(cma_dguid, 3)").alias("cma_code"), "cma_name", "province_name")


def pivot_metrics(labour_current: DataFrame, panel: PanelSpec = PANEL, by: tuple[str, ...] = ()) -> DataFrame:
    """Seven metric columns per (area, year) in one aggregation with map-side combine."""
    aggs = [F.max(F.when(F.col("metric_name") == m, F.col("metric_value"))).alias(col)
            for m, col in panel.metric_columns]
    aggs.append(F.max("source_release_ts").alias("labour_source_release_ts"))
    return labour_current.groupBy(*by, "cma_dguid", "ref_year").agg(*aggs)


def period_growth(population_current: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Percent change from the area's previous available year, 2 places, half-up.

    The window is per area; an area holds one row per reference year, so partitions stay
    small whatever the data volume.
    """
    w = Window.partitionBy(*by, "cma_dguid").orderBy("ref_year")
    prior = F.lag("population").over(w)
    return (population_current
            .withColumn("prior_population", prior)
            .withColumn("population_yoy_pct",
                        div_round_half_up(F.col("population") - F.col("prior_population"),
                                          F.col("prior_population"), 2, multiplier=100)))


def panel_mart(population_current: DataFrame, labour_current: DataFrame, panel: PanelSpec = PANEL,
               by: tuple[str, ...] = ()) -> DataFrame:
    """Area-by-year panel: population, growth, seven labour metrics and the dimension."""
    levels = period_growth(population_current, by).select(
        *by, "cma_dguid", "ref_year", "population", "population_yoy_pct",
        F.col("source_release_ts").alias("population_source_release_ts"))
    wide = pivot_metrics(labour_current, panel, by)
    dim = conform_dimension(population_current, labour_current, by=by)
    joined = levels.join(wide, [*by, "cma_dguid", "ref_year"], "inner").join(dim, [*by, "cma_dguid"], "inner")
    return joined.select(
        *by, "cma_dguid", "ref_year", "cma_code", "cma_name", "province_name", "population", "population_yoy_pct",
        *[c for _, c in panel.metric_columns], "population_source_release_ts", "labour_source_release_ts")


def latest_year(panel_df: DataFrame) -> DataFrame:
    """One-row frame holding the panel's greatest reference year."""
    return panel_df.agg(F.max("ref_year").alias("latest_year"))


def attach_one_row(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Adds the columns of a one-row aggregate to every row by a broadcast equi-join.

    The aggregate is global (its size is one row by construction), so it is broadcast;
    this replaces an ``OVER ()`` window, which Spark would run in a single partition.
    """
    left = df.withColumn("_one", F.lit(1))
    right = F.broadcast(one_row.withColumn("_one", F.lit(1)))
    return left.join(right, "_one", "left").drop("_one")


def with_latest_year(panel_df: DataFrame) -> DataFrame:
    """Adds the panel's greatest reference year to every row."""
    return attach_one_row(panel_df, latest_year(panel_df))


def _round_diff(a: str, b: str, scale: int = 1):
    return F.round(F.col(a) - F.col(b), scale).cast(f"decimal(18,{scale})")


def baseline_compare(panel_df: DataFrame, panel: PanelSpec = PANEL, by: tuple[str, ...] = ()) -> DataFrame:
    """Latest-year rows against the baseline year: changes, percent change, rate changes."""
    latest = panel_df.groupBy(*by).agg(F.max("ref_year").alias("ref_year"))
    cur = panel_df.join(latest if by else F.broadcast(latest), [*by, "ref_year"], "left_semi")
    base = panel_df.filter(F.col("ref_year") == panel.baseline_year).select(
        *by, "cma_dguid", F.col("population").alias("b_population"),
        *[F.col(r).alias(f"b_{r}") for r in panel.rate_columns])
    j = cur.join(base, [*by, "cma_dguid"], "inner")
    out = j.select(
        *by, "cma_dguid", "cma_code", F.rtrim("cma_name").alias("cma_name"), "province_name", "ref_year", "population",
        (F.col("population") - F.col("b_population")).alias("population_change_since_2019"),
        div_round_half_up(F.col("population") - F.col("b_population"), F.col("b_population"), 2,
                          multiplier=100).alias("population_change_since_2019_pct"),
        "population_yoy_pct",
        "unemployment_rate_pct",
        _round_diff("unemployment_rate_pct", "b_unemployment_rate_pct").alias(
            "unemployment_rate_change_since_2019_pp"),
        "participation_rate_pct",
        _round_diff("participation_rate_pct", "b_participation_rate_pct").alias(
            "participation_rate_change_since_2019_pp"),
        "employment_rate_pct",
        _round_diff("employment_rate_pct", "b_employment_rate_pct").alias("employment_rate_change_since_2019_pp"),
    )
    return out


def exact_median(col: str, scale: int):
    """Exact median (mean of the two middle values) of a decimal column, at ``scale``.

    Spark's median is computed in double; the inputs have fewer places than ``scale`` so
    rounding the double back to ``scale`` recovers the exact decimal value.
    """
    return F.round(F.median(col).cast("double"), scale).cast(f"decimal(18,{scale})")


def median_benchmark(df: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Attaches the cross-area medians of growth and unemployment (one-row broadcast)."""
    med = df.groupBy(*by).agg(exact_median("population_change_since_2019_pct", 3).alias("median_population_change_pct"),
                 exact_median("unemployment_rate_pct", 4).alias("median_unemployment_rate_pct"))
    return df.join(med, list(by)) if by else attach_one_row(df, med)


def classify_quadrants(df: DataFrame) -> DataFrame:
    """Growth >= median is HIGHER; unemployment <= median is LOWER; a null falls through."""
    g = F.col("population_change_since_2019_pct")
    u = F.col("unemployment_rate_pct")
    mg = F.col("median_population_change_pct")
    mu = F.col("median_unemployment_rate_pct")
    q = (F.when((g >= mg) & (u <= mu), F.lit("HIGHER_GROWTH_LOWER_UNEMPLOYMENT"))
         .when((g >= mg) & (u > mu), F.lit("HIGHER_GROWTH_HIGHER_UNEMPLOYMENT"))
         .when((g < mg) & (u <= mu), F.lit("LOWER_GROWTH_LOWER_UNEMPLOYMENT"))
         .otherwise(F.lit("LOWER_GROWTH_HIGHER_UNEMPLOYMENT")))
    return df.withColumn("regional_quadrant", q)


OUTLOOK_COLUMNS = (
    "cma_dguid", "cma_code", "cma_name", "province_name", "ref_year", "population",
    "population_change_since_2019", "population_change_since_2019_pct", "population_yoy_pct",
    "unemployment_rate_pct", "unemployment_rate_change_since_2019_pp", "participation_rate_pct",
    "participation_rate_change_since_2019_pp", "employment_rate_pct", "employment_rate_change_since_2019_pp",
    "median_population_change_pct", "median_unemployment_rate_pct", "regional_quadrant",
)


def outlook(panel_df: DataFrame, panel: PanelSpec = PANEL, by: tuple[str, ...] = ()) -> DataFrame:
    """Latest year against the baseline per area, with medians and a quadrant."""
    return classify_quadrants(median_benchmark(baseline_compare(panel_df, panel, by), by)).select(*by, *OUTLOOK_COLUMNS)


__all__ = [
    "as_of_view", "baseline_compare", "classify_quadrants", "conform_dimension", "current_view",
    "latest_year", "median_benchmark", "outlook", "panel_mart", "period_growth", "pivot_metrics",
    "LABOUR", "POPULATION",
]
