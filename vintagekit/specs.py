"""Dataset and panel parameters.

A :class:`DatasetSpec` says how one statistical table is read from the positional raw
layout: which positions hold the year, name, area ID, value and unit, which target cell
(gender, age group) is kept, which characteristics are allowed, and which fields are
hashed to detect a revision. The two presets describe the labour-force table and the
population table; any other table with the same positional layout is one more spec.
"""

from __future__ import annotations

from dataclasses import dataclass

# Area IDs of metropolitan areas start with this prefix.
CMA_PREFIX = "2021S0503"


@dataclass(frozen=True)
class DatasetSpec:
    table_id: str
    subject: str
    year_col: str
    name_col: str
    area_col: str
    value_col: str
    unit_col: str
    # Publisher's mark on a value, such as "suppressed".
    status_col: str
    # (column, required text) pairs selecting the target cell, compared exactly.
    slice_filters: tuple[tuple[str, str], ...]
    # Column holding the characteristic for long-format tables, else None.
    metric_col: str | None = None
    metrics: tuple[str, ...] = ()
    # Raw fields whose pipe-joined text is hashed into record_hash, in this order.
    hash_cols: tuple[str, ...] = ()
    value_scale: int = 0
    grain_check: str = ""
    grain_reason: str = ""
    area_prefix: str = CMA_PREFIX

    @property
    def product_id(self) -> str:
        return self.table_id.replace("-", "")[:8]

    @property
    def key_cols(self) -> tuple[str, ...]:
        if self.metric_col is None:
            return ("cma_dguid", "ref_year")
        return ("cma_dguid", "ref_year", "metric_name")

    @property
    def measure_col(self) -> str:
        return "population" if self.metric_col is None else "metric_value"


# The seven labour-force characteristics kept in the panel, in display order.
LABOUR_METRICS = (
    "Population",
    "Labour force",
    "Employment",
    "Unemployment",
    "Unemployment rate",
    "Participation rate",
    "Employment rate",
)

POPULATION = DatasetSpec(
    table_id="71-10-0930-01",
    subject="population",
    year_col="c01",
    name_col="c02",
    area_col="c03",
    value_col="c12",
    unit_col="c06",
    status_col="c13",
    slice_filters=(("c04", "Total - gender"), ("c05", "All ages")),
    hash_cols=("c02", "c03", "c01", "c12", "c06"),
    value_scale=0,
    grain_check="POPULATION_BUSINESS_KEY_UNIQUENESS",
    grain_reason="INVALID_POPULATION_GRAIN",
)

LABOUR = DatasetSpec(
    table_id="36-10-0521-01",
    subject="labour_market",
    year_col="c01",
    name_col="c02",
    area_col="c03",
    value_col="c13",
    unit_col="c07",
    status_col="c14",
    slice_filters=(("c05", "Total - Gender"), ("c06", "15 years and over")),
    metric_col="c04",
    metrics=LABOUR_METRICS,
    hash_cols=("c02", "c03", "c01", "c04", "c13", "c07"),
    value_scale=3,
    grain_check="LABOUR_BUSINESS_KEY_UNIQUENESS",
    grain_reason="INVALID_LABOUR_GRAIN",
)

DATASETS = (POPULATION, LABOUR)


@dataclass(frozen=True)
class PanelSpec:
    """How labour characteristics become panel columns, and the analytics parameters."""

    # characteristic -> panel column, in panel order.
    metric_columns: tuple[tuple[str, str], ...] = (
        ("Population", "working_age_population_thousands"),
        ("Labour force", "labour_force_thousands"),
        ("Employment", "employment_thousands"),
        ("Unemployment", "unemployment_thousands"),
        ("Unemployment rate", "unemployment_rate_pct"),
        ("Participation rate", "participation_rate_pct"),
        ("Employment rate", "employment_rate_pct"),
    )
    baseline_year: int = 2019
    rate_columns: tuple[str, ...] = (
        "unemployment_rate_pct",
        "participation_rate_pct",
        "employment_rate_pct",
    )


PANEL = PanelSpec()
