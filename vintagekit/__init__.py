"""vintagekit: trustworthy analytics over repeated releases of statistical tables, on Spark.

Each release of a table (a "vintage") is identified by its content, gated on quality,
kept as type-2 history, and served as area-by-year panels with growth, baseline and
median-benchmark analytics. Every operator is a ``DataFrame -> DataFrame`` function;
the only writers live in :mod:`vintagekit.sources` and :mod:`vintagekit.plans`.
"""

from vintagekit.specs import LABOUR, POPULATION, DatasetSpec, PanelSpec

__all__ = ["DatasetSpec", "PanelSpec", "POPULATION", "LABOUR"]
