"""Text helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def pipe_sha256(*cols: str | Column) -> Column:
    """Lower-case hex SHA-256 of the fields joined by '|', as raw UTF-8 text.

    Like the warehouse's CONCAT_WS, a null field makes the whole hash null.
    """
    parts: list[Column] = []
    for i, c in enumerate(cols):
        if i:
            parts.append(F.lit("|"))
        parts.append(F.col(c) if isinstance(c, str) else c)
    return F.sha2(F.concat(*parts), 256)
