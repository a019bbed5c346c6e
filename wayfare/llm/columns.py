"""Names for columns that operators add while they work."""

from __future__ import annotations

from pyspark.sql import DataFrame


def unused_names(rows: DataFrame, *names: str) -> list[str]:
    """``names`` behind as many underscores as it takes for no column of ``rows`` to be called so."""
    taken, prefix = {c.lower() for c in rows.columns}, "_"
    while any((prefix + n).lower() in taken for n in names):
        prefix += "_"
    return [prefix + n for n in names]
