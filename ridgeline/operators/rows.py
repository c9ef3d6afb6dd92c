"""Leaving out rows of a table by what another one says about them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def without_rows(rows: DataFrame, dropped: DataFrame, row_id: str, text: str) -> DataFrame:
    """``rows`` without those whose id and XXH64 of ``text`` are the two columns of ``dropped``; nulls equal each other.

    Rows that share an id, or have none, are thus told apart by their texts.  ``rows`` may have columns of any name.
    """
    names = [next(f"{base}{i}" for i in range(len(rows.columns) + 1) if f"{base}{i}" not in rows.columns) for base in ("dropped_id_", "dropped_text_")]
    same = F.col(row_id).eqNullSafe(F.col(names[0])) & (F.xxhash64(text) == F.col(names[1]))
    return rows.join(dropped.toDF(*names), same, "left_anti")
