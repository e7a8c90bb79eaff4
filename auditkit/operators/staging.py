"""Selecting staged lines and registry entries."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def scan_load(staged: DataFrame, load_id: int) -> DataFrame:
    """One upload's staged lines; the equality reaches the Parquet scan."""
    return staged.where(F.col("load_id") == F.lit(load_id))


def live_status(status_col: str = "estado", live: Iterable[int] = (1,)) -> Column:
    """A line is live when its status is NULL (not yet set) or one of ``live``."""
    c = F.col(status_col)
    return c.isNull() | c.isin(list(live))


def keep_live_rows(df: DataFrame, status_col: str = "estado",
                   live: Iterable[int] = (1,)) -> DataFrame:
    return df.where(live_status(status_col, live))


def active_loads(loads: DataFrame, file_name: str = "initial_base.csv",
                 status: int = 1) -> DataFrame:
    """Registry rows with exactly this file name and status (NULL never passes)."""
    return loads.where((F.col("nombre_archivo") == F.lit(file_name))
                       & (F.col("estado") == F.lit(status)))


def rows_of_loads(staged: DataFrame, loads: DataFrame) -> DataFrame:
    """Staged lines whose upload appears in ``loads``.

    A semi join: repeated registry rows cannot multiply lines. Adaptive
    execution broadcasts the id list when its runtime size is small.
    """
    return staged.join(loads.select("load_id"), "load_id", "left_semi")


def spread_for_parsing(df: DataFrame) -> DataFrame:
    """Deal rows to as many tasks as the session's ``spark.auditkit.parsePartitions`` says.

    Parsing JSON payloads is CPU-bound, and a table stored as a single row
    group is otherwise parsed by one task. Without the setting, or on a stream,
    rows stay in the splits they are read in; the input's size plays no part.
    """
    partitions = df.sparkSession.conf.get("spark.auditkit.parsePartitions", None)
    return df.repartition(int(partitions)) if partitions and not df.isStreaming else df
