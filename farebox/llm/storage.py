"""Intermediate tables in the shared checkpoint folder, so a lost executor never restarts a job."""

from __future__ import annotations

from pyspark.sql import DataFrame

from farebox.sources.tables import workspace


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a fresh shared folder and return the table read back."""
    path = workspace(df.sparkSession, "llm", name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
