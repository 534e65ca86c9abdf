"""Readers for the incident tables, always with their declared schema.

Every reader takes the folder that holds the tables.  Nothing is inferred:
the schema is fixed, so a scan prunes columns and pushes filters down into
the Parquet reader.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from incidentlens.schema import (
    INCIDENT_FILES_SCHEMA,
    INCIDENT_LINES_SCHEMA,
    INCIDENT_ROWS_SCHEMA,
    SENDER_PROFILES_SCHEMA,
)


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_incident_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed records: ten raw text fields per row, with delivery and landing time."""
    return spark.read.schema(INCIDENT_ROWS_SCHEMA).parquet(table_path(data_dir, "incident_rows"))


def read_incident_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """CSV export lines, one row per stored text line."""
    return spark.read.schema(INCIDENT_LINES_SCHEMA).parquet(table_path(data_dir, "incident_lines"))


def read_incident_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per delivered file, feed or CSV."""
    return spark.read.schema(INCIDENT_FILES_SCHEMA).parquet(table_path(data_dir, "incident_files"))


def read_sender_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Region and sector of the senders, restated from time to time."""
    return spark.read.schema(SENDER_PROFILES_SCHEMA).parquet(table_path(data_dir, "sender_profiles"))
