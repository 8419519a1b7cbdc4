"""Readers for the traffic tables stored as Parquet, one folder or file per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLES = ("traffic_snapshots", "snapshot_lines", "daily_series", "repo_registry", "gate_rules")


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Reads ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def traffic_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    return table(spark, folder, "traffic_snapshots")


def snapshot_lines(spark: SparkSession, folder: str) -> DataFrame:
    return table(spark, folder, "snapshot_lines")


def daily_series(spark: SparkSession, folder: str) -> DataFrame:
    return table(spark, folder, "daily_series")


def repo_registry(spark: SparkSession, folder: str) -> DataFrame:
    return table(spark, folder, "repo_registry")


def gate_rules(spark: SparkSession, folder: str) -> DataFrame:
    return table(spark, folder, "gate_rules")
