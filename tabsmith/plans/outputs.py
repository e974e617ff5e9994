"""Helpers for saving a job's secondary outputs: tables, fitted artifacts and reports."""

import hashlib
import logging
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession

from tabsmith.sources.storage import get_shared_dir, create_small_dataframe
from tabsmith.sources.versions import Table, VersionedFolder

logger = logging.getLogger(__name__)


class Saveable(Protocol):
    """An object that can be saved to a new directory."""

    def save(self, path: str, /) -> None: ...


def get_default_output_dir(spark: SparkSession, job_name: str, data_dir: str) -> str:
    """Return the default output directory for a job that requires one, stable across reruns."""
    data_dir_hash = hashlib.sha256(str(data_dir).encode()).hexdigest()[:12]
    return get_shared_dir(spark, "jobs", job_name, data_dir_hash)


def save_artifact(
    spark: SparkSession, output_dir: str, name: str, artifact: Saveable
) -> str:
    """Save a new version of a fitted artifact, and return the directory to load it from."""
    return VersionedFolder(spark, f"{output_dir}/{name}").commit(artifact.save)


def save_outputs(
    spark: SparkSession, output_dir: str | None, **outputs: DataFrame | Saveable
) -> None:
    """Save tables and fitted artifacts by name. Does nothing if ``output_dir`` is None."""
    if output_dir is None:
        return
    for name, output in outputs.items():
        if isinstance(output, DataFrame):
            Table(spark, f"{output_dir}/{name}").replace(output)
        else:
            save_artifact(spark, output_dir, name, output)


def log_and_save_reports(
    spark: SparkSession, output_dir: str | None, **reports: DataFrame
) -> None:
    """Collect small reports to the driver, log them, and save them if ``output_dir`` is set."""
    for name, report_df in reports.items():
        rows = report_df.collect()
        for row in rows:
            logger.info("%s: %s", name, row.asDict())
        if output_dir is not None:
            save_outputs(
                spark,
                output_dir,
                **{name: create_small_dataframe(spark, rows, report_df.schema)},
            )
