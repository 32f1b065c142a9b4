"""Scratch space in the cluster's shared checkpoint folder, which survives executor loss."""

import os
import re
import uuid
from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr

from ticketloom.sources.filesystem import WorkingFolder

CHECKPOINT_SETTING = "spark.checkpoint.dir"
LOCAL_CHECKPOINT_ENV_VAR = "TICKETLOOM_LOCAL_CHECKPOINT_DIR"


def get_checkpoint_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint folder. In local mode, fall back to the environment variable."""
    context = spark.sparkContext
    active_folder = context.getCheckpointDir()
    folder = spark.conf.get(CHECKPOINT_SETTING, None) or active_folder
    if not folder and re.fullmatch(r"local(\[.*\])?", context.master):
        folder = os.environ.get(LOCAL_CHECKPOINT_ENV_VAR)
    if not folder:
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    if not active_folder:
        context.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_output_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint folder for persistent output."""
    return f"{get_checkpoint_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def create_working_folder(spark: SparkSession, prefix: str) -> str:
    """Create an empty temporary folder under the checkpoint folder. It is deleted when the application exits."""
    return WorkingFolder(spark, get_checkpoint_folder(spark), prefix).path


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared folder, truncating its lineage."""
    get_checkpoint_folder(df.sparkSession)
    return df.checkpoint()


def materialize_with_metrics(
    df: DataFrame, metrics: Mapping[str, str]
) -> tuple[DataFrame, dict[str, Any]]:
    """Like ``materialize``, but also compute the named SQL aggregates in the same pass."""
    observed_df, observation = observe_metrics(df, metrics)
    return materialize(observed_df), observation.get


class IterationCheckpointer:
    """Checkpoints a DataFrame between loop iterations. Each write deletes the previous iteration's output.

    A Spark checkpoint inherits its plan's size estimate. Self-joins square that estimate on every iteration, so after
    about fifteen iterations the planner spends minutes multiplying it. Writing a table resets it to the actual size.
    """

    def __init__(self) -> None:
        self._folder: WorkingFolder | None = None

    def write(
        self, df: DataFrame, metrics: Mapping[str, str]
    ) -> tuple[DataFrame, dict[str, Any]]:
        """Like ``materialize_with_metrics``, but write ``df`` to Parquet and read it back."""
        spark = df.sparkSession
        previous_folder, self._folder = self._folder, WorkingFolder(
            spark, get_checkpoint_folder(spark), "pass"
        )
        observed_df, observation = observe_metrics(df, metrics)
        observed_df.write.parquet(self._folder.child("rows"))
        if previous_folder:
            previous_folder.release()
        return (
            spark.read.schema(df.schema).parquet(self._folder.child("rows")),
            observation.get,
        )


def checkpoint_iteration(
    df: DataFrame, metrics: Mapping[str, str]
) -> tuple[DataFrame, dict[str, Any]]:
    """Checkpoint an iteration that later iterations depend on, keeping it until the application exits."""
    return IterationCheckpointer().write(df, metrics)


def observe_metrics(
    df: DataFrame, metrics: Mapping[str, str]
) -> tuple[DataFrame, Observation]:
    """Return ``df`` and an attached observation of the named SQL aggregates, populated once the rows are written."""
    observation = Observation()
    return (
        df.observe(
            observation, *(expr(f"{sql} AS {name}") for name, sql in metrics.items())
        ),
        observation,
    )
