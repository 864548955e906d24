"""Stage intermediate results in the cluster's shared checkpoint folder so that they survive executor loss."""

import re
import tempfile
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from feedlake.sinks.storage import Location, TemporaryFolder

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def get_checkpoint_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint folder. If none is set, fall back to a temporary one in local mode only."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="feedlake-"))
    return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession) -> TemporaryFolder:
    """Create an empty temporary folder under the shared checkpoint folder."""
    return Location(
        spark, f"{get_checkpoint_folder(spark)}/feedlake-{uuid.uuid4().hex}"
    ).create_temporary_folder()


def stage(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` as Parquet and read them back. The files are kept until the application exits.

    Besides truncating the lineage, this lets downstream steps prune columns and plan joins from the actual data size.
    """
    return _write_and_read(
        rows.sparkSession, rows, create_scratch_folder(rows.sparkSession)
    )


@contextmanager
def staged(spark: SparkSession, rows: DataFrame, **layout) -> Iterator[DataFrame]:
    """Like ``stage``, but read the data back through ``spark`` and delete it when the ``with`` block exits.

    ``layout`` accepts ``partition_by`` and ``write_options``, as for a table.
    """
    folder = create_scratch_folder(spark)
    try:
        yield _write_and_read(spark, rows, folder, **layout)
    finally:
        folder.remove()


def _write_and_read(
    spark: SparkSession,
    rows: DataFrame,
    folder: TemporaryFolder,
    partition_by: Sequence[str] = (),
    write_options: Mapping[str, str] | None = None,
) -> DataFrame:
    path = f"{folder.uri}/rows"
    rows.write.options(**(write_options or {})).partitionBy(*partition_by).parquet(path)
    return spark.read.schema(rows.schema).parquet(path)
