"""Read input tables from a data directory. Each is stored as ``<name>.parquet``, either a file or a directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from feedlake.layout import RECORD_TYPES, RecordType, Listing


def _string_columns_ddl(record_type: RecordType) -> str:
    return ", ".join(f"{name} string" for name in record_type.fields)


SCHEMAS = {
    "landed_archives": "archive_id bigint, feed_id bigint, fetched_at timestamp, zip_bytes binary",
    "landed_files": (
        "file_id bigint, delivery_id bigint, feed_id bigint, landed_at timestamp, file_path string, file_bytes binary"
    ),
    **{
        record_type.raw_table: f"line_id bigint, {_string_columns_ddl(record_type)}"
        for record_type in RECORD_TYPES
    },
    **{
        record_type.past_table: f"line_id bigint, release_date date, landed_at timestamp, {_string_columns_ddl(record_type)}"
        for record_type in RECORD_TYPES
    },
}

# Input size limit per cluster core for each micro-batch when a stream processes a backlog.
BATCH_BYTES_PER_CORE = 256 << 20


def table_path(data_dir: str, name: str) -> str:
    """Return the path of an input table in ``data_dir``."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_raw_listing(spark: SparkSession, data_dir: str) -> Listing:
    """Read the lines of the current release, parsed into fields but not cleaned."""
    return Listing(
        *(
            read_table(spark, data_dir, record_type.raw_table)
            for record_type in RECORD_TYPES
        )
    )


def read_past_listing(spark: SparkSession, data_dir: str) -> Listing:
    """Read the lines of all historical releases, parsed into fields but not cleaned."""
    return Listing(
        *(
            read_table(spark, data_dir, record_type.past_table)
            for record_type in RECORD_TYPES
        )
    )


def file_stream(spark: SparkSession, schema: str) -> DataStreamReader:
    """Create a file stream reader whose micro-batch size scales with the cluster."""
    batch_bytes = BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
    # By default Spark ignores files over a week older than the newest one, but late files must always be loaded.
    return spark.readStream.schema(schema).options(
        maxBytesPerTrigger=batch_bytes, maxFileAge="36500d"
    )


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table as a file stream with its declared schema."""
    # A file stream requires a directory or glob, so the braces allow single-file tables to be read too.
    return file_stream(spark, SCHEMAS[name]).parquet(
        table_path(data_dir, f"{{{name}}}")
    )
