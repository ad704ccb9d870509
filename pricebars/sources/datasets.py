"""Published Parquet datasets, partitioned by symbol, by date or by year."""

import datetime
import logging
from contextlib import AbstractContextManager

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import (
    col,
    lit,
    raise_error,
    regexp_extract,
    replace,
    substring_index,
    url_decode,
    when,
    year,
)
from pyspark.sql.types import StringType, StructField, StructType

from pricebars.functions.names import quote_names, sql_text
from pricebars.settings import scan_with_defaults, session_default
from pricebars.sources import filesystem, symbol_files
from pricebars.sources.symbol_files import NULL_PARTITION
from pricebars.validation import InputError, require_rows

log = logging.getLogger(__name__)

# Writer option that ensures a _SUCCESS marker is written on commit, regardless of cluster defaults.
SUCCESS_MARKER_KEY = "mapreduce.fileoutputcommitter.marksuccessfuljobs"

# On a mounted disk, creating a checksum file is as expensive as creating a symbol's data file.
_NO_LOCAL_CHECKSUMS = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}

# Spark's default open cost of 4 MB per file results in one task for every 32 small files.
_SMALL_FILE_SCAN_CONF = {"spark.sql.files.openCostInBytes": "128k"}

# On a mounted disk, dispatching a small read to another thread takes longer than the read itself.
_NO_VECTORED_IO = {"parquet.hadoop.vectored.io.enabled": "false"}

# Matches the URI suffix of a file in a symbol partition. Spark escapes only ASCII in partition names.
_SYMBOL_FILE_PATTERN = r"/symbol=(?:[^/%]|%(?!25)|%25[0-7]\p{XDigit})++/[^/=]+\z"


def read_parquet(
    spark: SparkSession,
    path: str,
    schema: StructType | str | None = None,
    **options: object,
) -> DataFrame:
    """Read a Parquet directory. An explicit ``schema`` also sets the partition column types."""
    reader = spark.read if schema is None else spark.read.schema(schema)
    with filesystem.batched_listing(spark):
        return reader.options(**options).parquet(filesystem.escape_glob(path))


def rebalance_by(df: DataFrame, *columns: str) -> DataFrame:
    """Cluster rows by the partition columns to reduce the number of output files.

    Unlike ``repartition``, the rebalance hint lets Spark split a skewed partition across tasks.
    """
    return df.hint("rebalance", *columns)


def with_write_parallelism(spark: SparkSession) -> AbstractContextManager[None]:
    """Prevent AQE from coalescing a small write into one task that writes partitions serially."""
    return session_default(
        spark, "spark.sql.adaptive.coalescePartitions.minPartitionSize", "1b"
    )


def write_by_symbol(df: DataFrame, path: str, allow_empty: bool = False) -> None:
    """Overwrite the dataset at ``path`` with ``df``, partitioned by symbol.

    Empty input raises unless ``allow_empty`` is set, so a broken feed cannot wipe a dataset. The
    indicator step already clusters rows by symbol; pass other inputs through ``rebalance_by``.
    """
    if not symbol_files.can_stage(df, path):
        if not allow_empty:
            require_rows(df, f"the dataset for {path}")
        _static_overwrite_writer(df, "symbol").save(path)
        return
    with symbol_files.staged(df, path) as staged_output:
        if not (staged_output or allow_empty):
            raise InputError(f"the dataset for {path} has no rows")
        _static_overwrite_writer(
            symbol_files.moving_in(df, staged_output, path), "symbol"
        ).save(path)


def write_table(df: DataFrame, name: str, path: str | None = None) -> None:
    """Like ``write_by_symbol``, but also create or replace the catalog table ``name``.

    Without a ``path``, files are written to the catalog's warehouse directory. Logs a warning if
    the catalog is in-memory and will not outlive the session.
    """
    spark = df.sparkSession
    if _is_in_memory_catalog(spark, name):
        log.warning(
            "table %s will be forgotten when this session ends, though its files stay; to keep it, "
            "use a lasting catalog, such as spark.sql.catalogImplementation=hive",
            name,
        )
    path_options = (
        {} if path is None else {"path": filesystem.qualify_path(spark, path)}
    )
    if path is None or not symbol_files.can_stage(df, path):
        require_rows(df, f"the dataset for table {name}")
        with filesystem.batched_listing(spark):
            _static_overwrite_writer(df, "symbol").saveAsTable(name, **path_options)
        return
    with symbol_files.staged(df, path) as staged_output:
        if not staged_output:
            raise InputError(f"the dataset for table {name} has no rows")
        writer = _static_overwrite_writer(
            symbol_files.moving_in(df, staged_output, path), "symbol"
        )
        with filesystem.batched_listing(spark):
            writer.saveAsTable(name, **path_options)


def register_table(spark: SparkSession, path: str, name: str) -> None:
    """Register the dataset at ``path`` as the external table ``name``, leaving its files unchanged.

    An existing external table is replaced. A managed table is rejected, because dropping it would
    delete its data.
    """
    columns = _read_stored_schema(spark, path).toNullable().toDDL()
    if (
        spark.catalog.tableExists(name)
        and spark.catalog.getTable(name).tableType != "EXTERNAL"
    ):
        raise InputError(f"{name} exists already, and is not an external table")
    location = sql_text(filesystem.qualify_path(spark, path))
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    spark.sql(
        f"CREATE TABLE {name} ({columns}) USING parquet PARTITIONED BY (symbol) LOCATION {location}"
    )
    spark.catalog.recoverPartitions(name)


def replace_symbols(df: DataFrame, path: str) -> None:
    """Overwrite only the partitions of the symbols present in ``df``."""
    writer = rebalance_by(df, "symbol").write.option(
        "partitionOverwriteMode", "dynamic"
    )
    with with_write_parallelism(df.sparkSession):
        writer.options(**_NO_LOCAL_CHECKSUMS).parquet(
            path, mode="overwrite", partitionBy="symbol"
        )


def read_by_symbol(
    spark: SparkSession, path: str, schema: StructType | None = None
) -> DataFrame:
    """Read a dataset partitioned by symbol, keeping symbols as strings (``0050`` is not 50).

    Filtering on the symbol skips the files of all other symbols.
    """
    if schema is None:
        schema = _read_stored_schema(spark, path)
    df = _read_symbol_partitions(spark, path, schema)
    return _restore_empty_symbols(df).select(*quote_names(schema.names))


def read_catalog_table(spark: SparkSession, name: str) -> DataFrame:
    """Read a table created by ``write_table``."""
    return _restore_empty_symbols(filesystem.warm_file_listing_cache(spark.table(name)))


def filter_by_symbols(dataset: DataFrame, symbols: DataFrame) -> DataFrame:
    """Filter ``dataset`` to ``symbols``, pruning all other partitions.

    The requested symbols are intersected with the dataset's partitions and inlined as literals in
    the scan filter, so the collected list is never larger than Spark's own partition listing.
    ``dataset`` must be read from Parquet partitioned by symbol.
    """
    partition_value = _unescape_partition_value(
        regexp_extract("uri", "/symbol=([^/]*)/[^/]*$", 1)
    )
    symbol = (
        when(
            partition_value == "",
            raise_error("the dataset is not partitioned by symbol"),
        )
        .when(partition_value == NULL_PARTITION, "")
        .otherwise(partition_value)
    )
    stored_symbols = filesystem.input_files(dataset).select(symbol.alias("symbol"))
    matched = (
        stored_symbols.intersect(symbols.select("symbol"))
        .toArrow()["symbol"]
        .to_pylist()
    )
    return dataset.filter(
        f"symbol IN ({', '.join(map(sql_text, matched))})" if matched else "false"
    )


def write_by_year(df: DataFrame, path: str) -> DataFrame:
    """Overwrite the dataset at ``path`` with ``df``, partitioned by year, and read it back."""
    with_year = df.withColumn("year", year("date"))
    sorted_df = rebalance_by(with_year, "year").sortWithinPartitions(
        "year", "symbol", "date"
    )
    _static_overwrite_writer(sorted_df, "year").save(path)
    return read_parquet(df.sparkSession, path, with_year.schema)


def overwrite_date_range(
    df: DataFrame, path: str, first: datetime.date, last: datetime.date
) -> DataFrame:
    """Overwrite an inclusive date range of a date-partitioned dataset with ``df``.

    Partitions outside the range are left unchanged. Returns the range read back from storage.
    """
    spark = df.sparkSession
    in_range = col("date").between(first, last)
    df = df.filter(in_range)
    existing_partitions = {
        name
        for name in filesystem.list_child_names(spark, path)
        if f"date={first}" <= name <= f"date={last}"
    }
    writer = rebalance_by(df, "date").write.option("partitionOverwriteMode", "dynamic")
    writer.parquet(path, mode="overwrite", partitionBy="date")
    if existing_partitions:
        # Dynamic overwrite skips dates with no incoming rows, so clear those partitions explicitly.
        written_partitions = {
            f"date={row.date}" for row in df.select("date").distinct().collect()
        }
        for name in existing_partitions - written_partitions:
            df.drop("date").limit(0).write.parquet(
                filesystem.join(path, name), mode="overwrite"
            )
    return (
        read_parquet(spark, path, df.schema)
        .filter(in_range)
        .select(*quote_names(df.columns))
    )


def write_unpartitioned(df: DataFrame, path: str) -> DataFrame:
    """Overwrite the dataset at ``path`` with ``df``, unpartitioned, and read it back."""
    df.write.option(SUCCESS_MARKER_KEY, True).parquet(path, mode="overwrite")
    return read_parquet(df.sparkSession, path, df.schema)


def write_batch(df: DataFrame, path: str, batch: str) -> DataFrame:
    """Like ``write_unpartitioned``, but to a per-batch directory that is overwritten on replay."""
    return write_unpartitioned(df, filesystem.join(path, f"batch={batch}"))


def _static_overwrite_writer(df: DataFrame, partition_col: str) -> DataFrameWriter:
    writer = df.write.format("parquet").mode("overwrite").partitionBy(partition_col)
    return writer.option("partitionOverwriteMode", "static")


def _read_symbol_partitions(
    spark: SparkSession, path: str, schema: StructType | None = None
) -> DataFrame:
    """Like ``read_parquet``, but scales linearly with the number of symbols.

    Spark's partition discovery is single-threaded and quadratic in the number of partitions, so
    the symbol is parsed from each file path instead. Falls back to partition discovery only if the
    layout is not a single level of standard symbol directories.
    """
    is_mounted = filesystem.qualify_path(spark, path).startswith("file:")
    depth = filesystem.absolute_path(spark, path).rstrip("/").count("/")
    matches_layout = col("uri").rlike(
        f"^[^/]*(?://[^/]*)?+(?:/[^/]+){{{depth}}}{_SYMBOL_FILE_PATTERN}"
    )

    def read_dataset(session: SparkSession) -> DataFrame:
        df = read_parquet(session, path, schema, recursiveFileLookup=True)
        if not filesystem.input_files(df).filter(~matches_layout).isEmpty():
            return read_parquet(session, path, schema)
        uri = df.metadataColumn("_metadata")["file_path"]
        escaped = substring_index(substring_index(uri, "/symbol=", -1), "/", 1)
        symbol = when(escaped.contains("%"), _unescape_partition_value(escaped)).when(
            escaped != NULL_PARTITION, escaped
        )
        return df.withColumn(
            "symbol", symbol.cast(dict(df.dtypes).get("symbol", "string"))
        )

    defaults = _SMALL_FILE_SCAN_CONF | (_NO_VECTORED_IO if is_mounted else {})
    return scan_with_defaults(spark, defaults, read_dataset)


def _unescape_partition_value(name: Column) -> Column:
    # Decode twice: the symbol is escaped once in the partition name and again in the URI.
    for _ in range(2):
        name = url_decode(replace(name, lit("+"), lit("%2B")))
    return name


def _read_stored_schema(spark: SparkSession, path: str) -> StructType:
    data_schema = _read_symbol_partitions(spark, path).drop("symbol").schema
    return StructType([StructField("symbol", StringType()), *data_schema])


def _restore_empty_symbols(df: DataFrame) -> DataFrame:
    # Spark writes empty strings to the null partition, and a bar's symbol is never null.
    return df.fillna("", ["symbol"])


def _is_in_memory_catalog(spark: SparkSession, table: str) -> bool:
    catalogs = {table.split(".")[0], spark.catalog.currentCatalog()}
    has_plugin = any(
        spark.conf.get(f"spark.sql.catalog.{name}", None) for name in catalogs
    )
    return (
        not has_plugin
        and spark.conf.get("spark.sql.catalogImplementation") == "in-memory"
    )
