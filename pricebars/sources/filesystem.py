"""Path and file listing utilities backed by the same Hadoop file system that Spark uses."""

import re
from contextlib import AbstractContextManager

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession

from pricebars.settings import session_default

_LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


def resolve(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and qualified ``Path`` for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf())
    return fs, fs.makeQualified(hadoop_path)


def join(directory: str, *segments: str) -> str:
    """Join path ``segments`` onto ``directory``."""
    return "/".join([directory.rstrip("/"), *segments])


def escape_glob(path: str) -> str:
    """Escape glob characters in ``path``, since Spark readers treat every path as a pattern."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including scheme and authority."""
    return resolve(spark, path)[1].toString()


def absolute_path(spark: SparkSession, path: str) -> str:
    """Return the absolute path, without scheme or authority."""
    return resolve(spark, path)[1].toUri().getPath()


def is_subpath(spark: SparkSession, path: str, directory: str) -> bool:
    """Return whether ``path`` is ``directory`` or one of its descendants."""
    return join(qualify_path(spark, path), "").startswith(
        join(qualify_path(spark, directory), "")
    )


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = resolve(spark, path)
    return fs.exists(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = resolve(spark, path)
    return fs.isDirectory(hadoop_path)


def list_child_names(spark: SparkSession, directory: str) -> list[str]:
    """Return the sorted entry names in ``directory``, or an empty list if it does not exist."""
    fs, hadoop_path = resolve(spark, directory)
    if not fs.isDirectory(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def input_files(df: DataFrame) -> DataFrame:
    """Return the ``uri`` of each input file of ``df``, without copying the list out of the JVM."""
    spark = df.sparkSession
    jvm = spark._jvm
    uris = jvm.scala.Predef.genericWrapArray(df._jdf.inputFiles()).toSeq()
    dataset = spark._jsparkSession.createDataset(
        uris, jvm.org.apache.spark.sql.Encoders.STRING()
    )
    return DataFrame(dataset.toDF(), spark).toDF("uri")


def batched_listing(spark: SparkSession) -> AbstractContextManager[None]:
    """Use one file listing task per core instead of per directory, unless already configured."""
    return session_default(
        spark, _LISTING_PARALLELISM_KEY, spark.sparkContext.defaultParallelism
    )


def warm_file_listing_cache(table: DataFrame) -> DataFrame:
    """Eagerly populate Spark's file listing cache for a catalog table, using batched listing.

    Otherwise the first query would launch one listing task per directory.
    """
    with batched_listing(table.sparkSession):
        table._jdf.inputFiles()
    return table
