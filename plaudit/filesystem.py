"""Path utilities built on the Hadoop FileSystem API, so they work on any storage Spark reads."""

import re
from collections.abc import Sequence
from contextlib import closing

from pyspark.sql import SparkSession

_CONCAT_CAPABILITY = "fs.capability.paths.concat"
_COPY_BUFFER_BYTES = 1 << 20


def resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the JVM ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
    return hadoop_path.getFileSystem(hadoop_conf), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def require_paths_absent(spark: SparkSession, *paths: str) -> None:
    """Raise ``FileExistsError`` if any output path already exists, so that a job fails fast."""
    for path in paths:
        if exists(spark, path):
            raise FileExistsError(f"output already exists: {path}")


def without_wildcards(path: str) -> str:
    """Escape glob metacharacters in a path for APIs that expect a glob, such as Spark's readers."""
    return re.sub(r"[][{}*?\\]", r"\\\g<0>", path)


def glob_paths(spark: SparkSession, directory: str, pattern: str) -> list[str]:
    """Return the paths under ``directory`` that match a glob pattern, sorted by name."""
    fs, hadoop_path = resolve_hadoop_path(
        spark, f"{without_wildcards(directory)}/{pattern}"
    )
    return sorted(
        status.getPath().toString() for status in fs.globStatus(hadoop_path) or ()
    )


def make_directory(spark: SparkSession, path: str) -> None:
    """Create a directory and its parents if they do not exist."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    fs.mkdirs(hadoop_path)


def write_success_marker(spark: SparkSession, directory: str) -> None:
    """Write the ``_SUCCESS`` file that marks an output directory as complete."""
    fs, hadoop_path = resolve_hadoop_path(spark, f"{directory}/_SUCCESS")
    fs.create(hadoop_path).close()


def concatenate(spark: SparkSession, parts: Sequence[str], target: str) -> None:
    """Concatenate intermediate part files from one directory, in order, into a new file.

    File systems with native concat support, such as HDFS, merge the blocks without copying data.
    Otherwise the bytes are copied through a small buffer. The result is renamed to ``target`` only
    once it is complete.
    """
    source_fs, first_part = resolve_hadoop_path(spark, parts[0])
    target_fs, target_path = resolve_hadoop_path(spark, target)
    hadoop = spark._jvm.org.apache.hadoop
    sources = [hadoop.fs.Path(part) for part in parts]
    sources = [source for source in sources if source_fs.getFileStatus(source).getLen()]
    is_same_fs = source_fs.getUri().equals(target_fs.getUri())
    target_fs.mkdirs(target_path.getParent())
    if is_same_fs and len(sources) == 1:
        (staging_path,) = sources
    elif (
        is_same_fs
        and sources
        and source_fs.hasPathCapability(first_part, _CONCAT_CAPABILITY)
    ):
        staging_path = first_part.suffix(".joined")
        source_array = spark.sparkContext._gateway.new_array(
            hadoop.fs.Path, len(sources)
        )
        source_array[:] = sources
        source_fs.create(staging_path).close()
        source_fs.concat(staging_path, source_array)
    else:
        staging_path = hadoop.fs.Path(
            target_path.getParent(), f"_{target_path.getName()}"
        )
        with closing(target_fs.create(staging_path, False)) as output_stream:
            for source in sources:
                with closing(source_fs.open(source)) as input_stream:
                    hadoop.io.IOUtils.copyBytes(
                        input_stream, output_stream, _COPY_BUFFER_BYTES
                    )
    if not target_fs.rename(staging_path, target_path):
        raise OSError(f"cannot create {target}")
