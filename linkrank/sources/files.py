"""File-system checks through Hadoop's FileSystem, so any Spark path works."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_path(spark, path)
    return bool(fs.exists(p))


def completed(spark: SparkSession, path: str) -> bool:
    """True when a Spark write into path finished (its _SUCCESS marker exists)."""
    return exists(spark, f"{path.rstrip('/')}/_SUCCESS")


def child_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly below path; empty if it does not exist."""
    fs, p = _fs_path(spark, path)
    if not fs.exists(p):
        return []
    return sorted(st.getPath().getName() for st in fs.listStatus(p))


def require_new(spark: SparkSession, path: str) -> None:
    """Fail before any work if an output folder already exists."""
    if exists(spark, path):
        raise FileExistsError(f"output folder already exists: {path}")


def rename(spark: SparkSession, path: str, to: str) -> None:
    """Move a folder in one step; fails if that is not possible."""
    fs, p = _fs_path(spark, path)
    if not fs.rename(p, _fs_path(spark, to)[1]):
        raise OSError(f"cannot rename {path} to {to}")


def read_text(spark: SparkSession, path: str) -> str:
    """A small text file as one string."""
    fs, p = _fs_path(spark, path)
    stream = fs.open(p)
    try:
        return spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def publish_text(spark: SparkSession, text: str, draft: str, path: str) -> None:
    """Write a small text file under the name ``draft`` and give it its own name once it is complete."""
    require_new(spark, path)
    fs, p = _fs_path(spark, draft)
    stream = fs.create(p, False)
    try:
        stream.write(bytearray(text, "utf-8"))
    finally:
        stream.close()
    rename(spark, draft, path)


def remove_tree(spark: SparkSession, path: str) -> None:
    """Delete a folder this library wrote earlier in the same run."""
    fs, p = _fs_path(spark, path)
    fs.delete(p, True)
