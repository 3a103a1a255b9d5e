"""Small-file utilities for any cluster file system, using the Hadoop FileSystem API."""

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def write_bytes(spark: SparkSession, path: str, content: bytes) -> str:
    """Write a new file and return its fully qualified URI. Fails if the file already exists."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at the path."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def list_dir(spark: SparkSession, directory: str) -> list[str]:
    """Return the sorted entry names in a directory, or an empty list if it doesn't exist."""
    fs, hadoop_path = _get_fs_and_path(spark, directory)
    if not fs.exists(hadoop_path):
        return []
    return sorted(entry.getPath().getName() for entry in fs.listStatus(hadoop_path))


def change_file_extensions(
    spark: SparkSession, directory: str, old_ext: str, new_ext: str
) -> None:
    """Change the extension of the non-empty files that this application just wrote."""
    fs, hadoop_path = _get_fs_and_path(spark, directory)
    for entry in fs.listStatus(hadoop_path):
        if (name := entry.getPath().getName()).endswith(old_ext) and entry.getLen():
            _, target = _get_fs_and_path(
                spark, f"{directory}/{name.removesuffix(old_ext)}{new_ext}"
            )
            if not fs.rename(entry.getPath(), target):
                raise OSError(f"can't rename {name} in {directory}")


def delete(spark: SparkSession, path: str) -> None:
    """Recursively delete a directory created by this application, if it still exists."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.delete(hadoop_path, True)


def delete_on_exit(spark: SparkSession, path: str) -> None:
    """Mark a directory created by this application for deletion when the application exits."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.deleteOnExit(hadoop_path)


def _get_fs_and_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
