"""File-system operations through Hadoop's FileSystem API, so they work on
any store the cluster mounts (HDFS, object stores, a shared POSIX folder)."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    return jpath.getFileSystem(conf), jpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def list_names(spark: SparkSession, path: str) -> list[str]:
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(p))


def unused_name() -> str:
    return uuid.uuid4().hex[:12]


def make_folder(spark: SparkSession, path: str) -> None:
    fs, p = _fs(spark, path)
    fs.mkdirs(p)


def rename(spark: SparkSession, src: str, dst: str) -> bool:
    fs, s = _fs(spark, src)
    _, d = _fs(spark, dst)
    return bool(fs.rename(s, d))


def delete_own(spark: SparkSession, path: str) -> None:
    """Delete a folder this job created earlier in the same run."""
    fs, p = _fs(spark, path)
    fs.delete(p, True)


def _marker_numbers(spark: SparkSession, path: str) -> list[int]:
    folder, _, name = path.rpartition("/")
    numbers = [n[len(name) + 1 :] for n in list_names(spark, folder) if n.startswith(f"{name}-")]
    return sorted(int(n) for n in numbers if n.isdigit())


def _newest_marker(spark: SparkSession, path: str) -> int:
    """Number of the newest marker of ``path``, 0 if there is none."""
    return max(_marker_numbers(spark, path), default=0)


def write_marker(spark: SparkSession, path: str, text: str) -> None:
    """Publish ``text`` as the newest marker of ``path``.

    Each marker has a number of its own, is written aside and renamed into place.
    None is ever replaced, so a reader finds the old or the new one at any moment.
    """
    number = _newest_marker(spark, path) + 1
    fs, p = _fs(spark, f"{path}-{number:012d}")
    tmp = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{path}.tmp")
    out = fs.create(tmp, True)
    out.write(bytearray(text.encode("utf-8")))
    out.close()
    if not fs.rename(tmp, p):
        raise FileExistsError(f"another job published {path}-{number:012d}")


def read_marker(spark: SparkSession, path: str) -> str | None:
    """Text of the newest marker of ``path``, or None."""
    number = _newest_marker(spark, path)
    return _marker_text(spark, path, number) if number else None


def read_markers(spark: SparkSession, path: str) -> list[str]:
    """Texts of all markers of ``path``, oldest first."""
    return [_marker_text(spark, path, number) for number in _marker_numbers(spark, path)]


def _marker_text(spark: SparkSession, path: str, number: int) -> str:
    fs, p = _fs(spark, f"{path}-{number:012d}")
    jvm = spark.sparkContext._jvm
    stream = fs.open(p)
    try:
        reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
        lines = []
        line = reader.readLine()
        while line is not None:
            lines.append(str(line))
            line = reader.readLine()
        return "\n".join(lines)
    finally:
        stream.close()
