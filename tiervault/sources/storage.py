"""Folders that become visible only when complete.

Plain Parquet has no transaction log, so this module keeps two conventions, both through the
Hadoop FileSystem API so they work on any cluster store:

- A *part* is a subfolder such as ``batch=<n>`` or ``v=<n>``. Each write of a part goes to a
  fresh ``attempt=<time>-<id>`` folder inside it and is then marked complete by an empty
  ``_COMMITTED.<attempt>`` file. Readers take the newest marked attempt, so a job that dies
  mid-write leaves nothing visible, a retried part never touches the files of an earlier
  attempt, and no write overwrites or deletes anything.
- A *snapshot store* keeps successive complete versions of a table as parts named
  ``v=<n>``; the current version is the highest marked one.

The scratch area for job outputs lives under the cluster's ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import json
import re
import time
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

MARKER = "_COMMITTED"

Writer = Callable[[DataFrame, str], None]


class TableUnreadable(RuntimeError):
    """A table exists but its current version cannot be read."""


def _jvm_path(spark: SparkSession, path: str):
    return spark._jvm.org.apache.hadoop.fs.Path(path)


def _fs(spark: SparkSession, path: str):
    p = _jvm_path(spark, path)
    return p.getFileSystem(spark._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.getFileStatus(p).isDirectory())


def absolute_path(spark: SparkSession, path: str) -> str:
    """``path`` from the root of its store, without scheme and host."""
    fs, p = _fs(spark, path)
    return fs.makeQualified(p).toUri().getPath()


def file_sizes(spark: SparkSession, folder: str) -> dict[str, int]:
    """Size of every file under ``folder``, by its path below it."""
    fs, p = _fs(spark, folder)
    root, found, sizes = absolute_path(spark, folder).rstrip("/") + "/", fs.listFiles(p, True), {}
    while found.hasNext():
        status = found.next()
        sizes[status.getPath().toUri().getPath().removeprefix(root)] = status.getLen()
    return sizes


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the subfolders of ``path`` (empty when it does not exist)."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted(st.getPath().getName() for st in fs.listStatus(p) if st.isDirectory())


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create or replace a small text file (a marker or a stored schema)."""
    fs, p = _fs(spark, path)
    out = fs.create(p, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def read_text(spark: SparkSession, path: str) -> str | None:
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return None
    stream = fs.open(p)
    try:
        reader = spark._jvm.java.io.BufferedReader(spark._jvm.java.io.InputStreamReader(stream, "UTF-8"))
        lines = []
        line = reader.readLine()
        while line is not None:
            lines.append(line)
            line = reader.readLine()
        return "\n".join(lines)
    finally:
        stream.close()


def scratch_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder for one job's outputs under ``spark.checkpoint.dir``.

    The cluster names a shared folder in ``spark.checkpoint.dir``; this never falls back to
    a machine-local temporary folder.
    """
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not base:
        raise RuntimeError("spark.checkpoint.dir is not set; jobs need a shared folder for their outputs")
    return f"{base.rstrip('/')}/tiervault/{name}-{uuid.uuid4().hex[:12]}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to the cluster's checkpoint folder so later branches read it once.

    Raises where ``spark.checkpoint.dir`` is not set.
    """
    if not df.sparkSession.sparkContext.getCheckpointDir():
        raise RuntimeError("spark.checkpoint.dir is not set; jobs need a shared folder for their checkpoints")
    return df.checkpoint(eager=True)


def _list(spark: SparkSession, path: str):
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return list(fs.listStatus(p))


def list_files(spark: SparkSession, path: str) -> list[str]:
    """Names of the plain files directly under ``path``."""
    return sorted(st.getPath().getName() for st in _list(spark, path) if not st.isDirectory())


def committed_attempt(spark: SparkSession, part_path: str) -> str | None:
    """The newest completed attempt folder of a part, or None when it has none."""
    marks = [n[len(MARKER) + 1 :] for n in list_files(spark, part_path) if n.startswith(MARKER + ".")]
    return max(marks) if marks else None


def _default_writer(partition_by: str | None) -> Writer:
    def write(df: DataFrame, path: str) -> None:
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(partition_by)
        writer.parquet(path)

    return write


def write_part(
    df: DataFrame,
    root: str,
    part: str,
    *,
    files: int | None = None,
    partition_by: str | None = None,
    writer: Writer | None = None,
) -> str:
    """Write ``df`` as a new attempt of the part ``root/part``, mark it, return its folder."""
    part_path = f"{root.rstrip('/')}/{part}"
    attempt = f"attempt={time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
    path = f"{part_path}/{attempt}"
    out = df.coalesce(files) if files else df
    (writer or _default_writer(partition_by))(out, path)
    write_text(df.sparkSession, f"{part_path}/{MARKER}.{attempt}", json.dumps(file_sizes(df.sparkSession, path)))
    return path


def committed_parts(spark: SparkSession, root: str) -> list[str]:
    """Names of the parts under ``root`` that have a completed attempt."""
    return [name for name in list_dirs(spark, root) if committed_attempt(spark, f"{root.rstrip('/')}/{name}")]


def part_data_path(spark: SparkSession, root: str, part: str) -> str | None:
    """Folder of the completed attempt of ``root/part``."""
    part_path = f"{root.rstrip('/')}/{part}"
    attempt = committed_attempt(spark, part_path)
    return None if attempt is None else f"{part_path}/{attempt}"


def require_files(spark: SparkSession, path: str) -> None:
    """Raise :class:`TableUnreadable` unless every file that the completion mark of ``path`` lists is there in full."""
    part, attempt = path.rsplit("/", 1)
    listed = json.loads(read_text(spark, f"{part}/{MARKER}.{attempt}") or "{}")
    there = file_sizes(spark, path) if listed and exists(spark, path) else {}
    lost = [name for name, size in listed.items() if there.get(name) != size]
    if lost:
        raise TableUnreadable(f"{path} has lost {len(lost)} of its {len(listed)} files, such as {lost[0]}")


def read_parts(spark: SparkSession, root: str, schema: T.StructType, parts: list[str] | None = None) -> DataFrame:
    """Union of the committed parts under ``root`` (an empty table when there are none).

    Raises :class:`TableUnreadable` if one of them has lost a file.
    """
    names = committed_parts(spark, root) if parts is None else parts
    paths = [p for p in (part_data_path(spark, root, n) for n in names) if p]
    for path in paths:
        require_files(spark, path)
    if not paths:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*paths)


_VERSION = re.compile(r"^v=(\d+)$")


class SnapshotStore:
    """Successive complete versions of one table under ``root/v=<n>``.

    Only the writer of version ``n`` marks it, after all its files are written, so readers
    never see a half-written version: the previous one stays current until then.
    """

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType, partition_by: str | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema
        self.partition_by = partition_by
        self._written: list[tuple[int, str]] = []

    def _all_versions(self) -> list[int]:
        out = []
        for name in list_dirs(self.spark, self.root):
            m = _VERSION.match(name)
            if m:
                out.append(int(m.group(1)))
        return sorted(out)

    def versions(self) -> list[int]:
        """Complete versions, oldest first."""
        done = set(committed_parts(self.spark, self.root))
        return [v for v in self._all_versions() if f"v={v}" in done]

    def current_version(self) -> int | None:
        vs = self.versions()
        return vs[-1] if vs else None

    def path(self, version: int) -> str:
        """The folder of version ``version`` (its attempts live inside)."""
        return f"{self.root}/v={version}"

    def data_path(self, version: int) -> str | None:
        """The folder holding the completed files of version ``version``."""
        return part_data_path(self.spark, self.root, f"v={version}")

    def read(self, version: int | None = None) -> DataFrame | None:
        """The given or current complete version; None when the table has none.

        A version whose files cannot be read raises :class:`TableUnreadable` rather than
        passing for a missing table.
        """
        v = self.current_version() if version is None else version
        if v is None:
            return None
        path = self.data_path(v)
        if path is None:
            return None
        require_files(self.spark, path)
        try:
            return self.spark.read.schema(self.schema).option("basePath", path).parquet(path)
        except Exception as exc:
            raise TableUnreadable(f"cannot read {self.path(v)}") from exc

    def write(self, df: DataFrame, version: int | None = None, writer: Writer | None = None) -> int:
        """Write ``df`` as a new complete version (the next number unless given).

        ``writer(df, folder)`` may lay the files out differently (for example clustered); it
        must write into the new folder it is given.
        """
        if version is None:
            existing = self._all_versions()
            version = existing[-1] + 1 if existing else 0
        path = write_part(df, self.root, f"v={version}", partition_by=self.partition_by, writer=writer)
        self._written.append((version, path))
        return version

    def forget_older(self) -> list[str]:
        """Delete what this object wrote before the current version.

        Returns the data folders of older versions that others wrote; those are never touched.
        """
        current = self.current_version()
        older = [(v, path) for v, path in self._written if current is not None and v < current]
        for version, path in older:
            mark = f"{self.path(version)}/{MARKER}.{path.rsplit('/', 1)[1]}"
            for made, recursive in ((mark, False), (path, True)):  # unmarked first, so no reader takes half a version
                fs, p = _fs(self.spark, made)
                if not fs.delete(p, recursive) and fs.exists(p):
                    raise OSError(f"cannot delete {made}")
        self._written = [w for w in self._written if w not in older]
        folders = [self.path(v) for v in self._all_versions() if current is not None and v < current]
        return [f"{folder}/{name}" for folder in folders for name in list_dirs(self.spark, folder)]
