"""Read and write source directories, one per workspace, on a file system mounted on every executor.

Spark's ``binaryFile`` source is unsuitable here: it skips empty files, empty directories and every name that
starts with ``_`` or ``.``, which would drop ``__init__.py`` and the empty ``tests`` directories that mark libraries.
"""

import errno
import hashlib
import os
import stat
import uuid
from collections import deque
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from functools import partial
from tempfile import NamedTemporaryFile
from typing import NamedTuple, Self
from urllib.parse import urlparse

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    count_if,
    get,
    isnotnull,
    lit,
    make_valid_utf8,
    sha2,
    split,
    when,
)

from stubatlas.frames import union_all
from stubatlas.keys import FILE_KEY
from stubatlas.scaling.skew import lookup_join
from stubatlas.scaling.tasks import map_partitions
from stubatlas.settings import LISTED_ENTRIES_PER_TASK, ScanScope
from stubatlas.sources.storage import materialize, qualify_location

_DIRECTORIES_PER_LIST_TASK = 100
_FILES_PER_READ_TASK = 10_000
_BYTES_PER_READ_TASK = 128 * 1024 * 1024
# Spark rows and Arrow string batches use 31-bit offsets. The margin leaves room for the rest of the row.
_MAX_SPARK_VALUE_BYTES = 2**31 - 2**21
# Permanent directory listing errors. Any other error fails the task so that Spark retries it.
_NON_RETRYABLE_ERRNOS = {
    errno.EACCES,
    errno.EPERM,
    errno.ENOENT,
    errno.ENOTDIR,
    errno.ENAMETOOLONG,
    errno.ELOOP,
}
_LISTING_SCHEMA = "entry binary, is_dir boolean, is_pending boolean, n_bytes long, modified_at long, error string"


def resolve_mounted_path(spark: SparkSession, location: str) -> bytes:
    """Resolve a Spark location to an OS path. Paths are bytes to keep them locale-independent."""
    location = (
        location if urlparse(location).scheme else qualify_location(spark, location)
    )
    if urlparse(location).scheme != "file":
        raise ValueError(
            f"source folders need a mounted file system (file:), not {location}"
        )
    return os.path.realpath(location.removeprefix("file:").encode())


class _Mount(NamedTuple):
    """A shared directory and a marker path, seen or created by the driver, that must be visible to every task."""

    base: bytes
    witness: bytes

    def check(self) -> None:
        if not os.path.lexists(self.witness):
            raise OSError(
                f"this executor does not share the folder {os.fsdecode(self.base)}"
            )


def folder_name(root_id: Column) -> Column:
    """Return the directory name for a root: its ID, or a hash of the ID if it is unsafe as a name."""
    is_safe_name = root_id.rlike(r"\A\w[\w .-]{0,200}\z")
    return when(is_safe_name, root_id).otherwise(concat(lit("%"), sha2(root_id, 256)))


def write_folders(entries: DataFrame, location: str) -> None:
    """Write entries (root_id, path, is_dir, raw_bytes) under ``location`` from the executors. Paths must be valid.

    Each file is staged next to ``location`` and then atomically renamed, so a retried or killed task never
    leaves a partial file. A file with null raw_bytes becomes a symlink to itself, which is listed but cannot be opened.
    """
    base = resolve_mounted_path(entries.sparkSession, location)
    staging = base + b".staging"
    for folder in (base, staging):
        os.makedirs(folder, exist_ok=True)
    target = concat_ws("/", folder_name(col("root_id")), "path").alias("target")
    rows = entries.select(target, "is_dir", "raw_bytes")
    with NamedTemporaryFile(dir=staging) as marker:
        write_partition = partial(_write_entries, _Mount(base, marker.name), staging)
        map_partitions(rows, write_partition, "is_written boolean").write.format(
            "noop"
        ).mode("overwrite").save()


def _write_entries(
    mount: _Mount, staging: bytes, entries: Iterator[tuple]
) -> Iterator[tuple[bool]]:
    mount.check()
    for target, is_dir, raw_bytes in entries:
        path = os.path.join(mount.base, target.encode())
        folder = path if is_dir else os.path.dirname(path)
        if not path.startswith(mount.base + b"/") or os.path.realpath(folder) != folder:
            raise ValueError(
                f"refusing to write {target!r}, which does not lead straight into its folder"
            )
        os.makedirs(folder, exist_ok=True)
        if not is_dir:
            temp_path = os.path.join(staging, uuid.uuid4().hex.encode())
            if raw_bytes is None:
                os.symlink(os.path.basename(path), temp_path)
            else:
                with open(temp_path, "xb") as file:
                    file.write(raw_bytes)
            os.replace(temp_path, path)
    yield (True,)


@dataclass(frozen=True)
class Listing:
    """A materialized recursive listing, built without opening files. Top-level directory names are the root_ids."""

    mount: _Mount
    rows: DataFrame
    n_read_tasks: int

    @classmethod
    def of(
        cls, spark: SparkSession, location: str, scope: ScanScope = ScanScope()
    ) -> Self:
        """List ``location`` in passes. A task that hits its entry limit defers other directories to the next pass."""
        base = resolve_mounted_path(spark, location)
        parallelism = spark.sparkContext.defaultParallelism
        with os.scandir(base) as children:
            mount = _Mount(base, next((child.path for child in children), base))
        walk = partial(_walk, mount, scope, LISTED_ENTRIES_PER_TASK.of(spark))
        pending_dirs = spark.range(1, numPartitions=1).select(lit(b"").alias("entry"))
        batches = []
        estimated_read_tasks = 0
        n_pending = 1
        while n_pending:
            batch = materialize(map_partitions(pending_dirs, walk, _LISTING_SCHEMA))
            batches.append(batch)
            n_listed, n_bytes, n_pending = batch.agg(
                count("*"), F.sum("n_bytes"), count_if("is_pending")
            ).first()
            estimated_read_tasks += (
                n_listed / _FILES_PER_READ_TASK + (n_bytes or 0) / _BYTES_PER_READ_TASK
            )
            n_tasks = max(parallelism, n_pending // _DIRECTORIES_PER_LIST_TASK)
            pending_dirs = (
                batch.filter("is_pending").select("entry").repartition(n_tasks, "entry")
            )
        parts = split(make_valid_utf8(col("entry").cast("string")), "/", 2)
        rows = (
            union_all(batches)
            .filter(~col("is_pending"))
            .withColumns({"root_id": parts[0], "path": get(parts, 1)})
        )
        return cls(mount, rows, max(parallelism, int(estimated_read_tasks)))

    def with_original_ids(self, roots: DataFrame) -> Self:
        """Restore the IDs in ``roots`` that ``write_folders`` hashed because they were unsafe as directory names."""
        id_mapping = roots.select(
            col("root_id").alias("original_id"),
            folder_name(col("root_id")).alias("root_id"),
        )
        hashed_ids = id_mapping.filter(col("root_id") != col("original_id")).distinct()
        rows = lookup_join(self.rows, hashed_ids, ["root_id"], "left")
        return replace(
            self, rows=rows.withColumn("root_id", coalesce("original_id", "root_id"))
        )

    def entries(self) -> DataFrame:
        """Return root_id, path, is_dir and n_bytes (null for directories and other non-regular files)."""
        return self.rows.filter(isnotnull("path")).select(
            *FILE_KEY, "is_dir", "n_bytes"
        )

    def unlisted_folders(self) -> DataFrame:
        """Return the directories that could not be listed: root_id, path (null for the root itself) and error."""
        return self.rows.filter(col("is_dir") & isnotnull("error")).select(
            *FILE_KEY, "error"
        )

    def texts(self) -> DataFrame:
        """Read the entries as a ``source_files`` table (strict UTF-8, LF newlines), setting read_error on failure."""
        return self._read(_read_text, "content")

    def checksums(self) -> DataFrame:
        """Return the entries with n_bytes, sha256 and read_error. Hashing is streamed, so there is no size limit."""
        return self._read(_compute_checksum, "sha256", "n_bytes")

    def _read(
        self, read: Callable[[bytes], str], output_col: str, *keep_cols: str
    ) -> DataFrame:
        """Apply ``read`` to each file. Repartition by file key first to balance tasks without shuffling contents."""
        keep_cols = [*FILE_KEY, "is_dir", *keep_cols]
        entry, error = (
            when(~col("is_dir"), col(column)).alias(column)
            for column in ("entry", "error")
        )
        paths = (
            self.rows.filter(isnotnull("path"))
            .select(*keep_cols, entry, error)
            .repartition(self.n_read_tasks, *FILE_KEY)
        )
        return map_partitions(
            paths,
            partial(_read_files, self.mount, read),
            f"{output_col} string, read_error string",
            keep_cols,
        )


def _walk(
    mount: _Mount, scope: ScanScope, budget: int, directories: Iterator[tuple[bytes]]
) -> Iterator[tuple]:
    """List the given directories, then their subdirectories breadth-first until the entry budget is exhausted."""
    mount.check()
    queue = deque((directory, False) for (directory,) in directories)
    while queue:
        directory, is_subdir = queue.popleft()
        is_pending = is_subdir and budget <= 0
        list_error = None
        try:
            for child in (
                () if is_pending else _list_children(mount.base, directory, scope)
            ):
                budget -= 1
                entry = os.path.join(directory, child.name)
                if child.is_dir(follow_symlinks=False):
                    queue.append((entry, True))
                elif child.is_symlink() and os.path.isdir(child.path):
                    yield entry, True, False, None, None, None
                else:
                    yield entry, False, False, *_stat_file(
                        child, os.path.join(mount.base, entry.partition(b"/")[0], b"")
                    )
        except OSError as error:
            if error.errno not in _NON_RETRYABLE_ERRNOS or not directory:
                raise
            list_error = error.strerror
        yield directory, True, is_pending, None, None, list_error


def _list_children(
    base: bytes, directory: bytes, scope: ScanScope
) -> Iterator[os.DirEntry]:
    if (
        os.fsdecode(os.path.basename(directory)) in scope.skip_dirs
        and b"/" in directory
    ):
        return
    include_all = directory or not scope.workspaces
    with os.scandir(os.path.join(base, directory)) as children:
        yield from (
            child
            for child in children
            if include_all or os.fsdecode(child.name) in scope.workspaces
        )


def _stat_file(
    file: os.DirEntry, root: bytes
) -> tuple[int | None, int | None, str | None]:
    """Return a file's size and modification time, or an error explaining why it should not be opened."""
    try:
        if file.is_symlink() and not os.path.realpath(file.path).startswith(root):
            return None, None, "the link leads out of its workspace"
        file_stat = file.stat()
    except OSError as error:
        return None, None, f"could not be opened: {error.strerror}"
    if not stat.S_ISREG(file_stat.st_mode):
        return None, None, "not a regular file"
    return file_stat.st_size, file_stat.st_mtime_ns, None


def _read_files(
    mount: _Mount, read: Callable[[bytes], str], rows: Iterator[tuple]
) -> Iterator[tuple]:
    mount.check()
    for *passthrough, entry, stat_error in rows:
        try:
            yield *passthrough, (
                read(os.path.join(mount.base, entry))
                if entry and not stat_error
                else None
            ), stat_error
        except UnicodeDecodeError:
            yield *passthrough, None, "not valid UTF-8"
        except OSError as error:
            yield *passthrough, None, f"could not be read: {error.strerror}"


def _read_text(path: bytes) -> str:
    with open(path, encoding="utf-8") as file:
        if (n_bytes := os.fstat(file.fileno()).st_size) > _MAX_SPARK_VALUE_BYTES:
            raise OSError(
                errno.EFBIG, f"{n_bytes} bytes exceed Spark's limit of 2 GiB for a row"
            )
        return file.read()


def _compute_checksum(path: bytes) -> str:
    with open(path, "rb") as file:
        return hashlib.file_digest(file, "sha256").hexdigest()
