"""Hadoop file system paths and the shared directory for intermediate data."""

import tempfile
import threading
import uuid
from dataclasses import dataclass

from pyspark.sql import SparkSession

from erario.session import is_single_process

_SHARED_FOLDER_LOCK = threading.Lock()


@dataclass(frozen=True)
class Location:
    """A file or directory on any file system accessible to Spark."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self.path.rstrip('/')}/{name}")

    def _hadoop(self):
        path = self.spark._jvm.org.apache.hadoop.fs.Path(self.path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path

    def uri(self) -> str:
        """Return the fully qualified URI, which resolves the same way on every node."""
        fs, path = self._hadoop()
        return fs.makeQualified(path).toString()

    def exists(self) -> bool:
        """Return whether a file or directory exists at this path."""
        fs, path = self._hadoop()
        return fs.exists(path)

    def children(self) -> list[str]:
        """Return the sorted names of this directory's entries, or an empty list if it is missing."""
        fs, path = self._hadoop()
        if not fs.exists(path):
            return []
        return sorted(status.getPath().getName() for status in fs.listStatus(path))

    def move_to(self, target: "Location") -> None:
        """Rename this path to `target`, which must not exist. Used to commit completed output."""
        fs, path = self._hadoop()
        _, target_path = target._hadoop()
        if fs.exists(target_path):
            raise FileExistsError(target.path)
        fs.mkdirs(target_path.getParent())
        if not fs.rename(path, target_path):
            raise OSError(f"cannot rename {self.path} to {target.path}")

    def write_text(self, text: str) -> None:
        """Atomically create a small UTF-8 file by writing a temporary file and renaming it."""
        temp_file = Location(self.spark, f"{self.path}.{uuid.uuid4().hex}")
        fs, path = temp_file._hadoop()
        stream = fs.create(path, False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        temp_file.move_to(self)

    def read_text(self) -> str:
        """Return the contents of a small UTF-8 file."""
        fs, path = self._hadoop()
        stream = fs.open(path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()


class ScratchFolder(Location):
    """A temporary directory owned by this run, and therefore the only kind it may delete."""

    def discard(self) -> None:
        """Delete the directory recursively."""
        fs, path = self._hadoop()
        fs.delete(path, True)


def get_shared_folder(spark: SparkSession) -> Location:
    """This application's own folder inside `spark.checkpoint.dir`, which every executor can reach.

    Only a single-process session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    with _SHARED_FOLDER_LOCK:
        current_dir = sc.getCheckpointDir() or ""
        if configured_dir and not current_dir.startswith(
            Location(spark, configured_dir).uri()
        ):
            sc.setCheckpointDir(configured_dir)
        elif not configured_dir and not current_dir:
            if not is_single_process(spark):
                raise RuntimeError(
                    "set spark.checkpoint.dir to a folder that all executors share"
                )
            sc.setCheckpointDir(tempfile.mkdtemp(prefix="erario-"))
        return Location(spark, sc.getCheckpointDir())


def new_scratch_folder(spark: SparkSession) -> ScratchFolder:
    """Return a unique scratch path under the shared directory."""
    return ScratchFolder(
        spark, (get_shared_folder(spark) / f"scratch-{uuid.uuid4().hex}").path
    )


def resolve_output_root(spark: SparkSession, root: str | None) -> Location:
    """Return a job's output location: `root` if given, or a new scratch directory for a trial run."""
    return Location(spark, str(root)) if root else new_scratch_folder(spark)
