"""Path operations and DataFrame checkpointing on the cluster's shared storage."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"
_SUCCESS_MARKER = "_SUCCESS"


@dataclass(frozen=True)
class Folder:
    """A path on any Hadoop-compatible file system available to the session. It need not exist."""

    spark: SparkSession
    location: str

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.location.rstrip('/')}/{name}")

    def _hadoop(self):
        path = self.spark._jvm.org.apache.hadoop.fs.Path(self.location)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path

    @property
    def name(self) -> str:
        return self.location.rstrip("/").rpartition("/")[2]

    def qualified(self) -> str:
        """Return the fully qualified path, including the scheme, in the format Spark uses."""
        filesystem, path = self._hadoop()
        return filesystem.makeQualified(path).toString()

    def exists(self) -> bool:
        filesystem, path = self._hadoop()
        return filesystem.exists(path)

    def is_file(self) -> bool:
        """Return whether the path is a file. Raise ``FileNotFoundError`` if it does not exist."""
        if not self.exists():
            raise FileNotFoundError(self.location)
        filesystem, path = self._hadoop()
        return filesystem.getFileStatus(path).isFile()

    def read_text(self) -> str:
        """Read a small text file into memory."""
        filesystem, path = self._hadoop()
        with closing(filesystem.open(path)) as stream:
            return stream.readAllBytes().decode()

    def write_text(self, text: str) -> None:
        """Create or overwrite a small text file at this path."""
        filesystem, path = self._hadoop()
        with closing(filesystem.create(path)) as stream:
            stream.write(bytearray(text.encode()))

    def move_file(self, target: "Folder") -> None:
        """Move the file to ``target`` in a single rename, overwriting any existing file."""
        hadoop, (_, src) = self.spark._jvm.org.apache.hadoop.fs, self._hadoop()
        options = self.spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 1)
        options[0] = hadoop.Options.Rename.OVERWRITE
        filesystem, dst = target._hadoop()
        context = hadoop.FileContext.getFileContext(
            filesystem.getUri(), filesystem.getConf()
        )
        context.rename(
            filesystem.makeQualified(src), filesystem.makeQualified(dst), options
        )

    def make(self) -> None:
        """Create the directory and any missing parents."""
        filesystem, path = self._hadoop()
        filesystem.mkdirs(path)

    def size(self) -> int:
        """Return the total size in bytes of the file or directory tree."""
        filesystem, path = self._hadoop()
        return filesystem.getContentSummary(path).getLength()

    def children(self) -> list["Folder"]:
        """List the directory's entries, sorted by name."""
        filesystem, path = self._hadoop()
        entries = filesystem.listStatus(path) if filesystem.exists(path) else []
        return [
            self / name
            for name in sorted(entry.getPath().getName() for entry in entries)
        ]

    def is_complete(self) -> bool:
        """Return whether the directory contains Spark's ``_SUCCESS`` marker."""
        return (self / _SUCCESS_MARKER).exists()

    def mark_complete(self) -> None:
        """Create the ``_SUCCESS`` marker checked by ``is_complete``."""
        filesystem, marker = (self / _SUCCESS_MARKER)._hadoop()
        filesystem.createNewFile(marker)

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Folder":
        """Create a temporary directory on shared storage, deleted when the application exits."""
        folder = cls(spark, _get_checkpoint_dir(spark)) / f"pinfold-{uuid.uuid4().hex}"
        folder.make()
        folder._remove_on_exit()
        return folder

    def _remove_on_exit(self) -> None:
        filesystem, path = self._hadoop()
        filesystem.deleteOnExit(path)

    @contextmanager
    def staging(self) -> Iterator["Folder"]:
        """Yield a new hidden staging subdirectory and delete it when the context exits."""
        folder = self / f"_staging-{uuid.uuid4().hex}"
        filesystem, path = folder._hadoop()
        filesystem.mkdirs(path)
        try:
            yield folder
        finally:
            filesystem.delete(path, True)


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to shared storage so the result survives executor loss."""
    _get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def checkpoint_to_parquet(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` as Parquet so downstream reads of wide rows can use column pruning."""
    location = (Folder.scratch(rows.sparkSession) / "rows").location
    rows.write.parquet(location)
    return rows.sparkSession.read.schema(rows.schema).parquet(location)


def _get_checkpoint_dir(spark: SparkSession) -> str:
    """Get or initialise the checkpoint directory. It must be configured except in local mode."""
    sc = spark.sparkContext
    location = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not location:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        location = f"file:{tempfile.mkdtemp(prefix='pinfold-')}"
        Folder(spark, location)._remove_on_exit()
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(location)
    return location
