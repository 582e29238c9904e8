"""Basic file operations on any Hadoop-compatible file system."""

import uuid

from pyspark.sql import SparkSession


class HadoopFileSystem:
    """Wrapper around the Hadoop ``FileSystem`` for a path, which is exposed as ``system``."""

    def __init__(self, spark: SparkSession, path: str):
        self._hadoop = spark._jvm.org.apache.hadoop.fs
        self._configuration = spark._jsc.hadoopConfiguration()
        self.path = self._hadoop.Path
        self.system = self.path(path).getFileSystem(self._configuration)

    def exists(self, path: str) -> bool:
        """Return whether a file or directory exists at ``path``."""
        return self.system.exists(self.path(path))

    def names_in(self, directory: str) -> list[str]:
        """Return the sorted entry names in ``directory``, or an empty list if it does not exist."""
        entries = (
            self.system.listStatus(self.path(directory))
            if self.exists(directory)
            else []
        )
        return sorted(entry.getPath().getName() for entry in entries)

    def create_empty(self, path: str) -> None:
        """Create an empty file. Fails if the file already exists."""
        self.system.create(self.path(path), False).close()

    def head(self, path: str, n_bytes: int) -> bytes:
        """Read up to ``n_bytes`` from the start of a file."""
        stream = self.system.open(self.path(path))
        try:
            return bytes(stream.readNBytes(n_bytes))
        finally:
            stream.close()

    def set_text(self, path: str, text: str) -> None:
        """Write a small text file atomically via a rename, so readers never see partial content."""
        # Bypass checksums for local files, since the checksum file cannot be updated in the same rename.
        fs = (
            self.system.getRawFileSystem()
            if self.system.getUri().getScheme() == "file"
            else self.system
        )
        parent_dir = path.rpartition("/")[0]
        temp_path = self.path(f"{parent_dir}/_draft-{uuid.uuid4().hex}")
        target_path = self.path(path)
        stream = fs.create(temp_path, False)
        stream.write(text.encode())
        stream.close()
        if not fs.rename(temp_path, target_path):
            options = SparkSession.active().sparkContext._gateway.new_array(
                self._hadoop.Options.Rename, 1
            )
            options[0] = self._hadoop.Options.Rename.OVERWRITE
            context = self._hadoop.FileContext.getFileContext(
                fs.getUri(), self._configuration
            )
            context.rename(temp_path, target_path, options)
