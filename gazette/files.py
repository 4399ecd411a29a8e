"""File-level I/O on the shared file system, usable on both the driver and executors."""

import hashlib
import posixpath
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import BinaryIO
from urllib.parse import quote

from pyarrow import NativeFile, fs
from pyspark.sql import SparkSession

BLOCK_BYTES = 1 << 20


class Folder:
    """A folder on any file system supported by Arrow: local, HDFS, S3, GCS or Azure."""

    def __init__(self, uri: str):
        self.uri = uri.rstrip("/")
        arrow_uri = quote(re.sub(r"^s3[an]:", "s3:", self.uri), safe=":/@")
        self._fs, self._root = fs.FileSystem.from_uri(arrow_uri)

    @classmethod
    def at(cls, spark: SparkSession, path: str) -> "Folder":
        """Resolve ``path`` as Spark does, so that tasks and Spark's own readers see the same folder."""
        hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
        hadoop_fs = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        return cls(hadoop_fs.makeQualified(hadoop_path).toString())

    @classmethod
    def around(cls, spark: SparkSession, path: str) -> tuple["Folder", str]:
        """Split ``path`` into its parent folder and file name."""
        parent, name = posixpath.split(str(path))
        return cls.at(spark, parent or "."), name

    def exists(self, name: str) -> bool:
        return self._fs.get_file_info(self._path(name)).type != fs.FileType.NotFound

    def entries(self, subfolder: str = "") -> list[tuple[str, fs.FileInfo]]:
        """List a subfolder's non-hidden entries as sorted ``(path, info)`` pairs, relative to this folder."""
        file_infos = self._fs.get_file_info(fs.FileSelector(self._path(subfolder)))
        entries = (
            (info.path.removeprefix(f"{self._root}/"), info) for info in file_infos
        )
        return sorted(
            (entry for entry in entries if "/." not in f"/{entry[0]}"),
            key=lambda entry: entry[0],
        )

    def open(self, name: str) -> NativeFile:
        return self._fs.open_input_file(self._path(name))

    def blocks(self, name: str) -> Iterator[bytes]:
        with self.open(name) as stream:
            while block := stream.read(BLOCK_BYTES):
                yield block

    def read_bytes(self, name: str) -> bytes:
        return b"".join(self.blocks(name))

    def read_text(self, name: str) -> str:
        return self.read_bytes(name).decode()

    def size(self, name: str) -> int | None:
        """Return the file size in bytes, or None if the file does not exist."""
        return self._fs.get_file_info(self._path(name)).size

    def sha256(self, name: str, offset: int, length: int) -> str:
        """Return the SHA-256 hex digest of a byte range, truncated at the end of the file."""
        digest = hashlib.sha256()
        with self.open(name) as file:
            stop = min(offset + length, file.size())
            for start in range(offset, stop, BLOCK_BYTES):
                digest.update(file.read_at(min(BLOCK_BYTES, stop - start), start))
        return digest.hexdigest()

    @contextmanager
    def create(self, name: str) -> Iterator[BinaryIO]:
        """Write to a temporary file and rename it to ``name`` on success.

        Each attempt writes to a unique hidden file, so a lost, retried or speculative task
        never exposes a partial file to readers.
        """
        target_path = self._path(name)
        parent = posixpath.dirname(target_path)
        temp_path = f"{parent}/.{uuid.uuid4().hex}.draft"
        self._fs.create_dir(parent)
        stream = self._fs.open_output_stream(
            temp_path, compression=None, buffer_size=BLOCK_BYTES
        )
        try:
            with stream:
                yield stream
            self._fs.move(temp_path, target_path)
        except BaseException:
            self._fs.delete_file(temp_path)
            raise

    def write_text(self, name: str, text: str) -> None:
        with self.create(name) as stream:
            stream.write(text.encode())

    def copy_from(self, source: "Folder", source_name: str, target_name: str) -> None:
        with self.create(target_name) as stream:
            for block in source.blocks(source_name):
                stream.write(block)

    @contextmanager
    def temporary_subfolder(self) -> Iterator[str]:
        """Create a uniquely named subfolder, yield its URI, and delete it on exit."""
        name = f"gazette-temporary-{uuid.uuid4().hex}"
        self._fs.create_dir(self._path(name))
        try:
            yield f"{self.uri}/{name}"
        finally:
            self._fs.delete_dir(self._path(name))

    def _path(self, name: str) -> str:
        if ".." in name.split("/"):
            raise ValueError(f"{name!r} leaves the folder {self.uri}")
        return f"{self._root}/{name}".rstrip("/")
