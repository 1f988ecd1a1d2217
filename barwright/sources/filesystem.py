"""File operations that the DataFrame API lacks, for any file system that Spark can read.

Only file metadata and header lines are read into Python. Table data never passes through it.
"""

from __future__ import annotations

import os
import re
import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import SparkSession

_rename_lock = threading.Lock()


class FileEntry(NamedTuple):
    path: str
    size_bytes: int
    modified_ms: int


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that Spark's readers treat the path literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


class FileSystem:
    """A wrapper around the Hadoop file system for `location`, using the session's credentials."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        hadoop = spark._jvm.org.apache.hadoop
        self._io = spark._jvm.java.io
        self._path = hadoop.fs.Path
        self._file_util = hadoop.fs.FileUtil
        self._codec_factory = hadoop.io.compress.CompressionCodecFactory
        self._configuration = spark._jsc.hadoopConfiguration()
        self._files = self._path(location).getFileSystem(self._configuration)

    def exists(self, path: str) -> bool:
        return self._files.exists(self._path(path))

    def qualified(self, path: str) -> str:
        """Return the fully qualified path, including its scheme, as Spark reports it."""
        return self._files.makeQualified(self._path(path)).toString()

    def names_in(self, folder: str) -> list[str]:
        """List the names of the files and folders directly inside `folder`."""
        return [
            status.getPath().getName()
            for status in self._files.listStatus(self._path(folder))
        ]

    def files_under(self, folder: str, suffix: str) -> Iterator[FileEntry]:
        """Recursively yield files ending in `suffix`, including those Spark treats as hidden."""
        pending_folders = [self._path(folder)] if self.exists(folder) else []
        while pending_folders:
            for status in self._files.listStatus(pending_folders.pop()):
                if status.isDirectory():
                    pending_folders.append(status.getPath())
                elif (path := status.getPath().toString()).endswith(suffix):
                    yield FileEntry(path, status.getLen(), status.getModificationTime())

    def copy_to_new(self, source: str, target: str) -> None:
        """Copy a file without overwriting the target, which may be on another file system."""
        source = self._path(source)
        target = self._path(target)
        conf = self._configuration
        target_fs = target.getFileSystem(conf)
        self._file_util.copy(self._files, source, target_fs, target, False, False, conf)

    @contextmanager
    def lines_of(self, path: str) -> Iterator[Iterator[str]]:
        """Open a text file as a lazy line iterator, decompressing it based on its extension."""
        codec = self._codec_factory(self._configuration).getCodec(self._path(path))
        stream = self._files.open(self._path(path))
        try:
            if codec is not None:
                stream = codec.createInputStream(stream)
            reader = self._io.BufferedReader(
                self._io.InputStreamReader(stream, "UTF-8")
            )
            yield iter(reader.readLine, None)
        finally:
            stream.close()

    def write_new(self, path: str, text: str) -> None:
        """Atomically create a small file, raising FileExistsError if `path` already exists."""
        temp_path = f"{path.rpartition('/')[0]}/draft-{uuid.uuid4().hex}"
        stream = self._files.create(self._path(temp_path), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        try:
            if self._files.getUri().getScheme() == "file":
                # Use a hard link: a local rename could silently overwrite another process's file.
                os.link(self._local_path(temp_path), self._local_path(path))
            else:
                self.move_to_new(temp_path, path)
        finally:
            self._files.delete(self._path(temp_path), False)

    def move_to_new(self, source: str, target: str) -> None:
        """Rename a file so that it appears atomically at `target`, which must not exist."""
        source_path = self._path(source)
        target_path = self._path(target)
        self._files.mkdirs(target_path.getParent())
        with _rename_lock:
            if self._files.exists(target_path) or not self._files.rename(
                source_path, target_path
            ):
                raise FileExistsError(target)

    def _local_path(self, path: str) -> str:
        return self._files.makeQualified(self._path(path)).toUri().getPath()
