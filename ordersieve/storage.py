"""Small-file I/O on any file system accessible to the Spark session."""

import json
import re
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager
from typing import NamedTuple

from pyspark.sql import SparkSession


class FileEntry(NamedTuple):
    """A file or directory returned by ``Storage.glob``."""

    name: str
    is_file: bool
    mtime: float
    size: int


def escape_glob(path: str) -> str:
    """Escape glob characters so that Spark's readers treat the path literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


class Storage:
    """A wrapper around the session's Hadoop FileSystem API for non-dataset I/O."""

    def __init__(self, spark: SparkSession):
        self._gateway = spark.sparkContext._gateway
        self._hadoop = self._gateway.jvm.org.apache.hadoop.fs
        self._conf = spark._jsparkSession.sessionState().newHadoopConf()

    def exists(self, path: str) -> bool:
        """Return whether a file or directory exists at ``path``."""
        fs, hadoop_path = self._locate(path)
        return fs.exists(hadoop_path)

    def mounted_path(self, path: str) -> str | None:
        """Return the local OS path, or None if ``path`` is on a remote file system."""
        fs, hadoop_path = self._locate(path)
        uri = fs.makeQualified(hadoop_path).toUri()
        return uri.getPath() if uri.getScheme() == "file" else None

    def qualified(self, path: str) -> str:
        """Return the normalized, fully qualified path, including its file system scheme."""
        fs, hadoop_path = self._locate(path)
        return fs.makeQualified(hadoop_path).toString().rstrip("/")

    def file_name_encoding(self) -> str:
        """Return the locale-dependent encoding that the JVM uses for local file names."""
        return self._gateway.jvm.System.getProperty("sun.jnu.encoding")

    def glob(self, directory: str, pattern: str) -> list[FileEntry]:
        """List the directory entries that match ``pattern``. Intended for small result sets."""
        return [
            FileEntry(
                status.getPath().getName(),
                status.isFile(),
                status.getModificationTime() / 1000,
                status.getLen(),
            )
            for status in self._matches(directory, pattern)
        ]

    def count(self, directory: str, pattern: str) -> int:
        """Count the directory entries that match ``pattern``."""
        return len(self._matches(directory, pattern))

    def last_name(self, directory: str, pattern: str) -> str | None:
        """Return the last matching name in sort order. Suitable for large result sets."""
        statuses = self._matches(directory, pattern)
        return (
            statuses[len(statuses) - 1].getPath().getName() if len(statuses) else None
        )

    def read_text(self, path: str, max_bytes: int | None = None) -> str:
        """Read a small file, or the first ``max_bytes`` of any file, as UTF-8."""
        fs, hadoop_path = self._locate(path)
        with closing(fs.open(hadoop_path)) as stream:
            content = (
                stream.readAllBytes()
                if max_bytes is None
                else stream.readNBytes(max_bytes)
            )
        return bytes(content).decode(errors="replace")

    def read_json(self, path: str) -> dict:
        """Read and parse a small JSON document."""
        return json.loads(self.read_text(path))

    def write_json(self, path: str, document: dict, *, overwrite: bool = True) -> None:
        """Write a small JSON document atomically; see ``write_bytes``."""
        self.write_bytes(
            path, json.dumps(document, indent=2).encode(), overwrite=overwrite
        )

    def write_json_with_list(
        self, path: str, document: dict, key: str, items_dir: str
    ) -> None:
        """Write a JSON document, streaming a list into ``key`` without loading it into memory.

        ``items_dir`` is a text dataset of JSON values, each followed by a comma.
        """
        prefix, _, suffix = json.dumps({**document, key: []}, indent=2).rpartition("]")
        parts = [part for part in self.glob(items_dir, "part-*") if part.size]
        copy = self._gateway.jvm.org.apache.commons.io.IOUtils.copyLarge
        with self._replacing(path, overwrite=True) as stream:
            stream.write(prefix.encode())
            for part in parts:
                fs, hadoop_path = self._locate(f"{items_dir}/{part.name}")
                with closing(fs.open(hadoop_path)) as part_stream:
                    copy(
                        part_stream,
                        stream,
                        0,
                        part.size - 1 if part is parts[-1] else part.size,
                    )
            stream.write(f"\n  ]{suffix}".encode())

    def write_bytes(self, path: str, content: bytes, *, overwrite: bool = True) -> None:
        """Write a file atomically. If ``overwrite`` is False, fail when it already exists."""
        with self._replacing(path, overwrite) as stream:
            stream.write(content)

    def remove_own(self, path: str) -> None:
        """Recursively delete a path. Use only for paths the caller created in this process."""
        fs, hadoop_path = self._locate(path)
        fs.delete(hadoop_path, True)

    @contextmanager
    def temporary_folder(self, parent: str) -> Iterator[str]:
        """Create a unique subdirectory of ``parent`` and delete only that subdirectory on exit."""
        path = f"{parent}/scratch-{uuid.uuid4().hex}"
        fs, hadoop_path = self._locate(path)
        fs.mkdirs(hadoop_path)
        try:
            yield path
        finally:
            self.remove_own(path)

    @contextmanager
    def _replacing(self, path: str, overwrite: bool) -> Iterator:
        """Yield an output stream to a hidden temporary file, renamed to ``path`` on success."""
        directory, _, name = path.rpartition("/")
        fs, temp_path = self._locate(f"{directory}/.{name}.{uuid.uuid4().hex}")
        with closing(fs.create(temp_path, False)) as stream:
            yield stream
        rename_enum = getattr(self._hadoop, "Options$Rename")
        rename_options = self._gateway.new_array(rename_enum, 1)
        rename_options[0] = rename_enum.OVERWRITE if overwrite else rename_enum.NONE
        file_context = self._hadoop.FileContext.getFileContext(fs.getUri(), self._conf)
        file_context.rename(temp_path, self._hadoop.Path(path), rename_options)

    def _matches(self, directory: str, pattern: str):
        fs, hadoop_path = self._locate(f"{escape_glob(directory)}/{pattern}")
        return fs.globStatus(hadoop_path) or []

    def _locate(self, path: str):
        hadoop_path = self._hadoop.Path(path)
        return hadoop_path.getFileSystem(self._conf), hadoop_path
