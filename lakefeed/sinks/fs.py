"""Small file operations through the Hadoop FileSystem of the session.

Table commits need a few metadata operations Spark's writer does not offer:
listing, renaming and deleting partition folders, and reading or writing a
small JSON document.  Going through Hadoop's FileSystem makes them work on any
store the cluster can write (HDFS, object stores, local disk).
"""

from __future__ import annotations

import json

from pyspark.sql import SparkSession


class FileSystem:
    def __init__(self, spark: SparkSession, root: str):
        self._jvm = spark.sparkContext._jvm
        self._gateway = spark.sparkContext._gateway
        self._conf = conf = spark.sparkContext._jsc.hadoopConfiguration()
        self._path_cls = self._jvm.org.apache.hadoop.fs.Path
        self._fs = self._path_cls(root).getFileSystem(conf)

    def _p(self, path: str):
        return self._path_cls(path)

    def exists(self, path: str) -> bool:
        return bool(self._fs.exists(self._p(path)))

    def mkdirs(self, path: str) -> None:
        self._fs.mkdirs(self._p(path))

    def delete(self, path: str) -> None:
        """Delete a path this library created (recursive)."""
        self._fs.delete(self._p(path), True)

    def rename(self, src: str, dst: str) -> None:
        """Rename, creating the parent folder; raise if the store refuses."""
        parent = self._p(dst).getParent()
        if parent is not None and not self._fs.exists(parent):
            self._fs.mkdirs(parent)
        if not self._fs.rename(self._p(src), self._p(dst)):
            raise OSError(f"{src} could not be renamed to {dst}")

    def list_dirs(self, path: str) -> list[str]:
        if not self.exists(path):
            return []
        return [s.getPath().getName() for s in self._fs.listStatus(self._p(path)) if s.isDirectory()]

    def list_files(self, path: str) -> list[str]:
        if not self.exists(path):
            return []
        return [s.getPath().getName() for s in self._fs.listStatus(self._p(path)) if s.isFile()]

    def write_text(self, path: str, text: str) -> None:
        """Write a small file atomically: to a temporary name, then renamed over the old one."""
        tmp = path + ".tmp"
        out = self._fs.create(self._p(tmp), True)
        try:
            out.write(bytearray(text.encode("utf-8")))
        finally:
            out.close()
        hadoop = self._jvm.org.apache.hadoop.fs
        over = self._gateway.new_array(hadoop.Options.Rename, 1)
        over[0] = hadoop.Options.Rename.OVERWRITE
        hadoop.FileContext.getFileContext(self._fs.getUri(), self._conf).rename(self._p(tmp), self._p(path), over)

    def read_text(self, path: str) -> str | None:
        if not self.exists(path):
            return None
        stream = self._fs.open(self._p(path))
        try:
            reader = self._jvm.java.io.BufferedReader(self._jvm.java.io.InputStreamReader(stream, "UTF-8"))
            lines = []
            line = reader.readLine()
            while line is not None:
                lines.append(line)
                line = reader.readLine()
            return "\n".join(lines)
        finally:
            stream.close()

    def write_json(self, path: str, doc) -> None:
        self.write_text(path, json.dumps(doc, sort_keys=True))

    def read_json(self, path: str):
        text = self.read_text(path)
        return None if text is None else json.loads(text)
