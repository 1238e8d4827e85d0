"""File operations not provided by DataFrame readers and writers, for any Hadoop-compatible file system."""

import uuid

from pyspark.sql import SparkSession


class Location:
    """A file or directory identified by a local path or a URI such as hdfs:// or s3a://."""

    def __init__(self, spark: SparkSession, uri: str):
        self.spark = spark
        self.uri = str(uri).rstrip("/")
        self._path = self._hadoop("fs.Path")(self.uri)
        self._settings = spark.sparkContext._jsc.hadoopConfiguration()
        self._fs = self._path.getFileSystem(self._settings)

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self.uri}/{name}")

    def parent(self) -> "Location":
        return Location(
            self.spark, self._fs.makeQualified(self._path).getParent().toString()
        )

    def qualified_uri(self) -> str:
        """Return the fully qualified URI, which readers can resolve without knowing Spark's default file system."""
        return self._fs.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def names(self) -> list[str]:
        """Return the sorted entry names in this directory, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return sorted(
            status.getPath().getName() for status in self._fs.listStatus(self._path)
        )

    def fingerprint(self) -> str:
        """Return a fingerprint that changes when files under this path are added, removed or overwritten."""
        summary = self._fs.getContentSummary(self._path)
        last_modified = self._last_change(self._fs.getFileStatus(self._path))
        return f"{self.qualified_uri()}:{summary.getFileCount()}:{summary.getLength()}:{last_modified}"

    def parquet_rows(self) -> int:
        """Return the row count of this Parquet file, reading only its footer."""
        reader_class = getattr(
            self.spark.sparkContext._jvm, "org.apache.parquet.hadoop.ParquetFileReader"
        )
        reader = reader_class.open(self._settings, self._path)
        try:
            return reader.getRecordCount()
        finally:
            reader.close()

    def read_text(self) -> str:
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        """Write text atomically, so readers never see a partial file."""
        temp_file = self.parent() / f"_draft-{uuid.uuid4().hex}"
        output = self._fs.create(temp_file._path, False)
        try:
            output.write(text.encode())
        finally:
            output.close()
        temp_file.rename_to(self)

    def rename_to(self, target: "Location") -> None:
        """Rename this file to `target` in a single operation, overwriting any existing file."""
        if not self._fs.rename(self._path, target._path):
            # HDFS and object stores reject a plain rename when the target already exists.
            rename_enum = self._hadoop("fs.Options$Rename")
            options = self.spark.sparkContext._gateway.new_array(rename_enum, 1)
            options[0] = rename_enum.OVERWRITE
            context = self._hadoop("fs.FileContext").getFileContext(
                self._fs.getUri(), self._settings
            )
            context.rename(self._path, target._path, options)

    def _last_change(self, status) -> int:
        """Return the latest mtime recursively, since overwriting a file does not update its directory's mtime."""
        children = self._fs.listStatus(status.getPath()) if status.isDirectory() else []
        return max([status.getModificationTime(), *map(self._last_change, children)])

    def _hadoop(self, name: str):
        return getattr(self.spark.sparkContext._jvm, f"org.apache.hadoop.{name}")


class ScratchDirectory(Location):
    """A uniquely named temporary subdirectory, deleted by `discard` or when the application exits."""

    def __init__(self, parent: Location, prefix: str = ""):
        super().__init__(parent.spark, f"{parent.uri}/{prefix}{uuid.uuid4().hex}")
        self._fs.mkdirs(self._path)
        self._fs.deleteOnExit(self._path)

    def discard(self) -> None:
        self._fs.delete(self._path, True)
        self._fs.cancelDeleteOnExit(self._path)
