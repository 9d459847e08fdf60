"""File utilities built on the Hadoop FileSystem API, so paths resolve the same way as in Spark."""

import uuid

from pyspark.sql import DataFrame, SparkSession


class Location:
    """A file or folder on any file system accessible to the session."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
        self._fs = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def qualified(self) -> str:
        """Return the fully qualified path, including its scheme."""
        return self._fs.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def names(self) -> list[str]:
        """Return the names of this folder's direct children, or an empty list if it does not exist."""
        return (
            [status.getPath().getName() for status in self._fs.listStatus(self._path)]
            if self.exists()
            else []
        )

    def matches(self) -> list["Location"]:
        """Expand this path as a glob pattern and return the matching locations."""
        return [
            Location(self._spark, status.getPath().toString())
            for status in self._fs.globStatus(self._path) or ()
        ]

    def modified_millis(self) -> int:
        return self._fs.getFileStatus(self._path).getModificationTime()

    def is_file(self) -> bool:
        return self._fs.isFile(self._path)

    def size(self) -> int:
        """Return the total size of this file or folder in bytes, or 0 if it does not exist."""
        return (
            self._fs.getContentSummary(self._path).getLength() if self.exists() else 0
        )

    def read_text(self) -> str:
        """Return the contents of a small file, or an empty string if it does not exist."""
        if not self.exists():
            return ""
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        stream = self._fs.create(self._path, True)
        try:
            stream.write(text.encode())
        finally:
            stream.close()


class TemporaryFolder(Location):
    """A uniquely named folder, created immediately under ``parent``. These are the only folders the library deletes."""

    def __init__(self, spark: SparkSession, parent: str):
        self.path = f"{parent.rstrip('/')}/freightmart-{uuid.uuid4().hex}"
        super().__init__(spark, self.path)
        self._fs.mkdirs(self._path)

    def new_child(self) -> str:
        return f"{self.path}/{uuid.uuid4().hex}"

    def remove_at_exit(self) -> None:
        self._fs.deleteOnExit(self._path)

    def remove(self) -> None:
        self._fs.delete(self._path, True)
        self._fs.cancelDeleteOnExit(self._path)


def count_input_files(df: DataFrame) -> int:
    return len(df._jdf.inputFiles())


def list_input_files(df: DataFrame) -> DataFrame:
    """Return the input file URIs of ``df`` in a ``value`` column, including files that Spark lists but would not read."""
    spark = df.sparkSession
    uris = (
        getattr(spark._jvm, "scala.Predef")
        .genericWrapArray(df._jdf.inputFiles())
        .toSeq()
    )
    string_encoder = getattr(spark._jvm, "org.apache.spark.sql.Encoders").STRING()
    return DataFrame(
        spark._jsparkSession.createDataset(uris, string_encoder).toDF(), spark
    )
