"""File utilities for any Hadoop-compatible file system."""

from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

# Maximum number of files to sample when estimating total input size.
MAX_SAMPLED_FILES = 64


class Folder:
    """File operations missing from the DataFrame API, on paths relative to a root folder."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        sc = spark.sparkContext
        self._jvm = sc._jvm
        self._hadoop_path = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        root = self._hadoop_path(str(path))
        self._files = root.getFileSystem(sc._jsc.hadoopConfiguration())
        self.path: str = self._files.makeQualified(root).toString()

    def exists(self, name: str) -> bool:
        """Return whether the named file or folder exists."""
        return self._files.exists(self._inside(name))

    def names(self, pattern: str) -> list[str]:
        """Return the sorted basenames of the paths matching a glob pattern."""
        matches = self._files.globStatus(self._inside(pattern)) or []
        return sorted(match.getPath().getName() for match in matches)

    def read_text(self, name: str) -> str:
        """Read a small UTF-8 file into a string."""
        stream = self._files.open(self._inside(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        """Write a new UTF-8 file, failing if it already exists."""
        stream = self._files.create(self._inside(name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def rename(self, name: str, new_name: str) -> None:
        """Rename a file, failing if the target already exists."""
        target = self._inside(new_name)
        self._files.mkdirs(target.getParent())
        if self._files.exists(target) or not self._files.rename(
            self._inside(name), target
        ):
            raise FileExistsError(f"{self.path}/{new_name}")

    def remove(self, name: str) -> None:
        """Delete a folder recursively. Only use this on folders the caller has just created."""
        self._files.delete(self._inside(name), True)

    def _inside(self, name: str):
        return self._hadoop_path(f"{self.path}/{name}")


def input_bytes(df: DataFrame) -> int:
    """Estimate the total size of a DataFrame's input files in bytes, or 0 if it has none."""
    files = sorted(df.inputFiles())
    if not files:
        return 0
    sc = df.sparkSession.sparkContext
    hadoop_path = getattr(sc._jvm, "org.apache.hadoop.fs.Path")
    paths = (
        hadoop_path(unquote(file))
        for file in files[:: len(files) // MAX_SAMPLED_FILES + 1]
    )
    hadoop_conf = sc._jsc.hadoopConfiguration()
    sizes = [
        path.getFileSystem(hadoop_conf).getFileStatus(path).getLen() for path in paths
    ]
    return len(files) * sum(sizes) // len(sizes)
