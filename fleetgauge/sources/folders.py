"""File operations that the DataFrame API lacks, implemented with the session's Hadoop FileSystem API."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession


@dataclass(frozen=True)
class Folder:
    """A folder that may not exist yet. `folder / "name"` returns a child path."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> str:
        return f"{self.path}/{name}"

    def _locate(self, path: str):
        hadoop_path = self.spark._jvm.org.apache.hadoop.fs.Path(str(path))
        return (
            hadoop_path.getFileSystem(self.spark._jsc.hadoopConfiguration()),
            hadoop_path,
        )

    def create(self) -> str:
        """Create the folder if needed and return its fully qualified URI, for libraries without a Hadoop config."""
        fs, hadoop_path = self._locate(self.path)
        fs.mkdirs(hadoop_path)
        return fs.makeQualified(hadoop_path).toUri().toASCIIString()

    def names(self, pattern: str = "*") -> list[str]:
        """Return the relative paths that match a glob pattern, or an empty list if the folder does not exist."""
        fs, hadoop_path = self._locate(self.path)
        matches = fs.globStatus(self._locate(self / pattern)[1])
        # Fetch the paths as a single string, "{folder/a,folder/b}", because thousands of JVM calls would be slow.
        apache = self.spark._jvm.org.apache
        listing = apache.commons.lang3.ArrayUtils.toString(
            apache.hadoop.fs.FileUtil.stat2Paths(matches)
        )
        return [
            item[:-1] for item in listing.split(f"{fs.makeQualified(hadoop_path)}/")[1:]
        ]

    def files(self) -> DataFrame:
        """Recursively list the `path`, `length` and `modificationTime` of the data files without opening them."""
        return self.spark.read.load(
            self.path, "binaryFile", recursiveFileLookup=True
        ).drop("content")

    def holds(self, name: str) -> bool:
        fs, hadoop_path = self._locate(self / name)
        return fs.exists(hadoop_path)

    def claim(self, name: str) -> bool:
        """Create an empty file if it does not exist, and return whether this call created it."""
        fs, hadoop_path = self._locate(self / name)
        return fs.createNewFile(hadoop_path)

    def read_text(self, name: str) -> str:
        fs, hadoop_path = self._locate(self / name)
        stream = fs.open(hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def add_text(self, name: str, text: str) -> None:
        """Create a text file atomically by writing a temporary file and renaming it."""
        fs, temp_path = self._locate(self / f"{name}.draft")
        stream = fs.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.rename(f"{name}.draft", name)

    def rename(self, name: str, new_name: str) -> None:
        fs, hadoop_path = self._locate(self / name)
        if not fs.rename(hadoop_path, self._locate(self / new_name)[1]):
            raise OSError(f"Could not create {self / new_name}")
