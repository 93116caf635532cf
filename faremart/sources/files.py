"""File utilities built on the Hadoop FileSystem API, so they work with any storage Spark can read."""

import re

from pyspark.sql import SparkSession


class Folder:
    """A directory on HDFS, an object store or a local disk. All ``name`` arguments are relative to it."""

    def __init__(self, spark: SparkSession, location: str):
        self._jvm = spark._jvm
        self._path_class = self._jvm.org.apache.hadoop.fs.Path
        hadoop_path = self._path_class(str(location))
        self._store = hadoop_path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self._root = self._store.makeQualified(hadoop_path)
        self.location = self._root.toString()

    def path(self, name: str) -> str:
        """Return the fully qualified path for use with Spark readers and writers."""
        return f"{self.location}/{name}"

    def exists(self, name: str) -> bool:
        """Return whether the file or subdirectory exists."""
        return self._store.exists(self._resolve(name))

    def names(self, name: str = ".") -> list[str]:
        """Return the sorted entry names of a subdirectory, or an empty list if it does not exist."""
        if not self.exists(name):
            return []
        return sorted(
            status.getPath().getName()
            for status in self._store.listStatus(self._resolve(name))
        )

    def hidden_paths(self) -> list[str]:
        """Recursively list the paths Spark readers skip because their names start with a dot or an underscore."""
        pattern, matches = literal_glob(self.location), []
        while self._store.globStatus(self._path_class(f"{pattern}/*")):
            matches += self._store.globStatus(self._path_class(f"{pattern}/[._]*"))
            pattern += "/[!._]*"
        return [status.getPath().toString() for status in matches]

    def create(self, name: str) -> None:
        """Create a subdirectory and any missing parents."""
        self._store.mkdirs(self._resolve(name))

    def read_text(self, name: str) -> str:
        """Read a small UTF-8 file into a string."""
        stream = self._store.open(self._resolve(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        """Write text to a new file, failing if it already exists."""
        stream = self._store.create(self._resolve(name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def rename(self, name: str, new_name: str) -> None:
        """Rename a file or directory, failing if the destination already exists."""
        if self.exists(new_name) or not self._store.rename(
            self._resolve(name), self._resolve(new_name)
        ):
            raise FileExistsError(self.path(new_name))

    def remove(self, name: str) -> None:
        """Delete a path recursively. Use only on paths the caller created."""
        self._store.delete(self._resolve(name), True)

    def remove_on_exit(self, name: str) -> None:
        """Mark a path for deletion when the application exits. Use only on paths the caller created."""
        self._store.deleteOnExit(self._resolve(name))

    def _resolve(self, name: str):
        return self._path_class(self._root, name)


def literal_glob(path: str) -> str:
    """Escape glob metacharacters in a path, since Spark readers treat every path as a glob pattern."""
    return re.sub(r"[\\\[\]{}*?]", r"\\\g<0>", path)


def listing_digest(spark: SparkSession, *paths: str) -> str:
    """Hash the path, size and modification time of all files at or under ``paths``, without opening them."""
    files_df = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(list(map(literal_glob, paths)))
    )
    return files_df.selectExpr(
        "hex(coalesce(bit_xor(xxhash64(path, length, modificationTime)), 0))"
    ).first()[0]
