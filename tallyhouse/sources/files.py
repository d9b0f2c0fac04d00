"""File operations missing from the DataFrame API, for any Hadoop-compatible file system."""

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


class Folder:
    """A path on the cluster's file system. ``folder / "name"`` returns a child path."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path}/{name}")

    def exists(self) -> bool:
        """Return whether a file or folder exists at this path."""
        file_system, path = self.resolve()
        return file_system.exists(path)

    def names(self) -> list[str]:
        """Return sorted entry names, excluding hidden entries that Spark skips; empty if the folder does not exist."""
        file_system, path = self.resolve()
        if not file_system.exists(path):
            return []
        statuses = file_system.listStatus(path)
        # Fetch all paths from the JVM as one string, because one Py4J call per entry is slow in a large folder.
        jvm = self.spark._jvm
        paths = jvm.scala.Predef.genericWrapArray(
            jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(statuses)
        )
        names = (entry.rpartition("/")[2] for entry in paths.mkString("\0").split("\0"))
        return sorted(
            name for name in names if name and not name.startswith(("_", "."))
        )

    def create(self) -> None:
        """Create this folder and any missing parents."""
        file_system, path = self.resolve()
        file_system.mkdirs(path)

    def create_marker(self, name: str) -> None:
        """Create an empty marker file in this folder. Fails if it already exists."""
        file_system, path = (self / name).resolve()
        file_system.create(path, False).close()

    def move_to(self, target: "Folder") -> None:
        """Rename this path to ``target``, which must not exist."""
        file_system, path = self.resolve()
        _, target_path = target.resolve()
        if file_system.exists(target_path):
            raise FileExistsError(target.path)
        file_system.mkdirs(target_path.getParent())
        if not file_system.rename(path, target_path):
            raise OSError(f"could not move {self.path} to {target.path}")

    def resolve(self) -> tuple[JavaObject, JavaObject]:
        """Return the Hadoop ``FileSystem`` and ``Path`` for this folder."""
        path = self.spark._jvm.org.apache.hadoop.fs.Path(self.path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path
