"""Folder layout for job outputs."""

from pyspark.sql import SparkSession

from playledger.runtime import create_work_folder
from playledger.sources import files
from playledger.sources.versioned import VersionedTables


class OutputLayout:
    """The folders under an output root. The root defaults to a temporary folder deleted on application exit."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.root = root.rstrip("/") if root else create_work_folder(spark)
        self.session_log = VersionedTables(spark, self.path("session_log"))
        self.staging = VersionedTables(spark, self.path("staging"))
        self.production = VersionedTables(spark, self.path("production"))
        self.quarantine = VersionedTables(spark, self.path("quarantine"))
        self.exports = VersionedTables(spark, self.path("exports"))
        self.database_exports = VersionedTables(spark, self.path("database_exports"))
        self.analytics = VersionedTables(spark, self.path("analytics"))
        self._spark = spark

    def path(self, name: str) -> str:
        """Return the path of the named folder under the output root."""
        return f"{self.root}/{name}"

    def backup(self, name: str = "latest") -> VersionedTables:
        """Return the staging backup with the given name."""
        return VersionedTables(self._spark, self.path(f"backups/{name}"))

    def backups(self) -> list[VersionedTables]:
        """List all staging backups."""
        return [
            VersionedTables(self._spark, folder)
            for folder in files.glob_paths(self._spark, self.path("backups/*"))
        ]
