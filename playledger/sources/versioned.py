"""Versioned Parquet tables with atomic multi-table commits.

A transaction writes to new folders and then commits by adding one numbered JSON entry to ``_log``, which records the
current folder of every table. Readers use the latest entry, so a failure before the commit is invisible to them and
never blocks a retry. The entries also serve as the audit log. Concurrent writers are not supported.
"""

import hashlib
import json
import posixpath
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType, TimestampType

from playledger.runtime import map_concurrently
from playledger.schemas import LONG, TEXT, columns
from playledger.sources import files
from playledger.sources.tables import Tables, literal_table

SUCCESS, ERROR = "Success", "Error"

_LOG_SCHEMA = columns(
    version=LONG,
    job_name=TEXT,
    status=TEXT,
    message=TEXT,
    label=TEXT,
    logged_at=TimestampType(),
)


def _open_table(spark: SparkSession, location: str, metadata: dict) -> DataFrame:
    schema = StructType.fromJson(metadata["schema"])
    if metadata["folder"] is None:
        return literal_table(spark, [], schema)
    return spark.read.schema(schema).parquet(f"{location}/{metadata['folder']}")


class Transaction:
    """Staged table changes that are invisible to readers until the transaction commits."""

    def __init__(self, spark: SparkSession, location: str, tables: Mapping[str, dict]):
        self._spark = spark
        self._location = location
        self.tables = dict(tables)

    def create_if_absent(self, name: str, schema: StructType) -> None:
        """Register an empty table if it doesn't already exist."""
        self.tables.setdefault(name, {"folder": None, "schema": schema.jsonValue()})

    def replace_folder(self, name: str) -> str:
        """Point ``name`` at a new folder for files of any format and return its path."""
        path = files.unique_path(f"{self._location}/{name}")
        self.tables[name] = {
            "folder": path.removeprefix(f"{self._location}/"),
            "schema": None,
        }
        return path

    def replace(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite the table with ``df`` and return a DataFrame backed by the written files."""
        df.write.parquet(self.replace_folder(name))
        self.tables[name]["schema"] = df.schema.jsonValue()
        return _open_table(self._spark, self._location, self.tables[name])

    def replace_all(self, tables: Tables) -> Tables:
        """Call ``replace`` on several tables concurrently."""
        return map_concurrently(self._spark, self.replace, tables)

    def retire(self, names: Iterable[str]) -> None:
        """Drop these tables from the new version. Their files are retained for readers of older versions."""
        for name in list(names):
            del self.tables[name]

    def stored_bytes(self, name: str) -> int:
        """Return the size in bytes of a written table's files."""
        return files.size(
            self._spark, f"{self._location}/{self.tables[name]['folder']}"
        )


class VersionedTables:
    """A set of versioned tables stored at one location.

    Use ``rolling`` for state that changes with every micro-batch: of the folders written by the current run, only
    those of the last two versions are retained.
    """

    def __init__(self, spark: SparkSession, location: str, rolling: bool = False):
        self.spark = spark
        self.location = location
        self._rolling = rolling
        self._known_version = 0

    def read(self) -> Tables:
        """Read a consistent snapshot of all tables. Later transactions don't affect the returned DataFrames."""
        tables = self._entry(self.version())["tables"]
        return {
            name: _open_table(self.spark, self.location, metadata)
            for name, metadata in tables.items()
            if metadata["schema"]
        }

    def version(self) -> int:
        """Return the latest version number. Versions are contiguous, so no directory listing is needed."""
        step = 1
        while step:
            if files.exists(self.spark, self._entry_path(self._known_version + step)):
                self._known_version += step
                step *= 2
            else:
                step //= 2
        return self._known_version

    def log(self) -> DataFrame:
        """Return the audit log with one row per transaction, including failed ones."""
        if self.version() == 0:
            return literal_table(self.spark, [], _LOG_SCHEMA)
        return self.spark.read.schema(_LOG_SCHEMA).json(f"{self.location}/_log/*.json")

    def has_applied(self, label: str | None) -> bool:
        """Return whether a transaction with this label has committed, so callers can skip replayed work."""
        marker_paths = (
            files.glob_paths(self.spark, f"{self._claims(label)}/[0-9]*")
            if label
            else []
        )
        entries = (self._entry(int(posixpath.basename(path))) for path in marker_paths)
        return any(
            (entry.get("label"), entry.get("status")) == (label, SUCCESS)
            for entry in entries
        )

    def publish(
        self, job_name: str, tables: Tables, label: str | None = None
    ) -> Tables:
        """Overwrite these tables in one transaction and return DataFrames backed by the written files."""
        with self.transaction(job_name, label) as transaction:
            return transaction.replace_all(tables)

    @contextmanager
    def transaction(
        self, job_name: str, label: str | None = None
    ) -> Iterator[Transaction]:
        """Commit the block's changes and log a success. On error, keep the previous tables, log it and re-raise."""
        version = self.version() + 1
        previous_tables = self._entry(version - 1)["tables"]
        transaction = Transaction(self.spark, self.location, previous_tables)
        entry = {"version": version, "job_name": job_name, "label": label}
        try:
            yield transaction
        except Exception as error:
            self._append(
                {
                    **entry,
                    "status": ERROR,
                    "message": str(error),
                    "tables": previous_tables,
                }
            )
            raise
        changed = sorted(
            name
            for name, metadata in transaction.tables.items()
            if metadata != previous_tables.get(name)
        )
        message = f"Published {', '.join(changed) or 'no changes'}"
        self._append(
            {
                **entry,
                "status": SUCCESS,
                "message": message,
                "tables": transaction.tables,
            }
        )

    def superseded_folders(self) -> list[str]:
        """List unreferenced folders from earlier versions and failed attempts, for use by a retention policy."""
        current_folders = tuple(self._folders(self.version()))
        folders = files.glob_paths(self.spark, f"{self.location}/*/{'[0-9a-f]' * 32}")
        return [folder for folder in folders if not folder.endswith(current_folders)]

    def _entry_path(self, version: int) -> str:
        return f"{self.location}/_log/{version:012d}.json"

    def _entry(self, version: int) -> dict:
        path = self._entry_path(version)
        return (
            json.loads(files.read_text(self.spark, path))
            if files.exists(self.spark, path)
            else {"tables": {}}
        )

    def _folders(self, version: int) -> set[str]:
        return {
            metadata["folder"]
            for metadata in self._entry(version)["tables"].values()
            if metadata["folder"]
        }

    def _claims(self, label: str) -> str:
        """Return the folder containing an empty marker file for each version attempted under this label."""
        return f"{self.location}/_labels/{hashlib.sha256(label.encode()).hexdigest()}"

    def _append(self, entry: dict) -> None:
        version, label = entry["version"], entry["label"]
        if self.version() >= version:
            raise RuntimeError(
                f"Another writer changed {self.location} during this transaction."
            )
        if label and not files.exists(self.spark, f"{self._claims(label)}/{version}"):
            files.create_text(self.spark, self._claims(label), str(version), "")
        text = json.dumps({**entry, "logged_at": datetime.now(UTC).isoformat()})
        files.create_text(self.spark, *posixpath.split(self._entry_path(version)), text)
        if self._rolling:
            for folder in self._folders(version - 2) - self._folders(version - 1):
                files.remove_if_owned(self.spark, f"{self.location}/{folder}")
