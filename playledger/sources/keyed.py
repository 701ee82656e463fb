"""A persistent table with one row per key that supports batched upserts and deletes."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from playledger.sources.tables import Tables, literal_table, union_tables
from playledger.sources.versioned import SUCCESS, Transaction, VersionedTables

_LAYER = "_layer"
_DELETED = "_deleted"
_BUCKET = "_bucket"

# Bucket ids are stored with the rows, so changing this value breaks existing tables.
_NUM_BUCKETS = 16_384

# Maximum number of values of a non-leading key column to push down to the Parquet reader for page skipping.
_MAX_PUSHED_KEYS = 200


class KeyedTable:
    """A merge-on-read table that stores each batch as a layer of changed rows, so write cost scales with batch size.

    Reads take each key's row from its latest layer. At ``max_layers`` the newest layers of similar size are compacted,
    so a large base layer is rewritten only once the changes reach a comparable size. Layers are bucketed by a hash of
    the first key column, which lets lookups skip row groups with no matching bucket. Keys must be non-null.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        schema: StructType,
        keys: Sequence[str],
        max_layers: int = 8,
        rolling: bool = False,
    ):
        self._store = VersionedTables(spark, location, rolling)
        self._schema = schema
        self._keys = list(keys)
        self._max_layers = max(max_layers, 2)

    def read(self, matching: DataFrame | None = None) -> DataFrame:
        """Return the current rows, optionally semi-joined with ``matching`` on the key columns it contains."""
        layers = self._store.read()
        if not layers:
            return literal_table(self._store.spark, [], self._schema)
        return (
            self._newest(layers, matching)
            .filter(~F.col(_DELETED))
            .select(*self._schema.names)
        )

    def applied_batches(self) -> list[str]:
        """Return the names of the applied batches in merge order."""
        labeled_commits = self._store.log().filter(
            (F.col("status") == SUCCESS) & F.isnotnull("label")
        )
        return [
            label
            for _, label in sorted(labeled_commits.select("version", "label").collect())
        ]

    def merge(
        self,
        batch_name: str | None,
        upserts: DataFrame,
        deletes: DataFrame | None = None,
    ) -> None:
        """Upsert full rows from ``upserts`` and delete the keys in ``deletes``, unless the batch was already applied.

        Batches are identified by ``batch_name``. Each key must appear at most once per batch.
        """
        if self._store.has_applied(batch_name):
            return
        changes = upserts.to(self._schema).withColumn(_DELETED, F.lit(False))
        if deletes is not None:
            tombstones = deletes.select(*self._keys, F.lit(True).alias(_DELETED))
            changes = changes.unionByName(tombstones, allowMissingColumns=True)
        with self._store.transaction("merge", batch_name) as transaction:
            if len(transaction.tables) >= self._max_layers:
                self._compact(transaction)
            self._add_layer(transaction, changes)

    def _add_layer(self, transaction: Transaction, df: DataFrame) -> None:
        bucketed = df.withColumn(_BUCKET, self._bucket()).hint("rebalance", _BUCKET)
        transaction.replace(
            f"layer_{len(transaction.tables):04d}",
            bucketed.sortWithinPartitions(_BUCKET, *self._keys),
        )

    def _bucket(self) -> Column:
        key_field = self._schema[self._keys[0]]
        return F.pmod(
            F.xxhash64(F.col(key_field.name).cast(key_field.dataType)),
            F.lit(_NUM_BUCKETS),
        ).cast("int")

    def _may_match(self, lookup_keys: DataFrame) -> Column:
        """Build a bounded-size Parquet pushdown predicate that selects a superset of the rows with these keys."""
        if self._keys[0] in lookup_keys.columns:
            buckets = lookup_keys.agg(F.collect_set(self._bucket())).first()[0]
            return (
                F.expr(f"{_BUCKET} IN ({', '.join(map(str, buckets))})")
                if buckets
                else F.lit(False)
            )
        values = [row[0] for row in lookup_keys.take(_MAX_PUSHED_KEYS + 1)]
        return (
            F.col(lookup_keys.columns[0]).isin(set(values))
            if len(values) <= _MAX_PUSHED_KEYS
            else F.lit(True)
        )

    def _compact(self, transaction: Transaction) -> None:
        layers = self._store.read()
        older_layers = sorted(transaction.tables)
        layers_to_compact = [older_layers.pop(), older_layers.pop()]
        while older_layers and transaction.stored_bytes(older_layers[-1]) <= 2 * sum(
            map(transaction.stored_bytes, layers_to_compact)
        ):
            layers_to_compact.append(older_layers.pop())
        compacted = self._newest({name: layers[name] for name in layers_to_compact})
        transaction.retire(layers_to_compact)
        self._add_layer(
            transaction,
            compacted if older_layers else compacted.filter(~F.col(_DELETED)),
        )

    def _newest(self, layers: Tables, matching: DataFrame | None = None) -> DataFrame:
        df = union_tables(layers, _LAYER)
        if matching is not None:
            lookup_keys = matching.select(
                *(key for key in self._keys if key in matching.columns)
            )
            df = df.filter(self._may_match(lookup_keys)).join(
                lookup_keys.distinct(), lookup_keys.columns, "left_semi"
            )
        if len(layers) == 1:
            return df.drop(_LAYER, _BUCKET)
        values = F.struct(
            _DELETED, *(name for name in self._schema.names if name not in self._keys)
        )
        return (
            df.groupBy(*self._keys)
            .agg(F.max_by(values, _LAYER).alias("row"))
            .select(*self._keys, "row.*")
        )
