"""Tables in shared storage that are merged with updates and change all at once.

Rows lie in parts: by default a seeded hash of the key modulo the number of
parts, or else a column that depends on the key.  A merge reads only the parts
that its updates touch and writes them anew into a folder of its own; nothing
is overwritten.  A small list says which folder holds each part's present rows.
Publishing a new list is one rename, so readers see either all of a merge or
nothing of it, also if it covers several tables, and a stop at any time leaves
the last published state as it was.

Every resolve rule used here is idempotent - applying the same updates twice
gives the same table - so a batch that is replayed after a stop changes nothing.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from linkrank.sources import files

BUCKET = "bucket"
N_BUCKETS = 64


# Folders that this run has written; only these are ever deleted.
_WRITTEN: set[str] = set()


def bucket_of(keys: Sequence[str], n_buckets: int = N_BUCKETS):
    return F.pmod(F.xxhash64(*[F.col(k) for k in keys]), F.lit(n_buckets)).cast("int")


class KeyedTables:
    """The tables below a folder, as of the last published list.

    ``merge`` and ``replace`` change what this object reads; ``publish`` makes
    that the state which everyone reads from then on.  One writer at a time may
    publish; another one that started from the same state fails.
    """

    def __init__(self, spark: SparkSession, root: str):
        self._spark, self._root = spark, root
        numbers = [int(name) for name in files.child_names(spark, f"{root}/lists") if name.isdigit()]
        self._number = max(numbers, default=0)
        # For each table its schema, the column that its parts go by, and the folder of each part.
        self._tables = json.loads(files.read_text(spark, f"{root}/lists/{self._number}")) if numbers else {}
        self._before = self._in_use()

    def _in_use(self) -> set[str]:
        return {folder for table in self._tables.values() for folder in table["parts"].values()}

    def exists(self, name: str) -> bool:
        return name in self._tables

    def read(self, name: str, parts: Sequence | None = None) -> DataFrame:
        """The rows of a table, or of some of its parts."""
        table = self._tables[name]
        schema = StructType.fromJson(table["schema"])
        wanted = table["parts"].keys() if parts is None else {str(p) for p in parts} & table["parts"].keys()
        by_folder: dict[str, list[str]] = {}
        for part in sorted(wanted):
            by_folder.setdefault(table["parts"][part], []).append(f"{table['by']}={part}")
        reader = self._spark.read.schema(schema)
        reads = [reader.option("basePath", folder).parquet(*[f"{folder}/{p}" for p in held]) for folder, held in by_folder.items()]
        return reduce(DataFrame.unionByName, reads) if reads else self._spark.createDataFrame([], schema)

    def replace(self, name: str, rows: DataFrame, by: str = BUCKET, parts: Sequence = ()) -> DataFrame:
        """Write rows as the new content of their parts, and of ``parts`` if no rows are left for them."""
        folder = f"{self._root}/data/{uuid.uuid4().hex}"
        # Rows of a part lie together, or else every task would write a small file for each part.
        rows.hint("rebalance", F.col(by)).write.partitionBy(by).parquet(folder)
        _WRITTEN.add(folder)
        written = [child.split("=", 1)[1] for child in files.child_names(self._spark, folder) if child.startswith(f"{by}=")]
        held = self._tables.get(name, {}).get("parts", {})
        left = {part: place for part, place in held.items() if part not in {str(p) for p in parts}}
        self._tables[name] = {"schema": rows.schema.jsonValue(), "by": by, "parts": left | {part: folder for part in written}}
        return self.read(name, written)

    def merge(
        self,
        name: str,
        updates: DataFrame,
        keys: Sequence[str],
        resolve: Callable[[DataFrame], DataFrame],
        n_buckets: int = N_BUCKETS,
        partition_col: str | None = None,
    ) -> DataFrame:
        """Merge updates into a table; returns the rows of the parts that were written anew.

        ``resolve`` gets existing rows (``_new`` false) and updates (``_new``
        true) of the touched parts together and returns the rows those parts
        should hold, with the table's columns.  ``partition_col`` names a column
        of ``updates`` to go by instead of a hash of the keys.
        """
        from linkrank.operators.rank import materialize

        by = partition_col or BUCKET
        incoming = updates if partition_col else updates.withColumn(BUCKET, bucket_of(keys, n_buckets))
        incoming = materialize(incoming.withColumn("_new", F.lit(True)))
        touched = [r[0] for r in incoming.select(by).distinct().collect()]
        if not touched:
            return incoming.drop("_new")
        both = incoming
        if self.exists(name):
            both = self.read(name, touched).withColumn("_new", F.lit(False)).unionByName(incoming, allowMissingColumns=True)
        return self.replace(name, resolve(both), by, touched)

    def publish(self) -> None:
        """Make the present state the one that is read from now on.

        Folders of this run that neither this list nor the one before needs are deleted.
        """
        lists = f"{self._root}/lists"
        files.publish_text(self._spark, json.dumps(self._tables), f"{lists}/.{uuid.uuid4().hex}", f"{lists}/{self._number + 1}")
        self._number += 1
        needed = self._in_use() | self._before
        for folder in [f for f in _WRITTEN if f.startswith(f"{self._root}/data/") and f not in needed]:
            files.remove_tree(self._spark, folder)
            _WRITTEN.discard(folder)
        self._before = self._in_use()


def read_keyed(spark: SparkSession, path: str) -> DataFrame:
    """The rows of a single table written by ``merge_keyed``."""
    return KeyedTables(spark, path).read("rows").drop(BUCKET)


def merge_keyed(
    spark: SparkSession, path: str, updates: DataFrame, keys: Sequence[str], resolve: Callable[[DataFrame], DataFrame], n_buckets: int = N_BUCKETS
) -> DataFrame:
    """Merge updates into the single table at ``path`` and publish it; returns the rows written anew."""
    tables = KeyedTables(spark, path)
    merged = tables.merge("rows", updates, keys, resolve, n_buckets)
    tables.publish()
    return merged


def keep_greatest(order: Sequence[str], keys: Sequence[str], columns: Sequence[str], part: str = BUCKET):
    """Resolve rule: per key keep the row with the greatest ``order`` tuple."""

    def resolve(both: DataFrame) -> DataFrame:
        rest = [c for c in columns if c not in keys and c not in order]
        best = F.max(F.struct(*order, *rest)).alias("w")
        out = both.groupBy(*keys, part).agg(best)
        return out.select(*keys, *[F.col(f"w.{c}").alias(c) for c in [*order, *rest]], part)

    return resolve
