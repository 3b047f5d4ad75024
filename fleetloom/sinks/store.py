"""Document tables stored in key buckets, with a manifest for each version.

A row's bucket follows from a hash of its lookup key. A commit writes the buckets that hold changed
rows to a new folder, and then a manifest that names the folders of all buckets: the new ones, and
those of the version before for all others. The manifest appears whole or not at all, so a load that
stops part-way leaves the previous version in force and a rerun starts from it. A lookup of a few keys reads
their buckets alone; within a file rows are sorted by key, with Parquet bloom filters on the other lookup keys.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

#: Buckets of a new store. For a large table, about one for each gigabyte.
BUCKETS = 16
_BUCKET = "store_bucket"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p, jvm


def _types(schema: StructType) -> dict[str, str]:
    return {f.name: f.dataType.simpleString() for f in schema.fields}


class SnapshotStore:
    """A folder of numbered versions of one document table."""

    def __init__(self, spark: SparkSession, root: str, lookup_keys: list[str] | None = None, buckets: int = BUCKETS):
        self.spark = spark
        self.root = root.rstrip("/")
        self.lookup_keys = lookup_keys or []
        self.buckets = buckets

    def versions(self) -> list[int]:
        """Committed versions, ascending."""
        fs, p, _ = _fs(self.spark, f"{self.root}/manifests")
        names = [s.getPath().getName() for s in fs.listStatus(p)] if fs.exists(p) else []
        return sorted(int(n[1:-5]) for n in names if n.startswith("v") and n.endswith(".json"))

    def manifest(self, version: int | None = None) -> dict | None:
        """What a version (by default the latest) is made of: its schema, the folders of each bucket, and a note."""
        committed = self.versions()
        if not committed:
            return None
        fs, p, jvm = _fs(self.spark, f"{self.root}/manifests/v{committed[-1] if version is None else version:010d}.json")
        stream = fs.open(p)
        try:
            return json.loads(bytes(stream.readAllBytes()).decode())
        finally:
            stream.close()

    def fits(self, table: DataFrame) -> bool:
        """Whether the latest version has the columns of ``table`` with the same types, in any order."""
        manifest = self.manifest()
        return manifest is not None and _types(StructType.fromJson(manifest["schema"])) == _types(table.schema)

    def _write_manifest(self, version: int, manifest: dict) -> None:
        fs, part, jvm = _fs(self.spark, f"{self.root}/manifests/writing-{uuid.uuid4().hex}")
        stream = fs.create(part)
        try:
            stream.write(bytearray(json.dumps(manifest).encode()))
        finally:
            stream.close()
        if not fs.rename(part, jvm.org.apache.hadoop.fs.Path(f"{self.root}/manifests/v{version:010d}.json")):
            raise RuntimeError(f"version {version} of {self.root} was committed by another load")

    def _key(self, columns: list[str]) -> list[str]:
        return [c for c in dict.fromkeys([*self.lookup_keys[:1], "_id"]) if c in columns]

    def _bucket_of(self, columns: list[str], buckets: int) -> Column:
        # Rows without a lookup key are spread by their id.
        key = self._key(columns)
        return F.pmod(F.xxhash64(F.coalesce(*key)), F.lit(buckets)).cast("int") if key else F.lit(0)

    def buckets_of(self, rows: DataFrame) -> set[int]:
        """The buckets that the keys of some rows fall into; at most as many as the store has."""
        manifest = self.manifest()
        buckets = manifest["buckets"] if manifest else self.buckets
        return {r[0] for r in rows.select(self._bucket_of(rows.columns, buckets)).distinct().collect()}

    def latest(self, buckets: set[int] | None = None) -> DataFrame | None:
        """The latest version, or only some of its buckets."""
        manifest = self.manifest()
        if manifest is None:
            return None
        schema = StructType.fromJson(manifest["schema"])
        chosen = [f"{self.root}/{folder}/{_BUCKET}={b}" for b, folders in manifest["folders"].items() if buckets is None or int(b) in buckets for folder in folders]
        return self.spark.read.schema(schema).parquet(*chosen) if chosen else self.spark.createDataFrame([], schema)

    def lookup(self, values: list[str]) -> DataFrame:
        """The rows whose first lookup key is one of ``values``, from the buckets of these values alone."""
        key = self.lookup_keys[0]
        found = self.latest(self.buckets_of(self.spark.createDataFrame([(v,) for v in values], f"{key} string")))
        if found is None:
            raise FileNotFoundError(f"no committed version under {self.root}")
        return found.where(F.col(key).isin(values))

    def commit(self, table: DataFrame, version: int | None = None, touched: DataFrame | None = None, append: bool = False, note: str | None = None) -> int:
        """Write ``table`` as the next version (or the given one) and return its number.

        ``touched`` has the keys of all rows that differ from the latest version, as they were and as they
        are: only their buckets are written. With ``append`` the rows of ``table`` join those of the latest version. Both
        need a table that ``fits`` that version, as its other buckets stay in use. A
        version that is committed already stays as it is: a stream that stopped between this
        commit and its own replays the same batch, which may read that very version.
        """
        committed = self.versions()
        if version is None:
            version = committed[-1] + 1 if committed else 0
        elif version in committed:
            return version
        before = self.manifest()
        if before and not self.fits(table):
            if append or touched is not None:
                raise ValueError(f"{self.root} has other columns or types than the rows to add; write the whole table")
            before = None
        buckets = before["buckets"] if before else self.buckets
        rows, folders = table.withColumn(_BUCKET, self._bucket_of(table.columns, buckets)), {}
        if before and append:
            folders = before["folders"]
        elif before and touched is not None:
            changed = self.buckets_of(touched)
            rows = rows.where(F.col(_BUCKET).isin(changed))
            folders = {b: f for b, f in before["folders"].items() if int(b) not in changed}
        # Rebalancing splits a bucket in which one key has a large share of all rows.
        writer = rows.hint("rebalance", _BUCKET).sortWithinPartitions(_BUCKET, *self._key(table.columns)).write.partitionBy(_BUCKET)
        for k in self.lookup_keys[1:]:
            writer = writer.option(f"parquet.bloom.filter.enabled#{k}", "true")
        folder = f"data/{uuid.uuid4().hex}"
        writer.parquet(f"{self.root}/{folder}")
        fs, p, _ = _fs(self.spark, f"{self.root}/{folder}")
        for name in (s.getPath().getName() for s in fs.listStatus(p)):
            if name.startswith(f"{_BUCKET}="):
                bucket = name.partition("=")[2]
                folders = {**folders, bucket: [*folders.get(bucket, []), folder]}
        self._write_manifest(version, {"schema": before["schema"] if before else table.schema.jsonValue(), "buckets": buckets, "folders": folders, "note": note})
        return version
