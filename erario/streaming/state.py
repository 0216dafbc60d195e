"""Persistent streaming state, bucketed so that a batch rewrites only the affected buckets."""

import json
from collections.abc import Collection, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import concat_ws, lit, pmod, xxhash64
from pyspark.sql.types import StructType

from erario.session import get_shuffle_partitions
from erario.sources.folders import Location
from erario.sources.tables import get_current_version, next_version

BUCKET = "bucket"

_MANIFEST_FILE = "_MANIFEST.json"
_PARTITIONS_PER_SHARD = 8
_MIN_SHARDS = 4


@dataclass(frozen=True)
class BucketedState:
    """One version of the state. `holders` maps each bucket to the version that stores its data.

    The number of `shards` is derived from the cluster size at the first batch and is then fixed.
    """

    table: Location
    last_batch: int
    shards: int
    holders: Mapping[str, str]

    @classmethod
    def open(cls, table: Location) -> "BucketedState":
        """Load the latest published version, or return an empty state before the first batch."""
        if version_dir := get_current_version(table):
            return cls(table, **json.loads((version_dir / _MANIFEST_FILE).read_text()))
        num_shards = get_shuffle_partitions(table.spark) // _PARTITIONS_PER_SHARD
        return cls(
            table, last_batch=-1, shards=max(num_shards, _MIN_SHARDS), holders={}
        )

    def bucket_of(self, keys: Sequence[str], period: str | None) -> Column:
        """Return the bucket ID: the hash shard of `keys`, prefixed by the integer `period` if set."""
        shard = pmod(xxhash64(*keys), lit(self.shards))
        return concat_ws("_", *([period] if period else []), shard)

    def read(
        self, name: str, schema: StructType, subset: Collection[str] | None = None
    ) -> DataFrame:
        """Read the state table `name`, optionally limited to a `subset` of its buckets."""
        buckets = (
            self.holders.keys() if subset is None else self.holders.keys() & subset
        )
        paths = [
            (self.table / self.holders[b] / name / f"{BUCKET}={b}").path
            for b in buckets
        ]
        spark = self.table.spark
        return (
            spark.read.schema(schema).parquet(*paths)
            if paths
            else _create_empty_df(spark, schema)
        )

    @contextmanager
    def replacing(self, buckets: Collection[str], batch_id: int) -> Iterator[Location]:
        """Yield a new version directory whose tables atomically replace `buckets` on success."""
        with next_version(self.table) as version_dir:
            yield version_dir
            bucket_versions = {
                **self.holders,
                **dict.fromkeys(buckets, version_dir.path.rpartition("/")[2]),
            }
            manifest = {
                "last_batch": batch_id,
                "shards": self.shards,
                "holders": bucket_versions,
            }
            (version_dir / _MANIFEST_FILE).write_text(json.dumps(manifest))


def _create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    return spark.range(0).select(
        *(lit(None).cast(f.dataType).alias(f.name) for f in schema)
    )
