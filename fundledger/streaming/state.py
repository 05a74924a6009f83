"""A ledger kept current by merging batches of newly landed transaction rows.

State lives in one folder on shared storage:

* ``versions``   the landed rows of every batch, as they came;
* ``ledger``     what each version makes of its transaction in the ledger
                 (DELETED ones included, so an older version arriving later
                 can never bring a deleted transaction back);
* ``quarantine`` the versions refused by the ledger, with the reason;
* ``views/<n>``  aggregates maintained alongside the ledger;
* ``_batches``   ids of the batches already applied.

A batch is added to these tables and rewrites nothing, so what a load writes
follows the landed rows, however many batches bring them. Reading picks the
latest version of each transaction. Merging is idempotent: a batch applied
twice, a re-landed page or an older version changes nothing, so a job that stops
anywhere, even between two bucket commits, is simply rerun.

``ledger`` is split into hash buckets of the transaction id, each with its own
committed parts (see :func:`fundledger.sinks.storage.bucket_parts`), and a bucket
of many parts is merged into one. Aggregates are kept as sums per bucket. A
batch adds up the buckets its ids fall into anew, so a small batch reads a small
part of a large ledger, and a superseded version leaves no trace in the sums.
An aggregate that needs more than a sum, such as a latest date, keeps sums by
that date and is finished when read.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass, field
from typing import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundledger.operators import ingest, versions
from fundledger.schema import BANK_TXNS, LEDGER_COLUMNS
from fundledger.sinks import storage

KEY = "bank_transaction_id"
BUCKET = "id_bucket"
SUM_TYPE = "decimal(28,4)"

#: A bucket of the ledger that is in more parts than this is merged into one.
MOST_PARTS = 16


@dataclass(frozen=True)
class MaintainedView:
    """An aggregate over ledger rows kept current per batch.

    ``keyed`` adds the key columns to ledger rows and leaves out those that do
    not count; ``keys`` and the columns ``summed`` are stored, added up, and
    ``finish`` makes the view from these sums.
    """

    name: str
    keys: list[str]
    summed: list[str]
    keyed: Callable[[DataFrame], DataFrame]
    finish: Callable[[DataFrame], DataFrame]

    def added_up(self, rows: DataFrame, *within: str) -> DataFrame:
        """Sums of ledger rows by the view's keys, apart for each value of the columns ``within``."""
        return self._sums(self.keyed(rows), *within)

    def _sums(self, rows: DataFrame, *within: str) -> DataFrame:
        return rows.groupBy(*within, *self.keys).agg(*(F.sum(name).cast(SUM_TYPE).alias(name) for name in self.summed))

    def merged(self, sums: DataFrame) -> DataFrame:
        """The view from sums of which several may belong to the same group."""
        return self.finish(self._sums(sums))

    def over(self, ledger: DataFrame) -> DataFrame:
        """The view of a whole ledger."""
        return self.finish(self.added_up(ledger))


@dataclass
class LedgerState:
    spark: SparkSession
    root: str
    chart: DataFrame
    views: list[MaintainedView] = field(default_factory=list)
    buckets: int = 64

    def __post_init__(self) -> None:
        """An existing state keeps the number of buckets it was made with."""
        if storage.path_exists(self.spark, self._table("_bucket_count")):
            raise RuntimeError(f"{self.root} was written in an older layout; apply the landed pages to a new folder")
        stored = storage.list_names(self.spark, self._table("_buckets"))
        numbers = [int(name) for name in stored if name.isdigit()]
        if numbers:
            self.buckets = numbers[0]

    def _table(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}"

    def _bucket(self) -> F.Column:
        return F.pmod(F.xxhash64(F.col(KEY)), F.lit(self.buckets)).cast("int")

    def _read(self, paths: list[str], empty: DataFrame) -> DataFrame:
        return self.spark.read.schema(empty.schema).parquet(*paths) if paths else empty

    def _no_rows(self) -> DataFrame:
        return self.spark.createDataFrame([], BANK_TXNS)

    def _latest_changes(self, buckets: list[int] | None = None) -> DataFrame:
        """What the latest version of each transaction makes of it; of given buckets with their number, each in one task."""
        parts = storage.bucket_parts(self.spark, self._table("ledger"), BUCKET, buckets)
        changes = self._read([path for paths in parts.values() for path in paths], ingest.ledger_changes(self._no_rows(), self.chart))
        if buckets is None:
            return versions.current_versions(changes)
        return versions.current_versions(changes.withColumn(BUCKET, self._bucket()).repartition(BUCKET), BUCKET)

    def versions(self) -> DataFrame:
        """The latest landed version of every transaction seen so far, DELETED ones included."""
        table = self._table("versions")
        paths = [f"{table}/snapshots/{name}" for name in storage.list_names(self.spark, f"{table}/_commits") if name[0] not in "_."]
        return versions.current_versions(self._read(paths, self._no_rows()))

    def ledger(self, buckets: list[int] | None = None) -> DataFrame:
        """The current ledger; of given buckets only, if named, with the bucket of each row."""
        rows = self._latest_changes(buckets).filter("in_ledger")
        return rows.select(*LEDGER_COLUMNS, *([] if buckets is None else [BUCKET]))

    def quarantine(self) -> DataFrame:
        """Live transactions whose latest version the ledger refuses, with the reason."""
        return ingest.quarantine(self._latest_changes())

    def view(self, name: str) -> DataFrame:
        spec = next(v for v in self.views if v.name == name)
        paths = storage.bucket_paths(self.spark, self._table(f"views/{name}"), BUCKET)
        empty = spec.added_up(ingest.ledger_rows(ingest.checked(self._no_rows(), self.chart)))
        return spec.merged(self._read(paths, empty))

    def _batch_marker(self, batch_id: str) -> str:
        return self._table("_batches/" + hashlib.sha256(batch_id.encode("utf-8")).hexdigest())

    def applied(self, batch_id: str) -> bool:
        return storage.path_exists(self.spark, self._batch_marker(batch_id))

    def _mark_applied(self, batch_id: str) -> None:
        storage.create_marker(self.spark, self._batch_marker(batch_id))

    def apply(self, batch: DataFrame, batch_id: str) -> None:
        """Merge one batch of landed rows into the state; a batch already applied is skipped.

        The batch's rows are added as they are, in the tasks that read them. Only
        views read the ledger, and of it the buckets holding the batch's ids.
        """
        if self.applied(batch_id):
            return
        landed = batch.select(*BANK_TXNS.fieldNames())
        # The touched bucket numbers: at most ``buckets`` small integers.
        touched = sorted(r[0] for r in landed.select(self._bucket().alias(BUCKET)).distinct().collect())
        if not touched:
            self._mark_applied(batch_id)
            return
        storage.create_marker(self.spark, self._table(f"_buckets/{self.buckets}"))
        storage.publish_table(landed, self._table("versions"))
        changes = ingest.ledger_changes(landed, self.chart)
        added = self._publish("ledger", changes, touched)
        refused = ingest.quarantine(self.spark.read.schema(changes.schema).parquet(added))
        storage.publish_table(refused, self._table("quarantine"))
        for spec in self.views:
            self._refresh_view(spec, touched)
        self._mark_applied(batch_id)
        self._merge_parts(touched)

    def _publish(self, name: str, rows: DataFrame, buckets: list[int], made_by: str | None = None) -> str:
        if BUCKET not in rows.columns:
            rows = rows.withColumn(BUCKET, self._bucket())
        return storage.publish_buckets(rows, self._table(name), BUCKET, buckets, made_by, rebalance=False)

    def _refresh_view(self, spec: MaintainedView, buckets: list[int]) -> None:
        """Replace the sums of these buckets by those of their present ledger rows."""
        self._publish(f"views/{spec.name}", spec.added_up(self.ledger(buckets), BUCKET), buckets)

    def _merge_parts(self, buckets: list[int]) -> None:
        parts = storage.bucket_parts(self.spark, self._table("ledger"), BUCKET, buckets)
        many = [bucket for bucket, paths in parts.items() if len(paths) > MOST_PARTS]
        if many:
            self._publish("ledger", self._latest_changes(many), many, made_by="whole")
