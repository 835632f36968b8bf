"""The keyed payment table: one current item per transaction_id, last arrival wins.

Plain Parquet has no MERGE, so the table is an append-only item log with one
folder per micro-batch, resolved on read:

``log/batch_id=N``        items accepted in micro-batch N (rewritten whole on replay)
``rejects/batch_id=N``    rejected messages of batch N, with their reason
``repaired``              items of rejected messages that could be repaired later
``counts/batch_id=N``     received / stored / rejected counts of batch N
``snapshots/through=N``   compacted current items of batches 0..N
``deliveries/batch_id=N`` counts of batch N by delivery of the queue, where the stream knows them
``manifest/version=V``    which snapshot readers use; written only after it is complete

Writing a batch overwrites exactly that batch's folder, so replaying a batch
after a failure leaves the table unchanged. Reading takes the newest complete
snapshot plus the log batches after it and keeps, per transaction_id, the row
with the greatest ``seq``; the log's arrival order, not event time, decides.

Once a snapshot is in use, the batches it replaces can be deleted. A deleted batch that is replayed stays deleted.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.operators.payments import latest_by_key
from ledgerflow.sinks.files import remove_folder
from ledgerflow.sources.tables import read_if_written


class KeyedPaymentTable:
    """A keyed payment table rooted at one folder (see the module description for its layout)."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._own: set[str] = set()  # batches and snapshots that this object wrote: all that it may delete

    # -- paths -------------------------------------------------------------
    def _path(self, part: str, batch_id: int | None = None) -> str:
        base = f"{self.root}/{part}"
        return base if batch_id is None else f"{base}/batch_id={batch_id}"

    @property
    def log_path(self) -> str:
        return self._path("log")

    # -- writes ------------------------------------------------------------
    def write_batch(self, items: DataFrame, batch_id: int) -> None:
        """Store the items of one micro-batch, replacing any earlier attempt at it.

        A replayed batch that the snapshot in use already holds is left out.
        """
        if batch_id <= self.compacted_through():
            return
        path = self._path("log", batch_id)
        items.write.mode("overwrite").parquet(path)
        self._own.add(path)

    def write_rejects(self, rejects: DataFrame, batch_id: int) -> None:
        rejects.write.mode("overwrite").parquet(self._path("rejects", batch_id))

    def write_repaired(self, items: DataFrame) -> None:
        """Store the items of repaired messages, which takes the messages out of :meth:`rejects`.

        Both follow from the same stored rows, so a run that stops half way leaves each message in exactly one place,
        and the next run repairs the rest. Two repairs must not run at the same time.
        """
        items.write.mode("append").parquet(self._path("repaired"))

    def write_counts(self, counts: DataFrame, batch_id: int) -> None:
        counts.write.mode("overwrite").parquet(self._path("counts", batch_id))

    def write_deliveries(self, counts: DataFrame, batch_id: int) -> None:
        counts.write.mode("overwrite").parquet(self._path("deliveries", batch_id))

    # -- reads -------------------------------------------------------------
    def _read(self, part: str) -> DataFrame | None:
        return read_if_written(self.spark, self._path(part))

    def log(self) -> DataFrame | None:
        """All logged items with their batch_id."""
        return self._read("log")

    def rejects(self) -> DataFrame | None:
        """Rejected messages, but for those repaired since."""
        rejects, repaired = self._read("rejects"), self._read("repaired")
        return rejects if rejects is None or repaired is None else rejects.join(repaired.select("seq"), "seq", "left_anti")

    def counts(self) -> DataFrame | None:
        return self._read("counts")

    def deliveries(self) -> DataFrame | None:
        return self._read("deliveries")

    def compacted_through(self) -> int:
        """The last batch that the snapshot in use holds; -1 without one."""
        manifest = self._manifest()
        return -1 if manifest is None else manifest[1]

    def _manifest(self) -> tuple[str, int] | None:
        m = self._read("manifest")
        if m is None:
            return None
        row = m.orderBy(F.desc("version")).select("snapshot", "through").first()
        return (row["snapshot"], row["through"]) if row else None

    def items(self) -> DataFrame:
        """Rows that can still be current, each with the number of messages it stands for.

        ``repaired`` tells which come from repaired messages. Compaction leaves those where they are.
        """
        log = self.log()
        manifest = self._manifest()
        repaired = self._read("repaired")
        if log is None and manifest is None:
            raise FileNotFoundError(f"{self.root}: no items written yet")
        parts = []
        if manifest is not None:
            snapshot, through = manifest
            parts.append(self.spark.read.parquet(snapshot).withColumnRenamed("last_seq", "seq"))
            if log is not None:
                log = log.where(F.col("batch_id") > through)
        if log is not None:
            parts.append(log.drop("batch_id").withColumn("versions", F.lit(1).cast("bigint")))
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        out = out.withColumn("repaired", F.lit(False))
        if repaired is not None:
            out = out.unionByName(repaired.withColumns({"versions": F.lit(1).cast("bigint"), "repaired": F.lit(True)}))
        return out

    def current(self) -> DataFrame:
        """One row per transaction_id: its latest item, ``last_seq``, ``versions`` and ``repaired``."""
        latest = latest_by_key(self.items(), "transaction_id", "seq", versions="versions")
        return latest.withColumnRenamed("seq", "last_seq")

    # -- maintenance -------------------------------------------------------
    def compact(self, through: int | None = None) -> str:
        """Rewrite the current items of batches 0..``through`` into a new snapshot.

        ``through`` defaults to the newest logged batch; it should be a batch the
        stream has committed. Readers switch to the snapshot only after it is
        fully written (a new manifest version); the log stays readable until then.
        """
        log = self.log()
        if through is None:
            through = log.agg(F.max("batch_id")).first()[0] if log is not None else -1
        previous = self._manifest()
        if previous is not None and previous[1] >= through:
            return previous[0]
        parts = []
        if previous is not None:
            parts.append(self.spark.read.parquet(previous[0]).withColumnRenamed("last_seq", "seq"))
        if log is not None:
            start = previous[1] if previous is not None else -1
            chunk = log.where((F.col("batch_id") > start) & (F.col("batch_id") <= through))
            parts.append(chunk.drop("batch_id").withColumn("versions", F.lit(1).cast("bigint")))
        if not parts:
            raise FileNotFoundError(f"{self.root}: nothing to compact yet")
        items = parts[0]
        for p in parts[1:]:
            items = items.unionByName(p)
        current = latest_by_key(items, "transaction_id", "seq", versions="versions") \
            .withColumnRenamed("seq", "last_seq")
        snapshot = self._path(f"snapshots/through={through}")
        current.write.mode("overwrite").parquet(snapshot)
        self._own.add(snapshot)
        version = 0 if previous is None else self._read("manifest").agg(F.max("version")).first()[0] + 1
        self.spark.createDataFrame([(snapshot, through)], "snapshot string, through bigint") \
            .write.mode("overwrite").parquet(f"{self.root}/manifest/version={version}")
        return snapshot

    def remove_replaced(self) -> int:
        """Delete the log batches and snapshots that the snapshot in use replaces; returns how many.

        Only those that this object wrote are deleted. A run that stops half way loses nothing, since readers already
        pass over what is left. Streams that read the log themselves should have caught up before.
        """
        manifest = self._manifest()
        if manifest is None:
            return 0
        snapshot, through = manifest
        kept = {snapshot} | {path for path in self._own if path.startswith(f"{self.log_path}/")
                             and int(path.rsplit("=", 1)[1]) > through}
        replaced = self._own - kept
        for path in replaced:
            remove_folder(self.spark, path)
        self._own -= replaced
        return len(replaced)

    def stored_rows(self) -> DataFrame:
        """All item rows left in storage, replaced ones included, without picking the latest."""
        log, snapshots, repaired = self.log(), self._read("snapshots"), self._read("repaired")
        parts = []
        if repaired is not None:
            parts.append(repaired.withColumn("versions", F.lit(1).cast("bigint")).withColumnRenamed("seq", "last_seq"))
        if snapshots is not None:
            parts.append(snapshots.drop("through"))
        if log is not None:
            parts.append(log.drop("batch_id").withColumn("versions", F.lit(1).cast("bigint"))
                         .withColumnRenamed("seq", "last_seq"))
        return reduce(DataFrame.unionByName, parts)
