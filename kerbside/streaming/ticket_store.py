"""A merge-on-read store of raw ticket versions, fed batch by batch.

Applying a batch writes that batch's rows (latest version per id within the
batch) to its own folder ``<root>/versions/batch=<id>.<attempt>`` and then a commit
marker ``<root>/_applied/<id>.<attempt>``.  The current table is the latest version per
id over all committed batches, so

* arrival order does not matter: the greatest ``updated_datetime`` wins;
* applying a committed batch again writes a new attempt; the old one counts until it is whole;
* a stop between the data and the marker leaves the batch uncommitted, and
  the restarted run applies it again;
* a restarted run skips batches whose marker exists.

Each apply writes only the batch (work proportional to the batch, not to the
table).
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from kerbside.config import DEFAULT, Settings
from kerbside.operators.dedupe import latest_by_key
from kerbside.operators.markers import Markers, remove_folder
from kerbside.plans import ingest
from kerbside.sources import schemas
from kerbside.sources.readers import with_null_tokens

RAW_COLUMNS = [f.name for f in schemas.VIOLATIONS.fields if f.name != "remarks"]


# Tickets whose newest version lacks a coordinate or a time are kept in a snapshot too, so that no older version comes back.
SNAPSHOT_COLUMNS = ["id", "updated_datetime", "usable", *[c for c in ingest.TICKET_COLUMNS if c != "id"]]
_KEPT_TEXTS = ["created_datetime", "validation_status", "violation_type"]

# Folders that this process has written: the only ones that it may remove.
_written_here: set[str] = set()


class TicketStore:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._applied = Markers(spark, f"{self.root}/_applied")
        self._snapshots = Markers(spark, f"{self.root}/_snapshots")

    # ---- commit markers ----------------------------------------------------------------
    def _attempts(self) -> dict[str, int]:
        """The valid attempt of each committed batch: the highest with a marker (a small listing)."""
        found: dict[str, int] = {}
        for name in self._applied.names():
            batch_id, _, attempt = name.rpartition(".")
            found[batch_id] = max(found.get(batch_id, 0), int(attempt))
        return found

    def _folder(self, batch_id: str, attempt: int) -> str:
        return f"{self.root}/versions/batch={batch_id}.{attempt}"

    def _last_snapshot(self) -> int:
        return max(map(int, self._snapshots.names()), default=0)

    def applied(self) -> list[str]:
        """Committed batch ids."""
        return sorted(self._attempts())

    # ---- writing -------------------------------------------------------------------------
    def apply(self, batch_id: str, raw_batch: DataFrame, force: bool = False) -> bool:
        """Merge one batch of raw export rows; returns False when it was already committed.

        With ``force`` a committed batch is written anew beside its valid version, which
        stands until the new marker is there.
        """
        return bool(self.apply_all([(batch_id, raw_batch, force)]))

    def apply_all(self, batches: Iterable[tuple[str, DataFrame, bool]], at_once: int = 8) -> list[str]:
        """Merge (batch id, raw export rows, force) in the given order, as :meth:`apply` does; returns the ids that were not skipped.

        Small batches leave most of a cluster idle, so several are written ``at_once``.  They are still committed
        one after another: a stop or a failed batch leaves all later ones uncommitted.
        """
        attempts, applied, writing = self._attempts(), [], deque()

        def commit_first() -> None:
            batch_id, attempt, written = writing.popleft()
            written.result()
            _written_here.add(self._folder(batch_id, attempt))
            self._applied.add(f"{batch_id}.{attempt}")
            applied.append(batch_id)

        with ThreadPoolExecutor(at_once) as pool:
            for batch_id, raw_batch, force in batches:
                attempt = attempts.get(batch_id, 0)
                if attempt and not force:
                    continue
                attempts[batch_id] = attempt + 1
                writing.append((batch_id, attempt + 1, pool.submit(self._write, raw_batch, self._folder(batch_id, attempt + 1))))
                if len(writing) > at_once:
                    commit_first()
            while writing:
                commit_first()
        return applied

    @staticmethod
    def _write(raw_batch: DataFrame, folder: str) -> None:
        latest_by_key(raw_batch.select(*RAW_COLUMNS), ["id"], "updated_datetime").write.mode("overwrite").parquet(folder)

    def compact(self, s: Settings = DEFAULT) -> None:
        """Write the newest version of every ticket, prepared, as one snapshot; it stands for all batches so far.

        The snapshot and the list of batches in it are written first, then the marker that makes them valid.  A
        stop before the marker leaves the store as it was.  Folders of superseded batches are removed if
        this process wrote them; others are ignored from now on and can be deleted at any time.
        """
        number, done = self._last_snapshot() + 1, self._attempts()
        kept = ingest.with_ticket_fields(self.current_raw(), s)
        placed = F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
        kept = kept.withColumns({"usable": placed & F.col("created_datetime").isNotNull(), "in_box": F.when(placed, F.col("in_box"))})
        kept.select(*SNAPSHOT_COLUMNS, *_KEPT_TEXTS).write.mode("overwrite").parquet(f"{self.root}/snapshots/{number}")
        folders = [(self._folder(batch_id, attempt),) for batch_id, attempt in done.items()]
        self.spark.createDataFrame(folders, "folder string").coalesce(1).write.mode("overwrite").parquet(f"{self.root}/superseded/{number}")
        self._snapshots.add(str(number))
        for (folder,) in folders:
            if folder in _written_here:
                remove_folder(self.spark, folder)
                _written_here.remove(folder)

    # ---- reading -------------------------------------------------------------------------
    def snapshot(self) -> DataFrame:
        """The last snapshot as it is stored: one row per ticket at its newest version."""
        return self._stored_snapshot().select(*SNAPSHOT_COLUMNS)

    def _stored_snapshot(self) -> DataFrame:
        return self.spark.read.parquet(f"{self.root}/snapshots/{self._last_snapshot()}")

    def versions(self) -> DataFrame:
        """The raw versions in the last snapshot and in all batches committed since (uncommitted folders are ignored)."""
        schema = StructType([f for f in schemas.VIOLATIONS.fields if f.name != "remarks"])
        number = self._last_snapshot()
        within = {r["folder"] for r in self.spark.read.parquet(f"{self.root}/superseded/{number}").collect()} if number else set()
        paths = [p for batch_id, attempt in sorted(self._attempts().items()) if (p := self._folder(batch_id, attempt)) not in within]
        rows = self.spark.read.schema(schema).parquet(*paths) if paths else self.spark.createDataFrame([], schema)
        return rows.unionByName(self._stored_snapshot().select(*RAW_COLUMNS)) if number else rows

    def current_raw(self) -> DataFrame:
        """Latest version per ticket id over every committed batch."""
        return latest_by_key(with_null_tokens(self.versions()), ["id"], "updated_datetime")

    def prepared(self, s: Settings = DEFAULT) -> DataFrame:
        """The prepared ticket table (same rules as the one-shot ingest) of the store's contents."""
        return ingest.ingest_violations(with_null_tokens(self.versions()), s)


def day_batches(raw: DataFrame) -> DataFrame:
    """The export day of each row (date part of ``updated_datetime``), the natural batch key."""
    return raw.withColumn("export_day", F.substring("updated_datetime", 1, 10))
