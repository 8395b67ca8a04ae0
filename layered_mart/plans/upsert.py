"""Copy-on-write upserts and incremental reads of changed rows.

Parquet files are immutable, so changing a row rewrites its quarter partition. To limit the cost,
affected rows are identified first from a few columns, and partitions without any are skipped.
The remaining rows of a rewritten partition are copied without a shuffle, by broadcasting either
the changed keys or, if there are too many, a Bloom filter built from them.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from layered_mart.functions.dates import collect_quarters
from layered_mart.functions.values import all_not_null
from layered_mart.operators.merge import (
    OverwriteSpec,
    get_matched_rows,
    get_upserted_rows,
)
from layered_mart.operators.sieve import KeyBloomFilter
from layered_mart.operators.skew import fits_broadcast, has_small_inputs
from layered_mart.storage.scratch import ScratchSpace
from layered_mart.storage.table import (
    BatchMarker,
    Partitions,
    Table,
    cluster_by_quarter,
)

# Maximum number of quarters for which a task can write one file each without producing small files.
SMALL_BATCH_QUARTERS = 4
# Batches up to this row count are worth staging, since exact size statistics may enable a broadcast join.
SMALL_BATCH_ROWS = 50_000


@dataclass(frozen=True)
class OutdatedRows:
    """Existing rows to be replaced, with their partitions and a Bloom filter that matches all of their keys."""

    table: Table
    key: list[str]
    found: DataFrame
    partitions: Partitions
    count: int
    sieve: KeyBloomFilter = KeyBloomFilter()

    @classmethod
    def stage(
        cls, scratch: ScratchSpace, table: Table, key: Sequence[str], matched: DataFrame
    ) -> OutdatedRows:
        """Stage ``matched``: each row's unique, non-null ``key``, stored ``order_dt`` and any new values.

        Staging provides exact size statistics, which Spark uses to decide whether to broadcast it.
        """
        if table.is_empty():
            return cls(
                table,
                list(key),
                matched.drop("order_dt").limit(0),
                partitions=(),
                count=0,
            )
        staged = scratch.stage(matched, quarters=collect_quarters())
        outdated = cls(
            table,
            list(key),
            staged.rows.drop("order_dt"),
            staged.figures["quarters"],
            staged.count,
        )
        return outdated.sifted(scratch)

    def sifted(self, scratch: ScratchSpace) -> OutdatedRows:
        """Return a copy with a Bloom filter on the keys, or ``self`` if ``found`` is small enough to broadcast."""
        if fits_broadcast(self.found):
            return self
        return replace(
            self,
            sieve=KeyBloomFilter.of_keys(
                scratch, self._in_partitions(), self.found.select(*self.key)
            ),
        )

    def rows(self) -> DataFrame:
        """Return all columns of the outdated rows, joined with any new values from ``found``."""
        join_type = "left_semi" if self.found.columns == self.key else "inner"
        return self.sieve.passing(self._in_partitions()).join(
            self.found, self.key, join_type
        )

    def replace(
        self,
        rows: DataFrame,
        *,
        mark: BatchMarker | None = None,
        clustered: bool = False,
    ) -> Counter[str]:
        """Delete the outdated rows and insert ``rows`` into their respective partitions in a single commit."""
        table = self.table
        if not self.partitions:
            return table.append(rows, mark=mark, clustered=clustered)
        incoming = table.with_defaults(rows if clustered else cluster_by_quarter(rows))
        combined = incoming.union(table.with_defaults(self._kept(), action="kept"))
        return table.replace_partitions(
            combined, self.partitions, mark=mark, clustered=True
        )

    def _kept(self) -> DataFrame:
        outdated_keys = self.found.selectExpr(*self.key)
        if fits_broadcast(outdated_keys):
            return self._in_partitions().join(outdated_keys, self.key, "left_anti")

        def exclude_outdated(df: DataFrame) -> DataFrame:
            df = df.join(outdated_keys, self.key, "left_anti")
            return (
                cluster_by_quarter(df)
                if len(self.partitions) > SMALL_BATCH_QUARTERS
                else df
            )

        return self.sieve.route(self._in_partitions(), exclude_outdated)

    def _in_partitions(self) -> DataFrame:
        # Spark infers this filter for only one of the two joins. Applying it to both enables shuffle reuse.
        return self.table.read(self.partitions).filter(all_not_null(self.key))


@dataclass(frozen=True)
class UpsertBatch:
    """Materialized rows to upsert. They are unique by ``key``, whose last column is an id within ``id_range``."""

    rows: DataFrame
    key: list[str]
    id_range: Column
    count: int
    left_out: int

    @classmethod
    def stage(
        cls,
        scratch: ScratchSpace,
        rows: DataFrame,
        key: Sequence[str],
        taken: str = "true",
    ) -> UpsertBatch:
        """Stage the ``rows`` matching the SQL predicate ``taken`` as a batch. Excluded rows are only counted."""
        ids = expr(f"IF({taken}, {key[-1]}, NULL)")
        metrics = {"lowest": F.min(ids), "highest": F.max(ids), "taken": F.count(ids)}
        staged = scratch.stage(
            rows, compact=len(rows.columns) > len(key), only=taken, **metrics
        )
        min_id, max_id, count = (staged.figures[name] for name in metrics)
        id_range = col(key[-1]).between(min_id, max_id)
        return cls(staged.rows, list(key), id_range, count, staged.count - count)

    @classmethod
    def of_stored(
        cls, scratch: ScratchSpace, rows: DataFrame, key: Sequence[str]
    ) -> UpsertBatch:
        """Build a batch from rows read directly from files. Small batches are staged; others are read in place."""
        if not has_small_inputs(rows):
            min_id, max_id, count = rows.agg(
                F.min(key[-1]), F.max(key[-1]), F.count(key[-1])
            ).first()
            if count > SMALL_BATCH_ROWS:
                return cls(
                    rows,
                    list(key),
                    col(key[-1]).between(min_id, max_id),
                    count,
                    left_out=0,
                )
        return cls.stage(scratch, rows, key)

    def candidates_in(self, table: Table) -> DataFrame:
        """Read the table's rows within ``id_range``. Files are sorted by id, which enables Parquet data skipping."""
        return table.read().filter(self.id_range)


def upsert_into(
    table: Table,
    rows: DataFrame,
    key: Sequence[str],
    overwrite: OverwriteSpec,
    *,
    mark: BatchMarker | None = None,
    clustered: bool = False,
    stored: bool = False,
) -> Counter[str]:
    """Upsert unstaged rows with ``upsert_batch``, or append them directly if the table is empty.

    Set ``stored`` if the rows are read directly from files, where rereading is cheaper than staging a copy.
    """
    if table.is_empty():
        return table.append(rows, mark=mark, clustered=clustered)
    with ScratchSpace(table.spark) as scratch:
        batch = (UpsertBatch.of_stored if stored else UpsertBatch.stage)(
            scratch, rows, key
        )
        return upsert_batch(
            scratch, table, batch, overwrite, mark=mark, clustered=clustered
        )


def upsert_batch(
    scratch: ScratchSpace,
    table: Table,
    batch: UpsertBatch,
    overwrite: OverwriteSpec,
    *,
    mark: BatchMarker | None = None,
    clustered: bool = False,
    known: KeyBloomFilter | None = None,
    new: DataFrame | None = None,
) -> Counter[str]:
    """Insert new keys, update the ``overwrite`` columns of existing keys, and return row counts by action.

    Matched rows are compared first, so only partitions with a changed row are rewritten. A row whose
    date changes moves from its old quarter partition to the new one in a single commit.

    A caller with a Bloom filter of existing keys (``known``) may exclude non-matching rows from the
    batch and pass them as ``new``. They are inserted in the same commit without being compared.
    """

    def insert_only() -> Counter[str]:
        return (
            Counter()
            if new is None
            else table.append(new, mark=mark, clustered=clustered)
        )

    if not batch.count:
        return insert_only()
    key = batch.key
    incoming = table.with_defaults(batch.rows).drop("action")
    existing = batch.candidates_in(table)
    # Skip the Bloom filter when only comparing dates: key plus date is barely wider than the key it would shuffle.
    skip_prefilter = known is None and set(overwrite) <= {"order_dt"}
    known = (
        KeyBloomFilter()
        if skip_prefilter
        else known or KeyBloomFilter.of_shared(scratch, incoming, existing, key)
    )
    matched = scratch.stage(
        get_matched_rows(
            known.passing(existing), known.passing(incoming), key, overwrite
        ).selectExpr(*key, "order_dt", "action"),
        updated=expr("count_if(action = 'updated')"),
        quarters=collect_quarters(expr("IF(action = 'updated', order_dt, NULL)")),
    )
    counts = Counter(unchanged=matched.count - matched.figures["updated"])
    if counts["unchanged"] == batch.count:
        return counts + insert_only()
    if skip_prefilter and matched.count:
        known = KeyBloomFilter.of_keys(scratch, incoming, matched.rows.select(*key))
    updated_keys, unchanged_keys = (
        matched.rows.filter(f"action = '{action}'").select(*key)
        for action in ("updated", "unchanged")
    )
    outdated = OutdatedRows(
        table,
        key,
        updated_keys,
        matched.figures["quarters"],
        matched.figures["updated"],
        known,
    )

    def merge_candidates(candidates: DataFrame) -> DataFrame:
        if counts["unchanged"]:
            candidates = candidates.join(unchanged_keys, key, "left_anti")
        return (
            get_upserted_rows(
                outdated.rows(), candidates.drop("action"), key, overwrite
            )
            if outdated.count
            else candidates
        )

    changes = known.route(table.with_defaults(incoming), merge_candidates)
    if new is not None:
        changes = table.with_defaults(new).unionByName(changes)
    return counts + outdated.replace(changes, mark=mark, clustered=clustered)


def upsert_members(
    scratch: ScratchSpace,
    table: Table,
    members: DataFrame,
    key: Sequence[str],
    overwrite: OverwriteSpec,
    mark: BatchMarker | None,
) -> Counter[str]:
    """Upsert into an unpartitioned table. New members are appended; only an update triggers a table rewrite."""
    if table.is_empty():
        return table.append(members, mark=mark)
    upserted = get_upserted_rows(table.read(), members, key, overwrite)
    changes = scratch.stage(
        upserted.filter("action != 'unchanged'"),
        updated=expr("count_if(action = 'updated')"),
    )
    updated_keys = changes.rows.filter("action = 'updated'").select(*key)
    updated_count = changes.figures["updated"]
    outdated = OutdatedRows(
        table,
        list(key),
        updated_keys,
        table.partitions() if updated_count else (),
        updated_count,
    )
    return outdated.replace(changes.rows, mark=mark, clustered=True)


def read_changes_since(table: Table, version: int) -> DataFrame:
    """Read the rows inserted or updated after ``version`` from the directories written since then.

    A later write may have copied earlier changes as 'kept' rows. After multiple writes, all of
    their rows are therefore returned, and consumers must be idempotent.
    """
    changes = table.written_after(version)
    if table.version == version + 1:
        changes = changes.filter(
            "action IS NULL OR action NOT IN ('kept', 'unchanged')"
        )
    return changes.drop("action")
