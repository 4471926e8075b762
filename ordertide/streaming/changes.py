"""Streaming jobs over the binary CDC log: source table mirroring and hot row detection."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from ordertide.functions.keys import MESSAGE_KEY_COLUMNS
from ordertide.operators import changes, frequent, mirror
from ordertide.operators.changes import (
    CHANGE_KEY_COLUMNS,
    SOURCE_ROW_KEY_COLUMNS,
    TRAIL_ORDER,
)
from ordertide.operators.keyed import aggregate, first_per_key
from ordertide.operators.screening import drop_valid_bodies
from ordertide.operators.skew import lookup_join, stage_if_large, prune_by_join_keys
from ordertide.sinks.tables import MergeTable, rebalance_by
from ordertide.streaming.job import MergeJob, ValidatingJob
from ordertide.workspace import stage


@dataclass(kw_only=True)
class TableMirror(ValidatingJob):
    """Merge inserts, partial updates and deletes into the current rows of the source tables.

    The merge is idempotent and order-independent, except when a change is redelivered with different
    content because one copy was truncated. A change journal handles that case. It is partitioned by
    source and range of ``trail_files`` trail files, so a batch looks up changes only in its own partitions.
    """

    log_name = "change_log"
    trail_files: int = 256

    @cached_property
    def slots(self) -> MergeTable:
        def merge_slots(slots: DataFrame) -> DataFrame:
            return mirror.latest_slots(self._without_overruled(slots))

        return MergeTable(
            self.spark, self.path("mirror"), mirror.SLOT_SCHEMA, merge_slots
        )

    @cached_property
    def journal(self) -> MergeTable:
        schema = f"{mirror.ROW_CHANGE_SCHEMA}, stretch string"
        return MergeTable(
            self.spark, self.path("journal"), schema, _deduplicate_changes, ["stretch"]
        )

    @cached_property
    def corrections(self) -> MergeTable:
        """Changes that were applied from a superseded copy. ``counts`` identifies the authoritative message."""
        schema = f"trail_rba int, trail_seq bigint, source string, counts {mirror.ORIGIN_TYPE}"
        return MergeTable(
            self.spark,
            self.path("corrections"),
            schema,
            lambda df: aggregate(df, CHANGE_KEY_COLUMNS, counts="min(counts)"),
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        validated = changes.validate_records(
            stream, [*CHANGE_KEY_COLUMNS, *changes.ROW_FIELDS]
        )
        with_effects = validated.select("*", "record.*").withColumn(
            "effect", mirror.row_effect()
        )
        return drop_valid_bodies(with_effects, *CHANGE_KEY_COLUMNS, "effect")

    def accept(self, messages: DataFrame, write_id: str) -> None:
        journal_partition = expr(
            f"concat(hex(hash(source)), '_', trail_seq DIV {self.trail_files}) AS stretch"
        )
        batch = _deduplicate_changes(
            messages.select(
                *CHANGE_KEY_COLUMNS, *MESSAGE_KEY_COLUMNS, "effect", journal_partition
            )
        )
        if self.slots.exists():
            batch = stage(batch)
            # Update the mirror first: it must read the journal as it was before this batch.
            self._apply(batch, write_id)
            self.journal.add(_partition_and_sort_changes(batch), write_id)
        else:
            # The initial load may be the entire log, so read it back from the journal instead of also staging it.
            self.journal.add(_partition_and_sort_changes(batch), write_id)
            self.slots.add(_reduce_to_latest_slots(self.journal.read()), write_id)

    def result(self) -> DataFrame:
        return mirror.current_rows(self.slots.read())

    def _apply(self, batch: DataFrame, write_id: str) -> None:
        """Merge new changes, recomputing any row whose previously applied change is superseded by another copy."""
        pruned_journal = prune_by_join_keys(
            self.journal.read(), batch.select("stretch")
        )
        known_changes = prune_by_join_keys(
            pruned_journal, batch.select("trail_seq")
        ).selectExpr(
            *CHANGE_KEY_COLUMNS,
            f"{mirror.ORIGIN} AS known_origin",
            "effect AS known_effect",
        )
        supersedes_known = (
            f"{mirror.ORIGIN} < known_origin AND NOT effect <=> known_effect"
        )
        pending_changes = stage(
            batch.join(known_changes, CHANGE_KEY_COLUMNS, "left").where(
                f"known_origin IS NULL OR {supersedes_known}"
            )
        )
        changes_to_apply = pending_changes.select(*batch.columns)
        superseding_changes = pending_changes.where("known_origin IS NOT NULL")
        if superseding_changes.isEmpty():
            self.slots.add(_reduce_to_latest_slots(changes_to_apply), write_id)
            return
        # Replay the affected rows' history, since superseded copies may have masked earlier changes.
        affected_row_keys = superseding_changes.select(
            "source", "known_effect.table_name", "known_effect.row_id"
        )
        prior_changes = self._changes_to(affected_row_keys).join(
            superseding_changes, CHANGE_KEY_COLUMNS, "left_anti"
        )
        self.slots.add(
            _reduce_to_latest_slots(changes_to_apply.unionByName(prior_changes)),
            write_id,
        )
        self.corrections.add(
            superseding_changes.selectExpr(
                *CHANGE_KEY_COLUMNS, f"{mirror.ORIGIN} AS counts"
            ),
            write_id,
        )

    def _changes_to(self, row_keys: DataFrame) -> DataFrame:
        """Return journaled changes with any copy matching ``row_keys``. Only those changes are shuffled."""
        raw_journal = self.journal.as_written()
        candidates = prune_by_join_keys(
            raw_journal.select(
                *CHANGE_KEY_COLUMNS, "stretch", "effect.table_name", "effect.row_id"
            ),
            row_keys,
        )
        change_keys = stage(
            lookup_join(candidates, row_keys, SOURCE_ROW_KEY_COLUMNS, "left_semi")
            .select(*CHANGE_KEY_COLUMNS, "stretch")
            .distinct()
        )
        return _deduplicate_changes(
            lookup_join(
                prune_by_join_keys(raw_journal, change_keys.select("stretch")),
                change_keys,
                CHANGE_KEY_COLUMNS,
                "left_semi",
            )
        )

    def _without_overruled(self, slots: DataFrame) -> DataFrame:
        if not self.corrections.exists():
            return slots
        with_corrections = lookup_join(
            slots, stage_if_large(self.corrections.read()), CHANGE_KEY_COLUMNS
        )
        return with_corrections.where("counts IS NULL OR origin <= counts").drop(
            "counts"
        )


@dataclass(kw_only=True)
class HotRowFinder(MergeJob):
    """Find source rows that account for at least ``2 / counters`` of all messages, using bounded state."""

    counters: int = 2_000

    @cached_property
    def summary(self) -> MergeTable:
        return MergeTable(self.spark, self.path("summary"), frequent.SUMMARY_SCHEMA)

    def prepare(self, stream: DataFrame) -> DataFrame:
        return frequent.extract_source_rows(stream)

    def merge(self, batch: DataFrame, write_id: str) -> None:
        self.summary.replace(
            frequent.update_frequency_summary(
                self.summary.read(), batch, self.counters
            ),
            write_id,
        )

    def result(self) -> DataFrame:
        return frequent.frequent_rows(self.summary.read(), self.counters)


def _deduplicate_changes(row_changes: DataFrame) -> DataFrame:
    return first_per_key(
        row_changes, [*CHANGE_KEY_COLUMNS, "stretch"], MESSAGE_KEY_COLUMNS
    )


def _partition_and_sort_changes(row_changes: DataFrame) -> DataFrame:
    return rebalance_by(row_changes, ["stretch"]).sortWithinPartitions(
        "stretch", *TRAIL_ORDER
    )


def _reduce_to_latest_slots(row_changes: DataFrame) -> DataFrame:
    return mirror.latest_slots(mirror.to_slots(row_changes))
