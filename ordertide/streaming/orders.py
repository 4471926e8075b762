"""Stateful streaming jobs over the standard order feed."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import timedelta
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.functions import explode, sequence, unix_date

from ordertide.functions.keys import LOG_ORDER, MESSAGE_KEY_COLUMNS
from ordertide.functions.time import local_date, local_day, shift_timestamp
from ordertide.operators import orders, reconcile, relations
from ordertide.operators.orders import STANDARD_FEED
from ordertide.operators.skew import lookup_join, prune_by_join_keys
from ordertide.sinks.tables import AppendTable, MergeTable, rebalance_by
from ordertide.streaming.job import MergeJob
from ordertide.workspace import stage

_POSITION_SCHEMA = "ts timestamp, topic string, partition_id int, msg_offset bigint"


@dataclass(kw_only=True)
class OrderDeduplicator(MergeJob):
    """Deduplicate an at-least-once feed, keeping each trade's first insert and its full order row."""

    @cached_property
    def trades(self) -> MergeTable:
        return MergeTable(
            self.spark,
            self.path("trades"),
            f"""{_POSITION_SCHEMA}, trade_id string, order_time string, province_code string,
                order_row string, insert_cnt bigint""",
            lambda df: orders.first_inserts(df, insert_cnt="sum(insert_cnt)"),
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        order_row = f"{STANDARD_FEED.order_row()} AS order_row"
        return orders.extract_order_inserts(
            stream, STANDARD_FEED, ["ORDER_TIME", "PROVINCE_CODE"], [order_row]
        )

    def merge(self, batch: DataFrame, write_id: str) -> None:
        self.trades.add(orders.first_inserts(batch, insert_cnt="count(*)"), write_id)

    def result(self) -> DataFrame:
        return self.trades.read().selectExpr(
            "trade_id",
            "partition_id",
            "msg_offset",
            "ts",
            "order_time",
            "province_code",
            "insert_cnt - 1 AS dropped_cnt",
        )


def union_orders_and_links(
    standard_log: DataFrame, relation_log: DataFrame
) -> DataFrame:
    """Union order inserts and valid links into a single input stream for ``OrderLinkMatcher``."""
    inserts = orders.extract_order_inserts(
        standard_log, STANDARD_FEED, more_columns=["NULL AS sys_code"]
    )
    return inserts.unionByName(
        relations.valid_links(relation_log).select(*inserts.columns)
    )


@dataclass(kw_only=True)
class OrderLinkMatcher(MergeJob):
    """Join each new order to relation messages for the same trade within ``reach`` of its timestamp.

    A stream-stream join would either drop late messages or keep orders in state indefinitely. Instead, both
    sides are stored partitioned by day, and each batch looks up only its own trades in the days within ``reach``.
    """

    reach: timedelta = timedelta(minutes=30)

    @cached_property
    def seen(self) -> MergeTable:
        """Deduplicated order and link messages. Orders have a null ``sys_code``."""
        schema = f"{_POSITION_SCHEMA}, trade_id string, sys_code string, day string"
        return MergeTable(self.spark, self.path("seen"), schema, folders=["day"])

    @cached_property
    def pairs(self) -> AppendTable:
        schema = """trade_id string, topic string, partition_id int, msg_offset bigint,
            link_partition int, link_offset bigint, sys_code string, link_delay_ms bigint"""
        return AppendTable(self.spark, self.path("pairs"), schema)

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.select(
            *LOG_ORDER, "trade_id", "sys_code", local_day("ts", self.zone).alias("day")
        )

    def merge(self, batch: DataFrame, write_id: str) -> None:
        new_messages = stage(batch.distinct())
        seen_messages = new_messages.limit(0)
        if self.seen.exists():
            seen_messages = stage(self._seen_near(new_messages))
            new_messages = stage(new_messages.subtract(seen_messages))
        # Write the pairs first: they depend on the seen table as it was before this batch.
        self.pairs.append(self._new_pairs(new_messages, seen_messages), write_id)
        self.seen.add(rebalance_by(new_messages, ["day"]), write_id)

    def result(self) -> DataFrame:
        """Return all matched pairs, plus a row with null link columns for each order still unmatched."""
        pairs = self.pairs.read()
        inserts = self.seen.read().where("sys_code IS NULL")
        unmatched = inserts.join(
            pairs.select(*MESSAGE_KEY_COLUMNS).distinct(),
            MESSAGE_KEY_COLUMNS,
            "left_anti",
        )
        return pairs.unionByName(unmatched, allowMissingColumns=True).selectExpr(
            "trade_id",
            "partition_id AS order_partition",
            "msg_offset AS order_offset",
            "link_partition",
            "link_offset",
            "sys_code",
            "link_delay_ms",
        )

    def _seen_near(self, messages: DataFrame) -> DataFrame:
        first_day, last_day = (
            unix_date(local_date(shift_timestamp("ts", delta), self.zone))
            for delta in (-self.reach, self.reach)
        )
        days = messages.select(explode(sequence(first_day, last_day))).selectExpr(
            "string(date_from_unix_date(col)) AS day"
        )
        trade_ids = messages.select("trade_id").distinct()
        candidates = lookup_join(
            prune_by_join_keys(self.seen.read(), days),
            trade_ids,
            ["trade_id"],
            "left_semi",
        )
        return candidates.select(*messages.columns)

    def _new_pairs(
        self, new_messages: DataFrame, seen_messages: DataFrame
    ) -> DataFrame:
        def join_links(order_source: DataFrame, link_source: DataFrame) -> DataFrame:
            return reconcile.join_links_within_interval(
                order_source.where("sys_code IS NULL"),
                link_source.where("sys_code IS NOT NULL"),
                self.reach,
            )

        return join_links(
            new_messages, new_messages.unionByName(seen_messages)
        ).unionByName(join_links(seen_messages, new_messages))
