"""Chain ingest jobs: backfill to the safe head, repair a range, rescan the finality window.

Every job lands raw rows first (headers, then logs), decodes from the landed tables,
writes the decoded tables and the enrichment keys they imply, and writes the
checkpoint last, so a crash before the checkpoint replays the range on the next run
without duplicating anything: appends skip rows already landed, and versioned tables
resolve on read. Each scope's range runs from its committed checkpoint + 1 (else its
lowest contract ``from_block``) to its safe head. A scope whose range lacks a header
at a height with logs fails and keeps its checkpoint.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from auctionlake.operators import chain_state as CS
from auctionlake.operators import decode as DE
from auctionlake.operators import registry as RG
from auctionlake.operators import work as WK
from auctionlake.operators.joins import BROADCAST_ROW_LIMIT
from auctionlake.plans.lake import BLOCK_BUCKET, Lake
from auctionlake.session import checkpoint_root, stored
from auctionlake.sources import rpc as RPC
from auctionlake.sources.tables import SCOPE, Split

LOG_IDENTITY = SCOPE + ["block_number", "transaction_hash", "log_index", "block_hash", "observed_at", "removed", "data"]
HEADER_IDENTITY = SCOPE + ["block_number", "block_hash", "observed_at"]
EVENT_IDENTITY = SCOPE + ["transaction_hash", "log_index", "block_hash", "observed_at"]


def _heights(ranges: list[Row], stored: bool = False) -> Column:
    """A literal filter for block ranges, one (scope, from_block, to_block) row each. For
    ``stored`` tables it names the height bucket too, which skips folders."""
    cond = F.lit(False)
    for r in ranges:
        here = (F.col("environment") == r["environment"]) & (F.col("chain_id") == r["chain_id"])
        if stored:
            here = here & F.col("block_bucket").between(r["from_block"] // BLOCK_BUCKET, r["to_block"] // BLOCK_BUCKET)
        cond = cond | (here & F.col("block_number").between(r["from_block"], r["to_block"]))
    return cond


def _block_window(rows: DataFrame) -> Column | None:
    """A filter covering the incoming rows' heights per scope, so that reading what is
    already stored prunes partitions (scope) and row groups (block range) instead of
    scanning the table's whole history. None when rows have no height."""
    if "block_number" not in rows.columns:
        return None
    bounds = rows.groupBy(*SCOPE).agg(F.min("block_number").alias("from_block"), F.max("block_number").alias("to_block"))
    return _heights([r for r in bounds.collect() if r["from_block"] is not None], stored=True)


def _new_rows(lake: Lake, table: str, rows: DataFrame, identity: list[str]) -> DataFrame:
    """Rows not yet in ``table`` (by ``identity``), so replays append nothing. Only the
    stored rows in the incoming rows' scopes and height range are read."""
    if not lake.exists(table):
        return rows
    window = _block_window(rows) if all(c in rows.columns for c in SCOPE) else None
    existing = lake.read(table, rows, where=window)
    return rows.join(existing.select(*identity), identity, "left_anti")


def _in_range(df: DataFrame, ranges: DataFrame) -> DataFrame:
    return (
        df.join(F.broadcast(ranges.select(*SCOPE, "from_block", "to_block")), SCOPE)
        .where(F.col("block_number").between(F.col("from_block"), F.col("to_block")))
        .drop("from_block", "to_block")
    )


class ChainIngest:
    """Batch ingest of landed chain data into a lake."""

    def __init__(self, spark: SparkSession, lake: Lake):
        self.spark = spark
        self.lake = lake

    def land_headers(self, raw: DataFrame, ranges: list[Row] | None = None) -> DataFrame:
        """Append new valid headers, those in ``ranges`` if given, and return the stored ones."""
        return self._store_headers(RPC.land_block_headers(raw, stored), ranges)

    def land_logs(self, raw: DataFrame, ranges: list[Row] | None = None) -> DataFrame:
        """Append new valid logs, those in ``ranges`` if given, and return the stored ones."""
        return self._store_logs(RPC.land_rpc_logs(raw, stored), ranges)

    def _store_headers(self, rows: Split, ranges: list[Row] | None = None) -> DataFrame:
        return self._land("chain_blocks", rows, HEADER_IDENTITY, "rejected_block_headers", ranges)

    def _store_logs(self, rows: Split, ranges: list[Row] | None = None) -> DataFrame:
        return self._land("raw_rpc_logs", rows, LOG_IDENTITY, "rejected_rpc_logs", ranges)

    def _land(self, table: str, rows: Split, identity: list[str], rejects: str, ranges: list[Row] | None) -> DataFrame:
        accepted = rows.accepted if ranges is None else rows.accepted.where(_heights(ranges))
        self.lake.append(table, _new_rows(self.lake, table, accepted, identity))
        self._reject(rejects, rows.rejected)
        return self.lake.read(table, accepted, where=None if ranges is None else _heights(ranges, stored=True))

    def _reject(self, table: str, rows: DataFrame) -> None:
        """Append rejected rows with their reason, each once however often it arrives."""
        marked = rows.withColumn("row_hash", F.xxhash64(*rows.columns)).dropDuplicates(["row_hash"])
        if self.lake.exists(table):
            marked = marked.join(self.lake.read(table, marked).select("row_hash"), "row_hash", "left_anti")
        self.lake.append(table, marked.withColumn("rejected_at", F.current_timestamp()))

    def decode_batch(self, deployments: DataFrame, headers: DataFrame, raw_logs: DataFrame) -> None:
        """Land logs and decode them whatever their height, with the block times of
        ``headers``. No checkpoint moves, so the logs of a height may come in several
        batches and in any order."""
        rows = RPC.land_rpc_logs(raw_logs, stored)
        self._store_logs(rows)
        self.write_decoded(self.decode(deployments, rows.accepted, headers))

    def committed(self, checkpoints: DataFrame) -> DataFrame:
        """Committed checkpoints from the given table and this lake's own, latest first."""
        own = self.lake.read("indexing_checkpoints", checkpoints)
        return CS.committed_checkpoints(checkpoints.unionByName(own))

    def decode(self, deployments: DataFrame, logs: DataFrame, headers: DataFrame) -> DataFrame:
        reg = RG.Registry(self.spark, deployments)
        routed = DE.route_logs(logs, reg.events, reg.n_rows <= BROADCAST_ROW_LIMIT)
        # Not stored: a later header may replace the fork.
        return DE.decode_logs(routed, reg.specs, CS.current_block_headers(headers)).accepted.drop("on_current_fork")

    def write_decoded(self, decoded: DataFrame) -> DataFrame:
        """Append the decoded events and the tables and keys derived from them; returns
        the decoded rows read back from the lake."""
        decoded = stored(decoded)
        first = not self.lake.exists("decoded_events")
        self.lake.append("decoded_events", _new_rows(self.lake, "decoded_events", decoded, EVENT_IDENTITY))
        if first:
            # A new table holds just these rows; as in the join below, a key with a NULL matches nothing.
            events = decoded.dropna(subset=EVENT_IDENTITY)
        else:
            events = stored(
                self.lake.read("decoded_events", decoded, where=_block_window(decoded)).join(
                    decoded.select(*EVENT_IDENTITY), EVENT_IDENTITY, "left_semi"
                )
            )
        trades = DE.extract_trades(events).accepted
        self.lake.append("trades", _new_rows(self.lake, "trades", trades, EVENT_IDENTITY + ["order_uid"]))
        for name, rows in (
            ("settlements", DE.extract_settlements(events)),
            ("interactions", DE.extract_interactions(events)),
        ):
            self.lake.append(name, _new_rows(self.lake, name, rows, EVENT_IDENTITY))
        order_events = DE.extract_order_events(events)
        self.lake.append("order_events", _new_rows(self.lake, "order_events", order_events, ["event_id", "observed_at"]))
        keys = WK.new_key_versions(WK.keys_from_events(events))
        self.lake.append("work_items", _new_rows(self.lake, "work_items", keys, ["work_id", "revision"]))
        return events

    def run(self, deployments: DataFrame, checkpoints: DataFrame, raw_headers: DataFrame, raw_logs: DataFrame) -> DataFrame:
        """One backfill pass over every enabled scope; returns the ranges it committed."""
        return self.commit(deployments, checkpoints, self.land_headers(raw_headers), self.land_logs(raw_logs))

    def commit(self, deployments: DataFrame, checkpoints: DataFrame, headers: DataFrame, logs: DataFrame,
               decoded_before: bool = False) -> DataFrame:
        """Decode the landed logs of each scope's next range, then move its checkpoint.
        With ``decoded_before`` the logs are known to be decoded and only counted."""
        committed = self.committed(checkpoints)
        ranges = CS.ingest_ranges_from(deployments, committed, headers).where(~F.col("empty"))
        addresses = F.broadcast(RG.contract_addresses(deployments))
        current = CS.current_block_headers(headers)
        needed = (
            _in_range(logs.join(addresses, SCOPE + ["contract_address"], "left_semi"), ranges)
            .select(*SCOPE, "block_number")
            .distinct()
        )
        missing = needed.join(current.select(*SCOPE, "block_number"), SCOPE + ["block_number"], "left_anti")
        failed = missing.select(*SCOPE).distinct().withColumn("failed", F.lit(True))
        ranges = ranges.join(failed, SCOPE, "left").withColumn("failed", F.coalesce("failed", F.lit(False)))
        ranges = self.lake_materialize("_ranges", ranges)
        good = ranges.where(~F.col("failed"))

        # Every version of a log shares its block hash and so its height: filtering by
        # range before resolving versions is safe and keeps decoding to the range.
        if decoded_before:
            events = _in_range(self.lake.read("decoded_events", logs.select(*SCOPE, "block_number")), good)
        else:
            events = self.write_decoded(self.decode(deployments, _in_range(logs, good), headers))

        raw_counts = _in_range(logs, good).groupBy(*SCOPE).agg(F.count(F.lit(1)).alias("raw_logs"))
        dec_counts = events.groupBy(*SCOPE).agg(F.count(F.lit(1)).alias("decoded_events"))
        audit = (
            ranges.join(raw_counts, SCOPE, "left")
            .join(dec_counts, SCOPE, "left")
            .select(
                *SCOPE,
                "from_block",
                "to_block",
                F.coalesce("raw_logs", F.lit(0).cast("bigint")).alias("raw_logs"),
                F.coalesce("decoded_events", F.lit(0).cast("bigint")).alias("decoded_events"),
                F.when(F.col("failed"), F.lit("failed")).otherwise(F.lit("complete")).alias("status"),
                F.when(F.col("failed"), F.lit("missing block header")).otherwise(F.lit("")).alias("error"),
                F.current_timestamp().alias("finished_at"),
            )
        )
        run = self.lake_materialize("_run", audit)
        self.lake.append("indexing_ranges", run)
        new_ckpt = (
            run.where(F.col("status") == "complete")
            .join(current, (run.environment == current.environment) & (run.chain_id == current.chain_id)
                  & (run.to_block == current.block_number), "left")
            .select(
                run.environment,
                run.chain_id,
                F.lit("rpc").alias("source"),
                run.to_block.alias("block_number"),
                F.coalesce(current.block_hash, F.lit("")).alias("block_hash"),
                F.current_timestamp().alias("updated_at"),
            )
        )
        # The checkpoint is written last: rows become canonical only once it moves.
        self.lake.append("indexing_checkpoints", new_ckpt.select(*checkpoints.columns))
        return run.where(F.col("status") == "complete").select(
            *SCOPE, "from_block", "to_block", "raw_logs", "decoded_events", F.col("to_block").alias("new_checkpoint")
        )

    def lake_materialize(self, name: str, df: DataFrame) -> DataFrame:
        """Fix an intermediate result once (a reliable checkpoint in the session's shared
        checkpoint folder), so later steps and retries read the same rows."""
        checkpoint_root(self.spark)
        return df.checkpoint(eager=True)

    def repair(self, deployments: DataFrame, raw_headers: DataFrame, raw_logs: DataFrame, ranges: DataFrame) -> DataFrame:
        """Replay block ranges, one (environment, chain_id, from_block, to_block) row a scope,
        through decoding and key discovery; checkpoints are left alone.

        Ranges end at the safe head. A scope with logs at a height that has no header fails:
        it writes nothing and gives no rows, while the others go on.
        """
        # Every row is checked once, for the test of the range and for landing.
        checked_headers, checked_logs = RPC.land_block_headers(raw_headers, stored), RPC.land_rpc_logs(raw_logs, stored)
        headers = checked_headers.accepted
        safe = CS.safe_heads(deployments, headers).select(*SCOPE, "safe_block")
        window = ranges.join(safe, SCOPE, "left").select(*SCOPE, "from_block", F.least("to_block", "safe_block").alias("to_block"))
        window = self.lake_materialize("_window", window.where("from_block <= to_block"))
        ours = checked_logs.accepted.join(
            F.broadcast(RG.contract_addresses(deployments)), SCOPE + ["contract_address"], "left_semi"
        )
        height = SCOPE + ["block_number"]
        held = headers.select(*height).unionByName(self.lake.read("chain_blocks", headers).select(*height))
        failed = _in_range(ours, window).join(held, height, "left_anti").select(*SCOPE).distinct()
        good = self.lake_materialize("_good", window.join(failed, SCOPE, "left_anti"))
        scopes, bounds = F.broadcast(good.select(*SCOPE)), good.collect()
        landed = self._store_headers(Split(*[rows.join(scopes, SCOPE, "left_semi") for rows in checked_headers]), bounds)
        logs = self._store_logs(Split(*[rows.join(scopes, SCOPE, "left_semi") for rows in checked_logs]), bounds)
        return self.write_decoded(self.decode(deployments, logs, landed))

    def rescan(self, deployments: DataFrame, raw_headers: DataFrame, raw_logs: DataFrame) -> DataFrame:
        """Take in each enabled scope's finality window again: its highest ``finality_blocks`` heights,
        up to the safe head, that hold a header or a log. Headers and logs there are landed and
        decoded anew and their keys registered; checkpoints stay. Returns per height the current
        hash, NULL without a header, and how many distinct logs it retracts."""
        height = SCOPE + ["block_number"]
        checked_headers, checked_logs = RPC.land_block_headers(raw_headers, stored), RPC.land_rpc_logs(raw_logs, stored)
        headers, logs = checked_headers.accepted, checked_logs.accepted
        safe = self.lake_materialize("_safe", CS.safe_heads(deployments, headers).select(*SCOPE, "safe_block", "finality_blocks"))
        deepest = safe.agg(F.max("finality_blocks")).first()[0] or 0
        held = headers.select(*height).unionByName(logs.select(*height)).distinct().join(F.broadcast(safe), SCOPE)
        # A fixed limit lets each task pass on only its highest heights of a scope.
        place = F.row_number().over(Window.partitionBy(*SCOPE).orderBy(F.desc("block_number")))
        held = held.where("block_number <= safe_block").withColumn("place", place).where(F.col("place") <= deepest)
        window = self.lake_materialize("_window", held.where("place <= finality_blocks").select(*height))
        bounds = window.groupBy(*SCOPE).agg(F.min("block_number").alias("from_block"), F.max("block_number").alias("to_block")).collect()
        landed, again = self._store_headers(checked_headers, bounds), self._store_logs(checked_logs, bounds)
        self.write_decoded(self.decode(deployments, again, landed))
        current = window.join(CS.current_block_headers(landed).select(*height, "block_hash"), height, "left")
        found = again.select(*height, "transaction_hash", "log_index", F.col("block_hash").alias("log_hash")).distinct()
        stale = found.join(current, height).where("log_hash != block_hash").groupBy(*height).agg(F.count(F.lit(1)).alias("retracted_logs"))
        return current.join(stale, height, "left").select(*height, "block_hash", F.coalesce("retracted_logs", F.lit(0).cast("bigint")).alias("retracted_logs"))
