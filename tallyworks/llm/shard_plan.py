"""Assign each block to a target shard and file. A block is the set of rows with the same text in one source shard.

A minimum-cost flow over shard sizes determines how many bytes each source shard sends to each target. The few heavy
blocks are assigned greedily along the flow, largest first, and the flow is solved again for the remaining capacity.
Spark then sorts each shard's light blocks by hash and range-partitions them according to the flow: retained blocks
first, then outgoing ones. Files use the same sort order, so few of them need rewriting.

The driver holds one row per shard, per active route and per heavy block (at most ``1 / slack`` per shard).
"""

from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyworks.llm.min_cost_flow import Route, min_cost_flow
from tallyworks.operators.joins import broadcast_if_small
from tallyworks.operators.ranking import with_running_total
from tallyworks.operators.rows import literal_table
from tallyworks.sources.tables import checkpoint

# Golden-ratio steps around the ring (Fibonacci hashing) spread consecutive slots more evenly than a regular hash.
_HASH_RING_SIZE = 1 << 31
_GOLDEN_STEP = round(_HASH_RING_SIZE * (5**0.5 - 1) / 2)


@dataclass(frozen=True)
class ShardConfig:
    """Shard granularity settings. ``slack`` and ``whole_share`` are fractions of the average shard size.

    Blocks above ``slack`` are heavy. Identical texts are split up only if they exceed ``whole_share`` and fit no shard.
    """

    min_files_per_shard: int = 8
    max_file_bytes: int = 512 << 20
    slack: float = 0.005
    whole_share: float = 0.02


@dataclass(frozen=True)
class Plan:
    """Maps hash ranges of light blocks and fractions of heavy blocks to a ``target`` shard and file ``number``."""

    light: DataFrame
    heavy: DataFrame
    cell: Column
    files: int

    def place(self, df: DataFrame) -> DataFrame:
        """Add ``target`` and ``number`` to rows by ``source`` and ``block``, using ``slot`` to split heavy blocks."""
        slot_hash = F.pmod("slot", F.lit(_HASH_RING_SIZE)) * _GOLDEN_STEP + F.hash(
            F.expr(f"slot div {_HASH_RING_SIZE}")
        )
        keyed = df.withColumns(
            {
                "cell": self.cell,
                "draw": F.pmod(slot_hash, F.lit(_HASH_RING_SIZE)) / _HASH_RING_SIZE,
            }
        ).alias("r")
        heavy_condition = F.expr(
            "r.source = h.source AND r.block = h.block AND draw >= h.low AND draw < h.high"
        )
        light_condition = F.expr(
            "r.source = l.source AND r.cell = l.cell AND r.block >= l.low AND r.block <= l.high"
        )
        joined = keyed.join(self.heavy.alias("h"), heavy_condition, "left").join(
            self.light.alias("l"), light_condition, "left"
        )
        assignment_cols = (
            F.coalesce(f"h.{name}", f"l.{name}").alias(name)
            for name in ("target", "number")
        )
        return joined.select(*(f"r.{name}" for name in df.columns), *assignment_cols)

    def targets(self) -> DataFrame:
        """Return the ``target`` shard for each file ``number``."""
        return (
            self.light.select("number", "target")
            .union(self.heavy.select("number", "target"))
            .distinct()
        )


def _assign_heavy_blocks(
    blocks: Iterable,
    flow: Mapping[Route, int],
    free_bytes: np.ndarray,
    config: ShardConfig,
) -> Iterator[tuple]:
    """Yield ``(block, target, start, end)`` byte-range assignments, decrementing ``free_bytes`` in place."""
    quotas = defaultdict(Counter)
    avg_capacity = free_bytes.mean()
    for (source, target), amount in flow.items():
        quotas[source][target] = amount
    for block in sorted(
        blocks, key=lambda block: (-block.bytes, block.block, block.source)
    ):
        quota, offset = quotas[block.source], 0
        keep_whole = block.rows == 1 or block.bytes <= config.whole_share * avg_capacity
        while remaining := block.bytes - offset:
            candidates = [
                target
                for target, amount in quota.items()
                if amount > 0 and free_bytes[target] >= remaining
            ]
            target = (
                max(candidates, key=lambda shard: (shard == block.source, quota[shard]))
                if candidates
                else int(free_bytes.argmax())
            )
            chunk_bytes = (
                remaining
                if keep_whole
                or remaining - free_bytes[target] <= config.slack * avg_capacity
                else int(free_bytes[target])
            )
            yield block, target, offset, offset + chunk_bytes
            quota[target] -= chunk_bytes
            free_bytes[target] -= chunk_bytes
            offset += chunk_bytes


def _pack_heavy_files(
    assignments: Iterable[tuple], file_bytes: int
) -> tuple[list[tuple], int]:
    """Pack heavy blocks into each target's files, splitting large ones. Return the splits and the file count."""
    splits = []
    packed_bytes = Counter()
    file_numbers = {}
    for block, target, start, end in assignments:
        step = file_bytes if block.rows > 1 else block.bytes
        for low in range(start, end, step):
            high = min(low + step, end)
            file_number = file_numbers.setdefault(
                (target, packed_bytes[target] // file_bytes), len(file_numbers)
            )
            splits.append(
                (
                    block.source,
                    block.block,
                    low / block.bytes,
                    high / block.bytes,
                    target,
                    file_number,
                )
            )
            packed_bytes[target] += high - low
    return splits, len(file_numbers)


def _plan_routes(
    flow: Mapping[Route, int], file_bytes: int, num_files: int
) -> tuple[list[tuple], int]:
    """Return each route's range of its source's light bytes, first file and file count, plus the total file count."""
    routes, offsets = [], Counter()
    for source, target in sorted(
        flow, key=lambda route: (route[0], route[0] != route[1], route[1])
    ):
        amount = flow[source, target]
        routes.append(
            (
                source,
                target,
                offsets[source],
                amount,
                num_files,
                num_route_files := -(-amount // file_bytes),
            )
        )
        offsets[source], num_files = (
            offsets[source] + amount,
            num_files + num_route_files,
        )
    return routes, num_files


def _assign_light_ranges(
    blocks: DataFrame, routes: list[tuple], file_bytes: int, hash_bucket: Column
) -> DataFrame:
    """Assign each block to the route containing its midpoint, and return the hash bounds per file and hash bucket."""
    schema = (
        "source int, target int, start long, amount long, first_file int, files int"
    )
    offset_bins = F.expr(
        f"explode(sequence(start div {file_bytes}, (start + amount - 1) div {file_bytes}))"
    )
    binned_routes = broadcast_if_small(
        literal_table(blocks.sparkSession, routes, schema).withColumn(
            "stretch", offset_bins
        )
    )
    running_totals = with_running_total(blocks, "bytes", ["block"], by=["source"])
    midpoints = running_totals.selectExpr(
        "*",
        "running_total - (bytes + 1) div 2 AS middle",
        f"middle div {file_bytes} AS stretch",
    )
    routed = midpoints.join(binned_routes, ["source", "stretch"]).filter(
        "middle >= start AND middle < start + amount"
    )
    file_number = F.expr("first_file + int((middle - start) / amount * files)").alias(
        "number"
    )
    file_groups = routed.groupBy(
        "source", hash_bucket.alias("cell"), "target", file_number
    )
    return checkpoint(
        file_groups.agg(F.min("block").alias("low"), F.max("block").alias("high"))
    )


def plan_transfers(
    df: DataFrame,
    capacities: int | Sequence[int],
    costs: np.ndarray | None,
    config: ShardConfig,
) -> Plan:
    """Plan the placement of rows with ``source``, ``block`` and ``size``. See ``sharding.reshard`` for arguments."""
    blocks = checkpoint(
        df.groupBy("source", "block").agg(
            F.count("*").alias("rows"), F.sum("size").alias("bytes")
        )
    )
    source_bytes = dict(blocks.groupBy("source").sum("bytes").collect())
    supplies = np.array(
        [
            source_bytes.get(source, 0)
            for source in range(max(source_bytes, default=0) + 1)
        ]
    )
    total_bytes = int(supplies.sum())
    free_bytes = np.array(
        (
            [-(-total_bytes // capacities)] * capacities
            if isinstance(capacities, int)
            else capacities
        ),
        np.int64,
    )
    route_costs = (
        {(shard, shard): 0 for shard in source_bytes}
        if costs is None
        else dict(np.ndenumerate(costs))
    )
    cost_args = route_costs, max([1, *route_costs.values()])
    file_bytes = min(
        config.max_file_bytes,
        total_bytes // (len(free_bytes) * config.min_files_per_shard) + 1,
    )

    is_heavy = F.col("bytes") > config.slack * free_bytes.mean()
    heavy_blocks = blocks.filter(is_heavy).collect()
    heavy_splits, num_files = _pack_heavy_files(
        _assign_heavy_blocks(
            heavy_blocks,
            min_cost_flow(supplies, free_bytes, *cost_args),
            free_bytes,
            config,
        ),
        file_bytes,
    )
    for block in heavy_blocks:
        supplies[block.source] -= block.bytes
    routes, num_files = _plan_routes(
        min_cost_flow(supplies, free_bytes.clip(0), *cost_args), file_bytes, num_files
    )

    # Shards hold hash ranges, so about one hash bucket per file leaves few candidates per row in the range join.
    hash_bucket = F.shiftright("block", 63 - num_files.bit_length())
    schema = "source int, block long, low double, high double, target int, number int"
    light_ranges = broadcast_if_small(
        _assign_light_ranges(blocks.filter(~is_heavy), routes, file_bytes, hash_bucket)
    )
    return Plan(
        light_ranges,
        broadcast_if_small(literal_table(df.sparkSession, heavy_splits, schema)),
        hash_bucket,
        num_files,
    )
