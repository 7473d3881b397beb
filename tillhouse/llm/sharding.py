"""Sharding through fixed virtual slots.

Each record hashes permanently to one of a few thousand slots. A small versioned map assigns slots to shards so that
shards are roughly equal in bytes. Rebalancing updates the map, and only records in reassigned slots move. Records are
processed entirely with DataFrame functions; the driver collects one total per slot.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.llm.documents import text_or_empty
from tillhouse.operators.joins import skew_aware_join
from tillhouse.operators.sets import create_literal_df
from tillhouse.storage.scratch import Workspace, materialize

NUM_SLOTS = 4096
TOLERANCE = 0.01
# Groups larger than these fractions of a shard are split. Each threshold is tried in turn until shards are balanced.
SPLIT_SHARES = (1, 1 / 4, 1 / 16)
SHARD_MAP_SCHEMA = "shards int, owners array<int>, split_groups array<bigint>"


def with_sharding_columns(docs_df: DataFrame) -> DataFrame:
    """Add the `size` and `group` columns used for sharding, replacing any existing columns with those names.

    The size is the text's UTF-8 byte length plus one for a separator. Identical texts share a group; null is treated
    as empty.
    """
    text = text_or_empty()
    return docs_df.withColumns(
        {"size": F.octet_length(text).cast("long") + 1, "group": F.xxhash64(text)}
    )


@dataclass(frozen=True)
class SlotMap:
    """One version of the slot-to-shard map, where `owners[slot]` is the slot's shard.

    Records (doc_id, size, group) in the same group share a slot, so each shard can be deduplicated independently.
    The exception is groups large enough to skew the shards, which are listed in `split_groups` and salted by id.
    """

    version: int
    shards: int
    owners: tuple[int, ...]
    split_groups: tuple[int, ...] = ()

    @classmethod
    def plan(
        cls,
        records: DataFrame,
        shards: int,
        slots: int = NUM_SLOTS,
        tolerance: float = TOLERANCE,
    ) -> "SlotMap":
        """Build the first version by assigning slots, largest first, to the least-loaded shard.

        Empty slots are assigned round-robin.
        """
        _validate_shard_count(shards, slots)
        shard_bytes = (records.agg(F.sum("size")).first()[0] or 0) / shards
        groups_df = records.groupBy("group").agg(
            F.sum("size").alias("size"), F.count("*").alias("records")
        )
        # Safe to collect: at most sixteen groups per shard can be this large.
        large_groups = groups_df.filter(
            (F.col("size") > SPLIT_SHARES[-1] * shard_bytes) & (F.col("records") > 1)
        ).collect()
        for share in SPLIT_SHARES:
            split_groups = tuple(
                sorted(
                    row.group for row in large_groups if row.size > share * shard_bytes
                )
            )
            unassigned_map = cls(0, 0, (-1,) * slots, split_groups)
            owners, loads = _rebalance_slots(
                unassigned_map.owners,
                unassigned_map._slot_sizes(records),
                shards,
                tolerance,
            )
            if max(loads) <= (1 + tolerance) * shard_bytes or len(split_groups) == len(
                large_groups
            ):
                break
        return cls(1, shards, owners, split_groups)

    def rebalanced(
        self,
        records: DataFrame,
        shards: int | None = None,
        tolerance: float = TOLERANCE,
    ) -> "SlotMap":
        """Return the next version, rebalanced for the current `records` and optionally a new shard count.

        Slots move only from a removed shard, or from one that exceeds the least-loaded shard by more than `tolerance`
        times the mean load.
        """
        shards = self.shards if shards is None else shards
        _validate_shard_count(shards, len(self.owners))
        owners, _ = _rebalance_slots(
            self.owners, self._slot_sizes(records), shards, tolerance
        )
        return replace(self, version=self.version + 1, shards=shards, owners=owners)

    def assign(self, records: DataFrame) -> DataFrame:
        """Add `virtual_slot` and `shard` without a shuffle. A null id hashes like any other value."""
        owners = F.from_json(F.lit(str(list(self.owners))), "array<int>")
        return records.withColumns(
            {"virtual_slot": self._slot(), "shard": owners[self._slot()]}
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save this version under `path`. Fails if another writer has already saved the same version."""
        map_df = create_literal_df(
            spark, [(self.shards, self.owners, self.split_groups)], SHARD_MAP_SCHEMA
        )
        map_df.write.parquet(f"{path}/version={self.version}")

    @classmethod
    def load(
        cls, spark: SparkSession, path: str, version: int | None = None
    ) -> "SlotMap":
        """Load the given version, or the latest by default."""
        maps_df = spark.read.schema(f"{SHARD_MAP_SCHEMA}, version int").parquet(path)
        row = (
            maps_df.orderBy(F.desc("version"))
            if version is None
            else maps_df.filter(F.col("version") == version)
        ).first()
        if row is None:
            raise KeyError(f"{path} holds no such slot map.")
        return cls(row.version, row.shards, tuple(row.owners), tuple(row.split_groups))

    def _slot(self) -> Column:
        salt = F.when(
            F.col("group").isin(list(self.split_groups)), F.col("doc_id").cast("long")
        )
        return F.pmod(F.xxhash64("group", salt), len(self.owners)).cast("int")

    def _slot_sizes(self, records: DataFrame) -> list[int]:
        size_by_slot = dict(records.groupBy(self._slot()).agg(F.sum("size")).collect())
        return [size_by_slot.get(slot, 0) for slot in range(len(self.owners))]


def write_shards(assigned_df: DataFrame, output_dir: str) -> None:
    """Write Parquet partitioned by shard and sorted by slot, so a reassigned slot's records are cheap to read."""
    partitioned_df = assigned_df.repartitionByRange("shard", "virtual_slot", "doc_id")
    partitioned_df.sortWithinPartitions(
        "shard", "virtual_slot", "doc_id"
    ).write.partitionBy("shard").parquet(output_dir)


def with_positions(assigned_df: DataFrame) -> DataFrame:
    """Add a consecutive, zero-based `position` within each shard, ordered by slot and id.

    Duplicate rows get distinct positions. To avoid sorting a whole shard in one task, a position is computed as the
    row's offset within its range partition plus the shard's row count in earlier partitions.
    """
    with Workspace(assigned_df.sparkSession, "positions") as work:
        nested_df = assigned_df.drop("position").select(F.struct("*").alias("row"))
        numbered_df = work.store(
            nested_df.withColumn("arrival", F.monotonically_increasing_id())
        )
        sorted_df = numbered_df.orderBy(
            "row.shard", "row.virtual_slot", "row.doc_id", "row.group", "arrival"
        )
        index_columns = {
            "part": F.spark_partition_id(),
            "place": F.monotonically_increasing_id(),
        }
        indexed_df = materialize(
            sorted_df.select("row", "row.shard").withColumns(index_columns)
        )
    stats_df = indexed_df.groupBy("shard", "part").agg(
        F.count("*").alias("rows"), F.min("place").alias("first")
    )
    preceding_rows = F.sum("rows").over(
        Window.partitionBy("shard").orderBy("part")
    ) - F.col("rows")
    offsets_df = materialize(
        stats_df.select(
            "shard", "part", (preceding_rows - F.col("first")).alias("shift")
        )
    )
    position = (F.col("place") + F.col("shift")).alias("position")
    return skew_aware_join(indexed_df, offsets_df, ["shard", "part"]).select(
        "row.*", position
    )


def _validate_shard_count(shards: int, slots: int) -> None:
    if not 1 <= shards <= slots:
        raise ValueError(f"The number of shards must be from 1 to {slots}.")


def _rebalance_slots(
    owners: Sequence[int], sizes: Sequence[int], shards: int, tolerance: float
) -> tuple[tuple, list[int]]:
    """Return each slot's new shard and each shard's load in bytes.

    Unassigned slots are placed first. Slots then move to the least-loaded shard while doing so reduces an imbalance
    above the tolerance.
    """
    shard_slots = [set() for _ in range(shards)]
    loads = [0] * shards
    allowed_gap = tolerance * sum(sizes) / shards

    def assign_slot(slot: int, shard: int) -> None:
        shard_slots[shard].add(slot)
        loads[shard] += sizes[slot]

    def find_next_move() -> tuple[int, int] | None:
        for source in sorted(range(shards), key=lambda shard: -loads[shard]):
            gap = loads[source] - min(loads)
            candidates = [
                (abs(2 * sizes[slot] - gap), slot)
                for slot in shard_slots[source]
                if 0 < sizes[slot] < gap
            ]
            if gap > allowed_gap and candidates:
                return min(candidates)[1], source
        return None

    unassigned_slots = []
    for slot, shard in enumerate(owners):
        if 0 <= shard < shards:
            assign_slot(slot, shard)
        else:
            unassigned_slots.append(slot)
    for slot in sorted(unassigned_slots, key=lambda slot: -sizes[slot]):
        assign_slot(slot, loads.index(min(loads)) if sizes[slot] else slot % shards)
    while move := find_next_move():
        slot, source = move
        assign_slot(slot, loads.index(min(loads)))
        shard_slots[source].remove(slot)
        loads[source] -= sizes[slot]
    shard_by_slot = {
        slot: shard for shard in range(shards) for slot in shard_slots[shard]
    }
    return tuple(shard_by_slot[slot] for slot in range(len(owners))), loads
