"""Assign records to size-balanced shards using fixed virtual slots. Records never leave the JVM.

Each record is hashed to one of thousands of slots, and a small map assigns each slot to a shard.
Rebalancing, including changing the shard count, updates the map and saves it as a new version::

    <folder>/0000000003.json

A record's slot depends only on that record, so it is stable as other records are added or removed.
Only the records in reassigned slots have to move, and earlier versions remain readable.
"""

import heapq
import json
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    from_json,
    get,
    lit,
    octet_length,
    pmod,
    row_number,
    xxhash64,
)

from ascentry.llm.columns import pack_passthrough_columns, text_or_empty
from ascentry.sources import folders
from ascentry.sources.scratch import materialize, create_writer

NUM_SLOTS = 4096
# Number of hash buckets (lanes) per shard. Row numbers are computed independently in each.
LANES = 1024


@dataclass(frozen=True)
class SlotMap:
    """A versioned slot-to-shard mapping.

    ``owners[slot]`` is the slot's shard. If ``by_text`` is set, ids are excluded from the hash.
    """

    version: int
    shards: int
    owners: list[int]
    by_text: bool

    def moved_slots(self, previous: "SlotMap") -> list[int]:
        """Return the slots whose shard differs from the ``previous`` version."""
        return [
            slot
            for slot, owner in enumerate(self.owners)
            if owner != previous.owners[slot]
        ]


def measure(docs: DataFrame) -> DataFrame:
    """Add ``size`` (UTF-8 byte length of ``text`` plus a separator) and ``group`` (its hash).

    Null text is treated as empty, and long text is not truncated. All rows are preserved, including
    duplicates. Existing columns with these names are replaced.
    """
    size = octet_length(text_or_empty()).cast("long") + 1
    return docs.withColumns({"size": size, "group": xxhash64(text_or_empty())})


def read_slot_map(
    spark: SparkSession, folder: str, version: int | None = None
) -> SlotMap | None:
    """Read a version of the slot map, by default the latest. Return None if none is saved yet."""
    filename = (
        f"{version:010d}.json"
        if version
        else folders.find_last_name(spark, folder, ".json")
    )
    return filename and SlotMap(
        **json.loads(folders.read_small_file(spark, f"{folder}/{filename}"))
    )


def rebalance(
    records: DataFrame,
    folder: str,
    shards: int,
    num_slots: int = NUM_SLOTS,
    tolerance: float = 0.01,
    by_text: bool = False,
) -> SlotMap:
    """Create or update the slot map in ``folder`` to balance shard sizes in bytes.

    ``records`` must have the columns added by ``measure``. Slots are reassigned until shard sizes
    differ by at most ``tolerance`` times their mean, or no move improves the balance. An unchanged
    map is not saved again. With no records, slots are assigned round-robin. Only one sum per slot
    is collected to the driver.

    Records are hashed by id and text. ``by_text`` excludes the id, so identical texts always share
    a shard, even if that causes skew. The first version fixes ``by_text`` and ``num_slots``.
    """
    spark = records.sparkSession
    old_map = read_slot_map(spark, folder) or SlotMap(0, 0, [-1] * num_slots, by_text)
    if not 0 < shards <= len(old_map.owners):
        raise ValueError(f"shards must lie between 1 and {len(old_map.owners)}")
    size_by_slot = dict(
        records.groupBy(_virtual_slot(old_map)).agg(F.sum("size")).collect()
    )
    slot_sizes = [size_by_slot.get(slot, 0) for slot in range(len(old_map.owners))]
    owners = rebalance_slots(old_map.owners, slot_sizes, shards, tolerance)
    if (shards, owners) == (old_map.shards, old_map.owners):
        return old_map
    new_map = SlotMap(old_map.version + 1, shards, owners, old_map.by_text)
    folders.write_small_file(
        spark, f"{folder}/{new_map.version:010d}.json", json.dumps(asdict(new_map))
    )
    return new_map


def assign_shards(records: DataFrame, slot_map: SlotMap) -> DataFrame:
    """Add or replace ``virtual_slot`` and ``shard`` on the output of ``measure``, with no shuffle.

    Null and empty text have the same hash, long text is hashed in full, and records with a null id
    are hashed by text alone. Duplicate rows share a slot. All rows and other columns are preserved,
    and empty input returns an empty DataFrame.
    """
    owners = from_json(lit(json.dumps(slot_map.owners)), "array<int>")
    slot = _virtual_slot(slot_map)
    return records.withColumns({"virtual_slot": slot, "shard": get(owners, slot)})


def assign_shard_positions(sharded_df: DataFrame) -> DataFrame:
    """Add or replace ``position``, a contiguous zero-based row index within each shard.

    The order is a deterministic pseudorandom permutation of the ids. Duplicate rows and null ids
    each get a distinct position.
    """
    lane = pmod(xxhash64("doc_id", "group"), LANES).alias("lane")
    offset = F.sum("count").over(Window.partitionBy("shard").orderBy("lane")) - col(
        "count"
    )
    lane_offsets = (
        sharded_df.groupBy("shard", lane)
        .count()
        .select("shard", "lane", offset.alias("before"))
    )
    lane_window = Window.partitionBy("shard", "lane").orderBy("row.doc_id", "row.group")
    return (
        sharded_df.select(
            pack_passthrough_columns(sharded_df, ["position"]), "shard", lane
        )
        .join(materialize(lane_offsets), ["shard", "lane"])
        .select(
            "row.*",
            (col("before") + row_number().over(lane_window) - 1).alias("position"),
        )
    )


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write Parquet to ``<path>/shard=<n>/``, splitting each shard across tasks to limit file size.

    All rows and columns are written, including nulls and duplicates. Empty shards get no partition
    directory. ``path`` must not already exist.
    """
    create_writer(sharded_df.hint("rebalance", "shard")).parquet(
        path, partitionBy="shard"
    )


def rebalance_slots(
    owners: list[int], slot_sizes: list[int], shards: int, tolerance: float
) -> list[int]:
    """Return each slot's shard, reassigning slots only as needed to balance shard sizes."""
    shard_slots = [[] for _ in range(shards)]
    for slot, owner in enumerate(owners):
        if 0 <= owner < shards:
            shard_slots[owner].append(slot)
    shard_sizes = [sum(slot_sizes[slot] for slot in slots) for slots in shard_slots]

    # Place unassigned slots on the smallest shard, largest slot first. Empty slots go round-robin.
    size_heap = sorted((size, shard) for shard, size in enumerate(shard_sizes))
    unassigned = [slot for slot, owner in enumerate(owners) if not 0 <= owner < shards]
    for slot in sorted(unassigned, key=lambda slot: -slot_sizes[slot]):
        shard = size_heap[0][1] if slot_sizes[slot] else slot % shards
        shard_slots[shard].append(slot)
        if slot_sizes[slot]:
            shard_sizes[shard] += slot_sizes[slot]
            heapq.heapreplace(size_heap, (shard_sizes[shard], shard))

    max_imbalance = tolerance * sum(slot_sizes) / shards
    source_shards = set(range(shards))
    while source_shards:
        source = max(source_shards, key=lambda shard: (shard_sizes[shard], shard))
        target = shard_sizes.index(min(shard_sizes))
        imbalance = shard_sizes[source] - shard_sizes[target]
        movable = [
            slot for slot in shard_slots[source] if 0 < slot_sizes[slot] < imbalance
        ]
        if imbalance <= max_imbalance or not movable:
            source_shards.remove(source)
            continue
        slot = min(movable, key=lambda slot: abs(2 * slot_sizes[slot] - imbalance))
        shard_slots[source].remove(slot)
        shard_slots[target].append(slot)
        shard_sizes[source] -= slot_sizes[slot]
        shard_sizes[target] += slot_sizes[slot]
    slot_to_shard = {
        slot: shard for shard, slots in enumerate(shard_slots) for slot in slots
    }
    return [slot_to_shard[slot] for slot in range(len(owners))]


def _virtual_slot(slot_map: SlotMap) -> Column:
    record_hash = xxhash64("group") if slot_map.by_text else xxhash64("doc_id", "group")
    return pmod(record_hash, len(slot_map.owners)).cast("int")
