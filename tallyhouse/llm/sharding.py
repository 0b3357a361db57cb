"""Reshard a Parquet table to new capacities with minimal data movement.

A shard is a list of files, and a block is a contiguous range of rows in one file. Spark computes
block sizes, a min-cost flow determines how many bytes each old shard transfers to each new one, and
whole blocks are assigned to meet those amounts. Only files with a reassigned block are rewritten;
the new shards reference all other files in place. No rows are shuffled and nothing is deleted.
"""

import heapq
import json
import math
import re
from collections import Counter, defaultdict
from collections.abc import Callable, Hashable, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import accumulate, pairwise
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    floor,
    lit,
    replace,
    struct,
    xxhash64,
)
from pyspark.sql.types import StructType

from tallyhouse.functions.columns import quoted, unique_column_name
from tallyhouse.llm.flow import Arc, min_cost_flow
from tallyhouse.operators.skew import dimension_join
from tallyhouse.session import materialize, resolve_output_dir
from tallyhouse.sources.files import Folder, literal_path
from tallyhouse.sources.inputs import create_literal_df

BLOCKS_PER_SHARD = 512
# Maximum number of blocks held in memory during planning, plus one extra per file.
MAX_BLOCKS = 1 << 18
# Per-byte cost of a cross-site transfer. A transfer between shards in the same site costs 1.
CROSS_SITE_COST = 4
# Fraction by which a shard may exceed its target size to avoid rewriting a file.
CAPACITY_SLACK = 0.001

_MANIFEST_FILE = "manifest.json"
_MAX_BROADCAST_ROWS = 1_000_000
_FILE_COLUMNS = {"file": "int", "uri": "string", "shard": "int", "first_slot": "bigint"}
_ROUTE_COLUMNS = {"file": "int", "number": "bigint", "shard": "int"}


class ShardFile(NamedTuple):
    uri: str
    shard: int
    first_slot: int


class Block(NamedTuple):
    """A contiguous range of rows, identified by its ``file`` index and its ``number`` within that file."""

    file: int
    number: int
    rows: int
    size: int


def split_proportionally(total: int, weights: Sequence[float]) -> list[int]:
    """Split ``total`` into integers proportional to ``weights`` that sum exactly to ``total``."""
    if not weights or min(weights) < 0 or not sum(weights):
        raise ValueError(
            "capacities must not be negative, and one at least must be positive"
        )
    cum_weights = list(accumulate(map(Fraction, weights), initial=0))
    return [
        high - low
        for low, high in pairwise(
            total * weight // cum_weights[-1] for weight in cum_weights
        )
    ]


def plan_transfers(
    sizes: Mapping[int, int],
    capacities: Sequence[int],
    site_of: Callable[[int], Hashable] | None = None,
) -> dict[int, Counter]:
    """Compute the bytes each old shard transfers to each new shard, including those it retains.

    Retained bytes cost nothing. Other bytes are routed through a per-site hub, and through a central
    hub if they cross sites, which keeps the flow network linear in the number of shards.
    """
    total = sum(sizes.values())
    if sum(capacities) < total:
        raise ValueError(f"{total} bytes do not fit into {sum(capacities)}")
    hubs = {
        shard: ("site", site_of and site_of(shard))
        for shard in {*sizes, *range(len(capacities))}
    }
    arcs = [Arc("source", ("old", shard), size) for shard, size in sizes.items()]
    arcs += [
        Arc(("old", shard), ("new", shard), total)
        for shard in sizes
        if shard < len(capacities)
    ]
    arcs += [Arc(("old", shard), hubs[shard], total, 1) for shard in sizes]
    for site in dict.fromkeys(hubs.values()):
        arcs += [
            Arc(site, "centre", total, CROSS_SITE_COST - 1),
            Arc("centre", site, total),
        ]
    for shard, capacity in enumerate(capacities):
        arcs += [
            Arc(hubs[shard], ("new", shard), total),
            Arc(("new", shard), "sink", capacity),
        ]

    outflows = defaultdict(dict)
    for arc, flow in zip(arcs, min_cost_flow(arcs, "source", "sink")):
        if flow:
            outflows[arc.tail][arc.head] = flow
    transfers = defaultdict(Counter)
    while outflows["source"]:
        path = ["source"]
        while path[-1] != "sink":
            path.append(next(reversed(outflows[path[-1]])))
        amount = min(outflows[tail][head] for tail, head in pairwise(path))
        transfers[path[1][1]][path[-2][1]] += amount
        for tail, head in pairwise(path):
            outflows[tail][head] -= amount
            if not outflows[tail][head]:
                outflows[tail].popitem()
    return dict(transfers)


def assign_blocks(
    files: Sequence[tuple[int, Sequence[Block]]],
    transfers: Mapping[int, Counter],
    capacities: Sequence[int],
) -> dict[Block, int]:
    """Assign each block to a new shard, given each file's old shard and blocks.

    Each shard first retains whole files up to its quota. The remaining blocks are assigned, largest
    first, to the transfer with the largest unmet quota, so that small blocks offset rounding errors.
    A full shard receives no further blocks.
    """
    free_space = list(capacities)
    assignments = {}
    pending = []
    quotas = {shard: Counter(transfers.get(shard, {0: 0})) for shard, _ in files}
    for shard, blocks in files:
        size = sum(block.size for block in blocks)
        if (
            shard < len(free_space)
            and size <= quotas[shard][shard] + CAPACITY_SLACK * capacities[shard]
        ):
            quotas[shard][shard] -= size
            free_space[shard] -= size
            assignments |= dict.fromkeys(blocks, shard)
        else:
            pending += [(block, shard) for block in blocks]
    heaps = {
        shard: sorted((-amount, dest) for dest, amount in amounts.items())
        for shard, amounts in quotas.items()
    }
    for block, shard in sorted(pending, key=lambda pair: -pair[0].size):
        excess, dest = heaps[shard][0]
        heapq.heapreplace(heaps[shard], (excess + block.size, dest))
        assignments[block] = (
            dest if free_space[dest] > 0 else free_space.index(max(free_space))
        )
        free_space[assignments[block]] -= block.size
    return assignments


def _file_hash(uri: Column) -> Column:
    """Hash a normalized file URI. Spark reports the same file with either ``:///`` or ``:/``."""
    return xxhash64(replace(uri, lit(":///"), lit(":/")))


@dataclass(frozen=True)
class ShardedTable:
    """A table of Parquet files, each with a shard number and the slot (offset) of its first row in that shard."""

    spark: SparkSession
    schema: StructType
    files: Sequence[ShardFile]

    @classmethod
    def from_parquet(cls, spark: SparkSession, path: str) -> "ShardedTable":
        """Load a plain Parquet table with one shard per file, numbered in file name order."""
        df = spark.read.parquet(path)
        if any(re.search("=[^/]*/[^/]*$", uri) for uri in df.inputFiles()):
            # Partition columns are encoded in directory names, but shards need them stored in the files.
            df = materialize(df)
        return cls(
            spark,
            df.schema,
            [ShardFile(uri, i, 0) for i, uri in enumerate(sorted(df.inputFiles()))],
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "ShardedTable":
        """Load a table from the manifest that `reshard` wrote to the directory ``path``."""
        manifest = json.loads(Folder(spark, path).read_text(_MANIFEST_FILE))
        return cls(
            spark,
            StructType.fromJson(manifest["schema"]),
            [ShardFile(*file) for file in manifest["files"]],
        )

    def read(self) -> DataFrame:
        """Return all rows with their ``shard`` and ``slot``, a contiguous zero-based index within the shard.

        These columns overwrite any stored columns with the same names.
        """
        df, location = self._placed_rows()
        slot = location["first_slot"] + location["row"]
        return df.withColumns({"shard": location["shard"], "slot": slot}).drop(
            df.columns[-1]
        )

    def reshard(
        self,
        capacities: Sequence[float],
        row_size: Column,
        output_dir: str | None = None,
        site_of: Callable[[int], Hashable] | None = None,
    ) -> "ShardedTable":
        """Create one shard per entry in ``capacities``, with a total ``row_size`` proportional to that entry.

        No shard exceeds its target by more than one block or the capacity slack. Rows are identified
        by file and position, so nulls and duplicates need no special handling; a null size counts
        as 0. An empty table produces empty shards. If transfers within a site are cheaper, pass
        ``site_of`` to map each shard number to its site. The manifest is written last, to the new
        ``output_dir``. It may reference existing files, which must not be deleted.
        """
        df, location = self._placed_rows()
        rows_per_block = max(
            1,
            math.ceil(
                df.count() / min(MAX_BLOCKS, BLOCKS_PER_SHARD * max(1, len(capacities)))
            ),
        )
        blocks = self._measure(row_size, rows_per_block)
        shard_sizes = Counter()
        for file, file_blocks in blocks.items():
            shard_sizes[self.files[file].shard] += sum(
                block.size for block in file_blocks
            )
        target_sizes = split_proportionally(shard_sizes.total(), capacities)
        old_layout = [
            (self.files[file].shard, file_blocks)
            for file, file_blocks in blocks.items()
        ]
        assignments = assign_blocks(
            old_layout, plan_transfers(shard_sizes, target_sizes, site_of), target_sizes
        )
        affected_files = {
            block.file
            for block, shard in assignments.items()
            if shard != self.files[block.file].shard
        }

        directory = Folder(self.spark, resolve_output_dir(self.spark, output_dir))
        unchanged_files = [
            (*self.files[file][:2], sum(block.rows for block in blocks[file]))
            for file in blocks.keys() - affected_files
        ]
        moves = {
            block: shard
            for block, shard in assignments.items()
            if block.file in affected_files
        }
        rewritten_files = (
            self._rewrite(moves, rows_per_block, directory) if moves else []
        )
        files, next_slot = [], Counter()
        for uri, shard, row_count in [
            *sorted(unchanged_files),
            *sorted(rewritten_files),
        ]:
            files.append(ShardFile(uri, shard, next_slot[shard]))
            next_slot[shard] += row_count
        directory.create_text(
            _MANIFEST_FILE,
            json.dumps({"schema": self.schema.jsonValue(), "files": files}),
        )
        return ShardedTable(self.spark, self.schema, files)

    def _placed_rows(
        self, file_ids: set[int] | None = None
    ) -> tuple[DataFrame, Column]:
        """Read the given files (default: all), append a row location struct, and return the DataFrame and that column."""
        files = [
            (i, *file)
            for i, file in enumerate(self.files)
            if file_ids is None or i in file_ids
        ]
        if files:
            df = self.spark.read.schema(self.schema).parquet(
                *(literal_path(unquote(uri)) for _, uri, *_ in files)
            )
            metadata = df.metadataColumn("_metadata")
        else:
            df = self.spark.createDataFrame([], self.schema)
            metadata = lit(None).cast("struct<file_path:string,row_index:bigint>")
        key_col, row_col, loc_col = (
            unique_column_name(prefix, df) for prefix in ("file", "row", "place")
        )
        keyed_df = df.select(
            "*",
            _file_hash(metadata["file_path"]).alias(key_col),
            metadata["row_index"].alias(row_col),
        )
        files_df = create_literal_df(self.spark, files, _FILE_COLUMNS).select(
            _file_hash(col("uri")).alias(key_col),
            struct("file", "shard", "first_slot").alias(loc_col),
        )
        joined_df = dimension_join(
            keyed_df, files_df, [key_col], max_broadcast_rows=_MAX_BROADCAST_ROWS
        )
        return joined_df.withColumn(
            loc_col, col(loc_col).withField("row", col(row_col))
        ).drop(key_col, row_col), col(loc_col)

    def _measure(self, row_size: Column, rows_per_block: int) -> dict[int, list[Block]]:
        df, location = self._placed_rows()
        block_stats_df = df.groupBy(
            location["file"], floor(location["row"] / rows_per_block)
        ).agg(count("*"), coalesce(F.sum(row_size.cast("long")), lit(0)))
        blocks_by_file = defaultdict(list)
        for block in sorted(map(Block._make, block_stats_df.collect())):
            blocks_by_file[block.file].append(block)
        return blocks_by_file

    def _rewrite(
        self, moves: Mapping[Block, int], rows_per_block: int, directory: Folder
    ) -> list[tuple[str, int, int]]:
        """Write the blocks to their new shards, and return the URI, shard and row count of each new file."""
        df, location = self._placed_rows({block.file for block in moves})
        key_col = unique_column_name("block", df)
        shard_col = unique_column_name("shard", df)
        routes_df = create_literal_df(
            self.spark,
            [(*block[:2], dest) for block, dest in moves.items()],
            _ROUTE_COLUMNS,
        )
        routes_df = routes_df.select(
            struct("file", "number").alias(key_col), col("shard").alias(shard_col)
        )
        block_key = struct(
            location["file"].alias("file"),
            floor(location["row"] / rows_per_block).alias("number"),
        )
        routed_df = dimension_join(
            df.withColumn(key_col, block_key),
            routes_df,
            [key_col],
            max_broadcast_rows=_MAX_BROADCAST_ROWS,
        )
        path = f"{directory.path}/data-{len(directory.names())}"
        routed_df.select(*map(quoted, self.schema.names), shard_col).write.partitionBy(
            shard_col
        ).parquet(path)
        written_df = self.spark.read.parquet(path)
        uris_df = written_df.select(
            written_df.metadataColumn("_metadata")["file_path"].alias("uri"), shard_col
        )
        return [
            tuple(row) for row in uris_df.groupBy("uri", shard_col).count().collect()
        ]
