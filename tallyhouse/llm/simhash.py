"""Near-duplicate detection using 64-bit SimHash fingerprints and an anchor-point similarity join.

Anchors are the Hamming codewords over a fingerprint's low 63 bits. The code is perfect with covering
radius 1, so every fingerprint has exactly one home anchor within one bit, and anything within ``d``
bits of the fingerprint is within ``1 + d`` bits of that anchor. Replicating each fingerprint to all
anchors within that radius therefore co-locates every matching pair (Afrati et al., "Anchor-Points
Algorithms for Hamming and Edit Distances Using MapReduce", 2014).

Only distinct fingerprints are shuffled. At most 128 of them share a home anchor, which bounds join
key skew regardless of how many duplicates or near-duplicates the corpus contains.
"""

import operator
from functools import reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    coalesce,
    col,
    explode,
    from_json,
    isnull,
    lit,
    shiftleft,
    struct,
)
from xxhash import xxh64_intdigest

from tallyhouse.functions.columns import ColumnOrName, unique_column_name
from tallyhouse.llm.components import connected_components
from tallyhouse.llm.texts import map_text_blocks, text_key
from tallyhouse.operators.skew import lookup_join, get_shuffle_task_count
from tallyhouse.session import materialize

SHINGLE_WORDS = 3
DEFAULT_MAX_DISTANCE = 2
HASH_SEED = 42
CODE_BITS = 63
SYNDROME_BITS = 6
COVERING_RADIUS = 1
# Each fingerprint has about 650 anchors at distance 2 and 10,000 at 3, but 120,000 at 4.
MAX_SUPPORTED_DISTANCE = 3

_SHINGLE_BATCH_SIZE = 1 << 15


def _compute_simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    if not words:
        return 0
    width = min(shingle_words, len(words))
    num_shingles = len(words) - width + 1
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, num_shingles, _SHINGLE_BATCH_SIZE):
        shingles = zip(
            *(words[start + i : start + i + _SHINGLE_BATCH_SIZE] for i in range(width))
        )
        hashes = np.array(
            [
                xxh64_intdigest(shingle, HASH_SEED)
                for shingle in map(b" ".join, shingles)
            ],
            ">u8",
        )
        bit_counts += (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
    return int.from_bytes(
        np.packbits(2 * bit_counts > num_shingles).tobytes(), signed=True
    )


def simhash_fingerprint(
    text: ColumnOrName, shingle_words: int = SHINGLE_WORDS
) -> Column:
    """Compute a text's SimHash as a long: the bits set in more than half of its word shingles' XXH64 hashes.

    Text is split on ASCII whitespace, and only A-Z are lowercased. A text with fewer than
    ``shingle_words`` words forms a single shingle. Null or blank text has fingerprint 0.
    """
    return map_text_blocks(
        text,
        lambda texts: pa.array([_compute_simhash(doc, shingle_words) for doc in texts]),
        "long",
    )


def _syndrome(bits: Column) -> Column:
    """Compute the Hamming syndrome, the XOR of the 1-based positions of set bits. It is 0 only for anchors."""
    masks = (
        sum(1 << bit for bit in range(CODE_BITS) if (bit + 1) >> check & 1)
        for check in range(SYNDROME_BITS)
    )
    return sum(
        shiftleft(bit_count(bits.bitwiseAND(mask)) % 2, check)
        for check, mask in enumerate(masks)
    )


def _anchor_flip_masks(bits: Column, radius: int) -> Column:
    """Return XOR masks of up to ``radius`` bits that map ``bits`` to an anchor. They depend only on its syndrome."""
    masks_by_syndrome = [[] for _ in range(1 << SYNDROME_BITS)]
    for weight in range(radius + 1):
        for positions in combinations(range(1, CODE_BITS + 1), weight):
            masks_by_syndrome[reduce(operator.xor, positions, 0)].append(
                sum(1 << (pos - 1) for pos in positions)
            )
    return from_json(lit(str(masks_by_syndrome)), "array<array<bigint>>")[
        _syndrome(bits)
    ]


def find_similar_pairs(
    fingerprints_df: DataFrame, max_distance: int = DEFAULT_MAX_DISTANCE
) -> DataFrame:
    """Return each ``(visitor, resident)`` pair within ``max_distance`` bits once. ``fingerprint`` must be unique."""
    if not 0 <= max_distance <= MAX_SUPPORTED_DISTANCE:
        raise ValueError(f"max_distance must be between 0 and {MAX_SUPPORTED_DISTANCE}")
    bits = col("fingerprint")
    num_partitions = get_shuffle_task_count(fingerprints_df.sparkSession)
    code_bits = bits.bitwiseAND((1 << CODE_BITS) - 1)
    # The input is small but grows once replicated, so prevent Spark from coalescing its partitions.
    partitioned_df = fingerprints_df.select(bits).repartition(num_partitions, bits)
    anchored_df = partitioned_df.withColumn(
        "home", code_bits.bitwiseXOR(_anchor_flip_masks(bits, COVERING_RADIUS)[0])
    )
    build_df = anchored_df.select(bits.alias("resident"), col("home").alias("anchor"))
    probe_df = (
        anchored_df.withColumn(
            "flip", explode(_anchor_flip_masks(bits, COVERING_RADIUS + max_distance))
        )
        .withColumn("anchor", code_bits.bitwiseXOR(col("flip")))
        # A matching pair would join on both home anchors, so keep only the greater one.
        .filter("anchor >= home")
        .select(bits.alias("visitor"), "anchor")
    )
    probe_bits = col("visitor")
    build_bits = col("resident")
    is_non_home_anchor = (
        bit_count(shiftleft(probe_bits.bitwiseXOR(col("anchor")), 1)) > COVERING_RADIUS
    )
    return (
        probe_df.join(build_df.hint("shuffle_hash"), "anchor")
        .filter(
            (bit_count(probe_bits.bitwiseXOR(build_bits)) <= max_distance)
            & (is_non_home_anchor | (probe_bits < build_bits))
        )
        .select(probe_bits, build_bits)
    )


def _min_rank_per_component(
    df: DataFrame, rank: Column, max_distance: int
) -> DataFrame:
    """Return each distinct ``fingerprint`` with the minimum ``rank`` in its connected component, as ``least``."""
    nodes_df = materialize(df.groupBy("fingerprint").agg(F.min(rank).alias("least")))
    roots_df = connected_components(
        find_similar_pairs(nodes_df, max_distance)
    ).withColumnRenamed("node", "fingerprint")
    labeled_df = nodes_df.join(roots_df, "fingerprint", "left").withColumn(
        "root", coalesce("root", "fingerprint")
    )
    labeled_df = materialize(labeled_df)
    min_ranks_df = labeled_df.groupBy("root").agg(F.min("least").alias("least"))
    return lookup_join(
        labeled_df.drop("least"),
        min_ranks_df,
        ["root"],
        "inner",
        spread_by=["fingerprint"],
    ).drop("root")


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = DEFAULT_MAX_DISTANCE,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return ``(doc_id, fingerprint, component_id)`` per row, labeling each connected component by its smallest id.

    Fingerprints are connected if their Hamming distance is at most ``max_distance``. Null and blank
    texts share fingerprint 0. Duplicate rows and ids are preserved. Rows with a null id still connect
    other rows, but ``component_id`` is null only if every id in the component is null. Long texts are
    not truncated, a tied SimHash bit is 0, empty input returns no rows, and other columns are ignored.
    """
    hashed_df = docs.select(
        col(doc_id).alias("doc_id"),
        simhash_fingerprint(text, shingle_words).alias("fingerprint"),
    )
    hashed_df = materialize(hashed_df)
    components_df = _min_rank_per_component(hashed_df, col("doc_id"), max_distance)
    joined_df = lookup_join(
        hashed_df, components_df, ["fingerprint"], "inner", spread_by=["doc_id"]
    )
    return joined_df.select("doc_id", "fingerprint", col("least").alias("component_id"))


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = DEFAULT_MAX_DISTANCE,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Deduplicate to exactly one row per group from `find_near_duplicate_groups`, preserving all columns.

    The row with the smallest id is kept, nulls last. Ties are broken by text hash, and an arbitrary
    row is kept if both id and text are equal.
    """
    rank = struct(
        isnull(doc_id).alias("unnamed"),
        col(doc_id).alias("id"),
        text_key(text).alias("text_key"),
    )
    hashed_df = materialize(
        docs.select(
            rank.alias("rank"),
            simhash_fingerprint(text, shingle_words).alias("fingerprint"),
        )
    )
    rank_col = unique_column_name("rank", docs)
    min_ranks_df = (
        _min_rank_per_component(hashed_df, col("rank"), max_distance)
        .select(col("least").alias(rank_col))
        .distinct()
    )
    return (
        docs.withColumn(rank_col, rank)
        .dropDuplicates([rank_col])
        .join(min_ranks_df, rank_col, "left_semi")
        .drop(rank_col)
    )
