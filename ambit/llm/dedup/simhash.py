"""Near-duplicate detection using SimHash (Charikar 2002) and meet-in-the-middle ball hashing.

Two fingerprints within Hamming distance ``radius`` share a variant within ``ceil(radius / 2)`` of
both. Each distinct fingerprint therefore emits that Hamming ball of variants, a shuffle co-locates
equal variants, and colliding fingerprints are verified.

A ball is large (2,081 variants at radius 3), so it is shuffled in compact form. A variant's prefix
bits determine its cell, and one record represents all variants of a fingerprint in that cell; the
receiving task expands them. Cells skewed by many near-duplicates are instead expanded before the
shuffle and salted with a hash of the full variant.
"""

import itertools
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ambit.kernels.graphs import local_connected_components
from ambit.llm.batches import split_batches
from ambit.llm.dedup.components import connected_components
from ambit.llm.dedup.survivors import with_text_key, dedup_sort_key, store_numbered
from ambit.operators.skew import lookup_join
from ambit.runtime import materialize, compute_num_tasks, with_min_partitions

FINGERPRINT_BITS = 64
HASH_SEED = 42
MAX_RADIUS = 6
SHINGLE_BATCH_SIZE = 60_000
# Target number of variants per cell. Cells over DENSITY_THRESHOLD times this size are split.
CELL_VARIANTS = 1_000_000
DENSITY_THRESHOLD = 2
CELLS_PER_TASK = 16

_FILTER_BITS = 22
_HASH_MULTIPLIER = 0x2545F4914F6CDD1D


def fingerprint(text: bytes, shingle_words: int = 3) -> int:
    """Compute the signed 64-bit SimHash: the bits set in over half of the shingles' XXH64 hashes.

    Words are split on ASCII whitespace, with A-Z lowercased. A text with too few words forms a
    single shingle, and a text with no words has fingerprint 0.
    """
    words = text.lower().split()
    width = min(shingle_words, len(words))
    shingles = map(b" ".join, zip(*(words[start:] for start in range(width))))
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, itertools.repeat(HASH_SEED)), "<u8"
    )
    bit_counts = np.zeros(FINGERPRINT_BITS, np.int64)
    for start in range(0, len(hashes), SHINGLE_BATCH_SIZE):
        chunk = hashes[start : start + SHINGLE_BATCH_SIZE].view(np.uint8)
        bit_counts += (
            np.unpackbits(chunk)
            .reshape(-1, FINGERPRINT_BITS)
            .sum(axis=0, dtype=np.uint16)
        )
    return int(np.packbits(2 * bit_counts > len(hashes)).view("<i8")[0])


def find_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, radius: int = 3
) -> DataFrame:
    """Transitively group documents whose fingerprints are within Hamming distance ``radius``.

    Returns one row per input row: ``doc_id``, ``fingerprint``, ``component_id`` (the smallest id
    in the group), ``group_size``, ``kept`` (true for one row per group) and the ``text_key``
    required by ``select_deduplicated_documents``.

    Fingerprints cover the full text. Null, empty and blank texts have fingerprint 0 and are matched
    like any other. A null id is kept only if its group has no other id, and exactly one copy of a
    repeated row is kept. Other columns are ignored. Empty input produces empty output.
    """
    if shingle_words < 1 or not 0 <= radius <= MAX_RADIUS:
        raise ValueError(
            f"shingles need a word, and the radius must be from 0 to {MAX_RADIUS}"
        )

    def add_fingerprints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            values = [
                fingerprint(text, shingle_words) for text in batch["text"].to_pylist()
            ]
            yield batch.drop_columns("text").append_column(
                "fingerprint", pa.array(values)
            )

    texts = with_min_partitions(with_text_key(docs))
    hashed = texts.mapInArrow(
        add_fingerprints, "doc_id bigint, text_key bigint, fingerprint bigint"
    )
    hashed = store_numbered(hashed)
    distinct = materialize(
        hashed.groupBy("fingerprint").agg(
            F.min(dedup_sort_key()).alias("first"), F.count("*").alias("n")
        )
    )
    roots = connected_components(
        build_similarity_edges(distinct.select("fingerprint"), radius)
    )
    members = materialize(
        distinct.join(
            roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
        )
        .filter("n > 1 OR root IS NOT NULL")
        .withColumn("root", F.coalesce("root", "fingerprint"))
    )
    groups = members.groupBy("root").agg(
        F.min("first").alias("keeper"), F.sum("n").alias("size")
    )
    group_lookup = lookup_join(
        members.select("fingerprint", "root"), groups, ["root"]
    ).drop("root")
    return lookup_join(hashed, group_lookup, ["fingerprint"]).selectExpr(
        "doc_id",
        "fingerprint",
        "coalesce(keeper.doc_id, doc_id) AS component_id",
        "coalesce(size, 1) AS group_size",
        "coalesce(serial = keeper.serial, true) AS kept",
        "text_key",
    )


def build_similarity_edges(fingerprints: DataFrame, radius: int) -> DataFrame:
    """Build edges (``a``, ``b``) between distinct fingerprints.

    The edges yield the same connected components as all pairs within ``radius`` would. Each cell
    reduces its verified pairs to one edge per fingerprint.
    """
    half_radius = math.ceil(radius / 2)
    n_fingerprints = fingerprints.count()
    n_variants = n_fingerprints * len(
        _bit_flip_masks(range(FINGERPRINT_BITS), half_radius)
    )
    prefix_bits = min(
        max((n_variants // CELL_VARIANTS).bit_length(), 1), FINGERPRINT_BITS // 2
    )
    suffix_bits = FINGERPRINT_BITS - prefix_bits
    suffix_masks = [
        _bit_flip_masks(range(suffix_bits), budget) for budget in range(half_radius + 1)
    ]
    suffix_flips = F.get(F.array(*map(_mask_array_literal, suffix_masks)), "spare")

    def assign_cells(df: DataFrame) -> DataFrame:
        return (
            df.withColumn(
                "flips",
                F.explode(
                    _mask_array_literal(
                        _bit_flip_masks(
                            range(suffix_bits, FINGERPRINT_BITS), half_radius
                        )
                    )
                ),
            )
            .withColumn("spare", half_radius - F.bit_count("flips"))
            .withColumn(
                "cell",
                F.expr(f"shiftrightunsigned(fingerprint ^ flips, {suffix_bits})"),
            )
        )

    # Fingerprints with the same prefix map to the same cells, so pre-aggregate counts by prefix.
    prefix = F.col("fingerprint").bitwiseAND(-1 << suffix_bits).alias("fingerprint")
    records = assign_cells(fingerprints)
    counts = assign_cells(fingerprints.groupBy(prefix).count())
    loads = counts.groupBy("cell").agg(
        F.sum(F.col("count") * F.size(suffix_flips)).alias("load")
    )
    skewed_cells = materialize(
        loads.filter(F.col("load") > DENSITY_THRESHOLD * CELL_VARIANTS)
    )
    num_tasks = compute_num_tasks(
        fingerprints.sparkSession, n_variants, CELLS_PER_TASK * CELL_VARIANTS
    )
    if skewed_cells.count():
        with_load = lookup_join(records, skewed_cells, ["cell"])
        salt = F.expr("pmod(xxhash64(fingerprint ^ flips), ceil(sqrt(load)))")
        salted = (
            with_load.filter(F.isnotnull("load"))
            .withColumn("tail", F.explode(suffix_flips))
            .withColumns({"flips": F.expr("flips | tail"), "spare": F.lit(0)})
            .withColumn("cell", F.xxhash64("cell", salt))
        )
        unsalted = with_load.filter(F.isnull("load"))
        records = unsalted.select(records.columns).union(salted.select(records.columns))

    def build_cell_edges(cell: pa.Table) -> pa.Table:
        owners, variants = _expand_variants(cell, suffix_masks)
        nodes, roots = local_connected_components(
            *_verified_collisions(owners, variants, radius)
        )
        return pa.table({"a": nodes, "b": roots}).filter(nodes != roots)

    cells = records.repartition(num_tasks, "cell").groupBy("cell")
    return cells.applyInArrow(build_cell_edges, "a bigint, b bigint")


def _bit_flip_masks(bits: range, max_flips: int) -> np.ndarray:
    """Return all masks with at most ``max_flips`` of the given bits set."""
    values = [1 << bit for bit in bits]
    masks = [
        sum(subset)
        for k in range(max_flips + 1)
        for subset in itertools.combinations(values, k)
    ]
    return np.array(masks, np.uint64).view(np.int64)


def _mask_array_literal(masks: np.ndarray) -> Column:
    return F.split(F.lit(",".join(map(str, masks))), ",").cast("array<bigint>")


def _expand_variants(
    cell: pa.Table, suffix_masks: list[np.ndarray]
) -> tuple[np.ndarray, np.ndarray]:
    """Expand a cell's compact records into parallel arrays of source fingerprints and variants."""
    values, flips, budgets = (
        cell[name].to_numpy() for name in ("fingerprint", "flips", "spare")
    )
    owners, variants = [], []
    for budget, masks in enumerate(suffix_masks):
        selected = budgets == budget
        owners.append(np.repeat(values[selected], len(masks)))
        variants.append(
            np.bitwise_xor.outer(values[selected] ^ flips[selected], masks).ravel()
        )
    return np.concatenate(owners), np.concatenate(variants)


def _verified_collisions(
    owners: np.ndarray, variants: np.ndarray, radius: int
) -> tuple[np.ndarray, np.ndarray]:
    """Pair fingerprints sharing a variant with the one nearest that variant, if within ``radius``.

    This avoids an all-pairs comparison while preserving connectivity: two close fingerprints share
    a variant between them, and any fingerprint nearer to that variant is within the radius of both.
    """

    def hash_to_slots(values: np.ndarray) -> np.ndarray:
        return (values * _HASH_MULTIPLIER) >> (FINGERPRINT_BITS - _FILTER_BITS)

    ordered = np.sort(variants)
    is_shared = np.zeros(1 << _FILTER_BITS, bool)
    is_shared[hash_to_slots(ordered[1:][ordered[1:] == ordered[:-1]])] = True
    candidates = np.flatnonzero(is_shared[hash_to_slots(variants)])
    owners = owners[candidates]
    variants = variants[candidates]

    order = np.lexsort(
        (np.bitwise_count((owners ^ variants).view(np.uint64)), variants)
    )
    _, starts, sizes = np.unique(variants[order], return_index=True, return_counts=True)
    owners = owners[order]
    nearest = np.repeat(owners[starts], sizes)
    distances = np.bitwise_count((owners ^ nearest).view(np.uint64))
    is_match = (distances > 0) & (distances <= radius)
    return owners[is_match], nearest[is_match]
