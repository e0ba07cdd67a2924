"""Market basket analysis: co-purchased products and maximum customer coverage."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ambit.functions.hashing import salt
from ambit.kernels.blocks import column_to_matrix, column_to_numpy
from ambit.operators.counting.popularity import distinct_pairs
from ambit.operators.groups import map_groups
from ambit.operators.ordering import with_row_number, get_top_n_per_group
from ambit.operators.skew import broadcast_if_small, lookup_join, with_group_aggregates
from ambit.runtime import create_local_df, materialize, compute_num_tasks

# A basket with more products than this is split into parts of about this size.
BASKET_PART = 256
LINKS_PER_TASK = 20_000_000
# Shuffling one pair count costs about as much as shuffling this many product codes in a basket.
CODES_PER_COUNT = 3
# Counting one product pair costs about as much as comparing this many words of two bitmaps.
WORDS_PER_LINK = 20
# Approximate number of 64-bit bitmap words on each side of a tile.
TILE_WORDS = 8_192
COMPARED_AT_ONCE = 64


def select_max_coverage_products(purchases_df: DataFrame, n: int) -> DataFrame:
    """Greedily select up to ``n`` products, each covering the most customers not yet covered.

    The product-customer pairs are materialized once. Covered customers are derived from the
    selected products, so no other state is persisted.
    """
    pairs = materialize(distinct_pairs(purchases_df))
    picks = []
    n_covered = 0
    while len(picks) < n:
        selected_pairs = pairs.filter(
            F.col("product").isin([pick["product"] for pick in picks])
        )
        covered_customers = broadcast_if_small(
            selected_pairs.select("customer_id"), n_covered * len(picks)
        )
        uncovered_pairs = pairs.join(covered_customers, "customer_id", "left_anti")
        top_row = (
            uncovered_pairs.groupBy("product")
            .count()
            .orderBy(F.desc("count"), "product")
            .first()
        )
        if top_row is None:
            break
        product, n_new_customers = top_row
        n_covered += n_new_customers
        picks.append(
            {
                "pick_rank": len(picks) + 1,
                "product": product,
                "new_customers": n_new_customers,
                "reached_customers": n_covered,
            }
        )
    schema = (
        "pick_rank int, product string, new_customers bigint, reached_customers bigint"
    )
    return create_local_df(purchases_df.sparkSession, picks, schema)


def find_top_copurchases(purchases_df: DataFrame, n: int) -> DataFrame:
    """Return each product's top ``n`` co-purchases by ``shared_customers`` (ties: lowest product).

    A customer with m products generates m * m pairs, so the widest baskets are never exploded.
    Instead, each sets one bit in its products' bitmaps, and the overlap of two products in those
    baskets is the number of bits set in both. Bitmaps are sized to fit, so the result is exact.
    """
    pairs = materialize(distinct_pairs(purchases_df))
    product_codes = materialize(
        with_row_number(pairs.select("product").distinct(), "product", "code")
    )
    encoded_df = lookup_join(pairs, product_codes, ["product"]).drop("product")
    sizes = materialize(pairs.groupBy("customer_id").agg(F.count("*").alias("size")))
    size_threshold, n_wide = _widest_to_expand(sizes, product_codes.count())
    if n_wide:
        is_wide = F.col("size") > size_threshold
        bit_positions = with_row_number(
            sizes.filter(is_wide).select("customer_id"), "customer_id", "bit"
        )
        indexed_df = lookup_join(encoded_df, bit_positions, ["customer_id"])
        n_words = n_wide // 64 + 1
        bitmaps = materialize(
            _build_basket_bitmaps(indexed_df.filter(F.isnotnull("bit")), n_words)
        )
        narrow_counts = _count_links(
            indexed_df.filter(F.isnull("bit")), sizes.filter(~is_wide)
        )
        candidates = _rank_copurchases(
            _add_bitmap_overlap(narrow_counts, bitmaps), n
        ).unionByName(
            _find_bitmap_copurchases(bitmaps, n_words, n), allowMissingColumns=True
        )
        pair_counts = candidates.groupBy("code", "other").agg(
            F.max("shared").alias("shared")
        )
    else:
        pair_counts = _count_links(encoded_df, sizes)
    top_pairs = _rank_copurchases(pair_counts, n).join(product_codes, "code")
    decoded_df = lookup_join(
        top_pairs, product_codes.toDF("other_product", "other"), ["other"]
    )
    return decoded_df.selectExpr(
        "product", "top_rank", "other_product", "shared AS shared_customers"
    )


def _widest_to_expand(sizes: DataFrame, n_products: int) -> tuple[float, int]:
    """Return the lowest-cost size threshold for using bitmaps and how many baskets exceed it."""
    level = F.ceil(F.log2(F.greatest(F.col("size") / BASKET_PART, F.lit(1)))).alias(
        "level"
    )
    aggregates = F.count("*"), F.sum("size"), F.sum(F.pow("size", 2)), F.min("size")
    histogram = sorted(sizes.groupBy(level).agg(*aggregates).collect(), reverse=True)
    n_links = sum(row[3] for row in histogram)
    n_wide = 0
    n_entries = 0
    best_plan = (n_links, math.inf, 0)
    for _, bin_baskets, bin_entries, bin_links, min_size in (
        row for row in histogram if row.level
    ):
        n_links = n_links - bin_links
        n_wide = n_wide + bin_baskets
        n_entries = n_entries + bin_entries
        n_bitmaps = min(2 ** min(n_wide, 64), n_entries, n_products)
        n_words = n_wide // 64 + 1
        n_comparisons = n_bitmaps**2 + min(n_links, n_products**2)
        best_plan = min(
            best_plan,
            (n_links + n_comparisons * n_words / WORDS_PER_LINK, min_size - 1, n_wide),
        )
    return best_plan[1:]


def _build_basket_bitmaps(indexed_df: DataFrame, n_words: int) -> DataFrame:
    """Build a bitmap of the wide baskets containing each ``code``, as an array of 64-bit words."""
    return (
        indexed_df.groupBy("code", F.expr("int(bit DIV 64) AS word"))
        .agg(F.expr("bit_or(shiftleft(1L, int(bit % 64))) AS bits"))
        .groupBy("code")
        .agg(F.expr("map_from_entries(collect_list(struct(word, bits))) AS words"))
        .withColumn("signature", F.sequence(F.lit(0), F.lit(n_words - 1)))
        .selectExpr(
            "code", "transform(signature, word -> nvl(words[word], 0)) AS signature"
        )
    )


def _add_bitmap_overlap(pair_counts: DataFrame, bitmaps: DataFrame) -> DataFrame:
    joined_df = lookup_join(pair_counts, bitmaps, ["code"])
    joined_df = lookup_join(joined_df, bitmaps.toDF("other", "others"), ["other"])
    bit_counts_expr = (
        "zip_with(signature, others, (own, theirs) -> bit_count(own & theirs))"
    )
    overlap_expr = (
        f"nvl(aggregate({bit_counts_expr}, 0, (total, count) -> total + count), 0)"
    )
    return joined_df.selectExpr("code", "other", f"shared + {overlap_expr} AS shared")


def _rank_copurchases(pair_counts: DataFrame, n: int) -> DataFrame:
    return get_top_n_per_group(pair_counts, ["code"], [F.desc("shared"), "other"], n)


def _count_links(encoded_df: DataFrame, sizes: DataFrame) -> DataFrame:
    """Count the ``shared`` customers of each (``code``, ``other``) product pair, tile by tile.

    Products are hashed into blocks, and a tile is all pairs between two blocks or within one.
    Baskets are exploded only after partitioning by tile, which co-locates occurrences of a pair.
    A tile handled by a single task gets its final counts locally, so its pairs are never shuffled.
    """
    n_links = sizes.agg(F.sum(F.pow("size", 2))).first()[0] or 0
    tasks = compute_num_tasks(encoded_df.sparkSession, n_links, LINKS_PER_TASK)
    n_blocks, n_shards = _tiling(encoded_df, n_links, tasks)
    partition_keys = ["task"] if n_shards == 1 else []
    is_cross_part = salt(F.col("n_parts"), "code") != salt(F.col("n_parts"), "other")
    return (
        _distribute_to_tiles(
            _split_baskets(encoded_df, sizes, tasks), n_blocks, n_shards
        )
        .withColumn("code", F.explode("codes"))
        .filter(salt(n_blocks, "code") == F.col("block"))
        .withColumn("other", F.explode("codes"))
        .filter(salt(n_blocks, "other") == F.col("other_block"))
        .filter("block != other_block OR code < other")
        .filter(~F.col("two_parts") | is_cross_part)
        .groupBy(*partition_keys, "code", "other")
        .agg(F.count("*").alias("shared"))
        .selectExpr("stack(2, code, other, other, code) AS (code, other)", "shared")
        .selectExpr("bigint(code) AS code", "bigint(other) AS other", "shared")
    )


def _tiling(encoded_df: DataFrame, n_links: float, tasks: int) -> tuple[int, int]:
    """Return the block count and tasks per tile that minimize the estimated shuffle size.

    Each block adds a copy of the baskets. With fewer blocks, more tasks share a tile, and each
    shuffles a partial count per distinct pair. That volume is estimated from product popularity.
    """
    customer_counts = encoded_df.groupBy("code").count()
    histogram = (
        customer_counts.groupBy(F.floor(F.log2("count")))
        .agg(F.count("*"), F.sum("count"))
        .collect()
    )
    _, product_counts, entry_counts = np.array(histogram, float).reshape(-1, 3).T
    frequencies = entry_counts / product_counts / entry_counts.sum()
    # A task that both aggregates and ranks needs memory for both, so it gets half a partition's pairs.
    tasks = max(
        tasks, 2 * int(encoded_df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )
    plans = []
    for n_blocks in range(1, math.ceil(math.sqrt(2 * tasks)) + 1):
        n_shards = min(math.ceil(2 * tasks / n_blocks**2), tasks)
        pair_probabilities = -np.expm1(
            -np.outer(frequencies, frequencies) * n_links / n_shards
        )
        n_partial_counts = (
            n_shards * (product_counts @ pair_probabilities @ product_counts) / 2
            if n_shards > 1
            else 0
        )
        plans.append(
            (
                n_blocks * entry_counts.sum() + CODES_PER_COUNT * n_partial_counts,
                n_blocks,
                n_shards,
            )
        )
    return min(plans)[1:]


def _split_baskets(encoded_df: DataFrame, sizes: DataFrame, tasks: int) -> DataFrame:
    """Collect the ``codes`` of each basket into rows of bounded size.

    A large basket produces one row per part and one per pair of parts, flagged ``two_parts``.
    """
    partition_keys = ["customer_id", "low", "high"]
    return (
        lookup_join(
            encoded_df, sizes.filter(F.col("size") > BASKET_PART), ["customer_id"]
        )
        .filter(F.isnotnull("customer_id"))
        .withColumn("code", F.col("code").cast("int"))
        .withColumn("n_parts", F.expr(f"coalesce(ceil(size / {BASKET_PART}), 1)"))
        .withColumn("part", salt(F.col("n_parts"), "code"))
        .withColumn("partner", F.expr("explode(sequence(0, n_parts - 1))"))
        .withColumns(
            {"low": F.least("part", "partner"), "high": F.greatest("part", "partner")}
        )
        .repartition(tasks, *partition_keys)
        .groupBy(*partition_keys, "n_parts")
        .agg(F.collect_list("code").alias("codes"))
        .withColumn("two_parts", F.col("low") < F.col("high"))
    )


def _distribute_to_tiles(
    basket_parts: DataFrame, n_blocks: int, n_shards: int
) -> DataFrame:
    """Replicate each basket part to one ``task`` per tile.

    Each copy keeps only the ``codes`` in the tile's ``block`` and ``other_block``.
    """

    def filter_codes_by_block(block: Column) -> Column:
        return F.filter("codes", lambda code: salt(n_blocks, code) == block)

    tile_id = F.expr("block * (block + 1) DIV 2 + other_block")
    partition_id = tile_id * n_shards + salt(n_shards, "customer_id", "low", "high")
    codes_expr = "if(block = other_block, slices[block], concat(slices[block], slices[other_block]))"
    return (
        basket_parts.withColumn(
            "slices", F.transform(F.lit(list(range(n_blocks))), filter_codes_by_block)
        )
        .withColumn("block", F.expr(f"explode(sequence(0, {n_blocks - 1}))"))
        .filter("size(slices[block]) > 0")
        .withColumn("other_block", F.expr("explode(sequence(0, block))"))
        .filter("size(slices[other_block]) > if(block = other_block, 1, 0)")
        .withColumns({"task": partition_id.cast("int"), "codes": F.expr(codes_expr)})
        .select("task", "block", "other_block", "two_parts", "n_parts", "codes")
        .repartitionById(math.comb(n_blocks + 1, 2) * n_shards, "task")
    )


def _find_bitmap_copurchases(bitmaps: DataFrame, n_words: int, n: int) -> DataFrame:
    """Return each product's top co-purchases, counting only the wide baskets.

    Products with the same bitmap have identical overlaps, so one query covers all of them and only
    their n + 1 lowest codes can rank. Each tile emits only the top candidates for each query.
    """

    def compare_bitmaps(rows: pa.Table) -> Iterator[dict]:
        is_query = column_to_numpy(rows, "asks")
        queries = rows.filter(is_query)
        candidates = rows.filter(~is_query).sort_by("code")
        query_bitmaps, candidate_bitmaps = (
            column_to_matrix(side, "signature", n_words)
            for side in (queries, candidates)
        )
        top_k = min(n + 1, len(candidates))
        tie_breaker = np.arange(len(candidates))
        for start in range(0, len(queries) if top_k else 0, COMPARED_AT_ONCE):
            batch_slice = slice(start, start + COMPARED_AT_ONCE)
            intersections = map(
                np.bitwise_and.outer, query_bitmaps[:, batch_slice], candidate_bitmaps
            )
            overlaps = sum(
                np.bitwise_count(word.view(np.uint64)).astype(np.int64)
                for word in intersections
            )
            top_indices = np.argpartition(
                tie_breaker - overlaps * len(candidates), top_k - 1, axis=1
            )[:, :top_k]
            yield {
                "code": column_to_numpy(queries, "code")[batch_slice].repeat(top_k),
                "other": column_to_numpy(candidates, "code")[top_indices].ravel(),
                "shared": np.take_along_axis(overlaps, top_indices, axis=1).ravel(),
            }

    def replicate_to_tiles(
        df: DataFrame, hash_axis: str, replica_axis: str
    ) -> DataFrame:
        block_ids = F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1)))
        bucketed_df = df.withColumns(
            {hash_axis: salt(n_blocks, "code"), "asks": F.lit(hash_axis == "row")}
        )
        return bucketed_df.withColumn(replica_axis, block_ids)

    representatives = materialize(
        get_top_n_per_group(bitmaps, ["signature"], ["code"], n + 1)
    )
    n_blocks = math.ceil(
        representatives.count() / max(TILE_WORDS // n_words, COMPARED_AT_ONCE)
    )
    tiles = replicate_to_tiles(
        representatives.filter("top_rank = 1"), "row", "column"
    ).unionByName(replicate_to_tiles(representatives, "column", "row"))
    tiles = tiles.repartition(
        compute_num_tasks(representatives.sparkSession, n_blocks**2, 50),
        "row",
        "column",
    )
    schema = "code bigint, other bigint, shared bigint"
    tile_matches = map_groups(tiles, ["row", "column"], compare_bitmaps, schema)
    top_matches = (
        _rank_copurchases(tile_matches.filter("shared > 0"), n + 1)
        .groupBy(F.col("code").alias("asker"))
        .agg(F.collect_list(F.struct("other", "shared")).alias("offers"))
    )
    product_queries = with_group_aggregates(bitmaps, ["signature"], asker=F.min("code"))
    pair_counts = lookup_join(product_queries, top_matches, ["asker"]).selectExpr(
        "code", "inline(offers)"
    )
    return pair_counts.filter("code != other")
