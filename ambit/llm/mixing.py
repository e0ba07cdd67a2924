"""Temperature sampling of sources using block permutations under a token budget.

A source with fraction ``p`` of all tokens gets a weight proportional to ``p ** exponent``. An
exponent of 1 keeps the natural distribution, and 0 gives uniform weights. Lowering it increases
both the entropy of the weights and the number of epochs over the smallest source. No Python runs
on executors.
"""

import bisect
import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from ambit.llm.prefix_sums import exclusive_prefix_sum
from ambit.operators.skew import lookup_join
from ambit.runtime import materialize, materialize_as_parquet

# Each pass over the sources evaluates every exponent reachable in this many bisection steps.
BISECTIONS_PER_PASS = 6
BISECTION_PASSES = 4

_IS_SAMPLED = "block_start + before + n_tokens / 2 < budget"


@dataclass(frozen=True)
class MixTarget:
    """Constraints on a source mixture.

    ``entropy`` is the minimum entropy of the weights, relative to uniform weights; the natural
    distribution is adjusted only as far as needed. ``max_epochs`` caps how often any source is
    repeated and takes precedence if the two conflict; on its own, it gives the most uniform mix
    within the cap. ``budget`` is the number of tokens to sample, as a multiple of the input total.
    """

    entropy: float = 1.0
    max_epochs: float = math.inf
    budget: float = 1.0

    def __post_init__(self) -> None:
        if not 0 <= self.entropy <= 1:
            raise ValueError("the entropy must lie between 0 and 1")
        if not (0 < self.budget <= self.max_epochs and math.isfinite(self.budget)):
            raise ValueError("the budget must be positive and at most max_epochs")


def estimate_token_count() -> Column:
    """Estimate tokens without a tokenizer, as the word count of ``text`` plus one end token."""
    return (
        F.coalesce(F.regexp_count("text", F.lit(r"\S+")), F.lit(0)).cast("bigint") + 1
    )


def mix_sources(
    docs: DataFrame, target: MixTarget, tokens: Column | None = None, seed: int = 0
) -> DataFrame:
    """Sample documents so that each ``source`` contributes its weighted share of the budget.

    Returns one row per sample: the input row nested in a ``document`` struct to avoid column name
    collisions, its ``n_tokens``, zero-based ``epoch`` and ``block``, its source's ``weight``, the
    ``exponent``, and a ``position`` from 0 to 1. When sorted by position, any contiguous range of
    samples contains the sources in proportion to their weights.

    A source of n documents is hashed into about sqrt(n) blocks, which are read in a new order each
    epoch until the source's budget is reached, to within half a document. No document is repeated
    until its whole source has been sampled, and no task holds more than about sqrt(n) of them.

    A null source is treated like any other. Every document counts as at least one token, even if
    its text is null or empty. Duplicate rows and rows with a null id are separate documents. Empty
    input produces empty output.
    """
    blocked_docs = _assign_blocks(_with_sampling_keys(docs, tokens, seed))
    schedule = (
        _build_block_schedule(blocked_docs, target, seed)
        .groupBy("source", "block", "weight", "exponent", "budget")
        .agg(F.collect_list(F.struct("epoch", "block_start")).alias("visits"))
    )
    return (
        blocked_docs.join(schedule.hint("shuffle_hash"), ["source", "block"], "left")
        .withColumn("before", _token_offset_in_block())
        .select("*", F.inline("visits"))
        .filter(_IS_SAMPLED)
        .withColumn("position", F.expr("(block_start + before) / budget"))
        .select(
            "document", "n_tokens", "epoch", "block", "position", "weight", "exponent"
        )
    )


def sample_documents(
    docs: DataFrame, target: MixTarget, tokens: Column | None = None, seed: int = 0
) -> DataFrame:
    """Return the same sample as ``mix_sources``, edge cases included, as unordered ``docs`` rows.

    Only token counts are shuffled. They yield one cutoff row per source, marking where its budget
    runs out, from which each document's number of copies is computed in its existing partition.
    """
    keyed_docs = _with_sampling_keys(docs, tokens, seed)
    counts = _assign_blocks(materialize_as_parquet(keyed_docs.drop("document")))
    cutoffs = materialize(
        _find_source_cutoffs(counts, _build_block_schedule(counts, target, seed))
    )

    block = F.pmod("lot", "n_blocks")
    last_block = F.col("block")
    is_before_cutoff = (
        _block_sort_key(block, seed) < _block_sort_key(last_block, seed)
    ) | ((block == last_block) & F.expr("stop_lot IS NULL OR lot < stop_lot"))
    copies = F.array_repeat(F.lit(0), F.col("epoch") + is_before_cutoff.cast("int"))
    sampled = lookup_join(keyed_docs, cutoffs, ["source"]).select(
        "document", F.explode(copies)
    )
    ties = cutoffs.filter("n_tied > 0").selectExpr(
        "source", "stop_lot AS lot", "n_tied"
    )
    if ties.isEmpty():
        return sampled.select("document.*")
    tie_rank = F.row_number().over(Window.partitionBy("source").orderBy("doc_id"))
    tied = lookup_join(keyed_docs, ties, ["source", "lot"], "inner").withColumn(
        "place", tie_rank
    )
    return sampled.select("document.*").union(
        tied.filter("place <= n_tied").select("document.*")
    )


def with_source_weights(sources: DataFrame, target: MixTarget) -> DataFrame:
    """Add ``exponent``, ``weight`` and token ``budget`` to sources with positive ``tokens``."""
    sources = materialize_as_parquet(sources)
    count, total, min_tokens = sources.agg(
        F.count("*"), F.sum("tokens"), F.min("tokens")
    ).first()
    exponent, norm = 1.0, total or 1

    def is_past_target(mix: Row) -> bool:
        epochs = target.budget * total * min_tokens ** (mix.exponent - 1) / mix.norm
        return epochs <= target.max_epochs and mix.entropy <= target.entropy * math.log(
            count
        )

    if count > 1:
        exponent, norm, _ = _find_min_exponent(sources, is_past_target)
    weight = F.pow("tokens", exponent) / norm
    budget = weight * (target.budget * (total or 0))
    return sources.withColumns(
        {"exponent": F.lit(exponent), "weight": weight, "budget": budget}
    )


def _find_min_exponent(sources: DataFrame, predicate: Callable[[Row], bool]) -> Row:
    """Bisect for the lowest exponent that satisfies the monotonic ``predicate``; 1 if none does."""
    low = 0.0
    high = 1.0
    steps = 2**BISECTIONS_PER_PASS
    for _ in range(BISECTION_PASSES):
        step = F.explode(F.sequence(F.lit(0), F.lit(steps))).alias("step")
        exponent = (low + (high - low) * F.col("step") / steps).alias("exponent")
        mass = F.pow("tokens", "exponent")
        entropy = F.log(F.sum(mass)) - F.sum(mass * F.log(mass)) / F.sum(mass)
        grid = (
            sources.select("tokens", step)
            .select("tokens", exponent)
            .groupBy("exponent")
        )
        mixes = sorted(
            grid.agg(F.sum(mass).alias("norm"), entropy.alias("entropy")).collect()
        )
        first_match = bisect.bisect_left(mixes, True, key=predicate)
        if first_match in (0, len(mixes)):
            return mixes[min(first_match, steps)]
        low = mixes[first_match - 1].exponent
        high = mixes[first_match].exponent
    return mixes[first_match]


def _with_sampling_keys(docs: DataFrame, tokens: Column | None, seed: int) -> DataFrame:
    """Nest each row as ``document`` and add a non-null ``source`` and a sampling hash, ``lot``."""
    n_tokens = F.greatest(
        (estimate_token_count() if tokens is None else tokens).cast("bigint"), F.lit(1)
    )
    return docs.select(
        F.struct("*").alias("document"),
        F.to_json(F.struct(F.col("source").cast("string"))).alias("source"),
        n_tokens.alias("n_tokens"),
        F.col("doc_id"),
    ).withColumn("lot", F.xxhash64(F.lit(seed), "doc_id", "n_tokens"))


def _assign_blocks(df: DataFrame) -> DataFrame:
    block_counts = df.groupBy("source").agg(
        F.ceil(F.sqrt(F.count("*"))).alias("n_blocks")
    )
    return lookup_join(df, block_counts, ["source"]).withColumn(
        "block", F.pmod("lot", "n_blocks")
    )


def _token_offset_in_block() -> Column:
    return exclusive_prefix_sum(
        "n_tokens", Window.partitionBy("source", "block").orderBy("lot", "doc_id")
    )


def _block_sort_key(block: Column, seed: int) -> Column:
    """Return a sort key that permutes the blocks of a ``source`` for each ``epoch``."""
    block_hash = F.xxhash64(F.lit(seed), "source", "epoch", block)
    return F.struct(block_hash.alias("shuffled"), block.alias("block"))


def _build_block_schedule(df: DataFrame, target: MixTarget, seed: int) -> DataFrame:
    """Return one row per block and epoch within budget, with its token offset in the source."""
    blocks = materialize_as_parquet(
        df.groupBy("source", "block").agg(F.sum("n_tokens").alias("block_tokens"))
    )
    sources = blocks.groupBy("source").agg(F.sum("block_tokens").alias("tokens"))
    last_epoch = F.floor(F.col("budget") / F.col("tokens")).cast("int")
    window = Window.partitionBy("source", "epoch").orderBy(
        _block_sort_key(F.col("block"), seed)
    )
    start = F.col("epoch") * F.col("tokens") + exclusive_prefix_sum(
        "block_tokens", window
    )
    return (
        lookup_join(blocks, with_source_weights(sources, target), ["source"])
        .withColumn("epoch", F.explode(F.sequence(F.lit(0), last_epoch)))
        .withColumn("block_start", start)
        .filter("block_start < budget")
    )


def _find_source_cutoffs(df: DataFrame, schedule: DataFrame) -> DataFrame:
    """Find each source's last ``epoch`` and ``block``, and its first unsampled ``lot``, if any.

    Duplicate rows share a hash, so ``n_tied`` rows with that ``stop_lot`` may still be sampled.
    """
    visit = F.struct("block_start", "epoch", "block", "budget")
    last = (
        schedule.groupBy("source")
        .agg(F.max(visit).alias("visit"))
        .select("source", "visit.*")
    )
    first_unsampled = F.min(F.when(~F.col("drawn"), F.col("lot")))
    return (
        lookup_join(df, last, ["source", "block"], "inner")
        .withColumn("before", _token_offset_in_block())
        .withColumn("drawn", F.expr(_IS_SAMPLED))
        .withColumn(
            "stop_lot", first_unsampled.over(Window.partitionBy("source", "block"))
        )
        .groupBy("source", "n_blocks", "epoch", "block", "stop_lot")
        .agg(F.expr("count_if(drawn AND lot = stop_lot) AS n_tied"))
    )
