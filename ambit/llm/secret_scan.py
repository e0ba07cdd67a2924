"""Scan all versions of all files for secrets, once per distinct blob. No Python runs in tasks.

A ledger records which blobs were scanned with which rule versions, and where secrets were found. It
stores only offsets, never the secrets. Later runs are incremental: new blobs are scanned with all
rules, and known blobs only with new or changed rules.

Pending blobs are identified by content hash alone. One copy of each is then scanned directly from
its Parquet file. Only texts from other sources need a shuffle for deduplication.
"""

import hashlib
import json
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ambit.llm.marks import iter_marked_batches, row_location
from ambit.runtime import materialize_as_parquet
from ambit.sources.store import TableStore, TableSpec


class Rule(NamedTuple):
    """A Java regex, matched left to right without overlap. It must not match the empty string.

    The secret is capture group ``group``, which must end where the match ends. A match whose secret
    is shorter than ``min_length`` is dropped. A finding spans the secret or, with ``whole_match``,
    the entire match, including any prefix such as the variable name.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1
    whole_match: bool = False

    @property
    def version(self) -> str:
        """A hash of the rule's settings, which changes whenever the rule does."""
        # Omit whole_match when it is off, so ledgers that predate the option stay valid.
        settings = self if self.whole_match else self[:-1]
        return hashlib.sha256(json.dumps(settings).encode()).hexdigest()[:16]


# Assignments to credential-like names, cloud access key ids, and long hexadecimal strings.
BASE_RULES = (
    Rule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=12,
        whole_match=True,
    ),
    Rule("access", r"AKIA[A-Z0-9]{14,}"),
    Rule("hex", r"[0-9a-f]{16,}"),
)
# The base rules plus PEM private keys, JSON web tokens and passwords inside URLs.
DEFAULT_RULES = (
    *BASE_RULES,
    Rule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----(?:\s{1,9}[A-Za-z0-9+/=]{16,})*+",
    ),
    Rule("web_token", r"eyJ(?<![\w-]eyJ)[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{8,}"),
    Rule("url_password", r"://[^\s:/@]++:([^\s/@]++)(?=@)", group=1, min_length=4),
)

SCANNED = TableSpec("scanned", "blob binary, rule_versions array<string>")
FINDINGS = TableSpec(
    "findings", "blob binary, rule_version string, start bigint, end bigint"
)


def scan_secrets(
    versions: DataFrame, ledger: TableStore, rules: Sequence[Rule] = DEFAULT_RULES
) -> DataFrame:
    """Find the secrets in the ``text`` of every row and update the ledger.

    Returns one row per input row, including duplicates: its other columns, such as path and
    revision, in the struct ``origin`` to avoid name collisions; the SHA-256 of its text as
    ``blob``; and ``findings``, each with ``kind``, ``start`` and ``end`` in code points (end
    exclusive), ordered by start and then by rule. Texts are scanned in full, and null is treated as
    empty. Empty input returns no rows. Large tables are committed in batches of files, so an
    interrupted run loses only the batch in progress.
    """
    if not rules or len({rule.kind for rule in rules}) < len(rules):
        raise ValueError("give at least one rule, and a kind of its own to each")
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    blob_hash = F.unhex(F.sha2(text, 256)).alias("blob")
    origin_cols = [
        f"`{name.replace('`', '``')}`" for name in versions.drop("text").columns
    ]
    origin = F.struct(*origin_cols) if origin_cols else F.lit(None).cast("string")
    location = row_location(versions)
    blob_refs = versions.select(
        origin.alias("origin"), blob_hash, F.lit(location).alias("place")
    )
    blob_refs = materialize_as_parquet(blob_refs)

    pending = materialize_as_parquet(_find_unscanned_blobs(blob_refs, ledger, rules))
    if location is None:
        texts = versions.select(blob_hash, text.alias("text")).dropDuplicates(["blob"])
        batches = (
            []
            if pending.isEmpty()
            else [(texts.join(pending.hint("merge"), "blob"), pending)]
        )
    else:
        texts = versions.select(text.alias("text"), location)
        batches = iter_marked_batches(texts, pending, "rule_versions")
    for batch_texts, batch_blobs in batches:
        with ledger.batch() as write:
            write(
                FINDINGS,
                _scan(batch_texts.withColumn("blob", blob_hash), batch_blobs, rules),
            )
            write(SCANNED, batch_blobs)

    # Both sides are materialized, which lets AQE split partitions skewed by a frequent blob.
    findings = materialize_as_parquet(_findings_per_blob(ledger, rules))
    return blob_refs.join(findings.hint("merge"), "blob", "left").select(
        "origin",
        F.lower(F.hex("blob")).alias("blob"),
        F.coalesce("findings", F.array()).alias("findings"),
    )


def _rule_versions(rules: Sequence[Rule]) -> Column:
    return F.array(*(F.lit(rule.version) for rule in rules))


def _find_unscanned_blobs(
    blob_refs: DataFrame, ledger: TableStore, rules: Sequence[Rule]
) -> DataFrame:
    """Return pending blobs with their missing ``rule_versions`` and one location (``place``)."""
    scanned_versions = F.flatten(F.collect_list("rule_versions")).alias("seen")
    history = ledger.read(SCANNED).groupBy("blob").agg(scanned_versions)
    missing_versions = F.array_except(
        _rule_versions(rules), F.coalesce("seen", F.array())
    )
    blobs = blob_refs.groupBy("blob").agg(F.min("place").alias("place"))
    status_df = blobs.join(history, "blob", "left").withColumn(
        "rule_versions", missing_versions
    )
    return status_df.drop("seen").filter("size(rule_versions) > 0")


def _match_spans(rule: Rule) -> Column:
    """Return each match's span length and its end offset relative to the previous match's end."""
    pattern = F.lit(rule.pattern)
    matches = F.arrays_zip(
        F.split("text", pattern).alias("gap"),
        F.regexp_extract_all("text", pattern, 0).alias("match"),
        F.regexp_extract_all("text", pattern, rule.group).alias("secret"),
    )

    def to_span(match: Column, index: Column) -> Column:
        length = F.length(match["match" if rule.whole_match else "secret"])
        return F.struct(
            F.lit(rule.version).alias("rule_version"),
            index.alias("number"),
            (F.length(match["gap"]) + F.length(match["match"])).alias("advance"),
            F.when(F.length(match["secret"]) >= rule.min_length, length).alias(
                "length"
            ),
        )

    needs_scan = F.array_contains("rule_versions", rule.version) & F.regexp_like(
        "text", pattern
    )
    return F.when(needs_scan, F.transform(matches, to_span)).otherwise(F.array())


def _scan(texts: DataFrame, pending: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return distinct findings for the ``pending`` scans, even if texts share a location."""
    window = Window.partitionBy("blob", "rule_version").orderBy("number")
    return (
        texts.select("blob", F.inline(F.concat(*map(_match_spans, rules))))
        .join(pending.select("blob", "rule_versions").hint("merge"), "blob")
        .filter(F.array_contains("rule_versions", F.col("rule_version")))
        .drop("rule_versions")
        .distinct()
        .withColumn("end", F.sum("advance").over(window))
        .filter(F.isnotnull("length"))
        .withColumn("start", F.col("end") - F.col("length"))
    )


def _findings_per_blob(ledger: TableStore, rules: Sequence[Rule]) -> DataFrame:
    """Aggregate the current rules' findings by blob, excluding those of retired rule versions."""
    kinds = F.array(*(F.lit(rule.kind) for rule in rules))
    rule_position = F.array_position(_rule_versions(rules), F.col("rule_version")).cast(
        "int"
    )
    sorted_spans = F.sort_array(F.collect_list(F.struct("start", "place", "end")))

    def to_finding(span: Column) -> Column:
        kind = F.element_at(kinds, span["place"]).alias("kind")
        return F.struct(kind, span["start"].alias("start"), span["end"].alias("end"))

    current_df = (
        ledger.read(FINDINGS).withColumn("place", rule_position).filter("place > 0")
    )
    return current_df.groupBy("blob").agg(
        F.transform(sorted_spans, to_finding).alias("findings")
    )
