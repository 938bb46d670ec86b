"""Incremental secret scanning over every version of every text, using only built-in Spark functions.

Texts are content-addressed: each is a blob identified by its SHA-256. A ledger records which rule versions have
scanned each blob and what they found. A run scans only the (blob, rule version) pairs missing from the ledger, so
unchanged, copied or moved texts are never rescanned, and changing a rule rescans the history with that rule only.
Findings are then joined back to every row with the same blob. The ledger stores offsets, never the secrets themselves.
"""

import hashlib
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_except,
    array_join,
    array_position,
    arrays_zip,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    concat_ws,
    element_at,
    flatten,
    inline,
    isnotnull,
    length,
    lit,
    posexplode_outer,
    regexp_extract_all,
    sha2,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from thinfile.errors import InvalidInputError
from thinfile.llm.frames import scratch_tables
from thinfile.operators.joins import fits_broadcast, skew_aware_join
from thinfile.session import checkpoint
from thinfile.sources.store import Store

LEDGER_TABLE = "scanned_blobs"


@dataclass(frozen=True)
class SecretRule:
    """A Java regex whose first capture group is the secret. That group must be non-empty and end the match.

    Matches are leftmost and non-overlapping. Those whose secret is shorter than ``min_chars`` are filtered out after
    matching. A finding spans only the secret, or the entire match if ``whole_match`` is set.
    """

    kind: str
    pattern: str
    min_chars: int = 1
    whole_match: bool = False

    @property
    def version(self) -> str:
        """The rule's identifier in the ledger. It changes with any setting that could affect the findings."""
        extent = " whole" if self.whole_match else ""
        return f"{self.kind}@{hashlib.sha256(f'{self.min_chars}{extent}:{self.pattern}'.encode()).hexdigest()[:12]}"


_ASSIGNMENT_PATTERN = r"""(?i)(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""

# Assignments to credential-like names, AWS access key IDs and long hex strings.
BASE_RULES = (
    SecretRule("assign", _ASSIGNMENT_PATTERN, 6, whole_match=True),
    SecretRule("access", r"(AKIA[A-Z0-9]{16,})"),
    SecretRule("hex", r"([0-9a-f]{24,})"),
)

# The base rules plus PEM private key bodies, JSON Web Tokens, bearer tokens and passwords in URLs.
RULES = (
    *BASE_RULES,
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----\s++([A-Za-z0-9+/=\s]*[A-Za-z0-9+/=])",
        32,
    ),
    SecretRule("web_token", r"(eyJ(?<![\w-]eyJ)[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]*+)"),
    SecretRule("bearer", r"Bearer\x20++([A-Za-z0-9._~+/-]++=*+)", 20),
    SecretRule("url_password", r"://[^\s:/@]++:([^\s/@]++)(?=@)"),
)


def blob_hash() -> Column:
    """Return the ``blob`` column: the SHA-256 of ``text`` in lowercase hex. Null is treated as an empty string."""
    return sha2(coalesce("text", lit("")), 256).alias("blob")


def _match_spans(rule: SecretRule) -> Column:
    """Return each match of a pending rule as its span ``length`` and its ``step`` from the previous match's end."""
    pattern = lit(rule.pattern)
    matches = arrays_zip(
        split("text", pattern).alias("gap"),
        regexp_extract_all("text", pattern, 0).alias("match"),
        regexp_extract_all("text", pattern, 1).alias("secret"),
    )

    def to_span(match: Column) -> Column:
        span = match["match" if rule.whole_match else "secret"]
        return struct(
            lit(rule.version).alias("rule"),
            (length(match["gap"]) + length(match["match"])).alias("step"),
            when(length(match["secret"]) >= rule.min_chars, length(span)).alias(
                "length"
            ),
        )

    should_extract = array_contains("rules", rule.version) & col("text").rlike(
        rule.pattern
    )
    return when(should_extract, transform(matches, to_span)).otherwise(array())


def scan_blobs(blobs: DataFrame, rules: Sequence[SecretRule]) -> DataFrame:
    """Build ledger rows by scanning distinct rows of ``blob``, ``text`` and ``rules`` (the rule versions to apply).

    Spark's regex functions do not return match offsets, so these are computed as running sums over a text's matches.
    """
    all_spans = concat(*map(_match_spans, rules))
    matches = blobs.select(
        "blob", "rules", posexplode_outer(all_spans).alias("number", "match")
    )
    window = (
        Window.partitionBy("blob", "match.rule")
        .orderBy("number")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    with_offsets = matches.select(
        "blob", "rules", "match.*", F.sum("match.step").over(window).alias("end")
    )
    finding = when(
        isnotnull("length"),
        struct("rule", (col("end") - col("length")).alias("start"), "end"),
    )
    return with_offsets.groupBy("blob", "rules").agg(
        collect_list(finding).alias("findings")
    )


def _prefilter_by_blob(df: DataFrame, blobs: DataFrame) -> DataFrame:
    """Semi-join ``df`` to the materialized ``blobs`` if they fit in a broadcast, to avoid shuffling unneeded rows.

    Otherwise ``df`` is returned unfiltered, so the result may be a superset of the matching rows.
    """
    return (
        df.join(broadcast(blobs.select("blob")), "blob", "left_semi")
        if fits_broadcast(blobs)
        else df
    )


def _find_unscanned_blobs(
    blobs: DataFrame, ledger: Store, rules: Sequence[SecretRule]
) -> DataFrame:
    """Return each distinct ``blob`` that still needs scanning, with its pending rule versions in ``rules``."""
    rule_versions = lit([rule.version for rule in rules])
    if not ledger.holds(LEDGER_TABLE):
        return blobs.distinct().withColumn("rules", rule_versions)
    entries = _prefilter_by_blob(ledger.read(LEDGER_TABLE), blobs)
    scanned = entries.groupBy("blob").agg(flatten(collect_list("rules")).alias("seen"))
    pending_rules = coalesce(array_except(rule_versions, "seen"), rule_versions).alias(
        "rules"
    )
    return (
        blobs.distinct()
        .join(scanned, "blob", "left")
        .select("blob", pending_rules)
        .where(size("rules") > 0)
    )


def _fetch_pending_texts(versions: DataFrame, pending: DataFrame) -> DataFrame:
    """Join the materialized ``pending`` blobs to their text."""
    texts = _prefilter_by_blob(versions.select(blob_hash(), "text"), pending)
    return texts.dropDuplicates(["blob"]).join(pending.hint("merge"), "blob")


def _get_current_findings(entries: DataFrame, rules: Sequence[SecretRule]) -> DataFrame:
    """Return the sorted ``findings`` of each ``blob`` that has any under the current versions of ``rules``."""
    rule_no = array_position(lit([rule.version for rule in rules]), col("rule")).cast(
        "int"
    )
    exploded = entries.select("blob", inline("findings")).withColumn("rule_no", rule_no)
    ordered = sort_array(collect_set(struct("start", "rule_no", "end")))
    kinds = [rule.kind for rule in rules]

    def to_finding(span: Column) -> Column:
        kind = element_at(lit(kinds), span["rule_no"])
        return struct(
            kind.alias("kind"), span["start"].alias("start"), span["end"].alias("end")
        )

    return (
        exploded.where(col("rule_no") > 0)
        .groupBy("blob")
        .agg(transform(ordered, to_finding).alias("findings"))
    )


def scan_secrets(
    versions: DataFrame,
    ledger_path: str | None = None,
    rules: Sequence[SecretRule] = RULES,
) -> DataFrame:
    """Scan ``versions`` for secrets, returning every row with ``text`` replaced by ``blob`` and ``findings``.

    The other columns identify the text's location, such as a path and a commit. Each finding has its rule's ``kind``,
    a ``start`` and an exclusive ``end``, as 0-based code point offsets. Findings are sorted by start, then rule order.
    New scan results are appended atomically to ``scanned_blobs`` in the ``ledger_path`` directory. If no path is given,
    the run creates a new ledger in the shared working directory.

    Texts are never truncated, and null text is treated as empty. Duplicate rows and rows with nulls are preserved, and
    empty input produces empty output. Existing ``blob`` and ``findings`` columns are overwritten.
    """
    if not rules or len({rule.kind for rule in rules}) < len(rules):
        raise InvalidInputError("Give at least one rule, and each a kind of its own")
    ledger = Store(versions.sparkSession, ledger_path)
    metadata = versions.drop("text", "blob", "findings")
    location = struct(
        *(col(f"`{name.replace('`', '``')}`") for name in metadata.columns)
    ).alias("place")
    locations = checkpoint(versions.select(location, blob_hash()))
    with scratch_tables(versions.sparkSession) as materialize:
        pending = materialize(
            _find_unscanned_blobs(locations.select("blob"), ledger, rules)
        )
        if not (pending.isEmpty() and ledger.holds(LEDGER_TABLE)):
            ledger.append(
                LEDGER_TABLE, scan_blobs(_fetch_pending_texts(versions, pending), rules)
            )
    findings = _get_current_findings(
        _prefilter_by_blob(ledger.read(LEDGER_TABLE), locations), rules
    )
    joined = skew_aware_join(locations, findings, "blob", "left")
    return joined.select(
        "place.*", "blob", coalesce("findings", array()).alias("findings")
    )


def format_findings(findings: Column) -> Column:
    """Format findings as a string such as ``assign:3:49,hex:9:49``."""
    return array_join(
        transform(findings, lambda x: concat_ws(":", x["kind"], x["start"], x["end"])),
        ",",
    )
