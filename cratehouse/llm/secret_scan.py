"""Incremental secret scanning backed by a ledger of scanned blobs, using only built-in DataFrame functions.

Each version of each path is content-addressed by the SHA-256 of its text. The ledger records which rule versions have
scanned each blob, along with their findings. A scan processes only the (blob, rule version) pairs missing from the
ledger, then joins the findings back to every path that has contained the blob. The ledger stores offsets, never the
secrets themselves.
"""

import hashlib
import json
import uuid
from collections.abc import Sequence
from dataclasses import astuple, dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_except,
    array_join,
    array_position,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    element_at,
    flatten,
    inline,
    inline_outer,
    length,
    lit,
    regexp_extract_all,
    sequence,
    sha2,
    size,
    sort_array,
    split,
    struct,
    transform,
    unhex,
    when,
    xxhash64,
    zip_with,
)

from cratehouse.llm.columns import bind, null_to_empty, unpack_row, pack_row
from cratehouse.llm.scratch import store, materialize_with_sum
from cratehouse.operators.joins import lookup_join
from cratehouse.sources import files

LEDGER_SCHEMA = "blob binary, scanned array<string>, found array<struct<rule: string, start: long, end: long>>"


@dataclass(frozen=True)
class Rule:
    """A secret detection rule that reports the leftmost non-overlapping matches of a Java regex.

    ``pattern`` must never produce an empty match. Matches whose capture ``group`` is shorter than ``min_length``
    characters are dropped. The reported span covers the full match.
    """

    kind: str
    pattern: str
    min_length: int = 1
    group: int = 0

    @property
    def version(self) -> str:
        """An identifier hashed from the rule's fields, so editing a rule rescans all blobs for that rule only."""
        return f"{self.kind}@{hashlib.sha256(json.dumps(astuple(self)).encode()).hexdigest()[:12]}"


# Values assigned to credential-like names, cloud access key IDs, and long hexadecimal strings.
BASE_RULES = (
    Rule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        min_length=6,
        group=2,
    ),
    Rule("access", r"AKIA[A-Z0-9]{16,}"),
    Rule("hex", r"[0-9a-f]{24,}"),
)

# Private key blocks, tokens with a well-known prefix, signed JWTs, and passwords embedded in URLs.
DEFAULT_RULES = (
    *BASE_RULES,
    Rule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----(?:[\w+/=\s]*+-----END [A-Z ]{11,31}-----)?",
    ),
    Rule("prefixed", r"(?:gh[pousr]_|xox[abprs]-|[sr]k_live_)[A-Za-z0-9-]{20,}"),
    Rule("web_token", r"eyJ(?<![\w-]eyJ)[\w-]{8,}+\.[\w-]{8,}+\.[\w-]{8,}"),
    Rule("url_password", r"//(?<=://)[^\s/:@]++:[^\s/@]++@"),
)


@dataclass(frozen=True)
class Ledger:
    """Scan history stored as one Parquet table per scan. Scans without a ``_SUCCESS`` marker are ignored."""

    spark: SparkSession
    folder: str

    def entries(self) -> DataFrame:
        """Return one row per blob and scan, with the rule versions in ``scanned`` and their matches in ``found``."""
        scan_paths = (
            f"{self.folder}/{name}"
            for name in files.list_folder(self.spark, self.folder)
        )
        committed_paths = [
            path for path in scan_paths if files.exists(self.spark, f"{path}/_SUCCESS")
        ]
        return self.spark.read.schema(LEDGER_SCHEMA).parquet(*committed_paths)

    def append(self, entries: DataFrame) -> None:
        """Append the entries of one scan. Earlier scans are never rewritten."""
        files.safe_overwrite_writer(
            entries, f"{self.folder}/scan-{uuid.uuid4().hex}"
        ).save(format="parquet")


def scan_secrets(
    versions: DataFrame, ledger: Ledger, rules: Sequence[Rule] = DEFAULT_RULES
) -> DataFrame:
    """Scan each row's ``text`` for secrets, add a ``findings`` column, and update the ledger.

    Each row is one version of the path ``doc_id``. A path may have any number of rows, and extra columns such as a
    commit or date are passed through. Findings are structs of ``kind``, ``start`` and ``end`` (zero-based,
    end-exclusive code point offsets), ordered by start and then by rule. Null and empty texts have no findings,
    duplicate rows each get their findings, and an existing ``findings`` column is replaced.
    """
    text = null_to_empty("text")
    hashed = versions.select(
        pack_row(),
        unhex(sha2(text, 256)).alias("blob"),
        xxhash64("doc_id").alias("path"),
        text.alias("text"),
    )
    blob_paths = store(hashed.select("blob", "path"))
    pending, n_pending = materialize_with_sum(_pending(blob_paths, ledger, rules))
    if n_pending:
        # Read each blob from only one of its paths to avoid skew from heavily duplicated blobs.
        ledger.append(_scan(hashed.drop("row").join(pending, ["blob", "path"]), rules))

    findings = store(_read_findings(ledger, rules))
    joined = lookup_join(
        hashed.drop("text"),
        findings,
        ["blob"],
        spread_by=["path"],
        keys_like=blob_paths,
    )
    return joined.select(unpack_row(versions, findings=coalesce("findings", array())))


def redact_findings(
    text: Column, findings: Column, placeholder: str = "[REDACTED]"
) -> Column:
    """Replace each finding's span in ``text`` with ``placeholder``, merging overlapping spans."""
    # With starts and ends sorted independently, unredacted text lies exactly between an end and the next start.
    gap_starts = concat(array(lit(0).cast("long")), sort_array(findings["end"]))
    gap_ends = concat(sort_array(findings["start"]), array(length(text).cast("long")))

    def join_gaps(chars: Column) -> Column:
        def extract_gap(start: Column, end: Column) -> Column:
            gap_text = array_join(
                transform(sequence(start, end - 1), lambda i: chars[i]), ""
            )
            return when(start < end, gap_text).when(start == end, "")

        return array_join(zip_with(gap_starts, gap_ends, extract_gap), placeholder)

    return when(size(findings) > 0, bind(split(text, ""), join_gaps)).otherwise(text)


def _pending(blob_paths: DataFrame, ledger: Ledger, rules: Sequence[Rule]) -> DataFrame:
    """Return the blobs that need scanning, each with one of its paths and the pending rule versions in ``scanned``."""
    blobs = blob_paths.groupBy("blob").agg(F.min("path").alias("path"))
    history = (
        ledger.entries()
        .groupBy("blob")
        .agg(flatten(collect_list("scanned")).alias("seen"))
    )
    pending_versions = array_except(
        lit([rule.version for rule in rules]), coalesce("seen", array())
    )
    joined = blobs.join(history, "blob", "left").select(
        "blob", "path", pending_versions.alias("scanned")
    )
    return joined.filter(size("scanned") > 0)


def _scan(blobs: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Scan the pending blobs and return their ledger entries.

    Offsets are cumulative sums of gap and match lengths, which keeps the run time linear.
    """
    matched = blobs.select(
        "blob", "scanned", concat(*map(_match_rule, rules)).alias("matches")
    ).dropDuplicates(["blob"])
    offset_window = Window.partitionBy("blob", "rule").orderBy("number")
    exploded = matched.select("blob", "scanned", inline_outer("matches"))
    exploded = exploded.withColumn(
        "end", F.sum(col("gap") + col("length")).over(offset_window)
    )
    span = struct("rule", (col("end") - col("length")).alias("start"), "end")
    return exploded.groupBy("blob", "scanned").agg(
        collect_list(when(col("passes"), span)).alias("found")
    )


def _match_rule(rule: Rule) -> Column:
    """Return a pending rule's matches, each with its length, preceding gap length and ``min_length`` check result."""
    text = col("text")

    def extract_group(group_index: int) -> Column:
        return regexp_extract_all(text, lit(rule.pattern), group_index)

    def to_match_struct(match: Column, index: Column) -> Column:
        return struct(
            lit(rule.version).alias("rule"),
            index.alias("number"),
            length(match["gap"]).alias("gap"),
            length(match["whole"]).alias("length"),
            (length(match["judged"]) >= rule.min_length).alias("passes"),
        )

    gaps = split(text, rule.pattern)
    parts = arrays_zip(
        gaps.alias("gap"),
        extract_group(0).alias("whole"),
        extract_group(rule.group).alias("judged"),
    )
    matches = F.filter(
        transform(parts, to_match_struct), lambda match: match["length"].isNotNull()
    )
    return when(
        array_contains("scanned", rule.version) & text.rlike(rule.pattern), matches
    ).otherwise(array())


def _read_findings(ledger: Ledger, rules: Sequence[Rule]) -> DataFrame:
    """Read each blob's sorted findings for the current rule versions, omitting blobs without findings."""
    position = array_position(lit([rule.version for rule in rules]), col("rule")).cast(
        "int"
    )
    spans = (
        ledger.entries()
        .select("blob", inline("found"))
        .withColumn("place", position)
        .filter(col("place") > 0)
    )
    kinds = lit([rule.kind for rule in rules])

    def to_finding(span: Column) -> Column:
        kind = element_at(kinds, span["place"])
        return struct(
            kind.alias("kind"), span["start"].alias("start"), span["end"].alias("end")
        )

    sorted_spans = sort_array(collect_set(struct("start", "place", "end")))
    return spans.groupBy("blob").agg(
        transform(sorted_spans, to_finding).alias("findings")
    )
