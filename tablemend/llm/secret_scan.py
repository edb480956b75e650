"""Incremental secret scanning of every version of every file, backed by a ledger of previous scans.

The text of a file version is a *blob*, identified by its SHA-256. The ledger is an append-only Parquet directory; each
row records which rule versions were run on a blob and where they matched. A scan processes only the (blob, rule
version) pairs missing from the ledger, then joins each blob's findings back to every path. As a result, duplicates are
scanned once, an unchanged history is not rescanned, and changing a rule reruns only that rule. The ledger stores
offsets, never the secrets themselves.
"""

import hashlib
import math
import re
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import astuple, dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablemend.llm.batches import valid_text, with_output
from tablemend.operators.joins import flag_possible_matches, lookup, sparse_lookup
from tablemend.operators.names import unique_column_name
from tablemend.sources.folders import list_names
from tablemend.sources.scratch import materialize, new_scratch_path

LEDGER_SCHEMA = "blob binary, versions array<string>, findings array<struct<version: string, start: bigint, end: bigint>>"
SPANS_SCHEMA = "array<struct<kind: string, start: bigint, end: bigint>>"
_FINDING_TYPE = pa.struct(
    {"version": pa.string(), "start": pa.int64(), "end": pa.int64()}
)


@dataclass(frozen=True)
class SecretRule:
    """A detection rule: leftmost non-overlapping regex matches whose value meets the length and entropy thresholds.

    The value is the capture group ``group``; its entropy is in bits per character. Patterns must be valid in both
    Python and RE2, and use ASCII character classes and case folding.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1
    min_entropy: float = 0.0

    @property
    def version(self) -> str:
        """An identifier that changes whenever the rule definition changes."""
        return f"{self.kind}@{hashlib.sha256(repr(astuple(self)).encode()).hexdigest()[:12]}"

    def spans(self, text: str) -> Iterator[tuple[int, int]]:
        for match in re.finditer(self.pattern, text, re.ASCII):
            value = match[self.group] or ""
            if len(value) >= self.min_length and _entropy(value) >= self.min_entropy:
                yield match.span()


def _entropy(value: str) -> float:
    return sum(
        count / len(value) * math.log2(len(value) / count)
        for count in Counter(value).values()
    )


# Credential assignments, cloud access key IDs and long hexadecimal strings.
BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=12,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{14,}"),
    SecretRule("hex", r"[0-9a-f]{16,}"),
)

# Widely used credential formats.
RULES = (
    *BASE_RULES,
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----[A-Za-z0-9+/=\r\n]*(?:-----END [A-Z ]{1,32}-----)?",
    ),
    SecretRule("web_token", r"\beyJ[\w-]{8,500}\.eyJ[\w-]{8,}\.[\w-]*"),
    SecretRule(
        "vendor_token",
        r"\b(?:gh[pousr]_|glpat-|xox[abprs]-|[rs]k_live_|AIza)[\w-]{20,}",
        min_entropy=3.0,
    ),
    SecretRule(
        "bearer", r"(?i)\bbearer\x20+([\w+/.=~-]{20,})", group=1, min_entropy=3.5
    ),
    SecretRule(
        "url_password", r"://[^\s/:@]{1,256}:([^\s/@]{1,256})@", group=1, min_length=4
    ),
)


def _texts(values: Iterable[str]) -> Column:
    return F.lit(list(values)).cast("array<string>")


def _blob(text: str) -> Column:
    return F.unhex(F.sha2(F.coalesce(text, F.lit("")), 256))


def read_ledger(spark: SparkSession, ledger: str) -> DataFrame:
    """Read the ledger, returning an empty DataFrame if it does not exist yet."""
    return spark.read.schema(LEDGER_SCHEMA).parquet(
        *[ledger] if list_names(spark, ledger) else []
    )


def _scan_batches(
    rules: Sequence[SecretRule], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        findings = [[] for _ in range(len(batch))]
        pending_versions = batch["versions"].flatten()
        parent_indices = pc.list_parent_indices(batch["versions"])
        for rule in rules:
            version = rule.version
            row_indices = parent_indices.filter(pc.equal(pending_versions, version))
            texts = (
                batch["text"]
                if len(row_indices) == len(batch)
                else batch["text"].take(row_indices)
            )
            # Prefilter with RE2, which cheaply eliminates most texts but does not return all match offsets.
            for row_index in np.asarray(
                row_indices.filter(pc.match_substring_regex(texts, rule.pattern))
            ):
                findings[row_index] += [
                    (version, *span)
                    for span in rule.spans(batch["text"][row_index].as_py())
                ]
        findings_array = pa.array(findings, pa.list_(_FINDING_TYPE))
        yield pa.record_batch(
            {
                "blob": batch["blob"],
                "versions": batch["versions"],
                "findings": findings_array,
            }
        )


def _find_missing_rule_versions(
    df: DataFrame, ledger: str, rules: Sequence[SecretRule]
) -> DataFrame:
    """Return each blob's unscanned rule ``versions``, row count (``copies``) and smallest key hash (``place``)."""
    current_versions = _texts(rule.version for rule in rules)
    scanned = read_ledger(df.sparkSession, ledger).select(
        "blob", F.array_intersect("versions", current_versions).alias("seen")
    )
    missing_versions = F.array_except(
        current_versions, F.flatten(F.collect_set("seen"))
    ).alias("versions")
    by_blob = (
        df.select("blob", "place")
        .unionByName(scanned, allowMissingColumns=True)
        .groupBy("blob")
    )
    return by_blob.agg(
        missing_versions,
        F.count("place").alias("copies"),
        F.min("place").alias("place"),
    ).filter("copies > 0")


def find_unscanned_blobs(
    history: DataFrame,
    ledger: str,
    rules: Sequence[SecretRule] = RULES,
    keys: Sequence[str] = ("doc_id",),
    text: str = "text",
) -> tuple[DataFrame, int]:
    """Return the rows to scan (``blob``, missing rule ``versions``, ``text``) and the number of pending blobs.

    Most blobs are missing the same versions: all on the first scan, one after a rule change, none on a routine run.
    Their texts are not shuffled. For every other blob, and for new blobs with duplicates, a join fetches a single text.
    """
    hashed = history.select(
        _blob(text).alias("blob"),
        F.xxhash64(*keys).alias("place"),
        valid_text(text).alias("text"),
    )
    blobs = materialize(_find_missing_rule_versions(hashed, ledger, rules))
    is_pending = F.size("versions") > 0
    version_counts = blobs.groupBy("versions").count()
    most_common, n_pending = version_counts.agg(
        F.max_by("versions", "count"), F.sum(F.when(is_pending, F.col("count")))
    ).first()

    def fetch_texts(requested: DataFrame) -> DataFrame:
        requested = materialize(
            requested.filter(is_pending).select("blob", "place", "versions")
        )
        candidates = flag_possible_matches(
            hashed, requested, "place", "possible"
        ).filter("possible")
        return candidates.join(requested, ["blob", "place"]).select(
            "blob", "versions", "text"
        )

    if not most_common:
        return fetch_texts(blobs), n_pending or 0
    common_versions = _texts(most_common)
    exceptions = materialize(
        blobs.filter(
            (F.col("versions") != common_versions) | (F.col("copies") > 1)
        ).select("blob")
    )
    # The flag has a few false positives, but they are the same in both branches of the union.
    flag_exceptions = partial(
        flag_possible_matches, other=exceptions, on="blob", flag="exceptional"
    )
    unshuffled = (
        flag_exceptions(hashed)
        .filter("NOT exceptional")
        .select("blob", common_versions.alias("versions"), "text")
    )
    return (
        unshuffled.union(fetch_texts(flag_exceptions(blobs).filter("exceptional"))),
        n_pending,
    )


def update_ledger(
    history: DataFrame,
    ledger: str,
    rules: Sequence[SecretRule] = RULES,
    keys: Sequence[str] = ("doc_id",),
    text: str = "text",
) -> int:
    """Scan the (blob, rule version) pairs missing from the ledger, append the results and return the blob count.

    ``keys`` identify the rows of ``history``, e.g. path and revision. They select one representative row per blob, so
    heavily duplicated blobs do not cause task skew. Each ledger row is self-contained: an interrupted run leaves a
    valid ledger, and the next run resumes from it.
    """
    rules = list(dict.fromkeys(rules))
    unscanned, n_pending = find_unscanned_blobs(history, ledger, rules, keys, text)
    if n_pending:
        unscanned.mapInArrow(partial(_scan_batches, rules), LEDGER_SCHEMA).write.mode(
            "append"
        ).parquet(ledger)
    return n_pending


def _with_findings(
    history: DataFrame,
    ledger: str | None,
    rules: Sequence[SecretRule],
    keys: Sequence[str],
    text: str,
    output: str,
    join_fn,
) -> DataFrame:
    spark, rules = history.sparkSession, list(dict.fromkeys(rules))
    ledger = ledger or new_scratch_path(spark, "ledger")
    update_ledger(history, ledger, rules, keys, text)

    versions = _texts(rule.version for rule in rules)
    kinds = _texts(rule.kind for rule in rules)
    findings = read_ledger(spark, ledger).select("blob", F.inline("findings"))
    findings = findings.withColumn(
        "rule", F.array_position(versions, F.col("version")) - 1
    ).filter("rule >= 0")
    sorted_spans = F.sort_array(F.collect_set(F.struct("start", "rule", "end")))
    spans = F.transform(
        sorted_spans, lambda span: F.struct(kinds[span.rule], span.start, span.end)
    ).cast(SPANS_SCHEMA)
    blob_col = unique_column_name("blob", history)
    spans_col = unique_column_name("spans", history)
    spans_by_blob = materialize(
        findings.groupBy(F.col("blob").alias(blob_col)).agg(spans.alias(spans_col))
    )
    joined = join_fn(history.withColumn(blob_col, _blob(text)), spans_by_blob, blob_col)
    return with_output(joined, output, F.coalesce(spans_col, F.array())).drop(
        blob_col, spans_col
    )


def find_secrets(
    history: DataFrame,
    ledger: str | None = None,
    rules: Sequence[SecretRule] = RULES,
    keys: Sequence[str] = ("doc_id",),
    text: str = "text",
    output: str = "secrets",
) -> DataFrame:
    """Update the ledger and add a column listing the (kind, start, end) spans found in each row's full text.

    Spans cover entire matches, in code points with an exclusive end. They are sorted by start, then by rule, and spans
    from different rules may overlap. Null and empty texts share one blob and get an empty list, like any text without
    secrets. Null and duplicate keys are allowed; rows with the same keys and text may be scanned twice, but each finding
    is reported once. Findings from other rule versions are ignored. If ``ledger`` is omitted, a new one is created in
    the checkpoint directory. Empty input gives empty output. An existing ``output`` column becomes ``input_<output>``.
    """
    return _with_findings(history, ledger, rules, keys, text, output, lookup)


def _redact_spans(text: str, spans: list[dict], placeholder: str) -> str:
    """Replace each group of overlapping spans with ``placeholder``. The spans must be sorted by start."""
    segments, cursor = [], 0
    for span in spans:
        if span["start"] >= cursor:
            segments.append(text[cursor : span["start"]])
        cursor = max(cursor, span["end"])
    return placeholder.join([*segments, text[cursor:]])


def redact_secrets(
    history: DataFrame,
    placeholder: str = "[REDACTED]",
    ledger: str | None = None,
    rules: Sequence[SecretRule] = RULES,
    keys: Sequence[str] = ("doc_id",),
    text: str = "text",
    length: str | None = None,
) -> DataFrame:
    """Replace everything ``find_secrets`` detects with ``placeholder`` and update the ``length`` column of changed rows.

    No rows are dropped. Rows without secrets, including those with null or empty text, are unchanged.
    """

    def redact_batch(texts: pa.Array, spans: pa.Array) -> pa.Array:
        rows = zip(texts.to_pylist(), spans.to_pylist())
        return pa.array(
            [
                row_text and _redact_spans(row_text, row_spans, placeholder)
                for row_text, row_spans in rows
            ],
            pa.string(),
        )

    spans_col = unique_column_name("secrets", history)
    scanned = _with_findings(
        history, ledger, rules, keys, text, spans_col, sparse_lookup
    )
    has_secrets = F.size(spans_col) > 0
    redacted_text = F.arrow_udf(redact_batch, "string")(
        F.when(has_secrets, valid_text(text)), spans_col
    )
    redacted = scanned.withColumn(text, F.coalesce(redacted_text, text))
    if length in history.columns:
        new_length = F.length(text).cast(history.schema[length].dataType)
        redacted = redacted.withColumn(
            length, F.when(has_secrets, new_length).otherwise(F.col(length))
        )
    return redacted.drop(spans_col)
