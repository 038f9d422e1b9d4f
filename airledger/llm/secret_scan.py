"""Secret scanning over every historical version of a text, paying for each distinct content once.

Versions are addressed by the digest of their content. A ledger remembers which digests were scanned
under which version of the rules, and what was found. A run scans only the digests that the ledger
lacks for the current rules, appends them, and joins the findings back to every id that holds them.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.errors import AnalysisException

from airledger.llm.common import id_and_text

#: Changes whenever a pattern below does, so that known content is scanned again.
RULES_VERSION = "2"

#: Kinds that every scan reports, in the order that breaks ties at one start.
BASE_KINDS = ("assign", "access", "hex")
_ASSIGN = re.compile(
    r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
)
_WHOLE = (
    ("access", re.compile(r"AKIA[A-Z0-9]{14,}")),
    ("hex", re.compile(r"[0-9a-f]{16,}")),
    ("private_key", re.compile(r"-----BEGIN [A-Z ]*PRIVATE KEY-----[A-Za-z0-9+/=\s]+-----END [A-Z ]*PRIVATE KEY-----")),
    ("web_token", re.compile(r"(?<![A-Za-z0-9_-])eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}")),
    ("url_login", re.compile(r"(?a)\b[a-z][a-z0-9+.-]{1,15}://[^\s:/@]{1,100}:[^\s:/@]{3,100}@")),
)
KINDS = (*BASE_KINDS, *(kind for kind, _ in _WHOLE if kind not in BASE_KINDS))

FINDINGS = "digest string, n_assign long, n_access long, n_hex long, base_sha256 string, spans string"


def find_secrets(text: str) -> list[tuple[int, int, str]]:
    """Spans (start, kind's place in KINDS, end) in code points, by start, then kind."""
    spans = [(m.start(), 0, m.end()) for m in _ASSIGN.finditer(text) if len(m[2]) >= 12]
    for kind, pattern in _WHOLE:
        place = KINDS.index(kind)
        spans += [(m.start(), place, m.end()) for m in pattern.finditer(text)]
    return sorted(spans)


def _joined(spans: list[tuple[int, int, int]]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in spans)


def _scanned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for digest, text in zip(batch.column("digest").to_pylist(), batch.column("text")):
            spans = find_secrets(text.as_py())
            base = [s for s in spans if s[1] < len(BASE_KINDS)]
            counts = [sum(s[1] == k for s in base) for k in range(len(BASE_KINDS))]
            rows.append((digest, *counts, hashlib.sha256(_joined(base).encode()).hexdigest(), _joined(spans)))
        names = [part.split()[0] for part in FINDINGS.split(", ")]
        kinds = [pa.string(), pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.string()]
        columns = zip(*rows) if rows else [[]] * len(names)
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds)], names)


def read_ledger(spark: SparkSession, path: str) -> DataFrame:
    """The ledger's rows; none where it was never written."""
    schema = f"{FINDINGS}, rules_version string"
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def scan_unseen(versions: DataFrame, ledger_path: str, rules_version: str = RULES_VERSION) -> None:
    """Scans the contents that the ledger lacks under these rules, and appends what it finds."""
    spark = versions.sparkSession
    known = read_ledger(spark, ledger_path).where(F.col("rules_version") == rules_version)
    holders = versions.groupBy("digest").agg(F.min("doc_id").alias("doc_id"), F.count(F.lit(1)).alias("versions"))
    unseen = holders.join(known, "digest", "left_anti")
    texts = versions.alias("v").join(
        unseen.alias("u"), F.expr("v.doc_id <=> u.doc_id AND v.digest = u.digest"), "left_semi"
    )
    found = texts.select("digest", "text").mapInArrow(_scanned, FINDINGS)
    found.withColumn("rules_version", F.lit(rules_version)).write.mode("append").parquet(ledger_path)


def secrets_by_document(
    docs: DataFrame,
    ledger_path: str,
    id_column: str = "doc_id",
    text_column: str = "text",
    rules_version: str = RULES_VERSION,
) -> DataFrame:
    """The secrets of every row's whole text, scanning only contents new to the ledger.

    Returns one row per input row: ``doc_id``, the count of each base kind, ``base_sha256`` (digest
    of the base spans) and ``spans`` (all spans as ``kind:start:end``, comma-joined). A null text is
    empty and holds none. Rows with equal texts share one scan.
    """
    rows = id_and_text(docs, id_column, text_column)
    versions = rows.withColumn("digest", F.sha2("text", 256))
    scan_unseen(versions, ledger_path, rules_version)
    found = (
        read_ledger(docs.sparkSession, ledger_path)
        .where(F.col("rules_version") == rules_version)
        .dropDuplicates(["digest"])
        .drop("rules_version")
    )
    return versions.select("doc_id", "digest").join(found, "digest").drop("digest")
