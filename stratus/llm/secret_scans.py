"""Secrets in every version of every text, each distinct content scanned once per rule.

Most versions of a file, and most copies of a document, have been seen before.
So contents are addressed by their SHA-256, and a ledger on shared storage
records which content was scanned by which version of which rule, and what it
found. A run scans only the pairs that the ledger lacks, then joins the findings
to every row with that content. A changed rule gets a new version and is run
again; all others are not.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stratus.operators.joins import join_dimension, sized_broadcast
from stratus.session import materialise, run_folder


@dataclass(frozen=True)
class Rule:
    """Matches of ``pattern`` whose ``group`` has ``least`` characters or more are secrets."""

    name: str
    version: int
    pattern: str
    least: int = 0
    group: int = 0
    any_case: bool = False

    @property
    def key(self) -> str:
        return f"{self.name}@{self.version}"

    def compile(self) -> re.Pattern:
        return re.compile(self.pattern, re.ASCII | (re.IGNORECASE if self.any_case else 0))


#: Values assigned to telling names, cloud access keys, and long hexadecimal strings.
BASE_RULES = (
    Rule("assign", 1, r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
         least=12, group=2, any_case=True),
    Rule("access", 1, "AKIA[A-Z0-9]+", least=18),
    Rule("hex", 1, "[0-9a-f]+", least=16),
)
#: Besides those, whole private keys in PEM form.
RULES = (*BASE_RULES, Rule(
    "private_key", 1,
    r"-----BEGIN [A-Z ]*PRIVATE KEY-----[A-Za-z0-9+/=\s]+-----END [A-Z ]*PRIVATE KEY-----"))

SPANS = T.ArrayType(T.StructType([
    T.StructField("start", T.IntegerType()), T.StructField("end", T.IntegerType())]))
SCANS = T.ArrayType(T.StructType([
    T.StructField("rule", T.StringType()), T.StructField("spans", SPANS)]))
LEDGER = T.StructType([
    T.StructField("blob", T.StringType()), *SCANS.elementType.fields])


def content_address(text: Column) -> Column:
    """SHA-256 of a text; null counts as empty."""
    return F.sha2(F.coalesce(text, F.lit("")), 256)


def find_spans(rule: Rule, pattern: re.Pattern, text: str) -> list[dict]:
    """Non-overlapping matches from left to right, in characters, without those too short."""
    return [
        {"start": found.start(), "end": found.end()} for found in pattern.finditer(text)
        if found.end(rule.group) - found.start(rule.group) >= rule.least]


def _scanner(rules: Sequence[Rule]):
    """A function of (text, keys of the rules to run) that returns each rule's spans."""
    by_key = {rule.key: rule for rule in rules}

    def scan(texts: pa.Array, keys: pa.Array) -> pa.Array:
        patterns = {key: rule.compile() for key, rule in by_key.items()}
        return pa.array([
            [{"rule": key, "spans": find_spans(by_key[key], patterns[key], text or "")} for key in due]
            for text, due in zip(texts.to_pylist(), keys.to_pylist(), strict=True)
        ], pa.list_(pa.struct([
            ("rule", pa.string()),
            ("spans", pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())])))])))

    return F.arrow_udf(scan, returnType=SCANS).asNondeterministic()


def scan_unseen(versions: DataFrame, ledger: str, rules: Sequence[Rule] = RULES,
                id_col: str = "doc_id", text_col: str = "text") -> int:
    """Scan what the ledger lacks, add it there, and return how many contents that were.

    ``ledger`` is a folder on shared storage, made at first use. Its rows appear
    when the whole scan is done; a scan that failed is simply repeated.
    """
    spark = versions.sparkSession
    spark.createDataFrame([], LEDGER).write.mode("ignore").parquet(ledger)
    # One row of each content brings the text, so that copies aren't sent or scanned again.
    texts = versions.select(
        content_address(F.col(text_col)).alias("blob"), F.xxhash64(id_col).alias("bearer"),
        F.col(text_col).alias("text"))
    blobs = texts.groupBy("blob").agg(F.min("bearer").alias("bearer"))
    seen = spark.read.schema(LEDGER).parquet(ledger).groupBy("blob").agg(
        F.collect_set("rule").alias("seen"))
    due = F.array_except(
        F.array(*(F.lit(rule.key) for rule in rules)), F.coalesce("seen", F.array().cast("array<string>")))
    unseen = materialise(blobs.join(seen, "blob", "left").select(
        "blob", "bearer", due.alias("due")).where(F.size("due") > 0))
    scans = join_dimension(texts, unseen, ["blob", "bearer"]).select(
        "blob", F.inline(_scanner(rules)("text", "due")))
    scans.write.mode("append").parquet(ledger)
    return unseen.count()


def findings(spark: SparkSession, ledger: str, rules: Sequence[Rule] = RULES) -> DataFrame:
    """(blob, secrets): what these rule versions found, for contents with a secret only.

    ``secrets`` are ordered by where they start, then by the order of ``rules``.
    """
    order = F.create_map(*(F.lit(part) for at, rule in enumerate(rules) for part in (rule.key, at)))
    names = F.array(*(F.lit(rule.name) for rule in rules))
    rows = spark.read.schema(LEDGER).parquet(ledger).where(
        F.col("rule").isin([rule.key for rule in rules]) & (F.size("spans") > 0))
    found = rows.select("blob", F.explode("spans").alias("span"), order[F.col("rule")].alias("order"))
    # A scan that ran twice at once may have left its rows twice.
    ordered = F.array_sort(F.collect_set(F.struct("span.start", "order", "span.end")))
    return found.groupBy("blob").agg(ordered.alias("found")).select("blob", F.transform(
        "found", lambda one: F.struct(
            names[one["order"]].alias("rule"), one["start"].alias("start"), one["end"].alias("end"))
    ).alias("secrets"))


def with_secrets(
    versions: DataFrame,
    ledger: str,
    rules: Sequence[Rule] = RULES,
    id_col: str = "doc_id",
    text_col: str = "text",
    secrets_col: str = "secrets",
) -> DataFrame:
    """Add ``secrets_col``: the secrets of each row's text, by rule, start and end.

    Positions are in characters, the end exclusive. Every row is kept, repeated
    ones and those without an id included; null and empty texts have no secrets.
    All other columns are kept; one named like ``secrets_col`` is replaced.
    """
    scan_unseen(versions, ledger, rules, id_col, text_col)
    found = sized_broadcast(findings(versions.sparkSession, ledger, rules))
    rows = versions.withColumn(secrets_col, content_address(F.col(text_col)))
    none = F.array().cast(found.schema["secrets"].dataType)
    return rows.join(found, rows[secrets_col] == found["blob"], "left").select(
        *(rows[name] for name in versions.columns if name != secrets_col),
        F.coalesce(found["secrets"], none).alias(secrets_col))


def _of_rules(secrets: Column, names: list[str]) -> Column:
    return F.filter(secrets, lambda one: one["rule"].isin(names))


def _written(secrets: Column) -> Column:
    return F.array_join(F.transform(
        secrets, lambda one: F.concat_ws(":", one["rule"], one["start"], one["end"])), ",")


def secret_digests(docs: DataFrame, ledger: str) -> DataFrame:
    """Per document: how many secrets the base rules found, their digest, and all spans."""
    found = with_secrets(docs.select("doc_id", "text"), ledger)
    names, secrets = [rule.name for rule in BASE_RULES], F.col("secrets")
    return found.select(
        "doc_id",
        *(F.size(_of_rules(secrets, [name])).cast("long").alias(f"n_{name}") for name in names),
        F.sha2(_written(_of_rules(secrets, names)), 256).alias("base_sha256"),
        _written(secrets).alias("spans"))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in the whole ``documents`` table, with a new ledger."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return secret_digests(docs, run_folder(spark, "secret-ledger"))
