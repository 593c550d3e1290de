"""Secret scanning over a ledger of scanned contents.

Every version of every file is named by the hash of its content. A ledger keeps, for
each content and rule version already scanned, what was found. A run scans only the
contents the ledger lacks, once each however many files share them, and joins the
findings back to all files. Plain DataFrame functions throughout.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newsgrain.sources.tables import bounded_broadcast, load, new_run_folder


@dataclass(frozen=True)
class Rule:
    """A kind of secret: a pattern, and the length its checked group must reach."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 1


# Change the version whenever a rule changes, and all contents are scanned anew.
RULES_VERSION = 1
RULES = (
    Rule("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    Rule("access", r"AKIA[A-Z0-9]{16,}"),
    Rule("hex", r"[0-9a-f]{24,}"),
)

FINDINGS = "array<struct<start: long, end: long, rule: int, kind: string>>"


def matches(text: Column, rule: Rule, place: int) -> Column:
    """(start, end, rule, kind) of a rule's matches, in characters, leftmost and without overlap.

    The text between matches gives their places: a match starts after all earlier
    matches and all text before it.
    """
    found = F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(0))
    checked = F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(rule.group))
    pieces = F.arrays_zip(F.split(text, rule.pattern, -1).alias("gap"), found.alias("hit"), checked.alias("value"))

    def step(state: Column, piece: Column) -> Column:
        start = state["at"] + F.length(piece["gap"])
        end = start + F.coalesce(F.length(piece["hit"]), F.lit(0))
        one = F.struct(
            start.cast("long").alias("start"), end.cast("long").alias("end"),
            F.lit(place).alias("rule"), F.lit(rule.kind).alias("kind"),
        )
        good = F.coalesce(F.length(piece["value"]) >= rule.least, F.lit(False))
        return F.struct(
            end.cast("long").alias("at"), F.when(good, F.concat(state["found"], F.array(one))).otherwise(state["found"]).alias("found")
        )

    start = F.struct(F.lit(0).cast("long").alias("at"), F.array().cast(FINDINGS).alias("found"))
    placed = F.aggregate(pieces, start, step, lambda state: state["found"])
    return F.when(text.rlike(rule.pattern), placed).otherwise(F.array().cast(FINDINGS))


def scan(contents: DataFrame, rules: tuple[Rule, ...] = RULES, version: int = RULES_VERSION) -> DataFrame:
    """Ledger rows (content, rules_version, findings) of contents (content, text)."""
    per_rule = [matches(F.col("text"), rule, place) for place, rule in enumerate(rules)]
    return contents.select("content", F.lit(version).alias("rules_version"), F.array_sort(F.concat(*per_rule)).alias("findings"))


def unseen(versions: DataFrame, ledger: DataFrame | None, version: int = RULES_VERSION) -> DataFrame:
    """The (content, text) of `versions` that the ledger has no row for, once each."""
    if ledger is not None:
        done = ledger.where(F.col("rules_version") == version).select("content")
        versions = versions.join(done, "content", "left_anti")
    return versions.select("content", "text").dropDuplicates(["content"])


def content_hash(text: Column) -> Column:
    """The name of a content; a missing text is an empty one."""
    return F.unhex(F.sha2(F.coalesce(text, F.lit("")), 256))


def updated_ledger(named: DataFrame, ledger_path: str, rules: tuple[Rule, ...] = RULES,
                   version: int = RULES_VERSION, ledger: DataFrame | None = None) -> DataFrame:
    """(content, findings) of every content in `named` (content, text), old or new.

    Contents that `ledger` lacks are scanned and stored at `ledger_path`.
    """
    scan(unseen(named, ledger, version), rules, version).write.mode("append").parquet(ledger_path)
    known = named.sparkSession.read.parquet(ledger_path)
    if ledger is not None:
        known = known.unionByName(ledger)
    return known.where(F.col("rules_version") == version).select("content", "findings").dropDuplicates(["content"])


def find_secrets(documents: DataFrame, ledger_path: str, rules: tuple[Rule, ...] = RULES,
                 version: int = RULES_VERSION, ledger: DataFrame | None = None) -> DataFrame:
    """(doc_id, findings) for every document row; new ledger rows are stored at `ledger_path`.

    documents: (doc_id, text), one row for each version of each file; other columns
    are ignored. ledger: what earlier runs stored, if any. findings are (start, end,
    rule, kind) in characters, end exclusive, by start and then by rule. A null text
    counts as empty; repeated rows and rows without doc_id are returned as they are.
    """
    named = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), content_hash(F.col("text")).alias("content"))
    known = updated_ledger(named, ledger_path, rules, version, ledger)
    return named.select("doc_id", "content").join(known, "content", "left").select("doc_id", "findings")


def without_secrets(documents: DataFrame, ledger_path: str, rules: tuple[Rule, ...] = RULES, mark: str = "[SECRET]") -> DataFrame:
    """The documents, all columns kept, with each secret found replaced by `mark`.

    Secrets that overlap get one mark. n_chars, if there, is counted again where the
    text changed. Other rows are returned unchanged, null texts too.
    """
    hashed = documents.select(F.struct("*").alias("row"), content_hash(F.col("text")).alias("content"))
    known = updated_ledger(hashed.select("content", F.coalesce("row.text", F.lit("")).alias("text")), ledger_path, rules)
    dirty = bounded_broadcast(known.where(F.size("findings") > 0))
    text = F.col("row.text")

    def step(state: Column, found: Column) -> Column:
        gap = F.concat(F.substring(text, state["at"] + 1, found["start"].cast("int") - state["at"]), F.lit(mark))
        return F.struct(
            F.greatest(state["at"], found["end"].cast("int")).alias("at"),
            F.concat(state["out"], F.when(found["start"] >= state["at"], gap).otherwise("")).alias("out"),
        )

    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))
    cleaned = F.aggregate("findings", start, step, lambda s: F.concat(s["out"], F.substring(text, s["at"] + 1, F.length(text))))
    found = F.col("findings").isNotNull()
    joined = hashed.join(dirty, "content", "left").select("row", F.when(found, cleaned).otherwise(text).alias("text"), found.alias("found"))
    columns = {name: F.col("row")[name] for name in documents.columns} | {"text": F.col("text")}
    if "n_chars" in columns:
        counted = F.length("text").cast(documents.schema["n_chars"].dataType)
        columns["n_chars"] = F.when(F.col("found"), counted).otherwise(F.col("row.n_chars"))
    return joined.select(*(column.alias(name) for name, column in columns.items()))


def spans_text(findings: Column) -> Column:
    """kind:start:end of each finding, comma-joined."""
    return F.array_join(
        F.transform(findings, lambda x: F.concat_ws(":", x["kind"], x["start"].cast("string"), x["end"].cast("string"))), ","
    )


def document_secrets(spark, data_dir: str) -> DataFrame:
    """How many secrets of each kind every document holds, and where."""
    found = find_secrets(load(spark, data_dir, "documents"), new_run_folder(spark, "secret-ledger"))

    def count(kind: str) -> Column:
        return F.size(F.filter("findings", lambda x: x["kind"] == kind)).cast("long").alias(f"n_{kind}")

    spans = spans_text(F.col("findings"))
    return found.select(
        "doc_id", count("assign"), count("access"), count("hex"), F.sha2(spans, 256).alias("base_sha256"), spans.alias("spans")
    )
