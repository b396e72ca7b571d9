"""Secret scans over content-addressed texts, with a ledger of what was scanned by which rule.

Every version of a text is addressed by its SHA-256, so a text that stands under many
paths, or comes back later, is scanned once per version of a rule.  Findings live in the
ledger and are joined back to all paths that hold the text.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hierloom.llm.storage import store


@dataclass(frozen=True)
class Rule:
    """A kind of secret: leftmost non-overlapping matches whose ``group`` has ``least`` characters.

    Raise ``version`` with every change, and old texts are scanned again for this rule.
    """

    kind: str
    pattern: str
    group: int = 0
    least: int = 0
    version: int = 1

    @property
    def key(self) -> str:
        return f"{self.kind}:{self.version}"


RULES = (
    Rule(
        "assign",
        r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        least=6,
    ),
    Rule("access", r"AKIA[A-Z0-9]{16,}"),
    Rule("hex", r"[0-9a-f]{24,}"),
)
SPANS = "array<struct<start: int, kind_no: int, end: int, kind: string>>"


def scan_blobs(versions: DataFrame, ledger: DataFrame | None = None, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """New ledger rows (blob, rule, spans) for the unseen pairs of texts and rules.

    ``versions`` has (blob, text); ``ledger`` is what earlier scans returned.  A pair
    without a finding gets a row with no spans, so it is never scanned again.  Spans
    count code points; the end is exclusive.
    """
    keys = F.array(*(F.lit(rule.key) for rule in rules))
    texts = versions.select("blob", "text", keys.alias("todo"))
    if ledger is not None:
        seen = ledger.groupBy(F.col("blob").alias("seen_blob")).agg(F.collect_set("rule").alias("seen"))
        texts = texts.join(seen, F.col("blob") == F.col("seen_blob"), "left").withColumn(
            "todo", F.array_except("todo", F.coalesce("seen", F.array().cast("array<string>")))
        )
        texts = texts.where(F.size("todo") > 0)
    texts = texts.groupBy("blob").agg(F.first("text").alias("text"), F.first("todo").alias("todo"))
    scanned = store(texts.select("blob", "todo", F.array(*(_matches(rule) for rule in rules)).alias("found")), "secret-matches")

    hits = scanned.select("blob", F.explode("found").alias("hit")).where(F.col("hit").isNotNull())
    hits = hits.select("blob", "hit.rule", F.posexplode(F.arrays_zip("hit.before", "hit.length", "hit.value")))
    earlier = Window.partitionBy("blob", "rule").orderBy("pos").rowsBetween(Window.unboundedPreceding, 0)
    end = F.sum(F.col("col.before") + F.col("col.length")).over(earlier).cast("int")
    hits = hits.withColumn("end", end).withColumn("start", F.col("end") - F.col("col.length"))
    rows = F.array(*(F.struct(F.lit(r.key).alias("key"), F.lit(r.kind).alias("kind"), F.lit(i).alias("kind_no"), F.lit(r.least).alias("least")) for i, r in enumerate(rules)))
    hits = hits.withColumn("of", F.filter(rows, lambda row: row["key"] == F.col("rule"))[0]).where(F.col("col.value") >= F.col("of.least"))
    spans = hits.groupBy("blob", "rule").agg(
        F.collect_list(F.struct("start", "of.kind_no", "end", "of.kind")).alias("spans")
    )
    pairs = scanned.select("blob", F.explode("todo").alias("rule"))
    return pairs.join(spans, ["blob", "rule"], "left").withColumn("spans", F.coalesce("spans", F.array().cast(SPANS)))


def _matches(rule: Rule) -> Column:
    """Lengths of a rule's matches, of the text before each, and of each one's value; NULL if there are none."""
    text, pattern = F.col("text"), F.lit(rule.pattern)
    matches = F.regexp_extract_all(text, pattern, F.lit(0))
    before = F.transform(F.split(text, rule.pattern, -1), F.char_length)
    found = F.struct(
        F.lit(rule.key).alias("rule"),
        F.slice(before, 1, F.size(before) - 1).alias("before"),
        F.transform(matches, F.char_length).alias("length"),
        F.transform(F.regexp_extract_all(text, pattern, F.lit(rule.group)), F.char_length).alias("value"),
    )
    return F.when(F.array_contains("todo", rule.key) & text.rlike(rule.pattern), found)


def find_secrets(docs: DataFrame, ledger: DataFrame | None = None, rules: tuple[Rule, ...] = RULES) -> tuple[DataFrame, DataFrame]:
    """(findings, new ledger rows): one row (doc_id, blob, spans) for every row of ``docs``.

    ``spans`` is sorted by start, then by the order of ``rules``.  A NULL text counts
    as empty.  Repeated rows are repeated in the findings.  Append the new ledger rows
    to the ledger; findings already draw on both.
    """
    versions = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn("blob", F.sha2("text", 256))
    fresh = store(scan_blobs(versions.select("blob", "text"), ledger, rules), "secret-ledger")
    known = fresh if ledger is None else fresh.unionByName(ledger.select(*fresh.columns))
    found = known.where(F.col("rule").isin([rule.key for rule in rules]) & (F.size("spans") > 0))
    spans = found.groupBy(F.col("blob").alias("found_blob")).agg(F.sort_array(F.flatten(F.collect_list("spans"))).alias("spans"))
    findings = versions.select("doc_id", "blob").join(spans, F.col("blob") == F.col("found_blob"), "left")
    return findings.select("doc_id", "blob", F.coalesce("spans", F.array().cast(SPANS)).alias("spans")), fresh


def secret_digest(findings: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Counts by kind, all spans as text (kind:start:end, comma-joined) and the SHA-256 of that text."""
    spans = F.array_join(F.transform("spans", lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    kinds = F.transform("spans", lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, rule.kind))).cast("long").alias(f"n_{rule.kind}") for rule in rules]
    return findings.select("doc_id", *counts, F.sha2(spans, 256).alias("base_sha256"), spans.alias("spans"))
