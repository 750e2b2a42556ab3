"""Incremental secret scans over a ledger of scanned contents.

Every version of every file is addressed by the SHA-256 of its text.  A scan
takes only those pairs of content and rule version that the ledger does not
hold yet, so copies, renames and unchanged versions cost one hash each; the
findings are then joined back to every path with that content.  All of it is
DataFrame work on built-in functions.

Spans count characters (code points) from 0, ends excluded, and do not overlap
within a kind.  Null texts are read as empty, empty texts have no findings.
Paths may repeat; each row is returned once with its findings.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moneytrail.sources.catalog import complete_folders, new_stamp

FINDING = "struct<start: bigint, rule: int, end: bigint, kind: string>"
LEDGER_SCHEMA = f"blob string, rules string, findings array<{FINDING}>"


@dataclass(frozen=True)
class Rule:
    """A kind of secret: a pattern, and how long its last group (or the whole match) must be to count."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 1


#: A private key from its first line to its last.  If the last is missing: its header lines, its long base64 lines, the
#: shorter piece after them and the checksum.  Line breaks may be escaped, lines quoted.
_NAME, _BREAK, _ENDED = r"[A-Z0-9 ]{0,40}PRIVATE KEY(?: BLOCK)?-----", r"""(?:\\[nr]|[\s>"'])""", r"""(?![^\s\\"'])"""
PRIVATE_KEY = (
    rf"-----BEGIN {_NAME}(?:(?:[^-]++|-(?!----(?:BEGIN|END) ))*+-----END {_NAME}"
    rf"|(?:{_BREAK}*+[A-Z][A-Za-z-]{{2,20}}: [^\n\\]*+)*+(?:{_BREAK}*+[A-Za-z0-9+/]{{30,}}+={{0,2}})++"
    rf"(?:{_BREAK}++[A-Za-z0-9+/]++={{0,2}}{_ENDED})?+(?:{_BREAK}++=[A-Za-z0-9+/]{{4}}{_ENDED})?+|)"
)

#: Assigned credentials, cloud access keys, long hex strings; then private keys, platform tokens and signed web tokens.
RULES = (
    Rule("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 20),
    Rule("hex", r"[0-9a-f]{24,}"),
    Rule("private_key", PRIVATE_KEY),
    Rule("platform_token", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}"),
)
RULES_VERSION = "1.1"


def _spans(text: Column, number: int, rule: Rule) -> Column:
    """Findings of one rule: the lengths of the pieces between matches give the places."""
    matches = F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(0))
    gaps = F.split(text, rule.pattern, -1)
    start = F.struct(F.lit(0).cast("bigint").alias("at"), F.array().cast(f"array<{FINDING}>").alias("found"))

    def step(state: Column, pair: Column) -> Column:
        begin = state["at"] + F.char_length(pair["gap"])
        end = begin + F.char_length(pair["match"])
        counted = F.char_length(F.regexp_extract(pair["match"], rule.pattern, rule.group)) >= rule.least
        finding = F.struct(begin.alias("start"), F.lit(number).alias("rule"), end.alias("end"), F.lit(rule.kind).alias("kind"))
        return F.struct(end.alias("at"), F.when(counted, F.concat(state["found"], F.array(finding))).otherwise(state["found"]).alias("found"))

    pairs = F.zip_with(matches, F.slice(gaps, 1, F.greatest(F.size(matches), F.lit(1))), lambda m, g: F.struct(m.alias("match"), g.alias("gap")))
    found = F.aggregate(pairs, start, step, lambda state: state["found"])
    return F.when(text.rlike(rule.pattern), found).otherwise(F.array().cast(f"array<{FINDING}>"))


def findings(text: Column, rules: tuple[Rule, ...] = RULES) -> Column:
    """All findings of the rules in `text`, by start, then in the order of the rules."""
    return F.array_sort(F.concat(*[_spans(text, i, rule) for i, rule in enumerate(rules)]))


def address_versions(versions: DataFrame) -> DataFrame:
    """Add `blob`, the content address of each row's `text` (null: empty)."""
    return versions.withColumn("text", F.coalesce("text", F.lit(""))).withColumn("blob", F.sha2("text", 256))


def scan_unseen(versions: DataFrame, ledger: DataFrame | None = None, rules: tuple[Rule, ...] = RULES, version: str = RULES_VERSION) -> DataFrame:
    """Ledger rows (blob, rules, findings) of the contents that `ledger` lacks for this version of the rules.

    Store them with the ledger before the next scan.
    """
    blobs = address_versions(versions.select("text"))
    if ledger is not None:
        blobs = blobs.join(ledger.where(F.col("rules") == version).select("blob"), "blob", "left_anti")
    blobs = blobs.groupBy("blob").agg(F.any_value("text").alias("text"))
    return blobs.select("blob", F.lit(version).alias("rules"), findings(F.col("text"), rules).alias("findings"))


def scan_into_ledger(versions: DataFrame, folder: str, rules: tuple[Rule, ...] = RULES, version: str = RULES_VERSION) -> DataFrame:
    """Scan the contents that the ledger stored in `folder` lacks, add them to it, and return the whole ledger.

    Each scan adds files of its own, so a scan that fails leaves nothing behind
    and scans may run side by side; what two of them scan at once stands there twice.
    """
    spark = versions.sparkSession
    stored = complete_folders(spark, f"{folder}/scan-*")
    ledger = spark.read.schema(LEDGER_SCHEMA).parquet(*stored) if stored else None
    path = f"{folder}/scan-{new_stamp()}"
    scan_unseen(versions, ledger, rules, version).write.parquet(path)
    return spark.read.schema(LEDGER_SCHEMA).parquet(*stored, path)


def report_findings(versions: DataFrame, ledger: DataFrame, version: str = RULES_VERSION, column: str = "findings") -> DataFrame:
    """Every row of `versions` with the `findings` that the ledger has for its content.

    column: another name for them; an input column of that name is replaced.
    """
    known = ledger.where((F.col("rules") == version) & (F.size("findings") > 0)).dropDuplicates(["blob"])
    known = known.select(F.col("blob").alias("_blob"), F.col("findings").alias("_known"))
    addressed = versions.drop(column).withColumn("_address", F.sha2(F.coalesce("text", F.lit("")), 256))
    joined = addressed.join(known, F.col("_address") == F.col("_blob"), "left").drop("_address", "_blob")
    return joined.withColumn(column, F.coalesce("_known", F.array().cast(f"array<{FINDING}>"))).drop("_known")


def redact(docs: DataFrame, ledger: DataFrame, version: str = RULES_VERSION, mark: str = "[secret]") -> DataFrame:
    """Documents with `mark` in place of every finding; overlapping findings are replaced as one."""
    columns = docs.columns
    found = report_findings(docs, ledger, version, "_findings")
    start = F.struct(F.lit(0).cast("bigint").alias("at"), F.lit("").alias("text"))

    def step(state: Column, finding: Column) -> Column:
        gap = F.substring(F.col("text"), (state["at"] + 1).cast("int"), F.greatest(finding["start"] - state["at"], F.lit(0)).cast("int"))
        new = finding["start"] >= state["at"]
        return F.struct(F.greatest(state["at"], finding["end"]).alias("at"), F.concat(state["text"], F.when(new, F.concat(gap, F.lit(mark))).otherwise("")).alias("text"))

    def finish(state: Column) -> Column:
        return F.concat(state["text"], F.substring(F.col("text"), (state["at"] + 1).cast("int"), F.lit(2**31 - 1)))

    text = F.when(F.size("_findings") > 0, F.aggregate("_findings", start, step, finish)).otherwise(F.col("text"))
    return found.withColumn("text", text).select(*columns)
