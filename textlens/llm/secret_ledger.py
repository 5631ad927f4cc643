"""Secret scanning over a ledger of content-addressed text versions.

Every version of a text is a blob named by its SHA-256. A ledger row says that
one rule, in one version, has seen one blob, and where it found something. A
scan therefore reads only (blob, rule version) pairs that the ledger lacks,
however many paths or copies hold the blob, and findings are joined back to
every path at the end. All of it is Spark SQL expressions.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Rule:
    """A kind of secret. Matches whose ``group`` is shorter than ``least`` characters are dropped.

    Change ``version`` with the pattern: blobs seen by another version are then scanned again.
    """

    kind: str
    version: int
    pattern: str
    group: int = 0
    least: int = 1


BASE_RULES = (
    Rule("assign", 1, r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
    Rule("access", 1, r"AKIA[A-Z0-9]+", 0, 16),
    Rule("hex", 1, r"[0-9a-f]{32,}", 0, 32),
)
RULES = BASE_RULES + (
    Rule("pem", 1, r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----[A-Za-z0-9+/=\s]*(?:-----END [A-Z ]{0,20}PRIVATE KEY-----)?"),
    Rule("jwt", 1, r"eyJ[A-Za-z0-9_-]{10,}\.eyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]+"),
    Rule("forge", 1, r"gh[pousr]_[A-Za-z0-9]{36,}"),
)

LEDGER = "blob binary, rule string, version int, spans array<struct<start:int,end:int>>"
_SPANS = "array<struct<start:int,end:int>>"


def rule_spans(text: Column, rule: Rule) -> Column:
    """Start and end (exclusive), in characters, of each leftmost non-overlapping match of a rule.

    Spark returns matches without positions. The pieces between the matches,
    which ``split`` gives, add up to them.
    """
    pieces = F.split(text, rule.pattern, -1)
    found = F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(0))
    judged = F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(rule.group))
    steps = F.transform(found, lambda m, i: F.struct(
        F.length(F.get(pieces, i)).alias("gap"), F.length(m).alias("size"),
        (F.length(F.get(judged, i)) >= rule.least).alias("keep")))
    start = F.struct(F.lit(0).alias("at"), F.array().cast(_SPANS).alias("spans"))

    def add(state: Column, step: Column) -> Column:
        begin = state["at"] + step["gap"]
        span = F.struct(begin.alias("start"), (begin + step["size"]).alias("end"))
        return F.struct((begin + step["size"]).alias("at"),
                        F.when(step["keep"], F.concat(state["spans"], F.array(span))).otherwise(state["spans"]).alias("spans"))

    spans = F.aggregate(steps, start, add, lambda state: state["spans"])
    return F.when(text.rlike(rule.pattern), spans).otherwise(F.array().cast(_SPANS))


def address(text: str | Column) -> Column:
    """The blob name of a text: the SHA-256 of its UTF-8 bytes. Null counts as empty."""
    return F.unhex(F.sha2(F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit("")), 256))


def scan_unseen(versions: DataFrame, key: str = "doc_id", text: str = "text", rules: tuple[Rule, ...] = RULES,
                ledger: DataFrame | None = None) -> DataFrame:
    """New ledger rows: one per (blob, rule version) that ``ledger`` lacks, with the spans found (often none).

    ``versions`` holds one row per stored version of a text; the text of one row
    per unseen blob is scanned. Keys may be null or repeated: they only spread
    the copies of a blob. An empty table gives no rows. Other columns are ignored.
    """
    texts = versions.select(F.xxhash64(key).alias("_key"), address(text).alias("blob"), F.coalesce(F.col(text), F.lit("")).alias("_text"))
    blobs = texts.groupBy("blob").agg(F.min("_key").alias("_key"))
    names = [f"{r.kind}@{r.version}" for r in rules]
    if ledger is None:
        due = blobs.withColumn("_due", F.array(*[F.lit(n) for n in names]))
    else:
        seen = (ledger.groupBy("blob").agg(F.collect_set(F.concat_ws("@", "rule", "version")).alias("_seen")))
        left = F.array_except(F.array(*[F.lit(n) for n in names]), F.coalesce("_seen", F.array().cast("array<string>")))
        due = blobs.join(seen, "blob", "left").withColumn("_due", left).drop("_seen").where(F.size("_due") > 0)
    found = texts.join(due, ["_key", "blob"]).dropDuplicates(["_key", "blob"]).select("blob", F.array(*[
        F.when(F.array_contains("_due", n), F.struct(
            F.lit(r.kind).alias("rule"), F.lit(r.version).alias("version"), rule_spans(F.col("_text"), r).alias("spans")))
        for n, r in zip(names, rules)]).alias("_found"))
    return found.select("blob", F.explode(F.filter("_found", lambda x: x.isNotNull())).alias("_f")).select("blob", "_f.*")


def findings(versions: DataFrame, ledger: DataFrame, key: str = "doc_id", text: str = "text",
             rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Each row of ``versions`` by its key, with ``secrets``: every span of the rules' current versions, in order.

    Rows without a finding, with null or with empty text get an empty array.
    The spans are ordered by start, then by the order of ``rules``.
    """
    current = reduce(lambda a, b: a | b, [(F.col("rule") == r.kind) & (F.col("version") == r.version) for r in rules])
    rank = F.array_position(F.array(*[F.lit(r.kind) for r in rules]), F.col("rule")).cast("int")
    hits = (ledger.where(current & (F.size("spans") > 0))
            .select("blob", F.transform("spans", lambda s: F.struct(
                s["start"].alias("start"), rank.alias("rank"), s["end"].alias("end"), F.col("rule").alias("kind"))).alias("_spans"))
            .groupBy("blob").agg(F.array_sort(F.flatten(F.collect_list("_spans"))).alias("secrets")))
    paths = versions.select(key, address(text).alias("blob"))
    empty = F.array().cast("array<struct<start:int,rank:int,end:int,kind:string>>")
    return paths.join(hits, "blob", "left").select(key, F.coalesce("secrets", empty).alias("secrets"))


def redact(text: Column, secrets: Column) -> Column:
    """The text with ``[SECRET]`` in place of each span; overlapping spans share one."""
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))

    def step(state: Column, s: Column) -> Column:
        fresh = s["start"] >= state["at"]
        keep = F.substring(text, state["at"] + 1, F.greatest(s["start"] - state["at"], F.lit(0)))
        return F.struct(F.greatest(state["at"], s["end"]).alias("at"),
                        F.when(fresh, F.concat(state["out"], keep, F.lit("[SECRET]"))).otherwise(state["out"]).alias("out"))

    return F.when(F.size(secrets) == 0, text).otherwise(F.aggregate(
        secrets, start, step, lambda s: F.concat(s["out"], F.substring(text, s["at"] + 1, F.length(text)))))
