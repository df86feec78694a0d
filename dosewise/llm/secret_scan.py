"""Secrets in every version of a set of texts, each content scanned once per rule.

The ledger is a table of facts "this content, under these rule versions, has these findings".
Contents are named by their SHA-256, so a text that stands under many paths or in many versions
is one blob. A scan looks up which rules each blob hasn't been through yet, runs only those,
and adds the new facts. Findings are then joined back to every path that holds the blob.

Each row of the ledger is true by itself. A scan that is stopped halfway leaves fewer facts, not
wrong ones, and the next scan makes up for them.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dosewise.llm.expressions import find_matches
from dosewise.session import new_work_dir, stage


@dataclass(frozen=True)
class Rule:
    """A kind of secret. Raise ``version`` with every change, so that old blobs are scanned again."""

    name: str
    version: int
    pattern: str
    hint: str = ""  # a text without it has no match
    least: tuple[int, int] = (0, 1)  # a group of the pattern, and how many characters it needs

    @property
    def key(self) -> str:
        return f"{self.name}@{self.version}"

    def accepts(self, value: Column) -> Column:
        group, length = self.least
        return F.length(F.regexp_extract(value, self.pattern, group) if group else value) >= length


RULES = (
    Rule("assign", 1, r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", least=(1, 6)),
    Rule("access", 1, r"AKIA[A-Z0-9]+", "AKIA", least=(0, 20)),
    Rule("hex", 1, r"[0-9a-f]{24,}"),
    Rule("private_key", 1, r"-----BEGIN (?:[A-Z]+ )*PRIVATE KEY-----[A-Za-z0-9+/=\s]+-----END (?:[A-Z]+ )*PRIVATE KEY-----", "PRIVATE KEY"),
    Rule("web_token", 1, r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}", "eyJ"),
    Rule("url_login", 1, r"\b[a-z][a-z0-9+]{1,15}://[^\s:/@]{1,64}:[^\s/@]{3,64}@[A-Za-z0-9.-]+", "://"),
)
FINDINGS = "array<struct<start:int,rule:string,end:int,value:string>>"
LEDGER = f"blob string, rules array<string>, findings {FINDINGS}"


def _findings(text: Column, wanted: Column, rules: tuple[Rule, ...]) -> Column:
    """What the wanted rules find in a text, rule by rule."""
    def by(rule: Rule) -> Column:
        spans = F.transform(find_matches(text, rule.pattern, rule.accepts), lambda m: F.struct(
            m["start"].alias("start"), F.lit(rule.key).alias("rule"), m["end"].alias("end"), m["value"].alias("value")))
        applies = F.array_contains(wanted, rule.key)
        return F.when(applies & F.contains(text, F.lit(rule.hint)) if rule.hint else applies, spans).otherwise(F.array().cast(FINDINGS))

    return F.concat(*[by(rule) for rule in rules])


def scan_secrets(versions: DataFrame, ledger: str, rules: tuple[Rule, ...] = RULES, path_column: str = "path", text_column: str = "text") -> DataFrame:
    """Per row of ``versions``: path, blob and ``findings``, an array of (start, rule, end, value).

    ``ledger`` is a folder that later scans share; it is made if missing. Places count code
    points, ends are exclusive, and findings are sorted by start, then by the order of ``rules``.
    Null texts count as empty and have none. Repeated rows and paths give a row each. Other
    columns are ignored.
    """
    spark = versions.sparkSession
    work = new_work_dir(spark, "secrets")
    text = F.coalesce(F.col(text_column).cast("string"), F.lit(""))
    texts = versions.select(F.col(path_column).alias("path"), text.alias("text")).withColumn("blob", F.sha2("text", 256))
    texts = texts.withColumn("holder", F.xxhash64("path", "blob"))
    index = stage(texts.select("path", "blob", "holder"), f"{work}/index")

    # One holder of each blob brings its text, with the rules that it hasn't been through.
    spark.createDataFrame([], LEDGER).write.mode("ignore").parquet(ledger)
    known = spark.read.schema(LEDGER).parquet(ledger)
    seen = known.select("blob", F.explode("rules").alias("rule")).groupBy("blob").agg(F.collect_set("rule").alias("seen"))
    every = F.array(*[F.lit(r.key) for r in rules])
    unseen = (index.groupBy("blob").agg(F.min("holder").alias("holder")).join(seen, "blob", "left")
              .select("holder", F.array_except(every, F.coalesce("seen", F.array())).alias("wanted")).where(F.size("wanted") > 0))
    unseen = stage(unseen, f"{work}/unseen")
    scanned = texts.join(unseen, "holder").select("blob", F.col("wanted").alias("rules"), _findings(F.col("text"), F.col("wanted"), rules).alias("findings"))
    scanned.write.mode("append").parquet(ledger)

    # A blob has a fact for each scan that ran new rules on it; older rule versions don't count.
    def with_rule(findings: str, rule) -> Column:
        return F.transform(findings, lambda f: F.struct(f["start"].alias("start"), rule(f["rule"]).alias("rule"), f["end"].alias("end"), f["value"].alias("value")))

    names = F.array(*[F.lit(r.name) for r in rules])
    facts = spark.read.schema(LEDGER).parquet(ledger).select("blob", F.filter("findings", lambda f: F.array_contains(every, f["rule"])).alias("findings"))
    facts = facts.where(F.size("findings") > 0).select("blob", with_rule("findings", lambda key: F.array_position(every, key)).alias("found"))
    facts = facts.groupBy("blob").agg(F.array_sort(F.array_distinct(F.flatten(F.collect_set("found")))).alias("found"))
    facts = stage(facts.select("blob", with_rule("found", lambda place: F.element_at(names, place.cast("int"))).alias("findings")), f"{work}/findings")
    return index.join(facts, "blob", "left").select("path", "blob", F.coalesce("findings", F.array()).alias("findings"))
