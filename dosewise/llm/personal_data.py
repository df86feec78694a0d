"""Personal data in texts, by weak supervision.

Patterns find candidate spans. Three labelers vote on each one: its exact form, gazetteers
(domain endings, card issuers, calling codes, networks) and the words beside it. How far
each labeler can be trusted is estimated by expectation-maximisation from the counts of vote
patterns alone, and the resulting probabilities train a naive Bayes classifier that also sees a
span's length, its characters and what stands directly around it.
Spans of the well-defined kinds are always kept; the classifier decides on the looser ones.

Candidates stay in an array of their document, so no join is needed and equal or missing ids
cause no mix-up.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dosewise.llm.expressions import find_matches, let
from dosewise.llm.secret_scan import RULES
from dosewise.session import new_work_dir, stage

_OCTET = r"0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})"


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def passes_luhn(value: Column) -> Column:
    """Whether the digits of a value pass the Luhn check."""
    digits = F.transform(F.split(F.reverse(_digits(value)), ""), lambda c, i: c.cast("int") * (i % 2 + 1))
    return F.aggregate(digits, F.lit(0), lambda s, d: s + F.when(d > 9, d - 9).otherwise(F.coalesce(d, F.lit(0)))) % 10 == 0


# Gazetteers: the part of a value that is looked up, what speaks for the value and what against it.
GENERIC_ENDINGS = ("app", "biz", "com", "dev", "edu", "gov", "info", "int", "io", "mil", "net", "org")
FILE_ENDINGS = ("css", "gif", "htm", "html", "jpeg", "jpg", "js", "pdf", "png", "svg", "txt")
CARD_ISSUERS = ("22", "23", "24", "25", "26", "27", "30", "34", "35", "36", "37", "38", "40", "41", "42", "43", "44", "45", "46", "47", "48", "49",
                "51", "52", "53", "54", "55", "60", "62", "64", "65")  # first two digits
UNUSED_CALLING_CODES = ("00", "01", "02", "03", "04", "05", "06", "07", "08", "09", "28", "83", "89")  # first two digits
SPECIAL_NETWORKS = ("0", "10", "127", *map(str, range(224, 256)))  # first number: local, loopback, multicast and reserved
PLACEHOLDERS = ("changeme", "example", "none", "null", "password", "secret", "token", "undefined", "xxxxxx", "xxxxxxxx")


@dataclass(frozen=True)
class Kind:
    """A kind of span: where to look, which matches count, and what the labelers know of it."""

    name: str
    pattern: str
    hint: str  # a text without it has no match
    valid: str | None = None  # a pattern for the whole match
    digits: tuple[int, int] | None = None
    luhn: bool = False
    base: bool = True
    strict: str = ""  # the form that speaks for a looser kind
    entry: str = ""  # the part that is looked up
    known: tuple[str, ...] = ()
    unlikely: tuple[str, ...] = ()
    cues: str = ""  # words beside it that speak for it

    def accepts(self, value: Column) -> Column:
        test = F.lit(True)
        if self.valid:
            test = test & F.regexp_like(value, F.lit(self.valid))
        if self.digits:
            test = test & F.length(_digits(value)).between(*self.digits)
        return F.when(test, passes_luhn(value)).otherwise(False) if self.luhn else test


# Runs are matched possessively and from their start only, which finds the same spans in linear time.
KINDS = (
    Kind("email", r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", "@",
         entry=r"\.([A-Za-z]+)$", known=GENERIC_ENDINGS, unlikely=FILE_ENDINGS, cues="mail email contact write from to"),
    Kind("ip", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", ".", valid=rf"^{_OCTET}(?:\.{_OCTET}){{3}}$",
         entry=r"^0*([0-9]+)\.", unlikely=SPECIAL_NETWORKS, cues="ip host server address login from"),
    Kind("card", r"[0-9](?:[ -]?[0-9])++", "", digits=(12, 19), luhn=True, entry="^([0-9]{2})", known=CARD_ISSUERS, cues="card visa credit debit account"),
    Kind("phone", r"\+[0-9][ ().0-9-]+[0-9]", "+", digits=(9, 15), entry=r"^\+([0-9]{2})", unlikely=UNUSED_CALLING_CODES, cues="tel phone call mobile fax"),
    Kind("written_email", r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++ ?[(\[]at[)\]] ?[A-Za-z0-9-]++(?: ?[(\[]dot[)\]] ?[A-Za-z0-9-]++)++", "at",
         base=False, strict=r"[(\[]at[)\]]", entry="([A-Za-z]+)$", known=GENERIC_ENDINGS, unlikely=FILE_ENDINGS, cues="mail email contact write from to"),
    Kind("local_phone", r"(?<![0-9+().-])\(?[0-9]{3,5}\)?[ /-][0-9]{3,4}[ -][0-9]{4}(?![0-9.-])", "", digits=(10, 13), base=False,
         strict=r"^\(?0|\)", entry=r"^\(?([0-9]{2})", unlikely=("19", "20"), cues="tel phone call mobile fax"),
    Kind("secret", RULES[0].pattern, "", valid=r"[A-Za-z0-9+/_.=-]{8}[\"']?$", base=False, strict=r"[0-9].*[0-9]",
         entry="([A-Za-z]+)$", unlikely=PLACEHOLDERS, cues="key login user credentials auth"),
)
LABELERS = ("form", "gazetteer", "context")
BASE = tuple(k.name for k in KINDS if k.base)


def _spans(text: Column, order: int, kind: Kind) -> Column:
    """The accepted matches of a kind, with the text between them that the labelers look at."""
    spans = F.transform(find_matches(text, kind.pattern, kind.accepts, beside=24), lambda m: F.struct(
        m["start"].alias("start"), F.lit(order).alias("kind"), m["end"].alias("end"), m["value"].alias("value"),
        F.lower(m["before"]).alias("before"), F.lower(m["after"]).alias("after")))
    return F.when(F.contains(text, F.lit(kind.hint)), spans).otherwise(F.array()) if kind.hint else spans


def find_candidates(documents: DataFrame) -> DataFrame:
    """doc_id and ``spans``: the candidates of every kind, by start, then kind. Looser kinds that
    overlap a base span are left out."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    found = [_spans(F.col("t"), i, k) for i, k in enumerate(KINDS)]
    base = F.concat(*[f for f, k in zip(found, KINDS) if k.base])
    more = F.concat(*[f for f, k in zip(found, KINDS) if not k.base])
    free = let(base, lambda b: F.concat(b, F.filter(more, lambda m: ~F.exists(b, lambda s: (s["start"] < m["end"]) & (m["start"] < s["end"])))))
    return documents.select("doc_id", text.alias("t")).select("doc_id", F.array_sort(free).alias("spans"))


def _vote(yes: Column, no: Column) -> Column:
    return F.when(yes, 1).when(no, -1).otherwise(0)


def votes(span: Column) -> Column:
    """The labelers' votes on a span: 1 for, -1 against, 0 none."""
    def by_kind(vote) -> Column:
        out = F.lit(0)
        for i, kind in enumerate(KINDS):
            out = F.when(span["kind"] == i, vote(kind)).otherwise(out)
        return out

    value, beside = span["value"], F.concat(span["before"], F.lit(" "), span["after"])
    like = lambda column, pattern: F.regexp_like(column, F.lit(pattern))

    def looked_up(kind: Kind) -> Column:
        entry = F.lower(F.regexp_extract(value, kind.entry, 1))
        against = entry.isin(*kind.unlikely) if kind.unlikely else F.lit(False)
        # Where only the exceptions are listed, any other value is a known one. Country endings have two letters.
        return _vote(~against & ((entry.isin(*kind.known) | (like(entry, "^[a-z]{2}$") & F.lit("com" in kind.known))) if kind.known else F.lit(True)), against)

    form = by_kind(lambda k: F.lit(1) if k.base else _vote(like(value, k.strict), F.length(value) > 200))
    context = by_kind(lambda k: _vote(like(beside, rf"\b({k.cues.replace(' ', '|')})\b"), like(beside, r"\b(version|isbn|section|page|id|no)\b")))
    return F.struct(form.alias("form"), by_kind(looked_up).alias("gazetteer"), context.alias("context"))


def features(span: Column) -> Column:
    """What the classifier sees beside the votes, each named with the span's kind."""
    edge = lambda c: F.when(F.regexp_like(c, F.lit("[0-9]")), "digit").when(F.regexp_like(c, F.lit(r"\p{L}")), "letter").when(
        F.regexp_like(c, F.lit(r"\s")), "space").otherwise("other")
    seen = {
        "length": F.least(F.length(span["value"]) / 4, F.lit(10)).cast("int").cast("string"),
        "characters": F.when(F.regexp_like(span["value"], F.lit("[ ()]")), "spaced").otherwise("solid"),
        "before": edge(F.right(span["before"], F.lit(1))),
        "after": edge(F.left(span["after"], F.lit(1))),
    }
    return F.array(*[F.concat_ws("/", span["kind"].cast("string"), F.lit(name), value) for name, value in seen.items()])


def estimate_reliabilities(patterns: list[tuple[int, tuple[int, ...], int]], rounds: int = 50) -> tuple[dict[int, float], list[float]]:
    """(share of true spans per kind, accuracy of each labeler) by expectation-maximisation over
    (kind, votes, count): at most 27 vote patterns for each kind, whatever the corpus size."""
    share = {kind: 0.7 for kind, _, _ in patterns}
    trust = [0.8] * len(LABELERS)
    for _ in range(rounds):
        true, seen = dict.fromkeys(share, 1.0), dict.fromkeys(share, 2.0)
        right, cast = [4.0] * len(LABELERS), [5.0] * len(LABELERS)
        for kind, vote, n in patterns:
            logit = math.log(share[kind] / (1 - share[kind])) + sum(v * math.log(t / (1 - t)) for v, t in zip(vote, trust))
            p = 1 / (1 + math.exp(-logit))
            true[kind] += n * p
            seen[kind] += n
            for i, v in enumerate(vote):
                right[i] += n * (p if v > 0 else 1 - p) * (v != 0)
                cast[i] += n * (v != 0)
        share = {kind: true[kind] / seen[kind] for kind in share}
        trust = [min(max(r / c, 0.55), 0.99) for r, c in zip(right, cast)]
    return share, trust


def _lookup(key: Column, values: dict, default: float) -> Column:
    if not values:
        return F.lit(default)
    return F.coalesce(F.element_at(F.create_map(*[F.lit(x) for pair in values.items() for x in pair]), key), F.lit(default))


def find_personal_data(documents: DataFrame) -> DataFrame:
    """Per row of ``documents``: doc_id and ``spans``, an array of (start, kind, end, value, base, probability).

    Starts and ends count code points, the end is exclusive. Base kinds are email, ip, card and
    phone, looser ones are kept if they are likelier right than wrong. Null and empty texts have no spans. Other columns are ignored, and repeated rows give
    repeated results.
    """
    path = new_work_dir(documents.sparkSession, "personal-data")
    found = stage(find_candidates(documents), f"{path}/candidates")
    single = found.select(F.explode("spans").alias("span")).select(F.col("span.kind").alias("kind"), votes(F.col("span")).alias("v"), features(F.col("span")).alias("features"))
    single = stage(single.groupBy("kind", "v", "features").count(), f"{path}/patterns")
    counted = single.groupBy("kind", "v").agg(F.sum("count").alias("n")).collect()
    share, trust = estimate_reliabilities([(r["kind"], tuple(r["v"]), r["n"]) for r in counted])

    weight = [math.log(t / (1 - t)) for t in trust]
    prior = {kind: math.log(p / (1 - p)) for kind, p in share.items()}

    def voted(kind: Column, vote: Column) -> Column:
        return sum((vote[name] * w for name, w in zip(LABELERS, weight)), _lookup(kind, prior, 0.0))

    def probability(logit: Column) -> Column:
        return 1 / (1 + F.exp(-logit))

    # The classifier: how each feature moves the odds, learned from the probabilities above.
    p = probability(voted(F.col("kind"), F.col("v")))
    seen = single.select("kind", F.explode("features").alias("feature"), (F.col("count") * p).alias("yes"), (F.col("count") * (1 - p)).alias("no"))
    seen = seen.groupBy("kind", "feature").agg(F.sum("yes").alias("yes"), F.sum("no").alias("no")).collect()  # some 30 for each kind
    lift = {r["feature"]: math.log((r["yes"] + 1) / (r["no"] + 1)) - prior[r["kind"]] for r in seen}

    def judged(span: Column) -> Column:
        base = span["kind"] < len(BASE)
        names = F.array(*[F.lit(k.name) for k in KINDS])
        return F.struct(span["start"].alias("start"), F.get(names, span["kind"]).alias("kind"), span["end"].alias("end"), span["value"].alias("value"),
                        base.alias("base"), probability(voted(span["kind"], votes(span)) + F.aggregate(
                            features(span), F.lit(0.0), lambda total, f: total + _lookup(f, lift, 0.0))).alias("probability"))

    kept = F.filter(F.transform("spans", judged), lambda s: s["base"] | (s["probability"] >= 0.5))
    return found.select("doc_id", F.when(F.size("spans") > 0, kept).otherwise(F.array()).alias("spans"))
