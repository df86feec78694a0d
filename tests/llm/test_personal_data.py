"""Personal data against plain regular expressions. All addresses, numbers and credentials are made up."""

from __future__ import annotations

import random
import re
import time

from pyspark.sql import functions as F

from dosewise.llm.personal_data import find_personal_data


def luhn(digits: str) -> bool:
    return sum(sum(divmod(int(c) * (1 + i % 2), 10)) for i, c in enumerate(reversed(digits))) % 10 == 0


def plain_spans(text: str) -> list[tuple]:
    rules = (
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(x) < 256 for x in m.split("."))),
        ("card", r"[0-9]([\x20-]?[0-9])+", lambda m: 12 <= len(d := re.sub("[^0-9]", "", m)) <= 19 and luhn(d)),
        ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(re.sub("[^0-9]", "", m)) <= 15),
    )
    found = [(m.start(), i, name, m.end()) for i, (name, pattern, good) in enumerate(rules) for m in re.finditer(pattern, text) if good(m[0])]
    return [(name, start, end) for start, _, name, end in sorted(found)]


def make_text(rng: random.Random) -> str:
    parts = ["a.b@c.de", "x@y", "@z.org", "1.2.3.4", "999.1.2.3", "5.6.7.8.9.10.11.12", "4111 1111 1111 1111", "4111111111111112", "+49 (30) 1234-5678",
             "+1", "é", "word", "-", "12-34", "0", "+", ".", " ", " ", "\n", "a_b%c+d-e.f@g-h.i-j.k", "0000000000000000"]
    return "".join(rng.choice(parts) + rng.choice(["", " "]) for _ in range(rng.randint(0, 40)))


def test_base_spans_equal_plain_expressions(spark):
    rng = random.Random(5)
    texts = [make_text(rng) for _ in range(400)]
    found = find_personal_data(spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, spans string")).collect()
    assert len(found) == len(texts)
    for row in found:
        assert [(s["kind"], s["start"], s["end"]) for s in row["spans"] if s["base"]] == plain_spans(texts[row["doc_id"]])
        assert all(texts[row["doc_id"]][s["start"]: s["end"]] == s["value"] for s in row["spans"])


def test_secrets_are_found_and_clean_texts_left_alone(spark):
    rng = random.Random(6)
    words = lambda: " ".join("".join(rng.choices("aeiounrst", k=rng.randint(2, 7))) for _ in range(40))
    rows = [(i, f'{words()} token = "{rng.getrandbits(160):040x}" {words()}') for i in range(20)] + [(100 + i, f"{words()} the secret: be kind. {words()}") for i in range(20)]
    found = {r["doc_id"]: [s["kind"] for s in r["spans"]] for r in find_personal_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert all(kinds == (["secret"] if i < 100 else []) for i, kinds in found.items())


def test_time_follows_the_number_of_matches(spark):
    def seconds(matches: int) -> float:
        began = time.monotonic()
        docs = spark.range(1).select(F.col("id").alias("doc_id"), F.array_join(F.transform(
            F.sequence(F.lit(1), F.lit(matches)), lambda i: F.concat(F.lit("a"), i.cast("string"), F.lit("@b.org"))), " ").alias("text"))
        assert find_personal_data(docs).select(F.size("spans")).first()[0] == matches
        return time.monotonic() - began

    seconds(100)
    assert seconds(16000) < 4 * seconds(4000) + 2
