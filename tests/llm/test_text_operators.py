"""Text operators against plain Python versions, on small made-up texts with odd rows."""

from __future__ import annotations

import base64
import hashlib
import itertools
import random
import re
import time

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from dosewise.llm import decontamination, html_text, language_id, mixing, near_duplicates, personal_data, quality, sharding, toxicity, warc
from dosewise.llm.components import connected_components
from dosewise.session import new_work_dir

SCHEMA = "doc_id long, text string, lang string, source string, node long, key string"


def make_texts() -> list[str | None]:
    """Made-up word salad with near copies, plus empty, blank, short, long and repeated texts."""
    rng = random.Random(3)
    vocabulary = ["".join(rng.choices("abcdeé", k=4)) for _ in range(300)]
    texts: list[str | None] = [None, "", "   \n ", "One", "one", "a b c", "A b  c", "word " * 3000]
    for _ in range(12):
        base = rng.choices(vocabulary, k=rng.randint(5, 160))
        texts.append(" ".join(base))
        for edits in (0, 1, 2, 4, 8):
            copy = base[:]
            for i in rng.sample(range(len(copy)), min(edits, len(copy))):
                copy[i] = rng.choice(vocabulary).title()
            texts.append("\n".join([" ".join(copy[:20]), " ".join(copy[20:])]))
    crowd = rng.choices(vocabulary, k=120)
    for _ in range(40):  # one large group of near copies around a common text
        copy = crowd[:]
        for i in rng.sample(range(120), rng.randint(0, 7)):
            copy[i] = "".join(rng.choices("uvwxyz", k=6))
        texts.append(" ".join(copy))
    return texts


@pytest.fixture(scope="module")
def texts():
    return make_texts()


@pytest.fixture(scope="module")
def documents(spark, texts):
    rows = [(i, t, None if i % 7 == 0 else "xx", None if i % 5 == 0 else "s", 1, "k") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


def fold(text: str | None) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


@pytest.mark.parametrize(("k", "percent"), [(4, 85), (5, 80), (2, 60)])
def test_near_duplicate_groups_equal_all_pairs(documents, texts, k, percent):
    sets = []
    for t in texts:
        w = re.findall(r"[^\x20\x09-\x0D]+", fold(t))
        sets.append({tuple(w[i:i + k]) for i in range(max(1, len(w) - k + 1))} if w else set())
    group = list(range(len(texts)))
    for a, b in itertools.combinations(range(len(texts)), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]) and group[a] != group[b]:
            low, high = sorted((group[a], group[b]))
            group = [low if g == high else g for g in group]
    found = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in near_duplicates.near_duplicate_groups(documents, k, percent).collect()}
    assert found == {i: (len(sets[i]), group[i]) for i in range(len(texts))}


def test_a_common_phrase_alone_makes_no_candidates(spark):
    """Made-up texts: 60 with one phrase of 12 words in common, and a pair of near copies among them."""
    rng = random.Random(8)
    texts = [" ".join([*(f"w{rng.random()}" for _ in range(300)), *(f"phrase{i}" for i in range(12))]) for _ in range(60)]
    texts.append(texts[0].replace("phrase5", "other"))
    sim = near_duplicates.Similarity(80)
    sets = list(near_duplicates.shingle_sets(pa.array(texts), 5))
    rows = [(int(s), i) for i, x in enumerate(sets) for s in near_duplicates.signatures(x, sim, near_duplicates.size_bands(1 << 10)).view("int64")]
    signed = spark.createDataFrame(rows, "signature long, node long").repartition("signature").sortWithinPartitions("signature", "node")
    found = signed.mapInArrow(near_duplicates._candidates, "a long, b long, tag long").withColumn("n", F.lit(1))
    likely = near_duplicates._likely_nodes(found, f"{new_work_dir(spark, 't-likely')}/likely")
    nodes = {r["a"] for r in likely.collect()}
    assert {0, 60} <= nodes and len(nodes) < 10


def test_near_duplicates_keep_one_and_all_columns(documents):
    kept = near_duplicates.keep_one_of_each_group(documents)
    assert kept.columns == documents.columns
    ids = {r[0] for r in kept.select("doc_id").collect()}
    assert {0, 1, 2} <= ids and 3 in ids and 4 not in ids


def test_components_of_a_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(30)] + [(50, 40), (7, 7)], "a long, b long")
    found = {r["node"]: r["component"] for r in connected_components(links, new_work_dir(spark, "t-components")).collect()}
    assert found == {i: 0 for i in range(31)} | {40: 40, 50: 40}


def test_contamination_equals_a_word_by_word_search(spark, documents, texts):
    items = [("7", " ".join(texts[20].split()[2:18])), ("10", texts[20]), ("9", "b C"), ("8", None), ("5", "..."), (None, texts[8]), ("7", "one")]
    words = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", fold(t))
    windows: dict[tuple, set] = {}
    for item, text in items:
        w = words(text)
        for i in range(max(0, len(w) - 9) or bool(w)) if item else ():
            windows.setdefault(tuple(w[i:i + 10]), set()).add(item)
    want = {}
    for i, t in enumerate(texts):
        w, hit, names = words(t), set(), set()
        for n in {len(k) for k in windows}:
            for j in range(len(w) - n + 1):
                if tuple(w[j:j + n]) in windows:
                    hit.update(range(j, j + n))
                    names |= windows[tuple(w[j:j + n])]
        want[i] = (len(w), len(hit), sorted(names))
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    found = decontamination.contaminated_documents(documents, benchmark).collect()
    assert {r["doc_id"]: (r["n_words"], r["n_hit"], r["items"]) for r in found} == want
    assert any(hit for _, hit, _ in want.values())


def test_quality_measures(documents, texts):
    for row in quality.quality_ledger(documents).collect():
        t = texts[row["doc_id"]] or ""
        w, seen, dup = re.findall(r"[^\x20\x09-\x0D]+", t), set(), 0
        for line in t.split("\n"):
            if line.strip():
                dup += line in seen
                seen.add(line)
        grams = [tuple(w[i:i + 8]) for i in range(len(w) - 7)]
        repeated = {j for i, g in enumerate(grams) if grams.count(g) > 1 for j in range(i, i + 8)} if len(set(grams)) < len(grams) and len(grams) < 500 else (
            set(range(len(w))) if len(grams) >= 500 else set())
        assert (row["n_words"], row["word_chars"], row["n_dup_lines"], row["n_repeat_words"]) == (len(w), sum(map(len, w)), dup, len(repeated))
        assert bool(row["failures"] & quality.mask(("few_words",))) == (len(w) < 20)


def test_rule_ablations(documents):
    ledger = quality.quality_ledger(documents)
    found = {r["rule"]: (r["failed"], r["only"]) for r in quality.ablations(ledger, "base-1").collect()}
    bits = [r[0] & 3 for r in ledger.select("failures").collect()]
    assert found == {"few_words": (sum(b & 1 for b in bits), bits.count(1)), "repetition": (sum(b >> 1 for b in bits), bits.count(2))}


def test_shards_hold_every_row_once(spark, documents):
    twice = documents.unionByName(documents.withColumn("doc_id", F.lit(None).cast("long")))
    placed = sharding.write_shards(twice, 3, f"{new_work_dir(spark, 't-shards')}/out", bucket_bytes=4000)
    rows = placed.collect()
    assert sorted((str(r["doc_id"]), str(r["text"])) for r in rows) == sorted((str(r["doc_id"]), str(r["text"])) for r in twice.collect())
    slots = [sorted(r["slot"] for r in rows if r["shard"] == s) for s in range(3)]
    assert all(s == list(range(len(s))) for s in slots) and max(map(len, slots)) - min(map(len, slots)) <= 1


def test_mixture_meets_its_targets(spark):
    rows = [(i, "w " * (1 + i % 4), ("en", "de", None)[i % 3], "big" if i % 5 else "small") for i in range(300)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    found = mixing.mixing_weights(docs, exponent=0.5).toPandas()
    for margin in ("source", "lang"):
        tokens = found.groupby(found[margin].fillna("?")).n_tokens.sum()
        target = tokens**0.5 / (tokens**0.5).sum()
        weighted = (found.n_tokens * found.weight).groupby(found[margin].fillna("?")).sum() / found.n_tokens.sum()
        assert ((weighted - target).abs() < 1e-3).all()
    assert found.probability.max() == pytest.approx(1) and found[found.probability == found.probability.max()].sampled.all()


def test_a_stray_document_does_not_shrink_the_mixture(spark):
    rows = [(i, "w " * 2000 + str(i), ("en", "de")[i % 2], "web") for i in range(400)] + [(400, "w w", "en", "stray")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    for rate in (1.0, 0.5, 3.0):
        taken = mixing.sample_mixture(docs, rate=rate).groupBy("doc_id").count().toPandas().set_index("doc_id")["count"]
        assert taken.drop(400).sum() == pytest.approx(400 * rate, rel=0.15) and taken[400] > rate
    found = mixing.mixing_weights(docs, rate=3.0).where("sampled").toPandas().set_index("doc_id").copies
    assert found.to_dict() == taken.to_dict()


@pytest.mark.parametrize(("targets", "shares"), [
    ({"en": 0.7, "de": 0.2, None: 0.1}, {"en": 0.7, "de": 0.2, "?": 0.1}),
    ({"en": 0.6}, {"en": 0.6, "de": 0.2, "?": 0.2}),  # the others divide what is left
    ({"en": 0.5, "de": 0.3, "fr": 0.2}, {"en": 5 / 12, "de": 0.25, "?": 1 / 3}),  # nothing is left: null keeps its share
    ({"en": 0, "de": 1}, {"en": 0, "de": 2 / 3, "?": 1 / 3}),
])
def test_mixture_meets_given_targets(spark, targets, shares):
    rows = [(i, "w w", ("en", "de", None)[i % 3], "s") for i in range(60)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    table = spark.createDataFrame([(k, float(v)) for k, v in targets.items()], "lang string, target double")
    found = mixing.mixing_weights(docs, targets={"lang": table}).toPandas()
    assert len(found) == 60
    weighted = (found.n_tokens * found.weight).groupby(found.lang.fillna("?")).sum() / found.n_tokens.sum()
    assert weighted.to_dict() == pytest.approx(shares, abs=1e-3)


def test_languages_and_rejection(spark):
    rng = random.Random(1)
    say = lambda letters: " ".join("".join(rng.choices(letters, k=5)) for _ in range(30))
    rows = [(i, say("abcde") if i % 2 else say("vwxyzé"), "one" if i % 2 else "two", "s") for i in range(120)]
    train = spark.createDataFrame(rows, "doc_id long, text string, lang string, score string")
    model = language_id.fit_language_model(train)
    odd = [(1, say("abcde"), None, "x"), (2, say("vwxyzé").upper(), None, "x"), (3, None, None, "x"), (4, "12 ...", None, "x"), (5, say("мнопрс"), None, "x")]
    found = {r["doc_id"]: (r["lang_pred"], r["accepted"]) for r in language_id.identify_languages(spark.createDataFrame(odd, train.schema), model).collect()}
    assert found[1] == ("one", True) and found[2] == ("two", True)
    assert found[3] == found[4] == ("und", False) and not found[5][1]


def test_toxicity_learns_marked_words(spark):
    rng = random.Random(2)
    rows = [(i, " ".join(rng.choices("abcdefghij", k=30)) + (" zorp! blick" if i % 4 == 0 else "")) for i in range(800)]  # made-up insults
    docs = spark.createDataFrame(rows + [(9000, None), (9001, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(600)], "doc_id long, toxic int")
    score = {r["doc_id"]: r["toxicity"] for r in toxicity.score_toxicity(docs, toxicity.fit_toxicity(docs, labels)).collect()}
    assert all((score[i] >= 0.7) == (i % 4 == 0) for i in range(600, 800))
    assert score[9000] == score[9001] < 0.7


@pytest.fixture
def small_ranges(spark, request):
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", request.param)
    yield
    spark.conf.set("spark.sql.files.maxPartitionBytes", before)


@pytest.mark.parametrize("small_ranges, compression", [("128m", "gzip"), ("1999", "none")], indirect=["small_ranges"])
def test_archives_round_trip(spark, small_ranges, compression):
    inner = "WARC/1.0\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:page:99>\r\nContent-Length: 2\r\n\r\nhi\r\n\r\n"  # a made-up record in a payload
    rows = [(3, "u", "<p>é</p>"), (1, None, "<p>é</p>"), (2, "a b\n", None), (4, "u", ""), (5, "u", f"x{inner * 50}y"), (6, "u", inner), (6, "u", inner)]
    path = f"{new_work_dir(spark, 't-warc')}/files"
    warc.write_archives(spark.createDataFrame(rows, "page_id long, url string, html string").coalesce(2), path, 3, compression)
    found = sorted(tuple(r) for r in warc.read_archives(spark, path).collect())
    first = {}
    for i, _, h in sorted(rows, key=lambda r: r[0]):
        first.setdefault(h or "", i)
    want = []
    for i, _, h in rows:
        data, f = (h or "").encode(), first[h or ""]
        want.append((i, len(data), base64.b32encode(hashlib.sha1(data).digest()).decode(), "response" if f == i else "revisit", None if f == i else f))
    assert sorted(found, key=str) == sorted(want, key=str)


@pytest.mark.parametrize("small_ranges", ["1500"], indirect=True)
def test_foreign_and_damaged_archives(spark, small_ranges):
    path = f"{new_work_dir(spark, 't-warc')}/files"

    def record(i: int, block: str, size: int | None = None) -> str:  # made-up records
        return f"WARC/1.1\r\nwarc-type: response\r\nWARC-Record-ID: <urn:page:{i}>\r\nContent-Length: {size or len(block)}\r\n\r\n{block}\r\n\r\n"

    files = [record(1, "WARC/1.0 is a format\n" * 300) + record(2, "a\r\n") + record(3, "WARC/1.0\r\n\nWARC/1.0\r\nx: y\r\n\r") + record(4, "broken off", 5000),
             "no record\r\n\r\n" + record(5, "unreachable"), record(6, "", 0) + "junk" + record(7, "unreachable")]
    for file in files:
        spark.createDataFrame([(file,)], "value string").coalesce(1).write.mode("append").text(path)
    found = {r["page_id"]: r["payload_bytes"] for r in warc.read_archives(spark, path).collect()}
    assert found == {1: 6300, 2: 3, 3: 28, 6: 0}


@pytest.mark.parametrize(("page", "text"), [
    (None, ""), ("", ""), ("plain &amp; simple", "plain & simple"),
    ("<p>one<p>two <b>three</b><script>x<y</script>", "one\n\ntwo three"),
    ("<ul><li>a<li>b</ul><ol><li>c<li>d</ol>", "- a\n- b\n\n1. c\n2. d"),
    ("<table><tr><td>ab<td>c<tr><td>d<td>efg</table>", "ab  c\nd   efg"),
    ("<div>shown</div><div style='display: none'>no</div><div hidden>no</div><p>end", "shown\n\nend"),
    ("<head><title>t</title><p>Hello", "Hello"), ("<html><head> <meta charset=x>\n<script>x</script>Hello <b>you", "Hello you"),
    ("<head><html><style>x</style><body>Hello", "Hello"),
    ("<div class='nav hidden md:block'>a</div><p title=\"the hidden cost of x\">b</p><i aria-hidden=true>c</i>", "a\n\nb\n\nc"),
    ("<b data-style='display:none'>a</b><b HIDDEN=''>no</b><b id=x style=\"color:red; Visibility : hidden !important\">no</b><b style=display:none>no</b>", "a"),
    ("<table><tbody><td>x<td>y<tr><td>z</table>", "x  y\nz"), ("<table><td>x</table>", "x"),
    ("a<table>b<tr>c<td>x</td><i>d</i></tr><tbody>e<p>f<tr><td>y</table>g", "abcde\n\nf\n\nx\ny\n\ng"),
    ("<table><form><caption>t<tr><td>x</form><td>y</table>", "t\nx  y"),
    ("<table><tr><td>x<table><tr><td>y</table></table><table><tr><td>z<tr><table><td>w", "x y\n\nz\n\nw"),
    ("<div>" * 5000 + "deep", "deep"),
    ("<pre>\n a\n  b<br>c \n\n\n d\n</pre>e", " a\n  b\nc\n\n\n d\n\ne"), ("a <b> b</b> <i> c</i>", "a b c"),
    ("<ul><li>a<ul><li>b<li>c<br>d</ul><li><p>e<p>f</ul>g", "- a\n  - b\n  - c\n    d\n- e\n\n  f\n\ng"),
    ("<ol start=5><li>a<li value='9'>b<li>c<li></ol>", "5. a\n9. b\n10. c\n11."), ("<ul><li><ul><li>a</ul></ul>", "- - a"),
    ("x<svg><title>no</title><text>a</text><text>b</text></svg>", "x\na\nb"), ("a > b < c <", "a > b < c <"), ("a<b title='>'>b</b> <i x=\"y>c", "ab c"),
    ("<table><tr><td>" * 3000 + "deep", "deep"), ("a <b", "a"),
])
def test_visible_text(page, text):
    assert html_text.visible_text(page) == text


def test_personal_data_spans(spark):
    # Made-up addresses and numbers.
    rows = [(1, "é a.b@c.de_x@y.org, 1.2.3.4.5.6.7.8 and 999.1.1.1"), (2, "card 4111 1111 1111 1111 or 4111111111111112, +49 (30) 1234-5678."),
            (3, None), (4, ""), (5, "a" * 50000 + "9" * 50000), (None, "x@y.z"), (None, "x@y.z")]
    found = personal_data.find_personal_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    spans = {r["doc_id"]: [(s["kind"], s["value"], s["start"]) for s in r["spans"] if s["base"]] for r in found}
    assert spans[1] == [("email", "a.b@c.de", 2), ("email", "_x@y.org", 10), ("ip", "1.2.3.4", 20), ("ip", "5.6.7.8", 28)]
    assert spans[2] == [("card", "4111 1111 1111 1111", 5), ("phone", "+49 (30) 1234-5678", 46)]
    assert spans[3] == spans[4] == spans[5] == [] and len(found) == 7 and spans[None] == [("email", "x@y.z", 0)]


@pytest.mark.parametrize("page", [
    "<div>" * 20000 + "x", "<p><button>" + "<div>" * 20000 + "x", '<a b="' * 7000 + "x", "<a b='" * 7001 + ">x", '<a b="x>' * 5001 + "x", "<!" * 20000,
    "<a " * 20000, "<div>" * 10000 + "<td>" * 10000, "</p>" * 20000, "<ul><li>" * 5000, "<i>" * 20000 + "</b>" * 20000, "<b x='" + '="' * 20000,
])
def test_damaged_pages_take_no_longer_than_others(page):
    began = time.monotonic()
    html_text.visible_text(page)
    assert time.monotonic() - began < 1


def test_empty_tables(spark, documents):
    none = documents.limit(0)
    benchmark = spark.createDataFrame([], "item_id long, text string")
    assert near_duplicates.near_duplicate_groups(none).count() == 0
    assert decontamination.contaminated_documents(none, benchmark).count() == 0
    assert quality.quality_ledger(none).count() == 0
    assert mixing.mixing_weights(none).count() == 0
    assert sharding.write_shards(none, 4, f"{new_work_dir(spark, 't-empty')}/out").count() == 0
    assert language_id.identify_languages(none, language_id.fit_language_model(none)).count() == 0
    assert personal_data.find_personal_data(none).count() == 0


def test_wanted_rows_are_found_by_shuffled_joins(spark):
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        rows = spark.range(-500, 500).selectExpr("id as reader", "'t' || id as text")
        wanted = spark.range(-500, 2000, 7).selectExpr("id as reader", "id % 2 = 0 as crowded")
        found = near_duplicates._only_wanted(rows, wanted, "reader").collect()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert sorted(tuple(r) for r in found) == [(i, f"t{i}", i % 2 == 0) for i in range(-500, 500, 7)]


def test_near_duplicates_with_repeated_and_missing_ids(spark):
    common = " ".join(f"w{i}" for i in range(60))
    rows = [(1, common), (1, common), (1, "quite another text of more than five words"), (None, common + " end"), (None, None), (7, common + " x")]
    found = near_duplicates.near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted((r["doc_id"] or 0, r["n_shingles"], r["component_id"]) for r in found.collect() if r["n_shingles"]) == [
        (0, 57, 1), (1, 4, 1), (1, 56, 1), (1, 56, 1), (7, 57, 1)]


def test_filters_decide_on_rows_not_on_ids(spark):
    common, passage = (" ".join(f"{c}{i}" for i in range(60)) for c in "wp")
    clean = [" ".join(f"{c}{i}" for i in range(40)) for c in "abc"]
    schema = "doc_id long, text string, row string"
    rows = [(1, common, "x"), (1, common, "x"), (1, clean[0], "x"), (None, common + " end", "x"), (None, clean[1], "x"), (None, None, "x"),
            (5, passage, "x"), (5, clean[2], "x"), (None, passage + " end", "x")]
    docs = spark.createDataFrame(rows, schema)
    texts = lambda found: sorted(r["text"] or "" for r in found.collect())
    assert texts(near_duplicates.keep_one_of_each_group(docs)) == sorted([common, *clean, passage, ""])
    benchmark = spark.createDataFrame([(1, passage)], "item_id long, text string")
    kept = decontamination.drop_contaminated(docs, benchmark)
    assert kept.columns == docs.columns and texts(kept) == sorted([common, common, common + " end", *clean, ""])
    assert {r["text"] for r in mixing.sample_mixture(docs.where("doc_id is null"), rate=4.0).collect()} == {common + " end", clean[1], None, passage + " end"}


def test_short_benchmark_items_drop_only_texts_made_of_them(spark):
    passage = " ".join(f"p{i}" for i in range(12))
    rows = [(1, "so the answer is on the next page of this book"), (2, "The answer"), (3, f"we read {passage} " + "and more " * 30), (4, None)]
    benchmark = spark.createDataFrame([(1, "the"), (1, passage), (2, "the answer"), (None, "next page of this book")], "item_id long, text string")
    kept = decontamination.drop_contaminated(spark.createDataFrame(rows, "doc_id long, text string"), benchmark)
    assert sorted(r["doc_id"] for r in kept.collect()) == [1, 4]
