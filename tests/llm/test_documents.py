"""Operators on documents against plain Python, over small rows made up for the tests."""

import hashlib
import random
import re
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from feedflat.llm.exact_duplicates import exact_duplicates, without_duplicates
from feedflat.llm.personal_data import RULES, personal_data
from feedflat.llm.similar_documents import similar_documents, without_similar
from feedflat.llm.source_mix import mix_report, mixed

WORDS = [f"w{n}" for n in range(400)]
# An extra column whose name an operator uses itself.
SCHEMA = "doc_id long, text string, source string, name string"


def _varied_texts() -> list[str | None]:
    draw = random.Random(4)
    base = [" ".join(draw.choices(WORDS, k=k)) for k in (3, 5, 40, 40, 80, 200)]
    near = []
    for text in base[2:5]:
        for _ in range(25):
            words = text.split()
            for _ in range(draw.randint(0, 2)):
                words[draw.randrange(len(words))] = draw.choice(WORDS)
            near.append(" ".join(words))
    return [None, "", " \t", "a", "A", "a  b", "a\n b", "a b ", *base, *near, *near[:10], "x" * 5000, "x" * 4999 + "y"]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(n, t, [None, "s", "t", "u"][n % 4], "n") for n, t in enumerate(_varied_texts())]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.mark.parametrize("block_bytes", [16384, 700])
def test_exact_duplicates_are_equal_texts(docs, block_bytes):
    rows = docs.collect()
    plain = {r.doc_id: re.sub(r"[\x20\x09-\x0D]+", " ", r.text or "") for r in rows}
    found = exact_duplicates(docs, block_bytes=block_bytes).collect()
    assert len(found) == len(rows)
    for r in found:
        group = [i for i, t in plain.items() if t == plain[r.doc_id]]
        assert (r.keep_id, r.group_size, r.kept) == (min(group), len(group), r.doc_id == min(group))
        assert r.text_sha256 == hashlib.sha256(plain[r.doc_id].encode()).hexdigest()


def test_one_of_repeated_rows_stays(spark, no_docs):
    rows = spark.createDataFrame([(1, "a b"), (1, "a b"), (None, "a  b"), (2, "c"), (None, "d"), (None, "d")], "doc_id long, text string")
    assert sorted(map(str, without_duplicates(rows).collect())) == [
        "Row(doc_id=1, text='a b')", "Row(doc_id=2, text='c')", "Row(doc_id=None, text='d')"]
    assert exact_duplicates(no_docs).isEmpty()


def _shingles(text: str | None) -> set[tuple[str, ...]]:
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
    return {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set()


def test_similar_documents_are_the_components_of_all_pairs(docs, no_docs):
    sets = {r.doc_id: _shingles(r.text) for r in docs.collect()}
    root = {i: i for i in sets}

    def find(x):
        return x if root[x] == x else find(root[x])

    for a, b in combinations(sets, 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
            x, y = sorted((find(a), find(b)))
            root[y] = x
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in similar_documents(docs).collect()}
    assert found == {i: (len(s), find(i)) for i, s in sets.items()}
    kept = without_similar(docs)
    assert kept.columns == docs.columns and kept.count() == len({find(i) for i in sets})
    assert similar_documents(no_docs).isEmpty()


def test_mix_comes_near_its_targets(spark, no_docs):
    draw = random.Random(2)
    rows = [(n, " ".join(["w"] * draw.randint(1, 60)), draw.choice(["a", "a", "a", "b", "c", None]), "n") for n in range(900)]
    docs = spark.createDataFrame([*rows, (900, None, "a", "n"), (901, "", "d", "n")], SCHEMA)
    found = {r.doc_id: r for r in mix_report(docs).collect()}
    assert len(found) == 902 and found[900].taken == found[901].taken == 0
    sizes, taken = Counter(), Counter()
    for n, text, source, _ in rows:
        assert found[n].size == len(text.split()) and found[n].taken in range(0, 3 * found[n].size + 1, found[n].size)
        sizes[source] += found[n].size
        taken[source] += found[n].taken
    # Weights 5, 2, 1 and 5 of all words; what the small sources can't take goes to the others by weight.
    weights, targets, left = {"a": 5, "b": 2, "c": 1, None: 2}, {}, sum(sizes.values())
    while True:
        level = left / sum(w for s, w in weights.items() if s not in targets)
        full = [s for s in weights if s not in targets and level * weights[s] > 3 * sizes[s]]
        if not full:
            break
        targets |= {s: 3 * sizes[s] for s in full}
        left -= sum(3 * sizes[s] for s in full)
    targets |= {s: level * weights[s] for s in weights if s not in targets}
    for n, _, source, _ in rows:
        assert found[n].target == pytest.approx(targets[source])
    for source, target in targets.items():
        assert taken[source] == pytest.approx(target, abs=60)
    copies = mixed(docs)
    assert copies.columns == docs.columns
    assert {r.doc_id: r["count"] for r in copies.groupBy("doc_id").count().collect()} == {
        i: r.taken // r.size for i, r in found.items() if r.taken}
    assert mix_report(no_docs).isEmpty()


def test_a_very_long_document_does_not_end_the_draw(spark):
    draw = random.Random(3)
    # Half of source "a" is to be drawn; the small documents alone can fill it in each of the draws.
    sizes = [("a", draw.randint(5, 60)) for _ in range(600)] + [("a", 9000), ("b", 14000), ("b", 14000)]
    docs = spark.createDataFrame([(n, "w " * size, source, "n") for n, (source, size) in enumerate(sizes)], SCHEMA).cache()
    for seed in range(4):
        found = mix_report(docs, weights=(1, 3), seed=seed).where("source_size != 28000").groupBy("target").agg(
            F.sum("taken").alias("taken")).collect()
        assert [r.taken for r in found] == [pytest.approx(r.target, rel=0.005) for r in found]


def test_documents_are_drawn_as_often_as_their_odds_say(spark):
    # 60 sources of the same documents; each is to give half of its words once more or for the first time.
    # They are large enough for the documents that close the last gap not to count.
    sizes = [4] * 600 + [16] * 300 + [64] * 150
    docs = spark.range(60 * len(sizes)).select(
        F.col("id").alias("doc_id"), F.expr(f"repeat('w ', array({','.join(map(str, sizes))})[id % {len(sizes)}])").alias("text"),
        (F.col("id") / len(sizes)).cast("int").cast("string").alias("source"), F.lit(99).alias("_size"))
    found = mix_report(docs, weights=(1, 3)).groupBy("size").agg(
        F.avg(F.col("taken") / F.col("size") - F.floor(F.col("target") / F.col("source_size"))).alias("drawn")).collect()
    low, high = 0.0, 1.0
    chance = lambda size, level: 1 / (1 + 1 / (level * size ** 0.5))
    for _ in range(50):
        level = (low + high) / 2
        low, high = (level, high) if sum(n * chance(n, level) for n in sizes) < sum(sizes) / 2 else (low, level)
    assert {r["size"]: r.drawn for r in found} == {n: pytest.approx(chance(n, level), abs=0.02) for n in set(sizes)}
    assert mixed(docs.where("source = '7'")).select("_size").distinct().collect() == [(99,)]


# Addresses, numbers and names are made up.
PERSONAL = [
    None, "", "é a.b@c.example, x@y and a@b.c_d@e.example", "1.2.3.4 256.1.1.1 1.2.3.4.5.6.7.8 01.002.3.255 1..2",
    "4111 1111 1111 1111 and 4111111111111112 and 4111-1111-1111-1111-1", "+1 (017) 555-7713. +12 345 +999999999999999999",
    "9" * 3000 + " " + "1.2.3.4 " * 600, "call +44 20 7946 0018 or mail me@home.example or 10.0.0.1"]


def _luhn(digits: str) -> bool:
    return sum(sum(divmod(int(c) * (1 + i % 2), 10)) for i, c in enumerate(reversed(digits))) % 10 == 0


def test_rules_find_personal_data(spark, no_docs):
    docs = spark.createDataFrame(list(enumerate(PERSONAL)), "doc_id long, text string")
    patterns = [r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
                r"[0-9]([\x20-]?[0-9])+", r"\+[0-9][\x20().0-9-]+[0-9]"]
    digits = lambda v: re.sub("[^0-9]", "", v)
    checks = [lambda v: True, lambda v: all(int(x) <= 255 for x in v.split(".")),
              lambda v: 12 <= len(digits(v)) <= 19 and _luhn(digits(v)), lambda v: 9 <= len(digits(v)) <= 15]
    assert len(RULES) == len(patterns)
    for r in personal_data(docs).collect():
        text = PERSONAL[r.doc_id] or ""
        expected = sorted((m.start(), k, m.end()) for k, p in enumerate(patterns) for m in re.finditer(p, text) if checks[k](m[0]))
        assert [tuple(s) for s in r.base] == expected
        assert set(map(tuple, r.base)) <= set(map(tuple, r.spans))
    assert personal_data(no_docs).isEmpty()


def test_trees_find_what_no_rule_is_certain_of(spark, no_docs):
    """Numbers and secrets are made up for the test; a third of the national ones has no word before it."""
    draw = random.Random(4)
    number = lambda form: "".join(draw.choice("23456789") if c == "9" else c for c in form)
    rows = []
    for n in range(900):
        kind = ["international", "national", "unnamed", "invoice", "date", "secret", "commit", "plain"][n % 8]
        middle = {
            "international": number("+44 99 9999 9999"), "national": "phone " + number("(099) 9999 9999"),
            "unnamed": number("(099) 9999 9999"), "invoice": "invoice " + number("99999-99999-9"),
            "date": f"2023-{n % 9 + 1:02}-1{n % 9} 10", "secret": 'token = "' + number("a9b99c9d9e99f999a99b9") + '"',
            "commit": "commit " + number("a9b99c9d9e99f999a99b9") + " of", "plain": "nothing"}[kind]
        rows.append((n, kind, f"some words and {middle} more words"))
    docs = spark.createDataFrame(rows, "doc_id long, kind string, text string")
    found = {r.doc_id: r for r in personal_data(docs).collect()}
    added = {}
    for n, kind, text in rows:
        more = [text[s.start:s.end] for s in found[n].spans if s not in found[n].base]
        added.setdefault(kind, []).append(bool(more))
    share = {kind: sum(hits) / len(hits) for kind, hits in added.items()}
    assert all(found[n].base for n, kind, _ in rows if kind == "international")
    assert min(share["national"], share["unnamed"], share["secret"]) >= 0.9, share
    assert max(share["invoice"], share["date"], share["commit"], share["plain"]) <= 0.05, share


def test_null_ids_are_documents_of_their_own(spark):
    rows = spark.createDataFrame([(None, "a b c d e f"), (None, "a b c d e f"), (7, "A b c d e f")], "doc_id long, text string")
    assert sorted(map(str, similar_documents(rows).collect())) == [
        "Row(doc_id=7, n_shingles=2, component_id=7)"] + ["Row(doc_id=None, n_shingles=2, component_id=7)"] * 2
    assert personal_data(rows.withColumn("row", F.lit(0))).count() == 3
