"""Shingle join, ranked search and token alignment against brute force. All texts are made up for the tests."""

from __future__ import annotations

import collections
import hashlib
import math
import os
import random
import re

import pytest
import sentencepiece
import tokenizers

from tempest.llm import components
from tempest.llm.jaccard_join import _meetings, jaccard_groups
from tempest.llm.lexical_search import search
from tempest.llm.token_alignment import align_tokenizers

SCHEMA = "doc_id long, text string, component long, score string, block int"
LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
ODD = [None, "", " \n\t ", "One", "one", "a b", "A  B\n", "x " * 400, "é€𝄞 日本語 <|endoftext|> </s>\x00 #!", "  two  spaces ",
       "\n\nlines\n of text\n", "tab\tand blank   end", "word" * 5000]


@pytest.fixture(scope="module")
def texts() -> list[tuple[int | None, str | None]]:
    """Random texts with near copies, repeated rows, ties, odd texts and a null doc_id."""
    rng = random.Random(11)
    rows: list[tuple[int | None, str | None]] = []
    for _ in range(15):
        base = [f"w{rng.randrange(400)}" for _ in range(rng.randrange(3, 150))]
        for _ in range(rng.randrange(1, 9)):
            own = list(base)
            for _ in range(rng.choice([0, 1, 1, 2, 4])):
                own[rng.randrange(len(own))] = rng.choice(["New", "other", "naïve,"])
            rows.append((len(rows) * 2 + 5, " ".join(own)))
    rows += [(1000 + i, t) for i, t in enumerate(ODD)]
    return [*rows, rows[3], (2000, " ".join(f"w{rng.randrange(400)}" for _ in range(40_000))), (None, rows[0][1])]


@pytest.fixture(scope="module")
def documents(spark, texts):
    return spark.createDataFrame([(i, t, 7, "own", 1) for i, t in texts], SCHEMA).repartition(3)


def shingles(text: str | None, n: int) -> frozenset:
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))
    if len(words) < n:
        return frozenset([tuple(words)] if words else [])
    return frozenset(tuple(words[i:i + n]) for i in range(len(words) - n + 1))


@pytest.mark.parametrize(("n", "percent", "block"), [(3, 90, 4_000_000), (2, 80, 100), (1, 60, 30)])
def test_jaccard_groups_equal_all_pairs(documents, texts, n, percent, block):
    sets = {i: shingles(t, n) for i, t in texts if i is not None}
    component = {i: i for i in sets}
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and
             100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    for _ in sets:
        for a, b in links:
            component[a] = component[b] = min(component[a], component[b])
    want = [(i, len(shingles(t, n)), component.get(i)) for i, t in texts]
    got = [tuple(r) for r in jaccard_groups(documents, n, percent, block).collect()]
    assert sorted(got, key=str) == sorted(want, key=str)


def test_guests_of_a_large_group_come_in_bounded_parts(spark):
    known = spark.range(2_000).selectExpr(
        "7L AS group", "pmod(id, 20) AS block", "20L AS blocks", "id AS doc_id", "10L AS n_shingles", "1L AS n_bytes", "X'00' AS packed", "id AS component")
    rows = _meetings(known, known.where("doc_id >= 100"), 2_000).select("block", "part", "doc_id", "guest").collect()
    together = collections.defaultdict(lambda: ([], []))
    for r in rows:
        together[r["block"], r["part"]][r["guest"]].append(r["doc_id"])
    assert max(10 * (len(hosts) + len(guests)) for hosts, guests in together.values()) < 3_000  # 20,000 if all guests came at once
    met = {(g, h) for hosts, guests in together.values() for g in guests for h in hosts}
    assert met >= {(g, h) for g in range(100, 2_000, 37) for h in range(2_000) if g % 20 != h % 20}


def test_steps_of_components_have_short_plans(spark, monkeypatch):
    joins, write = [], components.stored

    def stored(df, name):
        joins.append(df._jdf.queryExecution().optimizedPlan().toString().count("Join "))
        return write(df, name)

    monkeypatch.setattr(components, "stored", stored)
    found = components.connected_components(spark.range(1, 40).selectExpr("id AS a", "id - id % 13 AS b"))
    assert {(r["node"], r["component"]) for r in found.collect()} == {(i, i - i % 13) for i in range(13, 39)} | {(i, 0) for i in range(13)}
    assert max(joins) <= 3


def test_search_ranks_as_scoring_every_document_does(spark, documents, texts):
    rng = random.Random(5)
    items = [(k, " ".join(f"w{rng.randrange(400)}" for _ in range(rng.randrange(1, 60)))) for k in range(25)]
    items += [(90, None), (91, "..."), (92, "nowhere"), (93, "One one NEW naïve"), (93, "w1 w1 w2")]
    terms = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", (text or "").translate(LOWER))
    counts = [(i, collections.Counter(terms(t))) for i, t in texts]
    n, length = sum(bool(c) for _, c in counts), sum(c.total() for _, c in counts)
    holding = collections.Counter(t for _, c in counts for t in c)
    want = []
    for item, text in items:
        scores = []
        for doc_id, own in counts:
            size = 25 + 75 * own.total() * n // length
            scores.append((-sum(math.floor(1000 * math.log((2 * n + 2) / (2 * holding[t] + 1))) * (10**9 * own[t] // (1000 * own[t] + 8 * size))
                                for t in terms(text) if t in own), doc_id))
        best = sorted(s for s in scores if s[0] < 0 and s[1] is not None)[:10]
        want += [(item, rank + 1, doc_id, -score) for rank, (score, doc_id) in enumerate(best)]
    found = search(documents, spark.createDataFrame(items, "item_id long, text string"))
    assert sorted(tuple(r) for r in found.collect()) == sorted(want)


def test_token_alignment_equals_byte_by_byte_comparison(documents, texts):
    folder = os.environ["TOKENIZER_DIR"]
    a = tokenizers.Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    a.encode_special_tokens = True
    b = sentencepiece.SentencePieceProcessor(model_file=f"{folder}/piece_bpe_32k.model")

    def owners(tokens: list[int], sizes: list[int]) -> list[int]:
        return [k for k, n in enumerate(sizes) for _ in range(n)]

    aligned = []
    for doc_id, text in texts:
        data = f" {text or ''}".encode()
        ids_a, ids_b = a.encode(data.decode(), add_special_tokens=False).ids, b.encode(text or "")
        sizes_a = [len(a.id_to_token(i)) for i in ids_a]  # one letter for each byte
        sizes_b = [1 if b.is_byte(i) else len(b.id_to_piece(i).replace("▁", " ").encode()) for i in ids_b]
        if not text or sum(sizes_a) != len(data) or sum(sizes_b) != len(data):
            aligned.append((doc_id, [], [], [], []))
            continue
        pairs = list(zip(owners(ids_a, sizes_a), owners(ids_b, sizes_b)))
        ends = [k + 1 for k in range(len(data)) if k + 1 == len(data) or all(x != y for x, y in zip(pairs[k], pairs[k + 1]))]
        groups = ["|".join(",".join(str(ids[k]) for k in sorted({p[side] for p in pairs[low:high]}))
                           for side, ids in enumerate((ids_a, ids_b))) for low, high in zip([0, *ends], ends)]
        aligned.append((doc_id, ids_a, ids_b, groups, [(ids_a[x], ids_b[y]) for x, y in sorted(set(pairs))]))
    counts = collections.Counter(p for *_, links in aligned for p in set(links))
    most = collections.defaultdict(int)
    for (x, _), n in counts.items():
        most[x] = max(most[x], n)
    want = [(i, len(x), len(y), len(g), len(links), sum(counts[p] == most[p[0]] for p in links), sum(counts[p] for p in links),
             hashlib.sha256(";".join(g).encode()).hexdigest() if g else "") for i, x, y, g, links in aligned]
    got = [tuple(r) for r in align_tokenizers(documents).collect()]
    assert sorted(got, key=str) == sorted(want, key=str)


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert jaccard_groups(none).isEmpty() and align_tokenizers(none).isEmpty()
    items = spark.createDataFrame([(1, "word")], "item_id long, text string")
    assert search(none, items).isEmpty() and search(items.selectExpr("item_id AS doc_id", "text"), items.limit(0)).isEmpty()
