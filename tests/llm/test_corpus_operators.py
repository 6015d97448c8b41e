"""The corpus operators against brute force, on small rows with odd ones among them. All texts are made up for the tests."""

from __future__ import annotations

import collections
import hashlib
import itertools
import random
import re
import time

import pytest
from pyspark.sql import functions as F

from tempest.llm import repeats
from tempest.llm.components import connected_components
from tempest.llm.decontamination import find_benchmark_items, question_and_answer
from tempest.llm.html_text import extract_text, main_text
from tempest.llm.language import identify_language, learn_profiles
from tempest.llm.mixing import key_range, mix_sources
from tempest.llm.neardup import near_duplicates
from tempest.llm.personal_data import find_personal_data, learn_contexts, redact_personal_data, span_list
from tempest.llm.quality import base_failed, quality_verdicts, text_statistics
from tempest.llm.repeats import remove_repeats
from tempest.llm.toxicity import fit_toxicity, score_toxicity
from tempest.llm.urls import filter_urls

SCHEMA = "doc_id long, text string, source string, verdict string, part int, component long"


def sentence(rng: random.Random, n: int, words: int = 3000) -> list[str]:
    return [f"w{rng.randrange(words)}" for _ in range(n)]


@pytest.fixture(scope="module")
def texts() -> dict[int, str | None]:
    """Random texts, copies, near copies, and odd rows: null, empty, blank, one word, repeated words, very long."""
    rng = random.Random(3)
    rows: dict[int, str | None] = {}
    for group in range(12):
        base = sentence(rng, rng.randrange(5, 120))
        for _ in range(rng.randrange(1, 7)):
            own = list(base)
            for _ in range(rng.randrange(0, 6)):
                own[rng.randrange(len(own))] = rng.choice(["New", "other", "é€𝄞"])
            rows[len(rows) * 3 + group % 2] = " ".join(own)
    odd = [None, "", " \n\t ", "One", "one", "a b", "A  B\n", "x " * 400, "line one here\nline one here\n\n", " ".join(sentence(rng, 30_000))]
    return rows | {1000 + i: t for i, t in enumerate(odd)}


@pytest.fixture(scope="module")
def documents(spark, texts):
    rows = [(i, t, f"s{i % 3}" if i % 7 else None, "own", 1, 2) for i, t in texts.items()]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


@pytest.mark.parametrize("length", [2, 5])
def test_near_duplicates_equal_all_pairs(documents, texts, length):
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    sets = {}
    for i, text in texts.items():
        w = words_of((text or "").translate(lower))
        sets[i] = {tuple(w[k:k + length]) for k in range(max(1, len(w) - length + 1))} if w else set()
    label = {i: i for i in sets}
    for a, b in itertools.combinations(sorted(sets), 2):
        if sets[a] | sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
            low, high = sorted((label[a], label[b]))
            label = {i: low if x == high else x for i, x in label.items()}
    got = {r[0]: tuple(r[1:]) for r in near_duplicates(documents, length).collect()}
    assert got == {i: (len(sets[i]), label[i], label[i] == i) for i in sets}


def test_components_of_a_long_path(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, 101), (100, 101), (7, 7)]
    got = {r[0]: r[1] for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {i: 0 for i in range(41)} | {100: 100, 101: 100}


def without_repeats(texts: dict[int, str | None]) -> dict[int, tuple]:
    data = {i: (t or "").encode() for i, t in texts.items()}
    first: dict[bytes, int] = {}
    for i in sorted(data):
        for p in range(len(data[i]) - 49):
            first.setdefault(data[i][p:p + 50], i)
    expected = {}
    for i, own in data.items():
        gone = bytearray(len(own))
        for p in range(len(own) - 49):
            if first[own[p:p + 50]] < i:
                gone[p:p + 50] = b"\1" * 50
        kept = bytes(c for c, g in zip(own, gone) if not g)
        expected[i] = (len(own), sum(gone), len(re.findall(b"\1+", gone)), hashlib.sha256(kept).hexdigest())
    return expected


def test_repeats_equal_brute_force(documents, texts):
    assert {r[0]: tuple(r[1:]) for r in remove_repeats(documents).collect()} == without_repeats(texts)


def test_a_common_first_line_does_not_fill_one_part(spark, monkeypatch):
    rng = random.Random(12)
    monkeypatch.setattr(repeats, "SAMPLE", 1)
    monkeypatch.setattr(repeats, "SLICE", 100)
    texts = {i: "A line that every text of this source has.\n" + " ".join(sentence(rng, 12, 10**6)) for i in range(2000)}
    texts |= {2000 + i: texts[i][:60 + i] for i in range(50)}
    documents = spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(4)
    assert {r[0]: tuple(r[1:]) for r in remove_repeats(documents).collect()} == without_repeats(texts)
    runs = documents.mapInArrow(repeats._sorted_runs(50, 64, repeats._common_grams(documents)),
                                "part int, n long, size long, run binary, doc_id long, begins array<long>, ends array<long>")
    sizes = [r[1] for r in runs.where("run IS NOT NULL").groupBy("part").agg(F.sum("n")).collect()]
    assert max(sizes) < 3 * sum(sizes) / 64


def test_text_statistics(documents, texts):
    got = {r["doc_id"]: (r["n_words"], r["word_chars"], r["n_dup_lines"], r["n_repeat_words"], r["failed"])
           for r in text_statistics(documents).withColumn("failed", base_failed()).collect()}
    for i, text in texts.items():
        w = words_of(text)
        lines = [x for x in (text or "").split("\n") if words_of(x)]
        windows = collections.Counter(tuple(w[k:k + 8]) for k in range(len(w) - 7))
        repeated = {p for k in range(len(w) - 7) if windows[tuple(w[k:k + 8])] > 1 for p in range(k, k + 8)}
        assert got[i] == (len(w), sum(map(len, w)), len(lines) - len(set(lines)), len(repeated),
                          len(w) < 20 or 100 * len(repeated) > 30 * len(w))


def test_learned_rules_reject_what_labels_call_bad(spark):
    rng = random.Random(1)
    rows = [(i, " ".join(w + ("###" if i % 4 == 0 else "") for w in sentence(rng, 60))) for i in range(600)]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 4 != 0)) for i in range(300)] + [(None, 0), (5, None)], "doc_id long, quality int")
    kept = {r["doc_id"]: r["kept"] for r in quality_verdicts(documents, labels).collect()}
    assert all(kept[i] == (i % 4 != 0) for i in range(600))


def test_url_rules(spark):
    rules = spark.createDataFrame([("org", "/", "allow"), ("example.org", "/es/", "block"), ("example.org", "/en/1", "block"),
                                   (None, "/", "block")], "host string, path string, verdict string")
    urls = {"http://A.Example.ORG/es/x?q=/en/1": ("a.example.org", "/es/x", "example.org/es/", "block"),
            "https://example.org/en/12#a": ("example.org", "/en/12", "example.org/en/1", "block"),
            "https://badexample.org/es/": ("badexample.org", "/es/", "org/", "allow"),
            "http://example.org": ("example.org", "", None, "allow"), "http://x.net/es/": ("x.net", "/es/", None, "allow"),
            "no url": ("", "", None, "allow"), None: ("", "", None, "allow")}
    pages = spark.createDataFrame([(i, u, "rule") for i, u in enumerate(urls)] * 2, "page_id long, url string, rule string")
    got = filter_urls(pages, rules).collect()
    assert len(got) == 2 * len(urls)
    assert {r[0]: tuple(r[1:]) for r in got} == dict(enumerate(urls.values()))
    assert {r["verdict"] for r in filter_urls(pages, rules.limit(0)).collect()} == {"allow"}


def test_mix_reaches_its_targets(spark):
    rng = random.Random(2)
    rows = [(i, " ".join(sentence(rng, rng.randrange(1, 60))), rng.choice(["a", "a", "a", "b", "c", None])) for i in range(3000)]
    documents = spark.createDataFrame([*rows, (5000, None, "a"), (5001, "", "z")], "doc_id long, text string, source string")
    got = {r["doc_id"]: r for r in mix_sources(documents, [5, 2, 1]).collect()}
    assert len(got) == 3002 and got[5000]["taken"] == got[5001]["taken"] == 0
    taken, targets = collections.Counter(), {}
    for i, _, source in rows:
        taken[source] += got[i]["taken"]
        targets[source] = (got[i]["target"], got[i]["source_size"])
        assert got[i]["taken"] in (0, got[i]["size"], 2 * got[i]["size"])
    for source, (target, size) in targets.items():
        assert target <= 2 * size + 1e-6 and abs(taken[source] - target) <= 60
    assert abs(sum(t for t, _ in targets.values()) - 1.5 * sum(s for _, s in targets.values())) < 1e-3
    assert {r["doc_id"]: r["taken"] for r in mix_sources(documents.repartition(7), [5, 2, 1]).collect()} == {
        i: r["taken"] for i, r in got.items()}


@pytest.mark.parametrize("quality", ["0.1", "1.0", "0.1 + 0.9 * (id % 10) / 9"])
def test_keys_of_poor_texts_do_not_pile_up(spark, quality):
    keys = spark.range(200_000).select((-F.ln((F.pmod(F.xxhash64("id"), F.lit(2**52)) + 0.5) / 2.0**52) / F.expr(quality)).alias("key"))
    largest = keys.groupBy(key_range(F.col("key"))).count().agg(F.max("count")).first()[0]
    assert largest < 0.001 * 200_000


def test_personal_data_positions(spark):
    texts = ["é me@a.example.com and 10.0.0.255, 10.0.0.256", "card 4111 1111 1111 1111 or 4111-1111-1111-1112",
             "call +1 (555) 010-0200 now  x@y.z", None, "", "1 " * 3000]
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r[0]: r[1] for r in find_personal_data(documents).select("doc_id", span_list(F.col("spans"))).collect()}
    assert got == {0: "email:2:18,ip:23:33", 1: "card:5:24", 2: "phone:5:22,email:29:34", 3: "", 4: "", 5: ""}
    clean = {r[0]: r[1] for r in redact_personal_data(documents).collect()}
    assert clean[0] == "é [EMAIL] and [IP], 10.0.0.256" and clean[3] is None and clean[5] == texts[5]


def test_contexts_give_unseen_identifiers_away(spark):
    known = spark.createDataFrame([("my number", f"+4155501{i:04}", "phone") for i in range(60)]
                                  + [("the of", str(i), "card") for i in range(3)], "context string, value string, kind string")
    others = spark.createDataFrame([("my number", "0555010999"), ("the of", "12345")], "context string, value string")
    assert [tuple(r) for r in learn_contexts(known, others).collect()] == [("my number", "0555010999", "phone")]


def test_identifiers_found_first_bring_up_further_contexts(spark):
    # Invented messages: member numbers stand after "my number" as phone numbers do, and again after "code for".
    phones = [f"Call my number +41 555 01 {i:04}" for i in range(400)]
    members = [f"{700 + i} {i:03} 11" for i in range(20)]
    first = [f"Call my number {m}" for m in members]
    again = [f"Use code for {m}" for m in members]
    last = ["Use code for user@home", "The year of 19 999", "Parts of 12345"]
    texts = phones + first + again + last + [None, "", ""]
    documents = spark.createDataFrame([(i, t) for i, t in enumerate(texts)] + [(None, first[0])] * 2, "doc_id long, text string")
    found = find_personal_data(documents).select("doc_id", span_list("base"), span_list("spans")).collect()
    got = {r[0]: r[2] for r in found}
    at = lambda prefix, text: f"phone:{len(prefix)}:{len(text)}"
    want = [at("Call my number ", t) for t in phones + first] + [at("Use code for ", t) for t in again]
    # Only the members tell that "code for" gives numbers away, and with it the one after them.
    assert len(found) == len(texts) + 2 and got == dict(enumerate(want + [at("Use code for ", last[0]), *[""] * 5])) | {None: want[400]}
    assert {r[0]: r[1] for r in found if r[1]} == dict(enumerate(want[:400]))
    assert redact_personal_data(documents).where("text = 'Use code for [PHONE]'").count() == 21


def test_page_text(spark):
    story = "<h1>Title &amp; more</h1><p>First  <b>long</b>\n paragraph of the story, with many words in it.<p>Short.<br>After &eacute;."
    page = ("<html><head><title>T</title><script>var a='<p>no</p>'</script></head><body><header>Site</header><nav><ul><li>Home</ul></nav>"
            f"<div class='cookie notice'>We use cookies</div><article>{story}</article><aside>Related</aside>"
            "<section id=comments><p>Reader says a lot about this story, really a lot.</section><form>Mail</form><footer>&copy;</footer>")
    expected = "Title & more\nFirst long paragraph of the story, with many words in it.\nShort.\nAfter é."
    plain = page.replace("article>", "div>")
    rows = [(0, "u", page), (1, "u", plain), (2, None, None), (3, "u", ""), (4, "u", "<p>cut &am")]
    got = {r["page_id"]: r["text"] for r in extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got == {0: expected, 1: expected, 2: "", 3: "", 4: "cut &am"}


@pytest.mark.parametrize("tag", ["div", "section", "td"])
def test_an_article_in_unequal_parts_stays_whole(tag):
    long = [f"Paragraph {i} of the story, " + "with many more words in it, " * 8 + "ends." for i in range(12)]
    parts = [["A short lead."], long, ["It ends here."]]
    body = "".join(f"<{tag}>" + "".join(f"<p>{p}</p>" for p in part) + f"</{tag}>" for part in parts)
    menu = "<div><a href=/>Home</a><br><a href=/n>News</a></div>"
    page = f"<body>{menu}<div id=story>{'<table><tr>' + body + '</table>' if tag == 'td' else body}</div><footer>Imprint.</footer>"
    assert main_text(page) == "\n".join(p for part in parts for p in part)


PROSE = "<p>The first paragraph of a story with a good many words in it.</p><p>And another one, which ends it.</p>"
STORY = "The first paragraph of a story with a good many words in it.\nAnd another one, which ends it."


@pytest.mark.parametrize(("page", "text"), [
    (f"<article><header class='entry-header'><h1>The title</h1></header>{PROSE}</article>", f"The title\n{STORY}"),
    (f"<article><h2 id='share-prices'>Share prices</h2>{PROSE}<div class='related-posts'><a href=/1>One</a> <a href=/2>Two</a></div>"
     f"<div class='share'>Tell your friends</div></article>", f"Share prices\n{STORY}"),
    (f"<body><ul><li><a href=/>Home</a></ul><div class=note>This site stores data about you.</div><article>{PROSE}</article></body>", STORY),
    ("<body><div><a href=/>Home</a> | <a href=/n>News</a></div></body>", ""),
    (f"<body><div><a href=/>Home</a><br><a href=/n>News</a><br><a href=/s>Sport</a></div><div><div>{PROSE}</div></div></body>", STORY),
    (f"<main><article>{PROSE}</article></main>", STORY),
])
def test_what_belongs_to_an_article(page, text):
    assert main_text(page) == text


def test_unclosed_tags_take_time_in_proportion():
    started = time.process_time()
    text = main_text("<article>" + "<i><p>A word.</b>" * 20_000)
    assert text.count("\n") == 19_999 and time.process_time() - started < 5


def test_benchmark_items_are_found(spark):
    rng = random.Random(9)
    items = [" ".join(sentence(rng, n)) + ". " + " ".join(sentence(rng, 9)) + "." for n in (12, 40, 90)]
    filler = lambda n: " ".join(sentence(rng, n))
    texts = [f"{filler(75)} {items[0]} {filler(20)}", f"{filler(10)} {items[2]}", items[1].upper(), filler(500),
             " ".join(items[1].split()[:15]), None, ""]
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    table = spark.createDataFrame([*enumerate(items), (7, None), (8, "")], "item_id long, text string")
    got = {(r[0], r[1]) for r in find_benchmark_items(documents, question_and_answer(table)).collect()}
    assert got == {(0, 0), (1, 2), (2, 1)}
    assert find_benchmark_items(documents, question_and_answer(table.limit(0))).count() == 0


def test_edited_items_are_found_and_others_left_alone(spark):
    rng = random.Random(12)
    items = [(n, " ".join(sentence(rng, 31)) + ".", " ".join(sentence(rng, 9)) + ".") for n in range(100)]
    texts = []
    for _, question, answer in items:
        own = f"{question} {answer}".split()
        for place in rng.sample(range(40), 4):
            own[place] = f"w{rng.randrange(3000)}"
        texts.append(" ".join([*sentence(rng, 50), *own, *sentence(rng, 30)]))
    # The same words in another order are no copy.
    texts += [" ".join(rng.sample(own := f"{q} {a}".split(), len(own))) for _, q, a in items] + [" ".join(sentence(rng, 20_000))]
    found = find_benchmark_items(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"),
                                 spark.createDataFrame(items, "item_id long, question string, answer string")).collect()
    assert all(r["doc_id"] == r["item_id"] for r in found) and len(found) >= 90


def test_short_questions_and_answers_are_found(spark):
    rng = random.Random(10)
    filler = lambda n: " ".join(sentence(rng, n))
    items = [(n, filler(30) + ".", filler(n) or None) for n in range(6)]
    items += [(10, "Why so?", filler(20)), (11, "Who?", "Me."), (12, "three words only", None)]
    texts = {i: f"{filler(70)} {q} {a or ''} {filler(40)}" for i, q, a in items}
    expected = {(i, i) for i in texts}
    long, answer = items[5][1:]
    texts |= {20: f"{filler(9)} {long} {answer}*** {filler(9)}", 21: f"{items[1][1]} The answer: {items[1][2]}",
              22: f"{items[1][1]} {filler(30)} {items[1][2]}", 23: items[3][1]}  # the last two lack the answer at its place
    documents = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    table = spark.createDataFrame(items, "item_id long, question string, answer string")
    assert {(r[0], r[1]) for r in find_benchmark_items(documents, table).collect()} == expected | {(20, 5), (21, 1)}


def test_language_of_unseen_texts(spark, sf001):
    documents = spark.read.parquet(f"{sf001}/documents.parquet")
    profiles = learn_profiles(documents.where("doc_id % 2 = 0"))
    found = identify_language(documents.where("doc_id % 2 = 1"), profiles).join(documents, "doc_id")
    assert found.where("lang = lang_pred").count() >= 0.97 * found.where("lang IS NOT NULL").count()
    # Adlam letters lie above U+FFFF.
    adlam = spark.createDataFrame([(i, t, "ff") for i, t in enumerate(["𞤀𞤣𞤤𞤢𞤥 𞤆𞤵𞤤𞤢𞤪", "𞤆𞤵𞤤𞤢𞤪 𞤀𞤣𞤤𞤢𞤥"])], "doc_id long, text string, lang string")
    assert {r["lang_pred"] for r in identify_language(adlam, profiles | learn_profiles(adlam)).collect()} == {"ff"}
    odd = spark.createDataFrame([(1, None), (2, "123 !"), (3, "")], "doc_id long, text string")
    assert {tuple(r)[1:] for r in identify_language(odd, profiles).collect()} == {("und", 0.0)}


def test_toxicity_of_unseen_texts(spark):
    rng = random.Random(4)
    insults = ["grolk", "vabble", "snirt"]  # invented words
    rows = []
    for i in range(1200):
        own = sentence(rng, 60)
        if i % 5 == 0:
            own[rng.randrange(60)] = rng.choice(insults) + rng.choice(["", "ish", "er"])
        rows.append((i, " ".join(own), int(i % 5 == 0)))
    documents = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    labels = documents.select("doc_id", "toxic")
    model = fit_toxicity(documents, labels.where("doc_id < 800"))
    got = score_toxicity(documents.where("doc_id >= 800").select("doc_id", "text"), model).join(documents, "doc_id")
    assert got.where("predicted = toxic").count() >= 0.95 * 400
    assert score_toxicity(spark.createDataFrame([(1, None)], "doc_id long, text string"), model).first()["score"] < 0.5
    assert fit_toxicity(documents, labels.where("toxic = 0")) is None


def test_empty_tables_give_empty_results(spark, empty):
    labels = spark.createDataFrame([], "doc_id long, quality int")
    for result in (near_duplicates(empty), remove_repeats(empty), quality_verdicts(empty, labels), mix_sources(empty, [1]),
                   find_personal_data(empty), score_toxicity(empty, None), identify_language(empty, {})):
        assert result.count() == 0
