"""Personal data in texts: fixed patterns, and further identifiers found by learned contexts."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tempest.llm.quality import let
from tempest.llm.storage import stored

KINDS = ["email", "ip", "card", "phone"]
#: Private-use characters that mark the start and end of a match, and one that takes the place of others.
START, END, OTHER = "\ue000", "\ue001", "\ue002"

# The run before an @ is tried from its first character only, so that long runs take linear time.
EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
#: Digits with single separators; separators elsewhere have been replaced before.
CARD = r"[0-9][0-9\x20-]+"
LONE_SEPARATOR = r"(?<![0-9])[\x20-]|[\x20-](?![0-9])"
#: Other identifiers: digits in groups or tokens, five of them or more, and tokens around an @.
GROUPS = r"(?=[0-9]++\x20[0-9])(?=(?:\x20?[0-9]){5})[0-9]++(?:\x20[0-9]++)++(?![A-Za-z@_%+])"
TOKEN = r"(?=(?:[A-Za-z@._%+-]*+[0-9]){5})[A-Za-z0-9@._%+-]++"
HANDLE = r"[A-Za-z0-9._%+-]*+@[A-Za-z0-9@._%+-]++"
IDENTIFIER = f"(?<![A-Za-z0-9@._%+-])(?:{GROUPS}|{TOKEN}|{HANDLE})"

SPANS = "array<struct<start:bigint,rank:int,end:bigint,kind:string,value:string>>"
CONTEXT = 60  # characters in which the two words before an identifier are looked for
ROUNDS = 6  # most rounds of learning
SUPPORT = 5  # identifiers of a kind that a context needs
CONFIDENT = 0.9


def _matches(text: Column, pattern: str) -> Column:
    """Leftmost matches of a pattern: array of (start, end, value), in code points, end exclusive."""
    parts = F.split(F.regexp_replace(text, f"({pattern})", f"{START}$1{END}"), START)
    nothing = F.array().cast("array<struct<start:bigint,end:bigint,value:string>>")

    def add(found: Column, part: Column) -> Column:
        value = F.substring_index(part, END, 1)
        span = F.struct(found["at"].alias("start"), (found["at"] + F.length(value)).alias("end"), value.alias("value"))
        return F.struct((found["at"] + F.length(part) - 1).alias("at"), F.concat(found["spans"], F.array(span)).alias("spans"))

    return let(parts, lambda p: F.aggregate(
        F.slice(p, 2, F.size(p)), F.struct(F.length(F.get(p, 0)).cast("bigint").alias("at"), nothing.alias("spans")),
        add, lambda found: found["spans"]))


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _luhn(digits: Column) -> Column:
    """Whether the check digit of a number is right."""
    reverse = F.split(F.reverse(digits), "")
    twice = lambda d: F.when(d > 4, 2 * d - 9).otherwise(2 * d)
    values = F.transform(F.filter(reverse, lambda c: c != ""), lambda c, i: let(
        c.cast("int"), lambda d: F.when(i % 2 == 1, twice(d)).otherwise(d)))
    return F.aggregate(values, F.lit(0), lambda a, d: a + d) % 10 == 0


def _valid(kind: str, value: Column) -> Column:
    if kind == "ip":
        return F.forall(F.split(value, r"\."), lambda part: F.length(F.regexp_replace(part, "^0+", "")) <= 3) & F.forall(
            F.split(value, r"\."), lambda part: F.substring(F.concat(F.lit("000"), part), -3, 3).cast("int") <= 255)
    if kind == "card":
        return let(_digits(value), lambda d: F.length(d).between(14, 19) & _luhn(d))
    if kind == "phone":
        return F.length(_digits(value)).between(10, 15)
    return F.lit(True)


def pattern_spans(text: Column) -> Column:
    """Emails, ip addresses, card and phone numbers: array of (start, rank, end, kind, value), by start and kind."""
    has = {"email": F.contains(text, F.lit("@")), "ip": F.rlike(text, F.lit(r"[0-9]\.[0-9]")),
           "card": F.rlike(text, F.lit(r"[0-9][0-9\x20-]{12,}[0-9]")), "phone": F.rlike(text, F.lit(r"\+[0-9]"))}
    source = {"email": (text, EMAIL), "ip": (text, IP), "phone": (text, PHONE),
              "card": (F.regexp_replace(text, LONE_SEPARATOR, OTHER), CARD)}
    found = []
    for rank, kind in enumerate(KINDS):
        found.append(F.when(has[kind], _typed(_matches(*source[kind]), rank, kind)))
    return F.sort_array(F.concat(*[F.coalesce(f, F.array().cast(SPANS)) for f in found]))


def _typed(spans: Column, rank: int, kind: str) -> Column:
    valid = F.filter(spans, lambda s: _valid(kind, s["value"]))
    return F.transform(valid, lambda s: F.struct(s["start"].alias("start"), F.lit(rank).alias("rank"), s["end"].alias("end"),
                                                 F.lit(kind).alias("kind"), s["value"].alias("value"))).cast(SPANS)


def _context(text: Column, start: Column) -> Column:
    """The two words before a position, lower-cased, without marks at their ends."""
    before = F.substr(text, F.greatest(F.lit(1), start - CONTEXT + 1).cast("int"), F.least(start, F.lit(CONTEXT)).cast("int"))
    return F.lower(F.regexp_extract(before, r"([^\s]+\s+[^\s]+)\s*$", 1))


def learn_contexts(known: DataFrame, candidates: DataFrame) -> DataFrame:
    """Unseen identifiers that stand in the contexts of known ones: (context, value, kind).

    ``known`` has context, value and kind; ``candidates`` context and value.
    Contexts and values form a graph. In each round, a context with SUPPORT known
    values of a kind is as sure of it as their share of its values, and an unseen
    value is believed as far as its contexts together are sure. Values believed
    with CONFIDENT count as known in the next round. So one that also stands
    elsewhere brings up new contexts, and these bring up further values. Learning
    ends when a round finds nothing new. A value counts where a context of its kind gives it away.
    """
    edges = known.where("context != ''").select("context", "value", "kind").distinct().union(
        candidates.where("context != ''").select("context", "value", F.lit(None).cast("string")).distinct())
    edges = stored(edges, "identifier-contexts")
    unseen = edges.where("kind IS NULL").select("context", "value")
    totals = edges.groupBy("context").agg(F.count(F.lit(1)).alias("total"))
    certain = edges.where("kind IS NOT NULL")
    believed, found = None, 0
    for _ in range(ROUNDS):
        counted = certain if believed is None else certain.union(unseen.join(believed, "value").select("context", "value", "kind"))
        contexts = counted.groupBy("context", "kind").agg(F.count(F.lit(1)).alias("known")).where(F.col("known") >= SUPPORT)
        contexts = stored(contexts.join(totals, "context").select(
            "context", "kind", F.least(F.lit(0.999), F.col("known") / (F.col("total") + 1)).alias("sure")), "sure-contexts")
        doubt = unseen.join(contexts, "context").groupBy("value", "kind").agg(F.exp(F.sum(F.log(1 - F.col("sure")))).alias("doubt"))
        best = doubt.groupBy("value").agg(F.min(F.struct("doubt", "kind")).alias("best")).where(F.col("best.doubt") <= 1 - CONFIDENT)
        believed = stored(best.select("value", "best.kind"), "believed-identifiers")
        before, found = found, believed.count()
        if found == before:
            break
    return unseen.join(believed, "value").join(contexts, ["context", "kind"], "left_semi").select("context", "value", "kind")


def _print() -> Column:
    """Tells a row from others with an equal text, so that equal and empty texts don't gather in one task."""
    return F.xxhash64("doc_id", F.coalesce("text", F.lit("")))


def find_personal_data(documents: DataFrame) -> DataFrame:
    """Personal data of every text: (doc_id, print, base, spans).

    ``print`` is a hash of doc_id and text. ``base`` has what the fixed patterns find: emails, ip addresses up to 255 a
    part, card numbers with a right check digit, phone numbers. ``spans`` adds
    identifiers that learned contexts give away and that touch no base span. Both
    are arrays of (start, rank, end, kind, value) in order, counted in code
    points, end exclusive. A null text counts as empty. Repeated rows stay.
    """
    raw = F.coalesce("text", F.lit(""))
    text = F.when(F.rlike(raw, F.lit(f"[{START}{END}]")), F.regexp_replace(raw, f"[{START}{END}]", OTHER)).otherwise(raw)
    rows = documents.select("doc_id", _print().alias("print"), text.alias("text"))
    text = F.col("text")
    with_context = lambda spans: F.transform(spans, lambda s: F.struct(s.alias("span"), _context(text, s["start"]).alias("context")))
    found = rows.select("doc_id", "print", let(pattern_spans(text), with_context).alias("base"),
                        F.when(F.rlike(text, F.lit("[0-9@]")), with_context(_matches(text, IDENTIFIER))).alias("others"))
    apart = lambda o: ~F.exists("base", lambda b: (b["span"]["start"] < o["span"]["end"]) & (o["span"]["start"] < b["span"]["end"]))
    found = stored(found.withColumn("others", F.filter("others", apart)), "personal-data")
    known = found.select(F.explode("base").alias("b")).select("b.context", "b.span.value", "b.span.kind")
    others = found.select("print", F.explode("others").alias("o")).select("print", "o.context", "o.span.*").distinct()
    learned = learn_contexts(known, others.select("context", "value"))
    rank = reduce(lambda c, k: F.when(F.col("kind") == k, KINDS.index(k)).otherwise(c), KINDS, F.lit(len(KINDS)))
    more = others.join(learned, ["context", "value"]).groupBy("print").agg(F.collect_list(
        F.struct("start", rank.alias("rank"), "end", "kind", "value")).cast(SPANS).alias("more"))
    base = F.transform("base", lambda b: b["span"])
    return found.select("doc_id", "print", base.alias("base")).join(more, "print", "left").select(
        "doc_id", "print", "base", F.sort_array(F.concat("base", F.coalesce("more", F.array().cast(SPANS)))).alias("spans"))


def span_list(spans: Column) -> Column:
    """Spans as text: kind:start:end, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def _redacted(text: Column, spans: Column) -> Column:
    """The text with each span replaced by its kind in brackets; overlapping spans become one."""
    def add(done: Column, s: Column) -> Column:
        new = s["start"] >= done["at"]
        gap = F.substr(text, (done["at"] + 1).cast("int"), F.greatest(F.lit(0), s["start"] - done["at"]).cast("int"))
        return F.struct(F.greatest(done["at"], s["end"]).alias("at"), F.when(new, F.concat(
            done["text"], gap, F.lit("["), F.upper(s["kind"]), F.lit("]"))).otherwise(done["text"]).alias("text"))

    start = F.struct(F.lit(0).cast("bigint").alias("at"), F.lit("").alias("text"))
    return F.when(F.size(spans) > 0, F.aggregate(spans, start, add, lambda done: F.concat(
        done["text"], F.substr(text, (done["at"] + 1).cast("int"))))).otherwise(text)


def redact_personal_data(documents: DataFrame) -> DataFrame:
    """The documents, with each piece of personal data replaced by its kind, as in [EMAIL].

    Columns and rows stay as they are, null texts too.
    """
    found = find_personal_data(documents).where(F.size("spans") > 0).dropDuplicates(["print"]).select(
        F.col("print").alias("__print"), F.col("spans").alias("__spans"))
    joined = documents.join(found, _print() == F.col("__print"), "left")
    text = F.when(F.col("__spans").isNotNull(), _redacted(F.col("text"), F.col("__spans"))).otherwise(F.col("text"))
    return joined.withColumn("text", text).select(documents.columns)
