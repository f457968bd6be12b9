"""Personal data in texts: fixed patterns as seeds, and contexts learned from them.

Four kinds are found by pattern: e-mail addresses, IP addresses, payment cards
and phone numbers. They are the seeds. Looser patterns give candidates, such as
phone numbers without a country code. The words around seeds and candidates
are lexical patterns, and form a graph with what they surround. In each
round a pattern scores, per kind, the share of its distinct instances that are
known to be of that kind. A pattern with SUPPORT distinct instances and a score
of CONFIDENCE makes all its instances known, and rounds go on until none is added.

A context that precedes all sorts of numbers predicts none of them: every number
is an instance, whatever it is. Scores are sums per pattern, combined before
the shuffle, and return by joins, so a frequent context needs no task of its own.
Everything is Spark SQL functions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from glosaflow.llm.stored import stored

KINDS = ("email", "ip", "card", "phone")
#: Possessive forms: they match what the greedy ones do, without stepping back or recursion. An
#: address starts where a run of its characters does, or right behind the last match.
EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"[0-9]++(?:\.[0-9]++){3}"
CARD = r"[0-9](?:[\x20-]?[0-9])++"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
#: Candidates: an address without a dotted host or with its signs spelled out, an IPv6 address, any number.
LOOSE = (r"[A-Za-z0-9._%+-]++(?:@|\x20?[\[(]at[\])]\x20?)[A-Za-z0-9-]++(?:(?:\.|\x20?[\[(]dot[\])]\x20?)[A-Za-z0-9-]++)*+"
         r"|(?<![0-9A-Fa-f:])(?:[0-9A-Fa-f]{1,4}:){7}[0-9A-Fa-f]{1,4}"
         r"|[(]?[0-9](?:[\x20().-]{0,2}[0-9])*+")
SUPPORT, CONFIDENCE = 5, 0.6
SPAN = "struct<start:int,end:int,value:string>"
#: Items or characters handled together, so that long texts take time in proportion to their length.
BLOCK = 64
#: Characters beside an instance that are searched for its context words.
NEAR = 60


def held(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` of a value that is computed once, also where a lambda reads it for every item."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def folded(items: Column, state: Column, step: Callable[[Column, Column], tuple[Column, Column]], kind: str) -> Column:
    """All results of ``step`` along an array, which takes the state and an item and gives the next state and an array of ``kind``.

    Spark copies what an aggregate has gathered at every item. So a first pass finds only the
    state before each block of items, and a second one gathers the results block by block.
    """
    def blocks(whole: Column) -> Column:
        firsts = F.when(F.size(whole) > 0, F.sequence(F.lit(1), F.size(whole), F.lit(BLOCK))).otherwise(F.array().cast("array<int>"))
        return F.transform(firsts, lambda first: F.transform(
            F.sequence(first, F.least(first + (BLOCK - 1), F.size(whole))), lambda i: F.get(whole, i - 1)))

    def states(parts: Column) -> Column:
        return F.aggregate(parts, F.array(state), lambda before, part: F.concat(before, F.array(
            F.aggregate(part, F.element_at(before, -1), lambda at, item: step(at, item)[0]))))

    def results(part: Column, before: Column) -> Column:
        def add(inner: Column, item: Column) -> Column:
            after, more = step(inner["state"], item)
            return F.struct(after.alias("state"), F.concat(inner["results"], more).alias("results"))

        return F.aggregate(part, F.struct(before.alias("state"), F.array().cast(f"array<{kind}>").alias("results")), add,
                           lambda inner: inner["results"])

    return held(held(items, blocks), lambda parts: held(states(parts), lambda before: F.flatten(
        F.transform(parts, lambda part, i: results(part, F.get(before, i))))))


def blocks_of(text: Column) -> Column:
    """The text in blocks of BLOCK code points, for ``cut``."""
    return F.regexp_extract_all(text, F.lit(f"(?s).{{1,{BLOCK}}}+"), F.lit(0))


def cut(blocks: Column, start: Column, size: Column) -> Column:
    """``size`` code points from ``start``, found without walking through the text before them."""
    first = F.floor(start / BLOCK).cast("int")
    two = F.concat(F.coalesce(F.get(blocks, first), F.lit("")), F.coalesce(F.get(blocks, first + 1), F.lit("")))
    more = F.array_join(F.slice(blocks, first + 1, F.floor(size / BLOCK).cast("int") + 2), "")
    return F.substring(F.when(size <= BLOCK, two).otherwise(more), start % BLOCK + 1, size)


def located(text: Column, pattern: str) -> Column:
    """start, end and value of every match of ``pattern``, in code points, end exclusive."""
    def step(at: Column, pair: Column) -> tuple[Column, Column]:
        start = at + pair["gap"]
        end = start + F.length(pair["value"])
        return end, F.array(F.struct(start.alias("start"), end.alias("end"), pair["value"].alias("value")))

    def pairs(found: Column) -> Column:
        gaps = F.transform(F.slice(F.split(text, pattern, -1), F.lit(1), F.size(found)), F.length)
        return F.transform(F.arrays_zip(gaps, found), lambda pair: pair.cast("struct<gap:int,value:string>"))

    return folded(held(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), pairs), F.lit(0), step, SPAN)


def apart(loose: Column, seeds: Column) -> Column:
    """The spans of ``loose``, which don't overlap each other, that overlap none of ``seeds``.

    One pass in order of start: a span waits until the next one shows that no seed begins within it.
    """
    def event(seed: bool) -> Callable[[Column], Column]:
        return lambda s: F.struct(s["start"].alias("start"), F.lit(not seed).alias("loose"), s["end"].alias("end"), s["value"].alias("value"))

    def step(state: Column, e: Column) -> tuple[Column, Column]:
        span = F.struct(e["start"].alias("start"), e["end"].alias("end"), e["value"].alias("value"))
        waits = F.when(e["loose"] & (e["start"] >= state["reach"]), F.array(span)).otherwise(F.array().cast(f"array<{SPAN}>"))
        reach = F.when(e["loose"], state["reach"]).otherwise(F.greatest(state["reach"], e["end"]))
        return (F.struct(reach.alias("reach"), waits.alias("waiting")),
                F.filter(state["waiting"], lambda s: s["end"] <= e["start"]))

    last = F.struct(F.lit(2**31 - 1).alias("start"), F.lit(False).alias("loose"), F.lit(2**31 - 1).alias("end"), F.lit("").alias("value"))
    events = F.sort_array(F.concat(F.transform(seeds, event(True)), F.transform(loose, event(False)), F.array(last)))
    return folded(events, F.struct(F.lit(0).alias("reach"), F.array().cast(f"array<{SPAN}>").alias("waiting")), step, SPAN)


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]+", "")


def _valid(kind: str, value: Column) -> Column:
    digits = F.length(_digits(value))
    if kind == "ip":
        return F.forall(F.split(value, r"\."), lambda part: part.rlike("^0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])$"))
    if kind == "card":
        return digits.between(13, 19) & F.when(digits.between(13, 19), F.call_function("luhn_check", _digits(value))).otherwise(False)
    return digits.between(9, 15) if kind == "phone" else F.lit(True)


def base_spans(text: Column) -> Column:
    """kind, start, end and value of all seeds, kind by kind and by start."""
    def spans(kind: str, pattern: str, mark: Column) -> Column:
        good = F.filter(located(text, pattern), lambda s: _valid(kind, s["value"]))
        named = F.transform(good, lambda s: F.struct(F.lit(kind).alias("kind"), s["start"], s["end"], s["value"]))
        return F.when(mark, named).otherwise(F.array().cast("array<struct<kind:string,start:int,end:int,value:string>>"))

    digit = text.rlike("[0-9]")
    return F.concat(spans("email", EMAIL, F.contains(text, F.lit("@"))), spans("ip", IP, text.rlike(r"[0-9]\.[0-9]")),
                    spans("card", CARD, digit), spans("phone", PHONE, text.rlike(r"\+[0-9]")))


def _guess(value: Column) -> Column:
    """The kind that a candidate looks like, or ``other``."""
    digits = F.length(_digits(value))
    return (F.when(value.rlike(r"@|[\[(]at[\])]"), "email").when(value.rlike(":.*:"), "ip")
            .when(digits.between(13, 19), "card").when(digits.between(7, 12), "phone").otherwise("other"))


def _contexts(blocks: Column, start: Column, end: Column) -> Column:
    """The lexical patterns around a span: two words before, one before, one behind."""
    left = F.lower(cut(blocks, F.greatest(start - NEAR, F.lit(0)), F.least(start, F.lit(NEAR))))
    right = F.lower(cut(blocks, end, F.lit(NEAR)))
    words = F.array(F.concat(F.lit("<"), F.regexp_extract(left, r"(\S+\s+\S+)\s*$", 1)),
                    F.concat(F.lit("<"), F.regexp_extract(left, r"(\S+)\s*$", 1)),
                    F.concat(F.lit(">"), F.regexp_extract(right, r"^\s*(\S+)", 1)))
    return F.array_distinct(F.filter(words, lambda w: F.length(w) > 1))


def _learned(mentions: DataFrame) -> DataFrame:
    """text_key, kind, start and end of the candidates that contexts vouch for.

    ``mentions`` has text_key, kind, seed, start, end, value and contexts.
    """
    edges = stored(mentions.select("value", "kind", "seed", F.explode("contexts").alias("context")).distinct(), "private")
    support = (edges.groupBy("context").agg(F.count_distinct("value").alias("instances"))
               .where(F.col("instances") >= SUPPORT))
    edges = stored(edges.join(support, "context"), "private")
    known = stored(edges.where("seed").select("value", "kind").distinct(), "private")
    size, before = known.count(), 0
    while size > before:
        trusted = (edges.join(known, ["value", "kind"]).groupBy("context", "kind")
                   .agg((F.count_distinct("value") / F.first("instances")).alias("score"))
                   .where(F.col("score") >= CONFIDENCE))
        known = stored(edges.join(trusted, ["context", "kind"]).select("value", "kind").union(known).distinct(), "private")
        size, before = known.count(), size
    return (mentions.where("not seed and kind <> 'other'").join(known, ["value", "kind"])
            .select("text_key", "kind", "start", "end"))


def found(docs: DataFrame) -> DataFrame:
    """All columns of ``docs``' doc_id with ``base`` and ``spans``, arrays of kind, start and end.

    ``base`` holds the seeds, ``spans`` those and what contexts added, both in
    the order of KINDS, then by start. A null text has none. Equal texts have
    equal spans; repeated rows stay. An empty table gives no rows. ``text_key``
    identifies the text.
    """
    text = F.coalesce("text", F.lit(""))
    seeds = docs.select("doc_id", text.alias("text"), F.xxhash64(text).alias("text_key")).withColumn(
        "base", base_spans(F.col("text")))
    loose = F.when(F.col("text").rlike("[0-9@]|[\\[(]at[\\])]"), apart(located(F.col("text"), LOOSE), F.col("base")))

    def mention(blocks: Column, span: Column, kind: Column, seed: bool) -> Column:
        return F.struct(kind.alias("kind"), F.lit(seed).alias("seed"), span["start"], span["end"],
                        F.lower(span["value"]).alias("value"), _contexts(blocks, span["start"], span["end"]).alias("contexts"))

    def mentions_in(blocks: Column) -> Column:
        return F.concat(F.transform("base", lambda s: mention(blocks, s, s["kind"], True)),
                        F.transform("loose", lambda s: mention(blocks, s, _guess(s["value"]), False)))

    some = F.size("base") + F.size("loose") > 0
    marked = stored(seeds.withColumn("loose", F.coalesce(loose, F.array().cast(f"array<{SPAN}>")))
                    .select("doc_id", "text_key", "base", F.when(some, held(blocks_of(F.col("text")), mentions_in)).alias("mentions")),
                    "private")
    mentions = (marked.where(F.size("mentions") > 0).select("text_key", F.explode("mentions").alias("m"))
                .select("text_key", "m.*").distinct())
    added = _learned(mentions).groupBy("text_key").agg(F.collect_set(F.struct("kind", "start", "end")).alias("added"))
    order = F.create_map(*[F.lit(x) for i, kind in enumerate(KINDS) for x in (kind, i)])

    def bare(spans: Column) -> Column:
        keyed = F.transform(spans, lambda s: F.struct(F.element_at(order, s["kind"]).alias("o"), s["start"], s["end"], s["kind"]))
        return F.transform(F.sort_array(keyed), lambda s: F.struct(s["kind"], s["start"], s["end"]))

    plain = F.transform("base", lambda s: F.struct(s["kind"], s["start"], s["end"]))
    return (marked.join(added, "text_key", "left")
            .select("doc_id", "text_key", bare(plain).alias("base"),
                    bare(F.concat(plain, F.coalesce("added", F.array().cast("array<struct<kind:string,start:int,end:int>>")))).alias("spans")))


def listed(spans: Column) -> Column:
    """Spans as kind:start:end, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def summary(docs: DataFrame) -> DataFrame:
    """Per document, how many seeds of each kind it has, their SHA-256 and all spans as text."""
    def count(kind: str) -> Column:
        return F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found(docs).select("doc_id", *map(count, KINDS), F.sha2(listed(F.col("base")), 256).alias("base_sha256"),
                              listed(F.col("spans")).alias("spans"))


def redacted(docs: DataFrame) -> DataFrame:
    """``docs`` with every span of personal data replaced by its kind in angle brackets.

    Of overlapping spans the one that starts first counts, and it reaches to the end of the last.
    """
    spans = found(docs).where(F.size("spans") > 0).groupBy("text_key").agg(F.first("spans").alias("spans"))
    size = F.length("doc.text")
    last = F.struct(size.alias("start"), size.alias("end"), F.lit("").alias("kind"))
    ordered = F.concat(F.sort_array(F.transform("spans", lambda s: F.struct(s["start"], s["end"], s["kind"]))), F.array(last))

    def clean(blocks: Column) -> Column:
        def step(at: Column, span: Column) -> tuple[Column, Column]:
            label = F.when(span["kind"] == "", "").otherwise(F.concat(F.lit("<"), span["kind"], F.lit(">")))
            piece = F.array(cut(blocks, at, span["start"] - at), label)
            return F.greatest(at, span["end"]), F.when(span["start"] >= at, piece).otherwise(F.array().cast("array<string>"))

        return F.array_join(folded(ordered, F.lit(0), step, "string"), "")

    text = F.when(F.col("spans").isNull(), F.col("doc.text")).otherwise(held(blocks_of(F.col("doc.text")), clean))
    return (docs.select(F.struct("*").alias("doc"), F.xxhash64(F.coalesce("text", F.lit(""))).alias("text_key"))
            .join(spans, "text_key", "left")
            .select(*[text.alias(c) if c == "text" else F.col(f"doc.`{c}`") for c in docs.columns]))
