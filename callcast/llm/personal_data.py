"""Find personal identifiers in texts, with built-in Spark functions only.

Patterns of characters find e-mail, IP, card and phone numbers. These are seeds: the words in
front of them are lexical contexts. Tokens that look like identifiers, and the contexts they
stand in, form a graph with the seeds. A context is as sure as the share of known identifiers
among its tokens, and a token as sure as its contexts make it. After a few rounds, tokens in
sure contexts are reported as identifiers of that kind, although no pattern describes them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callcast.llm.storage import stored

KINDS = ("email", "ip", "card", "phone")

_LOCAL = "[A-Za-z0-9._%+-]"
PATTERNS = {
    "email": rf"(?:\G|(?<!{_LOCAL})){_LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"(?<![0-9])(?<![0-9][\x20-])[0-9](?:[\x20-]?[0-9]){13,18}+(?![\x20-]?[0-9])",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
"""What each kind looks like, written so that a failed attempt isn't repeated within a run of characters."""

_TOKEN = r"(?<!\S)[^\s0-9@]*+[0-9@]\S*+"
"""A token with a digit or an at sign."""

_SPANS = "array<struct<start: int, end: int, text: string, context: string>>"


def _find(text: Column, pattern: str) -> Column:
    """Matches of a pattern with their places in code points, end exclusive."""
    steps = [F.regexp_extract_all(text, F.lit(rf"\G((?s:.*?))({pattern})"), F.lit(group)) for group in (1, 2)]

    def add(state: Column, step: Column) -> Column:
        start = state["at"] + F.length(step["0"])
        end = start + F.length(step["1"])
        span = F.struct(start.alias("start"), end.alias("end"), step["1"].alias("text"), _context(text, start).alias("context"))
        return F.struct(end.alias("at"), F.concat(state["spans"], F.array(span)).alias("spans"))

    empty = F.struct(F.lit(0).alias("at"), F.array().cast(_SPANS).alias("spans"))
    return F.aggregate(F.arrays_zip(*(s.alias(str(i)) for i, s in enumerate(steps))), empty, add)["spans"]


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def _luhn(text: Column) -> Column:
    """Whether the digits have a valid check digit."""

    def value(digit: Column, place: Column) -> Column:
        doubled = digit.cast("int") * (1 + place % 2)
        return F.when(doubled > 9, doubled - 9).otherwise(doubled)

    values = F.transform(F.split(F.reverse(_digits(text)), ""), value)
    return F.aggregate(values, F.lit(0), lambda a, b: a + F.coalesce(b, F.lit(0))) % 10 == 0


_VALID = {
    "email": lambda text: F.lit(True),
    "ip": lambda text: F.forall(F.split(text, r"\."), lambda part: F.coalesce(part.try_cast("decimal(38,0)") <= 255, F.lit(False))),
    "card": _luhn,
    "phone": lambda text: F.length(_digits(text)).between(10, 15),
}


def find_identifiers(docs: DataFrame, *, key: str = "doc_id", text: str = "text", rounds: int = 3, least: float = 0.8, support: int = 3) -> DataFrame:
    """Identifiers of every document: ``key``, found (by pattern) and learned (from contexts).

    Both are arrays of structs start, rank, end, kind in that order, sorted; places count code
    points and ``rank`` is the kind's place in ``KINDS``. A context is the two words in front.
    It counts with ``support`` different known identifiers or more, and from a confidence of
    ``least`` on it adds tokens that overlap no found one. Null texts are empty. Rows with
    equal keys share what is learned in any of them; without a key nothing is learned.
    """
    none = F.array().cast(_SPANS)
    words = F.coalesce(F.col(text), F.lit(""))
    rows = docs.select(F.col(key).alias("key"), words.alias("text"))
    hints = {"email": F.col("text").contains("@"), "phone": F.col("text").contains("+")}
    numbers = F.col("text").rlike("[0-9]")
    found = [_of_kind(F.when(hints.get(kind, numbers), _find(F.col("text"), PATTERNS[kind])).otherwise(none), kind) for kind in KINDS]
    tokens = F.when(numbers | hints["email"], _find(F.col("text"), _TOKEN)).otherwise(none)
    # Written before anything refers to the matches, or Spark would search the texts again for each reference.
    rows = stored(rows.select("key", F.array_sort(F.concat(*found)).alias("found"), tokens.alias("tokens")), "identifiers")
    free = F.filter("tokens", lambda t: ~F.exists("found", lambda f: (f["start"] < t["end"]) & (t["start"] < f["end"])))
    mentions = F.concat(
        F.transform("found", lambda f: F.struct(f["start"], f["end"], F.lower(f["text"]).alias("token"), f["kind"], f["context"])),
        F.transform(free, lambda t: F.struct(t["start"], t["end"], F.lower(t["text"]).alias("token"), F.lit(None).cast("string").alias("kind"), t["context"])),
    )
    found = F.transform("found", lambda f: F.struct(f["start"], f["rank"], f["end"], f["kind"]))
    learned = _learn(rows.where("key is not null").select("key", F.inline(mentions)).where("context <> ''"), rounds, least, support)
    learned = learned.groupBy("key").agg(F.array_sort(F.collect_set("span")).alias("learned"))
    nothing = F.array().cast("array<struct<start: int, rank: int, end: int, kind: string>>")
    return rows.join(learned, "key", "left").select(F.col("key").alias(key), found.alias("found"), F.coalesce("learned", nothing).alias("learned"))


def _context(text: Column, start: Column) -> Column:
    """The two words in front of a place, in lower case; empty where there are fewer."""
    before = F.substring(text, F.greatest(start - 59, F.lit(1)), F.least(start, F.lit(60)))
    return F.lower(F.regexp_extract(before, r"(?<!\S)(\S++\s++\S++)\s*+$", 1))


def _learn(mentions: DataFrame, rounds: int, least: float, support: int) -> DataFrame:
    """Spans (key, span) of tokens that sure contexts show to be identifiers."""
    edges = stored(mentions.groupBy("context", "token").agg(F.max("kind").alias("kind")), "context-edges")
    seeds = edges.where("kind is not null").select("token", "kind", F.lit(1.0).alias("sure")).distinct()
    sizes = edges.groupBy("context").agg(F.count("*").alias("tokens"))
    known = seeds
    for _ in range(rounds):
        scores = edges.select("context", "token").join(known, "token").groupBy("context", "kind").agg(F.sum("sure").alias("sure"), F.count("*").alias("known"))
        contexts = scores.where(F.col("known") >= support).join(sizes, "context").select("context", "kind", (F.col("sure") / F.col("tokens")).alias("score"))
        contexts = stored(contexts.where(F.col("score") >= least / 2), "contexts")
        doubt = F.exp(F.sum(F.log(1 - F.least("score", F.lit(0.999)))))
        new = edges.where("kind is null").select("context", "token").join(contexts, "context").groupBy("token", "kind").agg((1 - doubt).alias("sure"))
        known = stored(seeds.unionByName(new.where(F.col("sure") >= least).join(seeds, ["token", "kind"], "left_anti")), "known-identifiers")
    sure = contexts.where(F.col("score") >= least).select("context", F.col("kind").alias("as"))
    found = mentions.where("kind is null").join(sure, "context").join(known.select("token", F.col("kind").alias("as")), ["token", "as"], "left_semi")
    rank = F.array_position(F.array(*map(F.lit, KINDS)), F.col("as")).cast("int") - 1
    return found.select("key", F.struct("start", rank.alias("rank"), "end", F.col("as").alias("kind")).alias("span"))


def _of_kind(spans: Column, kind: str) -> Column:
    """The valid ones among the matches of a kind."""
    valid = F.filter(spans, lambda s: _VALID[kind](s["text"]))
    return F.transform(valid, lambda s: F.struct(s["start"], F.lit(KINDS.index(kind)).alias("rank"), s["end"], F.lit(kind).alias("kind"), s["text"], s["context"]))
