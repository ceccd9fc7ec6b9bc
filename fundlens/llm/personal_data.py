r"""Finds personal data by form, and more of it by the words that precede it.

Mail addresses, IP addresses, card numbers and phone numbers are first found by
their form.  They are the seeds of a bootstrap:

1. The word before a seed, and the two words before it, are lexical patterns.
2. A pattern's confidence is the part of all its places in the corpus, ordinary
   words included, at which a known identifier follows.  Patterns that precede at
   least ``least_values`` different identifiers of one kind, with a confidence of at
   least ``least_confidence``, are trusted.
3. Other strings with digits or an @ that follow a trusted pattern become
   identifiers of its kind, weighted by its confidence, and support new patterns.

Steps 2 and 3 repeat until nothing new is found.  Every place of a found
identifier is then marked, whatever precedes it there.  So "tel. 555-010-9999" is
found because full numbers usually follow "tel.", while a number after a common
word is not, because ordinary words usually follow it.

Everything is a built-in Spark expression.  Patterns and strings are joined by
64-bit fingerprints.  The expressions use possessive repeats and only start where a
run of characters starts, so they take linear time on long texts without spaces.

Defined cases: a null text is empty and has no spans.  Rows that share a doc_id
keep their own spans; equal rows get equal ones.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundlens.session import checkpoint_root

_LOCAL = "[A-Za-z0-9._%+-]"
# Kinds in the order in which spans with the same start are listed.
FORMS = {
    "email": rf"(?:(?<!{_LOCAL})|\G){_LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
_BYTE = r"0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]?[0-9])"
# One or more words with a digit or @, one space apart.
CANDIDATE = r"(?<!\S)[^\s0-9@]*+[0-9@]\S*+(?: [^\s0-9@]*+[0-9]\S*+)*+"
_BLOCK = 500
_BUCKETS = 1 << 18


def _sound(kind: str, hit: Column) -> Column:
    """Whether a string of the right form also has right digits."""
    digits = F.regexp_replace(hit, "[^0-9]", "")
    return {
        "email": F.lit(True),
        "ip": F.rlike(hit, F.lit(rf"^{_BYTE}\.{_BYTE}\.{_BYTE}\.{_BYTE}$")),
        "card": F.length(digits).between(12, 19) & F.call_function("luhn_check", digits),
        "phone": F.length(digits).between(9, 15),
    }[kind]


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed only once, also where ``body`` uses it inside a lambda."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def running_sums(values: Column) -> Column:
    """The sum of each array element and all before it; blocks keep long arrays cheap."""
    zero = F.lit(0).cast("long")
    last = lambda done: F.coalesce(F.try_element_at(done, F.lit(-1)), zero)
    scan = lambda array: F.aggregate(array, F.array().cast("array<long>"), lambda done, v: F.array_append(done, last(done) + v))
    total = lambda array: F.aggregate(array, zero, lambda a, b: a + b)
    blocks = F.transform(F.sequence(F.lit(1), F.greatest(F.size(values), F.lit(1)), F.lit(_BLOCK)), lambda at: F.slice(values, at, F.lit(_BLOCK)))
    shifted = lambda block, start: F.transform(scan(block), lambda v: v + start)
    return let(blocks, lambda parts: let(scan(F.transform(parts, total)), lambda ends: F.flatten(
        F.transform(parts, lambda part, i: let(F.when(i > 0, F.get(ends, i - 1)).otherwise(zero), lambda start: shifted(part, start))))))


def matches(text: Column, pattern: str) -> Column:
    """Each match from left to right: before (the text since the last match), hit, start and end in characters."""
    def place(hits: Column) -> Column:
        pairs = F.slice(F.arrays_zip(F.split(text, pattern, -1).alias("before"), hits.alias("hit")), F.lit(1), F.size(hits))
        ends = lambda p: running_sums(F.transform(p, lambda m: (F.length(m["before"]) + F.length(m["hit"])).cast("long")))
        return let(pairs, lambda p: F.zip_with(p, ends(p), lambda m, end: F.struct(
            m["before"].alias("before"), m["hit"].alias("hit"), (end - F.length(m["hit"])).alias("start"), end.alias("end"))))

    none = F.array().cast("array<struct<before:string,hit:string,start:bigint,end:bigint>>")
    return let(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), lambda hits: F.when(F.size(hits) > 0, place(hits)).otherwise(none))


def _as_spans(kind: str, text: Column) -> Column:
    good = F.filter(matches(text, FORMS[kind]), lambda m: _sound(kind, m["hit"]))
    return F.transform(good, lambda m: F.struct(m["start"].alias("start"), F.lit(list(FORMS).index(kind)).alias("kind"), m["end"].alias("end")))


def _contexts(before: Column) -> Column:
    """Fingerprints of the last word of a text and of its last two."""
    words = F.filter(F.split(before, r"\s+"), lambda w: w != "")
    one, two = F.lower(F.try_element_at(words, F.lit(-1))), F.lower(F.try_element_at(words, F.lit(-2)))
    return F.array_compact(F.array(F.when(one.isNotNull(), F.xxhash64(one)), F.when(two.isNotNull(), F.xxhash64(two, one))))


def _candidates(text: Column, base: Column) -> Column:
    """Strings that may be identifiers, with what precedes them and the kind of the seed that they overlap."""
    def describe(m: Column, seeds: Column) -> Column:
        head = F.length(m["hit"]) - F.length(F.regexp_replace(m["hit"], r"^[^\p{L}\p{N}+]++", ""))
        core = F.regexp_replace(m["hit"], r"^[^\p{L}\p{N}+]++|(?<=[\p{L}\p{N}])[^\p{L}\p{N}]++$", "")
        start = m["start"] + head
        seed = F.filter(seeds, lambda b: (b["start"] < m["end"]) & (b["end"] > m["start"]))
        return F.struct(start.alias("start"), (start + F.length(core)).alias("end"), F.xxhash64(F.lower(core)).alias("value"),
                        F.get(seed, F.lit(0))["kind"].alias("kind"), _contexts(m["before"]).alias("contexts"),
                        (F.contains(core, F.lit("@")) | (F.length(F.regexp_replace(core, "[^0-9]", "")) >= 5)).alias("telling"))
    return let(base, lambda seeds: F.filter(F.transform(matches(text, CANDIDATE), lambda m: describe(m, seeds)), lambda c: c["kind"].isNotNull() | c["telling"]))


def _places_of_contexts(texts: DataFrame, wanted: DataFrame) -> DataFrame:
    """How often each wanted context occurs, whatever follows it.

    A table of at most 262,144 remainders drops most of the others before the shuffle.
    """
    words = F.split("text", r"\s+")
    pairs = texts.select(F.explode(F.arrays_zip(F.concat(F.array(F.lit(None).cast("string")), words).alias("previous"), words.alias("word"))).alias("w"))
    one, two = F.lower("w.word"), F.lower("w.previous")
    seen = pairs.select(F.explode(F.array(F.xxhash64(one), F.when(two.isNotNull(), F.xxhash64(two, one)))).alias("context"))
    remainders = wanted.select(F.pmod("context", F.lit(_BUCKETS)).alias("remainder")).distinct()
    near = seen.join(F.broadcast(remainders), F.pmod("context", F.lit(_BUCKETS)) == F.col("remainder"), "left_semi")
    return near.groupBy("context").agg(F.count("*").alias("places")).join(wanted, "context", "left_semi")


@dataclass
class Bootstrap:
    """Trusted patterns (context, kind, confidence) and the identifiers found by them (value, kind, score)."""

    patterns: DataFrame
    identifiers: DataFrame


def bootstrap(uses: DataFrame, texts: DataFrame, least_values: int = 3, least_confidence: float = 0.5) -> Bootstrap:
    """Scores patterns and identifiers in turn until no identifier is added.

    ``uses`` has one row for each place and context: context, value and kind (null if unknown).
    """
    links = uses.groupBy("context", "value").agg(F.min("kind").alias("kind"), F.count("*").alias("uses")).checkpoint()
    wanted = links.groupBy("context").agg(F.count("*").alias("values"), F.count("kind").alias("known")).filter(
        (F.col("values") >= least_values) & (F.col("values") > F.col("known"))).select("context").checkpoint()
    links = links.join(_places_of_contexts(texts, wanted), "context").checkpoint()
    found = links.select("value", "kind", F.lit(1.0).alias("score")).limit(0)
    while True:
        known = (links.join(found.withColumnRenamed("kind", "found"), "value", "left")
                 .select("context", "value", "uses", "places", F.coalesce("kind", "found").alias("kind"),
                         F.when(F.col("kind").isNotNull(), 1.0).otherwise(F.col("score")).alias("score")))
        patterns = (known.filter("kind is not null").groupBy("context", "kind")
                    .agg(F.count("*").alias("values"), (F.sum(F.col("uses") * F.col("score")) / F.max("places")).alias("confidence"))
                    .filter((F.col("values") >= least_values) & (F.col("confidence") >= least_confidence)))
        best = F.max(F.struct("confidence", (-F.col("kind")).alias("order")))
        new = (known.filter("kind is null").select("context", "value").join(patterns, "context").groupBy("value").agg(best.alias("best"))
               .select("value", (-F.col("best.order")).alias("kind"), F.col("best.confidence").alias("score")).checkpoint())
        if new.isEmpty():
            return Bootstrap(patterns, found)
        found = found.union(new)


def find_personal_data(docs: DataFrame, least_values: int = 3, least_confidence: float = 0.5) -> DataFrame:
    """doc_id, base and added of every row: spans found by form, and those found by context.

    Needs ``doc_id`` and ``text``.  A span has start, kind (its place in ``FORMS``) and end
    (exclusive), in characters; spans are sorted by start, then kind.
    """
    checkpoint_root(docs.sparkSession)
    texts = docs.select("doc_id", F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    base = F.array_sort(F.concat(*(_as_spans(kind, F.col("text")) for kind in FORMS)))
    rows = (texts.select("doc_id", "text", base.alias("base"))
            .select("doc_id", F.xxhash64("text").alias("text_key"), "base", _candidates(F.col("text"), F.col("base")).alias("candidates")).checkpoint())
    places = rows.select("doc_id", "text_key", F.explode("candidates").alias("c")).select("doc_id", "text_key", "c.*")
    learned = bootstrap(places.select(F.explode("contexts").alias("context"), "value", "kind"), texts, least_values, least_confidence)
    added = (places.filter("kind is null").drop("kind").join(learned.identifiers, "value").groupBy("doc_id", "text_key")
             .agg(F.array_sort(F.collect_set(F.struct("start", "kind", "end"))).alias("added"))
             .withColumnsRenamed({"doc_id": "own_id", "text_key": "own_key"}))
    joined = rows.join(added, F.col("doc_id").eqNullSafe(F.col("own_id")) & (F.col("text_key") == F.col("own_key")), "left")
    return joined.select("doc_id", "base", F.coalesce("added", F.array().cast(added.schema["added"].dataType)).alias("added"))


def span_list(spans: Column) -> Column:
    """Spans as kind:start:end, joined by commas."""
    names = F.array(*map(F.lit, FORMS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")
