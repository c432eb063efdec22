"""License scans by ordered signature rules, with built-in functions only."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from downside.llm.license_rules import Rule, license_rules

PHRASES = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}
"""Plain mentions: every place where the words stand one after another counts."""

GATES = ("licen", "gpl", "cc by ", "cc0", "wtfpl", "permission", "redistribution", "public domain", "all rights reserved", "proprietary", "apache", "bsd", " mpl ", " epl ", "cddl", "eupl", "creative commons", "mit no attribution", "copyright", "this software", "the software", "altered source", "a package may be", "me a beer", "cecill", "mulan", "nasa open source")
"""No phrase or signature matches a text that holds none of these."""

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
SURE_WORDS = 5
MARK = "\x01"


def spaced_words(text: Column) -> Column:
    """The words of ``text``, A-Z in lower case, with a space before and after each; a null text has none."""
    text = F.coalesce(text, F.lit(""))
    # lower() is faster, but turns these two into ASCII letters
    lower = F.when(text.rlike("[\u0130\u212A]"), F.translate(text, UPPER, LOWER)).otherwise(F.lower(text))
    return F.regexp_replace(F.concat(F.lit(" "), lower, F.lit(" ")), r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+", " ")


def _spaces(text: Column) -> Column:
    return (F.octet_length(text) - F.octet_length(F.replace(text, F.lit(" "), F.lit("")))).cast("long")


def _detections(text: Column, keywords: Column, rules: list[Rule]) -> Column:
    """Every place of each signature whose keyword the text holds: start and negative stop in words, order, label and length."""
    columns = [F.struct(*[F.lit(v).alias(n) for n, v in (*rule._asdict().items(), ("order", i))]) for i, rule in enumerate(rules)]
    likely = F.filter(F.array(*columns), lambda r: F.array_contains(keywords, r["keyword"]))
    found = F.transform(likely, lambda r: F.struct(r.alias("rule"), F.regexp_extract_all(text, r["pattern"], F.lit(0)).alias("places")))

    def places(d: Column) -> Column:
        # the word before each place gets a mark, which no text holds, so that its number tells where the place starts
        marked = F.split(F.regexp_replace(text, d["rule"]["pattern"], F.lit(f"{MARK}$0")), " ")
        starts = F.array_compact(F.transform(marked, lambda word, i: F.when(F.endswith(word, F.lit(MARK)), i)))
        spans = F.arrays_zip(starts.alias("start"), F.transform(d["places"], _spaces).alias("length"))
        return F.transform(
            spans,
            lambda s: F.struct(s["start"].alias("start"), (-s["start"] - s["length"]).alias("back"), d["rule"]["order"].alias("order"), d["rule"]["label"].alias("label"), s["length"].alias("length")),
        )

    return F.flatten(F.transform(F.filter(found, lambda d: F.size(d["places"]) > 0), places))


def _longest_kept(found: Column) -> Column:
    """Labels and greatest length of the places in ``found`` that lie in no longer one, nor cover the same words with less priority.

    In sorted order, whatever hides a place comes before it and reaches as far.
    """
    none = F.struct(F.lit(0).cast("long").alias("stop"), F.array().cast("array<string>").alias("labels"), F.lit(0).cast("long").alias("longest"))

    def add(kept: Column, d: Column) -> Column:
        more = F.struct((-d["back"]).alias("stop"), F.array_union(kept["labels"], F.array(d["label"])).alias("labels"), F.greatest(kept["longest"], d["length"]).alias("longest"))
        return F.when(-d["back"] <= kept["stop"], kept).otherwise(more)

    return F.aggregate(F.sort_array(found), none, add)


def scan_licenses(docs: DataFrame) -> DataFrame:
    """License mentions of every whole ``text``, one row per input row.

    Columns other than ``doc_id`` and ``text`` are ignored.  Returns
    ``n_words``; ``n_base``, the number of places where a phrase of
    ``PHRASES`` stands; ``first_word`` and ``last_word``, the smallest and
    largest start of such a place in words from 0, else null; ``base_labels``;
    ``labels``, which adds those of the signature rules; and ``score``, the
    length of the longest mention in words, ``SURE_WORDS`` and more being 1.
    Labels are distinct, sorted and joined by commas, and empty if there are
    none.  Null and empty texts have no words.

    A signature's pattern is only tried if the text holds its keyword, and
    then found at every place.  Of places that cover one another only the
    longest stays, or the one with the higher priority.
    """
    rules = license_rules()
    phrase = f" (?:{'|'.join(PHRASES)})(?= )"
    spaced = docs.select("doc_id", spaced_words(F.col("text")).alias("spaced"))
    gate = F.lit(False)
    for word in GATES:
        gate = gate | F.contains("spaced", F.lit(word))
    gated = spaced.select("doc_id", (_spaces(F.col("spaced")) - 1).alias("n_words"), F.when(gate, F.col("spaced")).alias("text"))
    keywords = [F.when(F.contains("text", F.lit(f" {word}")), F.lit(word)) for word in dict.fromkeys(r.keyword for r in rules)]
    matched = gated.select(
        "*",
        F.when(F.col("text").isNotNull(), F.regexp_extract_all("text", F.lit(phrase), F.lit(0))).alias("places"),
        F.when(F.col("text").isNotNull(), F.split("text", phrase)).alias("between"),
        F.when(F.col("text").isNotNull(), F.array_compact(F.array(*keywords))).alias("keywords"),
    )
    detected = matched.select("*", F.when(F.size("keywords") > 0, _detections(F.col("text"), F.col("keywords"), rules)).alias("found"))
    kept = detected.select("*", _longest_kept(F.col("found")).alias("kept"))

    names = F.create_map(*[F.lit(x) for phrase, label in PHRASES.items() for x in (f" {phrase}", label)])
    base = F.coalesce(F.transform("places", lambda p: names[p]), F.array().cast("array<string>"))
    more = F.coalesce("kept.labels", F.array().cast("array<string>"))
    count = F.coalesce(F.size("places"), F.lit(0))
    last = F.col("n_words") - (_spaces(F.element_at("between", -1)) - 1) - _spaces(F.element_at("places", -1))
    longest = F.coalesce(F.greatest(F.array_max(F.transform("places", _spaces)), "kept.longest"), F.lit(0))
    return kept.select(
        "doc_id",
        "n_words",
        F.greatest(count, F.lit(0)).cast("long").alias("n_base"),
        F.when(count > 0, _spaces(F.element_at("between", 1))).alias("first_word"),
        F.when(count > 0, last).alias("last_word"),
        F.array_join(F.array_sort(F.array_distinct(base)), ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_distinct(F.concat(base, more))), ",").alias("labels"),
        F.least(longest / SURE_WORDS, F.lit(1.0)).alias("score"),
    )
