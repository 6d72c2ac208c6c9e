"""Licence notices in text, by ordered signatures; built-in Spark functions only."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.common import lower_ascii
from strata.llm.license_rules import gates, signatures

#: Short names that are always reported and counted, by wording.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
#: Confidence where only such a short name was found.
PHRASE_CONFIDENCE = 0.6

_FOUND = "array<struct<label:string,first:int,last:int,priority:int,confidence:double>>"


def _spaces(text: Column) -> Column:
    return F.octet_length(text) - F.octet_length(F.replace(text, F.lit(" "), F.lit("")))


def _finds(words: Column) -> Column:
    """All finds of the signatures whose keyword stands in ``words``, with the characters they cover."""
    table = F.array(*[
        F.struct(F.lit(s.label).alias("label"), F.lit(s.keyword).alias("keyword"),
                 F.lit(f"(?<= )(?:{s.pattern})(?= )").alias("pattern"),
                 F.lit(s.priority).alias("priority"), F.lit(s.confidence).alias("confidence"))
        for s in signatures()
    ])
    tried = F.filter(table, lambda s: F.contains(words, s["keyword"]))

    def places(s: Column) -> Column:
        # The text between finds and the finds themselves tell where each find stands.
        between, found = F.split(words, s["pattern"], -1), F.regexp_extract_all(words, s["pattern"], F.lit(0))
        lengths = F.zip_with(F.slice(between, 1, F.size(found)), found, lambda b, f: F.struct(
            F.char_length(b).alias("gap"), F.char_length(f).alias("own")))

        def step(acc: Column, x: Column) -> Column:
            first = acc["at"] + x["gap"]
            find = F.struct(s["label"].alias("label"), first.alias("first"), (first + x["own"]).alias("last"),
                            s["priority"].alias("priority"), s["confidence"].alias("confidence"))
            return F.struct((first + x["own"]).alias("at"), F.concat(acc["found"], F.array(find)).cast(_FOUND).alias("found"))

        start = F.struct(F.lit(0).alias("at"), F.array().cast(_FOUND).alias("found"))
        return F.aggregate(lengths, start, step, lambda acc: acc["found"])

    return F.flatten(F.transform(tried, places))


def _not_outranked(finds: Column) -> Column:
    """``finds`` without those that lie within one of a signature that comes before their own.

    In order of place, the wider first, whatever can cover a find stands before it
    and has not ended yet, so each find is compared with a few others only.
    """
    ordered = F.array_sort(F.transform(finds, lambda f: F.struct(
        f["first"].alias("first"), (-f["last"]).alias("back"), f["priority"].alias("priority"), f.alias("find"))))

    def step(acc: Column, x: Column) -> Column:
        find = x["find"]
        still_open = F.filter(acc["open"], lambda o: o["last"] > find["first"])
        covered = F.exists(still_open, lambda o: (o["priority"] < find["priority"]) & (o["last"] >= find["last"]))
        kept = F.when(covered, acc["kept"]).otherwise(F.concat(acc["kept"], F.array(find)))
        return F.struct(F.concat(still_open, F.array(find)).cast(_FOUND).alias("open"), kept.cast(_FOUND).alias("kept"))

    none = F.array().cast(_FOUND)
    return F.aggregate(ordered, F.struct(none.alias("open"), none.alias("kept")), step, lambda acc: acc["kept"])


def find_licenses(docs: DataFrame) -> DataFrame:
    """Licences named in each document.

    Returns doc_id; n_words; n_base, first_word and last_word: how often the short
    names of PHRASES stand in the text and at which words, from 0, the first and
    last of them begin (null: none); base_labels and labels, sorted and joined by
    commas: those of the short names alone, and with those of all signatures;
    score, the confidence of the surest find (0: none); and finds, the signatures
    kept, with the characters of the normalised text that they cover.

    Whole texts are searched.  Words are runs of letters, digits and characters
    beyond ASCII, with A-Z in lower case.  Null and empty texts have no words.  One
    row per row of ``docs``; other columns are ignored.
    """
    plain = F.regexp_replace(lower_ascii(F.coalesce("text", F.lit(""))), r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+", " ")
    phrase = F.lit("(?<= )(?:" + "|".join(PHRASES) + ")(?= )")
    words = F.col("words")
    anchored = F.lit(False)
    for gate in gates(signatures()):
        anchored = anchored | F.contains(words, F.lit(gate))
    named = F.lit(False)
    for text in PHRASES:
        named = named | F.contains(words, F.lit(f" {text} "))
    short = F.create_map(*[F.lit(x) for pair in PHRASES.items() for x in pair])
    no_labels = F.array().cast("array<string>")
    after_last = _spaces(F.element_at("between", -1)) + _spaces(F.element_at("named", -1))
    return (
        docs.select("doc_id", F.concat(F.lit(" "), F.trim(plain), F.lit(" ")).alias("words"))
        .select("doc_id", "words", F.when(words == "  ", 0).otherwise(_spaces(words) - 1).cast("long").alias("n_words"),
                F.when(named, F.regexp_extract_all(words, phrase, F.lit(0))).alias("named"),
                F.when(named, F.split(words, phrase, -1)).alias("between"),
                F.when(anchored, _finds(words)).alias("all_finds"))
        .withColumn("finds", _not_outranked(F.col("all_finds")))
        .withColumn("base", F.coalesce(_labels(F.transform("named", lambda n: short[n])), no_labels))
        .select(
            "doc_id",
            "n_words",
            F.coalesce(F.array_size("named"), F.lit(0)).cast("long").alias("n_base"),
            F.when(F.size("named") > 0, _spaces(F.col("between")[0]) - 1).cast("long").alias("first_word"),
            F.when(F.size("named") > 0, F.col("n_words") - after_last).cast("long").alias("last_word"),
            F.array_join("base", ",").alias("base_labels"),
            F.array_join(_labels(F.concat("base", F.coalesce("finds.label", no_labels))), ",").alias("labels"),
            F.greatest(
                F.coalesce(F.array_max("finds.confidence"), F.lit(0.0)),
                F.when(F.size("base") > 0, PHRASE_CONFIDENCE).otherwise(0.0),
            ).alias("score"),
            F.coalesce("finds", F.array().cast(_FOUND)).alias("finds"),
        )
    )


def _labels(labels: Column) -> Column:
    return F.array_sort(F.array_distinct(labels))
