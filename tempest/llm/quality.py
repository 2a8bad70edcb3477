"""Quality rules whose limits follow the corpus.

For every language and source, mergeable KLL sketches hold the distribution
of each measure of a text (marks, capitals).  A text fails where
a measure lies far above what is usual there.  Everything is built from
Spark's own functions; groups of any size are sketched in parts and merged.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tempest.llm.checkpoints import share_checkpoints
from tempest.sources.csv import settle

SPACE = "[\\x20\\x09-\\x0D]+"
SPACE_CHARS = " \t\n\x0b\x0c\r"
MARKS = "[#*$%&|<>]"
MEASURES = ("mark_share", "capital_share")

#: A text passes up to this many interquartile ranges above the upper quartile ...
REACH = 4.0
#: ... and at least up to this distance above it, where nearly all texts of a group are alike.
LEAST_REACH = {"mark_share": 0.03, "capital_share": 0.15}
#: Groups with fewer texts take the sketch of their language, merged from its groups.
LEAST_TEXTS = 200
#: Up to this many groups their limits go to every task; beyond it texts and limits are shuffled.
BROADCAST_GROUPS = 50_000


def with_measures(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add the marks and capitals of each text and their shares of its characters; 0 for a null text."""
    whole = F.coalesce(F.col(text), F.lit(""))
    share = lambda part: F.col(part) / F.greatest(F.char_length(whole), F.lit(1))
    return docs.withColumns(
        {
            "n_symbols": F.regexp_count(whole, F.lit(MARKS)).cast("long"),
            "n_capitals": F.char_length(F.regexp_replace(whole, "[^\\p{Lu}]+", "")).cast("long"),
        }
    ).withColumns({"mark_share": share("n_symbols"), "capital_share": share("n_capitals")})


def with_repetition(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add the number of words and of their characters, of repeated lines and of words in repeated three-word windows.

    The helper columns are projections of their own, so that each is computed once per row.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    lines = F.filter(F.split(whole, "\n"), lambda line: F.translate(line, SPACE_CHARS, "") != "")
    split = docs.withColumns({"_words": F.array_remove(F.split(whole, SPACE), ""), "_lines": lines})
    window = lambda i: F.xxhash64(F.get("_words", i), F.get("_words", i + 1), F.get("_words", i + 2))
    hashed = split.withColumns(
        {
            "n_words": F.size("_words").cast("long"),
            "word_chars": F.char_length(F.array_join("_words", "")).cast("long"),
            "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
            "_windows": F.when(F.size("_words") >= 3, F.transform(F.sequence(F.lit(0), F.size("_words") - 3), window)),
        }
    ).drop("_words", "_lines")
    # Only where a window occurs again are the windows sorted by (hash, place), so that equal ones meet.
    placed = F.sort_array(F.transform("_windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    again = F.size("_windows") > F.size(F.array_distinct("_windows"))
    placed = hashed.withColumn("_placed", F.when(again, placed)).drop("_windows")
    beside = lambda x, i: (x["h"] == F.get("_placed", i + 1)["h"]) | (x["h"] == F.get("_placed", i - 1)["h"])
    twice = F.sort_array(F.transform(F.filter("_placed", lambda x, i: F.coalesce(beside(x, i), F.lit(False))), lambda x: x["i"]))
    # A window adds its three words, less those that the window before it has added.
    start = F.struct(F.lit(0).cast("long").alias("n"), F.lit(-3).alias("last"))
    add = lambda a, i: F.struct((a["n"] + F.least(F.lit(3), i - a["last"])).alias("n"), i.alias("last"))
    covered = F.coalesce(F.aggregate(twice, start, add, lambda a: a["n"]), F.lit(0).cast("long"))
    # Later filters must not repeat this work inside their conditions.
    return settle(placed.withColumn("n_repeat_words", covered).drop("_placed"))


def limits(measured: DataFrame, lang: str = "lang", source: str = "source") -> DataFrame:
    """The upper limit of each measure per language and source, from merged sketches.

    Nulls in ``lang`` or ``source`` are a value of their own.
    """
    sketches = measured.groupBy(F.col(lang).alias("lang"), F.col(source).alias("source")).agg(
        F.count("*").alias("n_texts"), *(F.kll_sketch_agg_double(m).alias(m) for m in MEASURES)
    )
    by_lang = sketches.groupBy(F.col("lang").alias("_lang")).agg(*(F.kll_merge_agg_double(m).alias(f"_{m}") for m in MEASURES))
    both = sketches.join(by_lang, F.col("lang").eqNullSafe(F.col("_lang")))

    def limit(m: str) -> Column:
        sketch = F.when(F.col("n_texts") >= LEAST_TEXTS, F.col(m)).otherwise(F.col(f"_{m}"))
        at = lambda q: F.kll_sketch_get_quantile_double(sketch, F.lit(q))
        return (at(0.75) + F.greatest(REACH * (at(0.75) - at(0.25)), F.lit(LEAST_REACH[m]))).alias(f"{m}_limit")

    return both.select("lang", "source", "n_texts", *(limit(m) for m in MEASURES))


def judge(docs: DataFrame, text: str = "text", lang: str = "lang", source: str = "source") -> DataFrame:
    """All rows with their counts, the limits of their group, ``base_failed`` and ``kept``.

    ``base_failed``: under 50 words, or over half of the words in three-word
    windows that occur again.  ``kept``: not so, and no measure above its limit.
    Empty and null texts fail.  Repeated rows count as often as they occur and
    get the same verdict.  Columns named like the added ones are replaced, any
    other name may occur.  An empty table gives an empty one.
    """
    added = {"word_chars", "n_symbols", "n_capitals", "n_words", "n_dup_lines", "n_repeat_words", *MEASURES, "base_failed", "kept"}
    added |= {f"{m}_limit" for m in MEASURES}
    docs = docs.drop(*added - {text, lang, source})
    # Columns that aren't needed here stay in one, apart from the helper columns.
    own = lambda column: column if column in (text, lang, source) else f"_rest.`{column}`"
    rest = F.struct(F.lit(None).cast("string").alias(""), *(f"`{c}`" for c in docs.columns if own(c) != c))
    measured = with_measures(docs.select(rest.alias("_rest"), *{text: 0, lang: 0, source: 0}), text)
    share_checkpoints(docs.sparkSession)
    found = limits(measured, lang, source).withColumnsRenamed({"lang": "_lang", "source": "_source"}).drop("n_texts").checkpoint()
    if found.count() <= BROADCAST_GROUPS:
        found = F.broadcast(found)
    same_group = F.col(lang).eqNullSafe(F.col("_lang")) & F.col(source).eqNullSafe(F.col("_source"))
    joined = with_repetition(measured, text).join(found, same_group, "left").drop("_lang", "_source")
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    usual = F.lit(True)
    for m in MEASURES:
        usual = usual & (F.col(m) <= F.col(f"{m}_limit"))
    judged = joined.withColumn("base_failed", failed).withColumn("kept", ~failed & F.coalesce(usual, F.lit(False)))
    return judged.select(*map(own, docs.columns), *(c for c in judged.columns if c in added - {text, lang, source}))


def kept_documents(docs: DataFrame, text: str = "text", lang: str = "lang", source: str = "source") -> DataFrame:
    """The rows that ``judge`` keeps, with their own columns and values."""
    judged = judge(docs.select(F.struct("*").alias("_document"), f"`{text}`", f"`{lang}`", f"`{source}`"), text, lang, source)
    return judged.where("kept").select("_document.*")
