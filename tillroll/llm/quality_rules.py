"""Quality rules whose thresholds follow the data of each language and source.

Fixed cut-offs (so many symbols per word, so many repeated lines) suit one
language and one kind of source and fail for the next.  Here every measure is
summarised in a quantile sketch per language and source.  The sketches merge,
so groups with few documents take the limits of their language, and languages
with few documents those of the whole corpus.  A document fails a rule if its
measure lies far outside the middle half of its group; the distance is counted
in interquartile ranges with a least range per measure, so that a group of
uniform documents does not reject small deviations.

All of it is DataFrame code: arrays of words per row, sketch aggregates and one
join with the limits.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import new_work_dir


@dataclass(frozen=True)
class Rule:
    """A measure with the least range that counts as normal spread, and the sides it checks."""

    name: str
    measure: Column
    least_range: float
    lower: bool = False


def per_word(name: str) -> Column:
    return F.col(name) / F.greatest(F.col("n_words"), F.lit(1))


def default_rules() -> list[Rule]:
    return [
        Rule("symbols", per_word("n_symbols"), 0.05),
        Rule("word_length", per_word("word_chars"), 1.0, lower=True),
        Rule("repeated_lines", per_word("n_dup_lines"), 0.02),
        Rule("repeated_words", per_word("n_repeat_words"), 0.1),
        Rule("capitals", F.col("n_capitals") / F.greatest(F.col("word_chars"), F.lit(1)), 0.05),
        Rule("exclamations", per_word("n_exclamations"), 0.05),
    ]


# Groups with fewer documents than this take the limits of the next wider group.
LEAST_DOCUMENTS = 200
# Distance from the middle half, in interquartile ranges, from which a document fails.
FENCE = 3.0


def text_measures(docs: DataFrame, *carried: Column) -> DataFrame:
    """Counts of every text: words, their characters, symbols, repeated lines and word windows.

    The columns ``carried`` stay beside them.

    Repeated windows are found without comparing pairs: each window of three
    words becomes one number, a hash in the upper bits and its position in the
    lower ones; after sorting, equal windows are neighbours.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    words = F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), "")
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    # One pass over the text leaves the few characters that are counted.
    marks = F.regexp_replace(text, r"[^#*$%&|<>A-Z!]++", "")
    df = docs.select(
        *carried, "doc_id", "lang", "source", words.alias("_words"), marks.alias("_marks"),
        (F.size(lines) - F.size(F.array_distinct(lines))).cast("bigint").alias("n_dup_lines"))
    kept_only = lambda chars: F.length(F.regexp_replace("_marks", f"[^{chars}]++", ""))
    df = df.select(
        *df.columns[:len(carried)], "doc_id", "lang", "source", "n_dup_lines",
        F.size("_words").cast("bigint").alias("n_words"),
        F.length(F.array_join("_words", "")).cast("bigint").alias("word_chars"),
        kept_only("#*$%&|<>").cast("bigint").alias("n_symbols"),
        kept_only("A-Z").cast("bigint").alias("n_capitals"),
        kept_only("!").cast("bigint").alias("n_exclamations"),
        F.transform("_words", lambda w: F.xxhash64(w)).alias("_hashes"),
        F.length(F.bin(F.size("_words"))).cast("int").alias("_bits"))
    windows = F.expr("""
        sort_array(transform(slice(_hashes, 1, greatest(cast(n_words as int) - 2, 0)), (w, i) ->
            shiftleft(xxhash64(w, get(_hashes, i + 1), get(_hashes, i + 2)), _bits) | i))""")
    df = df.withColumn("_windows", windows).drop("_hashes")
    df = df.withColumn("_values", F.expr("transform(_windows, x -> shiftright(x, _bits))"))
    repeated = F.expr("""
        if(size(array_distinct(_values)) = size(_values), array(),
           sort_array(transform(
               filter(_windows, (x, i) -> get(_values, i) = get(_values, i - 1)
                                          or get(_values, i) = get(_values, i + 1)),
               x -> x & (shiftleft(1L, _bits) - 1))))""")
    df = df.withColumn("_repeated", repeated).drop("_windows", "_values")
    covered = F.expr("""
        aggregate(transform(_repeated, (x, i) -> least(3L, coalesce(x - get(_repeated, i - 1), 3L))),
                  0L, (total, x) -> total + x)""")
    return df.withColumn("n_repeat_words", covered).drop("_repeated", "_bits")


def limits(measures: DataFrame, rules: list[Rule], least: int = LEAST_DOCUMENTS,
           fence: float = FENCE) -> DataFrame:
    """One row per language and source: the lower and upper limit of every rule."""
    add = [F.kll_sketch_agg_double(rule.measure).alias(rule.name) for rule in rules]
    merge = [F.kll_merge_agg_double(rule.name).alias(rule.name) for rule in rules]
    of = lambda frame, *keys: frame.select(
        *keys, F.struct("n", *[rule.name for rule in rules]).alias(f"_{len(keys)}"))
    groups = (measures.where("n_words > 0").groupBy("lang", "source")
              .agg(F.count("*").alias("n"), *add))
    languages = groups.groupBy("lang").agg(F.sum("n").alias("n"), *merge)
    everything = languages.groupBy().agg(F.sum("n").alias("n"), *merge)
    # The whole corpus is a single row, joined to each language by a constant key.
    whole = of(everything).withColumn("_all", F.lit(1))
    by_language = (of(languages, "lang").withColumnRenamed("lang", "_lang")
                   .withColumn("_all", F.lit(1)).join(whole, "_all"))
    joined = of(groups, "lang", "source").join(by_language, F.col("lang").eqNullSafe(F.col("_lang")))
    columns = []
    for rule in rules:
        sketch = (F.when(F.col("_2.n") >= least, F.col(f"_2.{rule.name}"))
                  .when(F.col("_1.n") >= least, F.col(f"_1.{rule.name}"))
                  .otherwise(F.col(f"_0.{rule.name}")))
        low, high = (F.kll_sketch_get_quantile_double(sketch, F.lit(q)) for q in (0.25, 0.75))
        reach = fence * F.greatest(high - low, F.lit(rule.least_range))
        bottom = low - reach if rule.lower else F.lit(float("-inf"))
        columns.append(F.struct(bottom.alias("low"), (high + reach).alias("high")).alias(rule.name))
    return joined.select("lang", "source", *columns)


def _judged(measures: DataFrame, bounds: DataFrame, rules: list[Rule]) -> DataFrame:
    """Add ``base_failed`` and ``kept`` to the measures of documents."""
    bounds = bounds.withColumnsRenamed({"lang": "_lang", "source": "_source"})
    base = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    within = F.lit(True)
    for rule in rules:
        within &= rule.measure.between(F.col(f"{rule.name}.low"), F.col(f"{rule.name}.high"))
    same = (F.col("lang").eqNullSafe(F.col("_lang"))
            & F.col("source").eqNullSafe(F.col("_source")))
    return (measures.join(bounds, same, "left").withColumn("base_failed", base)
            .withColumn("kept", ~F.col("base_failed") & F.coalesce(within, F.lit(False))))


def _stored(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` and read it back: later plans know its size and do not compute it again."""
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def judge(docs: DataFrame, rules: list[Rule] | None = None, least: int = LEAST_DOCUMENTS,
          fence: float = FENCE) -> DataFrame:
    """Measures of every document and whether it is kept.

    ``base_failed`` marks documents of fewer than 50 words or with more than
    half of their words in repeated windows; they are never kept.  Others are
    kept if every measure lies within the limits of their group.  A null or
    empty text has no words and fails.  Null languages and sources form groups
    of their own.  Repeated rows are judged each for itself, ties are within
    the limits, an empty table gives an empty result, and columns other than
    doc_id, text, lang and source are ignored.
    """
    rules = rules or default_rules()
    folder = new_work_dir(docs.sparkSession, "quality")
    measures = _stored(text_measures(docs), f"{folder}/measures")
    bounds = _stored(limits(measures, rules, least, fence), f"{folder}/limits")
    return _judged(measures, bounds, rules).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", "kept")


def keep_documents(docs: DataFrame, rules: list[Rule] | None = None,
                   least: int = LEAST_DOCUMENTS, fence: float = FENCE) -> DataFrame:
    """The documents that ``judge`` keeps, with all their columns.

    The documents are written once with their measures beside them, so the
    limits and the verdicts read stored numbers and no text is shuffled.
    """
    rules = rules or default_rules()
    folder = new_work_dir(docs.sparkSession, "quality")
    row = F.struct(*[docs[c] for c in docs.columns]).alias("_row")
    measures = _stored(text_measures(docs, row), f"{folder}/measures")
    bounds = _stored(limits(measures, rules, least, fence), f"{folder}/limits")
    return _judged(measures, bounds, rules).where("kept").select("_row.*")
