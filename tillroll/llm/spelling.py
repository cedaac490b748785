"""Groups of words that differ by one letter, found through rotations of the words.

A word is marked with an end sign and rotated in every way, as in a permuterm
index.  The rotation that begins behind a letter ends with that letter.  So two
words that differ in one letter have rotations that agree in all but their last
sign, and a word without the letter has the common part as a whole rotation.
Sorted, such rotations stand together: one group for each word with a gap.

A group is scanned, not multiplied out.  Each member receives the number of its
neighbours in the group and the most frequent of them, which is the first or, for
that one itself, the second.  A group holds no more words than there are letters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import new_work_dir

LETTERS = r"A-Za-zÀ-ÿ"
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
END = "$"
# Longer rotations are sorted by their digest: no row holds more than this many letters.
LONG = 64


def letter_runs(docs: DataFrame) -> DataFrame:
    """Every run of letters of every text as a row: doc_id and word, with A-Z in lower case."""
    text = F.translate("text", UPPER, UPPER.lower())
    return (docs.select("doc_id", F.explode(F.split(text, f"[^{LETTERS}]+")).alias("word"))
            .where("word != ''"))


def _stored(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def vocabulary(words: DataFrame, shortest: int = 5, least: int = 3) -> DataFrame:
    """The words of at least ``shortest`` letters that occur ``least`` times, and how often (n)."""
    return (words.where(F.length("word") >= shortest).groupBy("word")
            .agg(F.count("*").alias("n")).where(F.col("n") >= least))


def rotations(known: DataFrame) -> DataFrame:
    """The gaps of every word (id, word, n): a row for each letter left out and each place between.

    ``gap`` is the rotation behind the gap.  ``left_out`` tells the two kinds
    apart.  Of equal letters in a row only the first counts as ``first_of_run``,
    since leaving out any of them gives the same word.
    """
    turned = known.withColumn("k", F.explode(F.sequence(F.lit(0), F.length("word"))))
    behind = F.concat(F.expr("substring(word, k + 1)"), F.lit(END))
    letter, before = (F.expr(f"substring(word, k - {back}, 1)") for back in (0, 1))
    gap = F.when(F.col("left_out"), F.concat(behind, F.expr("substring(word, 1, k - 1)"))).otherwise(
        F.concat(behind, F.expr("substring(word, 1, k)")))
    return (turned.withColumn("left_out", F.explode(F.array(F.lit(True), F.lit(False))))
            .where("k > 0 or not left_out")
            .select("id", "n", "left_out",
                    (F.col("left_out") & ((F.col("k") == 1) | (letter != before))).alias("first_of_run"),
                    F.when(F.length(gap) > LONG, F.sha2(gap, 256)).otherwise(gap).alias("gap")))


def neighbours(gaps: DataFrame) -> DataFrame:
    """Per word id: n_near, the number of words one letter away, and best (-n, id), the most frequent."""
    group = Window.partitionBy("gap")
    ranked = group.orderBy(F.col("left_out").desc(), "rank").rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing)
    count = lambda condition: F.count(F.when(condition, 1)).over(ranked)
    scanned = (
        gaps.withColumn("rank", F.struct((-F.col("n")).alias("less"), "id"))
        .withColumns({
            "with_letter": count(F.col("left_out")), "shortened": count(F.col("first_of_run")),
            "without": F.max(F.when(~F.col("left_out"), F.col("rank"))).over(ranked),
            "top": F.first("rank").over(ranked), "second": F.nth_value("rank", 2).over(ranked)})
        .where("with_letter > 1 or with_letter = 1 and without is not null"))
    # The second of a group with one letter is the word without it.
    other = F.when(F.col("top.id") == F.col("id"), F.col("second")).otherwise(F.col("top"))
    near = F.when(F.col("left_out"),
                  F.col("with_letter") - 1 + (F.col("first_of_run") & F.col("without").isNotNull())
                  .cast("bigint")).otherwise(F.col("shortened"))
    best = F.when(F.col("left_out"), F.least(other, "without")).otherwise(F.col("top"))
    return (scanned.select("id", near.alias("near"), best.alias("best"))
            .groupBy("id").agg(F.sum("near").alias("n_near"), F.min("best").alias("best")))


def _followed(forms: DataFrame, folder: str) -> DataFrame:
    """For each id with a form: the last form that is reached by following them (id, root).

    Every step doubles the way known so far, and forms grow by a factor, so
    few steps are needed.
    """
    ways, step = _stored(forms.select("id", F.col("form").alias("root")), f"{folder}/0"), 0
    while True:
        onward = ways.select(F.col("id").alias("root"), F.col("root").alias("next"))
        step += 1
        longer = _stored(ways.join(onward, "root", "left").select(
            "id", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")),
            f"{folder}/{step}")
        ways = longer.select("id", "root")
        if longer.where("moved").isEmpty():
            return ways


def spelling_variants(words: DataFrame, shortest: int = 5, least: int = 3,
                      ratio: int = 2) -> DataFrame:
    """Words with the spelling that each is probably a variant of.

    ``words`` has a row per occurrence (column word; nulls are ignored).  Words
    of at least ``shortest`` code points and ``least`` occurrences are compared.
    Returns word, form (of the words one inserted, deleted or replaced code
    point away the most frequent, the first in code-point order among equals, if
    it is at least ``ratio`` times as frequent; else null), root (the last word
    reached by following forms), n, n_near (words one letter away) and form_n.
    No words give an empty result.  The work on a word grows with the square of
    its length, the memory does not.  Words must not hold the sign ``$``.
    """
    if ratio < 2:
        raise ValueError("forms could follow each other in a circle with a ratio below 2")
    folder = new_work_dir(words.sparkSession, "spelling")
    # Ids rise in code-point order, so that they stand for the words in comparisons.
    known = _stored(
        _stored(vocabulary(words, shortest, least), f"{folder}/counted")
        .repartitionByRange("word").sortWithinPartitions("word")
        .withColumn("id", F.monotonically_increasing_id()), f"{folder}/known")
    near = _stored(neighbours(rotations(known)), f"{folder}/near")
    linked = known.join(near, "id", "left")
    frequent = -F.col("best.less") >= ratio * F.col("n")
    forms = linked.where(frequent).select("id", F.col("best.id").alias("form"))
    roots = _followed(forms, f"{folder}/roots").join(
        known.select(F.col("id").alias("root"), F.col("word").alias("root_word")), "root")
    spelled = forms.join(known.select(F.col("id").alias("form"), F.col("word").alias("form_word"),
                                      F.col("n").alias("form_n")), "form")
    return (linked.join(spelled.select("id", "form_word", "form_n"), "id", "left")
            .join(roots.select("id", "root_word"), "id", "left")
            .select("word", F.col("form_word").alias("form"),
                    F.coalesce("root_word", "word").alias("root"), "n",
                    F.coalesce("n_near", F.lit(0)).cast("bigint").alias("n_near"), "form_n"))
