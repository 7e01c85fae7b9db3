"""Grouping of words that are spelling variants of more frequent ones.

Two words are near when one inserted, deleted or replaced letter turns one into the
other. The search is asymmetric. The longer word (either, when they are as long) gives
two disjoint chunks, its halves. The other word gives the grams that could be such a
chunk, at their places. One edit leaves a chunk whole and shifts it by one place at
most, so near words always share one. The half with the edit is split the same way,
which makes a key of three quarters of a word, and each pair that meets is verified.

A word's form is the most frequent near word, if that is clearly more frequent; forms
are followed up to a root. Words are compared as they are given. Null words are left
out, and repeated rows count as further occurrences.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wellcrest.functions.frames import materialise

#: Letters of Latin-1 texts, with the two signs that lie between them.
WORD = r"[A-Za-zÀ-ÿ]+"


def text_words(docs: DataFrame) -> DataFrame:
    """Every word of the documents (doc_id, text) with A-Z in lower case: (doc_id, word)."""
    lower = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    return docs.select("doc_id", F.explode(F.regexp_extract_all(lower, F.lit(WORD), F.lit(0))).alias("word"))


def _keys(word: Column, longer: Column) -> Column:
    """Per quarter of a word of ``longer`` letters: the key of what stands around that quarter.

    What follows the quarter is taken from the end of ``word``, so in a word that is one
    letter shorter it lies one place further left.
    """
    half = F.floor(longer / 2)
    cuts = [F.lit(0), F.floor(half / 2), half, half + F.floor((longer - half) / 2), longer]
    size = F.char_length(word)
    around = [
        F.xxhash64(longer, F.lit(i), F.substring(word, F.lit(1), a.cast("int")), F.substring(word, (size - longer + b + 1).cast("int"), size))
        for i, (a, b) in enumerate(zip(cuts, cuts[1:]))
    ]
    return F.array(*around)


def near_words(words: DataFrame) -> DataFrame:
    """Pairs of ``words`` (distinct word, n) that one edit tells apart: word, n, near, near_n; both ways round."""
    size = F.char_length("word")
    chunks = words.select(F.explode(_keys(F.col("word"), size)).alias("key"), F.col("word").alias("a"), F.col("n").alias("a_n"))
    grams = words.select(
        F.explode(F.concat(_keys(F.col("word"), size), _keys(F.col("word"), size + 1))).alias("key"),
        F.col("word").alias("b"), F.col("n").alias("b_n"),
    )
    once = (F.char_length("a") > F.char_length("b")) | (F.col("a") < F.col("b"))
    # Stored words look small, but each gives many grams: without the hint Spark may gather them all on the driver.
    pairs = chunks.join(grams.hint("merge"), "key").where(once & (F.levenshtein("a", "b", 1) == 1))
    # Several quarters may fit: "aab" and "ab" differ in either a.
    pairs = pairs.select("a", "a_n", "b", "b_n").distinct()
    ways = F.array(F.struct(F.col("a").alias("word"), F.col("a_n").alias("n"), F.col("b").alias("near"), F.col("b_n").alias("near_n")),
                   F.struct(F.col("b").alias("word"), F.col("b_n").alias("n"), F.col("a").alias("near"), F.col("a_n").alias("near_n")))
    return pairs.select(F.inline(ways))


def follow(forms: DataFrame) -> DataFrame:
    """The last word that each ``word`` reaches through ``form``: (word, root).

    Every step doubles the way covered, so chains of k forms take about log2(k) steps.
    """
    steps = materialise(forms.select("word", F.col("form").alias("root")), "forms")
    while True:
        further = steps.select(F.col("word").alias("root"), F.col("root").alias("next")).hint("merge")
        if steps.join(further, "root", "left_semi").isEmpty():
            return steps
        steps = materialise(
            steps.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root")), "forms"
        )


def group_variants(words: DataFrame, min_length: int = 5, min_count: int = 3, ratio: float = 2) -> DataFrame:
    """Group the distinct words of ``words`` (one row per occurrence, column word).

    Only words of at least ``min_length`` letters and ``min_count`` occurrences take part.
    ``form`` is the near word with the most occurrences (of equal ones the first in
    code-point order), if it has at least ``ratio`` times those of the word. Returns word,
    n, n_near, form, form_n, root; a word without a form is its own root.
    """
    counts = materialise(
        words.where(F.char_length("word") >= min_length).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") >= min_count),
        "words",
    )
    best = F.min(F.struct((-F.col("near_n")).alias("less"), F.col("near").alias("form")))
    near = near_words(counts).groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), best.alias("best"), F.first("n").alias("n"))
    is_form = -F.col("best.less") >= ratio * F.col("n")
    near = materialise(
        near.select("word", "n_near", F.when(is_form, F.col("best.form")).alias("form"), F.when(is_form, -F.col("best.less")).alias("form_n")),
        "near",
    )
    roots = follow(near.where("form is not null"))
    return counts.join(near.hint("merge"), "word", "left").join(roots.hint("merge"), "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"), "form", "form_n",
        F.coalesce("root", "word").alias("root"),
    )
