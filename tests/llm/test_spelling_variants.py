"""Spelling variants against a comparison of all words with each other."""

import random
import re
from collections import Counter

import pytest

from wellcrest.llm import rows
from wellcrest.llm import spelling_variants as sv

A_TO_Z = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def one_edit(a, b):
    a, b = sorted((a, b), key=len)
    if a == b or len(b) - len(a) > 1:
        return False
    i = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[i + (len(a) == len(b)) :] == b[i + 1 :]


def grouped_by_hand(words, min_length=5, min_count=3, ratio=2):
    n = {w: k for w, k in Counter(words).items() if k >= min_count and len(w) >= min_length}
    near = {w: [x for x in n if abs(len(x) - len(w)) < 2 and one_edit(w, x)] for w in n}
    form = {w: min(near[w], key=lambda x: (-n[x], x), default=None) for w in n}
    form = {w: f if f and n[f] >= ratio * n[w] else None for w, f in form.items()}

    def root(w):
        return root(form[w]) if form[w] else w

    return {w: (n[w], len(near[w]), form[w], n.get(form[w]), root(w)) for w in n}


def grouped(words, **limits):
    return {r.word: (r.n, r.n_near, r.form, r.form_n, r.root) for r in sv.group_variants(words, **limits).collect()}


def test_all_edits_are_found(spark):
    rng = random.Random(5)
    stems = ["".join(rng.choices("abé", k=rng.randint(1, 9))) for _ in range(120)]  # few letters, so that words are close
    words = [w for w in stems for _ in range(rng.choice((1, 2, 3, 7, 15)))]
    given = spark.createDataFrame([(w,) for w in words], "word string")
    assert grouped(given, min_length=1, min_count=1) == grouped_by_hand(words, 1, 1)
    assert grouped(given, min_length=4, min_count=3, ratio=1.5) == grouped_by_hand(words, 4, 3, 1.5)


def test_forms_are_followed_to_the_root(spark):
    times = {"colour": 40, "colourr": 20, "colourrr": 8, "colourrrr": 3, "clour": 3, "colours": 40, "gray-ish": 2, "honor": 5, "honour": 5}
    given = spark.createDataFrame([(w, 0) for w, k in times.items() for _ in range(k)] + [(None, 0)], "word string, n int")
    got = grouped(given)
    assert got == grouped_by_hand([w for w, k in times.items() for _ in range(k)])
    assert got["colourrrr"][4] == "colour" and got["honor"][2] is None and "gray-ish" not in got
    assert grouped(given.limit(0)) == {}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_words_of_documents(spark, data_root, folder):
    docs = rows.table(spark, f"{data_root}/{folder}", "documents")
    expected = [w for r in docs.collect() for w in re.findall("[A-Za-zÀ-ÿ]+", (r.text or "").translate(A_TO_Z))]
    words = sv.text_words(docs)
    assert Counter(r.word for r in words.collect()) == Counter(expected)
    assert grouped(words, min_count=4) == grouped_by_hand(expected, min_count=4)


def test_words_are_never_gathered_on_one_machine(spark):
    """Stored words look small enough to broadcast, while all their grams are not."""
    words = spark.createDataFrame([("letter", 9), ("leter", 3)], "word string, n long")  # made-up words
    plan = sv.near_words(words)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan
