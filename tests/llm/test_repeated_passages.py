"""Repeated passages against a table of all windows."""

import random
import re

import pytest

from wellcrest.llm import repeated_passages as rp
from wellcrest.llm import rows

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def cut_by_hand(docs, width):
    words = [(i, WORD.findall(t or "")) for i, t in docs]
    first = {}
    for i, w in words:
        for k in range(len(w) - width + 1):
            window = tuple(w[k : k + width])
            first[window] = min(first.get(window, rp.NO_ID), rp.NO_ID if i is None else i)
    out = []
    for i, w in words:
        gone = set()
        for k in range(len(w) - width + 1):
            if first[tuple(w[k : k + width])] < (rp.NO_ID if i is None else i):
                gone.update(range(k, k + width))
        out.append((i, len(w), len(gone), " ".join(x for k, x in enumerate(w) if k not in gone)))
    return sorted(out, key=repr)


def cut(docs, width):
    return sorted(((r.doc_id, r.n_words, r.n_removed, r.kept) for r in rp.without_repeats(docs, width).collect()), key=repr)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_tables_match_a_table_of_all_windows(spark, data_root, folder):
    docs = rows.table(spark, f"{data_root}/{folder}", "documents").select("doc_id", "text")
    expected = cut_by_hand([tuple(r) for r in docs.collect()], 50)
    assert any(x[2] for x in expected)
    assert cut(docs, 50) == expected


@pytest.mark.parametrize("width, letters", [(1, "ab"), (5, "ab"), (12, "ab"), (12, "abcdefgh"), (20, "aaaaaaaab"), (50, "abcd")])
def test_few_different_words(spark, width, letters):
    rng = random.Random(width)
    passages = [rng.choices(letters, k=rng.randint(1, 3 * width)) for _ in range(12)]
    texts = [" ".join(w for _ in range(rng.randint(0, 6)) for w in rng.choice(passages) * rng.choice((1, 1, 4))) for _ in range(60)]
    docs = [(rng.randint(0, 50), t) for t in texts]
    assert cut(spark.createDataFrame(docs, "doc_id long, text string"), width) == cut_by_hand(docs, width)


def test_odd_rows(spark):
    passage = " ".join(f"w{i}" for i in range(60))
    docs = [(7, f"x {passage} y"), (3, passage.replace(" ", "\n\t")), (None, f"z z {passage}"), (None, passage), (5, None), (6, ""), (7, " "), (7, passage)]
    given = spark.createDataFrame([(i, t, 1, "w") for i, t in docs], "doc_id long, text string, row int, windows string")
    got = cut(given, 50)
    assert got == cut_by_hand(docs, 50)
    assert (7, 62, 60, "x y") in got and (3, 60, 0, passage) in got and (None, 60, 60, "") in got
    assert cut(given.limit(0), 50) == []
