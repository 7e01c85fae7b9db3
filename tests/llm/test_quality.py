"""Quality rules and the quality classifier."""

import re
from collections import Counter

import numpy as np

from wellcrest.llm import quality_classifier, quality_rules, rows

WORD = re.compile(r"[^\x20\x09-\x0D]+")
DOCS = "doc_id long, text string, lang string, source string, kept string"


def counts_by_hand(text):
    text = text or ""
    w = WORD.findall(text)
    windows = Counter(tuple(w[i : i + 3]) for i in range(len(w) - 2))
    repeated = {i + k for i in range(len(w) - 2) if windows[tuple(w[i : i + 3])] > 1 for k in range(3)}
    lines = [x for x in text.split("\n") if WORD.search(x)]
    return len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated)


def test_base_counts_match_brute_force(spark, data_root):
    odd = [None, "", " \n\n ", "a b c a b c", "é é é é\né é é é\n", "x\x0bx\n x\nx"]
    docs = rows.table(spark, f"{data_root}/odd", "documents").select("doc_id", "text", "source")
    docs = docs.unionByName(spark.createDataFrame([(-i - 1, t, None) for i, t in enumerate(odd)], "doc_id long, text string, source string"))
    got = {r.doc_id: r for r in quality_rules.judge(docs).collect()}
    for i, text, _ in docs.collect():
        own = counts_by_hand(text)
        assert tuple(got[i][c] for c in quality_rules.BASE) == own, text
        assert got[i].base_failed == (own[0] < 50 or 100 * own[4] > 50 * own[0])


def test_boilerplate_goes_and_copies_stay(spark):
    # Made-up texts: a notice under many different lines, and one text copied many times.
    notice = " ".join(f"notice{i}" for i in range(300))
    article = "\n".join(" ".join(f"w{k}x{i}" for i in range(30)) for k in range(4))
    many = 120
    docs = [(i, f"{' '.join(f'own{i}y{k}' for k in range(10))}\n{notice.upper() if i % 2 else notice}", "en", "s", "") for i in range(many)]
    docs += [(1000 + i, article, "en", "s", "") for i in range(2 * many)] + [(5000, notice, "en", None, "")]
    given = spark.createDataFrame(docs, DOCS)
    kept = quality_rules.drop_rejected(given)
    assert kept.columns == given.columns
    assert sorted(r.doc_id for r in kept.collect()) == [*range(1000, 1000 + 2 * many), 5000]
    assert quality_rules.drop_rejected(given.limit(0)).count() == 0


def test_boilerplate_lines_leave_kept_texts(spark):
    # Made-up texts: a notice between the own lines of every document.
    def own(i, part):
        return " ".join(f"{part}{i}w{k}" for k in range(40))

    many = 120
    docs = [(i, f"{own(i, 'a')}\n\n Accept  all cookies\n{own(i, 'b')}\naccept all cookies", 7) for i in range(many)]
    docs.append((many, f"{own(many, 'a')}\n \n{own(many, 'b')}\n", 7))
    given = spark.createDataFrame(docs, "doc_id long, text string, n_chars int").selectExpr("*", "'s' source")
    kept = quality_rules.drop_rejected(given)
    assert kept.schema.names == given.schema.names
    got = {r.doc_id: r for r in kept.collect()}
    assert len(got) == many + 1 and got[many].text == docs[many][1] and got[many].n_chars == 7
    for i in range(many):
        assert got[i].text == f"{own(i, 'a')}\n\n{own(i, 'b')}" and got[i].n_chars == len(got[i].text)


def test_short_lines_stay_in_kept_texts(spark):
    # Made-up, code-like texts under a common notice; the closing braces and the heading stand in all of them.
    def own(i, part):
        return "\n".join(" ".join(f"{part}{i}w{k}x{j}" for k in range(12)) + " {" for j in range(2)) + "\n  }\n}"

    body = {i: f"{own(i, 'a')}\nUsage\n{own(i, 'b')}" for i in range(200)}
    docs = [(i, f"All rights of this text reserved\n{text}", "h") for i, text in body.items()]
    kept = quality_rules.drop_rejected(spark.createDataFrame(docs, "doc_id long, text string, source string"))
    assert {r.doc_id: r.text for r in kept.collect()} == body


def test_same_share_is_boilerplate_on_any_host(spark):
    # Made-up hosts of 500 and 20,000 documents; one notice stands in 3 % of each, another line in 1 %.
    def text(host, i):
        lines = [f"{host} own{i} a{i} b{i} c{i}", "this is a notice"] if i % 100 < 3 else [f"{host} own{i} a{i} b{i} c{i}"]
        return "\n".join([*lines, *(["seen now and then"] if i % 100 == 50 else []), f"{host} end{i} d{i} e{i} f{i}"])

    docs = [(i, text(host, i), host) for host, n in (("small", 500), ("large", 20_000)) for i in range(n)]
    judged = quality_rules.judge(spark.createDataFrame(docs, "doc_id long, text string, source string"))
    counts = judged.where("boilerplate_words > 0").groupBy("boilerplate_words").count().collect()
    assert [tuple(r) for r in counts] == [(4, 15 + 600)]


def test_long_notices_go_and_near_copies_stay(spark):
    # Made-up texts: a notice of many lines above or below an own line, and one text with a word changed in each copy.
    def line(name, n=20):
        return [f"{name}w{k}" for k in range(n)]

    many = 150
    notice = "\n".join(" ".join(line(f"notice{k}")) for k in range(8))
    docs = [(i, "\n".join([" ".join(line(f"own{i}")), notice][:: 1 if i % 2 else -1])) for i in range(many)]
    for i in range(many):
        copy = [line(f"text{k}") for k in range(8)]
        copy[i % 8][i * 7 % 20] = f"changed{i}"
        docs.append((many + i, "\n".join(map(" ".join, copy))))
    given = spark.createDataFrame(docs, "doc_id long, text string").selectExpr("*", "'s' source")
    assert {(r.doc_id, r.text) for r in quality_rules.drop_rejected(given).collect()} == set(docs[many:])


def test_small_hosts_have_boilerplate(spark):
    # Made-up texts: the same notice in every document of a small host and in a few of a tiny one.
    docs = [(i, f"{' '.join(f'own{i}w{k}' for k in range(60))}\nall rights reserved", "small" if i < 30 else "tiny") for i in range(35)]
    kept = quality_rules.drop_rejected(spark.createDataFrame(docs, "doc_id long, text string, source string")).collect()
    assert {r.doc_id: "reserved" in r.text for r in kept} == {i: i >= 30 for i in range(35)}


def test_classifier_on_held_out_labels(spark, data_root):
    folder = f"{data_root}/sf0.1"
    docs, labels = rows.table(spark, folder, "documents"), rows.table(spark, folder, "labels")
    model = quality_classifier.fit(docs, labels.where("doc_id % 2 = 0"))
    got = quality_classifier.score(docs, model).join(labels.where("doc_id % 2 = 1"), "doc_id").toPandas()
    good, bad = got[got.quality == 1], got[got.quality == 0]
    assert good.kept.mean() > 0.99 and bad.kept.mean() < 0.08
    print(f"kept: {good.kept.mean():.4f} of good, {bad.kept.mean():.4f} of bad documents")
    ranks = np.concatenate([good.quality_score, bad.quality_score]).argsort().argsort()
    assert (ranks[: len(good)].mean() - (len(good) - 1) / 2) / len(bad) > 0.95  # area under the curve


def test_classifier_of_odd_rows(spark):
    given = spark.createDataFrame([(1, None, None, None, ""), (1, "", "en", "s", ""), (None, "a " * 9, "en", None, "")], DOCS)
    none = spark.createDataFrame([(1, 1, None), (1, None, 0), (None, 0, 1)], "doc_id long, quality int, toxic int")
    assert quality_classifier.fit(given, none.limit(0)) is None
    assert quality_classifier.drop_rejected(given, none).collect() == given.collect()
    assert quality_classifier.score(given, None).where("kept and quality_score = 1").count() == 3
    two = spark.createDataFrame([(i, "good words here " * i, "en", "s", "") for i in range(1, 9)], DOCS)
    labels = spark.createDataFrame([(i, i % 2, 0) for i in range(1, 9)], "doc_id long, quality int, toxic int")
    assert quality_classifier.score(two, quality_classifier.fit(two, labels)).count() == 8
