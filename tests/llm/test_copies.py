"""Exact copies, near copies and components against plain Python."""

import hashlib
import re
from collections import Counter, defaultdict

import pytest

from wellcrest.llm import exact_dedup, ngram_join, rows
from wellcrest.llm.components import components

WORD = re.compile(r"[^\x20\x09-\x0D]+")
A_TO_Z = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
DOCS = "doc_id long, text string, row string, digest int"


def shingles(text):
    w = WORD.findall((text or "").translate(A_TO_Z))
    return {tuple(w[i : i + 5]) for i in range(len(w) - 4)} if len(w) > 4 else {tuple(w)} if w else set()


def linked_by_hand(docs):
    sets = {i: shingles(t) for i, t in docs}
    holders, leader = defaultdict(list), {i: i for i in sets}
    for i, s in sets.items():
        for x in s:
            holders[x].append(i)

    def top(i):
        while leader[i] != i:
            i = leader[i]
        return i

    for i, s in sets.items():
        for j, both in Counter(j for x in s for j in holders[x] if j < i).items():
            if 100 * both >= 80 * (len(s) + len(sets[j]) - both):
                a, b = top(i), top(j)
                leader[max(a, b)] = min(a, b)
    return {i: (len(s), top(i)) for i, s in sets.items()}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_near_copies_match_brute_force(spark, data_root, folder):
    docs = rows.table(spark, f"{data_root}/{folder}", "documents").select("doc_id", "text")
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in ngram_join.join_similar(docs).collect()}
    assert got == linked_by_hand([tuple(r) for r in docs.collect()])


def test_near_copies_of_odd_rows(spark):
    base = [f"w{i}" for i in range(60)]
    chain = [" ".join(base[k:] + [f"x{i}" for i in range(k)]) for k in (0, 6, 12, 18)]  # each links with the next only
    docs = [(10 + i, t) for i, t in enumerate(chain)] + [
        (1, "One TWO three"), (2, "one two\tthree "), (3, None), (4, ""), (5, " \n"), (6, "one two"), (7, "É a b c d e"), (8, "é a b c d e"),
    ]
    given = spark.createDataFrame([(i, t, "r", 0) for i, t in docs], DOCS)
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in ngram_join.join_similar(given).collect()}
    assert got == linked_by_hand(docs)
    assert {got[i][1] for i in range(10, 14)} == {10} and got[2][1] == 1 and got[4] == (0, 4)
    kept = ngram_join.drop_near_copies(given)
    assert kept.columns == given.columns
    assert sorted(r.doc_id for r in kept.collect()) == [1, 3, 4, 5, 6, 7, 8, 10]


def test_large_cluster_opens_only_groups_that_can_link(spark, monkeypatch):
    """Texts along a line, each similar to the nearest only, in groups of a few texts."""
    words = [f"w{i}" for i in range(700)]
    docs = [(i, " ".join(words[3 * i : 3 * i + 100])) for i in range(200)] + [(900, "  ".join(words[:100]))]
    monkeypatch.setattr(ngram_join, "GROUP_SIZE", 2_000)
    monkeypatch.setattr(ngram_join, "UNIONS", 8)
    compared = []
    plain = ngram_join.visits

    def watched(members):
        found = plain(members)
        groups = members.select("cluster", "grp").distinct().groupBy("cluster").count().collect()
        compared.append((sum(r["count"] * (r["count"] - 1) // 2 for r in groups), found.select("cluster", "home", "grp").distinct().count()))
        return found

    monkeypatch.setattr(ngram_join, "visits", watched)
    given = spark.createDataFrame([(i, t, "", 0) for i, t in docs], DOCS)
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in ngram_join.join_similar(given).collect()}
    assert got == linked_by_hand(docs) and {c for _, c in got.values()} == {0}
    (pairs, opened), = compared
    assert 0 < opened < pairs / 2


@pytest.mark.parametrize("size", [600, 5_000])
def test_small_groups_lose_no_links(spark, data_root, monkeypatch, size):
    monkeypatch.setattr(ngram_join, "GROUP_SIZE", size)
    docs = rows.table(spark, f"{data_root}/sf0.001", "documents").select("doc_id", "text")
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in ngram_join.join_similar(docs).collect()}
    assert got == linked_by_hand([tuple(r) for r in docs.collect()])


def test_near_copies_of_repeated_and_missing_ids(spark):
    text = "a b c d e f g"
    given = spark.createDataFrame([(None, text, "", 0), (5, text, "", 0), (5, text, "", 0)], DOCS)
    assert {r.component_id for r in ngram_join.join_similar(given).collect()} == {5}
    assert [r.doc_id for r in ngram_join.drop_near_copies(given).collect()] == [5]
    assert ngram_join.drop_near_copies(given.limit(0)).collect() == []


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 101), (7, 7)], "a long, b long")
    got = {r.node: r.component for r in components(links).collect()}
    assert got == {i: 0 for i in range(41)} | {100: 100, 101: 100}


def expected_copies(docs):
    groups = defaultdict(list)
    for i, t in docs:
        groups[re.sub(r"[\x20\x09-\x0D]", "", t or "")].append((-len(t or ""), i))
    return {
        i: (min(g)[1], len(g), i == min(g)[1], hashlib.sha256(bare.encode()).hexdigest()) for bare, g in groups.items() for _, i in g
    }


def test_exact_copies_match_brute_force(spark, data_root):
    docs = rows.table(spark, f"{data_root}/odd", "documents").select("doc_id", "text")
    got = exact_dedup.deduplicate(docs, exact_dedup.DigestIndex(spark, exact_dedup.fresh_path(spark, "index"), 4), "one")
    assert {r.doc_id: (r.keep_id, r.group_size, r.kept, r.digest) for r in got.collect()} == expected_copies([tuple(r) for r in docs.collect()])


def test_digest_index_remembers_earlier_batches(spark):
    path = exact_dedup.fresh_path(spark, "index")
    first = spark.createDataFrame([(4, "a b", "", 0), (2, "ab", "", 0), (3, None, "", 0), (9, " ", "", 0), (None, "z", "", 0)], DOCS)
    second = spark.createDataFrame([(1, "a\nb", "", 0), (5, "new", "", 0), (5, "new", "", 0)], DOCS)
    got = {r.doc_id: (r.keep_id, r.kept) for r in exact_dedup.deduplicate(first, exact_dedup.DigestIndex(spark, path, 4), "one").collect()}
    assert got == {4: (4, True), 2: (4, False), 3: (9, False), 9: (9, True), None: (None, True)}
    again = exact_dedup.deduplicate(second, exact_dedup.DigestIndex(spark, path, 4), "two").collect()
    assert sorted((r.doc_id, r.keep_id, r.kept) for r in again) == [(1, 4, False), (5, 5, False), (5, 5, True)]
    assert exact_dedup.deduplicate(second, exact_dedup.DigestIndex(spark, path, 4), "three").where("kept").count() == 0
    assert exact_dedup.deduplicate(first.limit(0), exact_dedup.DigestIndex(spark, path, 4), "four").count() == 0
    assert exact_dedup.drop_copies(first).columns == first.columns


def test_batch_run_again_keeps_the_same_texts(spark, monkeypatch):
    path = exact_dedup.fresh_path(spark, "index")
    first = spark.createDataFrame([(4, "a b", "", 0), (2, "c", "", 0)], DOCS)
    second = spark.createDataFrame([(1, "a\nb", "", 0), (5, "new", "", 0), (6, "n ew", "", 0)], DOCS)

    def run(docs, batch):
        index = exact_dedup.DigestIndex(spark, path, 4)
        return sorted((r.doc_id, r.keep_id, r.group_size, r.kept) for r in exact_dedup.deduplicate(docs, index, batch).collect())

    before = run(first, "one")
    append = exact_dedup.DigestIndex.append

    def stops(index, entries):
        append(index, entries)
        raise KeyboardInterrupt

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(exact_dedup.DigestIndex, "append", stops)
        run(second, "two")
    assert run(second, "two") == [(1, 4, 1, False), (5, 6, 2, False), (6, 6, 2, True)]
    assert run(first, "one") == before == [(2, 2, 1, True), (4, 4, 1, True)]
    assert exact_dedup.DigestIndex(spark, path, 4).read().count() == 3


def test_index_is_read_without_a_shuffle(spark):
    index = exact_dedup.DigestIndex(spark, exact_dedup.fresh_path(spark, "index"), 4)
    new = spark.createDataFrame([("x",)], "digest string").hint("merge")
    plan = new.join(index.read(), "digest", "left_anti")._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and plan.count("Exchange hashpartitioning") == 1
