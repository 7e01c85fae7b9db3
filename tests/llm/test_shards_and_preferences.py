"""Contiguous shards and preference pairs."""

from collections import defaultdict

from pyspark.sql import functions as F

from wellcrest.llm import preferences, shards


def test_shards_are_contiguous_and_even(spark, data_root):
    got = sorted(shards.document_shards(spark, f"{data_root}/sf0.01").collect(), key=lambda r: r.doc_id)
    assert [r.shard for r in got] == sorted(r.shard for r in got)
    sizes, slots = defaultdict(int), defaultdict(list)
    for r in got:
        sizes[r.shard] += r.size
        slots[r.shard].append(r.slot)
    assert all(s == list(range(len(s))) for s in slots.values()) and set(sizes) == set(range(24))
    target = sum(sizes.values()) / 24
    assert all(abs(s - target) <= max(r.size for r in got) for s in sizes.values())


def test_shards_of_ties_nulls_and_clashing_names(spark):
    given = spark.createDataFrame([(7, 5, "a", 1)] * 30 + [(None, None, "b", 2)], "key long, size long, part string, tie int")
    got = shards.contiguous_shards(given, 3, "key", F.col("size"))
    assert got.columns == [*given.columns, "shard", "slot"]
    assert sorted(r["count"] for r in got.groupBy("shard").count().collect()) == [10, 10, 11]
    assert got.select("shard", "slot").distinct().count() == 31
    assert shards.contiguous_shards(given.limit(0), 3, "key", F.col("size")).count() == 0
    assert shards.contiguous_shards(given.where("key is null"), 3, "key", F.col("size")).count() == 1


# The conversations below are made up for these tests.
PAIRS = "pair_id long, chosen array<struct<role:string,text:string>>, rejected array<struct<role:string,text:string>>, prompt string"


def trained(text, spans):
    return [text[s.start : s.end] for s in spans]


def test_shared_turns_are_rendered_once(spark):
    ask, hi = ("user", "Why é?"), ("assistant", "Hi")
    rows = [
        (1, [ask, hi, ("user", "So?"), ("assistant", "Yes.")], [ask, hi, ("assistant", "No."), ("user", "Oh"), hi], "x"),
        (2, [ask, hi], [ask, hi], "x"), (3, [ask], [ask, hi], "x"), (4, None, [hi], "x"), (5, [], [], "x"),
        (6, [(None, None), None, hi], [(None, None), ("assistant", None)], "x"), (1, [hi], [ask], None),
    ]
    got = preferences.format_preferences(spark.createDataFrame(rows, PAIRS)).collect()
    assert [(r.pair_id, r.shared_turns) for r in got] == [(1, 2), (2, 2), (3, 1), (4, 0), (5, 0), (6, 1), (1, 0)]
    r = got[0]
    assert r.prompt == "<|user|>\nWhy é?<|end|>\n<|assistant|>\nHi<|end|>\n"
    assert r.chosen == "<|user|>\nSo?<|end|>\n<|assistant|>\nYes.<|end|>\n"
    assert trained(r.chosen, r.chosen_trained) == ["Yes.<|end|>\n"]
    assert trained(r.rejected, r.rejected_trained) == ["No.<|end|>\n", "Hi<|end|>\n"]
    assert got[1].chosen == got[1].rejected == "" and got[1].chosen_trained == []
    assert got[2].chosen == "" and trained(got[2].rejected, got[2].rejected_trained) == ["Hi<|end|>\n"]
    assert got[5].rejected == "<|assistant|>\n<|end|>\n"
