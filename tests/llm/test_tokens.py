"""Byte-pair encoding and packing against the tokenizer libraries and plain bounds."""

import hashlib
import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
import tiktoken
from tokenizers import Tokenizer

from wellcrest.llm import byte_pairs, packing, rows

ODD = [
    None, "", " ", "\n\n  a", "it's  ÉCOLE 12３ \u00a0x\u2003\u2003y", "日本語のテキスト", "👩‍👩‍👧 <|endoftext|>!!", "a" * 5000, "ab" * 3000,
    "\t\tif x:\r\n", "'S 's 'll", "\x85\x1c\x00é", " \u3000 z",
]


@pytest.fixture(scope="module")
def reference():
    vocab = byte_pairs.vocabulary(byte_pairs.rank_file())
    return tiktoken.Encoding("own", pat_str=byte_pairs.WORDS.removeprefix("(?U)"), mergeable_ranks=vocab.ranks, special_tokens={})


def texts(spark, data_root):
    small = rows.table(spark, f"{data_root}/sf0.001", "documents").select("doc_id", "text")
    return small.unionByName(spark.createDataFrame([(-i - 1, t) for i, t in enumerate(ODD)], "doc_id long, text string"))


def test_ids_equal_the_library_and_decode_to_the_text(spark, data_root, reference):
    docs = texts(spark, data_root)
    got = {r.doc_id: r for r in byte_pairs.digests(docs, byte_pairs.rank_file()).collect()}
    for i, text in docs.collect():
        ids = reference.encode_ordinary(text or "")
        assert got[i].n_tokens == len(ids), text
        assert got[i].ids_sha256 == hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest()
        assert got[i].decoded_sha256 == hashlib.sha256((text or "").encode()).hexdigest()


def test_pieces_and_places(spark, data_root):
    model = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    model.encode_special_tokens = True
    docs = texts(spark, data_root)
    got = packing.packed(docs, capacity=100).collect()
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in got:
        pieces[r.doc_id].append(r)
        sequences[r.sequence_id].append((r.offset, r.length))
    for i, text in docs.collect():
        ids = np.array([*model.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        own = sorted(pieces[i], key=lambda r: r.piece)
        assert [r.piece for r in own] == list(range(-(-len(ids) // 100)))
        assert all(r.length == 100 for r in own[1:])
        assert sum(r.length for r in own) == len(ids)
        assert all(r.ids_crc32 == zlib.crc32(ids[r.start : r.start + r.length].tobytes()) for r in own)
    for places in sequences.values():
        ends = np.cumsum([length for _, length in sorted(places)])
        assert [o for o, _ in sorted(places)] == [0, *ends[:-1]] and ends[-1] <= 100
    assert len(sequences) <= -(-sum(r.length for r in got) // 100) + 1


def test_random_texts_have_the_ids_of_the_tokenizer():
    model = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    model.encode_special_tokens = True
    coder = packing.text_ids(byte_pairs.rank_file())
    draw = random.Random(1)
    made = ["".join(draw.choices(" \n\t\r\x1c\x85\xa0\u3000'sltvredm!$aB9é中²🙂<|>", k=draw.randint(0, 14))) for _ in range(5000)]
    for text in [*made, "x y  " * 120_000 + "\n\n"]:
        assert coder.encode(text) == np.array(model.encode(text, add_special_tokens=False).ids, "<u4").tobytes()


def test_a_run_of_a_million_spaces_has_ids():
    coder = packing.text_ids(byte_pairs.rank_file())
    assert coder.encode(" " * 2_000_001 + "a") == coder.encode(" " * 2_000_000) + coder.encode(" a")


def test_packing_keeps_repeated_rows_and_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b"), (1, "a b"), (None, None)], "doc_id long, text string")
    assert packing.packed(docs).count() == 3
    assert packing.packed(docs.limit(0)).count() == 0


@pytest.mark.parametrize("seed", range(8))
def test_bin_completion_is_never_worse_than_best_fit(seed):
    draw = np.random.default_rng(seed)
    lengths = draw.integers(1, (60, 101)[seed % 2], 300).tolist()
    bins = packing.complete_bins(lengths, 100)
    assert sorted(x for b in bins for x in b) == sorted(lengths) and max(map(sum, bins)) <= 100
    assert -(-sum(lengths) // 100) <= len(bins) <= len(packing.best_fit(lengths, 100))


def test_bin_completion_finds_what_best_fit_misses():
    lengths = [6, 5, 5, 4, 4, 3, 3] * 1  # three full bins of 10: 6+4, 5+5, 4+3+3
    assert len(packing.complete_bins(lengths, 10)) == 3
    assert len(packing.best_fit([4, 4, 3, 3, 3, 3], 10)) == 3 and len(packing.complete_bins([4, 4, 3, 3, 3, 3], 10)) == 2
