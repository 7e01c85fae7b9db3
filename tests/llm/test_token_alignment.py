"""Token alignment against sets of byte offsets."""

import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from wellcrest.llm import rows
from wellcrest.llm import token_alignment as ta

FOLDER = os.environ["TOKENIZER_DIR"]


def aligned_by_hand(texts):
    first = Tokenizer.from_file(f"{FOLDER}/byte_bpe_50k.json")
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=f"{FOLDER}/piece_bpe_32k.model")
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]  # bytes written as themselves; the others follow from 256 on
    byte = {chr(b): b for b in visible} | {chr(256 + k): b for k, b in enumerate(b for b in range(256) if b not in visible)}

    def piece(i):
        name = second.id_to_piece(i)
        return bytes([int(name[3:-1], 16)]) if second.is_byte(i) else name.replace("▁", " ").encode()

    docs, held = [], Counter()
    for text in texts:
        whole = (" " + text).encode() if text else b""
        a = [(i, bytes(byte[c] for c in first.id_to_token(i))) for i in (first.encode(" " + text, add_special_tokens=False).ids if text else [])]
        b = [(i, piece(i)) for i in (second.encode(text) if text else [])]
        if any(b"".join(x for _, x in side) != whole for side in (a, b)):
            a = b = []
        ends = [set(np.cumsum([len(x) for _, x in side]).tolist()) for side in (a, b)]
        groups = defaultdict(lambda: ([], []))
        cuts = sorted(ends[0] & ends[1])
        for k, side in enumerate((a, b)):
            at = 0
            for i, x in side:
                at += len(x)
                groups[next(c for c in cuts if c >= at)][k].append(i)
        groups = [groups[c] for c in cuts]
        links = [(x, y) for xs, ys in groups for x in xs for y in ys]
        held.update(set(links))
        docs.append((len(a), len(b), groups, links))
    most = defaultdict(int)
    for (x, _), n in held.items():
        most[x] = max(most[x], n)
    return [
        (n_a, n_b, len(groups), len(links), sum(held[p] == most[p[0]] for p in links), sum(held[p] for p in links),
         ";".join(",".join(map(str, x)) + "|" + ",".join(map(str, y)) for x, y in groups))
        for n_a, n_b, groups, links in docs
    ]


def aligned(docs):
    found = ta.with_counts(ta.align(docs)).collect()
    return [(r.n_a, r.n_b, r.n_groups, r.n_links, r.n_best, r.count_sum, r.groups) for r in sorted(found, key=lambda r: r.row)]


def test_short_texts_of_the_tables(spark, data_root):
    docs = rows.table(spark, f"{data_root}/odd", "documents").where("text is null or length(text) < 3000").select("doc_id", "text")
    stored = ta.materialise(docs.coalesce(1), "docs")
    assert aligned(stored) == aligned_by_hand([r.text for r in stored.collect()])


def test_odd_texts(spark):
    texts = [
        None, "", " ", "\n\n  x\t", "a▁b", "<s> </s> <unk> <|endoftext|> <0x41>", "naïve 東京 🙂‍🙃 \u0000 é", "a", "a", "word " * 400,
        " " * 3000, "ab" * 3000, "  ", "Zürich's 12345,678",
    ]
    given = spark.createDataFrame([(None if i % 3 else 1, t, "x", i) for i, t in enumerate(texts)], "doc_id long, text string, chunk string, row int").coalesce(1)
    assert aligned(given) == aligned_by_hand(texts)
    assert aligned(given.limit(0)) == []


@pytest.mark.parametrize("seed", range(30))
def test_common_ends(seed):
    rng = random.Random(seed)
    a, b = (np.array(sorted(rng.sample(range(1000), rng.choice((0, 1, 5, 300)))), np.int64) for _ in range(2))
    at_a, at_b = ta.common_ends(a, b)
    assert a[at_a].tolist() == b[at_b].tolist() == sorted(set(a.tolist()) & set(b.tolist()))


def test_large_groups_are_counted_by_distinct_ids(monkeypatch):
    rng = np.random.default_rng(1)
    n_a, n_b = rng.integers(1, 9, 50), rng.integers(1, 9, 50)
    given = rng.integers(0, 4, n_a.sum()), rng.integers(0, 4, n_b.sum()), n_a, n_b, np.repeat([0, 1], 25)
    expected = ta.links(*given)
    monkeypatch.setattr(ta, "LARGE_GROUP", 10)
    for x, y in zip(ta.links(*given), expected):
        assert x.tolist() == y.tolist()
