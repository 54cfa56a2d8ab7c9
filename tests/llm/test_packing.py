"""Packing against plain tokenisation of the same texts, made up for the tests."""

import os
import random

import numpy as np
from tokenizers import Tokenizer

from hirelens.llm import packing

PATH = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")
ODD = [None, "", " ", "a", "  two  spaces ", "line\nbreak \n and\ttab", "x y  z", "don't 'stop' it's",
       "<|endoftext|>", "a <|endoftext|>b", "日本語。中国語、" * 40, "naïve café — déjà vu", "end \n"]


def reference(text):
    return Tokenizer.from_file(PATH).encode(text or "", add_special_tokens=False).ids + [1]


def test_every_token_is_in_one_place_and_little_is_padded(spark):
    random.seed(5)
    texts = ODD + [" ".join(random.choices("the of random packing 12 x1 Wörter".split(), k=random.choice([3, 60, 500, 3000])))
                   for _ in range(80)] + ["again"] * 3
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, offset int")
    pieces = packing.pack_documents(docs.repartition(2), length=256).collect()
    held, windows = {}, {}
    for p in pieces:
        ids = np.frombuffer(p.ids, "<u4").tolist()
        assert len(ids) == p.length
        held.setdefault(p.doc_id, []).append((p.start, ids, p.doc_tokens))
        windows.setdefault(p.sequence_id, []).append((p.offset, p.length))
    for i, text in enumerate(texts):
        want, at = reference(text), 0
        for start, ids, total in sorted(held[i]):
            assert start == at and total == len(want) and ids == want[at:at + len(ids)], text
            at += len(ids)
        assert at == len(want)
    for window in windows.values():
        at = 0
        for offset, length in sorted(window):
            assert offset == at
            at += length
        assert at <= 256
    assert sum(sum(n for _, n in w) < 256 for w in windows.values()) <= 2  # one for each partition

    rows = packing.padded_sequences(packing.pack_documents(docs.coalesce(1), length=256), length=256).collect()
    assert {len(r.tokens) for r in rows} == {256}
    assert sum(r.n_tokens for r in rows) == sum(len(reference(t)) for t in texts)


def test_level_minimises_the_sum_of_squares():
    random.seed(1)
    packer = packing.Packer(32)
    for doc in range(400):
        size = random.randint(1, 31)
        counts = [len(w) for w in packer._windows]
        costs = {}
        for level in [0] + [h for h in range(1, 33 - size) if counts[h]]:
            after = counts[:] + [0]
            after[level] -= level > 0
            after[level + size] += level + size < 32
            costs[level] = sum(c * c for c in after[1:32])
        assert costs[packer.level_for(size)] == min(costs.values())
        packer.add(doc, bytes(4 * size))
    packer.close()
    assert sum(sum(len(p[3]) for p in w) < 128 for w in packer.full) <= 1


def test_too_many_open_windows_are_joined():
    packer = packing.Packer(100, max_open=5)
    for doc in range(200):
        packer.add(doc, bytes(4 * 51))
        assert packer.open <= 6
    packer.close()
    assert sum(len(p[3]) for w in packer.full for p in w) == 200 * 4 * 51 and len(packer.full) == 102


def test_long_unbroken_texts():
    with open(PATH.replace(".json", ".tiktoken"), "rb") as file:
        encode = packing.encoding(file.read()).encode_to_numpy
    for text in ("日本語。中国語、" * 4000, "abc,def.ghi<|endoftext|>jk's" * 3000, "a" * 200_000, " " * 20_000 + "x"):
        assert encode(text, allowed_special="all").tolist() + [1] == reference(text)


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert packing.pack_documents(docs).count() == 0
