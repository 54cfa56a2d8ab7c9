import os

import numpy as np
import tiktoken

from hirelens.llm import token_shards as shards


def test_slots_are_a_permutation():
    for n in (1, 2, 5, 64, 1000, 4097):
        slots = shards.feistel_slots(np.arange(n), n, key=3)
        assert sorted(slots.tolist()) == list(range(n))
    assert shards.feistel_slots(np.arange(1000), 1000, 3).tolist() != shards.feistel_slots(np.arange(1000), 1000, 4).tolist()


def test_round_trip_and_resume(spark):
    # Made-up texts with odd white space, emoji, a very long text, NULLs and a repeated row.
    texts = ["a plain text", "", None, "  two  spaces\n\nand lines ", "déjà vu 😀 it's", "word " * 3000, "a plain text", "tab\tx \n y"]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)] + [(None, "no id", "x")],
                                 "doc_id long, text string, tokens string").repartition(3)
    index, layout = shards.write_training_order(docs, length=64, shard_size=7)
    rows = shards.read_training_order(spark, layout).orderBy("slot").collect()
    assert [r["slot"] for r in rows] == list(range(layout.sequences))
    assert {r["slot"]: r["n_tokens"] for r in index.collect()} == {r["slot"]: len(r["tokens"]) for r in rows}
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as file:
        coder = shards.Tokenizer(file.read())
    plain = coder._encoding
    assert isinstance(plain, tiktoken.Encoding)
    for text in filter(None, texts):
        assert np.frombuffer(coder.encode(text), np.uint16).tolist() == plain.encode_ordinary(text)
    want = sorted(t for text in [*filter(None, texts), "no id"] for t in [*plain.encode_ordinary(text), shards.END])
    assert sorted(t for r in rows for t in r["tokens"]) == want
    assert {i for r in index.collect() for i in r["doc_ids"]} == {0, 3, 4, 5, 6, 7, None}
    late = shards.read_training_order(spark, layout, 17).orderBy("slot").collect()
    assert late == rows[17:]


def test_empty_table(spark):
    index, layout = shards.write_training_order(spark.createDataFrame([], "doc_id long, text string"))
    assert index.count() == 0 and layout.sequences == 0
