"""The whole pipeline on a made-up corpus with documents planted for every stage."""

import numpy as np

import corpus_pipeline
from stratus.llm import byte_pairs


def sentence(count, seed):
    return " ".join(f"w{n}" for n in np.random.default_rng(seed).integers(0, 3000, count))


def write(spark, folder, **tables):
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")


def test_each_stage_drops_its_own_and_keeps_the_rest(spark, scratch):
    docs, labels = [], []
    for n in range(300):  # labelled examples: junk, toxic and clean
        text = sentence(60, n)
        junk, toxic = n % 5 == 0, n % 5 == 1
        text = "!!! $$$ " * 40 if junk else f"{text} nastyword{n} {sentence(5, -n - 1 + 10**6)}" if toxic else text
        docs.append((n, f"{text} {n}" if junk else text, "en", "made up", len(text)))
        labels.append((n, int(not junk), int(toxic)))
    clean, long = sentence(80, 10_001), sentence(80, 10_002)
    planted = {
        1000: "$$$ !!! " * 50, 1001: f"{sentence(40, 10_003)} nastyword1001 {sentence(20, 10_004)}",
        1002: clean, 1003: clean.upper(), 1004: f"{clean} more",
        1005: f"{sentence(30, 10_005)} {' '.join(long.split()[10:30])} {sentence(30, 10_006)}", 1006: sentence(70, 10_007)}
    docs += [(name, text, None, None, None) for name, text in planted.items()]
    write(spark, scratch,
          documents=(docs, "doc_id long, text string, lang string, source string, n_chars long"),
          labels=(labels, "doc_id long, quality int, toxic int"),
          benchmark=([(1, long)], "item_id long, text string"))
    found = corpus_pipeline.run(spark, scratch).collect()
    left = {r.doc_id for r in found}
    assert left & set(planted) == {1002, 1006}
    assert {n for n in range(300) if n % 5 > 1} <= left
    assert len([n for n in left if n < 300 and n % 5 < 2]) <= 6
    codec = byte_pairs._codec(byte_pairs.read_ranks(), byte_pairs.SPLIT_PATTERN)
    text = {row[0]: row[1] for row in docs}
    assert all(r.ids == codec.encode_ordinary(text[r.doc_id]) and r.n_tokens == len(r.ids) for r in found)


def test_stages_accept_empty_tables(spark, scratch):
    write(spark, scratch, documents=([], "doc_id long, text string, lang string, source string, n_chars long"),
          labels=([], "doc_id long, quality int, toxic int"), benchmark=([], "item_id long, text string"))
    assert corpus_pipeline.run(spark, scratch).count() == 0
