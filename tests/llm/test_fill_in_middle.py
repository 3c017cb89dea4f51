"""Rearranged texts against a plain tokenizer and an exact round trip, on made-up rows."""

import hashlib
import re

from pyspark.sql import functions as F

from stratus.llm import fill_in_middle as fim

TEXTS = [
    "Two words", "", None, "one", "é ü — 漢字 and\n\ttabs 12", "<P> is a mark", "a <M", "<S", "x<" * 50,
    "word " * 20_000, "!" * 20_000, "a" * 100_000, "ends with <P",
]


def plain_result(document, text):
    units = re.findall(r"[A-Za-z]+|[^A-Za-z]", text)
    digest = hashlib.sha256(f"1:{document}".encode()).hexdigest()
    a, b, form, order = (int(digest[at : at + 8], 16) for at in (0, 8, 16, 24))
    if not text or re.search("<[PSM]>", text) or form % 100 >= 90:
        return len(units), "plain", None, None, text
    low, high = sorted((a % (len(units) + 1), b % (len(units) + 1)))
    prefix, middle, suffix = ("".join(units[i:j]) for i, j in ((0, low), (low, high), (high, None)))
    if order % 100 < 20:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_rearranged_texts_equal_a_plain_version_and_read_back(spark):
    rows = [(n * len(TEXTS) + i, text, "kept") for n in range(30) for i, text in enumerate(TEXTS)]
    rows += rows[:3]
    docs = spark.createDataFrame(rows, "doc_id long, text string, output string")
    found = fim.with_fill_in_middle(docs)
    assert found.columns == [*docs.columns, "rearranged"]
    back = fim.restored_text(F.col("rearranged.output"), F.col("rearranged.form"))
    got = found.select("doc_id", "text", "output", "rearranged", back.alias("back")).collect()
    assert len(got) == len(rows) and {r.output for r in got} == {"kept"}
    for r in got:
        assert tuple(r.rearranged) == plain_result(r.doc_id, r.text or "")
        assert r.back == (r.text or "")
    assert {r.rearranged.form for r in got} == {"plain", "psm", "spm"}


def test_missing_ids_and_empty_tables_have_results(spark):
    docs = spark.createDataFrame([(None, "no id here"), (None, None)], "doc_id long, text string")
    assert fim.with_fill_in_middle(docs).count() == 2
    assert fim.rearrangement_digests(docs.limit(0)).count() == 0


def test_digests_are_those_of_the_texts(spark):
    docs = spark.createDataFrame([(3, "Some words, and more"), (4, None)], "doc_id long, text string")
    for r in fim.rearrangement_digests(docs).collect():
        text = "Some words, and more" if r.doc_id == 3 else ""
        want = plain_result(r.doc_id, text)
        assert (r.n, r.form, r.prefix_chars, r.middle_chars) == want[:4]
        assert r.output_sha256 == hashlib.sha256(want[4].encode()).hexdigest()
        assert r.restored_sha256 == hashlib.sha256(text.encode()).hexdigest()
