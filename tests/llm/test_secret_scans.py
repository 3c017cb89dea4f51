"""Secret scans against a plain search. All credentials here are made up for the tests."""

import hashlib
import re

from pyspark.sql import functions as F

from stratus.llm import secret_scans as scans

KEY = "AKIA" + "Z9" * 8
PEM = "-----BEGIN RSA PRIVATE KEY-----\nAbc+/=\n-----END RSA PRIVATE KEY-----"
TEXTS = [
    "Token = \"04dbebab91ab85687d33eeaa\" é token: short", None, "", "nothing here", KEY, f"é {KEY} {KEY[:17]}",
    "api_key='abc.def-ghi_jkl=' apikey:0123456789abcdef0123", "ſecret=abcdefghijklmnop", "secret: token : abcdefghijklmnop",
    "deadbeef " * 3000 + "0123456789abcdef", PEM, "PASSWD=" + "x" * 50_000,
]


def plain_spans(text):
    found = []
    for m in re.finditer(
            r"""((?:[pP][aA][sS][sS][wW][oO][rR][dD]|[pP][aA][sS][sS][wW][dD]|[sS][eE][cC][rR][eE][tT]|"""
            r"""[tT][oO][kK][eE][nN]|[aA][pP][iI]_?[kK][eE][yY]))["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""", text):
        if len(m[2]) >= 12:
            found.append((m.start(), 0, "assign", m.end()))
    found += [(m.start(), 1, "access", m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 18]
    found += [(m.start(), 2, "hex", m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 16]
    return [f"{kind}:{start}:{end}" for start, _, kind, end in sorted(found)]


def test_base_secrets_equal_a_plain_search(spark, scratch):
    rows = [*enumerate(TEXTS), *enumerate(TEXTS[:5], 100), (0, TEXTS[0]), (None, KEY), (None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = scans.secret_digests(docs, f"{scratch}/ledger").collect()
    assert len(found) == len(rows)
    text = dict(rows)
    for r in found:
        want = plain_spans(text[r.doc_id] or "") if r.doc_id is not None else None
        if want is None:
            continue
        assert r.base_sha256 == hashlib.sha256(",".join(want).encode()).hexdigest()
        assert [r.n_assign, r.n_access, r.n_hex] == [
            sum(one.startswith(kind) for one in want) for kind in ("assign", "access", "hex")]
        assert [one for one in r.spans.split(",") if one and "private" not in one] == want
    assert {r.spans for r in found if r.doc_id == TEXTS.index(PEM)} == {f"private_key:0:{len(PEM)}"}
    assert sorted(r.n_access for r in found if r.doc_id is None) == [0, 1]


def test_only_unseen_contents_and_rules_are_scanned(spark, scratch):
    ledger = f"{scratch}/ledger"
    first = spark.createDataFrame([(1, "a"), (2, "a"), (3, "b"), (3, "b")], "doc_id long, text string")
    later = first.unionByName(spark.createDataFrame([(9, "a"), (10, "c")], first.schema))
    assert scans.scan_unseen(first, ledger) == 2
    assert scans.scan_unseen(first, ledger) == 0
    assert scans.scan_unseen(later, ledger) == 1
    changed = (*scans.RULES[:-1], scans.Rule("letter", 2, "[ac]"))
    assert scans.scan_unseen(later, ledger, changed) == 3
    rows = spark.read.parquet(ledger)
    assert rows.where("rule = 'letter@2'").select("blob").distinct().count() == 3
    assert rows.groupBy("blob", "rule").count().where("count > 2").count() == 0
    assert rows.where("rule = 'hex@1'").select("blob").distinct().count() == 3
    found = scans.with_secrets(later, ledger, changed).collect()
    assert {r.doc_id: len(r.secrets) for r in found} == {1: 1, 2: 1, 3: 0, 9: 1, 10: 1}


def test_other_columns_stay_and_empty_tables_have_no_rows(spark, scratch):
    docs = spark.createDataFrame([(1, KEY, "x", 7, 8)], "doc_id long, text string, blob string, due int, secrets int")
    found = scans.with_secrets(docs, f"{scratch}/ledger")
    row = found.first()
    assert found.columns == docs.columns and (row.blob, row.due) == ("x", 7)
    assert [tuple(one) for one in row.secrets] == [("access", 0, len(KEY))]
    assert scans.with_secrets(docs.where(F.lit(False)), f"{scratch}/other").count() == 0
