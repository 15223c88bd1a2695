"""Secrets against plain patterns. All keys and passwords are made up for the tests."""

from __future__ import annotations

import random
import re

import pytest
from pyspark.sql import functions as F

from gatehouse.llm import secrets

PLAIN = [
    (re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                re.I | re.A), lambda m: len(m[2]) >= 6),
    (re.compile(r"AKIA[A-Z0-9]+"), lambda m: len(m[0]) >= 20),
    (re.compile(r"[0-9a-f]+"), lambda m: len(m[0]) >= 24),
]


def found(frame):
    return {r["doc_id"]: [(s["start"], s["kind"], s["end"]) for s in r["secrets"]]
            for r in secrets.find_secrets(frame).collect()}


def test_counted_kinds_equal_plain_patterns(spark):
    rng = random.Random(3)
    parts = ["token", "PassWord", "passwd", "api_key", "ApiKey", "secret", "=", ":", " ", "  ", '"', "'", "é", "😀",
             "AKIA", "AKIAAKIA", "Z9" * 8, "Q" * 15, "0f" * 12, "ab" * 11, "c", "x.y-z", "abcde", "\n", "/+"]
    texts = ["".join(rng.choice(parts) for _ in range(rng.randrange(25))) for _ in range(3000)]
    texts += ["token=" + "a" * 200_000, "password" + " " * 200_000, "token: abcdef1 " * 5000]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn(
        "source", F.lit("s"))
    got = found(frame)
    total = 0
    for doc_id, text in enumerate(texts):
        want = sorted((m.start(), kind, m.end()) for kind, (pattern, valid) in enumerate(PLAIN)
                      for m in pattern.finditer(text) if valid(m))
        assert [s for s in got[doc_id] if s[1] < 3] == want, text[:200]
        total += len(want)
    assert total > 5000


@pytest.mark.parametrize("value,before,after", [
    ("sEcr3t-pw", "db at postgres://ann:", "@host/db"),
    ("AbCdEf0123456789xyz", "Authorization: Bearer ", " ;"),
    ("ghp_16C7e42F292c6912E7710c838347Ae178B4a", "use ", " here"),
])
def test_copied_examples_are_not_live(spark, value, before, after):
    text = before + value + after
    own = [(1, text, "a"), (2, text, "a"), (3, text, "b")]
    ddl = "doc_id long, text string, source string"
    live = [(len(before), secrets.KINDS.index("live"), len(before) + len(value))]
    assert found(spark.createDataFrame(own, ddl)) == {1: live, 2: live, 3: live}
    copied = own + [(10 + i, text, f"s{i}") for i in range(secrets.EXAMPLE_OWNERS)]
    assert set(map(tuple, found(spark.createDataFrame(copied, ddl)).values())) == {()}


def test_odd_rows(spark):
    text = "token = " + "0a" * 20
    rows = [(1, None, "a"), (2, "", None), (3, text, None), (3, text, None), (None, text, "b")]
    frame = spark.createDataFrame(rows, "doc_id long, text string, source string").withColumns(
        {c: F.lit("other") for c in ("row", "owner", "repository", "pieces", "key", "secrets")})
    got = secrets.find_secrets(frame).collect()
    assert sorted((r["doc_id"] or 0, len(r["secrets"])) for r in got) == [(0, 3), (1, 0), (2, 0), (3, 3), (3, 3)]
    assert {(s["repositories"], s["owners"]) for r in got for s in r["secrets"]} == {(1, 1)}
    assert secrets.find_secrets(frame.limit(0)).count() == 0


def test_digest_columns(spark, tmp_path):
    rows = [(1, "é token = " + "0a" * 20, "a"), (2, None, "b")]
    spark.createDataFrame(rows, "doc_id long, text string, source string").write.parquet(
        str(tmp_path / "documents.parquet"))
    got = {r["doc_id"]: r for r in secrets.run_secrets(spark, str(tmp_path)).collect()}
    digest = spark.range(1).select(F.sha2(F.lit("assign:2:50,hex:10:50"), 256)).first()[0]
    assert (got[1]["n_assign"], got[1]["n_access"], got[1]["n_hex"], got[1]["base_sha256"]) == (1, 0, 1, digest)
    assert got[1]["spans"] == "assign:2:50,hex:10:50,live:10:50"
    assert got[2]["spans"] == "" and got[2]["n_hex"] == 0
