"""Ranked search, whitening and the web archive against plain Python, on odd rows.

All texts, vectors and pages are made up for these tests.
"""

from __future__ import annotations

import base64
import glob
import gzip
import hashlib
import math
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from adledger.llm import lexical_search, web_archive, whitening
from adledger.llm.eigen import leading_eigenpairs
from adledger.session import new_run_dir

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def plain_terms(text):
    return TERM.findall("".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or ""))


def plain_search(items, docs, best):
    """Every document scored for every item."""
    bags = [(i, Counter(plain_terms(t))) for i, t in docs]
    bags = [(i, bag, sum(bag.values())) for i, bag in bags if bag]
    n_docs, n_terms = len(bags), sum(n for _, _, n in bags)
    df = Counter(t for _, bag, _ in bags for t in bag)
    out = []
    for item in {i for i, _ in items}:
        scores = []
        for i, bag, n in bags:
            m = 50 + 50 * n * n_docs // n_terms
            found = {t for other, text in items if other == item for t in plain_terms(text)} & set(bag)
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) * (10**9 * bag[t] // (1000 * bag[t] + 20 * m)) for t in found)
            scores.append((-score, i is None, i))
        out += [(item, rank, i, -s) for rank, (s, _, i) in enumerate(sorted(scores)[:best], 1) if s]
    return Counter(out)


def test_search_equals_scoring_everything(spark):
    words = "Alpha beta GAMMA delta épée ÉPÉE x1 42 Straße 東京 _ - ' naïve".split()
    texts = [" ".join(words[(i * k) % len(words)] for k in range(1 + i % 17)) for i in range(300)]
    docs = [(i, t) for i, t in enumerate(texts)] + [(7, texts[7]), (7, "another text of row seven, beta"), (None, "alpha beta"), (400, None), (401, ""), (402, "-- !"), (403, "beta " * 60_000)]
    items = [(1, "alpha beta?"), (2, "Épée épée x1"), (3, None), (4, "never-seen zebra"), (5, "42 東京"), (5, "Delta"), (None, "gamma"), (6, "gamma"), (6, "gamma")]
    # Small partitions give several slices; the extra columns clash with the operator's own.
    doc_rows = spark.createDataFrame(docs, "doc_id long, text string").repartition(5).withColumn("slice", F.lit("own")).withColumn("term", F.lit("own"))
    item_rows = spark.createDataFrame(items, "item_id long, text string").withColumn("items", F.lit("own"))
    found = lexical_search.ranked_documents(item_rows, doc_rows, best=20)
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    assert Counter(tuple(r) for r in found.collect()) == plain_search(items, docs, 20)
    assert lexical_search.ranked_documents(item_rows.limit(0), doc_rows).count() == 0
    assert lexical_search.ranked_documents(item_rows, doc_rows.limit(0)).count() == 0


def test_search_with_many_items_and_owners(spark):
    docs = [(i, " ".join(f"t{(i * i + k * k) % (5 + 40 * k)}" for k in range(25))) for i in range(500)]
    items = [(i, f"t{i} t{2 * i} t{3 * i % 50}") for i in range(600)]
    found = lexical_search.ranked_documents(spark.createDataFrame(items, "item_id long, text string"), spark.createDataFrame(docs, "doc_id long, text string"), best=5)
    assert Counter(tuple(r) for r in found.collect()) == plain_search(items, docs, 5)


@pytest.mark.parametrize("dimension,spread", [(40, 0.0), (200, 0.5), (3, 1.0)])
def test_eigenpairs_reach_double_precision(dimension, spread):
    rows = np.random.default_rng(dimension).normal(size=(900, dimension)) / np.arange(1, dimension + 1) ** spread
    matrix = rows.T @ rows / len(rows)
    values, vectors = leading_eigenpairs(lambda block: matrix @ block, dimension, 8)
    assert np.allclose(values, np.linalg.eigvalsh(matrix)[::-1][:8], rtol=1e-12)
    assert np.linalg.norm(matrix @ vectors - vectors * values, axis=0).max() <= 1e-12 * values[0]


def test_whitening_equals_dense_covariance(spark):
    rng = np.random.default_rng(4)
    vectors = (rng.normal(size=(400, 20)) * np.arange(1, 21)).astype(np.float32).tolist()
    nan, inf = float("nan"), float("inf")
    odd = [None, [], [None] * 20, [nan] * 20, [inf] + [0.0] * 19, [1.0] * 19, [1e30] * 20]
    rows = list(enumerate(vectors)) + [(900 + i, v) for i, v in enumerate(odd)] + [(5, vectors[5]), (None, vectors[6])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>").withColumn("x", F.lit("own")).withColumn("id", F.lit("own"))
    got = whitening.whitened_components(table, components=6).toPandas()

    kept = [(i, v) for i, v in rows if v is not None and len(v) == 20 and None not in v and max(map(abs, v)) < 1e9]
    grid = np.floor(64 * np.array([v for _, v in kept], float)).astype(int) + 1_000_000
    distinct = np.unique(grid, axis=0)
    n, total = len(distinct), distinct.sum(0)
    values, directions = np.linalg.eigh(np.cov(distinct.T, bias=True))
    assert len(got) == 6 * len(kept) and set(got.n) == {n} and got.identity_error.max() < 1e-9
    exact = Counter((i, int(d)) for (i, _), d in zip(kept, ((n * grid - total) ** 2).sum(1)))
    first = got[got.component == 1]
    assert Counter((None if np.isnan(i) else int(i), int(d)) for i, d in zip(first.vec_id, first.deviation)) == exact
    for component in range(1, 7):
        part = got[(got.component == component) & (got.vec_id < 400) & (got.vec_id != 5)].sort_values("vec_id")
        plain = ((grid[:400] - total / n) @ directions[:, -component] / np.sqrt(values[-component]))[np.arange(400) != 5]
        assert np.allclose(part.whitened * np.sign(part.whitened.iloc[0]), plain * np.sign(plain[0]), atol=1e-7)
        assert np.allclose(part.explained, values[-component] / values.sum(), rtol=1e-9)


def test_whitening_without_variance(spark):
    same = spark.createDataFrame([(1, [0.5, 1.0]), (2, [0.5, 1.0])], "vec_id long, embedding array<float>")
    assert whitening.whitened_components(same).count() == whitening.whitened_components(same.limit(0)).count() == 0
    line = spark.createDataFrame([(i, [float(i), 1.0, 2.0 * i]) for i in range(4)], "vec_id long, embedding array<float>")
    assert {r.component for r in whitening.whitened_components(line).collect()} == {1}


PAGES = [
    (5, "http://a.example/x", "<p>one</p>"),
    (3, "http://a.example/y\r\nX: 1", "<p>one</p>"),
    (9, None, "<p>one</p>"),
    (4, "http://b.example/", ""),
    (6, "http://b.example/n", None),
    (7, "http://c.example/é", "WARC/1.1\r\nWARC-Type: revisit\r\n\r\nüñ\n" * 3),
    (8, "http://c.example/long", "päge " * 300_000),
    (None, "http://d.example/", "no id"),
    (None, "http://d.example/", "<p>one</p>"),
    (2, "http://e.example/", "twice"),
    (2, "http://e.example/", "twice"),
]


def test_archive_round_trip(spark):
    pages = spark.createDataFrame(PAGES, "page_id long, url string, html string").withColumn("digest", F.lit("own")).withColumn("payload", F.lit("own"))
    path = new_run_dir(spark, "archive_test")
    got = Counter(tuple(r) for r in web_archive.archived_pages(pages, path).drop("url").collect())
    bodies = [(i, (html or "").encode()) for i, _, html in PAGES]
    want = Counter()
    for i, body in bodies:
        first = min((j for j, other in bodies if other == body and j is not None), default=None)
        refers = first if i != first else None
        want[i, len(body), base64.b32encode(hashlib.sha1(body).digest()).decode(), "response" if refers is None else "revisit", refers] += 1
    assert got == want

    records = web_archive.read_archive(spark, path)
    assert Counter((r.page_id, bytes(r.payload)) for r in records.collect()) == Counter(bodies)
    assert spark.read.parquet(f"{path}/payloads").count() == len({body for _, body in bodies})
    assert web_archive.archived_pages(pages.limit(0), new_run_dir(spark, "archive_test")).count() == 0

    web_archive.write_warc(spark, path, f"{path}/warc")
    data = b"".join(gzip.open(name).read() for name in glob.glob(f"{path}/warc/*.gz"))
    seen = Counter()
    while data:
        head, rest = data.split(b"\r\n\r\n", 1)
        fields = dict(line.split(b": ", 1) for line in head.split(b"\r\n")[1:])
        size = int(fields[b"Content-Length"])
        http, body = rest[:size].split(b"\r\n\r\n", 1)
        assert head.startswith(b"WARC/1.1\r\n") and http.startswith(b"HTTP/1.1 200 OK") and rest[size : size + 4] == b"\r\n\r\n"
        if fields[b"WARC-Type"] == b"response":
            assert fields[b"WARC-Payload-Digest"] == b"sha1:" + base64.b32encode(hashlib.sha1(body).digest())
        else:
            assert body == b""
        seen[fields[b"WARC-Type"]] += 1
        data = rest[size + 4 :]
    assert seen == Counter(row[3].encode() for row in want.elements())


def test_damaged_payload_fails_the_read(spark):
    pages = spark.createDataFrame(PAGES[:1], "page_id long, url string, html string")
    path = new_run_dir(spark, "archive_test")
    web_archive.write_archive(pages, path)
    spark.createDataFrame([(hashlib.sha256(b"x").hexdigest(), b"y", 1)], "digest string, payload binary, first_id long").write.mode("append").parquet(f"{path}/payloads")
    with pytest.raises(Exception, match="damaged payload"):
        spark.read.parquet(f"{path}/records").withColumn("digest", F.lit(hashlib.sha256(b"x").hexdigest())).write.mode("append").parquet(f"{path}/records")
        web_archive.read_archive(spark, path).collect()
