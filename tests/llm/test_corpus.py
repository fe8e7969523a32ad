"""Corpus operators against plain Python on small tables with odd rows.

All texts are made up for these tests.
"""

from __future__ import annotations

import hashlib
import random
import textwrap
import zlib
from array import array
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from adledger.llm import exact_copies, html_text, language, line_quality, mixing, near_copies, packing, token_counts, token_files, toxicity
from adledger.llm.encoding import Encoder, default_vocabulary
from adledger.llm.fitting import best_fit_decreasing
from adledger.llm.shingles import shingle_set

DOCS = "doc_id long, text string, lang string, source string, n_chars long"
WORDS = [a + b for a in ("ka", "lo", "mi", "ru", "te") for b in ("n", "ra", "sto", "vi", "x", "pe")]


def prose(seed: int, n: int) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) + ("." if i % 9 == 8 else "") for i in range(n))


def odd_texts() -> list:
    long = prose(1, 30_000)
    base = prose(2, 200)
    near = base.replace(base.split()[100], "changed", 1)
    return [None, "", "   \n\t ", "one", "one", "a  b   c\n\n d \t ", long, base, base, near, base.upper(), "|".join("xy" * 5), "\x1c\x1d a\x1fb", "x<|endoftext|>y"]


@pytest.fixture(scope="module")
def docs(spark):
    """Odd rows, repeated rows, null ids and sources, and columns named like the operators' own."""
    rows = [(i, t, "en" if i % 3 else None, f"s{i % 3}" if i % 4 else None, 0) for i, t in enumerate(odd_texts())]
    rows += [(100 + i, prose(100 + i, 5 + 7 * i), "en", "s1", None) for i in range(30)]
    rows += [rows[7], (None, "no id", None, None, None), (None, None, None, None, None)]
    extra = spark.createDataFrame(rows, DOCS)
    for name in ("score", "size", "rank", "node", "_digest", "_rank", "_row", "_kept_id", "copies", "cut"):
        extra = extra.withColumn(name, F.lit(f"own {name}"))
    return extra


@pytest.fixture(scope="module")
def none(docs):
    return docs.limit(0)


def test_exact_copies(docs, none):
    rows = docs.select("doc_id", "text").collect()
    groups = Counter(r.text or "" for r in rows)
    for r, text in [(r, None) for r in exact_copies.copy_groups(docs).collect()]:
        same = [x for x in rows if hashlib.sha256((x.text or "").encode()).hexdigest() == r.text_sha256]
        assert r.group_size == len(same) == groups[same[0].text or ""]
        assert r.keep_id == max((x.doc_id for x in same if x.doc_id is not None), default=None)
        assert r.kept == (r.doc_id == r.keep_id)
    kept = exact_copies.drop_exact_copies(docs)
    assert kept.columns == docs.columns
    assert Counter(r.text or "" for r in kept.collect()) == Counter(set(groups))
    assert exact_copies.copy_groups(none).count() == exact_copies.drop_exact_copies(none).count() == 0


def plain_groups(rows, width, percent):
    sets = []
    for r in rows:
        words = (r.text or "").encode().lower().split()
        sets.append({tuple(words[i : i + width]) for i in range(max(1, len(words) - width + 1))} if words else set())
    group = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= percent * len(a | b):
                group = [group[j] if g == group[i] else g for g in group]
    least = {g: min((r.doc_id for r, h in zip(rows, group) if h == g and r.doc_id is not None), default=None) for g in group}
    return Counter((r.doc_id, len(s), least[g]) for r, s, g in zip(rows, sets, group))


@pytest.mark.parametrize("width, percent", [(4, 85), (5, 80)])
def test_near_copies_match_all_pairs(spark, docs, none, width, percent):
    # Chains of copies, each a little further from the first, and texts around the smallest sizes.
    rows, rng = [], random.Random(4)
    for family in range(6):
        words = prose(family, 40 + 60 * family).split()
        for k in range(12):
            words[rng.randrange(len(words))] = f"w{family}{k}"
            rows.append((1000 + 20 * family + k, " ".join(words), None, None, None))
    rows += [(2000 + n, " ".join(WORDS[:n]), None, None, None) for n in range(1, 28)]
    table = docs.select(*DOCS.replace(",", "").split()[::2]).unionByName(spark.createDataFrame(rows, DOCS))
    got = near_copies.near_copy_groups(table, width, percent)
    assert Counter(map(tuple, got.collect())) == plain_groups(table.collect(), width, percent)
    assert near_copies.near_copy_groups(none).count() == 0
    kept = near_copies.drop_near_copies(docs)
    assert kept.columns == docs.columns and 0 < kept.count() < docs.count()


def test_near_copies_go_without_other_texts_of_their_id(spark):
    base = prose(2, 200)
    rows = [(1, base), (2, base + " end"), (2, prose(9, 200)), (3, None)]
    kept = near_copies.drop_near_copies(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {tuple(r) for r in kept.collect()} == {rows[0], rows[2], rows[3]}


def test_crowded_places_compare_only_what_is_not_connected(spark, monkeypatch):
    monkeypatch.setattr(near_copies, "TILE", 10)
    # One place with 900 connected documents, 30 of another group and 5 single ones.
    root = {n: 0 if n < 900 else 900 if n < 930 else n for n in range(935)}
    rooted = spark.createDataFrame([(7, n, r) for n, r in root.items()], "key long, node long, root long")
    cells: dict = {}
    for r in near_copies._dealt(rooted).collect():
        cells.setdefault((r.t, r.u), set()).add(r.node)
    together = {(a, b) for nodes in cells.values() for a in nodes for b in nodes if a > b}
    assert all((a, b) in together for a in root for b in range(a) if root[a] != root[b])
    assert sum(map(len, cells.values())) < 900 * 4 + 35 * 94 + 1


def test_near_copies_in_crowded_places_match_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(near_copies, "TILE", 4)
    rows, rng, words = [], random.Random(6), prose(3, 120).split()
    for k in range(60):
        words[rng.randrange(len(words))] = f"w{k}"
        rows.append((k, " ".join(words), None, None, None))
    table = spark.createDataFrame(rows, DOCS)
    assert Counter(map(tuple, near_copies.near_copy_groups(table).collect())) == plain_groups(table.collect(), 5, 80)


def test_linked_sets_always_share_a_key():
    rng = np.random.default_rng(1)
    for size in (6, 7, 9, 13, 25, 60, 61, 200, 1000):
        for _ in range(40):
            a = np.unique(rng.integers(0, 1 << 63, size, np.uint64) * np.uint64(2))
            changed = a.copy()
            drop = int(size * 15 / 185)
            changed[rng.choice(size, drop, False)] = rng.integers(0, 1 << 63, drop, np.uint64)
            b = np.unique(changed)
            if 100 * len(np.intersect1d(a, b)) >= 85 * len(np.union1d(a, b)) and len(np.setxor1d(a, b)):
                assert set(near_copies.group_keys(a, 85)) & set(near_copies.group_keys(b, 85))


def test_count_tree_finds_every_point_within_the_bound():
    counts = np.random.default_rng(2).poisson(2, (700, near_copies.GROUPS)).astype(np.int32)
    counts[350:] = np.maximum(0, counts[:350] - (np.arange(350) % 3 == 0)[:, None])
    tree, sizes = near_copies.CountTree(counts), counts.sum(1)
    for i in range(0, 700, 23):
        bound = np.minimum(counts, counts[i]).sum(1)
        assert set(tree.search(counts[i], 80)) == set(np.flatnonzero(bound * 180 >= 80 * (sizes + sizes[i])))


def test_shingles_ignore_case_and_kind_of_space():
    assert (shingle_set("A b\tC\n d e", 4) == shingle_set("a B c  D E ", 4)).all()
    assert len(shingle_set("a b", 4)) == 1 and not len(shingle_set(" \n", 4)) and not len(shingle_set(None, 4))


def test_source_mix(docs, none):
    rows = mixing.mix_report(docs).collect()
    assert sorted(map(tuple, rows), key=str) == sorted(map(tuple, mixing.mix_report(docs).collect()), key=str)
    size = Counter()
    for r in docs.collect():
        size[r.source] += len((r.text or "").encode().split())
    names = sorted((s for s in size if s is not None)) + [None]
    weight = {s: 1 + i % 3 for i, s in enumerate(names)}
    full, total = set(), sum(size.values())
    while True:
        level = (total - sum(3 * size[s] for s in full)) / max(1, sum(weight[s] for s in names if s not in full))
        more = {s for s in names if s not in full and weight[s] * level > 3 * size[s]}
        if not more:
            break
        full |= more
    targets = sorted(3 * size[s] if s in full else weight[s] * level for s in names)
    assert np.allclose(sorted({r.target for r in rows}), sorted(set(targets)))
    assert all(r.taken <= 3 * r.size and (not r.size or r.taken % r.size == 0) for r in rows)
    mixed = mixing.mixed_documents(docs)
    assert mixed.columns == docs.columns
    assert sum(len((r.text or "").encode().split()) for r in mixed.collect()) == sum(r.taken for r in rows)
    assert mixing.mix_report(none).count() == mixing.mixed_documents(none).count() == 0


@pytest.mark.parametrize("weights", [(1,), (1, 1.00001), (1, 3)])
def test_source_mix_fits_few_documents_singly(spark, weights):
    sized = spark.range(40_000).selectExpr("id AS doc_id", f"concat('s', id % {len(weights)}) AS source", "10L AS size", "'' AS text")
    sized = sized.withColumn("draw", mixing.draw())
    plan = mixing.plan_mix(sized, weights)
    taken = mixing.with_source(sized, plan).groupBy("source").agg(F.sum(F.col("size") * mixing.copies_taken()).alias("words"))
    words = {r.source: r.words for r in taken.collect()}
    for r in plan.collect():
        assert len(r.extra or ()) <= 2 * mixing.ZONE and (r.rest or r.extra is None)
        assert r.target - 10 < words[r.source] <= r.target


def mix_of(spark, rows, **settings):
    """Words taken and target of each source, and the report's rows."""
    report = mixing.mix_report(spark.createDataFrame(rows, "doc_id long, source string, text string"), **settings).collect()
    words = Counter()
    for r in report:
        words[r.target] += r.taken
    return words, report


def test_source_mix_prefers_long_documents(spark):
    # The first source gives half of its words: by odds, texts of 90 words are taken far more often than those of 10.
    rows = [(i, "a", f"{i} " + "w " * (89 if i % 2 else 9)) for i in range(2000)] + [(-1 - i, "b", "w " * 50) for i in range(600)]
    words, report = mix_of(spark, rows, weights=(5, 8))
    assert len(words) == 2
    assert all(abs(n - target) <= 0.01 * target for target, n in words.items())
    share = {size: sum(r.taken > 0 for r in report if r.size == size and r.doc_id >= 0) / 1000 for size in (10, 90)}
    odds = {size: p / (1 - p) for size, p in share.items()}
    assert 0.5 * 9 < odds[90] / odds[10] < 2 * 9


def test_source_mix_meets_its_targets_without_ids_and_with_huge_documents(spark):
    rows = [(None if i % 2 else i, "abc"[i % 3], f"text {i} " + "w " * (i % 40)) for i in range(6000)]
    words, _ = mix_of(spark, rows)
    assert len(words) == 3 and all(abs(n - target) <= 0.01 * target for target, n in words.items())
    # One document has most words of its source, and two others more than a third of the rest.
    rows += [(-1, "a", "w " * 300_000), (-2, "b", "w " * 20_000), (-3, "b", "v " * 20_000)]
    words, report = mix_of(spark, rows)
    for target, n in words.items():
        assert abs(n - target) <= max(r.size for r in report if r.target == target) / 2 or abs(n - target) <= target / 8


def test_token_ids_equal_the_tokenizers_library():
    from tokenizers import Tokenizer

    encoder, plain = Encoder(default_vocabulary()), Tokenizer.from_file(default_vocabulary().replace(".tiktoken", ".json"))
    for text in [t or "" for t in odd_texts()]:
        assert encoder.ids(text) == plain.encode(text, add_special_tokens=False).ids


def test_packing_loses_no_token(docs, none):
    encoder = Encoder(default_vocabulary())
    rows = packing.pack_documents(docs, 256).collect()
    want = Counter()
    for r in docs.collect():
        ids = array("I", [*encoder.ids(r.text or ""), packing.SEPARATOR])
        start, first = 0, len(ids) % 256 or 256
        for stop in range(first, len(ids) + 1, 256):
            want[(r.doc_id, start, stop - start, zlib.crc32(ids[start:stop]))] += 1
            start = stop
    assert Counter((r.doc_id, r.start, r.length, r.ids_crc32) for r in rows) == want
    places: dict = {}
    for r in rows:
        places.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for parts in places.values():
        parts.sort()
        assert [o for o, _ in parts] == [sum(n for _, n in parts[:i]) for i in range(len(parts))]
        assert sum(n for _, n in parts) <= 256
    assert len(places) <= 1.03 * sum(r.length for r in rows) / 256 + 2
    assert packing.pack_documents(none).count() == 0


def test_best_fit_takes_the_tightest_bin():
    bins, offsets = best_fit_decreasing([5, 7, 3, 2, 3], 10)
    assert bins == [1, 0, 0, 1, 1] and offsets == [0, 0, 7, 8, 5]
    assert best_fit_decreasing([], 10) == ([], [])


def test_token_matrices_hold_every_document(spark, docs, none, tmp_path):
    index = token_files.write_token_files(docs, str(tmp_path / "ids"), 128)
    encoder, pieces = Encoder(default_vocabulary()), {}
    for m in spark.read.parquet(str(tmp_path / "ids")).collect():
        ids = np.frombuffer(m.input_ids, "<u2").reshape(m.n_rows, m.row_length)
        positions = np.frombuffer(m.position_ids, "<u2").reshape(m.n_rows, m.row_length)
        for r in range(m.n_rows):
            for doc, start, a, b in zip(m.doc_ids[r], m.starts[r], m.cu_seqlens[r], m.cu_seqlens[r][1:]):
                assert positions[r, a:b].tolist() == list(range(b - a))
                pieces.setdefault(doc, {})[start] = ids[r, a:b].tolist()
    for r in docs.where("doc_id IS NOT NULL").collect():
        assert sum((p for _, p in sorted(pieces[r.doc_id].items())), []) == [*encoder.ids(r.text or ""), token_files.SEPARATOR]
    assert index.agg(F.sum("n_segments")).first()[0] >= docs.count()
    assert token_files.write_token_files(none, str(tmp_path / "none")).count() == 0


def test_edited_counts_equal_a_full_recount(docs, none):
    encoder, rng = Encoder(default_vocabulary()), random.Random(3)
    text = prose(5, 9000) + "\n\n  end  "
    tree = token_counts.build(text, encoder)
    for _ in range(150):
        start = rng.randrange(len(text) + 1)
        stop = min(len(text), start + rng.choice([0, 1, 5, 700]))
        text, encoded = token_counts.replace(tree, text, start, stop, rng.choice(["", " ", "\n\n", "word", " two words", "'s"]), encoder)
        assert tree.total == len(encoder.ids(text)) and tree.chars[1] == len(text)
    for r in token_counts.count_tokens(docs).join(docs.select("doc_id", "text"), "doc_id").collect():
        assert r.n_tokens == len(encoder.ids(r.text or "")) and sum(r.leaf_tokens) == r.n_tokens_edited
    assert token_counts.count_tokens(none).count() == 0


def test_line_rules(docs, none):
    for r in line_quality.quality_report(docs).join(docs.select("doc_id", "text"), "doc_id").collect():
        text, words = r.text or "", (r.text or "").encode().split()
        windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
        often = Counter(windows)
        inside = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(3)}
        lines = text.split("\n")
        again = sum(bool(line.encode().split()) and line in lines[:i] for i, line in enumerate(lines))
        assert (r.n_words, r.n_repeat_words, r.n_dup_lines) == (len(words), len(inside), again)
        assert r.word_chars == sum(len(w.decode()) for w in words) and r.n_symbols == sum(text.count(c) for c in "#*$%&|<>")
        assert r.base_failed == (len(words) < 50 or 2 * len(inside) > len(words)) and not (r.kept and r.base_failed)
    menu = "\n".join(["home | news | about | help | more"] * 3 + [" | ".join(WORDS)] * 2)
    assert not line_quality.judge(menu + "\n" + prose(8, 30))[6]
    good = " ".join(f"{w}{i}" for i, w in enumerate(WORDS * 3)) + "."
    assert line_quality.judge(good + "\nAll rights reserved.")[6:] == (True, 3, good)
    assert line_quality.clean_lines(docs).columns == docs.columns and line_quality.clean_lines(none).count() == 0


def test_wrapped_paragraphs_and_other_scripts_stay_and_menus_go():
    sentences = " ".join(" ".join(f"{w}{i}{k}" for k, w in enumerate(WORDS[:25])) + "." for i in range(6))
    wrapped = "\n".join(textwrap.wrap(sentences, 60))
    assert line_quality.judge(wrapped)[6:] == (True, 0, wrapped)
    hindi = "\n\n".join(" ".join(f"शब्द{i}क{k}" for k in range(20)) + "।" for i in range(5))
    assert line_quality.judge(hindi)[6:] == (True, 0, hindi)
    menu = "\n".join(f"Item{i} page{i}" for i in range(60))
    assert line_quality.judge(menu)[5:8] == (False, False, 120)
    assert line_quality.judge(menu + "\n\n" + sentences)[6:] == (True, 120, "\n" + sentences)
    # A long line of noise isn't made a sentence by the next one.
    assert line_quality.judge("noise " * 100 + "\nA sentence follows.")[7] == 100


def test_page_text(spark):
    page = (
        "<html><head><title>T{0}</title><script>var a='<p>';</script></head><body><nav><a href=/x>Menu {0}</a></nav>"
        "<div class='ad'>Buy {0}</div>{1}<footer>&copy; site {0}</footer></body></html>"
    )
    article = "<article><h1>Head &amp; line</h1><p>First\n  part<br>goes <b>on</b><p>Shared.<div class=comments>Nice!</div></article>"
    rows = [(i, f"http://a.example/{i}", page.format(i, article)) for i in range(4)]
    rows += [(10 + i, f"http://b.example/{i}", f"<div>Same line</div><div>Own {i}</div>") for i in range(2)]
    rows += [(20, None, None), (21, "no url", ""), (None, "http://a.example/", "<p>unclosed <b>tag"), (22, "http://c.example", "a < b &lt; c &#233;")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").withColumn("host", F.lit("own")).coalesce(1)
    got = {r.page_id: r.text for r in html_text.extract_text(pages).where("n_chars = length(text)").collect()}
    assert all(got[i] == "Head & line\n\nFirst part goes on\n\nShared." for i in range(4))
    assert got[20] == got[21] == "" and got[None] == "unclosed tag" and got[22] == "a < b < c é"
    assert got[10].endswith("Own 0") and len(got) == len(rows)
    assert html_text.extract_text(pages.limit(0)).count() == 0
    assert html_text.shared(list("abcbdab"), list("bdcaba")) in ({1, 2, 3, 5}, {1, 2, 5, 6}, {1, 4, 5, 6}, {1, 2, 3, 5}, {3, 4, 5, 6})


def extracted(spark, pages: dict) -> dict:
    """Main text by URL."""
    rows = [(i, url, html) for i, (url, html) in enumerate(pages.items())]
    table = spark.createDataFrame(rows, "page_id long, url string, html string").coalesce(1)
    return {r.url: r.text for r in html_text.extract_text(table).collect()}


def test_page_text_beside_an_article_stays(spark):
    page = "<div>Site name</div><div><p>Body {0}.</p></div><article>Teaser {0}</article><div>Imprint</div>"
    got = extracted(spark, {f"http://a.example/{i}": page.format(i) for i in range(3)})
    assert got == {f"http://a.example/{i}": f"Body {i}.\n\nTeaser {i}" for i in range(3)}


def test_page_text_of_copies_stays(spark):
    def page(i, menu="<div>Menu</div>"):
        return f"{menu}<div>{prose(i, 60)}</div>"

    # Copies at the start, in the middle and at the end of a host; print versions have no menu.
    texts = {"1": 1, "1/print": 1, "1?s=2": 1, "2": 2, "3": 3, "3?s=1": 3, "3?s=2": 3}
    pages = {f"http://a.example/{path}": page(i) for path, i in texts.items()}
    pages["http://a.example/1/print"] = page(1, "")
    got = extracted(spark, pages)
    assert got == {f"http://a.example/{path}": prose(i, 60) for path, i in texts.items()}
    only = extracted(spark, {f"http://b.example/?s={i}": page(1) for i in range(3)})
    assert set(only.values()) == {"Menu\n\n" + prose(1, 60)}


def test_page_text_survives_names_that_sound_like_frames():
    def text(html):
        return html_text.main_text(html_text.page_lines(html), None)

    for tag, name in (("body", "has-sidebar"), ("body", "sidebar"), ("div", "layout-with-sidebar"), ("main", "no-header"), ("article", "related")):
        assert text(f"<html><{tag} class='{name}'><p>Body.</p></{tag}>") == "Body."
    assert text("<div id=banner>Before.<div><article>Body.</article></div></div><div id=banner>Buy</div>") == "Before.\n\nBody."
    assert text("<head><title>T</title><body><form><p>Body.</p></form>") == "Body."
    assert text("<article><p>Body.</p><form><p>Your name</p></form><p>End.</p></article>") == "Body.\n\nEnd."
    assert text("<form>Search<article><p>Body.</p></article></form><form>Sign up</form>") == "Search\n\nBody."
    for name in ("ad-slot", "comments-area", "cookie-banner", "ad_top"):
        assert text(f"<article><p>Body.</p><div class='box {name}'>Buy</div></article>") == "Body."
        assert text(f"<div class='{name}'><article><p>Body.</p></article></div>") == "Body."
    assert text("<article><div class='related-work address'>Body.</div></article>") == "Body."
    assert text("<div class='box Sidebar'>Menu</div><p>Body. <span class=ad>Buy</span></p>") == "Body."


def test_toxicity_of_unseen_texts_and_spellings(spark, docs, none):
    # "grobnik" is an invented insult.
    texts = [prose(i, 60) for i in range(300)]
    toxic = np.arange(300) % 3 == 0
    texts = [t.replace(t.split()[20], "Grobnik!", 1) if bad else t for t, bad in zip(texts, toxic)]
    model = toxicity.fit(texts, toxic)
    clean = prose(900, 80)
    probe = [clean, clean + " grobnik", clean + " grobnikk", "", None]
    got = [r.s for r in spark.createDataFrame([(i, t) for i, t in enumerate(probe)], "i int, text string").select(model.column(F.col("text")).alias("s"), "i").orderBy("i").collect()]
    assert got[0] < 0.5 < 0.7 <= got[1] and got[2] > 0.5 and got[3] == got[4] < 0.7
    assert all(0 <= r.s <= 1 for r in docs.select(model.column(F.col("text")).alias("s")).collect())
    empty = toxicity.train(none, spark.createDataFrame([], "doc_id long, toxic int"))
    assert none.select(empty.column(F.col("text"))).count() == 0


def test_repeated_labels_and_ids_do_not_enlarge_the_training_set(spark, monkeypatch):
    docs = spark.createDataFrame([(i % 20, prose(i, 9)) for i in range(200)] + [(None, "no id"), (3, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(i % 20, i % 2) for i in range(400)] + [(None, 1), (1, None), (5, 0)], "doc_id long, toxic int")
    # The model's size tells how many rows each class gave.
    monkeypatch.setattr(toxicity, "fit", lambda texts, toxic: toxicity.ToxicityModel(np.float32([len(texts), len(set(texts))]), float(sum(toxic))))
    model = toxicity.train(docs, labels, per_class=7)
    assert model.margins.tolist() == [14, 14] and model.bias == 7


def test_very_long_white_space_keeps_its_token_ids(spark):
    from tokenizers import Tokenizer

    reference = Tokenizer.from_file(default_vocabulary().replace(".tiktoken", ".json"))
    texts = ["a" + space * 1_100_000 + "b<|endoftext|>" for space in (" ", "\n")]
    counts = [len(reference.encode(t, add_special_tokens=False).ids) for t in texts]
    assert [Encoder(default_vocabulary()).ids(t) for t in texts] == [reference.encode(t, add_special_tokens=False).ids for t in texts]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert [r.n_tokens for r in token_counts.count_tokens(table).orderBy("doc_id").collect()] == counts
    pieces = packing.pack_documents(table).groupBy("doc_id").agg(F.sum("length").alias("n")).orderBy("doc_id").collect()
    # One more id ends each document.
    assert [r.n - 1 for r in pieces] == counts


def test_language_of_held_out_documents(spark, sf_dir, docs, none):
    table = spark.read.parquet(f"{sf_dir}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = language.train(table.where(~held_out))
    right = table.where(held_out).select((model.column(F.col("text"))["lang_pred"] == F.col("lang")).cast("double").alias("r"))
    assert right.agg(F.avg("r")).first()[0] > 0.97
    silent = {r.text: r.p for r in docs.select("text", model.column(F.col("text")).alias("p")).collect()}
    assert silent[None].lang_pred == silent["   \n\t "].lang_pred == "und" and silent["one"].lang_pred != "und"
    assert docs.select(language.train(none).column(F.col("text")).alias("p")).first().p.lang_pred == "und"
