"""Corpus operators against plain versions of what they compute, on small rows
that each test makes up, odd ones included."""

import hashlib
import itertools
import os
import random
import re
import time
import tracemalloc
import zlib
from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from corpusweave.llm import bpe, decontaminate, exact, html, language, packing, preferences, quality, sharding, simhash
from corpusweave.session import fresh_run_dir, saved

TEXTS = "doc_id long, text string, kept string, Fingerprint int"


def lower(text):
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")


def word(draw, letters="abcdeé"):
    return "".join(draw.choice(letters) for _ in range(draw.randint(1, 6)))


@pytest.fixture(scope="module")
def odd(spark):
    """Made-up rows: nulls, empty and long texts, copies, equal ids, repeated
    rows, and columns named like results."""
    draw = random.Random(5)
    rows = [(i, " ".join(word(draw) for _ in range(draw.randint(1, 60))), "x", i) for i in range(150)]
    rows += [(1000 + i, rows[i % 3][1].upper().replace("É", "é"), None, None) for i in range(120)]
    rows += [(None, rows[0][1], "y", 1), (None, None, None, None), (7, "", "", 0), (7, None, "", 0), (8, "   ", "", 0)]
    rows += [(9, "same row", "z", 1)] * 4 + [(10, "long " * 50_000, "", 1), (9, "other text", "", 2), (11, "café\n\tÀ", "", 3)]
    return spark.createDataFrame(rows, TEXTS).repartition(4)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], TEXTS)


@pytest.mark.parametrize("limit", [1, 300, 5_000, 1 << 30])
def test_shards_fit_and_lose_nothing(odd, limit):
    got = sharding.assign_shards(odd, limit=limit).collect()
    assert Counter(tuple(r[:4]) for r in got) == Counter(map(tuple, odd.collect()))
    shards = defaultdict(list)
    for r in got:
        shards[r.shard_id].append(r.n_bytes)
    assert all(sum(s) <= limit or sum(b > 0 for b in s) == 1 for s in shards.values())
    assert limit < 1 << 30 or set(shards) == {"s"}


def test_equal_rows_fill_several_shards(spark):
    rows = spark.range(500).select(F.lit(1).alias("doc_id"), F.lit("0123456789").alias("text"))
    sizes = Counter(r.shard_id for r in sharding.assign_shards(rows, limit=200).collect())
    assert sum(sizes.values()) == 500 and max(sizes.values()) <= 20


def test_shards_of_rows_with_clashing_names_nulls_and_maps(spark):
    # Made-up rows: the first two differ only in which column is null.
    schema = "open string, page string, text string, copy int, `a.b` map<string,int>"
    rows = [("x", None, "0123456789", 1, {"k": 1}), (None, "x", "0123456789", 1, {"k": 1}), ("x", None, "0123456789", 1, {"k": 2})]
    docs = spark.createDataFrame(rows + rows[:1] * 4, schema)
    got = sharding.assign_shards(docs, limit=12).collect()
    assert Counter(str(tuple(r[:5])) for r in got) == Counter(str(tuple(r)) for r in docs.collect())
    assert max(Counter(r.shard_id for r in got).values()) == 1


def test_unequal_rows_of_one_hash_have_pages_of_their_own(spark, monkeypatch):
    monkeypatch.setattr(sharding, "_row_hash", lambda docs: F.lit(5).cast("bigint"))
    rows = spark.range(60).select((F.col("id") % 7).alias("doc_id"), F.lit("0123456789").alias("text"))
    sizes = Counter(r.shard_id for r in sharding.assign_shards(rows, limit=40).collect())
    assert sum(sizes.values()) == 60 and max(sizes.values()) <= 4


@pytest.mark.parametrize("keep", ["smallest", "largest"])
def test_exact_copies(odd, keep):
    groups = defaultdict(list)
    for r in odd.collect():
        groups[lower(r.text)].append(r.doc_id)
    best = min if keep == "smallest" else max
    expected = Counter()
    for text, ids in groups.items():
        stays = best((i for i in ids if i is not None), default=None)
        expected.update((i, stays, len(ids), hashlib.sha256(text.encode()).hexdigest()) for i in ids)
    got = exact.exact_duplicates(odd, keep=keep).collect()
    assert Counter((r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in got) == expected
    kept = [r for r in got if r.kept]
    assert len(kept) == len(groups) == len({r.text_sha256 for r in kept}) and all(r.doc_id == r.keep_id for r in kept)


def components(codes, max_bits):
    left, out = set(codes), {}
    while left:
        group, new = set(), {min(left)}
        while new:
            group |= new
            new = {c for c in left - group if any(((c ^ g) & (2**64 - 1)).bit_count() <= max_bits for g in new)}
        out.update(dict.fromkeys(group, frozenset(group)))
        left -= group
    return out


@pytest.mark.parametrize("max_bits", [1, 2])
@pytest.mark.parametrize("long_list", [2, 256])
def test_close_codes_connect_what_is_close(spark, max_bits, long_list):
    draw, codes = random.Random(max_bits), {0, -1, 1 << 62}
    for _ in range(12):
        codes.add(code := draw.getrandbits(64) - (1 << 63))
        for _ in range(12):
            code ^= (1 << draw.randrange(63)) | (1 << draw.randrange(63))
            codes.add(code)
    links = simhash.close_codes(spark.createDataFrame([(c,) for c in codes], "code long"), max_bits, long_list).collect()
    assert all(((a ^ b) & (2**64 - 1)).bit_count() <= max_bits for a, b in links)
    reached, expected = {c: {c} for c in codes}, components(codes, max_bits)
    for a, b in links:
        merged = reached[a] | reached[b]
        for c in merged:
            reached[c] = merged
    assert {c: frozenset(r) for c, r in reached.items()} == expected


def test_near_copies(odd):
    import xxhash

    def plain(text):
        words = [w for w in re.split(r"[\x20\x09-\x0D]+", lower(text)) if w]
        grams = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(g.encode(), 42) for g in grams]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    rows = [(r.doc_id, plain(r.text)) for r in odd.where(F.length("text").isNull() | (F.length("text") < 9999)).collect()]
    groups = components({c for _, c in rows}, 2)
    least = {g: min((i for i, c in rows if groups[c] == g and i is not None), default=None) for g in set(groups.values())}
    got = simhash.near_duplicates(odd.where("text is null or length(text) < 9999")).collect()
    assert Counter((r.doc_id, r.fingerprint & (2**64 - 1), r.component_id) for r in got) == Counter((i, c, least[groups[c]]) for i, c in rows)


def test_passages(spark, monkeypatch):
    draw = random.Random(3)
    some = lambda n: [word(draw, "ab") for _ in range(n)]
    items = [(i, " ".join(some(n))) for i, n in enumerate([30, 13, 14, 5, 1, 20])] + [(None, "aa bb ab"), (90, None), (91, "?!"), (2, "ba ab")]
    docs = [(i, " ".join(some(20) + items[i % 6][1].upper().split()[: draw.randint(1, 30)] * (i % 3) + some(9))) for i in range(60)]
    docs += [(60, None), (61, ""), (62, "?"), (63, items[0][1].replace(" ", "-..\n")), (63, "aa " * 5000)]
    windows = defaultdict(set)
    for item, text in items:
        words = re.findall("[a-z]+", text or "")
        for at in range(max(1, len(words) - 12) if words else 0):
            windows[tuple(words[at : at + 13])].add(item)

    def plain(text):
        words, hit, found = re.findall("[a-z]+", lower(text)), set(), set()
        for size in {len(w) for w in windows}:
            for at in range(len(words) - size + 1):
                if owners := windows.get(tuple(words[at : at + size])):
                    hit.update(range(at, at + size))
                    found |= owners
        return len(words), len(hit), tuple(sorted(str(i) for i in found if i is not None)), 0 < len(words) <= 20 * len(hit)

    frames = spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")
    for block in (decontaminate.BLOCK_BYTES, 60):  # all phrases at once, then in several blocks
        monkeypatch.setattr(decontaminate, "BLOCK_BYTES", block)
        got = decontaminate.judged(decontaminate.find_passages(*frames)).collect()
        assert [(r.doc_id, r.n_words, r.n_hit, tuple(r["items"]), r.contaminated) for r in got] == [(i, *plain(t)) for i, t in docs]
    assert decontaminate.find_passages(frames[0], frames[1].limit(0)).where("size(items) > 0").count() == 0


PAGE = """<html><head><title>No</title><style>p{}</style></head><body class="has-sidebar"><header><h1>Site</h1></header>
<nav><a href=/>Home</a></nav><div class="cookie-notice">We use cookies, as all do.</div>%s<aside>More, and more.</aside>
<div id="comments"><p>First! A reader wrote this, and at length.</p></div><form><p>Your name</p></form>
<script>var t = "</p><p>no";</script><footer>&copy; us</footer></body></html>"""


@pytest.mark.parametrize("around", ["<article>%s</article>", "<main>%s</main>", '<div class="story">%s</div>'])
def test_main_text(around):
    article = "<h1>A title</h1><p>Some <b>bo</b>ld &amp; plain\n text, with a <a href='/x>y'>link</a>.<p>Second one,<br>unclosed.</p><div class='ad'>Buy!</div><p>End."
    assert html.main_text(PAGE % (around % article)) == "A title Some bold & plain text, with a link. Second one, unclosed. End."


@pytest.mark.parametrize("teasers", [1, 3])
def test_main_text_beside_teaser_articles(teasers):
    story = ["A title"] + [f"Part {n} of the story, told at length. " * 15 for n in range(4)]
    page = f"<div><h1>{story[0]}</h1>" + "".join(f"<p>{p}</p>" for p in story[1:]) + "</div><div>" + "<article>Another story, told elsewhere.</article>" * teasers + "</div>"
    assert html.main_text(PAGE % page).startswith(" ".join(" ".join(story).split()))


@pytest.mark.parametrize("around", ["<article>%s</article>", "<main><div>%s</div></main>", '<div class="story">%s</div>', "%s"])
def test_main_text_keeps_tables_and_nested_lists(around):
    long = " ".join(["One part, of a long text, goes on."] * 30)
    table = "<table><tbody><tr><td>Cell one<td>Cell two</tr></tbody></table>"
    deep = "<ul><li>Outer<ul><li>Middle<ol><li>Inner</ol></ul></ul>"
    grouped = f"<div>{table}</div>" if around != "%s" else table
    page = PAGE % (around % f"<h1>A title</h1><p>{long}</p>{grouped}<p>{long}</p>{deep}")
    assert html.main_text(page) == f"A title {long} Cell one Cell two {long} Outer Middle Inner"


def test_main_text_keeps_what_a_class_only_resembles(monkeypatch):
    # Made up: one word of these classes is also one of adverts and search forms.
    story = "<p>One part, of a long text, goes on.</p>" * 9 + '<div class="share-price-table">Prices rose</div><p class="search-history">Old searches</p>'
    readers = '<div class="comment-list"><p>I liked this story, really, all of it.</p></div><div class="adSlot">Buy!</div>'
    for around in ("<article>%s</article>", "<div>%s</div>"):
        page = PAGE % (around % (story + readers))
        monkeypatch.setattr(html, "CONTENT", 0.12)
        assert html.main_text(page) == " ".join(["One part, of a long text, goes on."] * 9 + ["Prices rose", "Old searches"])
        monkeypatch.setattr(html, "CONTENT", 0)
        assert "I liked this story" in html.main_text(page)


@pytest.mark.parametrize("part", ["<div>x ", "<a ", "<title>", "<!--", "<a \"'", "<li><ul>x ", "</b><i>x "])
def test_long_malformed_pages(part):
    # Damaged on purpose: a million characters of tags that never end.
    page, start = part * (1_000_000 // len(part)), time.process_time()
    text = html.main_text(page)
    assert text.count("x") == page.count("x") and time.process_time() - start < 20


def test_pages_without_text(spark):
    pages = spark.createDataFrame([(None,), ("",), ("<p>",), (PAGE % "",), ("<a title='x",), ("plain",)], "html string")
    assert [r[0] for r in pages.select(html.main_text_column("html")).collect()][:4] == [""] * 4


def test_preferences(spark):
    turn = lambda pair, side, n, role, text: (pair, side, n, role, text, "extra")
    # Conversations made up for this test.
    rows = [turn(1, s, 0, "user", "Hi") for s in ("chosen", "rejected")] + [turn(1, "chosen", 1, "assistant", "Hello!")] * 2
    rows += [turn(1, "rejected", 1, "assistant", None), turn(1, "rejected", 2, "user", "What?")]
    rows += [turn(2, s, 0, None, "same") for s in ("chosen", "rejected")] + [turn(3, "chosen", 0, "assistant", "alone")]
    frame = spark.createDataFrame(rows, "pair_id long, side string, turn long, role string, text string, prompt string")
    got = {r.pair_id: r for r in preferences.format_preferences(frame).collect()}
    assert got[1].prompt == "<|im_start|>user\nHi<|im_end|>\n" and got[1].n_shared == 1
    assert [tuple(p) for p in got[1].chosen] == [("<|im_start|>assistant\n", False), ("Hello!<|im_end|>\n", True)]
    assert [p.learn for p in got[1].rejected] == [False, True, False, False]
    assert (got[2].chosen, got[2].rejected, got[2].n_shared) == ([], [], 1)
    assert got[3].prompt == "" and got[3].rejected == [] and len(got[3].chosen) == 2


@pytest.fixture(scope="module")
def tokenizers():
    return pytest.importorskip("tokenizers"), lambda name: os.path.join(os.environ["TOKENIZER_DIR"], name)


def strange_texts():
    """Random characters, made up to reach odd corners of the splitters."""
    draw = random.Random(2)
    texts = [None, "", " ", "a  b ", "don't we'LL", "<|endoftext|>x<|endoftext", "漢字 😀‍😀 é", "aaaaaaa " * 2000]
    return texts + ["".join(draw.choice("abcdth' \n\t é.19　\x1c\x85ΣİA") for _ in range(80)) for _ in range(400)]


def test_trie_encoding_is_the_library_s(spark, tokenizers):
    library, path = tokenizers
    same, texts = library.Tokenizer.from_file(path("word_bpe_49k.json")), strange_texts()
    frame = spark.createDataFrame(list(enumerate(texts)), "n long, text string")
    got = frame.select("n", bpe.round_trip_column("text", path("word_bpe_49k.json")).alias("t")).orderBy("n").collect()
    for row, text in zip(got, texts):
        ids = same.encode(text or "", add_special_tokens=False).ids
        assert np.frombuffer(row.t.ids, "<u4").tolist() == ids and row.t.decoded == same.decode(ids, skip_special_tokens=False)


def test_token_files_round_trip(spark, tokenizers):
    library, path = tokenizers
    same, texts = library.Tokenizer.from_file(path("byte_bpe_50k.json")), strange_texts()
    rows = [(None if n == 3 else n // 2, t) for n, t in enumerate(texts)]
    folder = fresh_run_dir(spark, "token-files-test")
    frame = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    written = saved(packing.write_token_files(frame, folder, packing.library_encoder(path("byte_bpe_50k.json"))))
    got = sorted(packing.read_token_files(written, folder).collect(), key=lambda r: r.start)
    tokens = {n: np.array([*same.encode(t or "", add_special_tokens=False).ids, 0], "<u4") for n, (_, t) in enumerate(rows)}
    assert Counter((r.doc_id, r.n_tokens, r.ids_crc32) for r in got) == Counter((i, len(tokens[n]), zlib.crc32(tokens[n])) for n, (i, _) in enumerate(rows))
    assert [r.start for r in got] == np.cumsum([0, *(r.n_tokens for r in got)])[:-1].tolist()
    assert [r.doc_id for r in got] == sorted((r.doc_id for r in got), key=lambda i: -1 if i is None else i)
    assert packing.read_token_files(saved(packing.write_token_files(frame.limit(0), folder, packing.library_encoder(path("byte_bpe_50k.json")))), folder).count() == 0


@pytest.mark.parametrize("values", [[0], [2**32 - 1] * 9, [5, 6, 2**31], list(range(1024)), [9] * 1000 + [2**32 - 1] * 24])
def test_blocks_round_trip(values):
    data = packing.pack_block(np.array(values, "<u4"))
    assert packing.unpack_block(memoryview(data), len(values)).tolist() == values


def test_part_of_a_token_file():
    line = np.arange(5000, dtype="<u4") * 977
    file = packing.TokenFile(packing.pack_file([1, None], [line[:3000], line[3000:]]))
    assert (file.read(1020, 3100) == line[1020:3100]).all() and len(file.read(7, 7)) == 0
    assert [(i, at, len(t)) for i, at, t in file.documents()] == [(1, 0, 3000), (None, 3000, 2000)]


def invented_prose(draw, parts):
    return " ".join("".join(draw.choice(parts) for _ in range(draw.randint(1, 3))) for _ in range(40))


def test_languages(spark):
    """Two invented languages, told apart by their syllables."""
    draw, kinds = random.Random(1), {"aa": ["ka", "to", "mi", "ren"], "bb": ["sch", "ung", "ver", "eit"]}
    rows = [(n, lang, invented_prose(draw, kinds[lang])) for n in range(300) for lang in kinds]
    frame = spark.createDataFrame(rows, "doc_id long, lang string, text string")
    model = language.train(frame.where("doc_id < 200"))
    held = frame.where("doc_id >= 200").select("lang", language.predict(model, "text").alias("is")).collect()
    assert np.mean([r.lang == r["is"].language for r in held]) > 0.98
    odd = spark.createDataFrame([(None,), ("",), ("12 ?!",)], "text string").select(language.predict(model, "text").alias("is")).collect()
    assert {(r["is"].language, r["is"].score) for r in odd} == {("und", 0.0)}
    assert language.train(frame.limit(0)) is None
    assert frame.limit(3).select(language.predict(None, "text")["language"]).distinct().collect() == [("und",)]


@pytest.mark.parametrize("classes", [1, 2, 4, 7, 12])
def test_codewords_differ(classes):
    codes = language.codewords(classes)
    assert len({tuple(c) for c in codes}) == classes == len(codes) and codes.shape[1] >= 1


def test_quality(spark):
    """Made-up good texts, and bad ones that repeat a word; the model sees the
    labels of good ones alone."""
    draw = random.Random(4)
    rows = [(n, n % 5 > 0, invented_prose(draw, "abcdefgh") if n % 5 else f"{word(draw)} " * 40) for n in range(1500)]
    frame = spark.createDataFrame(rows, "doc_id long, good boolean, text string")
    learnt = frame.where("doc_id < 1000")
    model = quality.train(learnt.where("good"), learnt, prior=0.8)
    held = frame.where("doc_id >= 1000").select("good", quality.score(model, "text").alias("score")).collect()
    assert np.mean([r.good == (r.score >= 0.3) for r in held]) > 0.95
    odd = spark.createDataFrame([(None,), ("",), ("\n",)], "text string").select(quality.score(model, "text")).collect()
    assert all(0 <= r[0] <= 1 for r in odd)
    assert quality.train(learnt.limit(0), learnt, 0.8) is None


def test_quality_sample_is_bounded_and_even(spark):
    other = F.concat(F.lit("text "), F.col("id").cast("string"))
    for often in ("one text, often copied", "another one", "a third", None):
        frame = spark.range(6000).select(F.when(F.col("id") % 3 == 0, F.lit(often)).otherwise(other).alias("text"))
        sample = quality._sampled(frame, "text", 600)
        copies = (sample == quality.measures(often)).all(axis=1).sum()
        assert 500 < len(sample) < 700 and 199 <= copies <= 201
    assert len(quality._sampled(frame, "text", 10_000)) == 6000


def test_empty_tables(none):
    assert sharding.assign_shards(none).count() == 0
    assert exact.exact_duplicates(none).count() == 0
    assert simhash.near_duplicates(none).count() == 0
    assert none.select(quality.score(None, "text"), language.predict(None, "text")).count() == 0


def test_text_in_pieces_gets_the_tokens_of_whole_text():
    encoder = packing.library_encoder(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))()
    # Made up for the test: white space, marks and a special token side by side.
    parts = ["a", " b", "é", "'s", " ", "\n", ".", ",", "7", "漢", "\t", "<|endoftext|>", "😀"]
    texts = ["".join(three) for three in itertools.product(parts, repeat=3)]
    whole = [encoder.library.encode(t, add_special_tokens=False).ids for t in texts]
    assert [ids.tolist() for ids in encoder(texts)] == whole


def test_searching_many_texts_needs_little_memory():
    texts = pd.Series([" ".join(f"w{(n * i) % 5003}" for i in range(1000)) for n in range(1, 601)])
    wanted = decontaminate.Phrases([("a", "w1 w2 w3")], 13)
    shards = decontaminate._shards(texts)
    tracemalloc.start()
    try:
        found = [items for shard in shards for _, _, items in wanted.search(shard)]
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert [n for n, items in enumerate(found) if items] == [0]
    assert peak < 70 << 20, peak
