"""Corpus operators on small rows against brute force, round trips and held-out accuracy.

All texts are made up for the tests.
"""

from __future__ import annotations

import math
import os
import random
import re
import zlib
from collections import Counter, defaultdict

import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F

from spark_telemetry.llm import (contamination, language_id, lattice_scoring, license_scan, near_duplicates, page_text,
                                 paragraph_sketch, sharding, source_mixing, token_store)
from spark_telemetry.llm.licence_texts import TEXTS
from spark_telemetry.session import work_path

SCHEMA = "doc_id long, text string, lang string, source string, size string"


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(3)
    syllables = {"aa": "ka to mi ru se no".split(), "bb": "urg eld ith orm ack und".split()}
    found = []
    for i in range(120):
        lang = ("aa", "bb")[i % 2]
        words = ["".join(rng.choices(syllables[lang], k=rng.randint(1, 4))) for _ in range(rng.randint(3, 200))]
        text = " ".join(w + rng.choice(["", "", "", ". ", ",", "\n"]) for w in words)
        found.append((i, text, lang, f"s{i % 5}", "x"))
    base = found[7][1]
    found += [(200 + i, base + " tail" * (i % 2), "bb", "s0", None) for i in range(12)]
    found += [(300, None, None, None, None), (301, "", "aa", "s1", ""), (302, " \n ", "aa", "s1", ""), (303, "12 34", "aa", None, ""),
              (304, "to mi " * 30_000, "aa", "s2", ""), (305, "Aé ñ  b\tc", "aa", "s2", "")]
    return found + found[3:5]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3).persist()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="module")
def tokenizer():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_covering_masks_leave_out_any_three_positions():
    masks = near_duplicates.covering_masks(list(range(64)), 3)
    rng = random.Random(1)
    for _ in range(2_000):
        bits = sum(1 << b for b in rng.sample(range(64), 3))
        assert any(not mask & bits for mask in masks)


def _fingerprint(text):
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    shingles = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicate_groups_equal_all_pairs(docs, rows, monkeypatch):
    monkeypatch.setattr(near_duplicates, "CROWDED", 2)  # so that few rows already divide keys again
    prints = {(i, t): _fingerprint(t) for i, t, *_ in rows}
    groups = {p: p for p in prints.values()}
    for _ in groups:
        for one in groups:
            for two in groups:
                if (one ^ two).bit_count() <= 3:
                    groups[one] = groups[two] = min(groups[one], groups[two])
    smallest = defaultdict(list)
    for (i, _), p in prints.items():
        smallest[groups[p]].append(i)
    wanted = sorted((i, prints[i, t], min(smallest[groups[prints[i, t]]])) for i, t, *_ in rows)
    found = near_duplicates.near_duplicate_groups(docs).collect()
    assert sorted((r.id, r.fp % 2**64, r.component_id) for r in found) == wanted
    kept = near_duplicates.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted({w[2] for w in wanted})


def test_mix_takes_sources_to_their_targets(docs, rows):
    mix = source_mixing.mix_sources(docs, [3, 1, 2]).collect()
    assert len(mix) == len(rows)
    sizes, targets, taken = Counter(), {}, Counter()
    for r in mix:
        assert r.size == len(re.findall(r"[^\x20\x09-\x0D]+", r.doc.text or "")) and 0 <= r.copies <= 2
        sizes[r.doc.source] += r.size
        targets[r.doc.source] = r.target
        taken[r.doc.source] += r.copies * r.size
    assert sum(targets.values()) == pytest.approx(1.5 * sum(sizes.values()))
    assert all(targets[s] <= 2 * sizes[s] + 1e-6 for s in sizes)
    again = source_mixing.mix_sources(docs.repartition(7), [3, 1, 2]).collect()
    assert sorted((r.doc.doc_id, r.copies) for r in mix) == sorted((r.doc.doc_id, r.copies) for r in again)


def test_shards_are_even_and_gapless(docs, rows):
    small = docs.where("doc_id != 304")
    placed = sharding.shard_documents(small, 5).collect()
    assert len(placed) == len(rows) - 1
    slots, sizes = defaultdict(list), Counter()
    for r in placed:
        assert r.size == len((r.doc.text or "").encode()) + 16
        slots[r.shard].append(r.slot)
        sizes[r.shard] += r.size
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    largest = max(r.size for r in placed)
    assert max(sizes.values()) - min(sizes.values()) <= 2 * largest


def test_copies_of_one_row_are_cut_apart(spark):
    rows = [(i, f"text {i} " + "x" * (i % 90), "", "", "") for i in range(700)] + [(7, "the same row " * 8, "", "", "")] * 300 + [(None, None, "", "", "")] * 5
    placed = sharding.shard_documents(spark.createDataFrame(rows, SCHEMA).repartition(6), 10).collect()
    sizes, slots = Counter(), defaultdict(list)
    for r in placed:
        sizes[r.shard] += r.size
        slots[r.shard].append(r.slot)
    assert Counter((r.doc.doc_id, r.doc.text) for r in placed) == Counter((r[0], r[1]) for r in rows)
    assert len(sizes) == 10 and max(sizes.values()) < 1.1 * min(sizes.values())
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_pieces_encode_like_whole_texts(tokenizer):
    rng, encoder = random.Random(2), token_store.PieceEncoder(tokenizer)
    parts = [" ", "  ", "\n", "\t", "word", "é", "日本", "\u00a0", ".", ",", "'s", "12", "\u3000", "\x85", "\x1c", "\x0b", "<|endoftext|>", "a.", "b,", " x", "\r\n"]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 14))) for _ in range(5_000)]
    wanted = [e.ids for e in encoder.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
    assert [list(ids) for ids in encoder.encode_all(pa.array(texts))] == wanted


def test_forgotten_pieces_are_learned_again(tokenizer, monkeypatch):
    monkeypatch.setattr(token_store, "REMEMBERED", 50)
    encoder = token_store.PieceEncoder(tokenizer)
    texts = [" ".join(f"w{i * j % 97}, again" for j in range(30)) for i in range(40)]
    wanted = [e.ids for e in encoder.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
    assert [list(ids) for i in range(0, 40, 4) for ids in encoder.encode_all(pa.array(texts[i:i + 4]))] == wanted


def test_token_store_round_trip(spark, docs, rows, tokenizer):
    path = work_path(spark, "store")
    token_store.write_tokens(docs, path, tokenizer)
    encode = token_store.PieceEncoder(tokenizer).tokenizer.encode
    wanted = sorted((i, [*encode(t or "", add_special_tokens=False).ids, 2]) for i, t, *_ in rows)
    found = sorted((r.id, [int.from_bytes(r.ids[k:k + 4], "little") for k in range(0, len(r.ids), 4)])
                   for r in token_store.read_tokens(spark, path).collect())
    assert found == wanted
    assert [r.id for r in token_store.read_tokens(spark, path, [5, 999_999]).collect()] == [5]


def test_lattice_marginal_sums_all_segmentations():
    scores = {b"a": math.log(0.3), b"b": math.log(0.2), b"ab": math.log(0.1), b"ba": math.log(0.05)}
    # a|b|a, ab|a, a|ba
    assert math.exp(lattice_scoring.log_marginal(b"aba", scores, 2)) == pytest.approx(0.3 * 0.2 * 0.3 + 0.1 * 0.3 + 0.3 * 0.05)


def test_scores_count_every_token(docs, rows, tokenizer):
    found = lattice_scoring.score_texts(docs, F.col("doc_id") % 7 == 2, tokenizer).collect()
    words = {(i, t): [*(t or "").encode().lower().split(), None] for i, t, *_ in rows}
    counts = Counter(w for i, t, *_ in rows if i % 7 != 2 for w in words[i, t])
    total = sum(counts.values())
    wanted = sorted((i, len(words[i, t]), sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in words[i, t]))
                    for i, t, *_ in rows)
    got = sorted((r.id, r.n_tokens, r.base_score) for r in found)
    assert [g[:2] for g in got] == [w[:2] for w in wanted]
    assert [g[2] for g in got] == pytest.approx([w[2] for w in wanted])
    assert all(r.score < 0 and r.train_tokens == total for r in found)


def test_sketches_tell_the_share_of_common_paragraphs(docs):
    pairs = paragraph_sketch.with_next_text(docs.where("doc_id != 304"))
    found = _compared(pairs)

    def parts(text):
        return set(re.split(r"(?<=[.!?])[ ]+|\n+", text))

    for r in found:
        one, two = parts(r.text), parts(r.next_text)
        assert r.near == pytest.approx(1 - len(one ^ two) / (len(one) + len(two)))


def _compared(pairs):
    """Sketches of two texts, read back from their fingerprints and compared."""
    names = {"a": "text", "b": "next_text"}
    sketched = (pairs.withColumns({c: paragraph_sketch.paragraphs(F.col(text)) for c, text in names.items()})
                .withColumns({f"{c}_sketch": paragraph_sketch.sketch(c) for c in names})
                .withColumns({f"{c}_print": paragraph_sketch.fingerprint(f"{c}_sketch") for c in names}))
    read = sketched.withColumns({f"{c}_sketch": paragraph_sketch.read_fingerprint(f"{c}_print") for c in names})
    return read.withColumns({"near": paragraph_sketch.likeness("a_sketch", "b_sketch"),
                             "differing": paragraph_sketch.differing_paragraphs("a_sketch", "b_sketch")}).collect()


def test_fingerprints_give_back_the_differing_paragraphs(spark):
    lines = [f"line {i}" for i in range(3000)]
    texts = [(lines, lines[:-1] + ["x"]), (lines, lines[:5]), (lines[:40], lines[20:60]), (lines[:1], [""]), (lines[:300], lines[300:600])]
    pairs = spark.createDataFrame([("\n".join(a), "\n".join(b)) for a, b in texts], "text string, next_text string")
    for r in _compared(pairs):
        assert sorted(r.differing) == sorted(set(r.a) ^ set(r.b))
        assert r.near == pytest.approx(1 - len(set(r.a) ^ set(r.b)) / (len(r.a) + len(r.b)))
        assert (r.a_print == r.b_print) == (r.text == r.next_text)


def test_digests_that_share_all_cells_are_kept(spark):
    """Two digests that differ only in the bits that name a part; a text this short has one part."""
    digests = spark.range(1).select(F.expr("transform(array(5L, 5L + shiftleft(1L, 20), 77L), h -> shiftleft(h, 24) | (xxhash64(h) & 16777215L))").alias("a"))
    row = digests.withColumn("s", paragraph_sketch.sketch("a")).withColumn("none", paragraph_sketch.sketch("array(0L)")).select(
        "a", "s", paragraph_sketch.differing_paragraphs("s", "none").alias("differing")).first()
    assert [p.third for p in row.s] == [0] and set(row.a) <= set(row.differing)


def test_main_text_keeps_the_article_only():
    page = """<html><head><title>T</title><script>var a="<p>x</p>"</script></head><body><nav><a href=/>Home</a></nav>
      <div class="cookie-notice">We use cookies</div><article><h1>Head &amp; line</h1><p>First   <b>bold</b> words.<p>Second.</p>
      <aside>More</aside><div id="comments"><p>Nice!</p></div></article><footer>&copy; x</footer></body></html>"""
    assert page_text.main_text(page) == "Head & line First bold words. Second."
    assert page_text.main_text("") == ""


@pytest.mark.parametrize("article", ["<main>{}</main>", "<article>{}</article>", "<div>{}</div>",
                                     "<main><h1>Title</h1><div class='with-header'>{}</div></main>"])
@pytest.mark.parametrize("name", ["content-sidebar-wrap", "has-sidebar", "header_share"])
def test_names_of_wrappers_do_not_drop_the_article(article, name):
    body = "<p>" + "Many words of the article. " * 9 + "</p><p>" + "And more of them in a second part. " * 9 + "</p>"
    page = (f"<body><div class='cookie-notice'>Cookies</div><div class='{name}'>{article.format(body)}<div class='sidebar'><p>Beside</p></div>"
            f"</div><div id='comments'><article class='comment'><p>{'Long comment. ' * 99}</p></article></div></body>")
    text = page_text.main_text(page)
    assert text.removeprefix("Title ") == " ".join(re.sub("<[^>]*>", " ", body).split())


def test_related_articles_are_not_the_article():
    page = "<div class='related'><article><p>Teaser</p></article></div><article><p>Body</p></article>"
    assert page_text.main_text(page) == "Body"


def test_any_nesting_of_tags_is_read():
    rng = random.Random(1)
    tags = "span b i a p div article main ul li table td h1 nav aside script style br img header em".split()
    for _ in range(3_000):
        parts = [rng.choice([f"<{rng.choice(tags)}>", f"</{rng.choice(tags)}>", f"<{rng.choice(tags)} class='header x'>", "word ", "<", "&amp;"])
                 for _ in range(rng.randint(1, 25))]
        page_text.main_text("".join(parts))
    assert page_text.main_text("<span><b>x</span>") == "x"
    assert page_text.main_text("<body><article><a href='/'>Only a link</a></article></body>") == "Only a link"


def test_lists_of_links_leave_an_article():
    links = "".join(f"<li><a href='/{i}'>Read this other page {i}</a></li>" for i in range(12))
    body = "<p>" + "Many words of the article. " * 9 + "</p>"
    text = page_text.main_text(f"<main><h1>Title</h1>{body}{body}<ul>{links}</ul></main>")
    assert text.startswith("Title Many words") and "other page 6" not in text


def test_licence_phrases_and_notices():
    found = license_scan.scan(b"Under the MIT-License; see GNU general public license. CC BY 4.0")
    assert found["phrases"] == [(2, "mit"), (5, "gpl"), (9, "cc-by")]
    changed = (b"permission is hereby granted free of charge to everyone obtaining a copy of this software and associated "
               b"documentation files the software to deal in the software without restriction")
    assert [n[2] for n in license_scan.scan(b"x " + changed)["notices"]] == ["mit-text"]
    assert license_scan.scan(b"")["words"] == 0


@pytest.mark.parametrize("label", sorted(TEXTS))
def test_whole_licences_are_found_with_and_without_their_opening(label):
    whole = TEXTS[label].strip()
    for text in (whole, whole.split("\n\n", 1)[1]):
        words = len(license_scan.WORDS.findall(text.encode().lower()))
        found = license_scan.scan(f"Some words before. {text} And after.".encode())["notices"]
        assert found == [(3, words + 2, label, 1.0)]


def test_given_licence_texts_are_found(spark):
    own = {"own-text": "You may read this made up text aloud on every second Sunday of the month."}
    docs = spark.createDataFrame([("x " + own["own-text"],), (None,)], "text string")
    found = license_scan.scan_licences(docs, texts=own).collect()
    assert [[n.label for n in r.notices] for r in found] == [["own-text"], []]


def test_contaminated_documents_are_found(spark, docs, rows):
    items = [(1, rows[11][1]), (2, "rusemi norumi tokase mitoru senoka"), (3, None), (4, "..")]
    table = spark.createDataFrame(items, "item_id long, text string")
    planted = docs.unionByName(spark.createDataFrame(
        [(900, "ka to. Rusemi, norumi TOKASE mitoru senoka mi", "aa", "s1", "")], SCHEMA))
    found = {(r.id, r.item) for r in contamination.find_items(planted, table).collect()}
    assert {(11, 1), (900, 2)} <= found and all(item in (1, 2) for _, item in found)
    left = contamination.drop_contaminated(planted, table)
    assert left.count() == planted.count() - len({i for i, _ in found})


def test_items_with_a_changed_word_are_found():
    rng = random.Random(5)
    items = [(i, " ".join("".join(rng.choices("bcdfgklmnprst", k=5)) for _ in range(24))) for i in range(30)]
    index = contamination.ItemIndex(items)
    for number, (_, words) in enumerate(index.items):
        for at in range(len(words)):
            changed = b" ".join([b"before", *words[:at], b"changed", *words[at + 1:], b"after"])
            assert index.search(changed)[number][1] == pytest.approx(23 / 24)
        moved = b" ".join(words[6:12] + words[:6] + words[12:])
        question = b" ".join(words[:12] + [b"other"] * 12)
        assert number in index.search(moved) and not index.search(question)


def test_scattered_words_are_no_benchmark_item():
    """A long item lengthens the passages, but a short one must stand in a stretch of its own length."""
    short = "what is the capital of the country"
    index = contamination.ItemIndex([(1, " ".join(f"w{i}" for i in range(300))), (2, short)])
    scattered = ("people asked what happened is now the reason for that big old capital in one part of this very large and also "
                 "the rather poor country there")
    assert not index.search(scattered.encode())
    assert list(index.search(f"so {short} then".encode()).values()) == [(1.0, 1.0)]


def test_found_items_equal_every_stretch():
    """Every stretch of an item's length and a quarter is compared with every item."""
    rng = random.Random(9)
    words = [f"w{i}" for i in range(40)]
    items = [(i, " ".join(rng.choices(words, k=rng.choice([8, 9, 30])))) for i in range(25)]
    index = contamination.ItemIndex(items, threshold=0.5)
    for _ in range(150):
        own = index.items[rng.randrange(len(items))][1]
        text = rng.choices(words, k=rng.randint(0, 30)) + [rng.choice(words) if rng.random() < 0.12 else w.decode() for w in own] + rng.choices(words, k=9)
        split = [w.encode() for w in text]
        certain = {item for item, (_, wanted) in enumerate(index.items) for at in range(len(split))
                   if index.held_share(item, (part := split[at:at + len(wanted)]), b" " + b" ".join(part) + b" ")}
        possible = {item for item, (_, wanted) in enumerate(index.items) for at in range(len(split))
                    if index.held_share(item, (part := split[at:at + len(wanted) + max(2, len(wanted) // 4)]), b" " + b" ".join(part) + b" ")}
        assert certain <= set(index.search(" ".join(text).encode())) <= possible


def test_scores_do_not_depend_on_the_number_of_indexes(spark, monkeypatch):
    rng = random.Random(6)
    words = ["".join(rng.choices("bcdfgklmnprst", k=4)) for _ in range(60)]
    items = [(i, " ".join(rng.choices(words, range(60, 0, -1), k=rng.randint(10, 30)))) for i in range(40)] + [(40, None), (41, "..")]
    table = spark.createDataFrame(items, "item_id long, text string")
    texts = spark.createDataFrame([(i, text.rsplit(" ", 1)[0]) for i, text in items[:40]], "doc_id long, text string")
    whole = {(r.id, r.item): r.score for r in contamination.find_items(texts, table).collect()}
    monkeypatch.setattr(contamination, "ITEMS_AT_ONCE", 15)
    parts = {(r.id, r.item): r.score for r in contamination.find_items(texts, table).collect()}
    assert len(whole) >= 40 and parts == pytest.approx(whole)


def test_languages_of_held_out_texts(docs, empty):
    network = language_id.train_network(docs.where("doc_id % 3 != 1"), texts_per_language=60)
    found = language_id.identify_language(docs.where("doc_id % 3 = 1 and doc_id < 200"), network).collect()
    assert sum(r.doc.lang == r.lang_pred for r in found) >= 0.95 * len(found)
    odd = {r.doc.doc_id: r for r in language_id.identify_language(docs.where("doc_id >= 300"), network).collect()}
    assert all(odd[i].lang_pred == "und" and odd[i].score == 0 for i in (300, 301, 302, 303))
    assert language_id.train_network(empty) is None


def test_empty_tables(spark, empty, tokenizer):
    path = work_path(spark, "empty-store")
    token_store.write_tokens(empty, path, tokenizer)
    assert token_store.read_tokens(spark, path).count() == 0
    for found in (near_duplicates.near_duplicate_groups(empty), near_duplicates.drop_near_duplicates(empty),
                  source_mixing.mix_sources(empty, [1]), sharding.shard_documents(empty, 4),
                  paragraph_sketch.with_next_text(empty), license_scan.scan_licences(empty),
                  lattice_scoring.score_texts(empty, F.lit(False), tokenizer), language_id.identify_language(empty, None)):
        assert found.count() == 0


def test_checksum_decides_what_is_held_out(spark):
    found = spark.range(50).select("id", language_id.held_out(F.col("id")).alias("out")).collect()
    assert [r.out for r in found] == [zlib.crc32(str(r.id).encode()) % 3 == 1 for r in found]
