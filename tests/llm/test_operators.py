"""The training-data operators on small tables built here, against brute force, round trips or rules.

All texts, numbers and addresses are made up for the tests.
"""

from __future__ import annotations

import hashlib
import itertools
import os
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from ballotframe.llm import (
    exact_dedup,
    importance_resampling,
    language_id,
    mixing,
    near_dedup,
    packing,
    pseudonyms,
    vector_search,
    web_archive,
    words,
)

DOCS = "doc_id long, text string, source string, keep_id string"


def docs_of(spark, texts, sources=None):
    """A documents table with a column whose name clashes with a result column."""
    rows = [(i, t, sources[i] if sources else "a", "x") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS)


def prose(seed, n, vocabulary=300):
    random = np.random.default_rng(seed)
    return " ".join(f"w{k}" for k in random.zipf(1.3, n) % vocabulary)


def test_hashed_words_do_not_depend_on_the_cut(monkeypatch):
    texts = ["One two\tone", None, "", "x" * 100 + " two", " \n ", "ONE"]
    whole, counts = words.hash_words(texts)
    monkeypatch.setattr(words, "SEGMENT", 7)
    cut, _ = words.hash_words(texts)
    assert counts.tolist() == [3, 0, 0, 2, 0, 1]
    assert (whole == cut).all() and len(set(whole.tolist())) == 3


def test_pseudonyms_keep_format_and_links(spark):
    texts = [
        "Pay 4111 1111 1111 1111 or 4111111111111111, not 4111111111111112.",
        "Call +1 (017) 555-7713, host 10.0.0.255, born 1984-02-29 or 29.02.1984, mail ann.lee7@mail.example.com!",
        None, "", "Nothing here: 12, 3.14 and v1.2.3.",
    ]
    got = {r.doc_id: r for r in pseudonyms.pseudonymise(docs_of(spark, texts), "secret").collect()}
    again = {r.doc_id: r for r in pseudonyms.pseudonymise(docs_of(spark, texts), "other").collect()}
    spaced, plain = got[0].text[4:23], got[0].text[27:43]
    assert spaced.replace(" ", "") == plain != "4111111111111111" and got[0].text.endswith("not 4111111111111112.")
    digits = [int(d) for d in plain[::-1]]
    assert (sum(digits[::2]) + sum(sum(divmod(2 * d, 10)) for d in digits[1::2])) % 10 == 0
    assert got[1].replaced == 5 and got[1].text.startswith("Call +1 (") and "example.com!" in got[1].text
    for value in ("555-7713", "10.0.0.255", "1984-02-29", "29.02.1984", "ann.lee7"):
        assert value not in got[1].text
    assert (got[2].text, got[3].text, got[4].text) == (None, "", texts[4])
    assert got[1].text != again[1].text and got[4].keep_id == "x"


def test_cards_beside_other_numbers_are_replaced(spark):
    """The card numbers are well-known test numbers; dates and codes are made up."""
    card, amex = "4111 1111 1111 1111", "3782 822463 10005"
    around = [
        "{} 12/27", "{} 123", "{} 1227 123", "{}-123", "12 {}", "123456 {}", "7 {} 12.50", "{} 2027-12-31", "{}, {} 99",
    ]
    texts = [a.replace("{}", c) for a in around for c in (card, card.replace(" ", "-"), card.replace(" ", ""), amex)]
    rows = {r.doc_id: r for r in pseudonyms.pseudonymise(docs_of(spark, texts), "secret").collect()}
    alone = pseudonyms.pseudonymise(docs_of(spark, [card, amex]), "secret").orderBy("doc_id").collect()
    new = {card.replace(" ", ""): alone[0].text.replace(" ", ""), amex.replace(" ", ""): alone[1].text.replace(" ", "")}
    for i, text in enumerate(texts):
        got = "".join(c for c in rows[i].text if c not in " -")
        plain = "".join(c for c in text if c not in " -")
        old = next(c for c in new if c in plain)
        if "2027" in text:
            assert got.startswith(new[old]) and "2027-12-31" not in rows[i].text
        else:
            assert got == plain.replace(old, new[old]), text
    numbers = "1234 5678 9012 3456 12 and 10 20 30 40 50 60 70 81"
    assert pseudonyms.pseudonymise(docs_of(spark, [numbers]), "secret").first().text == numbers


def test_national_numbers_and_names_in_other_letters(spark):
    """All addresses and numbers are made up, but for a social security number that was printed in advertisements."""
    texts = ["josé@example.org and иван@example.org, José@example.org", "SSN 078-05-1120.", "NI AB 12 34 56 C", "000-12-3456 078-05-11201"]
    docs = docs_of(spark, texts).withColumn("_found", F.lit("kept")).withColumn("_new", F.lit(1)).withColumn("_personal", F.lit(2))
    rows = pseudonyms.pseudonymise(docs, "secret").orderBy("doc_id").collect()
    assert {(r._found, r._new, r._personal) for r in rows} == {("kept", 1, 2)}
    first, second, third = (part.split("@")[0].split(" ")[-1] for part in rows[0].text.split("example.org")[:3])
    assert first == third != second and "jos" not in rows[0].text and "иван" not in rows[0].text and rows[0].replaced == 3
    assert rows[1].text != texts[1] and rows[1].replaced == 1
    assert re.fullmatch(r"SSN (?!000|666|9)\d{3}-(?!00)\d\d-(?!0000)\d{4}\.", rows[1].text)
    assert re.fullmatch(r"NI AB \d\d \d\d \d\d C", rows[2].text) and rows[2].text != texts[2]
    assert rows[3].text == texts[3]
    numbers = [f"{a:03d}-{g:02d}-{s:04d}" for a in (1, 665, 667, 899) for g in (1, 99) for s in (1, 500, 9999)]
    table = spark.createDataFrame([(n,) for n in numbers], "n string")
    new = {r[0] for r in table.select(pseudonyms.pseudonym(F.col("n"), "secret")).collect()}
    assert len(new) == len(numbers) and all(re.fullmatch(pseudonyms.SOCIAL_SECURITY, n) for n in new)


def test_permutation_is_one_to_one(spark):
    values = spark.range(1000).select(pseudonyms._digits(F.lpad(F.col("id").cast("string"), 3, "0"), "k", "test").alias("v"))
    assert sorted(r.v for r in values.collect()) == [f"{i:03d}" for i in range(1000)]


def test_packing_keeps_every_token(spark):
    definition = packing.vocabulary()
    texts = [prose(1, 3000), "It's a Test, naïve Ünïcode 42!", None, "", "a <|endoftext|> b", "é İ ﬁ 漢字", "x" * 5000]
    tokenizer = Tokenizer.from_str(definition)
    placed = packing.pack_texts(docs_of(spark, texts), definition).collect()
    for i, text in enumerate(texts):
        own = sorted((r for r in placed if r.doc_id == i), key=lambda r: r.start)
        ids = np.frombuffer(b"".join(bytes(r.ids) for r in own), "<u4").tolist()
        assert ids == [*tokenizer.encode(text or "", add_special_tokens=False).ids, packing.END_ID]
        assert [r.start for r in own] == list(itertools.accumulate([0, *[r.length for r in own[:-1]]]))
    for _, rows in itertools.groupby(sorted(placed, key=lambda r: (r.sequence_id, r.offset)), lambda r: r.sequence_id):
        rows = list(rows)
        assert [r.offset for r in rows] == list(itertools.accumulate([0, *[r.length for r in rows[:-1]]]))
        assert sum(r.length for r in rows) <= packing.SEQUENCE_TOKENS


def test_pieces_of_words_are_tokenised_once(monkeypatch):
    monkeypatch.setattr(packing, "WORDS_HELD", 0)
    encoder, found = packing.WordEncoder(packing.vocabulary()), []
    tokenise = encoder._piece
    monkeypatch.setattr(encoder, "_piece", lambda piece: found.append(piece) or tokenise(piece))
    first = encoder.encode(["Rain, rain again.", "again 1,200 rains"])
    assert encoder.encode(["Rain, rain again.", "again 1,200 rains"]) == first
    assert len(found) == len(set(found))


def test_first_fit_matches_a_plain_scan():
    lengths = np.sort(np.random.default_rng(2).integers(1, 100, 200))[::-1]
    room, expected = [100] * 200, []
    for n in lengths:
        place = next(i for i, r in enumerate(room) if r >= n)
        expected.append((place, 100 - room[place]))
        room[place] -= n
    assert list(zip(*map(np.ndarray.tolist, packing.first_fit(lengths, 100)))) == expected


def test_resampling_keeps_the_largest_keys(spark, monkeypatch):
    monkeypatch.setattr(importance_resampling, "SORTED", 10)
    weights = spark.range(2000).select(F.col("id").alias("doc_id"), (F.col("id") % 7).cast("double").alias("log_weight"))
    rows = importance_resampling.resample(weights, 500).collect()
    best = sorted(rows, key=lambda r: -r.sample_key)[:500]
    assert {r.doc_id for r in rows if r.kept} == {r.doc_id for r in best}
    assert all(r.kept for r in importance_resampling.resample(weights, 5000).collect())


def test_resampling_prefers_text_like_the_target(spark):
    texts = [prose(i, 200) if i % 2 else "### " * 200 for i in range(60)] + [None, ""]
    docs = docs_of(spark, texts)
    ratios = importance_resampling.fit(docs, docs.where("doc_id % 4 = 1").select("doc_id"))
    found = {r.doc_id: r.log_weight for r in importance_resampling.log_weights(docs, ratios).collect()}
    assert min(found[i] for i in range(1, 60, 2)) > 0 > max(found[i] for i in range(0, 60, 2))
    assert found[60] == found[61] == 0


@pytest.mark.parametrize("identify", [F.xxhash64, lambda c: F.char_length(c).cast("long")])
def test_exact_copies(spark, identify):
    """The second identifier gives different chunks one number, as a hash clash would."""
    long = "A sentence of some length. " * 200
    texts = ["a b", "ab", "a  b\n", None, "", "ba", long, long.replace(" ", ""), long[:-2] + "! "]
    rows = exact_dedup.find_copies(docs_of(spark, texts), identify).collect()
    groups = {}
    for i, t in enumerate(texts):
        groups.setdefault("".join((t or "").split()), []).append(i)
    for body, members in groups.items():
        keep = min(members, key=lambda i: (-len(texts[i] or ""), i))
        for r in (r for r in rows if r.doc_id in members):
            assert (r.keep_id, r.group_size, r.kept) == (keep, len(members), r.doc_id == keep)
            assert r.text_sha256 == hashlib.sha256(body.encode()).hexdigest()
    assert len(rows) == len(texts)


def test_nearest_vectors(spark):
    random = np.random.default_rng(3)
    vectors = random.normal(size=(600, 16))
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    rows += [(600, None), (601, [0.0] * 16), (602, [float("nan")] * 16), (603, [None] * 16), (604, [1.0]), (605, rows[5][1])]
    table = vector_search.usable(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), "vec_id", "embedding")
    found = vector_search.nearest(table, table.where("id % 20 = 0"), 10).collect()
    all_vectors = np.vstack([vectors, vectors[5]])
    ids, hits = [*range(600), 605], 0
    for query in range(0, 600, 20):
        score = (all_vectors * vectors[query]).sum(axis=1)
        best = sorted((-s, i) for s, i in zip(score, ids) if i != query)[:10]
        own = sorted((r for r in found if r.query_id == query), key=lambda r: r.rank)
        assert [r.rank for r in own] == list(range(1, 11)) and query not in {r.vec_id for r in own}
        hits += len({i for _, i in best} & {r.vec_id for r in own})
    assert hits >= 0.9 * 300
    assert vector_search.nearest(table.limit(0), table.limit(0), 10).count() == 0


def test_probing_finds_every_code_in_the_radius():
    codes = np.random.default_rng(4).integers(0, 1 << 63, (5000, 4), dtype=np.uint64)
    codes[:50] = codes[0] ^ (np.uint64(1) << np.arange(50, dtype=np.uint64))[:, None]
    index = vector_search.PartIndex(codes, 12)
    assert index.probed
    assert index.within(codes[7]).tolist() == np.flatnonzero(vector_search._distances(codes[7], codes) <= 12).tolist()


def test_mix_meets_targets(spark):
    texts = [prose(i, 50 + i) for i in range(300)] + [None, ""]
    sources = [("a", "b", "c", None)[min(i % 7, 3)] for i in range(302)]
    docs = docs_of(spark, texts, sources)
    rows = mixing.mix(docs).collect()
    total = sum(r["size"] for r in rows)
    by_target = {r.target: [x for x in rows if x.target == r.target] for r in rows}
    assert sum(by_target) == pytest.approx(1.5 * total)
    for target, own in by_target.items():
        assert sum(r.taken for r in own) == pytest.approx(target, abs=2 * mixing.BLOCK_WORDS)
    assert all(r.taken <= 2 * r["size"] for r in rows) and len(rows) == 302
    assert sorted(map(str, mixing.mix(docs).collect())) == sorted(map(str, rows))
    mixed = mixing.mixed_texts(docs)
    assert mixed.columns == docs.columns
    assert sum(len((r.text or "").split()) for r in mixed.collect()) == sum(r.taken for r in rows)


def test_repeated_ids_are_not_multiplied_by_the_mix(spark):
    rows = [(i // 4 if i < 40 else None, prose(i, 60), "a") for i in range(60)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").withColumn(corpus_pipeline.ROW, F.monotonically_increasing_id())
    mixed = corpus_pipeline.mix_sources(spark, docs, "").collect()
    assert sum(len(r.text.split()) for r in mixed) == pytest.approx(1.5 * 60 * 60, abs=2 * mixing.BLOCK_WORDS)


def test_apportionment_matches_ranked_quotients(spark):
    claims = [5.0, 3.0, 1.0, 0.0, 53.0, 24.0, 24.0]
    for seats in (0, 1, 7, 50):
        table = spark.createDataFrame([(0, i, c, seats) for i, c in enumerate(claims)], "g int, row_id int, claim double, seats long")
        quotients = sorted((-c / (2 * k + 1), i, k) for i, c in enumerate(claims) for k in range(60) if c)[:seats]
        expected = Counter(i for _, i, _ in quotients)
        got = {r.row_id: r.quota for r in mixing.apportion(table, ["g"], "claim", "seats").collect()}
        assert got == {i: expected[i] for i in range(len(claims))}


def test_archive_round_trip(spark, monkeypatch):
    monkeypatch.setattr(web_archive, "BLOCK_CAPTURES", 3)
    html = ["<p>a</p>", "<p>é</p>", "<p>a</p>", None, "", "\r\n\r\n", *[f"page {i}" for i in range(20)]]
    urls = ["http://a.example.org/x", None, "HTTPS://u@B.example.org:80/?q#f", "no url", *["http://a.example.org/x"] * 22]
    pages = spark.createDataFrame(list(zip(range(26), urls, html)), "page_id long, url string, html string")
    folder, index = web_archive.archive(pages)
    rows = {r.page_id: r for r in web_archive.read_captures(pages, folder, index).collect()}
    assert len(rows) == 26
    for i, text in enumerate(html):
        body = (text or "").encode()
        last = max(k for k, t in enumerate(html) if (t or "") == (text or ""))
        assert rows[i].payload_bytes == len(body) and rows[i].record_type == ("response" if last == i else "revisit")
        assert rows[i].refers_to == (None if last == i else last)
        assert rows[i].payload == (body if last == i else None)
    missing = spark.createDataFrame([("http://nowhere.example/", 99)], "url string, page_id long")
    assert web_archive.read_captures(missing, folder, index).count() == 0
    keys = [r[0] for r in pages.orderBy("page_id").limit(3).select(web_archive.url_key(F.col("url"))).collect()]
    assert keys == ["org,example,a)/x", "", "org,example,b:80)/?q"]


def test_archive_keeps_repeated_and_unnumbered_pages(spark, monkeypatch):
    monkeypatch.setattr(web_archive, "BLOCK_CAPTURES", 2)
    rows = [(7, "http://a.example/", "x")] * 5 + [(7, "http://a.example/", "y"), (9, None, "x"), (None, None, "x"), (None, "u", None)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    folder, index = web_archive.archive(pages)
    read = web_archive.read_captures(pages, folder, index)
    got = Counter((r.page_id, r.refers_to, r.payload and bytes(r.payload)) for r in read.collect())
    assert got == {(7, 9, None): 5, (7, None, b"y"): 1, (9, None, b"x"): 1, (None, None, b"x"): 1, (None, None, b""): 1}


def test_near_copies(spark):
    base = prose(5, 300, 5000).split()
    near = [*base[:100], "new", *base[101:]]
    texts = [" ".join(base), " ".join(near), " ".join(base).upper(), prose(6, 300, 5000), None, "", "one two", "One  two", "two one"]
    rows = {r.doc_id: r for r in near_dedup.near_copies(docs_of(spark, texts)).collect()}
    assert [rows[i].keep_id for i in range(9)] == [0, 0, 0, 3, 4, 4, 6, 6, 8]
    assert rows[0].group_size == 3 and rows[0].kept and not rows[1].kept
    assert near_dedup.near_copies(docs_of(spark, texts).limit(0)).count() == 0


def test_a_large_group_keeps_its_near_copies(spark):
    """A third of the texts are one text with another end each, of a plain similarity of 0.85."""
    base = [f"w{i}" for i in range(300)]
    texts = [" ".join([*base[:276], *(f"{k}x{i}" for i in range(24))]) for k in range(60)]
    texts += [prose(100 + k, 100, 100000) + f" {k}" for k in range(120)]
    rows = near_dedup.near_copies(docs_of(spark, texts)).collect()
    assert {r.keep_id for r in rows if r.doc_id < 60} == {0}


def test_copies_do_not_make_shingles_common(spark):
    texts = [prose(k, 50, 100000) for k in range(20)]
    tables = [docs_of(spark, t).select(F.xxhash64("text").alias("id"), "text") for t in (texts, texts + [texts[0], texts[0].upper()] * 9)]
    once, copied = (near_dedup.rarity(t, near_dedup.run_dir(spark, "test")) for t in tables)
    assert (once == copied).all()


def test_null_and_repeated_ids_lose_no_text(spark):
    one, two = prose(11, 200, 5000), prose(12, 200, 5000)
    rows = [(None, one), (4, one), (3, one), (3, one), (None, two), (None, two), (3, "another text")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn(corpus_pipeline.ROW, F.monotonically_increasing_id())
    for find in (exact_dedup.find_copies, near_dedup.near_copies):
        found = find(docs).collect()
        assert len(found) == 7
        kept = sorted((r.group_size, str(r.doc_id), str(r.keep_id)) for r in found if r.kept)
        assert kept == [(1, "3", "3"), (2, "None", "None"), (4, "3", "3")]
    for stage in (corpus_pipeline.drop_exact_copies, corpus_pipeline.drop_near_copies):
        left = [(r.doc_id, r.text) for r in stage(spark, docs, "").collect()]
        assert sorted(left, key=str) == sorted([(3, one), (None, two), (3, "another text")], key=str)


@pytest.mark.parametrize("few", [1000, 4])
def test_texts_unlike_the_leader_keep_their_other_links(spark, monkeypatch, few):
    """Text 1 is like 0, the leader, and like 2, which is unlike the leader; 9 is like none."""
    monkeypatch.setattr(near_dedup, "FEW", few)
    base = [f"w{i}" for i in range(400)]
    texts = [" ".join([*(f"{k}x{i}" for i in range(n)), *base[n:]]) for k, n in enumerate([0, 40, 0, 10, 10, 10, 10, 10, 10, 300])]
    texts[2] = " ".join([*texts[1].split()[:360], *(f"y{i}" for i in range(40))])
    docs = spark.createDataFrame(list(enumerate(texts)), "id long, text string")
    rare = np.ones(near_dedup.SLOTS, np.float32)
    bags = [near_dedup._bag(t, rare) for t in texts]
    assert near_dedup._alike(bags[1], bags[2]) and near_dedup._alike(bags[0], bags[1]) and not near_dedup._alike(bags[0], bags[2])
    entries = docs.select(F.lit(7).cast("long").alias("bucket"), "id")
    links = near_dedup._links(entries, docs, rare, near_dedup.run_dir(spark, "test")).collect()
    group = list(range(10))
    for r in links:
        group = [group[r.id] if g == group[r.leader] else g for g in group]
    assert len(set(group[:9])) == 1 and group[9] == 9


def test_samples_agree_as_often_as_bags_overlap():
    random = np.random.default_rng(6)
    one = np.sort(random.integers(0, 1 << 63, 4000, dtype=np.uint64))
    two = np.sort(np.concatenate([one[:3600], random.integers(0, 1 << 63, 400, dtype=np.uint64)]))
    weight = np.full(4000, 5.0)
    agree = (near_dedup._sample(one, weight) == near_dedup._sample(two, weight)).mean()
    assert agree == pytest.approx(3600 / 4400, abs=0.2)


def test_language_of_held_out_text(spark, small_dir):
    docs = spark.read.parquet(os.path.join(small_dir, "documents.parquet"))
    langs = {r.doc_id: r.lang for r in docs.select("doc_id", "lang").collect()}
    rows = language_id.document_languages(spark, small_dir).collect()
    assert len(rows) == len(langs)
    held = [r for r in rows if zlib.crc32(str(r.doc_id).encode()) % 4 == 2]
    assert held == [r for r in rows if r.held_out]
    assert sum(r.lang_pred == langs[r.doc_id] for r in held) >= 0.98 * len(held)


def test_language_of_odd_texts(spark):
    rows = [("the and that this with", "en"), ("der und das ist mit", "de"), ("mixed", None)]
    model = language_id.learn(spark.createDataFrame(rows, "text string, lang string"))
    got = {r.doc_id: r for r in language_id.predict(docs_of(spark, [None, "", "12 !", "THAT the", "und das", "q"]), model).collect()}
    assert [got[i].lang_pred for i in range(5)] == ["und", "und", "und", "en", "de"] and got[5].lang_pred in ("en", "de")
    assert all(0 <= r.score <= 1 for r in got.values())
    nothing = language_id.learn(spark.createDataFrame([], "text string, lang string"))
    assert language_id.predict(docs_of(spark, ["abc"]), nothing).first().lang_pred == "und"


def test_languages_with_many_letters_are_accepted(spark):
    """Made-up texts of 3,000 Chinese letters, and of half as many beside Japanese kana."""
    random = np.random.default_rng(8)
    chinese = ["".join(chr(0x4E00 + k) for k in random.integers(0, 3000, 400)) for _ in range(300)]
    japanese = ["".join(chr(k) for k in np.where(random.random(400) < 0.5, random.integers(0x3041, 0x3090, 400), random.integers(0x4E00, 0x4E00 + 1500, 400))) for _ in range(300)]
    assert len({t[i : i + 3] for t in chinese for i in range(398)}) > 50_000
    rows = [*((t, "zh") for t in chinese), *((t, "ja") for t in japanese), ("the and that this with", "en")]
    docs = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], "doc_id long, text string, lang string")
    model = language_id.learn(docs.where("doc_id % 4 > 0 OR lang = 'en'"))
    assert language_id.accepted(docs, model).count() == len(rows)
    got = language_id.predict(docs.where("doc_id < 600"), model).join(docs.select("doc_id", "lang"), "doc_id")
    assert got.where("lang = lang_pred").count() == 600


def test_texts_that_share_a_bucket_are_all_set_aside(spark):
    docs = spark.range(-500, 5000).selectExpr("id", "string(id) AS text")
    entries = spark.range(-500, 5000, 7).selectExpr("id % 3 AS bucket", "id")
    kept = near_dedup._among(docs, entries.union(entries))
    assert sorted(r.id for r in kept.collect()) == list(range(-500, 5000, 7))
