"""Corpus operators against brute force on small texts that the tests make up."""

from __future__ import annotations

import math
import os
import random
import zlib

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from learnlytics.llm import (bm25_search, language_id, line_dedup, ngram_model, packing, pieces, quality,
                             simhash, suffix_dedup, url_reputation)

SCHEMA = "doc_id long, text string, lang string, sequence_id long, fingerprint string, doc string"
VOCABULARY = [a + b for a in ("lo", "mi", "ta", "re", "su") for b in ("ran", "del", "fix", "gom", "pet", "a")]


def prose(seed: int, words: int) -> str:
    source = random.Random(seed)
    return "".join(source.choice(VOCABULARY) + source.choice((" ", " ", " ", ".\n")) for _ in range(words)).strip()


def texts() -> list[str | None]:
    base = [prose(seed, 60 + 9 * seed) for seed in range(12)]
    return [None, "", " \n\t ", "a", "é日本 " * 40, base[0], base[0], base[1] + " " + base[2][:450], base[2],
            "x" * 900, *base[3:], prose(99, 6000)]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, text, "en" if i % 2 else None, 1, "f", "d") for i, text in enumerate(texts())]
    return spark.createDataFrame([*rows, rows[7]], SCHEMA).repartition(3).checkpoint()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_packing_keeps_every_id_once(docs, empty):
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_file(packing.default_tokenizer())
    rows = packing.pack_documents(docs.where("doc_id != 7"), packing.default_tokenizer(), sequence_tokens=256).collect()
    for i, text in enumerate(texts()):
        if i != 7:
            found = sorted((r for r in rows if r.doc_id == i), key=lambda r: r.start)
            ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
            assert [x for r in found for x in r.ids] == ids
            assert all(r.ids_crc32 == zlib.crc32(np.array(r.ids, "<u4")) and r.doc_tokens == len(ids) for r in found)
    for sequence in {r.sequence_id for r in rows}:
        parts = sorted((r.offset, r.length) for r in rows if r.sequence_id == sequence)
        assert [o for o, _ in parts] == [sum(n for _, n in parts[:i]) for i in range(len(parts))]
        assert sum(n for _, n in parts) <= 256
    assert packing.pack_documents(empty, packing.default_tokenizer()).count() == 0


def test_first_fit_decreasing_takes_the_first_bin_with_room():
    lengths = np.array([random.Random(i).randint(1, 100) for i in range(300)])
    bins, _ = packing.first_fit_decreasing(lengths, 100)
    room, expected = [100] * 300, {}
    for item in np.argsort(-lengths, kind="stable"):
        expected[item] = next(b for b, r in enumerate(room) if r >= lengths[item])
        room[expected[item]] -= lengths[item]
    assert [expected[i] for i in range(300)] == bins.tolist()


def test_later_line_windows_go(spark, docs, empty):
    rows = [(1, "a\nb\nc\nd"), (2, "x\n a\n\nb \nc\ny"), (3, "a\nb"), (4, None), (5, "a\nb\nc"), (6, "q\nq\nq\nq")]
    found = line_dedup.remove_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string"))
    got = {r.doc.doc_id: (r.doc.text, r.n_removed) for r in found.collect()}
    assert got == {1: ("a\nb\nc\nd", 0), 2: ("x\n\ny", 3), 3: ("a\nb", 0), 4: (None, 0), 5: ("", 3), 6: ("q", 3)}
    assert line_dedup.remove_repeated_lines(docs).count() == docs.count()
    assert line_dedup.remove_repeated_lines(empty).count() == 0


def test_fingerprint_is_the_majority_of_shingle_hashes():
    found = "the Cat sat on the mat the cat sat on".lower().split()
    hashes = [xxhash.xxh64_intdigest(" ".join(found[i:i + 3]), 42) for i in range(len(found) - 2)]
    expected = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    assert simhash.fingerprint(b"the Cat sat\ton the mat the cat  sat on") % (1 << 64) == expected
    assert simhash.fingerprint(b" \n") == 0


@pytest.mark.parametrize("crowded", [0, 4, 1000])
def test_near_links_connect_what_brute_force_does(spark, crowded):
    source = random.Random(5)
    prints = {source.getrandbits(64) for _ in range(40)}
    for start in list(prints)[:15]:
        for _ in range(12):
            start ^= (1 << source.randrange(64)) | (1 << source.randrange(64))
            prints.add(start)
    prints = [p - (1 << 64) if p >> 63 else p for p in prints]

    def groups(links):
        parent = {p: p for p in prints}

        def root(x):
            while parent[x] != x:
                x = parent[x]
            return x
        for a, b in links:
            parent[root(a)] = root(b)
        return {p: min(q for q in prints if root(q) == root(p)) for p in prints}
    near = [(a, b) for a in prints for b in prints if a < b and ((a ^ b) % (1 << 64)).bit_count() <= 2]
    found = simhash.near_links(spark.createDataFrame([(p,) for p in prints], "fingerprint long"), crowded=crowded)
    links = [(r.a, r.b) for r in found.collect()]
    assert set(links) <= {*near, *((b, a) for a, b in near)}
    assert groups(links) == groups(near)


def test_near_duplicates_of_odd_rows(docs, empty):
    got = {r.doc_id: r.component_id for r in simhash.near_duplicates(docs).collect()}
    assert (got[0], got[1], got[2], got[5], got[6]) == (0, 0, 0, 5, 5)
    kept = simhash.keep_one_of_each(docs)
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == sorted(set(got.values()))
    assert simhash.near_duplicates(empty).count() == 0


def test_repeated_passages_match_brute_force(docs, empty):
    rows = [(text or "").encode() for text in texts()]
    rows.append(rows[7])
    places: dict[bytes, int] = {}
    for row in rows:
        for i in range(len(row) - 399):
            places[row[i:i + 400]] = places.get(row[i:i + 400], 0) + 1
    expected = {}
    for i, row in enumerate(rows[:-1]):
        gone = set()
        for at in range(len(row) - 399):
            if places[row[at:at + 400]] > 1:
                gone.update(range(at, at + 400))
        spans = sum(1 for at in gone if at - 1 not in gone)
        expected[i] = (bytes(b for at, b in enumerate(row) if at not in gone), len(gone), spans)
    got = suffix_dedup.remove_repeated_passages(docs).collect()
    assert len(got) == len(rows)
    assert all((bytes(r.kept), r.n_removed, r.n_spans) == expected[r.doc.doc_id] for r in got)
    assert suffix_dedup.remove_repeated_passages(empty).count() == 0


def test_passages_are_hashed_once(spark, docs, monkeypatch):
    hashed, hash_runs = spark.sparkContext.accumulator(0), suffix_dedup.window_runs

    def counted(text, length):
        hashed.add(1)
        return hash_runs(text, length)

    monkeypatch.setattr(suffix_dedup, "window_runs", counted)
    suffix_dedup.remove_repeated_passages(docs).collect()
    assert hashed.value == docs.count()


def test_model_is_a_probability_distribution_and_prefers_its_corpus(spark, docs, empty):
    model = ngram_model.train(docs.select("text"), order=3)
    after = np.arange(256) | (int.from_bytes(b"lo", "big") << 8)
    probability = np.full(256, 1 / 256)
    for size in (1, 2, 3):
        part = after & ((1 << 8 * size) - 1)
        share = model.grams.values(part | (size << 56), "share")[1]
        rest = model.contexts.values((part >> 8) | (size << 56), "rest")[1]
        probability = share + rest * probability
    assert probability.sum() == pytest.approx(1)
    seen, noise = model.score([prose(3, 80).encode(), bytes(random.Random(1).choices(range(33, 120), k=400))])[0]
    assert seen / len(prose(3, 80)) > noise / 400
    assert ngram_model.train(empty.select("text")).score([b"ab"])[0][0] == pytest.approx(-3 * math.log10(256))


def test_quality_rules(docs, empty):
    assert quality.word_statistics("é a#\n a#\nb".encode()) == (4, 6, 2, 0, 0)
    assert quality.repeated_words([b"%d" % (i % 10) for i in range(20)]) == 20
    rows = {r.doc_id: r for r in quality.judge(docs).collect()}
    assert all(rows[i].base_failed and not rows[i].kept for i in (0, 1, 2, 3, 4))
    assert rows[12].kept
    assert quality.judge(empty).count() == 0


def test_noise_alone_in_its_language_is_rejected(spark):
    rows = [(i, prose(i, 200), "en") for i in range(60)]
    rows.append((100, prose(70, 200).replace(" ", "#$% "), "xx"))  # noise made up for this test
    rows.append((101, prose(71, 200), "yy"))
    kept = {r.doc_id for r in quality.judge(spark.createDataFrame(rows, "doc_id long, text string, lang string")).where("kept").collect()}
    assert 100 not in kept and 101 in kept and len(kept) > 55


def test_languages_are_told_apart(spark, empty):
    source = random.Random(2)
    syllables = {"aa": ("lo", "mi", "ta"), "bb": ("gru", "sch", "ein"), "cc": ("ção", "nh", "qu")}
    rows = [(i, " ".join("".join(source.choices(syllables[lang], k=3)) for _ in range(30)), lang)
            for i, lang in enumerate(["aa", "bb", "cc"] * 30)]
    rows += [(1000, None, "aa"), (1001, "12 !", "bb")]
    found = language_id.identify(spark.createDataFrame(rows, "doc_id long, text string, lang string"), F.col("doc_id") % 4 == 2)
    got = {r.doc_id: r for r in found.collect()}
    assert all(got[i].lang_pred == lang for i, _, lang in rows[:-2])
    assert {got[1000].lang_pred, got[1001].lang_pred} == {"und"}
    assert language_id.identify(empty, F.lit(False)).count() == 0


def test_copies_do_not_crowd_a_language_out_of_the_sample(spark):
    rows = [("same text", "aa")] * 3000 + [(prose(i, 9), "aa") for i in range(60)] + [(prose(i, 9), "bb") for i in range(7)]
    found = language_id.labelled_sample(spark.createDataFrame(rows, "text string, lang string"), 20).collect()
    languages = [row.lang for row in found]
    assert (languages.count("aa"), languages.count("bb")) == (20, 7)
    assert len({bytes(row.counts) for row in found if row.lang == "aa"}) == 20


def test_more_languages_than_every_split_can_tell_apart(spark, monkeypatch):
    monkeypatch.setattr(language_id, "BLOCK_ROWS", 50)
    source = random.Random(4)
    consonants = "bcdfghjklmnpqrstvwxz"
    syllables = [[source.choice(consonants) + vowel for vowel in "aeiou"] for _ in range(9)]
    rows = [(i, " ".join("".join(source.choices(syllables[i % 9], k=3)) for _ in range(40)), f"l{i % 9}") for i in range(360)]
    found = language_id.identify(spark.createDataFrame(rows, "doc_id long, text string, lang string"), F.col("doc_id") % 4 == 2)
    held_out = [row for row in found.collect() if row.held_out]
    assert len(held_out) == 90 and sum(row.lang_pred == f"l{row.doc_id % 9}" for row in held_out) >= 88


def test_left_out_errors_and_weights_match_separate_fits(monkeypatch):
    monkeypatch.setattr(language_id, "BUCKETS", 6)
    numbers = np.random.default_rng(1)
    counts, labels = numbers.integers(0, 9, (30, 6)).astype(float), ["a", "b", "c"] * 10
    coder = language_id.LanguageCoder(lambda: [(counts[:11], labels[:11]), (counts[11:], labels[11:])], ["c", "a", "b"])
    x, truth = language_id.features(counts), coder.code[["abc".index(label) for label in labels]]

    def fit(rows):
        return np.linalg.solve(x[rows].T @ x[rows] + language_id.RIDGE * 30 * np.eye(7), x[rows].T @ truth[rows])

    assert np.allclose(coder.weights, fit(np.arange(30)))
    wrong = np.mean([(x[i] @ fit(np.arange(30) != i)) * truth[i] <= 0 for i in range(30)], axis=0).clip(1e-3, 0.49)
    trust = np.log((1 - wrong) / wrong)
    assert np.allclose(coder.trust, trust / trust.sum())


def test_url_rules_and_reputation(spark):
    urls = [None, "no host", "HTTP://A.Example.ORG/es/x?q", "http://example.org/en/12", "http://org", "x://b.com/fr/1#t",
            *[f"http://bad{i % 3}.net/{i}" for i in range(60)], *[f"http://good{i % 3}.info/{i}" for i in range(60)]]
    pages = spark.createDataFrame([*enumerate(urls)], "page_id long, url string")
    outcomes = pages.where("page_id > 5").select("page_id", F.col("url").contains("bad").cast("int").alias("bad"))
    got = {r.page_id: r for r in url_reputation.judge_urls(pages, outcomes).collect()}
    assert [(got[i].host, got[i].path, got[i].rule) for i in range(6)] == [
        ("", "", None), ("", "", None), ("a.example.org", "/es/x", "example.org/es/"),
        ("example.org", "/en/12", "example.org/en/1"), ("org", "", None), ("b.com", "/fr/1", "com/fr/")]
    assert {got[i].verdict for i in range(6, 66)} == {"block"} and {got[i].verdict for i in range(66, 126)} == {"allow"}
    assert url_reputation.judge_urls(pages.limit(0), outcomes).count() == 0


def test_hosts_clearly_worse_than_the_rest_are_blocked(spark):
    """A third of the pages of one host is bad, against a fifteenth elsewhere. Its name with a
    port is a host without labels, which inherits from the domain."""
    rows = [(i, f"http://{'worse' if i % 4 == 0 else f'usual{i % 4}'}.net/{i}", int(i % 12 == 0 or i % 20 == 1)) for i in range(2400)]
    rows += [(3000, "http://worse.net:80/", None), (3001, "http://new.net/", None)]
    pages = spark.createDataFrame(rows, "page_id long, url string, bad int")
    got = url_reputation.judge_urls(pages, pages.select("page_id", "bad"), rules=()).select("host", "verdict", "bad_share").distinct().collect()
    assert {row.host for row in got if row.verdict == "block"} == {"worse.net", "worse.net:80"}
    assert all(row.bad_share < 0.5 for row in got)


def test_rules_match_a_search_through_all_of_them(spark):
    source = random.Random(5)
    names = ["a", "b.a", "c.b.a", "cb.a", "", "a.", "x.c.b.a", "b"]
    rules = [(source.choice(("allow", "block")), rule) for rule in
             sorted({f"{source.choice(names)}/{'xy'[:source.randrange(3)]}{i or ''}" for i in range(3) for _ in range(20)})]
    urls = [f"h://{host}/{path}" for host in names for path in ("", "x", "xy", "xy1", "x2", "y")]
    pages = spark.createDataFrame([*enumerate(urls)], "page_id long, url string")
    got = {row.page_id: row.rule for row in url_reputation.judge_urls(pages, pages.selectExpr("page_id", "0 bad"), rules).collect()}
    for i, url in enumerate(urls):
        host, slash, path = url[4:].partition("/")
        fits = [rule for _, rule in rules if (host == rule.partition("/")[0] or host.endswith("." + rule.partition("/")[0]))
                and (slash + path).startswith("/" + rule.partition("/")[2])]
        assert len(got[i] or "") == max(map(len, fits), default=0) and (got[i] is None or got[i] in fits)


def test_registered_domains(spark, tmp_path):
    (tmp_path / "suffixes.txt").write_text("// comment\ncom\nco.uk\n*.ck\na.b.jp\n\n")
    suffixes = url_reputation.read_suffixes(spark, str(tmp_path / "suffixes.txt"))
    assert suffixes == ["*.ck", "a.b.jp", "co.uk"]
    expected = {"x.y.com": ("y.com", "com"), "x.y.co.uk:80": ("y.co.uk", "co.uk"), "p.q.r.ck": ("q.r.ck", "r.ck"),
                "m.n.a.b.jp": ("n.a.b.jp", "a.b.jp"), "10.0.0.7": ("10.0.0.7", ""), "": ("", "")}
    hosts = spark.createDataFrame([(host,) for host in expected], "host string")
    got = hosts.select("host", *url_reputation.registered_domain(F.col("host"), suffixes)).collect()
    assert {row[0]: (row[1], row[2]) for row in got} == expected


def test_a_host_learns_from_the_documents_its_pages_hold(spark, tmp_path):
    pages = [(i, f"http://{'bad' if i < 30 else 'good'}.net/en/{1000 - i}{('', '.html', '/?page=2')[i % 3]}", "") for i in range(60)]
    labels = [(1000 - i, int(i >= 30), 0) for i in range(60)] + [(i, int(i < 30), 0) for i in range(60)]
    spark.createDataFrame(pages, "page_id long, url string, html string").write.parquet(f"{tmp_path}/pages.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    got = {(r.host, r.verdict) for r in url_reputation.run_url_filter(spark, str(tmp_path)).collect()}
    assert got == {("bad.net", "block"), ("good.net", "allow")}


def test_search_matches_brute_force(docs, empty):
    rows = [(text or "").encode().lower().split() for text in texts()]
    mean = sum(map(len, rows)) / len(rows)
    found = bm25_search.search(docs.dropDuplicates(["doc_id"]), docs.where("doc_id in (1, 8, 12)"), top=5).collect()
    for query in (1, 8, 12):
        scores = []
        for i, row in enumerate(rows):
            score = 0.0
            for term in rows[query]:
                df, n = sum(term in other for other in rows), row.count(term)
                score += math.log(1 + (len(rows) - df + 0.5) / (df + 0.5)) * n * 2.2 / (n + 1.2 * (0.25 + 0.75 * len(row) / mean))
            scores.append((-round(score, 6), i))
        expected = [(i, -s) for s, i in sorted(scores)[:5] if s < 0]
        got = [(r.doc_id, r.score) for r in sorted(found, key=lambda r: r.rank) if r.query_id == query]
        assert [s for _, s in got] == pytest.approx([s for _, s in expected], abs=1e-5)
    assert bm25_search.search(empty, empty).count() == 0


def test_pieces_match_the_library(docs, empty):
    import sentencepiece
    file = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=file)
    rows = pieces.encode_texts(docs, file).collect()
    assert all(r.restored and r.ids == library.encode(texts()[r.doc_id] or "") for r in rows)
    assert pieces.encode_texts(empty, file).count() == 0


def test_search_in_shards_without_the_words(spark):
    from learnlytics.llm.bm25_search import search
    docs = spark.createDataFrame([(1, "alpha"), (2, "beta")], "doc_id long, text string").repartitionByRange(2, "doc_id")
    assert {(r.query_id, r["rank"], r.doc_id) for r in search(docs, docs).collect()} == {(1, 1, 1), (2, 1, 2)}


def test_search_in_turns_matches_a_search_of_all_shards(spark, docs, monkeypatch):
    monkeypatch.setattr(bm25_search, "FIRST_SHARDS", 1)
    many = docs.where("doc_id != 7").repartition(12).checkpoint()
    turns = [tuple(r) for r in bm25_search.search(many, docs.where("doc_id != 7"), top=3).orderBy("query_id", "rank").collect()]
    monkeypatch.setattr(bm25_search, "FIRST_SHARDS", 100)
    whole = [tuple(r) for r in bm25_search.search(many, docs.where("doc_id != 7"), top=3).orderBy("query_id", "rank").collect()]
    assert [r[:3] for r in turns] == [r[:3] for r in whole] and len(whole) > 30


def test_common_and_rare_terms_are_scored_alike(spark, monkeypatch):
    source = random.Random(8)
    rows = [(i, " ".join(source.choices(VOCABULARY, k=30)) + f" only{i % 40}") for i in range(300)]
    docs = spark.createDataFrame([*rows, (300, rows[0][1])], "doc_id long, text string").repartition(2).checkpoint()

    def found(share: float, cells: int) -> list[tuple]:
        monkeypatch.setattr(bm25_search, "COMMON", share)
        monkeypatch.setattr(bm25_search, "SCORED_CELLS", cells)
        return [tuple(r) for r in bm25_search.search(docs, docs, top=4).orderBy("query_id", "rank").collect()]

    some, none = found(0.04, 1000), found(2.0, 1 << 19)
    assert some == none and len(some) == 301 * 4
    assert {r[2] for r in some if r[0] == 300 and r[1] <= 2} == {0, 300}


def test_queries_are_scored_together(monkeypatch):
    texts = [prose(seed, 40).encode() for seed in range(200)]
    rows, terms, counts, sizes = bm25_search.term_counts(texts)
    first = np.flatnonzero(np.diff(terms, prepend=terms[0] - 1))
    packed = {"terms": terms[first].astype("<i8"), "first": first.astype("<u4"), "docs": rows.astype("<u2"),
              "counts": counts.astype("<u4"), "sizes": sizes.astype("<u4")}
    row = {name: values.tobytes() for name, values in packed.items()} | {"doc_ids": list(range(200))}
    shard = bm25_search.Shard(row, sizes.mean())
    assert len(shard.dense) == (np.diff(np.append(first, len(terms))) >= 8).sum()
    order = np.argsort(rows, kind="stable")
    query, docs, scores = shard.search(rows[order], terms[order], np.ones(len(rows)), 1, np.zeros(200))
    best = np.lexsort((-scores, query))[np.unique(np.sort(query), return_index=True)[1]]
    assert docs[best].tolist() == list(range(200))
