"""Collocations against plain counting over small texts that the test makes up."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from learnlytics.llm import collocations

SCHEMA = "doc_id long, text string, lang string, n string, word string"


def plain(rows: list[tuple[str | None, str | None]], least: int, top: int) -> list[tuple]:
    counts, totals = defaultdict(Counter), Counter()
    for text, lang in rows:
        lang = "und" if lang is None else lang
        lowered = re.sub("[A-Z]+", lambda found: found[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            for size in range(1, 5):
                counts[lang].update(tuple(words[i:i + size]) for i in range(len(words) - size + 1))
    result = []
    for lang, count in counts.items():
        held = {phrase: a for phrase, a in count.items() if len(phrase) > 1 and a >= least}
        covered = {p[i:j] for p, a in held.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1)
                   if j - i < len(p) and 100 * a >= 80 * count[p[i:j]]}
        found = []
        for phrase, a in held.items():
            if phrase not in covered:
                score, cut = min((2_000_000 * a // (count[phrase[:k]] + count[phrase[k:]]), k) for k in range(1, len(phrase)))
                found.append((-score, -a, " ".join(phrase).encode(), count[phrase[:cut]], count[phrase[cut:]]))
        result += [(lang, rank, phrase.decode(), -a, l, r, totals[lang], -score)
                   for rank, (score, a, phrase, l, r) in enumerate(sorted(found)[:top], 1)]
    return sorted(result)


def made_up_rows() -> list[tuple[str | None, str | None]]:
    source = random.Random(3)
    phrases = ["New York", "new york city hall", "as well as", "é ü", "日本 語", "a", "b", "c\td", "x\x1cy", "of the"]
    texts = ["".join(source.choice(phrases) + source.choice([" ", " ", "  ", ". ", "\n", ","]) for _ in range(80))
             for _ in range(60)]
    return [*zip(texts, source.choices(["en", "de", None, "und", ""], k=60)), (None, "en"), ("", None), ("?!", "fr"),
            *[(texts[0], "en")] * 30, ("so far so good " * 5000, "es")]


@pytest.mark.parametrize("share_phrases", [1 << 25, 500])
def test_phrases_match_plain_counting(spark, monkeypatch, share_phrases):
    monkeypatch.setattr(collocations, "SHARE_PHRASES", share_phrases)
    rows = made_up_rows()
    docs = spark.createDataFrame([(i, text, lang, "n", "w") for i, (text, lang) in enumerate(rows)], SCHEMA).repartition(4)
    for top in (2000, 5):
        found = sorted(map(tuple, collocations.collocations(docs, least=20, top=top).collect()))
        assert found == plain(rows, 20, top) and len(found) >= 15
    assert collocations.collocations(docs.where("false")).count() == 0


def test_no_frequent_key_is_lost_by_merging():
    source = np.random.default_rng(5)
    keys = np.concatenate([np.repeat(np.arange(40), 100), source.integers(100, 1 << 31, 60_000)])
    source.shuffle(keys)
    summary = collocations.Summary(len(keys) // 100 + 1)
    for part in np.array_split(keys, 50):
        summary.add(*np.unique(part.astype(np.uint32), return_counts=True))
        summary.merge()
    found = summary.frequent(100)
    assert set(range(40)) <= set(found.tolist()) and len(found) <= summary.capacity


def test_scores_are_exact_beyond_64_bits():
    a, parts = np.array([3 * 10**14, 7, 10**13]), np.array([10**15 + 1, 21, 2 * 10**13])
    assert collocations.scores(a, parts).tolist() == [2_000_000 * x // y for x, y in zip(a.tolist(), parts.tolist())]
