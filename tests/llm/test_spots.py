"""Fingerprints from common words against a plain walk over the words of each text."""

from __future__ import annotations

import random
import re

from pyspark.sql import functions as F

from sensorlake.llm import spots

TEXTS = "doc_id long, text string, copy string, fingerprint string"
ANCHORS = sorted({word for words in spots.COMMON.values() for word in words.split()})


def plain_chains(text, rare):
    """The set of (anchor, following other words); ``rare`` holds the other words that are anchors too."""
    words = re.findall(r"[^\W_]+", (text or "").lower())
    others = [w for w in words if w not in ANCHORS and w not in rare]
    found, passed = set(), 0
    for word in words:
        if word not in ANCHORS and word not in rare:
            passed += 1
        elif passed + spots.CHAIN <= len(others):
            found.add((word, *others[passed:passed + spots.CHAIN]))
    if not found and words:
        found = {tuple(words[i:i + spots.CHAIN + 1]) for i in range(max(1, len(words) - spots.CHAIN))}
    return found or ({text} if text else set())


def plain_likeness(one, other):
    return len(one & other) / len(one | other) if one | other else 1.0


def made_texts(n=200):
    """Made-up prose, lists, edited copies and odd rows."""
    rng = random.Random(8)
    stems = [a + b for a in ("bra", "kol", "mün", "ñe", "tis") for b in ("", "lo", "ver", "gat", "9")]
    rows = []
    for i in range(n):
        words = [rng.choice(ANCHORS if rng.random() < (0.5 if i % 4 else 0.0) else stems) for _ in range(rng.randint(1, 80))]
        copy = words[:len(words) * 2 // 3] + [rng.choice(stems) for _ in range(len(words) // 3)]
        rows.append((i, rng.choice([" ", ", ", "\n| "]).join(words).title(), " ".join(copy), "x"))
    odd = [(None, None), ("", None), (None, "the"), ("?!", "?!"), ("?!", "!?"), ("the", "The!"), ("of the and to", "of the and to in"), ("ab " * 30_000, "ab")]
    return rows + [(n + i, *pair, "x") for i, pair in enumerate(odd)] + [(0, *odd[-2], "x")] * 2


def test_likeness_of_versions(spark):
    rows = made_texts()
    words = {w for _, *pair, _ in rows for text in pair for w in re.findall(r"[^\W_]+", (text or "").lower())}
    rare = {r.w for r in spark.createDataFrame([(w,) for w in words], "w string").where(F.pmod(F.hash("w"), F.lit(spots.RARE)) == 0).collect()}
    got = spots.compare_versions(spark.createDataFrame(rows, TEXTS), ["copy"]).collect()
    want = sorted((i, text or "", copy or "", len(plain_chains(text, rare)), plain_likeness(plain_chains(text, rare), plain_chains(copy, rare))) for i, text, copy, _ in rows)
    assert sorted((r.doc_id, r["text"] or "", r["copy"] or "", len(r.fingerprint), r.near_copy) for r in got) == want
    assert all(r.fingerprint == r.copy_fingerprint for r in got if r.text == r["copy"])


def test_lengths_rule_out_likeness(spark):
    pairs = spark.createDataFrame([([1, 2, 3, 4], [1, 2, 3]), ([1, 2, 3, 4], [1, 2]), ([], []), ([], [1])], "a array<int>, b array<int>")
    assert [r[0] for r in pairs.select(spots.likeness(F.col("a"), F.col("b"), 0.6)).collect()] == [0.75, 0.0, 1.0, 0.0]


def test_no_texts(spark):
    assert spots.compare_versions(spark.createDataFrame([], TEXTS), ["copy"]).collect() == []
