"""Spelling variants, SimHash groups and the prefix trie against plain Python on small made-up input."""

from __future__ import annotations

import hashlib
import random
from collections import Counter

import numpy as np
import pytest
import xxhash

from farebox.llm import simhash
from farebox.llm.prefix_trie import prefix_trie
from farebox.llm.simhash import simhash_duplicates
from farebox.llm.spelling import near_words, spelling_variants, word_occurrences

LETTERS = "abéß"


def _one_edit(a: str, b: str) -> bool:
    if abs(len(a) - len(b)) > 1 or a == b:
        return False
    start = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
    rest = (a[start + (len(a) >= len(b)):], b[start + (len(b) >= len(a)):])
    return rest[0] == rest[1]


def test_words_keep_accents_and_lose_only_ascii_capitals(documents):
    docs = documents([(1, "Élevage ÉLEVAGE, short mixedUPword-secondword"), (2, None), (3, ""), (None, "nullidword")])
    found = [tuple(r) for r in word_occurrences(docs).collect()]
    assert sorted(found, key=str) == sorted([(1, "Élevage"), (1, "Élevage".replace("levage", "levage")), (1, "mixedupword"),
                                             (1, "secondword"), (None, "nullidword")], key=str)


@pytest.mark.parametrize("symbols", [1, 2, 12])
def test_near_words_equal_brute_force(spark, symbols):
    rng = random.Random(5)
    words = sorted({"".join(rng.choices(LETTERS, k=rng.randint(1, 6))) for _ in range(250)} | {"a" * 70_000, "a" * 69_999})
    vocabulary = spark.createDataFrame([(w, i) for i, w in enumerate(words)], "word string, n long")
    got = sorted((r.word, r.other) for r in near_words(vocabulary, symbols).collect())
    assert got == sorted((a, b) for a in words for b in words if _one_edit(a, b))


def test_forms_and_roots(spark):
    rng = random.Random(6)
    stem = "abcdefgh"
    counts = {stem: 3000, stem + "x": 200, stem + "xy": 14, "abcdefg": 300, "bbcdefgh": 300, "zzzzzzzz": 5, "once" * 2: 1, "short": 50}
    counts |= {stem[:i] + rng.choice("pqr") + stem[i:]: rng.randint(2, 400) for i in range(8)}
    rows = [(w,) for w, n in counts.items() for _ in range(n)] + [(None,)]
    got = {r.word: tuple(r)[1:] for r in spelling_variants(spark.createDataFrame(rows, "word string").repartition(5)).collect()}
    vocabulary = {w: n for w, n in counts.items() if n >= 2 and len(w) >= 7}
    forms, want = {}, {}
    for w, n in vocabulary.items():
        near = sorted((-m, v) for v, m in vocabulary.items() if _one_edit(w, v))
        forms[w] = near[0][1] if near and -near[0][0] >= 10 * n else None
        want[w] = [len(near), vocabulary.get(forms[w])]
    for w in vocabulary:
        root = w
        while forms[root]:
            root = forms[root]
        want[w] = (forms[w], root, vocabulary[w], *want[w])
    assert got == want
    assert got[stem + "xy"][:2] == (stem + "x", stem)


def test_no_words_no_variants(spark):
    assert spelling_variants(spark.createDataFrame([], "word string")).collect() == []


def _print(text: str | None) -> int:
    words = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "").split(" ")
    words = [w for w in words if w]
    runs = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(r.encode(), 42) for r in runs]
    return sum(1 << bit for bit in range(64) if sum(h >> bit & 1 for h in hashes) * 2 > len(hashes))


def _groups(prints: dict) -> dict:
    left, group = set(prints), {}
    for first in sorted(prints):
        if first in left:
            todo = [first]
            left.discard(first)
            while todo:
                a = todo.pop()
                group[a] = first
                near = {b for b in left if (prints[a] ^ prints[b]).bit_count() <= 3}
                left -= near
                todo.extend(near)
    return group


def test_fingerprints_and_groups_of_texts(documents):
    rng = random.Random(7)
    words = [f"wört{i}" for i in range(300)]
    long = [rng.choice(words) for _ in range(30_000)]
    rows = [(0, None), (1, ""), (2, "  "), (3, "One"), (4, "one"), (5, "one two"), (6, " ".join(long))]
    for i in range(7, 60):
        text = list(long[i % 5 * 100:i % 5 * 100 + 400])
        text[rng.randrange(400)] = "changed"
        rows.append((i, " ".join(text)))
    got = {r.doc_id: (int(r.fingerprint, 16), r.component_id) for r in simhash_duplicates(documents(rows)).collect()}
    prints = {i: _print(t) for i, t in rows}
    group = _groups(prints)
    assert got == {i: (prints[i], group[i]) for i in prints}
    assert len(set(group.values())) < len(rows)


def test_null_ids_and_no_rows(documents):
    rows = simhash_duplicates(documents([(None, "a b c"), (9, "a b c"), (9, "a b c"), (None, "other words here")])).collect()
    assert sorted((str(r.doc_id), str(r.component_id)) for r in rows) == [("9", "9"), ("9", "9"), ("None", "9"), ("None", "None")]
    assert simhash_duplicates(documents([])).collect() == []


def test_large_blocks_are_compared_tile_by_tile(spark, monkeypatch):
    monkeypatch.setattr(simhash, "_TILE", 16)
    rng = random.Random(8)
    centres = [rng.getrandbits(64) for _ in range(4)]
    prints = set()
    for _ in range(600):
        value = rng.choice(centres)
        for bit in rng.sample(range(64), rng.randint(0, 5)):
            value ^= 1 << bit
        prints.add(value)
    prints = sorted(prints)
    signed = np.array(prints, np.uint64).view(np.int64).tolist()
    links = simhash.near_prints(spark.createDataFrame([(p,) for p in signed], "print long")).collect()
    assert all(((a ^ b) & (2**64 - 1)).bit_count() <= 3 for a, b in links)
    want = _groups(dict(zip(signed, prints)))
    label = {p: p for p in signed}
    for _ in range(len(signed)):
        moved = False
        for a, b in links:
            low = min(label[a], label[b])
            moved |= label[a] != low or label[b] != low
            label[a] = label[b] = low
        if not moved:
            break
    assert label == want


def _trie(conversations: dict[int, list[tuple[str, str]]]) -> dict:
    members: dict[tuple, list[int]] = {}
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(conv)
    children = Counter(path[:-1] for path in members if path)
    out = {}
    for path, convs in members.items():
        below = [p for p in members if p[:len(path)] == path]
        ends = ",".join(map(str, sorted(c for c in convs if len(conversations[c]) == len(path))))
        out[min(convs), len(path)] = (
            min(members[path[:-1]]) if path else None, len(convs), children[path], sum(children[p] == 0 for p in below),
            sum((len(members[p]) - 1) * len(p[-1][1]) for p in below if p), hashlib.sha256(ends.encode()).hexdigest())
    return out


def test_trie_equals_brute_force(spark):
    """Made-up chat turns: random short conversations, one long one twice, and some without turns."""
    rng = random.Random(9)
    conversations = {i: [(rng.choice("ua"), rng.choice(["hi", "höllo", ""])) for _ in range(rng.randint(0, 5))] for i in range(120)}
    long = [("u", str(i)) for i in range(300)]
    conversations |= {200: long, 201: long, 202: long[:250] + [("a", "other")], 203: [("x", "alone"), ("y", "alone")]}
    rows = [(c, i or None, role or None, text or None, 5) for c, turns in conversations.items() for i, (role, text) in enumerate(turns)]
    rng.shuffle(rows)
    turns = spark.createDataFrame(rows + [(None, 1, "u", "no id", 5)], "conv_id long, turn long, role string, text string, depth long")
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    got = {(r.conv_id, r.depth): tuple(r)[2:] for r in prefix_trie(turns.repartition(7), ids).collect()}
    assert got == _trie(conversations)


def test_repeated_turns_and_no_turns(spark):
    schema = "conv_id long, turn long, role string, text string"
    same = spark.createDataFrame([(1, 0, "u", "a"), (1, 0, "u", "b"), (2, 0, "u", "b"), (2, 0, "u", "a")], schema)
    assert sorted((r.conv_id, r.depth, r.n_convs) for r in prefix_trie(same).collect()) == [(1, 0, 2), (1, 1, 2), (1, 2, 2)]
    assert prefix_trie(spark.createDataFrame([], schema)).collect() == []
