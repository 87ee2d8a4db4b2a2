"""Exact and near duplicates and repeated passages against plain Python on small made-up texts."""

from __future__ import annotations

import random

import pyarrow as pa

from farebox.llm.exact_duplicates import drop_exact_duplicates, exact_duplicates
from farebox.llm.near_duplicates import drop_near_duplicates, near_duplicates
from farebox.llm.repeated_lines import remove_repeated_lines
from farebox.llm.shingles import shingles, word_hashes

LONG = " ".join(f"w{i % 97}x{i}" for i in range(30_000))


def _sets(text, size):
    words = [w for w in "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").replace("\t", " ").replace("\n", " ").split(" ") if w]
    if not words:
        return set()
    return {tuple(words)} if len(words) < size else {tuple(words[i:i + size]) for i in range(len(words) - size + 1)}


def _components(rows, size):
    sets = {i: _sets(t, size) for i, t in rows}
    label = {i: i for i in sets}
    moved = True
    while moved:
        moved = False
        for a in sets:
            for b in sets:
                both = len(sets[a] & sets[b])
                if both and 100 * both >= 80 * len(sets[a] | sets[b]) and label[a] < label[b]:
                    label[b], moved = label[a], True
    return label, {i: len(s) for i, s in sets.items()}


def _variants(rng, count):
    """Texts in families: copies with some words replaced, and texts that share one passage."""
    word = lambda: "".join(rng.choice("abcdefghij") for _ in range(5))
    passage, rows = " ".join(word() for _ in range(40)), []
    while len(rows) < count:
        base = [word() for _ in range(rng.randint(30, 150))]
        for _ in range(rng.choice([1, 1, 2, 12])):
            own = [word() if rng.random() < 0.02 else w for w in base]
            rows.append((len(rows), " ".join(own) + (" " + passage if rng.random() < 0.3 else "")))
    return rows


def test_shingles_ignore_case_and_white_space():
    one, two, short, none = (shingles(w, 4) for w in word_hashes(pa.array(["A b\tC  d e", "\na B c d\x0be ", "a b", None])))
    assert one.tolist() == two.tolist() and len(one) == 2 and len(short) == 1 and len(none) == 0


def test_near_duplicates_equal_brute_force(documents):
    rows = _variants(random.Random(3), 260) + [(900, None), (901, ""), (902, " \n"), (903, "two Words"), (904, "two words"),
                                               (905, LONG), (906, LONG + " more")]
    label, sizes = _components(rows, 4)
    got = {r.doc_id: r for r in near_duplicates(documents(rows), words=4).collect()}
    assert {i: r.component_id for i, r in got.items()} == label
    assert {i: r.n_shingles for i, r in got.items()} == sizes
    assert all(r.kept == (r.component_id == i) for i, r in got.items())


def test_near_duplicates_without_ids_or_rows(documents):
    docs = documents([(None, "a b c d e f"), (5, "a b c d e f"), (5, "a b c d e f"), (6, "A b c d e f")])
    assert sorted((r.doc_id or 0, r.component_id or 0, r.kept) for r in near_duplicates(docs).collect()) == [
        (0, 0, True), (5, 5, True), (5, 5, True), (6, 5, False)]
    assert near_duplicates(documents([])).count() == 0
    kept = drop_near_duplicates(docs)
    assert kept.columns == docs.columns and sorted(r.doc_id or 0 for r in kept.collect()) == [0, 5, 5]


def test_exact_duplicates(documents):
    same = "x" * 64 + " tail"
    rows = [(4, same), (2, same.replace(" ", "\n\t")), (3, same + "!"), (9, None), (8, ""), (7, " "), (6, LONG), (1, LONG), (5, LONG + "x"),
            (None, "lonely"), (10, "é"), (11, "e")]
    got = {r.doc_id: (r.keep_id, r.group_size, r.kept) for r in exact_duplicates(documents(rows)).collect()}
    assert got == {4: (2, 2, False), 2: (2, 2, True), 3: (3, 1, True), 9: (8, 2, False), 8: (8, 2, True), 7: (7, 1, True),
                   6: (1, 2, False), 1: (1, 2, True), 5: (5, 1, True), None: (None, 1, True), 10: (10, 1, True), 11: (11, 1, True)}
    assert exact_duplicates(documents([])).count() == 0


def test_one_row_of_each_text_stays(documents):
    docs = documents([(2, "a"), (1, "a"), (1, "a"), (None, "b"), (None, "b"), (3, "c")])
    kept = drop_exact_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id or 0, r.text) for r in kept.collect()) == [(0, "b"), (1, "a"), (3, "c")]


def test_later_passages_go(documents):
    passage = "one\ntwo\n\nthree\nfour"
    docs = documents([(1, f"begin\n{passage}\nend"), (2, f"{passage}\nown"), (3, "one\ntwo"), (4, "r\nr\nr\nr\nr"), (5, None), (None, passage)])
    got = {r.doc_id: (r.text, r.removed_lines) for r in remove_repeated_lines(docs).collect()}
    assert got[1] == (f"begin\n{passage}\nend", []) and got[2] == ("\nown", [0, 1, 2, 3])
    assert got[3] == ("one\ntwo", []) and got[4] == ("r\nr\nr", [3, 4]) and got[5] == (None, []) and got[None] == (passage, [])


def test_rows_that_share_only_an_id_keep_their_own_lines(documents):
    docs = documents([(1, "one\ntwo\nthree"), (2, "alpha\nbeta\ngamma\ndelta"), (2, "one\ntwo\nthree\nfour"), (2, "one\ntwo\nthree\nfour")])
    assert sorted(r.text for r in remove_repeated_lines(docs).collect()) == ["alpha\nbeta\ngamma\ndelta", "four", "four", "one\ntwo\nthree"]
    same = documents([(2, "a\nb\nc\nx"), (2, "y\na\nb\nc")])
    assert sorted(len(r.text) for r in remove_repeated_lines(same).collect()) == [1, 7]
    assert remove_repeated_lines(documents([])).collect() == []


def test_long_passages_go_wherever_they_begin_and_end(documents):
    rng = random.Random(12)
    words = lambda n: ["".join(rng.choices("abcdefghij", k=6)) for _ in range(n)]
    rows, passages = [], []
    for i in range(0, 60, 2):
        passage, short = words(51 + i), words(31)
        passages.append((passage, short))
        rows.append((i, " ".join(words(9) + passage + words(20) + short)))
        rows.append((i + 1, " ".join(words(30) + passage[:40]) + "\n" + " ".join(passage[40:] + words(7) + short + words(5))))
    got = {r.doc_id: r.text for r in remove_repeated_lines(documents(rows)).collect()}
    for (first, text), (later, other), (passage, short) in zip(rows[::2], rows[1::2], passages):
        assert got[first] == text
        left = got[later].split()
        assert len(set(left) & set(passage)) <= 36 and [w for w in other.split() if w not in passage] == [w for w in left if w not in passage]
        assert " ".join(short) in got[later]
