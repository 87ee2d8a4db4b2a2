"""Results over a whole tables folder, column by column, against plain computations on small made-up documents."""

from __future__ import annotations

import hashlib
import os
import random
import re
import string
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from farebox.llm import queries

LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def _texts():
    rng = random.Random(11)
    word = lambda: "".join(rng.choices("abcdeÉ漢", k=4))
    texts = [None, "", " \t\n", "one", "One  two\nthree", "one two three", "x <|endoftext|> y 🙂", "é é", "long " * 3000]
    for _ in range(25):
        base = [word() for _ in range(rng.randint(5, 60))]
        texts += [" ".join(base), "\n ".join(base), " ".join(base).upper(), " ".join([*base[:-1], word()]), " ".join(base[2:] + [word()])]
    return texts


@pytest.fixture(scope="module")
def tables(documents, spark, tmp_path_factory):
    """A tables folder, and its texts by document id."""
    folder, texts = str(tmp_path_factory.mktemp("tables")), dict(enumerate(_texts(), start=3))
    source = lambda i: None if i % 9 == 0 else ["a", "B", "é", "c"][i % 4]
    documents(list(texts.items()), source=source).repartition(4).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(i, int(i % 10 == 0)) for i in texts], "doc_id long, toxic int").write.parquet(f"{folder}/labels.parquet")
    return folder, texts, {i: source(i) for i in texts}


def _smallest_reachable(ids, linked):
    """For each id the smallest one reachable over links."""
    group = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            low = min(group[a], group[b])
            changed |= group[a] != low or group[b] != low
            group[a] = group[b] = low
    return group


def test_near_duplicate_groups(spark, tables):
    folder, texts, _ = tables
    sets = {}
    for i, text in texts.items():
        words = WORD.findall((text or "").translate(LOWER))
        sets[i] = {tuple(words[k:k + 4]) for k in range(max(len(words) - 3, 1))} if words else set()
    alike = [(a, b) for a in sets for b in sets if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    group = _smallest_reachable(sets, alike)
    rows = queries.near_duplicate_groups(spark, folder).select("doc_id", "n_shingles", "component_id", "kept").collect()
    assert sorted(map(tuple, rows)) == sorted((i, len(sets[i]), group[i], group[i] == i) for i in sets)


def test_exact_duplicate_groups(spark, tables):
    folder, texts, _ = tables
    same, plain = defaultdict(list), {i: re.sub(r"[\x20\x09-\x0D]+", " ", t or "") for i, t in texts.items()}
    for i, text in plain.items():
        same[text].append(i)
    rows = queries.exact_duplicate_groups(spark, folder).select("doc_id", "keep_id", "group_size", "kept", "text_sha256").collect()
    assert sorted(map(tuple, rows)) == sorted(
        (i, min(same[t]), len(same[t]), i == min(same[t]), hashlib.sha256(t.encode()).hexdigest()) for i, t in plain.items())


def test_shard_layout(spark, tables):
    folder, texts, _ = tables
    slots, seen = defaultdict(list), []
    for r in queries.shard_layout(spark, folder).collect():
        raw = (texts[r.doc_id] or "").encode()
        assert (r["size"], r.text_crc32, r.law, r.grown_shard) == (len(raw) + 16, zlib.crc32(raw), "rows", None)
        slots[r.shard].append(r.slot)
        seen.append(r.doc_id)
    assert sorted(seen) == sorted(texts) and set(slots) == set(range(40))
    assert all(sorted(own) == list(range(len(own))) for own in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1


def test_packed_sequences(spark, tables):
    folder, texts, _ = tables
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    pieces, places = defaultdict(list), defaultdict(list)
    for r in queries.packed_sequences(spark, folder).collect():
        pieces[r.doc_id].append((r.piece, r.start, r.length, r.ids_crc32))
        places[r.sequence_id].append((r.offset, r.length))
    assert set(pieces) == set(texts)
    for i, own in pieces.items():
        ids, at = [*tokenizer.encode(texts[i] or "", add_special_tokens=False).ids, 2], 0
        for place, (piece, start, length, crc) in enumerate(sorted(own)):
            assert (piece, start) == (place, at) and (length == 1024 or place == 0)
            assert crc == zlib.crc32(np.array(ids[at:at + length], "<u4").tobytes())
            at += length
        assert at == len(ids) and (len(ids) > 1024 or len(own) == 1)
    for own in places.values():
        ends = np.cumsum([length for _, length in sorted(own)]).tolist()
        assert [offset for offset, _ in sorted(own)] == [0, *ends[:-1]] and ends[-1] <= 1024


def test_source_mixture(spark, tables):
    folder, texts, source = tables
    size = {i: len(WORD.findall(t or "")) for i, t in texts.items()}
    names = sorted(set(source.values()), key=lambda s: (s is None, s or ""))
    total = {s: sum(size[i] for i in texts if source[i] == s) for s in names}
    weight, target, open_ = {s: (5, 2, 1)[k % 3] for k, s in enumerate(names)}, {}, set(names)
    while open_:
        left = 1.5 * sum(total.values()) - sum(target.values())
        share = {s: left * weight[s] / sum(weight[o] for o in open_) for s in open_}
        full = {s for s in open_ if share[s] > 2 * total[s]}
        target.update({s: 2.0 * total[s] for s in full} or share)
        open_ = open_ - full if full else set()
    taken, rows = defaultdict(int), queries.source_mixture(spark, folder).collect()
    for r in rows:
        own = source[r.doc_id]
        assert (r["size"], r.source_size) == (size[r.doc_id], total[own]) and r.target == pytest.approx(target[own])
        assert r.taken in (0, r["size"], 2 * r["size"])
        taken[own] += r.taken
    assert len(rows) == len(texts)
    largest = {s: max(size[i] for i in texts if source[i] == s) for s in names}
    assert all(abs(taken[s] - target[s]) <= largest[s] for s in names)
    again = queries.source_mixture(spark, folder).collect()
    assert sorted(map(tuple, again)) == sorted(map(tuple, rows))


def test_toxicity_scores(spark, tables):
    folder, texts, _ = tables
    rows = queries.toxicity_scores(spark, folder).collect()
    assert sorted((r.doc_id, r.held_out) for r in rows) == [(i, zlib.crc32(str(i).encode()) % 5 == 0) for i in sorted(texts)]
    assert all(0 <= r.score <= 1 and r.predicted == int(r.score >= 0.5) for r in rows)


def test_section_token_counts(spark, tables):
    folder, texts, _ = tables
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    counted = defaultdict(int)
    for r in queries.section_token_counts(spark, folder).collect():
        counted[r.doc_id] += r.n_tokens
    assert counted == {i: len(tokenizer.encode(t or "", add_special_tokens=False).ids) for i, t in texts.items()}
