"""Token counts of sections, attributed by the offsets of the tokens.

A document is encoded once as a whole, as a model would read it, so counts of its sections add up to its
own.  Every token covers a range of bytes, and so does every section; both are ordered, so the interval
join is a binary search.  A token that crosses a boundary goes to one section by a stated rule: the one
where it starts (``start``), where it ends (``end``), or which holds most of it (``most``; the earlier one of
two equal parts).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.llm.tokens import read_vocabulary, token_ends, token_ids

RULES = ("start", "end", "most")


def attribute(ends: np.ndarray, bounds: np.ndarray, rule: str = "most") -> np.ndarray:
    """Tokens in each section; ``ends`` of the tokens and ``bounds`` of the sections, in bytes.

    Section i reaches from where section i - 1 ends to ``bounds[i]``; the last one ends with the text.
    """
    starts = np.concatenate(([0], ends[:-1])).astype(np.int64)[:len(ends)]
    first = np.searchsorted(bounds, starts, side="right")
    last = np.searchsorted(bounds, ends - 1, side="right")
    section = last if rule == "end" else first
    if rule == "most":
        section = first.copy()
        for i in np.flatnonzero(first != last):
            cuts = np.concatenate(([starts[i]], bounds[first[i]:last[i]], [ends[i]]))
            section[i] = first[i] + int(np.argmax(np.diff(cuts)))
    return np.bincount(section, minlength=len(bounds))


def _section_bounds(text: bytes, separator: bytes) -> np.ndarray:
    """Ends of the sections; a separator belongs to the section that it closes."""
    cuts, at = [], text.find(separator)
    while at >= 0:
        cuts.append(at + len(separator))
        at = text.find(separator, at + len(separator))
    if not cuts or cuts[-1] < len(text):
        cuts.append(len(text))
    return np.array(cuts, np.int64)


def section_tokens(docs: DataFrame, separator: str = "\n", rule: str = "most", vocabulary: str | None = None,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per section of each text: id, section (from 0), n_bytes and n_tokens.

    Null and empty texts have one section without tokens.  Repeated rows are counted each.
    """
    if rule not in RULES:
        raise ValueError(f"rule must be one of {RULES}")
    words, cut = read_vocabulary(vocabulary), separator.encode()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, len(batch), 1000):
                part = batch.slice(first, 1000)
                sizes, tokens = [], []
                for text in part.column(1).to_pylist():
                    bounds = _section_bounds((text or "").encode(), cut)
                    sizes.append(np.diff(bounds, prepend=0))
                    tokens.append(attribute(token_ends(words, token_ids(words, text)), bounds, rule))
                counts = np.array([len(s) for s in sizes])
                section = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0).take(pa.array(np.repeat(np.arange(len(part)), counts))), pa.array(section.astype(np.int32)),
                     pa.array(np.concatenate(sizes)), pa.array(np.concatenate(tokens).astype(np.int64))],
                    names=[id_col, "section", "n_bytes", "n_tokens"])

    return docs.select(F.col(id_col).cast("long").alias(id_col), F.col(text_col).cast("string").alias(text_col)).mapInArrow(
        run, f"{id_col} long, section int, n_bytes long, n_tokens long")


def field_tokens(rows: DataFrame, id_col: str, fields: list[str], joiner: str = "\n", rule: str = "most",
                 vocabulary: str | None = None) -> DataFrame:
    """One row per row and field: id, field and n_tokens, the fields encoded as one joined text.

    A joiner belongs to the field before it.  A null field is empty and has at most its joiner's tokens.
    """
    if rule not in RULES:
        raise ValueError(f"rule must be one of {RULES}")
    words, between = read_vocabulary(vocabulary), joiner.encode()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, names, counts = [], [], []
            for key, *texts in zip(*(column.to_pylist() for column in batch.columns)):
                texts = [t or "" for t in texts]
                lengths = [len(t.encode()) + len(between) for t in texts]
                lengths[-1] -= len(between)
                found = attribute(token_ends(words, token_ids(words, joiner.join(texts))), np.cumsum(lengths), rule)
                keys += [key] * len(fields)
                names += fields
                counts += found.tolist()
            yield pa.RecordBatch.from_arrays([pa.array(keys, pa.int64()), pa.array(names, pa.string()), pa.array(counts, pa.int64())],
                                             names=[id_col, "field", "n_tokens"])

    texts = [F.col(f).cast("string").alias(f) for f in fields]
    return rows.select(F.col(id_col).cast("long").alias(id_col), *texts).mapInArrow(run, f"{id_col} long, field string, n_tokens long")
