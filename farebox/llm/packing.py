"""Packing tokenised documents into training sequences by vector best fit.

A sequence has three capacities: tokens, documents, and attention cost (the sum of the squared piece
lengths).  Pieces are placed longest first, each into the sequence that is left fullest among those with
room under every capacity.  Tasks pack the documents of their own partition in blocks of bounded size;
pieces of sequences that are not yet full pass to the next block, up to half a block; beyond that the
fullest are closed with some room unused.  Token ids never cross the network for it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.llm.tokens import read_vocabulary, token_ids

#: Tokens that a task holds before it packs them.
_BLOCK_TOKENS = 4_000_000
#: Tokens in sequences that stay open for the next block.
_OPEN_TOKENS = _BLOCK_TOKENS // 2
#: Sequences at least this full are written out at once.
_FULL = 0.995
#: How much what is left of tokens, documents and attention cost counts when a sequence is chosen.
WEIGHTS = (1.0, 0.1, 0.1)


def best_fit(lengths: np.ndarray, capacity: tuple[int, int, int], rule: str = "norm",
             weights: tuple[float, float, float] = WEIGHTS) -> np.ndarray:
    """The bin of each piece, all capacities (tokens, documents, attention cost) kept.

    ``rule`` "norm" takes the bin whose weighted residual is smallest after the piece is in, "dot" the
    bin whose residual has the smallest weighted dot product with the piece's demand.  Ties go to the
    oldest bin.  A piece that no empty bin could hold is an error.
    """
    most = np.array(capacity, float)
    scale = np.array(weights) / most**2
    room = np.empty((3, len(lengths)))
    bins, used = np.empty(len(lengths), np.int64), 0
    for i in np.argsort(-lengths, kind="stable"):
        demand = np.array([lengths[i], 1.0, float(lengths[i]) ** 2])
        if (demand > most).any():
            raise ValueError(f"a piece of {lengths[i]} tokens exceeds a sequence's capacity")
        left = room[:, :used]
        fits = np.flatnonzero((left[0] >= demand[0]) & (left[1] >= 1) & (left[2] >= demand[2]))
        if len(fits):
            after = left[:, fits]
            score = scale @ (after - demand[:, None]) ** 2 if rule == "norm" else (scale * demand) @ after
            chosen = fits[np.argmin(score)]
        else:
            chosen, used = used, used + 1
            room[:, chosen] = most
        room[:, chosen] -= demand
        bins[i] = chosen
    return bins


def closed(filled: np.ndarray, length: int, most_open: int) -> np.ndarray:
    """Which sequences to write out: the full ones, and the fullest others until ``most_open`` tokens are left."""
    fullest = np.argsort(-filled, kind="stable")
    before = np.cumsum(filled[fullest]) - filled[fullest]
    out = filled >= _FULL * length
    out[fullest[before < filled.sum() - most_open]] = True
    return out


def pack_sequences(docs: DataFrame, length: int = 1024, end_id: int = 2, vocabulary: str | None = None,
                   most_documents: int | None = None, most_attention: int | None = None, rule: str = "norm",
                   weights: tuple[float, float, float] = WEIGHTS, id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """One row per piece: id, piece, start, length, ids, sequence_id and offset.

    A document is its token ids and ``end_id``.  Only a document longer than ``length`` is cut: all its
    pieces but the first have ``length`` tokens.  ``ids`` holds little-endian unsigned 32-bit numbers.
    Empty and null texts are one ``end_id``; repeated rows are packed as often as they come.  Without a
    limit on documents or attention cost, tokens alone bind.
    """
    words = read_vocabulary(vocabulary)
    capacity = (length, most_documents or length, most_attention or length * length)
    schema = f"{id_col} long, piece int, start long, length long, ids binary, sequence_id long, offset long"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbered = TaskContext.get().partitionId() << 40

        def emit(pieces: list[tuple], bins: np.ndarray) -> pa.RecordBatch:
            nonlocal numbered
            order = np.argsort(bins, kind="stable")
            sizes = np.array([len(pieces[i][3]) // 4 for i in order])
            bins = bins[order]
            new = np.concatenate(([True], bins[1:] != bins[:-1]))
            before = np.cumsum(sizes) - sizes
            number = np.cumsum(new) - 1
            out = pa.RecordBatch.from_arrays(
                [pa.array([pieces[i][0] for i in order], pa.int64()), pa.array([pieces[i][1] for i in order], pa.int32()),
                 pa.array([pieces[i][2] for i in order], pa.int64()), pa.array(sizes, pa.int64()),
                 pa.array([pieces[i][3] for i in order], pa.binary()), pa.array(numbered + number, pa.int64()),
                 pa.array(before - before[new][number], pa.int64())],
                names=[id_col, "piece", "start", "length", "ids", "sequence_id", "offset"])
            numbered += int(number[-1]) + 1
            return out

        def pack(pieces: list[tuple], last: bool) -> tuple[pa.RecordBatch, list[tuple]]:
            lengths = np.array([len(p[3]) // 4 for p in pieces])
            bins = best_fit(lengths, capacity, rule, weights)
            full = closed(np.bincount(bins, lengths), length, 0 if last else _OPEN_TOKENS)
            ready = np.flatnonzero(full[bins])
            rest = [pieces[i] for i in np.flatnonzero(~full[bins])]
            return emit([pieces[i] for i in ready], bins[ready]), rest

        waiting, held = [], 0
        for batch in batches:
            whole, held_whole = [], 0
            for key, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = np.append(token_ids(words, text.as_py()), np.uint32(end_id)).astype("<u4")
                first = len(ids) - (len(ids) - 1) // length * length
                cuts = [0, *range(first, len(ids) + 1, length)]
                for n, (a, b) in enumerate(zip(cuts, cuts[1:])):
                    piece = (key, n, a, ids[a:b].tobytes())
                    if b - a == length and length**2 <= capacity[2]:
                        whole.append(piece)
                        held_whole += length
                    else:
                        waiting.append(piece)
                        held += b - a
                if held_whole >= _BLOCK_TOKENS:
                    yield emit(whole, np.arange(len(whole)))
                    whole, held_whole = [], 0
                if held >= _BLOCK_TOKENS:
                    ready, waiting = pack(waiting, last=False)
                    held = sum(len(p[3]) // 4 for p in waiting)
                    yield ready
            if whole:
                yield emit(whole, np.arange(len(whole)))
        if waiting:
            yield pack(waiting, last=True)[0]

    return docs.select(F.col(id_col).cast("long").alias(id_col), F.col(text_col).cast("string").alias(text_col)).mapInArrow(run, schema)
