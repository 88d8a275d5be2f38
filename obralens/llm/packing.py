"""Pack tokenized documents into windows of a fixed length.

A document becomes its token ids and an end id. What is longer than a window is
first cut into full windows; the rest pieces go, longest first, into the open
window with the least room that still holds them (best-fit decreasing). A
segment tree over the room left finds that window.

Every task packs the documents it reads, so nothing is shuffled and no group
of documents can grow too large. A task leaves few windows with much room.
"""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from obralens.shipping import ship_by_value

PIECES = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"

#: Tokens packed at once, which bounds a task's memory.
POOL_TOKENS = 1 << 25

#: Words on which tokenizers differ that keep case or part words otherwise.
PROBES = ("Hello", "straße", "naïve,", "end.\")", "a-b", "--", "3.5", "don't", "x'")

#: Words whose ids a task remembers, about 200 MB.
KNOWN_WORDS = 1_000_000


class WordIds(dict):
    """Token ids (little-endian, 32 bits) of words between spaces, as the
    tokenizer gives them, remembered because words repeat. Only for tokenizers
    that never join what white space parts."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        super().__init__()
        self._tokenizer = Tokenizer.from_file(path)
        self._model, self._runs = self._tokenizer.model, {}
        # if the tokenizer agrees, plain words skip the normalizer: letters, or other marks than letters, digits and apostrophes
        self._plain = re.compile(r"([a-zß-öø-ÿ]+)([!-&(-/:-@\[-`{-~]*)")
        self._bytes = {b: chr(b) for b in [*range(33, 127), *range(161, 173), *range(174, 256)]}
        self._bytes |= {b: chr(256 + i) for i, b in enumerate(x for x in range(256) if x not in self._bytes)}

        if any(self[word] != self._ask(word) for word in PROBES):
            self._plain = None
        self.clear()

    def _ask(self, word: str) -> bytes:
        return np.array(self._tokenizer.encode(word, add_special_tokens=False).ids, "<u4").tobytes()

    def _run(self, run: str) -> bytes:
        if (ids := self._runs.get(run)) is None:
            if len(self._runs) >= KNOWN_WORDS:
                self._runs.clear()
            marks = run.encode().decode("latin-1").translate(self._bytes)
            ids = self._runs[run] = np.array([t.id for t in self._model.tokenize(marks)], "<u4").tobytes()
        return ids

    def __missing__(self, word: str) -> bytes:
        plain = self._plain.fullmatch(word.lower()) if self._plain and len(word) < 100 else None
        if plain:
            ids = self._run(plain[1]) + (self._run(plain[2]) if plain[2] else b"")
        else:
            ids = self._ask(word)
        if len(self) >= KNOWN_WORDS:
            self.clear()
        if len(word) < 100:
            self[word] = ids
        return ids

    def encode(self, text: str) -> bytes:
        return b"".join(map(self.__getitem__, text.replace("\n", " ").split(" ")))


class OpenWindows:
    """Open windows by room left, under a segment tree whose nodes count them."""

    def __init__(self, size: int):
        self._leaves = 1 << size.bit_length()
        self._count = [0] * (2 * self._leaves)
        self._windows: list[list[int]] = [[] for _ in range(size + 1)]

    def _add(self, room: int, change: int) -> None:
        node = self._leaves + room
        while node:
            self._count[node] += change
            node //= 2

    def put(self, window: int, room: int) -> None:
        self._windows[room].append(window)
        self._add(room, 1)

    def take(self, length: int) -> tuple[int, int] | None:
        """The tightest window with room for ``length`` and its room."""
        node, count = self._leaves + length, self._count
        if not count[node]:
            # up to the first subtree to the right that has a window, then down its left side
            while node > 1 and (node & 1 or not count[node + 1]):
                node //= 2
            if node <= 1:
                return None
            node += 1
            while node < self._leaves:
                node = 2 * node if count[2 * node] else 2 * node + 1
        room = node - self._leaves
        self._add(room, -1)
        return self._windows[room].pop(), room


def best_fit(pieces: list[tuple[int, int, int]], window: int) -> tuple[list[tuple[int, int]], int]:
    """Place pieces (length, doc_id, start), none longer than ``window``.
    Returns each one's window and offset, and the number of windows."""
    open_windows, used = OpenWindows(window), 0
    places: list[tuple[int, int]] = [(0, 0)] * len(pieces)
    for i in sorted(range(len(pieces)), key=lambda i: (-pieces[i][0], pieces[i][1:])):
        length = pieces[i][0]
        at, room = open_windows.take(length) or (used, window)
        used += at == used
        places[i] = (at, window - room)
        if room > length:
            open_windows.put(at, room - length)
    return places, used


def _pack(batches: Iterable[pa.RecordBatch], path: str, end_id: int, window: int, pool_tokens: int, with_ids: bool) -> Iterator[pa.RecordBatch]:
    words = WordIds(path)
    end = np.array([end_id], "<u4").tobytes()
    names = [c.split()[0] for c in PIECES.split(", ")]
    used = TaskContext.get().partitionId() << 32
    rows: list[tuple] = []
    ids_of: list[bytes] = []
    pooled = 0

    def packed() -> pa.RecordBatch:
        nonlocal used
        places, count = best_fit([(length, -1 if doc_id is None else doc_id, start) for doc_id, start, length, *_ in rows], window)
        columns = [pa.array(c, pa.int64()) for c in zip(*rows, strict=True)] or [pa.array([], pa.int64())] * 5
        columns += [pa.array([used + w for w, _ in places], pa.int64()), pa.array([at for _, at in places], pa.int64())]
        used += count
        if not with_ids:
            return pa.RecordBatch.from_arrays(columns, names=names)
        flat = pa.array(np.frombuffer(b"".join(ids_of), "<i4"), pa.int32())
        ends = np.cumsum([0, *(r[2] for r in rows)], dtype=np.int32)
        return pa.RecordBatch.from_arrays([*columns, pa.ListArray.from_arrays(pa.array(ends), flat)], names=[*names, "ids"])

    for batch in batches:
        for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
            ids = words.encode(text.as_py() or "") + end
            total = len(ids) // 4
            for start in range(0, total, window):
                piece = ids[4 * start:4 * (start + window)]
                rows.append((doc_id, start, len(piece) // 4, zlib.crc32(piece), total))
                if with_ids:
                    ids_of.append(piece)
            pooled += total
            if pooled >= pool_tokens:
                yield packed()
                rows, ids_of, pooled = [], [], 0
    yield packed()


def pack_documents(docs: DataFrame, tokenizer: str | None = None, end_id: int = 2, window: int = 4096, with_ids: bool = False,
                   pool_tokens: int = POOL_TOKENS) -> DataFrame:
    """Pack ``docs`` (doc_id, text) into sequences of at most ``window`` tokens.

    ``tokenizer`` is a tokenizer file that parts words at white space; unset,
    ``word_bpe_49k.json`` in the folder ``$TOKENIZER_DIR``. Returns one row per
    piece: ``doc_id``, ``start`` (tokens of its document before it),
    ``length``, ``ids_crc32``, ``doc_tokens``, ``sequence_id`` and ``offset``
    in that sequence; ``with_ids`` adds the token ids. Null and empty texts
    have the end id alone; repeated documents are packed each.
    """
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    schema = PIECES + (", ids array<int>" if with_ids else "")
    return docs.select("doc_id", "text").mapInArrow(lambda b: _pack(b, path, end_id, window, pool_tokens, with_ids), schema)


ship_by_value(__name__)
