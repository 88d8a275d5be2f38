"""Remove passages that occur earlier in the corpus, byte for byte.

Equal strings of the least length choose the same *anchor*: the run of bytes
with the smallest hash inside them. Anchors that occur once can't lie in a
repeated string; the others bring their surroundings together in one place.

There the surroundings are aligned at their anchors and put in the order of a
(positional) Burrows-Wheeler transform: from the last column to the first, the
rows are extended backward by one byte and re-sorted by it, and each row's
common prefix with the one above grows by one, up to the least length. The
intervals of rows that reach it are the strings that occur more than once.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from obralens.llm.shingles import mix
from obralens.llm.steps import TEXTS_AT_ONCE, free_name, free_shuffles, pieces, small_batches
from obralens.shipping import ship_by_value
from obralens.sources.layers import materialize, new_run_dir

#: Bytes of a string that must occur earlier for its bytes to go.
LEAST = 100
#: Bytes of an anchor; a power of two.
GRAM = 32
#: Anchors that a string can choose from; also the furthest a string begins before its anchor, plus one.
CHOICE = LEAST - GRAM + 1
#: Surroundings aligned at once.
ROWS_AT_ONCE = 50_000
#: Surroundings of one anchor beyond which they are split by what lies around it.
HOT = 20_000
_SPLIT = 8
_BYTES_AT_ONCE = 1 << 19
_PLACE = np.uint64((1 << 24) - 1)
PAD = 256


def _sliding_min(x: np.ndarray, width: int) -> np.ndarray:
    step = 1
    while 2 * step <= width:
        x = np.minimum(x[:-step], x[step:])
        step *= 2
    return np.minimum(x[:len(x) - width + step], x[width - step:]) if width > step else x


def anchors(data: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """For each stretch of strings (by first byte) that share an anchor: the
    anchor's hash and place, and the first and last string."""
    grams, step = values[data], 1
    while step < GRAM:
        grams = grams[:-step] * np.uint64(0x9E3779B97F4A7C15) + grams[step:]
        grams ^= grams >> np.uint64(29)
        step *= 2
    grams = mix(grams)
    # the leftmost of the smallest hashes
    place = _sliding_min((grams & ~_PLACE) | np.arange(len(grams), dtype=np.uint64), CHOICE) & _PLACE
    first = np.nonzero(np.diff(place, prepend=np.uint64(1 << 40)))[0]
    at = place[first].astype(np.int64)
    return grams[at], at, first, np.append(first[1:], len(place)) - 1


def _anchor_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    values = mix(np.arange(1, 257, dtype=np.uint64))
    part = int(_PLACE) - LEAST
    for batch in batches:
        out: list[list[np.ndarray]] = [[], [], []]
        group: list[tuple[int, int, int]] = []
        held: list[bytes] = []
        size = 0

        def flush() -> None:
            data = np.frombuffer(b"".join(held), np.uint8)
            if len(data) < LEAST:
                return
            hashes, at, first, last = anchors(data, values)
            starts, docs, bases = (np.array(c, np.int64) for c in zip(*group, strict=True))
            text = np.searchsorted(starts, at, side="right") - 1
            # strings that run over a text's end aren't any
            first = np.maximum(first, starts[text])
            last = np.minimum(last, np.append(starts[1:], len(data))[text] - LEAST)
            keep = first <= last
            at, text, first, last = at[keep], text[keep], first[keep], last[keep]
            out[0].append(hashes[keep])
            out[1].append(docs[text])
            out[2].append(((at - starts[text] + bases[text]) << 16) | ((at - first) << 8) | (last - first))

        for doc, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
            data = (text.as_py() or "").encode()
            if doc is None or len(data) < LEAST:
                continue
            for base in range(0, len(data) - LEAST + 1, part - LEAST + 1):
                piece = data[base:base + part]
                if size and size + len(piece) > _BYTES_AT_ONCE:
                    flush()
                    group, held, size = [], [], 0
                group.append((size, doc, base))
                held.append(piece)
                size += len(piece)
        if held:
            flush()
        columns = [np.concatenate(c) if c else np.empty(0, np.int64) for c in out]
        yield pa.RecordBatch.from_arrays([pa.array(c.astype(np.int64), pa.int64()) for c in columns], names=["gram", "doc_id", "run"])


def _surroundings(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bytes around each anchor that the strings which chose it cover. Hot
    anchors are split: strings that begin at about the same distance before
    the anchor share a core, and those with different cores differ."""
    names = ["key", "doc_id", "start", "before", "around"]
    for batch in batches:
        rows: list[tuple] = []
        for doc, text, runs in zip(batch.column(0).to_pylist(), batch.column(1), batch.column(2), strict=True):
            data = text.as_py().encode()
            for run in runs.as_py():
                key, at, before, more = run["gram"], run["run"] >> 16, run["run"] >> 8 & 255, run["run"] & 255
                if not run["hot"]:
                    rows.append((key, doc, at - before, before, data[at - before:at - before + more + LEAST]))
                    continue
                least = before - more
                for part in range(least // _SPLIT, before // _SPLIT + 1):
                    far, near = min(before, part * _SPLIT + _SPLIT - 1), max(least, part * _SPLIT)
                    core = data[at - part * _SPLIT:at - part * _SPLIT + LEAST - _SPLIT + 1]
                    split = int.from_bytes(hashlib.blake2b(core, digest_size=8, salt=bytes([part])).digest(), "little", signed=True)
                    rows.append((split, doc, at - far, far, data[at - far:at - near + LEAST]))
            if len(rows) > ROWS_AT_ONCE:
                yield _as_batch(rows, names)
                rows = []
        yield _as_batch(rows, names)


def _as_batch(rows: list[tuple], names: list[str]) -> pa.RecordBatch:
    kinds = [pa.binary() if n == "around" else pa.int64() for n in names]
    return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], k) for i, k in enumerate(kinds)], names=names)


def repeated_strings(columns: np.ndarray, earlier: np.ndarray, least: int) -> np.ndarray:
    """``columns[c]`` holds byte ``c`` of every row (PAD where a row has none),
    ``earlier`` the rows' order in the corpus. Returns for each column and row
    whether the ``least`` bytes from there occur in an earlier row, too."""
    width, rows = columns.shape
    order, common = np.arange(rows), np.zeros(rows + 1, np.int16)
    repeated = np.zeros((width - least + 1, rows), bool)
    for c in range(width - 1, -1, -1):
        byte = columns[c][order]
        moved = np.argsort(byte, kind="stable")
        order, byte = order[moved], byte[moved]
        # rows with the same byte keep their order; what they have in common is the least of the rows between them
        same = np.nonzero(byte[1:] == byte[:-1])[0]
        between = np.empty(2 * len(same), np.int64)
        between[::2], between[1::2] = moved[same] + 1, moved[same + 1] + 1
        shared = np.minimum.reduceat(common, between)[::2] if len(same) else np.empty(0, np.int16)
        common = np.zeros(rows + 1, np.int16)
        common[same + 1] = np.minimum(shared + 1, least)
        if c <= width - least:
            first = np.nonzero(common[:-1] < least)[0]
            if len(first) < rows:
                at = earlier[order]
                repeated[c][order] = at > np.repeat(np.minimum.reduceat(at, first), np.diff([*first, rows]))
    return repeated


def _find(rows: list[list[np.ndarray]], around: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Repeated strings of aligned surroundings, and which are strings at all."""
    docs, starts, before = (np.concatenate(c) for c in rows)
    sizes = np.array([len(x) for x in around])
    width, n = CHOICE - 1 + LEAST, len(around)
    table = np.full((n, width), PAD, np.uint16)
    at, left = np.arange(width), (CHOICE - 1 - before)[:, None]
    table[(at >= left) & (at < left + sizes[:, None])] = np.frombuffer(b"".join(around), np.uint8)
    anchor = starts + before
    place = np.lexsort((anchor, docs))
    new = np.concatenate([[0], (np.diff(docs[place]) != 0) | (np.diff(anchor[place]) != 0)])
    earlier = np.empty(n, np.int64)
    earlier[place] = np.cumsum(new)
    column = np.arange(width - LEAST + 1)[:, None]
    first = CHOICE - 1 - before
    valid = (column >= first) & (column <= first + sizes - LEAST)
    return repeated_strings(np.ascontiguousarray(table.T), earlier, LEAST) & valid, valid


def _repeats(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows in order of their key: byte ranges of documents to remove."""
    keys: list[np.ndarray] = []
    rows: list[list[np.ndarray]] = [[], [], []]
    around: list[bytes] = []
    known = 0  # leading rows that have been answered and only serve as earlier ones

    def solve(count: int, stays: bool) -> pa.RecordBatch:
        nonlocal keys, rows, around, known
        whole = [np.concatenate(c) for c in rows]
        key = np.concatenate(keys)
        repeated, valid = _find([[c[:count]] for c in whole], around[:count])
        docs, starts, before = (c[:count] for c in whole)
        padded = np.zeros((count, repeated.shape[0] + 2), np.int8)
        padded[:, 1:-1] = repeated.T
        edges = np.diff(padded, axis=1)
        row, begin = np.nonzero(edges == 1)
        _, end = np.nonzero(edges == -1)
        origin = starts[row] + before[row] - (CHOICE - 1)
        fresh = row >= known
        found = pa.RecordBatch.from_arrays([pa.array(c[fresh], pa.int64()) for c in (docs[row], origin + begin, origin + end - 1 + LEAST)], names=["doc_id", "begin", "end"])
        # of one key's rows, later ones need only those that had something new
        kept = np.nonzero((valid & ~repeated).any(axis=0))[0] if stays else np.empty(0, int)
        known = len(kept)
        kept = np.concatenate([kept, np.arange(count, len(around))])
        keys, rows, around = [key[kept]], [[c[kept]] for c in whole], [around[i] for i in kept]
        return found

    for batch in batches:
        if not batch.num_rows:
            continue
        keys.append(batch.column(0).to_numpy())
        for c, column in zip(rows, batch.columns[1:4], strict=True):
            c.append(column.to_numpy())
        around += batch.column(4).to_pylist()
        if len(around) - known >= ROWS_AT_ONCE:
            key = np.concatenate(keys)
            cut = int(np.nonzero(key != key[-1])[0][-1]) + 1 if key[0] != key[-1] else 0
            yield solve(cut or len(around), not cut)
    if len(around) > known:
        yield solve(len(around), False)


def repeated_ranges(docs: DataFrame, run_dir: str) -> DataFrame:
    """Overlapping byte ranges (doc_id, begin, end) that occur earlier."""
    spark = docs.sparkSession
    rows = docs.select("doc_id", "text")
    same = Window.partitionBy("gram")
    with free_shuffles(spark), small_batches(spark, TEXTS_AT_ONCE):
        runs = (rows.mapInArrow(_anchor_rows, "gram long, doc_id long, run long").withColumn("times", F.count("*").over(same))
                .where("times > 1").groupBy("doc_id").agg(F.collect_list(F.struct("gram", "run", (F.col("times") > HOT).alias("hot"))).alias("runs")))
        runs = materialize(runs, f"{run_dir}/anchors")
    with free_shuffles(spark), small_batches(spark, TEXTS_AT_ONCE):
        found = rows.join(runs, "doc_id").select("doc_id", "text", "runs").mapInArrow(_surroundings, "key long, doc_id long, start long, before long, around binary")
        ordered = found.repartition("key").sortWithinPartitions("key", "doc_id", "start")
        return materialize(ordered.mapInArrow(_repeats, "doc_id long, begin long, end long"), f"{run_dir}/ranges")


def cut(data: bytes, ranges: list[tuple[int, int]]) -> tuple[bytes, int]:
    """What stays of ``data`` without overlapping ranges, and how many runs
    that removes."""
    kept, at, spans = [], 0, 0
    for begin, end in sorted(ranges):
        if begin > at or not spans:
            kept.append(data[at:begin])
            spans += 1
        at = max(at, end)
    return b"".join([*kept, data[at:]]), spans


def _cut_all(batch: pa.RecordBatch) -> Iterator[tuple[int, bytes, int]]:
    """Size, remaining bytes and runs removed of each text; the last column holds its ranges."""
    for text, ranges in zip(batch.column("text"), batch.column(batch.num_columns - 1), strict=True):
        data = (text.as_py() or "").encode()
        yield len(data), *cut(data, [(r["begin"], r["end"]) for r in ranges.as_py() or ()])


def _report(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in pieces(batches):
        rows = [(size, size - len(left), spans, hashlib.sha256(left).hexdigest()) for size, left, spans in _cut_all(batch)]
        columns = [pa.array([r[i] for r in rows], pa.string() if i == 3 else pa.int64()) for i in range(4)]
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns], names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"])


def _with_ranges(docs: DataFrame) -> DataFrame:
    ranges = repeated_ranges(docs, new_run_dir(docs.sparkSession, "repeats"))
    doc, found = free_name(docs, "doc"), free_name(docs, "ranges")
    by_doc = ranges.groupBy(F.col("doc_id").alias(doc)).agg(F.collect_list(F.struct("begin", "end")).alias(found))
    return docs.join(by_doc, F.col("doc_id") == F.col(doc), "left").drop(doc)


def find_repeats(docs: DataFrame) -> DataFrame:
    """What stays of ``docs`` (doc_id, text) without every byte of a string of
    LEAST bytes that also starts earlier: in a smaller doc_id, or before in
    the same text.

    Returns ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (runs removed)
    and ``kept_sha256`` of the bytes that stay. Null texts are empty, short
    ones stay whole. Rows without a doc_id aren't compared; rows that repeat a
    doc_id should repeat its text and get the same answer.
    """
    return _with_ranges(docs.select("doc_id", "text")).mapInArrow(_report, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string")


def _shortened(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in pieces(batches):
        cuts = list(_cut_all(batch))
        at = batch.schema.get_field_index("text")
        texts = [left.decode("utf-8", "ignore") if spans else text.as_py() for (_, left, spans), text in zip(cuts, batch.column("text"), strict=True)]
        stays = pa.array([not spans or bool(text.strip()) for (_, _, spans), text in zip(cuts, texts, strict=True)], pa.bool_())
        whole = batch.set_column(at, batch.schema.field(at), pa.array(texts, batch.schema.field(at).type))
        yield whole.select(list(range(batch.num_columns - 1))).filter(stays)


def cut_repeats(docs: DataFrame) -> DataFrame:
    """``docs`` with repeated strings cut out of ``text`` and, if there is one,
    ``n_chars`` counted anew. Characters cut in half go; documents of which
    nothing is left go, too. All other columns stay."""
    left = _with_ranges(docs).mapInArrow(_shortened, docs.schema)
    return left.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else left


ship_by_value(__name__)
