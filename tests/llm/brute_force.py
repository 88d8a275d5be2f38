"""Plain single-machine versions of the operators, for comparison."""

import hashlib
import re
import zlib


def near_duplicates(docs, percent=75):
    sets = {}
    for doc, text in docs:
        low = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        words = re.findall(r"[^\x20\x09-\x0D]+", low)
        sets[doc] = {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
    parent = {d: d for d in sets}

    def root(d):
        while parent[d] != d:
            d = parent[d]
        return d

    ids = sorted(sets)
    for i, a in enumerate(ids):
        for b in ids[i + 1:]:
            x, y = sets[a], sets[b]
            if x and y and min(len(x), len(y)) * 100 >= percent * max(len(x), len(y)) and 100 * len(x & y) >= percent * len(x | y):
                ra, rb = sorted((root(a), root(b)))
                parent[rb] = ra
    return {d: (len(sets[d]), root(d)) for d in ids}


def without_repeats(docs, least=100):
    seen, out = set(), {}
    for doc, text in sorted(docs, key=lambda d: d[0]):
        data = (text or "").encode()
        gone = bytearray(len(data))
        for i in range(len(data) - least + 1):
            string = data[i:i + least]
            if string in seen:
                gone[i:i + least] = b"\1" * least
            seen.add(string)
        kept = bytes(b for b, g in zip(data, gone) if not g)
        out[doc] = (len(data), sum(gone), len(re.findall(b"\1+", bytes(gone))), hashlib.sha256(kept).hexdigest())
    return out


def token_pieces(docs, tokenizer, rows, end=2):
    """Checks every piece against the tokenizer's own ids."""
    ids = {d: [*tokenizer.encode(t or "", add_special_tokens=False).ids, end] for d, t in docs}
    covered = {d: 0 for d in ids}
    for doc, start, length, crc, total, _, _ in sorted(rows):
        assert covered[doc] == start and total == len(ids[doc])
        piece = ids[doc][start:start + length]
        assert crc == zlib.crc32(b"".join(i.to_bytes(4, "little") for i in piece))
        covered[doc] += length
    assert covered == {d: len(x) for d, x in ids.items()}
    at = {}
    for r in sorted(rows, key=lambda r: (r[5], r[6])):
        assert at.get(r[5], 0) == r[6]
        at[r[5]] = r[6] + r[2]
    assert max(at.values()) <= 4096
    return at
