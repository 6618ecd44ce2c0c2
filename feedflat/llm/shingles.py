"""Word shingles of texts as sets of 64-bit hashes, computed batch by batch with numpy."""

from __future__ import annotations

import numpy as np

SHINGLE_WORDS = 5
_CHUNK = 1 << 20
_U = np.uint64
_BLANK = np.zeros(256, dtype=bool)
_BLANK[list(b" \t\n\v\f\r")] = True
_BASE = 0x9E3779B97F4A7C15


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of each number over all 64."""
    x = (x ^ (x >> _U(30))) * _U(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> _U(27))) * _U(0x94D049BB133111EB)
    return x ^ (x >> _U(31))


_BYTES = mix(np.arange(1, 257, dtype=_U)) | _U(1)


class _Powers:
    """Powers of the base and of its inverse modulo 2**64, as far as they have been needed."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, dtype=_U)

    def upto(self, n: int) -> None:
        if len(self.up) < n:
            for name, base in (("up", _BASE), ("down", pow(_BASE, -1, 1 << 64))):
                steps = np.full(max(n, _CHUNK + (1 << 12)), base, dtype=_U)
                steps[0] = 1
                setattr(self, name, np.multiply.accumulate(steps))


_POWERS = _Powers()


def word_hashes(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Start and hash of every word of lower-cased UTF-8 text that ends in white space.

    A word's hash is the difference of two running sums over its bytes, so
    all words of a chunk are hashed at once.
    """
    buffer, starts, hashes, at = np.frombuffer(data, dtype=np.uint8), [], [], 0
    blank = _BLANK[buffer]
    while at < len(buffer):
        end = at + _CHUNK
        while end < len(buffer) and not blank[end - 1]:
            end += 1
        part, gap = buffer[at:end], blank[at:end]
        _POWERS.upto(len(part))
        edge = np.flatnonzero(gap[1:] != gap[:-1]) + 1
        first = edge[~gap[edge]] if gap[0] else np.concatenate(([0], edge[~gap[edge]]))
        last = edge[gap[edge]]
        sums = np.concatenate((np.zeros(1, _U), np.cumsum(_BYTES[part] * _POWERS.up[:len(part)])))
        hashes.append(mix((sums[last] - sums[first]) * _POWERS.down[first] + (last - first).astype(_U)))
        starts.append(first + at)
        at = min(end, len(buffer))
    return np.concatenate(starts), np.concatenate(hashes)


def shingle_sets(texts: list[str | None], words: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of each text: its place in the list, and the hash, in order of both.

    Only A-Z are lower-cased, and only ASCII white space parts words. A text
    of fewer words is one shingle; one without words has none.
    """
    raw = [(t or "").encode().lower() + b" " for t in texts]
    if not raw:
        return np.zeros(0, np.int64), np.zeros(0, _U)
    starts, hashes = word_hashes(b"".join(raw))
    doc = np.searchsorted(np.cumsum([len(r) for r in raw]), starts, side="right")
    n = np.bincount(doc, minlength=len(raw))
    begins = np.cumsum(n) - n
    place = np.arange(len(doc)) - begins[doc]
    # Shorter texts have a single shingle, from their first word to their last.
    length = np.minimum(n, words)[doc]
    whole = place + length <= n[doc]
    at, length = np.flatnonzero(whole), length[whole]
    gram = np.zeros(len(at), dtype=_U)
    for step in range(words):
        more = step < length
        gram[more] = mix(gram[more] * _U(3) + hashes[at[more] + step])
    doc = doc[at]
    order = np.lexsort((gram, doc))
    doc, gram = doc[order], gram[order]
    new = np.ones(len(doc), dtype=bool)
    new[1:] = (doc[1:] != doc[:-1]) | (gram[1:] != gram[:-1])
    return doc[new], gram[new]
