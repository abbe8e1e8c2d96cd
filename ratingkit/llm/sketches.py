"""Document fingerprints as invertible Bloom lookup sketches of paragraphs.

A paragraph is a part of a line. A line is cut after each word at which a hash of the last
``CUT_BYTES`` bytes is the smallest among ``CUT_REACH`` words on both sides, about every eighth
word. So a cut depends on the words around it only, and an inserted word changes no
paragraph but those beside it. Where words repeat so that there is no smallest hash, a cut
follows every ``MAX_WORDS`` words. A paragraph's 64-bit digest
is added to ``HASHES`` cells of the sketch; a cell holds the number of digests, their XOR,
and the XOR of a check value. Subtracting the sketches of two versions cancels what they
share. Cells left with one digest give it away, and taking it out frees others, until the
differing digests are all known. If cells stay entangled, the difference was too large for
the sketch, and both versions are sketched again with ``GROWTH`` times the cells.

The fingerprint of a text is its sketch of ``CELLS`` cells as text, so equal texts have equal
fingerprints. The likeness of two versions is the share of their paragraphs, counted in both,
that do not differ: 1 for equal texts, 0 for texts without a common paragraph.

Defined results: a null text counts as empty; texts without a word have no paragraphs, and
two of them are alike (1). A paragraph that a text repeats counts once for each occurrence.
Other columns are kept.
"""

from __future__ import annotations

import base64

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratingkit.llm.common import steps, texts_of

CUT_BYTES = 16
CUT_REACH = 3
MAX_WORDS = 32
CELLS = 16
GROWTH = 4
HASHES = 3


def paragraphs(text: str) -> list[bytes]:
    """The paragraphs of a text, with single blanks between words."""
    lines = [b" ".join(line.split()) for line in text.encode("utf-8", "surrogatepass").split(b"\n")]
    # As many line ends as a hash sees, so that it never depends on the line before.
    gap = b"\n" * CUT_BYTES
    data = gap.join([b"", *filter(None, lines), b""])
    codes = np.frombuffer(data, np.uint8)
    blank = (codes == ord(" ")) | (codes == ord("\n"))
    ends = np.flatnonzero(blank[1:] & ~blank[:-1]) + 1
    if not len(ends):
        return []
    eight = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
    hashes = _mixed(eight[ends - 8] ^ _mixed(eight[ends - 16], HASHES + 1), HASHES + 1)
    last = codes[ends] == ord("\n")
    cut = last.copy()
    if len(ends) > 2 * CUT_REACH:
        inner = slice(CUT_REACH, len(ends) - CUT_REACH)
        line = np.cumsum(last) - last
        least = line[2 * CUT_REACH :] == line[: -2 * CUT_REACH]
        for away in range(1, CUT_REACH + 1):
            least &= hashes[inner] < hashes[CUT_REACH - away : len(ends) - CUT_REACH - away]
            least &= hashes[inner] <= hashes[CUT_REACH + away : len(ends) - CUT_REACH + away]
        cut[inner] |= least
    at = np.flatnonzero(cut)
    before = np.concatenate(([-1], at[:-1]))
    for i in np.flatnonzero(at - before > MAX_WORDS):
        cut[before[i] + MAX_WORDS : at[i] : MAX_WORDS] = True
    stops = ends[cut]
    starts = stops + np.where(last[cut], CUT_BYTES, 1)
    return [data[a:b] for a, b in zip([CUT_BYTES, *starts.tolist()], stops.tolist())]


def paragraph_digests(text: str) -> np.ndarray:
    """Digests of a text's paragraphs; a repeated paragraph gets another one each time."""
    seen: dict[bytes, int] = {}
    out = []
    for part in paragraphs(text):
        nth = seen[part] = seen.get(part, 0) + 1
        out.append(xxhash.xxh64_intdigest(part, nth))
    return np.array(out, dtype=np.uint64)


def _mixed(values: np.ndarray, salt: int) -> np.ndarray:
    """Well-mixed 64-bit values that depend on ``salt``."""
    x = values + np.uint64((salt + 1) * 0x9E3779B97F4A7C15 & 0xFFFFFFFFFFFFFFFF)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class Sketches:
    """The sketches of many texts in one table; text i has the ``cells[i]`` cells from ``first[i]`` on."""

    def __init__(self, cells: np.ndarray):
        self.cells = cells.astype(np.int64)
        self.first = np.cumsum(self.cells) - self.cells
        size = int(self.cells.sum())
        self.count = np.zeros(size, dtype=np.int64)
        self.digest = np.zeros(size, dtype=np.uint64)
        self.check = np.zeros(size, dtype=np.uint64)

    def add(self, owner: np.ndarray, digests: np.ndarray, sign: np.ndarray | int = 1) -> None:
        """Put the digests into the sketches of their owners, or take them out with sign -1."""
        check = _mixed(digests, HASHES)
        third = self.cells[owner] // HASHES
        for i in range(HASHES):
            at = self.first[owner] + i * third + (_mixed(digests, i) % third.astype(np.uint64)).astype(np.int64)
            np.add.at(self.count, at, sign)
            np.bitwise_xor.at(self.digest, at, digests)
            np.bitwise_xor.at(self.check, at, check)

    def subtract(self, other: Sketches) -> None:
        self.count -= other.count
        self.digest ^= other.digest
        self.check ^= other.check

    def peel(self) -> tuple[np.ndarray, np.ndarray]:
        """The number of digests recovered from each sketch, and whether that is all of them."""
        texts = np.repeat(np.arange(len(self.cells)), self.cells)
        found = np.zeros(len(self.cells), dtype=np.int64)
        while True:
            single = np.flatnonzero(np.abs(self.count) == 1)
            single = single[_mixed(self.digest[single], HASHES) == self.check[single]]
            if not len(single):
                break
            # A digest can be alone in several of its cells.
            once = np.unique(np.stack((texts[single].astype(np.uint64), self.digest[single])), axis=1, return_index=True)[1]
            single = single[once]
            owner = texts[single]
            found += np.bincount(owner, minlength=len(found))
            self.add(owner, self.digest[single].copy(), -self.count[single])
        left = (self.count != 0) | (self.digest != 0)
        return found, np.bincount(texts[left], minlength=len(found)) == 0


def _sketch(digests: list[np.ndarray], cells: np.ndarray) -> Sketches:
    sketches = Sketches(cells)
    if digests:
        sketches.add(np.repeat(np.arange(len(digests)), [len(d) for d in digests]), np.concatenate(digests))
    return sketches


def fingerprints(digests: list[np.ndarray]) -> list[str]:
    """Each text's sketch of ``CELLS`` cells, in base 64."""
    sketches = _sketch(digests, np.full(len(digests), CELLS))
    table = np.stack((sketches.count.astype(np.uint64), sketches.digest, sketches.check), axis=1)
    data = np.concatenate((table[:, :1].astype("<u4").view(np.uint8), table[:, 1:2].astype("<u8").view(np.uint8), table[:, 2:].astype("<u4").view(np.uint8)), axis=1)
    size = CELLS * data.shape[1]
    raw = data.tobytes()
    return [base64.b64encode(raw[i * size : (i + 1) * size]).decode() for i in range(len(digests))]


def likeness(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """Share of the paragraphs of each pair of texts that both have."""
    total = np.array([len(a) + len(b) for a, b in zip(left, right)], dtype=np.float64)
    differing = np.zeros(len(left))
    waiting, cells = np.flatnonzero(total), CELLS
    while len(waiting):
        size = np.full(len(waiting), cells)
        difference = _sketch([left[i] for i in waiting], size)
        difference.subtract(_sketch([right[i] for i in waiting], size))
        found, whole = difference.peel()
        differing[waiting[whole]] = found[whole]
        waiting, cells = waiting[~whole], cells * GROWTH
    return 1 - differing / np.maximum(total, 1)


def compare_versions(versions: DataFrame, others: list[str]) -> DataFrame:
    """``versions`` with a fingerprint of ``text`` and of each column in ``others``, and their likeness to ``text``.

    Adds ``fingerprint``, and ``<other>_fingerprint`` and ``<other>_likeness`` for each other version.
    """
    names = ["fingerprint", *(f"{o}_fingerprint" for o in others), *(f"{o}_likeness" for o in others)]
    kinds = ["string"] * (1 + len(others)) + ["double"] * len(others)

    @F.arrow_udf("struct<" + ",".join(f"`{n}`:{k}" for n, k in zip(names, kinds)) + ">")
    def compare(*texts: pa.Array) -> pa.Array:
        out: list[list] = [[] for _ in names]
        done = 0
        for step in steps(texts_of(texts[0])):
            own = [paragraph_digests(t) for t in step]
            out[0] += fingerprints(own)
            for i, column in enumerate(texts[1:], 1):
                other = [paragraph_digests(t or "") for t in column.slice(done, len(step)).to_pylist()]
                out[i] += fingerprints(other)
                out[i + len(others)] += likeness(own, other).tolist()
            done += len(step)
        return pa.StructArray.from_arrays([pa.array(v, pa.string() if k == "string" else pa.float64()) for v, k in zip(out, kinds)], names)

    kept = [c for c in versions.columns if c not in names]
    return versions.select(*kept, compare.asNondeterministic()("text", *others).alias("__compared")).select(*kept, "__compared.*")
