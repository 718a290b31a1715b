"""Byte-level BPE encoding and decoding with vectorised pre-tokenisation.

A text is first cut into pieces: words and numbers with the space before them, runs
of other signs, English contractions, and white space.  Instead of matching a regular
expression, every code point gets a class, and every class stands for a transition of a
small automaton.  Transitions compose associatively, so a blocked scan over arrays
finds the state at every position and with it the places where pieces begin.  Pieces are
then merged by the ranks of a vocabulary, and the results are cached.
"""

from __future__ import annotations

import base64
import heapq
import sys
import unicodedata
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import BinaryType, StructField, StructType

from sparktally.llm.text_batches import map_texts

# Classes of code points.  SHORT and LONG mark an apostrophe that one or two
# letters follow as in 's or 'll; END separates texts.
LETTER, NUMBER, SIGN, SPACE, BLANK, SHORT, LONG, END = range(8)
# States: what the last code point belongs to.  CUT: the next one begins a piece in any case.
# ONE and TWO: so many letters of a contraction are still to come.
CUT, IN_WORD, IN_NUMBER, IN_SIGNS, AFTER_SPACE, AFTER_BLANK, ONE, TWO = range(8)

#: Code points with the Unicode property White_Space, but for the space itself.
BLANKS = [*range(0x09, 0x0E), 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B),
          0x2028, 0x2029, 0x202F, 0x205F, 0x3000]

#: Pieces whose tokens a task keeps; more than this and it starts afresh.
CACHED_PIECES = 250_000
#: Longer pieces, in bytes, are merged one by one with a heap.
LONG_PIECE = 64
#: Stands for the rank of a pair that does not merge.
NO_PAIR = 2 ** 40


def _next_state(state: int, kind: int) -> int:
    if kind == LETTER:
        return {TWO: ONE, ONE: CUT}.get(state, IN_WORD)
    if kind in (SHORT, LONG) and state not in (AFTER_SPACE, IN_SIGNS):
        return ONE if kind == SHORT else TWO
    return {NUMBER: IN_NUMBER, SPACE: AFTER_SPACE, BLANK: AFTER_BLANK, END: CUT}.get(kind, IN_SIGNS)


def _begins(state: int, kind: int) -> bool:
    """Whether a code point of this kind begins a piece in this state."""
    if kind == END:
        return False
    if kind in (SPACE, BLANK):
        return state not in (AFTER_SPACE, AFTER_BLANK)
    own = {LETTER: (IN_WORD, ONE, TWO), NUMBER: (IN_NUMBER,)}.get(kind, (IN_SIGNS,))
    return state != AFTER_SPACE and state not in own


@lru_cache(maxsize=1)
def _automaton() -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Transition functions closed under composition, as numbers.

    Returns each class's function, the table of compositions, each function's states, and
    where pieces begin.
    """
    single = [tuple(_next_state(s, k) for s in range(8)) for k in range(8)]
    known = {f: i for i, f in enumerate(dict.fromkeys(single))}
    queue = list(known)
    for f in queue:
        for g in single:
            if (h := tuple(g[s] for s in f)) not in known:
                known[h] = len(known)
                queue.append(h)
    compose = np.array([[known[tuple(g[s] for s in f)] for g in queue] for f in queue], np.uint8)
    begins = np.array([[_begins(s, k) for k in range(8)] for s in range(8)])
    return (np.array([known[f] for f in single], np.uint8), compose,
            np.array(queue, np.uint8), begins)


@lru_cache(maxsize=1)
def _classes() -> np.ndarray:
    """The class of every Unicode code point."""
    first = {"L": LETTER, "N": NUMBER}
    table = np.fromiter((first.get(unicodedata.category(chr(c))[0], SIGN)
                         for c in range(sys.maxunicode + 1)), np.uint8, sys.maxunicode + 1)
    table[BLANKS], table[0x20] = BLANK, SPACE
    return table


def _scan(functions: np.ndarray, compose: np.ndarray, width: int = 64) -> np.ndarray:
    """Composition of every prefix of ``functions``.

    Blocks are scanned side by side, then their totals, then both are combined.
    """
    n = len(functions)
    if n <= width:
        out = functions.copy()
        for i in range(1, n):
            out[i] = compose[out[i - 1], out[i]]
        return out
    blocks = -(-n // width)
    padded = np.zeros(blocks * width, np.uint8)
    padded[:n] = functions
    out = np.ascontiguousarray(padded.reshape(blocks, width).T)
    for i in range(1, width):
        out[i] = compose[out[i - 1], out[i]]
    before = _scan(out[-1], compose, width)[:-1]
    out[:, 1:] = compose[before, out[:, 1:]]
    return out.T.reshape(-1)[:n]


def piece_starts(points: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Positions where pieces begin in an array of code points.

    ``ends`` are positions that hold no text but separate texts.
    """
    kinds = _classes()[points]
    kinds[ends] = END
    at = np.flatnonzero(points == ord("'"))
    one, two = (np.where(at + k < len(points), points[np.minimum(at + k, len(points) - 1)], 0)
                for k in (1, 2))
    pairs = [(ord(a), ord(b)) for a, b in ("re", "ve", "ll")]
    kinds[at[np.isin(one, [ord(c) for c in "stmd"])]] = SHORT
    kinds[at[np.logical_or.reduce([(one == a) & (two == b) for a, b in pairs])]] = LONG
    kinds[ends] = END

    single, compose, states, begins = _automaton()
    after = states[_scan(single[kinds], compose), CUT]
    before = np.concatenate([[CUT], after[:-1]])
    # The last of several white-space characters goes with what follows it.
    blank = (kinds == SPACE) | (kinds == BLANK)
    text_next = np.append(~blank[1:] & (kinds[1:] != END), False)
    return np.flatnonzero(begins[before, kinds] | (blank & text_next))


def same_pieces(points: np.ndarray, starts: np.ndarray,
                ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """One example of every distinct piece, and for each piece the number of its example.

    Pieces are told apart by a 64-bit sum of their code points times random factors.
    """
    if not len(starts):
        return starts, starts
    values = points.astype(np.uint64) + np.uint64(1)
    values[ends] = 0
    sizes = np.diff(starts, append=len(points))
    place = np.concatenate([np.zeros(starts[0], np.int64),
                            np.arange(starts[0], len(points)) - np.repeat(starts, sizes)])
    factors = np.random.default_rng(0).integers(2 ** 63, size=place.max() + 1, dtype=np.uint64)
    keys = np.add.reduceat(values * (factors[place] * np.uint64(2) + np.uint64(1)), starts)
    _, example, piece = np.unique(keys, return_index=True, return_inverse=True)
    return example, piece


def spread(flat: np.ndarray, sizes: np.ndarray, order: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Runs of ``flat``, of the given sizes, set one after the other in ``order``; their sizes."""
    chosen = sizes[order]
    offset = (np.cumsum(sizes) - sizes)[order] - (np.cumsum(chosen) - chosen)
    return flat[np.repeat(offset, chosen) + np.arange(chosen.sum())], chosen


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and their ranks from a file of base64 tokens and numbers."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def merge_piece(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Tokens of one piece: the pair of neighbours with the lowest rank is merged first."""
    if piece in ranks:
        return [ranks[piece]]
    n = len(piece)
    stop, left = list(range(1, n + 1)), list(range(-1, n))
    heap = [(ranks[pair], i, i + 2) for i in range(n - 1) if (pair := piece[i:i + 2]) in ranks]
    heapq.heapify(heap)
    while heap:
        _, i, end = heapq.heappop(heap)
        middle = stop[i]
        if not middle or middle >= n or stop[middle] != end:
            continue  # one of the two has been merged since
        stop[i], stop[middle], left[end] = end, 0, i
        if end < n and (rank := ranks.get(piece[i:stop[end]])) is not None:
            heapq.heappush(heap, (rank, i, stop[end]))
        if left[i] >= 0 and (rank := ranks.get(piece[left[i]:end])) is not None:
            heapq.heappush(heap, (rank, left[i], end))
    return [ranks[piece[i:end]] for i, end in enumerate(stop) if end]


class PieceMerger:
    """Merges many pieces at once and keeps the results."""

    def __init__(self, ranks: dict[bytes, int]):
        self._ranks = ranks
        self._packed: dict[str, bytes] = {}
        pairs = sorted((ranks[a] << 32 | ranks[b], rank) for token, rank in ranks.items()
                       for cut in range(1, len(token))
                       if (a := token[:cut]) in ranks and (b := token[cut:]) in ranks)
        self._keys, self._merged = (np.array(x, np.int64) for x in zip(*pairs))
        self._bytes = np.array([ranks[bytes([i])] for i in range(256)], np.int64)

    def packed(self, pieces: list[str]) -> list[bytes]:
        """The tokens of distinct pieces as packed integers."""
        if len(self._packed) > CACHED_PIECES:
            self._packed.clear()
        new = [piece for piece in pieces if piece not in self._packed]
        short = [(piece, data) for piece in new if len(data := piece.encode()) <= LONG_PIECE]
        if short:
            self._packed.update(zip((p for p, _ in short), self._merge([d for _, d in short])))
        for piece in new:
            if piece not in self._packed:
                self._packed[piece] = np.array(merge_piece(piece.encode(), self._ranks),
                                               "<u4").tobytes()
        return [self._packed[piece] for piece in pieces]

    def _ranks_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = left << 32 | right
        at = np.minimum(np.searchsorted(self._keys, keys), len(self._keys) - 1)
        return np.where(self._keys[at] == keys, self._merged[at], NO_PAIR)

    def _merge(self, pieces: list[bytes]) -> list[bytes]:
        """In every round, each piece merges the first of its pairs with the lowest rank."""
        ids = self._bytes[np.frombuffer(b"".join(pieces), np.uint8)]
        owner = np.repeat(np.arange(len(pieces)), [len(p) for p in pieces])
        pair = np.append(self._ranks_of(ids[:-1], ids[1:]), NO_PAIR)
        pair[:-1][owner[1:] != owner[:-1]] = NO_PAIR
        while True:
            first = np.flatnonzero(np.diff(owner, prepend=-1))
            lowest = np.minimum.reduceat(pair, first)
            hit = np.flatnonzero((pair == lowest[owner]) & (pair != NO_PAIR))
            if not len(hit):
                break
            hit = hit[np.diff(owner[hit], prepend=-1) != 0]
            ids[hit] = pair[hit]
            stays = np.ones(len(ids), bool)
            stays[hit + 1] = False
            ids, owner, pair = ids[stays], owner[stays], pair[stays]
            hit -= np.arange(len(hit))
            for left in (hit, hit[hit > 0] - 1):
                right = np.minimum(left + 1, len(ids) - 1)
                joined = (right > left) & (owner[left] == owner[right])
                pair[left] = np.where(joined, self._ranks_of(ids[left], ids[right]), NO_PAIR)
        data, stops = ids.astype("<u4").tobytes(), [*(first[1:] * 4).tolist(), len(ids) * 4]
        return [data[a:b] for a, b in zip([0, *stops], stops)]


def encode_texts(docs: DataFrame, ranks: dict[bytes, int], keep=("doc_id",),
                 text_col: str = "text", decode: bool = False) -> DataFrame:
    """Encode every whole text; one row per input row, with the columns in ``keep``.

    ``token_ids`` packs the ids as little-endian unsigned 32-bit integers, and
    ``token_starts`` in the same form the byte where each token starts in the UTF-8 text.
    With ``decode``, the same pass turns the tokens back into bytes and adds ``decoded``.
    A null or empty text has no tokens.  Strings of special tokens are ordinary text.
    """
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    def make_work():
        merger = PieceMerger(shared.value)
        lengths = np.zeros(max(shared.value.values()) + 1, np.int64)
        for token, rank in shared.value.items():
            lengths[rank] = len(token)

        def encode(texts: list[str]):
            joined = "\0".join([*texts, ""])
            points = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
            ends = np.cumsum([len(t) + 1 for t in texts]) - 1
            starts = piece_starts(points, ends)
            cuts = np.searchsorted(starts, ends)
            example, piece = same_pieces(points, starts, ends)
            # An end is no part of the piece before it.
            stops = np.append(starts[1:], len(joined))
            filled = np.diff(cuts, prepend=0) > 0
            stops[cuts[filled] - 1] = ends[filled]
            packed = merger.packed([joined[a:b] for a, b in zip(starts[example].tolist(),
                                                                stops[example].tolist())])
            ids, sizes = spread(np.frombuffer(b"".join(packed), "<u4"),
                                np.array([len(p) // 4 for p in packed], np.int64), piece)
            cuts = np.concatenate([[0], np.cumsum(sizes)])[cuts]
            texts_ids = np.split(ids, cuts)[:-1]
            starts = [_starts(lengths[x]) for x in texts_ids]
            result = [x.tobytes() for x in texts_ids], starts
            if not decode:
                return result
            return *result, [_decode(x, np.frombuffer(s, "<u4"), *_vocabulary(shared))
                             for x, s in zip(texts_ids, starts)]

        return encode

    columns = "token_ids binary, token_starts binary" + ", decoded binary" * decode
    return map_texts(docs, make_work, columns, keep, text_col)


def _starts(lengths: np.ndarray) -> bytes:
    return (np.cumsum(lengths) - lengths).astype("<u4").tobytes()


def decode_tokens(encoded: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """Add ``decoded``, the bytes that ``token_ids`` stand for, placed by ``token_starts``."""
    shared = encoded.sparkSession.sparkContext.broadcast(ranks)

    def run(batches):
        flat, places, lengths = _vocabulary(shared)
        for batch in batches:
            columns = (batch.column("token_ids"), batch.column("token_starts"))
            decoded = [_decode(*(np.frombuffer(side.as_buffer(), "<u4") for side in row),
                               flat, places, lengths) for row in zip(*columns)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(decoded, pa.binary())],
                                             names=[*batch.schema.names, "decoded"])

    return encoded.mapInArrow(run, StructType([*encoded.schema.fields,
                                               StructField("decoded", BinaryType())]))


@lru_cache(maxsize=1)
def _vocabulary(shared) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All tokens in one array of bytes, and where each begins and how long it is."""
    tokens = sorted(shared.value.items(), key=lambda item: item[1])
    lengths = np.zeros(tokens[-1][1] + 1, np.int64)
    lengths[[rank for _, rank in tokens]] = [len(token) for token, _ in tokens]
    return (np.frombuffer(b"".join(token for token, _ in tokens), np.uint8),
            np.cumsum(lengths) - lengths, lengths)


def _decode(ids, starts, flat, places, lengths) -> bytes:
    if not len(ids):
        return b""
    source = np.repeat(places[ids] - starts, lengths[ids])
    return flat[source + np.arange(len(source))].tobytes()
