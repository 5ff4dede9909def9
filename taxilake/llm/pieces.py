"""Encoding texts into the pieces of a given SentencePiece model, and decoding them again.

Words repeat, so each batch of texts is reduced to its distinct words, which are joined into one string
and indexed with a suffix array. Every piece of the vocabulary is looked up there by binary search, which
yields all its occurrences at once as a range of the array. The occurrences are edges from their first to
their last character. Sorted by position they are relaxed from left to right: of the edges that end at a
position, the one is kept that continues the encoding of the text before it. The result is the same as
merging pairs step by step, the way such a model is defined.
"""

from __future__ import annotations

import re
from collections import defaultdict
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taxilake.llm.arrow import map_batches, text_bytes

SPACE = "▁"
#: Characters that are indexed at once; bounds the memory of the edges.
CHUNK_CHARS = 500_000
#: Bytes of text whose words are encoded together: the more, the more words repeat.
PART_BYTES = 8 << 20
_NONE = -1


@dataclass(frozen=True)
class PieceModel:
    """A byte-pair vocabulary. ``order`` ranks pieces by merge priority; ``left`` and ``right`` are the
    parts of each piece's last merge; ``pairs`` (sorted) are the neighbours that can merge, as
    ``left * size + right``, and ``pair_order`` ranks their merges."""

    pieces: list[str]
    usable: np.ndarray
    byte_ids: np.ndarray
    order: np.ndarray
    left: np.ndarray
    right: np.ndarray
    pairs: np.ndarray
    pair_order: np.ndarray

    @property
    def words_apart(self) -> bool:
        """Whether no piece spans a space after another character, so that words are encoded one by one."""
        return not any(SPACE in p.lstrip(SPACE) for p in self.pieces)


def _last_merge(piece: str, ids: dict[str, int], order: np.ndarray) -> tuple[int, int] | None:
    """The two parts that merge into ``piece`` when it is encoded by itself, or None if it never forms."""
    parts = list(piece)
    while len(parts) > 2:
        merges = [(order[ids[a + b]], i) for i, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in ids]
        if not merges:
            return None
        at = min(merges)[1]
        parts[at : at + 2] = [parts[at] + parts[at + 1]]
    return (ids[parts[0]], ids[parts[1]]) if len(parts) == 2 and parts[0] in ids and parts[1] in ids else None


def load_pieces(path: str) -> PieceModel:
    """Read a SentencePiece model file of byte-pair type with byte fallback."""
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    size = len(model)
    pieces = [model.id_to_piece(i) for i in range(size)]
    text = [i for i in range(size) if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))]
    ids = {pieces[i]: i for i in text}
    order = np.unique(-np.array([model.get_score(i) for i in range(size)]), return_inverse=True)[1]
    left, right = np.full(size, _NONE), np.full(size, _NONE)
    usable = np.zeros(size, bool)
    pairs = []
    for i in text:
        piece = pieces[i]
        if len(piece) > 1 and (merge := _last_merge(piece, ids, order)):
            left[i], right[i] = merge
        usable[i] = len(piece) == 1 or left[i] != _NONE
        pairs += [(ids[piece[:k]] * size + ids[piece[k:]], order[i]) for k in range(1, len(piece)) if piece[:k] in ids and piece[k:] in ids]
    byte_ids = np.full(256, _NONE)
    for i in range(size):
        if model.is_byte(i):
            byte_ids[int(pieces[i][3:5], 16)] = i
    if (byte_ids == _NONE).any():
        raise ValueError(f"{path} has no byte pieces, so it cannot encode every text")
    keys, ranks = map(np.array, zip(*sorted(pairs)))
    return PieceModel(pieces, usable, byte_ids, order, left, right, keys, ranks)


class PieceEncoder:
    """Encodes distinct words with a :class:`PieceModel`."""

    def __init__(self, model: PieceModel):
        self.model = model
        ids = np.flatnonzero(model.usable)
        self.ids, self.lengths = ids.astype(np.int32), np.array([len(model.pieces[i]) for i in ids], np.int32)
        self.longest = int(self.lengths.max())
        self.table = np.zeros((len(ids), self.longest), np.int32)
        for row, i in enumerate(ids):
            self.table[row, : self.lengths[row]] = [ord(c) for c in model.pieces[i]]
        # Answers of ``follows`` by a hash of the pair; a slot keeps the latest pair that fell into it.
        self.known = np.full(1 << 21, -1, np.int64)
        self.pattern = re.compile(" +[^ ]*" if model.words_apart else "(?s).+")
        self.text = [bytes([int(p[3:5], 16)]) if i in set(model.byte_ids.tolist()) else p.replace(SPACE, " ").encode() for i, p in enumerate(model.pieces)]

    def follows(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        """Whether each pair of neighbouring pieces stays apart when their joint text is encoded."""
        size = len(self.model.pieces)
        key = first.astype(np.int64) * size + second
        slot = ((key.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(43)).astype(np.int64)  # 21 bits
        found = self.known[slot]
        answer = (found & 1).astype(bool)
        if len(new := np.flatnonzero(found >> 1 != key)):
            answer[new] = self._stay_apart(first[new].astype(np.int64), second[new].astype(np.int64))
            self.known[slot[new]] = key[new] << 1 | answer[new]
        return answer

    def _stay_apart(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        """Undo merges next to the boundary, latest first. The pieces stay apart unless at some moment
        the two parts at the boundary could merge before the next merge that was made there."""
        m = self.model
        first, second = first.copy(), second.copy()
        limit = np.full(len(first), np.iinfo(np.int64).max)
        apart = np.ones(len(first), bool)
        at = np.arange(len(first))
        while len(at):
            a, b = first[at], second[at]
            place = np.minimum(np.searchsorted(m.pairs, a * len(m.pieces) + b), len(m.pairs) - 1)
            crossed = (m.pairs[place] == a * len(m.pieces) + b) & (m.pair_order[place] < limit[at])
            apart[at[crossed]] = False
            order_a, order_b = np.where(m.left[a] < 0, -1, m.order[a]), np.where(m.left[b] < 0, -1, m.order[b])
            going = ~crossed & ((order_a >= 0) | (order_b >= 0))
            at, a, b, order_a, order_b = at[going], a[going], b[going], order_a[going], order_b[going]
            undo_a = order_a > order_b
            first[at] = np.where(undo_a, m.right[a], a)
            second[at] = np.where(undo_a, b, m.left[b])
            # Of equal merges the left one comes first: one inside the first piece, or across the boundary.
            limit[at] = np.where(undo_a, order_a, order_b + 1)
        return apart

    def _edges(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start, end and piece of every occurrence of a piece in ``codes``."""
        size = len(codes)
        used = np.zeros(int(codes.max()) + 2, np.int64)
        used[codes + 1] = 1
        small = np.cumsum(used)[codes + 1]  # the characters of this chunk as small numbers from 1
        bits = int(small.max()).bit_length()
        width = min(63 // bits, self.longest)
        rank = np.zeros(size, np.int64)
        for ahead in range(width):
            rank <<= bits
            rank[: max(size - ahead, 0)] |= small[ahead:]
        while width < self.longest:  # from ranks of substrings to those of twice the width
            rank = np.unique(rank, return_inverse=True)[1]
            behind = np.concatenate((rank[width:] + 1, np.zeros(min(width, size), np.int64)))[:size]
            rank = rank << 32 | behind
            width *= 2
        suffixes = np.argsort(rank).astype(np.int32)
        padded = np.concatenate((codes, np.zeros(self.longest, codes.dtype)))
        columns = np.arange(self.longest)
        rows = np.arange(len(self.ids))
        inside = columns < self.lengths[:, None]

        def bound(upper: bool) -> np.ndarray:
            low, high = np.zeros(len(self.ids), np.int64), np.full(len(self.ids), size)
            while (open_ := low < high).any():
                middle = (low + high) // 2
                window = padded[suffixes[np.minimum(middle, size - 1)][:, None] + columns]
                differ = (window != self.table) & inside
                column = differ.argmax(1)
                same = ~differ[rows, column]
                before = np.where(same, upper, window[rows, column] < self.table[rows, column])
                low, high = np.where(open_ & before, middle + 1, low), np.where(open_ & ~before, middle, high)
            return low

        first, last = bound(False), bound(True)
        counts = last - first
        shift = (first - (np.cumsum(counts) - counts)).astype(np.int32)
        start = suffixes[np.repeat(shift, counts) + np.arange(counts.sum(), dtype=np.int32)]
        return start, start + np.repeat(self.lengths, counts), np.repeat(self.ids, counts)

    def encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Piece ids of all words in a row, and the offset of each word's first piece (one more at the end)."""
        out, sizes, begin = [], [], 0
        while begin < len(words):
            end, chars = begin, 0
            while end < len(words) and (chars == 0 or chars + len(words[end]) < CHUNK_CHARS):
                chars += len(words[end]) + 1
                end += 1
            ids, counts = self._encode_chunk(words[begin:end])
            out.append(ids)
            sizes.append(counts)
            begin = end
        if not out:
            return np.zeros(0, np.int64), np.zeros(1, np.int64)
        return np.concatenate(out), np.concatenate(([0], np.cumsum(np.concatenate(sizes))))

    def _encode_chunk(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        codes = np.frombuffer(("\0".join(words) + "\0").replace(" ", SPACE).encode("utf-32-le"), np.int32)
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        begins = np.concatenate(([0], np.cumsum(lengths + 1)[:-1]))
        begin_of = np.repeat(begins.astype(np.int32), lengths + 1)
        end_of = np.repeat((begins + lengths).astype(np.int32), lengths + 1)
        start, end, piece = self._edges(codes)
        inside = end <= end_of[start]  # a NUL in a text looks like the end of a word
        if not inside.all():
            start, end, piece = start[inside], end[inside], piece[inside]
        # A character without a piece is an edge of its own, written as its bytes.
        covered = np.zeros(len(codes), bool)
        covered[start[end - start == 1]] = True
        covered[begins + lengths] = True
        bare = np.flatnonzero(~covered).astype(np.int32)
        start, end, piece = np.concatenate((start, bare)), np.concatenate((end, bare + 1)), np.concatenate((piece, np.full(len(bare), _NONE, np.int32)))

        depth = end - begin_of[start]
        if depth.max(initial=0) < 1 << 16:
            depth = depth.astype(np.uint16)  # sorts faster
        by_position = np.argsort(depth, kind="stable")
        start, end, piece = start[by_position], end[by_position], piece[by_position]
        last, back = np.full(len(codes) + 1, _NONE, np.int32), np.zeros(len(codes) + 1, np.int32)
        at_begin = np.zeros(len(codes) + 1, bool)
        at_begin[begins] = True
        bounds = np.concatenate(([0], np.cumsum(np.bincount(depth)))) if len(depth) else [0]
        for low, high in zip(bounds, bounds[1:]):
            if low == high:
                continue
            s, p = start[low:high], piece[low:high]
            before = last[s]
            joins = at_begin[s] | (before == _NONE) | (p == _NONE)
            check = np.flatnonzero(~joins)
            joins[check] = self.follows(before[check], p[check])
            e = end[low:high][joins]
            last[e], back[e] = p[joins], s[joins]
        return self._trace(codes, begins, lengths, last, back)

    def _trace(self, codes, begins, lengths, last, back) -> tuple[np.ndarray, np.ndarray]:
        """Follow the kept edges from the end of each word and return its pieces from left to right."""
        where, owner = begins + lengths, np.arange(len(begins))
        ends = []
        while len(where):
            going = where > begins[owner]
            where, owner = where[going], owner[going]
            ends.append(where)
            where = back[where]
        ends = np.sort(np.concatenate(ends))
        ids = last[ends]
        width = np.ones(len(ids), np.int64)
        bare = np.flatnonzero(ids == _NONE)
        spelled = [chr(codes[ends[i] - 1]).encode("utf-8", "replace") for i in bare]
        width[bare] = [len(b) for b in spelled]
        flat = np.repeat(ids, width)
        flat[flat == _NONE] = self.model.byte_ids[np.frombuffer(b"".join(spelled), np.uint8)]
        pieces_until = np.concatenate(([0], np.cumsum(width)))
        upto = pieces_until[np.searchsorted(ends, begins + lengths, "right")]
        return flat, np.diff(np.concatenate(([0], upto)))

    def encode(self, texts: list[bytes | None]) -> list[np.ndarray]:
        """The piece ids of each text; none for NULL and empty texts."""
        distinct: defaultdict[str, int] = defaultdict()
        distinct.default_factory = distinct.__len__  # numbers the words as they come
        uses = []
        for text in texts:
            words = self.pattern.findall(" " + text.decode("utf-8", "replace").replace(SPACE, " ")) if text else []
            uses.append(np.fromiter(map(distinct.__getitem__, words), np.int64, len(words)))
        ids, offsets = self.encode_words(list(distinct))
        ids = ids.astype(np.int32)
        out = []
        for use in uses:
            sizes = offsets[use + 1] - offsets[use]
            skip = np.repeat(offsets[use] - (np.cumsum(sizes) - sizes), sizes)
            out.append(ids[skip + np.arange(len(skip))])
        return out

    def decode(self, ids: np.ndarray) -> bytes:
        """The text of a row of piece ids, as UTF-8."""
        return b"".join([self.text[i] for i in ids.tolist()])[1:]


_ENCODERS: dict[int, PieceEncoder] = {}


def _encoder(model: PieceModel) -> PieceEncoder:
    """One encoder per process, as its tables take a moment to build."""
    key = hash((len(model.pieces), *model.pieces[-50:]))
    if key not in _ENCODERS:
        _ENCODERS.clear()
        _ENCODERS[key] = PieceEncoder(model)
    return _ENCODERS[key]


def encode_pieces(docs: DataFrame, model: PieceModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode every whole text: ``doc_id``, ``n_pieces``, ``pieces`` (ids) and ``restored``, one row per input row.

    ``restored`` tells whether decoding the pieces gives the text again, byte for byte; it is NULL for a NULL text.
    NULL and empty texts have no pieces. Characters outside the vocabulary become their UTF-8 bytes.
    """
    rows = docs.select(F.col(id_col).alias("doc_id"), text_bytes(text_col).alias("text"))
    shared = docs.sparkSession.sparkContext.broadcast(model)  # as large as the vocabulary

    def run(batch: pa.RecordBatch) -> dict:
        encoder, texts = _encoder(shared.value), batch.column("text").to_pylist()
        found = encoder.encode(texts)
        restored = [None if text is None else encoder.decode(ids) == text for text, ids in zip(texts, found)]
        sizes = np.fromiter(map(len, found), np.int64, len(found))
        offsets = pa.array(np.concatenate(([0], np.cumsum(sizes))).astype(np.int32))
        return {
            "doc_id": batch.column("doc_id"), "n_pieces": pa.array(sizes), "pieces": pa.ListArray.from_arrays(offsets, pa.array(np.concatenate(found))),
            "restored": pa.array(restored, pa.bool_()),
        }

    return map_batches(rows, run, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, n_pieces long, pieces array<int>, restored boolean", PART_BYTES)


def decode_pieces(encoded: DataFrame, model: PieceModel, id_col: str = "doc_id", pieces_col: str = "pieces") -> DataFrame:
    """Turn rows of piece ids back into text: ``doc_id`` and ``text``; NULL for NULL."""
    rows = encoded.select(F.col(id_col).alias("doc_id"), F.col(pieces_col).alias("pieces"))
    shared = encoded.sparkSession.sparkContext.broadcast(model)

    def run(batch: pa.RecordBatch) -> dict:
        decode = _encoder(shared.value).decode
        texts = [None if x.as_py() is None else decode(np.array(x.as_py(), np.int64)).decode("utf-8", "replace") for x in batch.column("pieces")]
        return {"doc_id": batch.column("doc_id"), "text": pa.array(texts, pa.string())}

    return map_batches(rows, run, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, text string")
