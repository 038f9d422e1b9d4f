"""SentencePiece encoding and decoding in numpy, for whole batches of texts at once.

The distinct words of a batch are encoded together, those of equal length in one array. In a BPE model
each step makes the best merge of every word; a merge is found by looking up the pair of pieces.

In a unigram model words advance one character at a time, and each prefix remembers the last piece of
its best encoding (Viterbi). A candidate piece is found by hashing the substring and looking it up among
the sorted hashes of all pieces. Long words of a BPE model go the same way, since merging would take time
with the square of their length: a prefix has exactly one encoding there, and its last piece is the one
candidate that merging would leave standing next to the last piece before it.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airledger.llm.common import slices
from airledger.llm.lookup import Lookup
from airledger.llm.shingles import mixed

SPACE = "▁"
_WORD = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")
_BYTE = re.compile(r"<0x([0-9A-F]{2})>")
_BASE = 0x9E3779B97F4A7C15
_UNBASE = pow(_BASE, -1, 2**64)
_NEVER = -np.inf
#: Words longer than this are first cut where no piece could reach across.
_LONG_WORD = 48
#: Words that advance together; their state stays in the processor's cache.
_TOGETHER = 4096


def _merged(piece: str, scores: dict[str, float]) -> tuple[str, str, float] | None:
    """The last merge that builds the piece from its characters, and the lowest score before it."""
    parts, lowest = list(piece), np.inf
    while len(parts) > 2:
        options = [(scores.get(a + b, _NEVER), -i) for i, (a, b) in enumerate(zip(parts, parts[1:]))]
        score, i = max(options)
        if score == _NEVER:
            return None
        lowest, i = min(lowest, score), -i
        parts[i : i + 2] = [parts[i] + parts[i + 1]]
    return parts[0], parts[1], lowest


class PieceModel:
    """A SentencePiece vocabulary laid out for numpy. ``unigram`` tells how its scores are meant."""

    def __init__(self, pieces: list[str], scores: list[float], plain: list[bool], unigram: bool = False):
        """``plain`` marks pieces that stand for their own text, not control, unknown or byte pieces."""
        self.unigram = unigram
        self.unknown = len(pieces)
        bytes_of = [_BYTE.fullmatch(p) for p in pieces]
        self.byte_ids = np.zeros(256, np.int32)
        for i, m in enumerate(bytes_of):
            if m and not plain[i]:
                self.byte_ids[int(m[1], 16)] = i
        texts = [
            bytes([int(m[1], 16)]) if m and not ok else p.replace(SPACE, " ").encode() if ok else b""
            for p, m, ok in zip(pieces, bytes_of, plain)
        ]
        self.text = np.frombuffer(b"".join(texts), np.uint8)
        self.text_at = np.append(0, np.cumsum([len(t) for t in texts]))

        known = {p: float(s) for p, s, ok in zip(pieces, scores, plain) if ok}
        ids = {p: i for i, (p, ok) in enumerate(zip(pieces, plain)) if ok}
        self.scores = np.append(np.array(scores, np.float64), min(known.values()) - 10.0)
        self.longest = max(map(len, ids))
        self.left = np.full(len(pieces) + 1, -1, np.int64)
        self.right = np.full(len(pieces) + 1, -1, np.int64)
        self.formed = np.full(len(pieces) + 1, np.inf)  # a piece's merge; characters were always there
        if not unigram:
            for piece in [p for p in ids if len(p) > 1]:
                last = _merged(piece, known)
                if last is None or last[0] not in ids or last[1] not in ids:
                    del ids[piece]  # merging never leads to it
                    continue
                if last[2] < known[piece]:
                    raise ValueError(f"piece {piece!r} scores above a piece it is made of")
                i = ids[piece]
                self.left[i], self.right[i], self.formed[i] = ids[last[0]], ids[last[1]], known[piece]
            splits = [
                (ids[p[:k]] * (self.unknown + 1) + ids[p[k:]] + 1, i)
                for p, i in ids.items()
                for k in range(1, len(p))
                if p[:k] in ids and p[k:] in ids
            ]
            self.merges = Lookup(np.array([k for k, _ in splits] or [0], np.uint64)[: len(splits)])
            self.merged = np.array([i for _, i in splits], np.int64)
            self.merge_scores = self.scores[self.merged]
        self.pairs = {p[k : k + 2] for p in ids for k in range(len(p) - 1)}
        names = list(ids)
        keys = np.zeros(len(names), np.uint64)
        for length in {len(p) for p in names}:
            at = [i for i, p in enumerate(names) if len(p) == length]
            keys[at] = self._hashes(_characters([names[i] for i in at]))[:, -1]
        order = np.argsort(keys)
        self.keys, self.ids = keys[order], np.array([ids[p] for p in names], np.int32)[order]

    @classmethod
    def load(cls, path: str, unigram: bool = False) -> PieceModel:
        """Reads a SentencePiece ``.model`` file on the driver."""
        import sentencepiece

        m = sentencepiece.SentencePieceProcessor(model_file=path)
        ids = range(m.get_piece_size())
        plain = [not (m.is_control(i) or m.is_unknown(i) or m.is_byte(i) or m.is_unused(i)) for i in ids]
        return cls([m.id_to_piece(i) for i in ids], [m.get_score(i) for i in ids], plain, unigram)

    @staticmethod
    def _hashes(characters: np.ndarray) -> np.ndarray:
        """Running sums per row, from which the hash of any substring follows."""
        steps = np.full(characters.shape[1], _BASE, np.uint64)
        steps[0] = 1
        return np.cumsum(mixed(characters + np.uint64(1)) * np.multiply.accumulate(steps), axis=1, dtype=np.uint64)

    def _find(self, hashes: np.ndarray) -> np.ndarray:
        place = np.minimum(np.searchsorted(self.keys, hashes), len(self.keys) - 1)
        return np.where(self.keys[place] == hashes, self.ids[place], -1)

    def _stay_apart(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether merging the text of two neighbouring pieces would give those two pieces.

        Undoes both pieces' merges, latest first. At each step the pieces that touched then must have
        had no merge across the border that came before the next merge of either.
        """
        apart = np.ones(len(a), bool)
        open_ = np.flatnonzero((a != self.unknown) & (b != self.unknown))
        x, y = a[open_].astype(np.int64), b[open_].astype(np.int64)
        left_next = np.full(len(x), _NEVER)
        right_next = np.full(len(x), _NEVER)
        while len(open_):
            place = self.merges.find((x * (self.unknown + 1) + y + 1).astype(np.uint64))
            score = np.where(place >= 0, self.merge_scores[place], _NEVER)
            crossed = (place >= 0) & (score > left_next) & (score >= right_next)
            apart[open_[crossed]] = False
            undo_right = self.formed[y] <= self.formed[x]
            more = ~crossed & (np.minimum(self.formed[x], self.formed[y]) < np.inf)
            left_next = np.where(undo_right, left_next, self.formed[x])[more]
            right_next = np.where(undo_right, self.formed[y], right_next)[more]
            x, y = np.where(undo_right, x, self.right[x])[more], np.where(undo_right, self.left[y], y)[more]
            open_ = open_[more]
        return apart

    def encode_words(self, words: list[str]) -> list[list[int]]:
        """The pieces of each word; a character without a piece comes as its UTF-8 bytes' pieces."""
        ids, at = self.encode_all(words)
        return [x.tolist() for x in np.split(ids, at[1:-1])] if words else []

    def encode_all(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The words' pieces end to end, and where each word's begin."""
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        sizes = np.zeros(len(words), np.int64)
        found: list[tuple[np.ndarray, np.ndarray]] = []  # words, and their pieces end to end
        for length in np.unique(lengths[lengths > 0]).tolist():
            places = np.flatnonzero(lengths == length)
            if length > _LONG_WORD:
                parts = [self._cut(words[i]) for i in places]
                if any(len(x) > 1 for x in parts):
                    ids, at = self.encode_all(list(chain.from_iterable(parts)))
                    sizes[places] = np.diff(at[np.append(0, np.cumsum([len(x) for x in parts]))])
                    found.append((places, ids))
                    continue
            for first in range(0, len(places), _TOGETHER):
                at = places[first : first + _TOGETHER]
                together = [words[i] for i in at]
                if self.unigram or length > _LONG_WORD:
                    pieces = list(self._advance(together, length))
                    sizes[at] = [len(x) for x in pieces]
                    found.append((at, np.fromiter(chain.from_iterable(pieces), np.int64)))
                    continue
                for rows, pieces in self._merge(together):
                    sizes[at[rows]] = pieces.shape[1]
                    found.append((at[rows], pieces.ravel()))
        bounds = np.append(0, np.cumsum(sizes))
        ids = np.zeros(bounds[-1], np.int64)
        for at, pieces in found:
            ids[_gathered(bounds[at], sizes[at])] = pieces
        return self._spelled(ids, bounds)

    def _merge(self, words: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Merges the best pair of each word until none is left; of equal ones, the first.

        Gives words by number, and a row of pieces for each. A character without a piece comes as -1 less
        its code point.
        """
        characters = _characters(words)
        ids = self._find(self._hashes(characters.reshape(-1, 1))[:, 0]).reshape(characters.shape).astype(np.int64)
        ids = np.where(ids < 0, -1 - characters.astype(np.int64), ids)
        places = self._pairs(ids[:, :-1], ids[:, 1:])
        rows = np.arange(len(words))
        while ids.shape[1] > 1 and len(rows):
            scores = np.where(places >= 0, self.merge_scores[places], _NEVER)
            best = scores.argmax(axis=1)
            merges = scores[np.arange(len(rows)), best] > _NEVER
            if not merges.all():
                yield rows[~merges], ids[~merges]
                rows, ids, places, best = rows[merges], ids[merges], places[merges], best[merges]
            n, width = ids.shape
            each = np.arange(n)
            ids[each, best] = self.merged[places[each, best]]
            ids = ids[np.arange(width) != best[:, None] + 1].reshape(n, width - 1)
            places = places[np.arange(width - 1) != best[:, None]].reshape(n, width - 2)
            for left in (best - 1, best):  # the new piece's pairs with its neighbours
                at = np.flatnonzero((left >= 0) & (left < width - 2))
                left = left[at]
                places[at, left] = self._pairs(ids[at, left], ids[at, left + 1])
        if len(rows):
            yield rows, ids

    def _pairs(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """The places of the merges of neighbouring pieces, or -1."""
        keys = np.where((a < 0) | (b < 0), 0, a * (self.unknown + 1) + b + 1)
        return self.merges.find(keys.ravel().astype(np.uint64)).reshape(keys.shape)

    def _spelled(self, ids: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Puts the pieces of its bytes in place of each character that has none."""
        odd = ids < 0
        if not odd.any():
            return ids, at
        characters = (-1 - ids[odd]).astype(np.uint32)
        sizes = np.ones(len(ids), np.int64)
        sizes[odd] = 1 + (characters > 0x7F) + (characters > 0x7FF).astype(int) + (characters > 0xFFFF)
        data = characters.tobytes().decode("utf-32-le").encode()
        spelled = np.repeat(ids, sizes)
        spelled[np.repeat(odd, sizes)] = self.byte_ids[np.frombuffer(data, np.uint8)]
        return spelled, np.append(0, np.cumsum(sizes))[at]

    def _cut(self, word: str) -> list[str]:
        cuts = [0, *(i for i in range(1, len(word)) if word[i - 1 : i + 1] not in self.pairs), len(word)]
        return [word[a:b] for a, b in zip(cuts, cuts[1:])]

    def _advance(self, words: list[str], length: int) -> Iterator[list[int]]:
        n = len(words)
        # By position first, so that one step of all words reads memory in order.
        sums = np.zeros((length + 1, n), np.uint64)
        sums[1:] = self._hashes(_characters(words)).T
        last = np.full((length + 1, n), -1, np.int32)  # each prefix's last piece,
        start = np.zeros((length + 1, n), np.int32)  # and where that begins
        total = np.full((length + 1, n), _NEVER)
        total[0] = 0.0
        undone = [pow(_UNBASE, k, 2**64) for k in range(length)]
        for end in range(1, length + 1):
            at = np.arange(n)
            for begin in range(max(0, end - self.longest), end):
                piece = self._find((sums[end, at] - sums[begin, at]) * np.uint64(undone[begin]))
                if begin == end - 1:
                    piece = np.where(piece < 0, self.unknown, piece)
                known = np.flatnonzero(piece >= 0)
                rows, piece = at[known], piece[known]
                if self.unigram:
                    score = total[begin, rows] + self.scores[piece]
                elif begin:
                    score = np.where(self._stay_apart(last[begin, rows], piece), 0.0, _NEVER)
                else:
                    score = np.zeros(len(rows))
                better = score > total[end, rows]
                rows = rows[better]
                total[end, rows], last[end, rows], start[end, rows] = score[better], piece[better], begin
                if not self.unigram and len(rows):
                    # In a BPE model a prefix has one last piece; words that have found it are done.
                    at = np.delete(at, known[better])
        last, start = last.T, start.T
        unknown = (last == self.unknown).any(axis=1)
        for word, begins, pieces, odd in zip(words, start.tolist(), last.tolist(), unknown.tolist()):
            found, end = [], length
            while end:
                found.append(pieces[end])
                if odd and pieces[end] == self.unknown:
                    found[-1:] = self.byte_ids[list(word[begins[end] : end].encode())].tolist()[::-1]
                end = begins[end]
            yield found[::-1]

    def decode(self, ids: np.ndarray, at: np.ndarray) -> list[str]:
        """The texts whose pieces lie between consecutive bounds ``at`` of ``ids``."""
        sizes = np.diff(self.text_at)[ids]
        data = self.text[_gathered(self.text_at[ids], sizes)].tobytes()
        ends = np.append(0, np.cumsum(sizes))[at]
        return [data[a:b].decode("utf-8", "replace").removeprefix(" ") for a, b in zip(ends, ends[1:])]


def _characters(words: list[str]) -> np.ndarray:
    joined = "".join(words).encode("utf-32-le", "surrogatepass")
    return np.frombuffer(joined, np.uint32).reshape(len(words), -1).astype(np.uint64)


def _gathered(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The places start, start + 1, ... of runs of the given sizes, one run after the other."""
    before = np.cumsum(sizes) - sizes
    return np.arange(int(sizes.sum())) + np.repeat(starts - before, sizes)


class Encoder:
    """Encodes texts with one model."""

    def __init__(self, model: PieceModel):
        self.model = model

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The texts' pieces end to end, and where each text's begin."""
        words, bounds = _words(texts)
        coded = words.dictionary_encode()
        flat, at = self.model.encode_all([SPACE + w for w in coded.dictionary.to_numpy(zero_copy_only=False)])
        which = coded.indices.to_numpy()
        sizes = np.diff(at)[which]
        ids = flat.astype(np.int32)[_gathered(at[:-1][which], sizes)]
        return ids, np.append(0, np.cumsum(sizes))[bounds]


def _words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The texts' words without the space sign that starts each, and where each text's words begin.

    A word is a run of spaces and what follows it up to the next space; further spaces of the run
    stay in front of it as space signs.
    """
    texts = pc.replace_substring(pc.fill_null(texts, "").cast(pa.large_string()), " ", SPACE)
    runs = pc.match_substring_regex(texts, f"^{SPACE}|{SPACE}{SPACE}|{SPACE}$")
    single = pc.split_pattern(texts, SPACE)
    if not pc.any(runs).as_py():
        empty = pc.equal(texts, "").to_numpy(zero_copy_only=False)
        lists = pc.if_else(empty, pa.scalar([], single.type), single) if empty.any() else single
    else:
        lists = pa.array(
            [
                [w[1:] for w in _WORD.findall(SPACE + t.as_py())] if odd.as_py() else s.as_py() if len(t.as_py()) else []
                for t, s, odd in zip(texts, single, runs)
            ],
            single.type,
        )
    return lists.flatten(), np.append(0, np.cumsum(pc.list_value_length(lists).to_numpy(), dtype=np.int64))


def encode_documents(docs: DataFrame, model: PieceModel, id_column: str = "doc_id") -> DataFrame:
    """Per row: ``doc_id``, ``n_tokens``, ``token_ids`` and ``restored``.

    ``restored`` tells whether decoding the tokens gives the text back; it does unless the text holds
    the model's own sign for a space. A null or empty text has no tokens.
    """
    rows = docs.select(F.col(id_column).alias("doc_id"), "text")
    held = docs.sparkSession.sparkContext.broadcast(Encoder(model))

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = held.value
        for batch in batches:
            for part in slices(batch, "text"):
                ids, at = encoder.encode(part.column("text"))
                restored = [a == (b.as_py() or "") for a, b in zip(encoder.model.decode(ids, at), part.column("text"))]
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(np.diff(at)),
                     pa.ListArray.from_arrays(pa.array(at, pa.int32()), pa.array(ids)), pa.array(restored, pa.bool_())],
                    ["doc_id", "n_tokens", "token_ids", "restored"],
                )

    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(encoded, f"doc_id {kind}, n_tokens long, token_ids array<int>, restored boolean")


def decode_documents(tokens: DataFrame, model: PieceModel) -> DataFrame:
    """``doc_id`` and ``text`` from ``doc_id`` and ``token_ids``; null tokens give a null text."""
    held = tokens.sparkSession.sparkContext.broadcast(model)

    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = [x.values.to_numpy() if x.is_valid else np.zeros(0, np.int32) for x in batch.column("token_ids")]
            at = np.append(0, np.cumsum([len(x) for x in ids], dtype=np.int64))
            texts = held.value.decode(np.concatenate([np.zeros(0, np.int32), *ids]), at)
            valid = batch.column("token_ids").is_valid().to_pylist()
            texts = pa.array([t if ok else None for t, ok in zip(texts, valid)], pa.string())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), texts], ["doc_id", "text"])

    rows = tokens.select("doc_id", "token_ids")
    return rows.mapInArrow(decoded, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, text string")
