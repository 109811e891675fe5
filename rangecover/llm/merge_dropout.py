"""SentencePiece encoding with seeded merge dropout, and its lossless decoding.

Byte-pair pieces are built by merging neighbours, best pair first. Here each
candidate merge may be skipped, decided by a hash of the seed, the word, the
letters' place in it, the piece and a number that is drawn for each place in each
document. So a model sees words split in different ways, also within a
document, while every run gives the same tokens (Provilkov et al., "BPE-Dropout",
2020). With a rate of 0 the tokens are those of the SentencePiece library.
"""

from __future__ import annotations

import heapq
import os
import re
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rangecover.llm.arrow import groups

SPACE = "▁"
NO_MERGE = np.iinfo(np.int32).max
PAD = -1

#: No piece reaches over the start of a word or over a line end.
WORD = re.compile(r" *[^ \n]+|\n| +")

#: Longer words are merged one by one from a queue, not side by side with others.
LONGEST = 64
CHUNK = 1_000_000

#: A word is split in so many ways; its document and place in the text draw one of them.
DRAWS = 32


class Pieces:
    """The vocabulary of a SentencePiece byte-pair model, and which pieces merge into which."""

    def __init__(self, model: bytes):
        processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        ids = range(processor.get_piece_size())
        self.byte_ids = np.full(256, -1)
        normal = {}
        for i in ids:
            piece = processor.id_to_piece(i)
            if processor.is_byte(i):
                self.byte_ids[int(piece[3:5], 16)] = i
            elif not (processor.is_control(i) or processor.is_unknown(i)):
                normal[piece] = i
        if (self.byte_ids < 0).any() or any("\n" in p or SPACE in p.lstrip(SPACE) for p in normal):
            raise ValueError("the model needs byte pieces, and no piece may reach over a word's start or a line end")
        self.size = len(ids)
        self.letter = -2 - np.arange(0x110000, dtype=np.int32)  # characters without a piece of their own
        for piece, i in normal.items():
            if len(piece) == 1:
                self.letter[ord(piece)] = i
        self.letter[ord(" ")], self.letter[ord(SPACE)] = self.letter[ord(SPACE)], -2 - ord(SPACE)
        pairs = {normal[p[:k]] * self.size + normal[p[k:]]: i for p, i in normal.items() for k in range(1, len(p)) if p[:k] in normal and p[k:] in normal}
        self.pairs = np.full(1 << (4 * len(pairs)).bit_length(), -1)  # a hash table; a pair whose slot is taken goes to the next free one
        self.merged = np.full(len(self.pairs), -1, np.int32)
        for pair, slot in zip(pairs, self._slots(np.array(list(pairs), np.int64)).tolist(), strict=True):
            while self.pairs[slot] >= 0:
                slot = (slot + 1) % len(self.pairs)
            self.pairs[slot], self.merged[slot] = pair, pairs[pair]
        scores = np.array([processor.get_score(i) for i in ids])
        self.rank = np.unique(-scores, return_inverse=True)[1].astype(np.int32)

    def merge(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The piece that two neighbours make, or -1."""
        pair = np.where((left >= 0) & (right >= 0), left.astype(np.int64) * self.size + right, -1)
        slot = self._slots(pair)
        held = self.pairs[slot]
        merged = np.where(held == pair, self.merged[slot], -1)
        late = np.nonzero((held != pair) & (held >= 0) & (pair >= 0))
        while len(late[0]):
            slot[late] = (slot[late] + 1) % len(self.pairs)
            held = self.pairs[slot[late]]
            merged[late] = np.where(held == pair[late], self.merged[slot[late]], -1)
            late = tuple(x[(held != pair[late]) & (held >= 0)] for x in late)
        return merged

    def _slots(self, pair: np.ndarray) -> np.ndarray:
        return (pair * 0x9E3779B97F4A7C1 >> 32) & (len(self.pairs) - 1)

    def order(self, left: np.ndarray, right: np.ndarray, place: np.ndarray, key: np.ndarray, rate: float) -> np.ndarray:
        """How early two neighbours merge; never, if they make no piece or the merge is skipped."""
        merged = self.merge(left, right)
        return np.where((merged < 0) | _skipped(key, place, merged, rate), NO_MERGE, self.rank[merged])

    def split(self, letters: np.ndarray, keys: np.ndarray, rate: float) -> np.ndarray:
        """The pieces of many words at once; each row of ``letters`` is a word filled up with PAD."""
        done = np.full(letters.shape, PAD, np.int32)
        symbols, rows, columns = letters, np.arange(len(letters)), np.arange(letters.shape[1])
        places = np.broadcast_to(columns.astype(np.int32), letters.shape)
        order = self.order(symbols[:, :-1], symbols[:, 1:], places[:, :-1], keys[:, None], rate)
        while len(rows):
            j = order.argmin(axis=1)
            busy = order[np.arange(len(rows)), j] < NO_MERGE
            if not busy.all():
                done[rows[~busy], : symbols.shape[1]] = symbols[~busy]
                rows, symbols, places, order, keys, j = (x[busy] for x in (rows, symbols, places, order, keys, j))
                if not len(rows):
                    break
            at, width = np.arange(len(rows)), symbols.shape[1]
            merged = self.merge(symbols[at, j], symbols[at, j + 1])
            kept = columns[: width - 1] + (columns[: width - 1] > j[:, None])
            symbols, places = np.take_along_axis(symbols, kept, 1), np.take_along_axis(places, kept, 1)
            symbols[at, j] = merged
            if width == 2:
                done[rows, :1] = symbols
                break
            order = np.take_along_axis(order, np.minimum(kept[:, :-1] + (columns[: width - 2] == j[:, None]), width - 2), 1)
            for k in (j - 1, j):
                ok = (k >= 0) & (k < width - 2)
                a, k = at[ok], k[ok]
                order[a, k] = self.order(symbols[a, k], symbols[a, k + 1], places[a, k], keys[ok], rate)
        return done

    def split_long(self, letters: np.ndarray, key: np.uint64, rate: float) -> np.ndarray:
        """The pieces of one word, by a queue of candidate merges."""
        symbols, n = letters.tolist(), len(letters)
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        place = np.arange(n - 1)
        first = self.order(letters[:-1], letters[1:], place, np.full(n - 1, key), rate)
        queue = [(int(first[i]), i, symbols[i], symbols[i + 1]) for i in np.flatnonzero(first < NO_MERGE).tolist()]
        heapq.heapify(queue)
        while queue:
            _, i, left, right = heapq.heappop(queue)
            j = after[i] if symbols[i] is not None else n
            if j >= n or symbols[i] != left or symbols[j] != right:
                continue
            symbols[i], symbols[j] = int(self.merge(np.array([left]), np.array([right]))[0]), None
            after[i] = after[j]
            if after[j] < n:
                before[after[j]] = i
            for a, b in ((before[i], i), (i, after[i])):
                if a >= 0 and b < n:
                    rank = int(self.order(np.array([symbols[a]]), np.array([symbols[b]]), np.array([a]), np.array([key]), rate)[0])
                    if rank < NO_MERGE:
                        heapq.heappush(queue, (rank, a, symbols[a], symbols[b]))
        return np.array([s for s in symbols if s is not None], np.int32)

    def encode(self, texts: list[str], keys: list[int], rate: float, seed: int = 0) -> tuple[np.ndarray, np.ndarray]:
        """The tokens of all texts in a row, and where each text's end; ``keys`` are hashes of the documents."""
        own: defaultdict[str, int] = defaultdict()
        own.default_factory = own.__len__  # words are numbered as they come
        found, ends = [], []
        for text in texts:
            if text:
                found.extend(map(own.__getitem__, WORD.findall(" " + text)))
            ends.append(len(found))
        words, found = list(own), np.array(found, np.int64)
        count = np.diff(ends, prepend=0)
        place = np.arange(len(found)) - np.repeat(np.array(ends, np.int64) - count, count)
        draw = _mixed(np.repeat(np.array(keys, np.uint64), count), place) % np.uint64(DRAWS if rate else 1)
        chosen, uses = np.unique(found * DRAWS + draw.astype(np.int64), return_inverse=True)
        which, draw = np.divmod(chosen, DRAWS)
        word_keys = np.array([xxhash.xxh64_intdigest(w, seed) for w in words], np.uint64)
        tokens, stops = self._encode_words([words[i] for i in which.tolist()], _mixed(word_keys[which], draw), rate)
        sizes = np.diff(stops, prepend=0)
        count = sizes[uses]
        total = np.concatenate([[0], np.cumsum(count)])
        at = np.repeat((stops - sizes)[uses] - total[:-1], count) + np.arange(total[-1])
        return tokens[at], total[ends]

    def _encode_words(self, words: list[str], keys: np.ndarray, rate: float) -> tuple[np.ndarray, np.ndarray]:
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        letters = self.letter[np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)]
        starts, parts, owners = np.cumsum(lengths) - lengths, [], []
        least = 0
        for most in (1, 4, 6, 8, 10, 12, 16, 24, LONGEST):
            some = np.flatnonzero((lengths > least) & (lengths <= most))
            least = most
            if len(some):
                columns = np.arange(most)
                rows = np.where(columns < lengths[some, None], letters[np.minimum(starts[some, None] + columns, len(letters) - 1)], PAD)
                rows = self.split(rows, keys[some], rate) if most > 1 else rows
                parts.append(rows[rows != PAD])
                owners.append(np.repeat(some, (rows != PAD).sum(axis=1)))
        for i in np.flatnonzero(lengths > LONGEST):
            parts.append(self.split_long(letters[starts[i] : starts[i] + lengths[i]], keys[i], rate))
            owners.append(np.full(len(parts[-1]), i))
        if not parts:
            return np.empty(0, np.int32), np.zeros(len(words), np.int64)
        owner = np.concatenate(owners)
        order = np.argsort(owner, kind="stable")
        tokens, owner = self._with_bytes(np.concatenate(parts)[order], owner[order])
        return tokens, np.cumsum(np.bincount(owner, minlength=len(words)))

    def _with_bytes(self, symbols: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Characters without a piece become the pieces of their UTF-8 bytes."""
        odd = symbols < PAD
        if not odd.any():
            return symbols, owner
        characters, which = np.unique(-2 - symbols[odd], return_inverse=True)
        spelled = [self.byte_ids[list(chr(c).encode())] for c in characters]
        table, size = np.zeros((len(spelled), 4), np.int32), np.array([len(s) for s in spelled])
        for i, s in enumerate(spelled):
            table[i, : len(s)] = s
        count = np.ones(len(symbols), np.int64)
        count[odd] = size[which]
        out, at = np.repeat(symbols, count), (np.cumsum(count) - count)[odd]
        for k in range(4):
            more = size[which] > k
            out[at[more] + k] = table[which[more], k]
        return out, np.repeat(owner, count)


@lru_cache(maxsize=2)
def spellings(model: bytes) -> list[bytes]:
    """The bytes that each piece stands for; all that decoding needs of a model."""
    processor = sentencepiece.SentencePieceProcessor(model_proto=model)

    def spelled(i: int) -> bytes:
        piece = processor.id_to_piece(i)
        if processor.is_byte(i):
            return bytes([int(piece[3:5], 16)])
        return b"" if processor.is_control(i) or processor.is_unknown(i) else piece.replace(SPACE, " ").encode()

    return [spelled(i) for i in range(processor.get_piece_size())]


def spell(raw: list[bytes], tokens: list[int]) -> str:
    """The text again; the first piece starts with a space that the encoder added."""
    return b"".join([raw[t] for t in tokens])[1:].decode()


def _mixed(key: np.ndarray, place: np.ndarray) -> np.ndarray:
    """A hash of a 64-bit key and a small number."""
    mixed = (key ^ (key >> np.uint64(32))) + (place.astype(np.uint64) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
    mixed = (mixed ^ (mixed >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    return mixed ^ (mixed >> np.uint64(31))


def _skipped(key: np.ndarray, place: np.ndarray, merged: np.ndarray, rate: float) -> np.ndarray:
    if not rate:
        return np.zeros(1, bool)
    mixed = (key + place.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) ^ (merged.astype(np.uint64) * np.uint64(0xC2B2AE3D27D4EB4F))
    mixed = (mixed ^ (mixed >> np.uint64(31))) * np.uint64(0xD6E8FEB86659FD93)
    return (mixed >> np.uint64(32)) < np.uint64(int(rate * (1 << 32)))


@lru_cache(maxsize=2)
def _pieces(model: bytes) -> Pieces:
    return Pieces(model)


def default_model() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def encode(docs: DataFrame, model_path: str, rate: float = 0.1, seed: int = 0, text_col: str = "text") -> DataFrame:
    """``docs`` with a last column ``tokens``; null texts have null tokens, empty ones none.

    ``rate`` is the share of merges that are skipped and ``seed`` picks which.
    Rows of one ``doc_id`` and text get the same tokens. An input column
    ``tokens`` is replaced.
    """
    with open(model_path, "rb") as file:
        model = file.read()
    docs = docs.drop("tokens")
    place, columns = docs.columns.index(text_col), docs.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = _pieces(model)
        for batch in batches:
            for a, b in groups(pc.utf8_length(batch.column(place)).fill_null(0).to_pylist(), CHUNK):
                *own, key = batch.slice(a, b - a).columns
                texts = own[place].fill_null("").to_pylist()
                tokens, ends = pieces.encode(texts, [k & 0xFFFFFFFFFFFFFFFF for k in key.to_pylist()], rate, seed & 0xFFFFFFFFFFFFFFFF)
                lists = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], ends]), pa.int32()), pa.array(tokens, pa.int32()), mask=own[place].is_null())
                yield pa.RecordBatch.from_arrays([*own, lists], [*columns, "tokens"])

    keyed = docs.select("*", F.xxhash64(F.lit(seed), F.col("doc_id")).alias("merge key"))
    return keyed.mapInArrow(run, T.StructType([*docs.schema, T.StructField("tokens", T.ArrayType(T.IntegerType()))]))


def decode(encoded: DataFrame, model_path: str) -> DataFrame:
    """``encoded`` with a last column ``decoded``, the texts of ``tokens``; null stays null."""
    with open(model_path, "rb") as file:
        model = file.read()
    encoded = encoded.drop("decoded")
    place, columns = encoded.columns.index("tokens"), encoded.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        raw = spellings(model)
        for batch in batches:
            for begin, end in groups(pc.list_value_length(batch.column(place)).fill_null(0).to_pylist(), CHUNK):
                own = batch.slice(begin, end - begin).columns
                tokens, ends, known = own[place].values.to_numpy(), own[place].offsets.to_pylist(), own[place].is_valid().to_pylist()
                texts = [spell(raw, tokens[a:b].tolist()) if ok else None for a, b, ok in zip(ends[:-1], ends[1:], known, strict=True)]
                yield pa.RecordBatch.from_arrays([*own, pa.array(texts, pa.string())], [*columns, "decoded"])

    return encoded.mapInArrow(run, T.StructType([*encoded.schema, T.StructField("decoded", T.StringType())]))
