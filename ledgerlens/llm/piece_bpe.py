"""SentencePiece BPE encoding and decoding in vectorised merge rounds.

A text becomes words that no piece of the vocabulary can join, and every distinct
word of a few megabytes of text is encoded once.  All their symbols lie in one flat
array.  Each round finds the best-ranked pair of every word, merges its occurrences
from the left in all words at once, and drops the words that have no pair left.
"""

from __future__ import annotations

import codecs
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2 as model_pb2

from .words import text_slices

#: How the vocabulary writes a space.
SPACE = "▁"
_NONE = -1
_UNRANKED = np.iinfo(np.int32).max
# Decoding replaces every byte that is no UTF-8 by a character of its own.
codecs.register_error("replace_each_byte", lambda error: ("�", error.start + 1))


def _bytes_of(texts: pa.Array) -> np.ndarray:
    """The bytes of all strings of an array without an offset, one after the other."""
    return np.frombuffer(texts.buffers()[2] or b"", np.uint8)[:np.frombuffer(texts.buffers()[1], np.int32)[len(texts)]]


class _PairTable:
    """The piece that two symbols join to, for arrays of symbols."""

    def __init__(self, pairs: dict[tuple[int, int], int]):
        keys = np.array([a << 32 | b for a, b in pairs], np.int64)
        order = np.argsort(keys)
        self.keys = np.append(keys[order], np.iinfo(np.int64).max)
        self.values = np.append(np.array([*pairs.values()], np.int32)[order], _NONE)

    def find(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = left.astype(np.int64) << 32 | right
        at = np.searchsorted(self.keys, keys)
        return np.where(self.keys[at] == keys, self.values[at], _NONE)


class PieceModel:
    """A SentencePiece BPE vocabulary with byte fallback.

    Symbols are the numbers of pieces in the vocabulary; a character that is no piece is its code point plus
    the size of the vocabulary.
    """

    def __init__(self, path: str):
        spec = model_pb2.ModelProto()
        with open(path, "rb") as file:
            spec.ParseFromString(file.read())
        kind = model_pb2.ModelProto.SentencePiece
        rule = spec.normalizer_spec
        if (spec.trainer_spec.model_type != model_pb2.TrainerSpec.BPE or not spec.trainer_spec.byte_fallback
                or rule.precompiled_charsmap or rule.remove_extra_whitespaces or not rule.add_dummy_prefix
                or any(p.type in (kind.USER_DEFINED, kind.UNUSED) for p in spec.pieces)):
            raise ValueError("only BPE models with byte fallback, plain normalisation and no user-defined pieces are supported")
        self.size = len(spec.pieces)
        pieces = {p.piece: i for i, p in enumerate(spec.pieces) if p.type == kind.NORMAL}
        if any(SPACE in p.lstrip(SPACE) for p in pieces):
            raise ValueError("pieces that go on after a word's end are not supported")
        scores = np.array([-p.score for p in spec.pieces])
        normal = np.array([*pieces.values()])
        self.rank = np.full(self.size + 1, _UNRANKED, np.int32)  # the last entry is that of no piece
        self.rank[normal] = np.unique(scores[normal], return_inverse=True)[1]
        self.bytes = np.zeros(256, np.int32)
        surfaces, self.silent, self.spaced = [], np.zeros(self.size, bool), np.zeros(self.size, bool)
        for i, p in enumerate(spec.pieces):
            if p.type == kind.BYTE:
                self.bytes[int(p.piece[1:-1], 16)] = i
                surfaces.append(bytes([int(p.piece[1:-1], 16)]))
            else:
                surfaces.append({kind.CONTROL: "", kind.UNKNOWN: spec.trainer_spec.unk_surface}.get(
                    p.type, p.piece.replace(SPACE, " ")).encode())
                self.silent[i] = p.type == kind.CONTROL
                self.spaced[i] = p.type == kind.NORMAL and p.piece.startswith(SPACE)
        self.surfaces = pa.array(surfaces, pa.binary())
        symbol = lambda text: pieces.get(text, self.size + ord(text) if len(text) == 1 else None)
        self.letters = np.arange(self.size, self.size + 0x110000, dtype=np.int32)
        self.letters[[ord(p) for p in pieces if len(p) == 1]] = [i for p, i in pieces.items() if len(p) == 1]
        self.letters[ord(" ")] = self.letters[ord(SPACE)]
        joined = {(symbol(p[:k]), symbol(p[k:])): i for p, i in pieces.items() for k in range(1, len(p))}
        self.pairs = _PairTable({(a, b): i for (a, b), i in joined.items() if a is not None and b is not None})
        self.neighbours = _PairTable({(symbol(p[k]), symbol(p[k + 1])): 1 for p in pieces for k in range(len(p) - 1)})
        self._find_order(pieces)

    def _find_order(self, pieces: dict[str, int]) -> None:
        """Find the ranks whose merges must go one at a time, and whether the last rank's can go in one sweep.

        A merge can open a better pair than its own, which then comes before its other occurrences.  For that, the
        better piece must hold the merged one and a neighbour that neither part would have joined before.
        """
        rank = {p: int(self.rank[i]) for p, i in pieces.items()}
        single, last = set(), max(rank.values(), default=0)
        for whole, best in rank.items():
            for i in range(1, len(whole) - 1):
                for j in range(i + 1, len(whole)):
                    for merged, other in ((whole[:j], whole[i:]), (whole[i:], whole[:j])):
                        if best <= rank.get(merged, -1) <= rank.get(other, _UNRANKED):
                            single.add(rank[merged])
        self.single = np.zeros(last + 1, bool)
        self.single[[*single]] = True
        ends = [p for p, r in rank.items() if r == last and len(p) > 1]
        inside = any(p in whole for whole, r in rank.items() if r < last for p in ends)
        self.sweep_rank = _UNRANKED - 1 if inside else last

    def merge(self, symbols: np.ndarray, begins: np.ndarray) -> np.ndarray:
        """Merge the symbols of words that start at `begins` in place; returns which positions still hold one."""
        alive = np.ones(len(symbols), bool)
        place = np.arange(len(symbols))
        first = np.zeros(len(symbols), bool)
        first[begins] = True
        found = np.full(len(symbols), _NONE, np.int32)
        inner = np.flatnonzero(~first) - 1
        # No piece holds such neighbours, so the word can be cut between them.
        apart = self.neighbours.find(symbols[inner], symbols[inner + 1]) == _NONE
        first[inner[apart] + 1] = True
        inner = inner[~apart]
        found[inner] = self.pairs.find(symbols[inner], symbols[inner + 1])
        while len(place):
            starts = np.flatnonzero(first)
            sizes = np.diff(starts, append=len(first))
            ranks = self.rank[found]
            best = np.minimum.reduceat(ranks, starts)
            for word in np.flatnonzero(best == self.sweep_rank):
                self._sweep(symbols, alive, place[starts[word]:starts[word] + sizes[word]])
            open_words = (best != _UNRANKED) & (best != self.sweep_rank)
            hit = np.flatnonzero(ranks == np.repeat(np.where(open_words, best, -1), sizes))
            if not len(hit):
                break
            # Of pairs that overlap in a row, every other one merges, from the left.
            head = np.diff(hit, prepend=-2) != 1
            in_row = np.arange(len(hit)) - np.flatnonzero(head)[np.cumsum(head) - 1]
            word = np.repeat(np.arange(len(starts)), sizes)[hit]
            hit = hit[(in_row % 2 == 0) & (~self.single[ranks[hit]] | (np.diff(word, prepend=-1) != 0))]
            symbols[place[hit]] = found[hit]
            alive[place[hit + 1]] = False
            stays = np.repeat(open_words, sizes)
            stays[hit + 1] = False
            changed = np.zeros(len(place), bool)
            changed[hit] = True
            place, first, found, changed = place[stays], first[stays], found[stays], changed[stays]
            last = np.append(first[1:], True)
            found[changed & last] = _NONE
            changed = np.flatnonzero((changed | np.append(changed[1:], False)) & ~last)
            found[changed] = self.pairs.find(symbols[place[changed]], symbols[place[changed + 1]])
        return alive

    def _sweep(self, symbols: np.ndarray, alive: np.ndarray, places: np.ndarray) -> None:
        """Merge a word whose pairs all have the last rank, such as a run of spaces, in one pass from the left."""
        kept: list[int] = []
        pieces: list[int] = []
        for place, piece in zip(places.tolist(), symbols[places].tolist()):
            kept.append(place)
            pieces.append(piece)
            while len(pieces) > 1 and (both := self._joined(pieces[-2], pieces[-1])) != _NONE:
                pieces[-2:] = [both]
                kept.pop()
        alive[places] = False
        alive[kept] = True
        symbols[kept] = pieces

    @lru_cache(maxsize=4096)
    def _joined(self, left: int, right: int) -> int:
        return int(self.pairs.find(np.array([left]), np.array([right]))[0])

    def encode_words(self, words: pa.BinaryArray) -> pa.ListArray:
        """The token ids of words, all of their merges done side by side."""
        offsets = np.frombuffer(words.buffers()[1], np.int32)[words.offset:words.offset + len(words) + 1]
        data = np.frombuffer(words.buffers()[2] or b"", np.uint8)[offsets[0]:offsets[-1]]
        letters_to = np.append(0, np.cumsum((data & 0xC0) != 0x80))[offsets - offsets[0]]
        symbols = self.letters[np.frombuffer(data.tobytes().decode().encode("utf-32-le"), np.uint32)]
        alive = self.merge(symbols, letters_to[:-1])
        upto = np.append(0, np.cumsum(alive))[letters_to]
        symbols = symbols[alive]
        unknown = symbols >= self.size
        if not unknown.any():
            return pa.ListArray.from_arrays(pa.array(upto, pa.int32()), pa.array(symbols))
        # A character that is no piece is spelt in bytes.
        spelt = [chr(c).encode() for c in (symbols[unknown] - self.size).tolist()]
        sizes = np.ones(len(symbols), np.int64)
        sizes[unknown] = [*map(len, spelt)]
        ids, as_bytes = np.repeat(symbols, sizes), np.repeat(unknown, sizes)
        ids[as_bytes] = self.bytes[np.frombuffer(b"".join(spelt), np.uint8)]
        return pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(sizes))[upto], pa.int32()), pa.array(ids))

    def encode(self, texts: pa.StringArray) -> pa.ListArray:
        """The token ids of texts; null and empty ones have none."""
        texts = pc.replace_substring(pc.fill_null(texts, ""), SPACE, " ")
        size = pc.binary_length(texts).to_numpy()
        texts = pc.binary_join_element_wise(pc.if_else(pa.array(size > 0), " ", ""), texts, "")
        ends = np.cumsum(size + (size > 0), dtype=np.int64)
        data = _bytes_of(texts)
        space = data == 32
        begins = space & ~np.append(False, space[:-1])
        begins[(ends - size - 1)[size > 0]] = True
        begins = np.flatnonzero(begins)
        edges = pa.array(np.append(begins, len(data)), pa.int32())
        words = pa.Array.from_buffers(pa.binary(), len(begins), [None, edges.buffers()[1], pa.py_buffer(data)]).dictionary_encode()
        coded = self.encode_words(words.dictionary).take(words.indices)
        upto = np.append(0, np.searchsorted(begins, ends))
        return pa.ListArray.from_arrays(pa.array(coded.offsets.to_numpy()[upto], pa.int32()), coded.values)

    def decode(self, ids: np.ndarray) -> str:
        """The text of token ids; bytes that are no UTF-8 become replacement characters."""
        silent = self.silent[ids]
        # Bytes on two sides of a silent piece never make up one character.
        parts = np.split(ids, np.flatnonzero(silent)) if silent.any() else [ids]
        text = "".join(_bytes_of(self.surfaces.take(pa.array(part))).tobytes().decode("utf-8", "replace_each_byte")
                       for part in parts if len(part))
        return text[1:] if not silent.all() and self.spaced[ids[silent.argmin()]] else text


@lru_cache(maxsize=1)
def load_model(path: str) -> PieceModel:
    """The model of a file, kept between the tasks of a Python worker."""
    return PieceModel(path)


def _shipped(docs: DataFrame, path: str) -> str:
    """Send the model file to all executors; returns its name there."""
    docs.sparkSession.sparkContext.addFile(path)
    return path.rpartition("/")[2]


def encode_texts(docs: DataFrame, model: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode every text with the SentencePiece BPE `model` (path of a model file), without begin or end ids.

    Returns the id and ids (array of int), one row for each row of `docs`.  Null and
    empty texts have no tokens.  Repeated rows are encoded alike, an empty table gives
    an empty result, and other columns are ignored.  A few megabytes of text, or one
    text, are in memory at a time.
    """
    name = _shipped(docs, model)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = load_model(SparkFiles.get(name))
        for batch in batches:
            for part in text_slices(batch.column("text")):
                yield pa.RecordBatch.from_arrays([batch.column("id")[part], pieces.encode(batch.column("text")[part])], ["id", "ids"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    return rows.mapInArrow(encode, f"id {rows.schema['id'].dataType.simpleString()}, ids array<int>").withColumnRenamed("id", id_col)


def decode_texts(coded: DataFrame, model: str, ids_col: str = "ids", text_col: str = "text") -> DataFrame:
    """Decode the token ids in `ids_col` and add the text as `text_col`; null ids give a null text."""
    name = _shipped(coded, model)

    @F.arrow_udf("string")
    def decode(ids: pa.Array) -> pa.Array:
        pieces = load_model(SparkFiles.get(name))
        flat, ends = ids.values.to_numpy(zero_copy_only=False), ids.offsets.to_numpy()
        return pa.array([pieces.decode(flat[a:b]) if there else None for a, b, there in zip(
            ends, ends[1:], ids.is_valid().to_pylist())], pa.string())

    return coded.withColumn(text_col, decode(F.col(ids_col)))
