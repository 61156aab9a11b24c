"""Byte-level BPE encoding and decoding as streaming transducers.

A merge near the end of what has been read can still change when more bytes come,
but only so far back: `sufficient_lookahead` computes that distance from the merge
list.  The encoder merges a window of bytes, emits the tokens that end at least
that far before the window's end, and goes on from there, so its memory does not
depend on the length of a text's longest unbroken piece.  The decoder feeds token
bytes to an incremental UTF-8 state machine, which waits for characters that
tokens have split.
"""

from __future__ import annotations

import codecs
import json
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: How byte-level vocabularies of this kind split a text before merging.
PIECES = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
#: A space before a visible character always begins a piece.
_WORD_START = re.compile(r" (?=\S)")
CACHED_WORDS = 250_000
ROWS_AT_ONCE = 512
DECODED_AT_ONCE = 1 << 16


def _byte_letters() -> dict[str, int]:
    """The letters that stand for bytes in the vocabulary: printable bytes for themselves, others from U+0100 on."""
    shown = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 255 and b != 173]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


def sufficient_lookahead(merges: list[tuple[bytes, bytes]]) -> int:
    """How many bytes before the end of the input tokens are certain, whatever follows.

    Two inputs that begin alike are merged alike up to a frontier.  A merge moves the frontier back by its
    left part when its right part begins at the frontier, and later merges can do so again only with a right
    part that grew from the left part of an earlier one.  The longest such chain bounds the distance.
    """
    left = {a + b: a for a, b in merges}
    reach: dict[bytes, int] = {}
    for a, b in merges:
        back, part = 0, b
        while part is not None:
            back, part = max(back, reach.get(part, 0)), left.get(part)
        reach[a] = max(reach.get(a, 0), back + len(a))
    return max(reach.values(), default=0)


class _Words(dict):
    """Token ids, as int32 bytes, of words after a prefix; the first words seen are kept."""

    def __init__(self, prefix: str, encode):
        super().__init__()
        self.prefix, self.encode = prefix, encode

    def __missing__(self, word: str) -> bytes:
        ids = self.encode(self.prefix + word)
        if len(self) < CACHED_WORDS and len(word) < 64:
            self[word] = ids
        return ids


class Tokenizer:
    """A byte-level BPE vocabulary read from a `tokenizers` JSON file.

    Inside, bytes are tokens 0 to 255 and the result of merge n is token 256 + n, so the least result is
    the merge that comes first.
    """

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        letters = _byte_letters()
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        vocab = {bytes(letters[c] for c in token): i for token, i in spec["model"]["vocab"].items() if token not in self.special}
        merges = [tuple(bytes(letters[c] for c in part) for part in (m.split(" ") if isinstance(m, str) else m))
                  for m in spec["model"]["merges"]]
        self.texts = {i: token for token, i in vocab.items()} | {i: t.encode() for t, i in self.special.items()}
        tokens = [bytes([b]) for b in range(256)] + [a + b for a, b in merges]
        inner = {token: i for i, token in reversed([*enumerate(tokens)])}
        self.results = {inner[a] << 32 | inner[b]: 256 + n for n, (a, b) in enumerate(merges)}
        self.sizes, self.ids = [*map(len, tokens)], [vocab[token] for token in tokens]
        self.lookahead = sufficient_lookahead(merges)
        self.window = 2 * self.lookahead + max(self.sizes)
        self._special = re.compile("|".join(map(re.escape, sorted(self.special, key=len, reverse=True))) or r"(?!)")
        self._first, self._next = _Words("", self._encode_word), _Words(" ", self._encode_word)

    def _merge(self, piece: bytes) -> list[int]:
        """Merge the leftmost of the first-ranked pairs until none is left."""
        never, result_of, parts = 1 << 32, self.results.get, list(piece)
        results = [result_of(a << 32 | b, never) for a, b in zip(parts, parts[1:])]
        while results and (best := min(results)) < never:
            i = results.index(best)
            parts[i:i + 2] = [best]
            del results[i]
            if i:
                results[i - 1] = result_of(parts[i - 1] << 32 | best, never)
            if i < len(results):
                results[i] = result_of(best << 32 | parts[i + 1], never)
        return parts

    def encode_piece(self, piece: bytes) -> list[int]:
        """The token ids of a piece; of a long one, those that are certain leave the window as it moves on."""
        ids, begin = [], 0
        while len(piece) - begin > self.window:
            certain = begin + self.window - self.lookahead
            for part in self._merge(piece[begin:begin + self.window]):
                if begin + self.sizes[part] > certain:
                    break
                ids.append(self.ids[part])
                begin += self.sizes[part]
        return ids + [self.ids[part] for part in self._merge(piece[begin:])]

    def _encode_word(self, word: str) -> bytes:
        pieces = [word] if word[1:].isalpha() and word[0] == " " else PIECES.findall(word)
        if len(pieces) > 1:
            return b"".join(self._next[p[1:]] if p[0] == " " else self._first[p] for p in pieces)
        return array("i", self.encode_piece(word.encode())).tobytes()

    def encode(self, text: str) -> bytes:
        """The token ids of a text as int32 bytes; special tokens in the text become their own ids."""
        out, begin = [], 0
        for found in [*self._special.finditer(text), None]:
            words = _WORD_START.split(text[begin:found.start() if found else None])
            out.append(self._first[words[0]])
            out.extend(map(self._next.__getitem__, words[1:]))
            if found:
                out.append(np.int32(self.special[found[0]]).tobytes())
                begin = found.end()
        return b"".join(out)

    def decode(self, ids: np.ndarray) -> str:
        """The text of token ids; bytes that are no UTF-8 become replacement characters."""
        machine = codecs.getincrementaldecoder("utf-8")("replace")
        blocks = (ids[i:i + DECODED_AT_ONCE].tolist() for i in range(0, len(ids), DECODED_AT_ONCE))
        return "".join(machine.decode(b"".join(map(self.texts.__getitem__, block))) for block in blocks) + machine.decode(b"", True)


@lru_cache(maxsize=2)
def load_tokenizer(path: str) -> Tokenizer:
    """The tokenizer of a file, with the words it knows, kept between the tasks of a Python worker."""
    return Tokenizer(path)


def _shipped(docs: DataFrame, path: str) -> str:
    """Send the vocabulary file to all executors; returns its name there."""
    docs.sparkSession.sparkContext.addFile(path)
    return path.rpartition("/")[2]


def encode_texts(docs: DataFrame, vocabulary: str, id_col: str = "doc_id", text_col: str = "text", and_decode: bool = False) -> DataFrame:
    """Encode every text with the byte-level BPE `vocabulary` (path of a `tokenizers` JSON file).

    Returns the id and ids (array of int), one row for each row of `docs`; with
    `and_decode` also decoded, the text decoded from the ids in the same pass.  Null and
    empty texts have no tokens.  Repeated rows are encoded alike, an empty table gives
    an empty result, and other columns are ignored.
    """
    name = _shipped(docs, vocabulary)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = load_tokenizer(SparkFiles.get(name))
        for batch in (b.slice(at, ROWS_AT_ONCE) for b in batches for at in range(0, b.num_rows, ROWS_AT_ONCE)):
            coded = [tokenizer.encode(text) if text else b"" for text in batch.column("text").to_pylist()]
            ends = np.cumsum([0, *map(len, coded)], dtype=np.int64) // 4
            ids = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(coded), np.int32)))
            columns = {"id": batch.column("id"), "ids": ids}
            if and_decode:
                columns["decoded"] = pa.array([tokenizer.decode(np.frombuffer(part, np.int32)) for part in coded], pa.string())
            yield pa.RecordBatch.from_pydict(columns)

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    schema = f"id {rows.schema['id'].dataType.simpleString()}, ids array<int>" + ", decoded string" * and_decode
    return rows.mapInArrow(encode, schema).withColumnRenamed("id", id_col)


def decode_texts(coded: DataFrame, vocabulary: str, ids_col: str = "ids", text_col: str = "text") -> DataFrame:
    """Decode the token ids in `ids_col` and add the text as `text_col`; null ids give a null text."""
    name = _shipped(coded, vocabulary)

    @F.arrow_udf("string")
    def decode(ids: pa.Array) -> pa.Array:
        tokenizer = load_tokenizer(SparkFiles.get(name))
        flat, ends = ids.values.to_numpy(zero_copy_only=False), ids.offsets.to_numpy()
        return pa.array([tokenizer.decode(flat[a:b]) if there else None for a, b, there in zip(
            ends, ends[1:], ids.is_valid().to_pylist())], pa.string())

    return coded.withColumn(text_col, decode(F.col(ids_col)))
