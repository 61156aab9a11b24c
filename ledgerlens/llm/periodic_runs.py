"""Stretches of a text that repeat themselves word by word, and the text without the repeats.

A run is a stretch of words that goes on with the same period three times or longer.
Each of its words therefore occurs at least three times in it.  A word that is rarer
than that in a segment of the text belongs to no run there and splits the segment, and
its parts are counted anew, until nothing more splits.  In ordinary text little is left.
There, words are compared with those a lag behind, for every lag, at one place in each
block of the lag's length, since a run covers one of the blocks whole.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .words import text_bytes, text_slices

#: A run has at least this many words, and at least this many periods.
MIN_WORDS, MIN_PERIODS = 24, 3
RUN = "start: long, length: long, period: long"
_RUN_TYPE = pa.struct([(name, pa.int64()) for name in ("start", "length", "period")])
#: Places in a block that are compared before a stretch is followed to its ends.
_PROBES = 8
_PROBED_AT_ONCE = 1 << 20


def frequent_segments(words: np.ndarray, text: np.ndarray, min_words: int = MIN_WORDS, least: int = MIN_PERIODS) -> tuple[np.ndarray, np.ndarray]:
    """Where segments begin and end in which every word occurs `least` times, in no fewer than `min_words` words.

    `words` are numbers that stand for the words, and `text` numbers the text each is in.
    """
    at, segment = np.arange(len(words)), text
    while len(at):
        _, word, count = np.unique(segment * (int(words.max()) + 1) + words[at], return_inverse=True, return_counts=True)
        stays = count[word] >= least
        before, at, segment = len(at), at[stays], segment[stays]
        cut = np.diff(at, prepend=-2) != 1
        cut[1:] |= segment[1:] != segment[:-1]
        segment = np.cumsum(cut) - 1
        large = np.bincount(segment) >= min_words
        at, segment = at[large[segment]], segment[large[segment]]
        if len(at) == before:
            break
    begins = np.flatnonzero(np.diff(segment, prepend=-1))
    return at[begins], at[np.append(begins[1:], len(at)) - 1] + 1 if len(at) else at


def _stretch(words: np.ndarray, lag: int, at: int) -> tuple[int, int]:
    """How far around `at` the words equal those `lag` behind them."""
    end, size = at, max(lag, 64)
    while end < len(words) - lag:
        part = slice(end, min(end + size, len(words) - lag))
        differs = words[part] != words[part.start + lag:part.stop + lag]
        if differs.any():
            end += int(differs.argmax())
            break
        end, size = part.stop, size * 2
    begin, size = at, max(lag, 64)
    while begin > 0:
        part = slice(max(begin - size, 0), begin)
        differs = (words[part] != words[part.start + lag:part.stop + lag])[::-1]
        if differs.any():
            begin -= int(differs.argmax())
            break
        begin, size = part.start, size * 2
    return begin, end


def lag_scan(words: np.ndarray, min_words: int = MIN_WORDS, min_periods: int = MIN_PERIODS) -> list[tuple[int, int, int]]:
    """All runs of a segment as (start, length, period); none goes on at either end, and no period has a smaller one within."""
    runs = []
    # How far the found runs that cover a word reach.
    reach = np.zeros(len(words), np.int64)
    low, last = 1, len(words) // min_periods
    while low <= last:
        # Lags of a group have smaller ones that divide them only in earlier groups.
        high = min(2 * low - 1, last)
        while high > low and (high - low + 1) * (len(words) // low) > _PROBED_AT_ONCE:
            high = (low + high) // 2
        lags = np.arange(low, high + 1)
        blocks = len(words) // lags - 1
        lag = np.repeat(lags, blocks)
        at = (np.arange(len(lag)) - np.repeat(np.cumsum(blocks) - blocks, blocks)) * lag
        for probe in range(_PROBES):
            place = at + lag * probe // _PROBES
            same = words[place] == words[place + lag]
            lag, at = lag[same], at[same]
        fresh = reach[at] < at + 2 * lag
        followed, upto = 0, 0
        for q, i in zip(lag[fresh].tolist(), at[fresh].tolist()):
            if q == followed and i < upto:
                continue
            begin, upto = _stretch(words, q, i)
            followed, length = q, upto - begin + q
            if length >= max(min_words, min_periods * q) and reach[begin] < begin + length:
                runs.append((begin, length, q))
                reach[begin:begin + length] = np.maximum(reach[begin:begin + length], begin + length)
        low = high + 1
    return runs


def _find(texts: pa.Array, min_words: int, min_periods: int) -> tuple[list, list]:
    """The runs of each text, and the text without their repeats."""
    data, ends = text_bytes(texts)
    space = np.isin(data, [9, 10, 11, 12, 13, 32])
    edges = np.flatnonzero(np.diff(space, prepend=True))
    # Words and the gaps between them take turns, so every other entry of the array is a word.
    parts = pa.Array.from_buffers(pa.binary(), max(len(edges) - 1, 0), [
        None, pa.array(edges, pa.int32()).buffers()[1], pa.py_buffer(data)]).dictionary_encode()
    words = parts.indices.to_numpy()[::2].astype(np.int64)
    upto = np.append(0, np.searchsorted(edges[::2], ends))
    found: list[list] = [[] for _ in range(len(texts))]
    text = np.repeat(np.arange(len(texts)), np.diff(upto))
    for begin, end in zip(*frequent_segments(words, text, min_words, min_periods)):
        first = int(begin - upto[text[begin]])
        found[text[begin]] += [(first + start, length, period) for start, length, period in lag_scan(words[begin:end], min_words, min_periods)]
    collapsed = []
    for i, runs in enumerate(found):
        kept = data[ends[i - 1] if i else 0:ends[i]].tobytes().split()
        if runs:
            runs.sort(key=lambda run: (run[0], run[2]))
            repeats = np.zeros(len(kept), bool)
            for start, length, period in runs:
                repeats[start + period:start + length] = True
            kept = [kept[k] for k in np.flatnonzero(~repeats)]
        collapsed.append(b" ".join(kept).decode())
    return [[dict(zip(("start", "length", "period"), run)) for run in runs] for runs in found], collapsed


def find_runs(docs: DataFrame, min_words: int = MIN_WORDS, min_periods: int = MIN_PERIODS,
              id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Find every stretch of a text that repeats with one period `min_periods` times or longer, over `min_words` words or more.

    Returns the id, runs (an array of start, length and period, in words from 0, by start
    and period) and collapsed, one row for each row of `docs`.  A run is as long as its
    period goes on, and its period is the smallest.  `collapsed` is the text's words
    joined by single spaces, without those that a run repeats after its first period.

    Words are runs of other than ASCII white space, compared exactly.  A null or empty text
    has no runs and collapses to an empty one.  Repeated rows are treated alike, and an
    empty table gives an empty result.  Other columns are ignored.  A few megabytes of
    text, or one text, are in memory at a time.
    """
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch.column("text")):
                runs, collapsed = _find(batch.column("text")[part], min_words, min_periods)
                yield pa.RecordBatch.from_arrays([batch.column("id")[part], pa.array(runs, pa.list_(_RUN_TYPE)),
                                                  pa.array(collapsed, pa.string())], ["id", "runs", "collapsed"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(find, f"id {kind}, runs array<struct<{RUN}>>, collapsed string"
                           ).withColumnRenamed("id", id_col)
