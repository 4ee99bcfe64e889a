"""Byte-level BPE: texts to token ids and back.

Texts are cut into words by the vocabulary's split pattern, and every distinct
word of a batch is encoded once, all words together: an index from token pair
to the places where it stands applies the merges in rank order and touches
only the neighbours of what it merged. The ids equal those of encoding each
text on its own.
"""

from __future__ import annotations

import base64
import hashlib
import heapq
import re
from array import array
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
REMEMBERED = 200_000  # encoded parts of texts in each of the codec's two memories, give or take a batch
LONGEST = 64  # characters; longer parts (texts without spaces, coded data) hardly repeat and are not remembered
TEXTS_AT_ONCE = 50
# Cuts before each space that something other than white space follows: the
# split pattern joins such a space to what follows, so no word crosses a cut.
# These parts of texts repeat far more often than whole texts do.
PARTS = re.compile(r" ?[^ ]*(?: (?![^\s])[^ ]*)*")
EDGE = (1 << 20) - 1  # above every id


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes -> id from a rank file: base64 token and id on each line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


@dataclass
class Codec:
    """Encodes with one vocabulary and remembers parts of texts met lately.

    When ``known`` is full it becomes ``earlier``, whose parts return to
    ``known`` when met again: frequent parts stay, those met once go. Both hold
    a limited number of parts of limited length, whatever the texts are like.
    """

    ranks: dict[bytes, int]
    pattern: str = SPLIT_PATTERN
    known: dict[str, bytes] = field(default_factory=dict)
    earlier: dict[str, bytes] = field(default_factory=dict)

    def __post_init__(self):
        self.byte_ids = [self.ranks[bytes([b])] for b in range(256)]
        rank_of = self.ranks.get
        self.merges = {
            left << 20 | right: rank
            for token, rank in self.ranks.items()
            for cut in range(1, len(token))
            if (left := rank_of(token[:cut])) is not None and (right := rank_of(token[cut:])) is not None
        }
        self.pair_keys = np.array(sorted(self.merges), dtype=np.int64)
        self.pair_ranks = np.array([self.merges[k] for k in self.pair_keys.tolist()], dtype=np.int64)

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Ids of each text, as unsigned 32-bit integers."""
        split = regex.compile(self.pattern).findall
        parts = [PARTS.findall(t) for t in texts]
        met = set().union(*parts)
        new = met.difference(self.known)
        if len(self.known) + len(new) > REMEMBERED:
            self.earlier, self.known, new = self.known, {}, met
        earlier = self.earlier
        self.known.update({part: earlier[part] for part in new if part in earlier})
        words = {part: split(part) for part in new if part not in earlier}
        # A word is a part of its own, so its ids serve both.
        encoded = self.replay(set().union(*words.values()).difference(self.known))
        self.known.update(encoded)
        known = self.known.__getitem__
        self.known.update({part: b"".join(map(known, found)) for part, found in words.items() if len(found) != 1})
        ids = [np.frombuffer(b"".join(map(known, part)), dtype="<u4") for part in parts]
        for part in encoded.keys() | words.keys():
            if len(part) > LONGEST:
                del self.known[part]
        return ids

    def replay(self, words: Iterable[str]) -> dict[str, bytes]:
        """Ids of each distinct word, as little-endian 32-bit integers.

        All words lie in one row of tokens, with ``EDGE`` between them, which
        is in no pair. ``places`` is the index: merge rank -> where its pair stands.
        """
        done, row, starts = {}, [EDGE], []
        byte_ids = self.byte_ids
        for word in words:
            raw = word.encode()
            whole = self.ranks.get(raw)
            if whole is not None:
                done[word] = whole.to_bytes(4, "little")
                continue
            starts.append((word, len(row)))
            row += [byte_ids[b] for b in raw]
            row.append(EDGE)
        after = list(range(1, len(row) + 1))
        before = list(range(-1, len(row) - 1))
        places: dict[int, list[int]] = {}
        tokens = np.array(row, dtype=np.int64)
        pairs = tokens[:-1] << 20 | tokens[1:]
        slot = np.minimum(np.searchsorted(self.pair_keys, pairs), len(self.pair_keys) - 1)
        found = np.flatnonzero(self.pair_keys[slot] == pairs)
        rank_there = self.pair_ranks[slot[found]]
        order = np.argsort(rank_there, kind="stable")
        ranks, first = np.unique(rank_there[order], return_index=True)
        for rank, at in zip(ranks.tolist(), np.split(found[order], first[1:])):
            places[rank] = at.tolist()
        due = ranks.tolist()
        merge_of = self.merges.get
        while due:
            rank = heapq.heappop(due)
            waiting = places.pop(rank)
            waiting.sort()
            for k, at in enumerate(waiting):
                nxt = after[at]
                if merge_of(row[at] << 20 | row[nxt]) != rank:
                    continue  # an earlier merge took one side
                row[at], row[nxt] = rank, EDGE
                after[at] = nxt = after[nxt]
                before[nxt] = at
                prev = before[at]
                right = merge_of(rank << 20 | row[nxt])
                if right is not None:
                    if right in places:
                        places[right].append(at)
                    else:
                        places[right] = [at]
                        heapq.heappush(due, right)
                left = merge_of(row[prev] << 20 | rank)
                if left is not None:
                    if left in places:
                        places[left].append(prev)
                    else:
                        places[left] = [prev]
                        heapq.heappush(due, left)
                if due and due[0] < rank and k + 1 < len(waiting):
                    # The merge made a pair of lower rank, which goes first.
                    places[rank] = places.get(rank, []) + waiting[k + 1 :]
                    heapq.heappush(due, rank)
                    break
        for word, at in starts:
            ids = []
            while row[at] != EDGE:
                ids.append(row[at])
                at = after[at]
            done[word] = array("I", ids).tobytes()
        return done


def encode(docs: DataFrame, ranks: dict[bytes, int], id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(id, token_ids) for every row; a NULL or empty text has no ids.

    The vocabulary has a fixed size and is broadcast. So is the codec's memory
    of words, empty at first: each Python worker fills its own copy and keeps
    it from task to task.
    """
    shared = docs.sparkSession.sparkContext.broadcast(Codec(ranks))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = shared.value
        for whole in batches:
            for at in range(0, whole.num_rows, TEXTS_AT_ONCE):
                batch = whole.slice(at, TEXTS_AT_ONCE)
                ids = codec.encode([(t or b"").decode("utf-8", "replace") for t in batch.column(1).to_pylist()])
                ends = np.cumsum([0, *map(len, ids)], dtype=np.int32)
                flat = np.concatenate([*ids, np.empty(0, "<u4")]).astype(np.int32)
                lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(flat))
                yield pa.record_batch([batch.column(0), lists], ["id", "token_ids"])

    chosen = docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("binary").alias("text"))
    kind = chosen.schema["id"].dataType.simpleString()
    return chosen.mapInArrow(run, f"id {kind}, token_ids array<int>").withColumnRenamed("id", id_column)


def decode(encoded: DataFrame, ranks: dict[bytes, int], id_column: str = "doc_id", ids_column: str = "token_ids") -> DataFrame:
    """(id, token_ids, text_bytes) for every row of ids; NULL ids give no bytes.

    Bytes, since a cut sequence of ids need not be valid UTF-8.
    """
    tokens = pa.array(map({rank: token for token, rank in ranks.items()}.get, range(max(ranks.values()) + 1)), pa.binary())
    shared = encoded.sparkSession.sparkContext.broadcast(tokens)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, TEXTS_AT_ONCE):
                batch = whole.slice(at, TEXTS_AT_ONCE)
                ids, ends = flat_lists(batch.column(1))
                found = shared.value.take(ids)
                if found.null_count:
                    raise ValueError("ids that the vocabulary does not have")
                sizes = np.concatenate([[0], pc.binary_length(found).to_numpy(zero_copy_only=False)])
                places = pa.array(np.cumsum(sizes)[ends].astype(np.int32))
                texts = pa.Array.from_buffers(pa.binary(), batch.num_rows, [None, places.buffers()[1], found.buffers()[2]])
                yield pa.record_batch([*batch.columns, texts], ["id", "token_ids", "text_bytes"])

    chosen = encoded.select(F.col(id_column).alias("id"), F.col(ids_column).alias("token_ids"))
    kind = chosen.schema["id"].dataType.simpleString()
    return chosen.mapInArrow(run, f"id {kind}, token_ids array<int>, text_bytes binary").withColumnRenamed("id", id_column)


def flat_lists(lists: pa.ListArray) -> tuple[pa.Array, np.ndarray]:
    """All values in a row, and where each list ends, led by 0; a NULL list is empty."""
    sizes = pc.fill_null(pc.list_value_length(lists), 0).to_numpy(zero_copy_only=False)
    return lists.flatten(), np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


@F.arrow_udf(StringType())
def ids_sha256(ids: pa.Array) -> pa.Array:
    """SHA-256 (lower-case hex) of ids as little-endian unsigned 32-bit integers."""
    flat, ends = flat_lists(ids)
    numbers = flat.to_numpy(zero_copy_only=False).astype("<u4")
    return pa.array([hashlib.sha256(numbers[a:b]).hexdigest() for a, b in pairwise(ends.tolist())], pa.string())
