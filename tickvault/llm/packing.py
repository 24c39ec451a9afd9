"""Pack tokenised documents into sequences of fixed length by best fit and local search."""

from __future__ import annotations

import base64
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickvault.llm.common import Scratch

# How the byte-level vocabulary splits a text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def encoder(tokenizer: str, ranks: str) -> Callable[[str], list[int]]:
    """Token ids of a text by the ``tokenizer`` file's contents, without added special tokens.

    ``ranks`` is the same vocabulary as merge ranks, whose encoder is several times
    faster. Texts that hold a special token's string go to the tokenizer itself.
    """
    import tiktoken
    from tokenizers import Tokenizer

    full = Tokenizer.from_str(tokenizer)
    special = [t.content for t in full.get_added_tokens_decoder().values()]
    merges = {base64.b64decode(token): int(rank) for token, rank in map(str.split, ranks.splitlines())}
    fast = tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=merges, special_tokens={})

    def encode(text: str) -> list[int]:
        if any(s in text for s in special):
            return full.encode(text, add_special_tokens=False).ids
        return fast.encode_ordinary(text)

    return encode


def tokenized_pieces(docs: DataFrame, tokenizer: str, ranks: str, capacity: int = 1024, end_id: int = 2) -> DataFrame:
    """Every document's tokens and ``end_id``, cut into pieces: doc_id, piece, start, length, ids.

    Only documents over ``capacity`` are cut, and only their first piece may be
    shorter. ``ids`` holds little-endian unsigned 32-bit numbers. ``tokenizer`` and
    ``ranks`` are paths of local files, read once and sent to the tasks.
    """
    with open(tokenizer, encoding="utf-8") as vocabulary, open(ranks, encoding="utf-8") as merges:
        files = docs.sparkSession.sparkContext.broadcast((vocabulary.read(), merges.read()))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode = encoder(*files.value)
        for batch in batches:
            rows, held = [], 0
            for doc_id, text in zip(batch["doc_id"].astype(object), batch["text"]):
                ids = np.array([*encode(text or ""), end_id], dtype="<u4")
                cuts = [0, *range(len(ids) % capacity or capacity, len(ids) + 1, capacity)]
                rows += [(doc_id, k, a, b - a, ids[a:b].tobytes()) for k, (a, b) in enumerate(zip(cuts, cuts[1:]))]
                held += len(ids)
                if held > 1 << 20:
                    yield pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids"])
                    rows, held = [], 0
            yield pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids"])

    return docs.select("doc_id", "text").mapInPandas(run, "doc_id bigint, piece int, start bigint, length bigint, ids binary")


def best_fit(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """Bin of each piece: longest first, into the fullest bin that still has room."""
    bins = np.zeros(len(lengths), np.int64)
    by_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms, opened = 0, 0  # rooms: bit r is set while some bin has room r
    for i in np.argsort(-lengths, kind="stable"):
        size = int(lengths[i])
        fits = rooms >> size
        if fits:
            room = size + (fits & -fits).bit_length() - 1
            target = by_room[room].pop()
            if not by_room[room]:
                rooms &= ~(1 << room)
        else:
            room, target = capacity, opened
            opened += 1
        bins[i] = target
        by_room[room - size].append(target)
        rooms |= 1 << (room - size)
    return bins


def local_search(lengths: np.ndarray, bins: np.ndarray, capacity: int) -> np.ndarray:
    """Empty underfull bins by exchanges that raise the sum of squared fills.

    The emptiest bin gives: a piece moves to another underfull bin, or one or two of
    its pieces change places with a shorter one there. The exchange that fills the
    other bin most is taken, until the bin is empty or no exchange is left.
    """
    fill = np.bincount(bins, lengths).astype(np.int64)
    open_bins = np.flatnonzero((fill < capacity) & (fill > 0))
    rows = np.flatnonzero(np.isin(bins, open_bins))
    size, home = lengths[rows].astype(np.int64), bins[rows].copy()
    for giver in open_bins[np.argsort(fill[open_bins], kind="stable")]:
        while fill[giver]:
            own = np.flatnonzero(home == giver)
            others = np.flatnonzero((home != giver) & (fill[home] >= fill[giver]) & (fill[home] < capacity))
            if not len(others):
                break
            room, most = capacity - fill[home[others]], (0,)
            _, first = np.unique(size[own], return_index=True)
            singles = [(int(own[i]),) for i in first]
            pairs = [(a, b) for k, (a,) in enumerate(singles) for (b,) in singles[k + 1:]]
            pairs += [(int(a), int(b)) for a, b in zip(own[np.argsort(size[own], kind="stable")][:-1], own[np.argsort(size[own], kind="stable")][1:]) if size[a] == size[b]]
            for given in [*singles, *pairs]:
                out = int(size[list(given)].sum())
                if len(given) == 1 and (fits := room >= out).any():  # move
                    best = others[np.flatnonzero(fits)[np.argmin(room[fits])]]
                    most = max(most, (out, given, -1, int(home[best])))
                gain = out - size[others]
                gain[(gain <= 0) | (gain > room)] = 0
                if (k := int(np.argmax(gain))) is not None and gain[k] > 0:  # exchange for one piece
                    most = max(most, (int(gain[k]), given, int(others[k]), int(home[others[k]])))
                if most[0] >= room.max():
                    break
            if not most[0]:
                break
            gain, given, back, target = most
            home[list(given)] = target
            if back >= 0:
                home[back] = giver
            fill[target] += gain
            fill[giver] -= gain
    bins = bins.copy()
    bins[rows] = home
    return bins


def pack_documents(
    docs: DataFrame, tokenizer: str, ranks: str, capacity: int = 1024, end_id: int = 2,
    payload: Column | None = None, part_rows: int = 8192,
) -> DataFrame:
    """One row per piece: doc_id, piece, start, length, the payload, sequence_id and offset.

    Pieces of full length are sequences of their own. The others are dealt to tasks
    of about ``part_rows``, packed by best fit and improved by local search; the
    pieces of bins left under 15/16 full are then dealt and packed once more.
    ``payload`` is a column made from ``ids`` and defaults to the ids themselves. Null
    texts hold the end id alone, repeated rows are packed like any other, and an
    empty table gives an empty result.
    """
    scratch = Scratch(docs.sparkSession, "packing")
    carried = F.col("ids") if payload is None else payload
    pieces = tokenized_pieces(docs, tokenizer, ranks, capacity, end_id).select("doc_id", "piece", "start", "length", carried)
    pieces = scratch.save(pieces.withColumn("key", F.monotonically_increasing_id()), "pieces")

    def packed(rows: DataFrame, turn: int) -> DataFrame:
        parts = max(1, -(-rows.count() // part_rows))

        def pack(part: pd.DataFrame) -> pd.DataFrame:
            part = part.sort_values("key")
            lengths = part["length"].to_numpy()
            bins = local_search(lengths, best_fit(lengths, capacity), capacity)
            part = part.assign(bin=bins).sort_values(["bin", "key"])
            ends = part.groupby("bin")["length"].cumsum()
            fill = part.groupby("bin")["length"].transform("sum")
            number = (int(part["part"].iloc[0]) * 2 + turn << 32) + part["bin"]
            return pd.DataFrame({"key": part["key"], "length": part["length"], "sequence_id": number, "offset": ends - part["length"], "fill": fill})

        dealt = rows.select("key", "length", F.pmod(F.xxhash64("key", F.lit(turn)), F.lit(parts)).alias("part"))
        return scratch.save(dealt.groupBy("part").applyInPandas(
            pack, "key bigint, length bigint, sequence_id bigint, offset bigint, fill bigint"), f"packed-{turn}")

    first = packed(pieces.where(F.col("length") < capacity), 0)
    loose = F.col("fill") * 16 < capacity * 15
    second = packed(first.where(loose), 1)
    full = pieces.where(F.col("length") >= capacity).withColumns({"sequence_id": -F.col("key") - 1, "offset": F.lit(0).cast("bigint")})
    placed = first.where(~loose).union(second).select("key", "sequence_id", "offset")
    return pieces.where(F.col("length") < capacity).join(placed, "key").unionByName(full).drop("key")
