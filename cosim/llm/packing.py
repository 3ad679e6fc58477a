"""Pack tokenised documents into as few fixed-length sequences as possible.

Only the number of pieces of each length matters for packing, a table of at most
``capacity`` rows however large the corpus.  On it, dominance reduction fixes sets
of lengths that no other set can beat, and best fit packs what is left.  The plan
assigns ranges of equally long pieces to sequences; Spark ranks the pieces of each
length and places them.
"""

from __future__ import annotations

import os
import re
import struct
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cosim.llm.groups import small_batches
from cosim.session import fresh_dir
from cosim.sources.tables import read_table

KNOWN_WORDS = 500_000
RANK_GROUPS = 256
# How some tokenizers split lower-case text, and what that comes to for words of
# Latin letters and ASCII signs.  Special tokens start with "<".
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
LATIN_WORD = re.compile(r"[!-;=-~À-ÖØ-öø-ÿ]+")
LATIN_PART = re.compile(r"'(?:s|t|re|ve|m|ll|d)|[a-zß-öø-ÿ]+|[0-9]|[^a-zß-öø-ÿ0-9]+")
_PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


def _latin_encoder(tokenizer):
    """A function from a Latin word to its ids, or None for tokenizers that split otherwise.

    Different words share parts ("end", "End." and "end,"), and only parts that are
    new go through the model.
    """
    from tokenizers import pre_tokenizers

    if SPLIT not in repr(tokenizer.pre_tokenizer) or "Lowercase()" not in repr(tokenizer.normalizer):
        return None
    to_bytes = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
    letters = {c: to_bytes.pre_tokenize_str(chr(c))[0][0] for c in range(0xC0, 0x100)}
    model = tokenizer.model

    @lru_cache(KNOWN_WORDS)
    def part_ids(part: str) -> bytes:
        ids = [t.id for t in model.tokenize(part.translate(letters))]
        return struct.pack(f"<{len(ids)}I", *ids)

    return lambda word: b"".join(map(part_ids, LATIN_PART.findall(word.lower())))


@lru_cache(1)
def token_ids(tokenizer_file: str):
    """A function from a text to its token ids as little-endian 32-bit bytes.

    White space separates tokens, so words are encoded once and remembered, also
    for later tasks of the same Python worker.
    """
    from tokenizers import Tokenizer

    tokenizer, known = Tokenizer.from_file(tokenizer_file), {}
    latin = _latin_encoder(tokenizer)

    def encode(text: str) -> bytes:
        words = text.replace("\n", " ").split(" ")
        new = {w for w in words if w not in known}
        if new:
            if len(known) + len(new) > KNOWN_WORDS:
                known.clear()
                new = set(words)
            if latin:
                plain = {w for w in new if LATIN_WORD.fullmatch(w)}
                known.update((w, latin(w)) for w in plain)
                new -= plain
            order = list(new)
            for word, coded in zip(order, tokenizer.encode_batch_fast(order, add_special_tokens=False)):
                known[word] = np.array(coded.ids, dtype="<u4").tobytes()
        return b"".join([known[w] for w in words])

    return encode


def token_pieces(documents: DataFrame, tokenizer_file: str, end_id: int, capacity: int) -> DataFrame:
    """``(doc_id, piece, start, length, ids_crc32)``: each document's tokens and an
    end token, cut every ``capacity`` tokens.  A null or empty text has the end
    token alone."""
    end = np.array([end_id], dtype="<u4").tobytes()

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        encode = token_ids(tokenizer_file)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                ids = encode(text.as_py() or "") + end
                for k, at in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[at : at + 4 * capacity]
                    rows.append((doc_id, k, at // 4, len(part) // 4, zlib.crc32(part)))
            columns = list(zip(*rows)) or [[]] * 5
            types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, types)], ["doc_id", "piece", "start", "length", "ids_crc32"]
            )

    texts = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return texts.mapInArrow(pieces, _PIECES)


def _filling(left: np.ndarray, room: int) -> list[int]:
    """The best next lengths for ``room``: one or two that fill it exactly, else the longest that fits."""
    fits = np.flatnonzero(left[: room + 1])
    if len(fits) == 0:
        return []
    longest = int(fits[-1])
    if longest == room:
        return [room]
    partner = room - fits
    pairs = fits[(left[partner] > 0) & ((partner != fits) | (left[fits] > 1))]
    return [int(pairs[-1]), room - int(pairs[-1])] if len(pairs) else [longest]


def plan_sequences(counts: dict[int, int], capacity: int) -> list[tuple[int, list[int]]]:
    """``(how many, lengths)``: the sequences to make from ``counts`` pieces of each length.

    The longest piece ``x`` decides.  If no other piece fits, ``x`` alone is
    dominant.  If one piece fills the room exactly, or no two others fit together,
    ``x`` with the longest piece that fits dominates every set that holds ``x``, and
    is fixed for good.  Pieces without such a set are put aside and packed by best
    fit afterwards.
    """
    left = np.zeros(capacity + 1, dtype=np.int64)
    for length, n in counts.items():
        left[length] = n
    plan: list[tuple[int, list[int]]] = []

    def take(lengths: list[int]) -> None:
        sizes, uses = np.unique(lengths, return_counts=True)
        times = int((left[sizes] // uses).min())
        left[sizes] -= times * uses
        plan.append((times, lengths))

    for x in range(capacity, 0, -1):
        while left[x]:
            left[x] -= 1
            small = np.flatnonzero(left)
            room = capacity - x
            partner = [int(s) for s in small[small <= room][-1:]]
            two = 2 * small[0] if len(small) and left[small[0]] > 1 else small[:2].sum() if len(small) > 1 else capacity + 1
            left[x] += 1
            if partner and partner[0] != room and two <= room:
                break
            take([x, *partner])
    while left.any():
        x = int(np.flatnonzero(left)[-1])
        chosen, room = [x], capacity - x
        left[x] -= 1
        while room and (more := _filling(left, room)):
            chosen += more
            left[more[0]] -= 1
            if len(more) > 1:
                left[more[1]] -= 1
            room -= sum(more)
        for length in chosen:
            left[length] += 1
        take(chosen)
    return plan


def _slots(plan: list[tuple[int, list[int]]]) -> dict[int, np.ndarray]:
    """For each length the rows ``first rank, first sequence, pieces a sequence, offset``."""
    slots: dict[int, list[tuple[int, int, int, int]]] = {}
    ranks: dict[int, int] = {}
    sequence = 0
    for times, lengths in plan:
        offset = 0
        for length, uses in zip(*np.unique(lengths, return_counts=True)):
            length, uses = int(length), int(uses)
            slots.setdefault(length, []).append((ranks.get(length, 0), sequence, uses, offset))
            ranks[length] = ranks.get(length, 0) + times * uses
            offset += length * uses
        sequence += times
    return {length: np.array(rows, dtype=np.int64) for length, rows in slots.items()}


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """``pieces`` with ``sequence_id`` and the ``offset`` of each piece in its sequence.

    Needs the columns ``doc_id, piece, length``; lengths lie between 1 and
    ``capacity``.  Equal rows are packed each for itself.
    """
    grouped = pieces.withColumn("_group", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(RANK_GROUPS)))
    sizes = grouped.groupBy("length", "_group").agg(F.count(F.lit(1)).alias("_n")).checkpoint()
    counts = {r[0]: r[1] for r in sizes.groupBy("length").agg(F.sum("_n")).collect()}
    slots = pieces.sparkSession.sparkContext.broadcast(_slots(plan_sequences(counts, capacity)))
    so_far = Window.partitionBy("length").orderBy("_group")
    starts = sizes.select("length", "_group", (F.sum("_n").over(so_far) - F.col("_n")).alias("_start"))
    order = Window.partitionBy("length", "_group").orderBy("doc_id", "piece")
    ranked = grouped.join(starts, ["length", "_group"]).withColumn(
        "_rank", F.col("_start") + F.row_number().over(order) - 1
    )
    schema = StructType(list(pieces.schema.fields)).add("sequence_id", "long").add("offset", "long")

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, rank = batch.column("length").to_numpy(), batch.column("_rank").to_numpy()
            sequence, offset = np.zeros_like(rank), np.zeros_like(rank)
            for each in np.unique(length):
                own = length == each
                slot = slots.value[int(each)]
                at = slot[np.searchsorted(slot[:, 0], rank[own], side="right") - 1]
                nth = rank[own] - at[:, 0]
                sequence[own] = at[:, 1] + nth // at[:, 2]
                offset[own] = at[:, 3] + nth % at[:, 2] * each
            columns = [batch.column(c) for c in schema.names[:-2]]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(sequence), pa.array(offset)], schema.names)

    return ranked.select(*pieces.columns, "_rank").mapInArrow(place, schema)


def pack_documents(
    documents: DataFrame, tokenizer_file: str, end_id: int = 1, capacity: int = 4096
) -> DataFrame:
    """Every piece of every document with its place in a sequence of at most ``capacity`` tokens.

    Sequences have no gaps.  Only documents longer than ``capacity`` are cut.
    """
    folder = fresh_dir(documents.sparkSession, "packing")
    with small_batches(documents.sparkSession):
        token_pieces(documents, tokenizer_file, end_id, capacity).write.parquet(folder)
    return pack_pieces(documents.sparkSession.read.parquet(folder), capacity)


def packed_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """All documents packed into sequences of 4096 tokens.

    ``tokenizer_dir`` holds ``word_bpe_49k.json``; the default is ``$TOKENIZER_DIR``.
    """
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    documents = read_table(spark, data_dir, "documents", "doc_id", "text")
    return pack_documents(documents, f"{folder}/word_bpe_49k.json")
