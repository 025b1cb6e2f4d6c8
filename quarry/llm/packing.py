"""Pack tokenised documents into training sequences of a fixed length.

Lengths are packed, not documents: the number of pieces of each length is all that
best-fit packing needs to know. It goes from the longest to the shortest length and puts
every piece where the least room is left that still holds it; sequences that are filled
alike are handled together. The plan says which ranks of a length go to which sequences,
and a piece takes its slot by its rank among the pieces of its length. The size of the
plan depends on the sequence length alone.
"""

from __future__ import annotations

import re
import struct
import zlib
from bisect import bisect_left, insort
from collections.abc import Callable, Iterator, Mapping

import pandas as pd
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.llm.common import cell_totals, cells_for, running_totals
from quarry.session import stable

SEQUENCE_LENGTH = 2048
END_OF_DOCUMENT = (0).to_bytes(4, "little")
#: Parts of texts whose ids a task remembers before the oldest half of them goes.
PARTS_KEPT = 200_000
#: Longer parts are seldom repeated and aren't remembered.
LONGEST_KEPT = 200

#: Words with any other character than these, which are in normal form and whose lower case
#: and pieces are the same by Python's rules as by the tokenizer's. Special tokens begin with ``<``.
OTHER_LETTER = re.compile(r"[^\t\n\r -;=-~À-ÖØ-öø-ÿ]")
OTHER_WORDS = re.compile(r"(?<![^ ])([\t\n\r!-;=-~À-ÖØ-öø-ÿ]*+[^ ]+)")
PLAIN_PIECES = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[a-zß-öø-ÿ]+|[0-9]|[^\sa-zß-öø-ÿ0-9]+")

PIECES = "doc_id {id_type}, piece int, start long, length long, ids_crc32 long, place long"
SLOTS = "plan_length long, first_rank long, pieces long, first_sequence long, each long, room_before long"


class RememberedIds(dict):
    """Token ids by part of a text, found by ``encode`` when they aren't known; parts in use stay."""

    def __init__(self, encode: Callable[[str], list[int]]):
        super().__init__()
        self.encode, self.older = encode, {}

    def __missing__(self, part: str) -> bytes:
        ids = self.older.get(part)
        if ids is None:
            ids = struct.pack(f"<{len(found := self.encode(part))}I", *found)
        if len(part) <= LONGEST_KEPT:
            if len(self) >= PARTS_KEPT // 2:
                self.older = dict(self)
                self.clear()
            self[part] = ids
        return ids


def text_encoder(tokenizer_file: str) -> Callable[[str], bytes]:
    """Encode a text to its token ids, as little-endian unsigned 32-bit integers.

    Spaces always separate tokens, so a text may be encoded in parts, and the ids of
    frequent parts are remembered. Runs of plain words are cut into the tokenizer's pieces,
    which go straight to the vocabulary's merges; all other words go through the whole tokenizer.
    """
    from tokenizers import Tokenizer, pre_tokenizers

    tokenizer = Tokenizer.from_file(tokenizer_file)
    if tokenizer.encode("a b", add_special_tokens=False).ids != [
        i for w in "ab" for i in tokenizer.encode(w, add_special_tokens=False).ids
    ]:
        raise ValueError("this tokenizer's tokens depend on the spaces between words")
    to_bytes = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
    letters = {c: to_bytes.pre_tokenize_str(chr(c))[0][0] for c in range(ord("À"), ord("ÿ") + 1)}
    merge = tokenizer.model.tokenize
    of_piece = RememberedIds(
        lambda piece: [t.id for t in merge(piece if piece.isascii() else piece.translate(letters))]).__getitem__
    of_word = RememberedIds(lambda word: tokenizer.encode(word, add_special_tokens=False).ids).__getitem__

    def encode(text: str) -> bytes:
        # Runs of plain words stand at even places, the words between them at odd ones.
        parts = OTHER_WORDS.split(text) if OTHER_LETTER.search(text) else [text]
        return b"".join([
            of_word(part) if k % 2 else b"".join(map(of_piece, PLAIN_PIECES.findall(part.lower())))
            for k, part in enumerate(parts)
        ])

    return encode


def reading_order(docs: DataFrame) -> Column | None:
    """A number that rises with the rows of a table as its files hold them, if it was read from files."""
    try:
        docs.select("_metadata.row_index")
    except AnalysisException:
        return None
    file = F.coalesce(F.regexp_extract("_metadata.file_name", r"part-(\d+)", 1).try_cast("long"), F.lit(0))
    return F.shiftleft(file, 40) + F.col("_metadata.row_index")


def tokenised_pieces(
    docs: DataFrame, tokenizer_file: str, length: int = SEQUENCE_LENGTH, doc_id: str = "doc_id",
    text: str = "text", place: Column | None = None,
) -> DataFrame:
    """Token counts and checksums of every document's pieces.

    A document is its ids followed by id 0; only a longer one than ``length`` is cut. A
    null text has id 0 alone. ``place`` orders pieces of equal length, else the id does.
    """

    def pieces(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode, step = text_encoder(tokenizer_file), 4 * length
        for batch in batches:
            out = []
            for key, body, at in zip(batch["doc_id"], batch["text"], batch["place"]):
                ids = encode(body or "") + END_OF_DOCUMENT
                out += [
                    (key, k, i // 4, len(part := ids[i : i + step]) // 4, zlib.crc32(part), at)
                    for k, i in enumerate(range(0, len(ids), step))
                ]
            yield pd.DataFrame(out, columns=["doc_id", "piece", "start", "length", "ids_crc32", "place"])

    chosen = F.xxhash64(doc_id) if place is None else place
    read = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).cast("string").alias("text"), chosen.alias("place"))
    return read.mapInPandas(pieces, PIECES.format(id_type=read.schema["doc_id"].dataType.simpleString()))


def plan_slots(counts: Mapping[int, int], capacity: int = SEQUENCE_LENGTH) -> list[tuple]:
    """Best fit over a histogram of lengths, as rows of ``SLOTS``.

    A row says that ``pieces`` pieces of a length, from ``first_rank`` on, fill sequences
    from ``first_sequence`` on, ``each`` to a sequence, after ``room_before`` tokens.
    """
    stacks: dict[int, list[tuple[int, int]]] = {}  # by room left: first sequence, number of sequences
    rooms: list[int] = []
    slots, opened = [], 0

    def put(room: int, first: int, n: int) -> None:
        if room and n:
            if room not in stacks:
                stacks[room] = []
                insort(rooms, room)
            stacks[room].append((first, n))

    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            at = bisect_left(rooms, length)
            if at < len(rooms):
                room = rooms[at]
                first, n = stacks[room].pop()
                if not stacks[room]:
                    del stacks[room], rooms[at]
            else:
                room, first, n = capacity, opened, -(-left // (capacity // length))
                opened += n
            each = room // length
            full = min(n, left // each)
            if full:
                slots.append((length, rank, full * each, first, each, capacity - room))
                put(room - each * length, first, full)
                rank, left = rank + full * each, left - full * each
            if full < n and left:  # fewer are left than the next sequence holds
                slots.append((length, rank, left, first + full, left, capacity - room))
                put(room - left * length, first + full, 1)
                full, left = full + 1, 0
            put(room, first + full, n - full)
    return slots


def pack(pieces: DataFrame, length: int = SEQUENCE_LENGTH) -> DataFrame:
    """Give each piece a ``sequence_id`` and its ``offset`` there; offsets have no gaps.

    Pieces of equal length are interchangeable and take their slots in order of
    ``place``. Repeated rows are packed as often as they stand in the table.
    """
    spark, pieces = pieces.sparkSession, stable(pieces, "pieces")
    counts = {r.length: r.n for r in pieces.groupBy("length").agg(F.count("*").alias("n")).collect()}
    cells = cells_for(sum(counts.values()))
    # Cells are stretches of the places, so that ranks follow them.
    low, high = pieces.agg(F.min("place"), F.max("place")).first()
    width = max(1, ((high or 0) - (low or 0)) // cells + 1)
    rows = pieces.withColumns({
        "cell": F.expr(f"(cast(place as decimal(20, 0)) - {low or 0}) div {width}"),
        "one": F.lit(1).cast("long")})
    order = [F.col(c) for c in ("place", "doc_id", "piece", "ids_crc32")]
    ranked = running_totals(rows, cell_totals(rows, "length", "one", "cell"), "length", "one", "cell", order, "rank")
    slots = spark.createDataFrame(plan_slots(counts, length), SLOTS)
    here = (F.col("length") == F.col("plan_length")) & (F.col("rank") >= F.col("first_rank")) & (
        F.col("rank") < F.col("first_rank") + F.col("pieces"))
    nth = F.col("rank") - F.col("first_rank")
    # The plan depends on the histogram of lengths, not on the number of documents.
    return ranked.join(F.broadcast(slots), here).select(
        "doc_id", "piece", "start", "length", "ids_crc32",
        (F.col("first_sequence") + F.floor(nth / F.col("each"))).alias("sequence_id"),
        (F.col("room_before") + nth % F.col("each") * F.col("length")).alias("offset"), "place")
