"""Token ids in directly addressable codes.

An id is cut into chunks of eight bits. The first level holds the lowest chunk
of every id; a bitmap says which ids go on, and the next level holds the next
chunk of only those. The place of an id in the next level is the number of set
bits before it, which a directory of counts (one per 512 bits) gives at once.
So any token can be read without decoding the ones around it, and frequent ids,
which are small, take one byte (after Brisaboa, Ladra and Navarro, DACs:
Bringing direct access to variable-length codes, 2013).

The files are Parquet: one row per segment of about a million tokens, written
by Spark's own committer, so a lost executor leaves no half-written segment.
"""

import os
import string
import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer, pre_tokenizers

from logweave.llm.corpus import read_documents
from logweave.session import ship_by_value, work_dir

TOKENIZER = "word_bpe_49k.json"
END_ID = 1
SEGMENT_TOKENS = 1 << 20
#: Memory that a Python worker may take for words and their ids, characters of the longest word among them,
#: and what a word takes besides its characters and ids.
CACHE_BYTES, LONGEST_KEPT, ENTRY_BYTES = 160 << 20, 64, 180
#: Bits of the bitmap that one entry of the directory covers.
RANK_BITS = 512

LEVEL = pa.struct([("chunks", pa.binary()), ("more", pa.binary()), ("ranks", pa.binary())])
SEGMENT = pa.schema(
    [
        ("part", pa.int32()),
        ("first", pa.int64()),
        ("n_tokens", pa.int64()),
        ("doc_ids", pa.list_(pa.int64())),
        ("ends", pa.list_(pa.int64())),
        ("levels", pa.list_(LEVEL)),
    ]
)
SEGMENT_DDL = (
    "part int, first bigint, n_tokens bigint, doc_ids array<bigint>, ends array<bigint>, "
    "levels array<struct<chunks: binary, more: binary, ranks: binary>>"
)


def encode(ids: np.ndarray) -> list[dict[str, bytes]]:
    """The levels of an array of ids below 2 ** 32."""
    levels, rest = [], ids.astype(np.uint32)
    while len(rest) or not levels:
        more = rest > 255
        bits = np.packbits(more, bitorder="little").tobytes()
        counts = np.add.reduceat(more, np.arange(0, len(more), RANK_BITS), dtype=np.uint32) if len(more) else more
        ranks = np.cumsum(np.r_[0, counts[:-1]]).astype("<u4").tobytes()
        levels.append({"chunks": (rest & 255).astype(np.uint8).tobytes(), "more": bits, "ranks": ranks})
        rest = rest[more] >> 8
    return levels


def decode(levels: list[dict[str, bytes]]) -> np.ndarray:
    """All ids of a segment."""
    ids = np.zeros(0, np.uint32)
    for level in reversed(levels):
        chunks = np.frombuffer(level["chunks"], np.uint8).astype(np.uint32)
        more = np.unpackbits(np.frombuffer(level["more"], np.uint8), count=len(chunks), bitorder="little").astype(bool)
        chunks[more] |= ids << np.uint32(8)
        ids = chunks
    return ids


def token(levels: list[dict[str, bytes]], at: int) -> int:
    """The id at one place of a segment, from one byte per level."""
    found = 0
    for depth, level in enumerate(levels):
        found |= level["chunks"][at] << (8 * depth)
        if not level["more"][at >> 3] >> (at & 7) & 1:
            break
        block = at // RANK_BITS
        before = int.from_bytes(level["more"][block * RANK_BITS // 8 : at // 8 + 1], "little")
        before &= (1 << (at - block * RANK_BITS)) - 1
        at = int.from_bytes(level["ranks"][4 * block : 4 * block + 4], "little") + before.bit_count()
    return found


class Words(dict):
    """Encoded words in bounded memory; those not met for long are forgotten first, very long ones at once."""

    def __init__(self, encode, most_bytes: int):
        self.encode, self.most_bytes = encode, most_bytes
        self.older, self.size = {}, 0

    def __missing__(self, word: str) -> bytes:
        if (code := self.older.get(word)) is None:
            code = self.encode(word)
        if len(word) <= LONGEST_KEPT:
            self[word] = code
            self.size += 4 * len(word) + len(code) + ENTRY_BYTES
            if self.size > self.most_bytes / 2:
                self.older, self.size = self.copy(), 0
                self.clear()
        return code


def word_encoder(tokenizer_json: str, most_bytes: int = CACHE_BYTES):
    """The function that turns a text into its ids, for tokenizers that drop white space.

    Such a tokenizer treats each word alone, so a word that was encoded lately is
    looked up. Most words are Latin letters, perhaps with marks after them. For
    them normalizing and splitting change nothing but the case and cut the marks
    off, so both parts are looked up, and the tokenizer's model gets the letters
    at once, if a trial shows that this tokenizer works so.
    """
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer = Tokenizer.from_str(tokenizer_json)
    letters_of, tokenize = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str, tokenizer.model.tokenize
    packed = [struct.pack("<I", i) for i in range(tokenizer.get_vocab_size())]
    whole = lambda word: b"".join([packed[i] for i in tokenizer.encode(word, add_special_tokens=False).ids])

    def direct(word: str) -> bytes:
        if word.isalpha():
            if word.isascii():
                return b"".join([packed[t.id] for t in tokenize(word.lower())])
            if max(word) <= "\u012f":
                return b"".join([packed[t.id] for t in tokenize(letters_of(word.lower())[0][0])])
        elif (letters := word.rstrip(string.punctuation)).isalpha():
            return words[letters] + words[word[len(letters) :]]
        return whole(word)

    trial = ["Word", "tokenizers,", "\u00c9t\u00e9.", "stra\u00dfe", "x", "what?!"]
    words = Words(direct, most_bytes)
    any_case = [words[word] for word in trial] == [whole(word) for word in trial]
    if not any_case:
        words = Words(whole, most_bytes)

    def lower(text: str) -> str:
        """Latin text in lower case, so that fewer forms are told apart; special tokens need their case."""
        try:
            text.encode("latin-1")
        except UnicodeEncodeError:
            return text
        return text if "<" in text else text.lower()

    def ids_of(text: str) -> np.ndarray:
        for space in "\t\n\v\f\r":
            text = text.replace(space, " ")
        return np.frombuffer(b"".join(map(words.__getitem__, (lower(text) if any_case else text).split(" "))), "<u4")

    return ids_of


def segment_writer(shared, end_id: int, segment_tokens: int):
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer_json, kept = shared.value
        ids_of = kept["encoder"] = kept.get("encoder") or word_encoder(tokenizer_json)
        part, first, length = TaskContext.get().partitionId(), 0, 0
        doc_ids, ends, parts, end = [], [], [], np.array([end_id], np.uint32)

        def segment() -> pa.RecordBatch:
            row = [part, first, length, doc_ids, ends, encode(np.concatenate(parts))]
            return pa.RecordBatch.from_arrays([pa.array([v], f.type) for v, f in zip(row, SEGMENT)], schema=SEGMENT)

        for batch in batches:
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                ids = ids_of(text.as_py() or "")
                doc_ids.append(doc_id.as_py())
                parts += [ids, end]
                length += len(ids) + 1
                ends.append(length)
                if length >= segment_tokens:
                    yield segment()
                    first, length = first + length, 0
                    doc_ids, ends, parts = [], [], []
        if doc_ids:
            yield segment()

    return write


def write_tokens(
    docs: DataFrame,
    path: str,
    tokenizer_file: str,
    end_id: int = END_ID,
    segment_tokens: int = SEGMENT_TOKENS,
    order: tuple[str, ...] = ("doc_id",),
) -> None:
    """Encode every text and write all ids to ``path``, in ascending ``order``.

    A document is its ids followed by ``end_id``; a null or empty text is the
    end id alone. Nulls come first, and rows equal in ``order`` are ordered by text.
    An empty table writes a file without segments. The tokenizer must
    drop white space. Only the driver reads its file.
    """
    ship_by_value(__name__)
    with open(tokenizer_file, encoding="utf-8") as file:
        # A Python worker keeps its copy from task to task, and with it the encoder and the words that it remembers.
        shared = docs.sparkSession.sparkContext.broadcast((file.read(), {}))
    ordered = docs.repartitionByRange(*order).sortWithinPartitions(*order, "text")
    ordered = ordered.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    ordered.mapInArrow(segment_writer(shared, end_id, segment_tokens), SEGMENT_DDL).write.parquet(path)


def placed_segments(spark: SparkSession, path: str) -> DataFrame:
    """The segments of ``path`` with ``start``, the number of tokens before each."""
    segments = spark.read.schema(SEGMENT_DDL).parquet(path)
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = segments.groupBy("part").agg(F.sum("n_tokens").alias("_n"))
    parts = parts.select("part", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    placed = segments.join(F.broadcast(parts), "part")  # one row per written file
    return placed.withColumn("start", F.col("_before") + F.col("first")).drop("_before")


def split_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in range(len(batch)):
            ids = decode(batch["levels"][row].as_py()).astype("<u4")
            doc_ids, ends, start = batch["doc_ids"][row].values, batch["ends"][row].as_py(), batch["start"][row].as_py()
            begins = [0, *ends[:-1]]
            yield pa.RecordBatch.from_arrays(
                [doc_ids, pa.array([start + b for b in begins]), pa.array([ids[b:e].tobytes() for b, e in zip(begins, ends)])],
                ["doc_id", "start", "ids"],
            )


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """Every document of ``path``: doc_id, start, and ids as little-endian 32-bit integers."""
    ship_by_value(__name__)
    segments = placed_segments(spark, path).select("start", "doc_ids", "ends", "levels")
    return segments.mapInArrow(split_segments, "doc_id bigint, start bigint, ids binary")


def read_token(spark: SparkSession, path: str, position: int) -> int:
    """The id at one position of the whole corpus; only its segment is read."""
    inside = F.lit(position).between(F.col("start"), F.col("start") + F.col("n_tokens") - 1)
    row = placed_segments(spark, path).where(inside).select("start", "levels").first()
    if row is None:
        raise IndexError(f"no token at {position}")
    return token([level.asDict() for level in row["levels"]], position - row["start"])


def token_table(docs: DataFrame, tokenizer_file: str | None = None, order: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Write ``docs`` as token files in shared storage, and read them back: doc_id, start, n_tokens, ids_crc32."""
    path = work_dir(docs.sparkSession, "tokens")
    write_tokens(docs, path, tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER), order=order)
    return read_tokens(docs.sparkSession, path).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32")
    )


def tokenize_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each document's tokens lie in the written files, how many there are, and their checksum."""
    return token_table(read_documents(spark, tables_dir))
