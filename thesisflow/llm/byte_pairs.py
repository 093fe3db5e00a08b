"""Byte-level byte-pair encoding and decoding by recursive DuckDB queries inside each partition.

The split pattern never lets a token cross a single space between two visible characters, so texts are first cut
there.  Each distinct cut of a partition is encoded once.  Its pieces enter DuckDB as rows of (word, position, token).
A recursive query joins neighbouring rows with the merge table and contracts every word's leftmost pair of least rank,
until no pair merges.  An ordered aggregation over the final rows gives the token ids and the decoded bytes.
"""

from __future__ import annotations

import base64
import hashlib
import heapq
import threading
from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thesisflow.llm import tables
from thesisflow.llm.textops import text_groups

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Encoded cuts that a worker remembers, and words that one query takes.
REMEMBERED = 400_000
QUERY_WORDS = 100_000
# Seconds after which an idle worker forgets its encoder.
IDLE_SECONDS = 4
# Tokens of one batch that a task returns, about.
BATCH_TOKENS = 1 << 20
# A longer piece is merged outside the query, whose rows grow with the square of a piece's length.
LONG_PIECE = 256

# Each row knows the row after it.  A pair's key holds its merged token, its position and the position after it, so
# the least key of a word is its leftmost pair of least rank.
MERGE_SQL = """
WITH RECURSIVE tokens(word, pos, id, next_pos, next_id, step) AS (
    SELECT word, pos, id, coalesce(lead(pos) OVER w, -1), coalesce(lead(id) OVER w, -1), 0
    FROM start WINDOW w AS (PARTITION BY word ORDER BY pos)
    UNION ALL
    SELECT t.word, t.pos, CASE WHEN t.pos = first THEN merged ELSE t.id END,
           CASE WHEN t.pos = first THEN after_pos ELSE t.next_pos END,
           CASE WHEN t.pos = first THEN after_id WHEN t.next_pos = first THEN merged ELSE t.next_id END, t.step + 1
    FROM tokens t JOIN (
        SELECT best.word, (key >> 20) & 1048575 AS first, key & 1048575 AS second, (key >> 40)::INT AS merged,
               s.next_pos AS after_pos, s.next_id AS after_id
        FROM (SELECT word, min((merged::BIGINT << 40) | (pos::BIGINT << 20) | next_pos) AS key
              FROM tokens JOIN merges ON pair = id::BIGINT * 4294967296 + next_id GROUP BY word) best
        JOIN tokens s ON s.word = best.word AND s.pos = key & 1048575) pair ON t.word = pair.word
    WHERE t.pos <> second
)
SELECT word, list(id ORDER BY pos) AS ids, string_agg(bytes, '' ORDER BY pos) AS decoded
FROM tokens JOIN (SELECT word, max(step) AS step FROM tokens GROUP BY word) USING (word, step)
JOIN vocabulary USING (id) GROUP BY word ORDER BY word"""


DECODE_SQL = """
SELECT texts.text, coalesce(string_agg(bytes, '' ORDER BY pos), '') AS decoded
FROM texts LEFT JOIN (SELECT text, unnest(ids) AS id, generate_subscripts(ids, 1) AS pos FROM texts) USING (text)
LEFT JOIN vocabulary USING (id) GROUP BY texts.text ORDER BY texts.text"""


def read_ranks(spark: SparkSession, path: str) -> dict[bytes, int]:
    """Tokens and their ranks from a file of base64 tokens and numbers (a vocabulary of fixed size)."""
    rows = spark.read.text(path).filter("value <> ''").collect()
    return {base64.b64decode(token): int(rank) for token, rank in (r.value.split() for r in rows)}


class PairEncoder:
    """Encodes and decodes texts with one vocabulary; lives as long as a Python worker."""

    def __init__(self, ranks: dict[bytes, int]):
        import duckdb
        import regex

        self.ranks = ranks
        self.pieces = regex.compile(SPLIT_PATTERN).findall
        self.byte_ids = np.array([ranks[bytes([b])] for b in range(256)], dtype=np.int32)
        # Of each remembered cut: its token ids as 32-bit bytes, and what they decode to.
        self.ids: dict[bytes, bytes] = {}
        self.decoded: dict[bytes, bytes] = {}
        splits = [(ranks[token[:i]], ranks[token[i:]], merged) for token, merged in ranks.items()
                  for i in range(1, len(token)) if token[:i] in ranks and token[i:] in ranks]
        left, right, merged = np.array(splits, dtype=np.int64).reshape(-1, 3).T
        self.db = duckdb.connect(config={"threads": 1, "memory_limit": "300MB"})
        self.db.register("merge_rows", pa.table({"pair": left << 32 | right, "merged": merged.astype(np.int32)}))
        self.db.register("token_rows", pa.table({"id": pa.array(ranks.values(), pa.int32()),
                                                 "bytes": [t.decode("latin-1") for t in ranks]}))
        self.db.execute("CREATE TABLE merges AS FROM merge_rows")
        self.db.execute("CREATE TABLE vocabulary AS FROM token_rows")

    def _merge(self, words: list[bytes], ids: dict[bytes, bytes], decoded: dict[bytes, bytes]) -> None:
        """Add token ids and decoded bytes of each word, by the recursive query."""
        for low in range(0, len(words), QUERY_WORDS):
            part = words[low:low + QUERY_WORDS]
            size = np.array([len(w) for w in part])
            self.db.register("start", pa.table({
                "word": np.repeat(np.arange(len(part), dtype=np.int32), size),
                "pos": (np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)).astype(np.int32),
                "id": self.byte_ids[np.frombuffer(b"".join(part), dtype=np.uint8)]}))
            found = self.db.sql(MERGE_SQL).to_arrow_table().combine_chunks()
            lists = found["ids"].combine_chunks() if isinstance(found["ids"], pa.ChunkedArray) else found["ids"]
            flat, ends = lists.values.to_numpy().astype("<i4").tobytes(), (4 * lists.offsets.to_numpy()).tolist()
            ids.update(zip(part, [flat[a:b] for a, b in zip(ends, ends[1:])]))
            decoded.update(zip(part, [text.encode("latin-1") for text in found["decoded"].to_pylist()]))

    def _merge_long(self, piece: bytes) -> tuple[bytes, bytes]:
        """The same contraction for one long piece, with a queue of its pairs."""
        parts: list[bytes | None] = [piece[i:i + 1] for i in range(len(piece))]
        after, before = list(range(1, len(parts) + 1)), list(range(-1, len(parts) - 1))
        queue: list[tuple[int, int, bytes]] = []

        def offer(i: int) -> None:
            if 0 <= i and after[i] < len(parts):
                pair = parts[i] + parts[after[i]]
                if pair in self.ranks:
                    heapq.heappush(queue, (self.ranks[pair], i, pair))

        for i in range(len(parts) - 1):
            offer(i)
        while queue:
            _, i, pair = heapq.heappop(queue)
            j = after[i]
            if parts[i] is None or j >= len(parts) or parts[i] + parts[j] != pair:
                continue
            parts[i], parts[j], after[i] = pair, None, after[j]
            if after[j] < len(parts):
                before[after[j]] = i
            offer(before[i])
            offer(i)
        left = [p for p in parts if p is not None]
        return np.array([self.ranks[p] for p in left], dtype=np.int32).tobytes(), b"".join(left)

    def _learn(self, cuts: list[bytes]) -> None:
        """Encode the cuts that are not remembered yet."""
        if len(self.ids) > REMEMBERED:
            self.ids.clear()
            self.decoded.clear()
        cuts = [c for c in cuts if c not in self.ids]
        split = [[p.encode() for p in self.pieces(c.decode())] for c in cuts]
        ids: dict[bytes, bytes] = {}
        decoded: dict[bytes, bytes] = {}
        unmerged = []
        for piece in {p for pieces in split for p in pieces}:
            if piece in self.ranks:
                ids[piece], decoded[piece] = np.int32(self.ranks[piece]).tobytes(), piece
            elif len(piece) > LONG_PIECE:
                ids[piece], decoded[piece] = self._merge_long(piece)
            else:
                unmerged.append(piece)
        self._merge(unmerged, ids, decoded)
        for cut, pieces in zip(cuts, split):
            self.ids[cut] = b"".join([ids[p] for p in pieces])
            text = b"".join([decoded[p] for p in pieces])
            self.decoded[cut] = cut if text == cut else text  # one copy in memory

    def encode(self, column: pa.Array) -> Iterator[tuple[np.ndarray, bytes]]:
        """Token ids of each text, and the bytes that they decode to."""
        for _, data, offsets in text_groups(column, 1 << 24):
            cuts = np.sort(np.concatenate([_cut_points(data), offsets]), kind="stable")
            pieces = pa.LargeBinaryArray.from_buffers(
                pa.large_binary(), len(cuts) - 1, [None, pa.py_buffer(cuts), pa.py_buffer(data)]).dictionary_encode()
            distinct = pieces.dictionary.to_pylist()
            self._learn(distinct)
            ids, texts = (np.array([known[c] for c in distinct] + [b""], dtype=object)[pieces.indices.to_numpy()]
                          for known in (self.ids, self.decoded))
            ends = np.searchsorted(cuts, offsets)
            for i in range(len(offsets) - 1):
                part = slice(ends[i], ends[i + 1])
                yield np.frombuffer(b"".join(ids[part]), dtype=np.int32), b"".join(texts[part])

    def decode(self, column: pa.Array) -> list[bytes]:
        """The bytes that each list of token ids stands for."""
        self.db.register("texts", pa.table({"text": np.arange(len(column)), "ids": column}))
        found = self.db.sql(DECODE_SQL).fetchall()
        return [text.encode("latin-1") for _, text in found]


def _cut_points(data: np.ndarray) -> np.ndarray:
    """Positions of single spaces between visible characters: the split pattern always begins a piece there."""
    space = np.flatnonzero(data[1:-1] == 32) + 1
    visible = np.ones(256, dtype=bool)
    visible[:33] = False
    # These bytes begin or end the white space beyond ASCII; such places are simply not cut.
    begins = visible.copy()
    begins[[0xC2, 0xE1, 0xE2, 0xE3]] = False
    before, after = data[space - 1], data[space + 1]
    ends_wide = (data[np.maximum(space - 2, 0)] == 0xC2) | np.isin(data[np.maximum(space - 3, 0)], (0xE1, 0xE2, 0xE3))
    return space[visible[before] & begins[after] & ~((before >= 0x80) & ends_wide)].astype(np.int64)


_encoders: dict = {}


@contextmanager
def _encoder(ranks) -> Iterator[PairEncoder]:
    """The worker's encoder for a broadcast vocabulary; later tasks of the worker find its remembered words.

    A worker that stays idle lets go of it, as other jobs need the memory.
    """
    if "timer" in _encoders:
        _encoders["timer"].cancel()
    encoder = _encoders.get("encoder")
    if encoder is None or _encoders.get("of") is not ranks.value:
        _encoders.clear()
        encoder = PairEncoder(ranks.value)
        _encoders.update({"of": ranks.value, "encoder": encoder})
    try:
        yield encoder
    finally:
        _encoders["timer"] = timer = threading.Timer(IDLE_SECONDS, _encoders.clear)
        timer.daemon = True
        timer.start()


def encode_documents(docs: DataFrame, ranks_path: str) -> DataFrame:
    """Token ids of every whole text: doc_id, ids.

    ``ranks_path`` names a file of base64 tokens and ranks.  Special tokens are ordinary text.  Null and empty texts
    have no tokens, repeated rows stay, other columns are ignored, and an empty table gives an empty result.
    """
    ranks = docs.sparkSession.sparkContext.broadcast(read_ranks(docs.sparkSession, ranks_path))

    def encode(batches):
        with _encoder(ranks) as encoder:
            for batch in batches:
                # Tokens leave in small batches, as those of a whole input batch would take several times its memory.
                first, ids, size = 0, [], 0
                for row, (tokens, _) in enumerate(encoder.encode(batch.column("text")), start=1):
                    ids.append(tokens)
                    size += len(tokens)
                    if size >= BATCH_TOKENS or row == batch.num_rows:
                        ends = np.cumsum([0, *map(len, ids)]).astype(np.int32)
                        lists = pa.ListArray.from_arrays(ends, pa.array(np.concatenate(ids), pa.int32()))
                        yield pa.RecordBatch.from_arrays([batch.column("doc_id").slice(first, row - first), lists],
                                                         ["doc_id", "ids"])
                        first, ids, size = row, [], 0

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(encode, "doc_id long, ids array<int>")


def decode_documents(tokens: DataFrame, ranks_path: str) -> DataFrame:
    """Texts of token ids ``(doc_id, ids)``, by an ordered aggregation: doc_id, text (binary; empty without ids)."""
    ranks = tokens.sparkSession.sparkContext.broadcast(read_ranks(tokens.sparkSession, ranks_path))

    def decode(batches):
        with _encoder(ranks) as encoder:
            for batch in batches:
                texts = encoder.decode(batch.column("ids"))
                yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(texts, pa.binary())], ["doc_id", "text"])

    return tokens.select("doc_id", "ids").mapInArrow(decode, "doc_id long, text binary")


def round_trip(docs: DataFrame, ranks_path: str) -> DataFrame:
    """Encode and decode every whole text and return digests of both: doc_id, n_tokens, ids_sha256, decoded_sha256.

    The digests are made where the tokens are, so neither tokens nor texts leave the task.
    """
    ranks = docs.sparkSession.sparkContext.broadcast(read_ranks(docs.sparkSession, ranks_path))

    def digest(batches):
        with _encoder(ranks) as encoder:
            for batch in batches:
                rows = []
                for tokens, text in encoder.encode(batch.column("text")):
                    listed = pa.ListArray.from_arrays([0, len(tokens)], pa.array(tokens).cast(pa.string()))
                    rows.append((len(tokens), hashlib.sha256(pc.binary_join(listed, ",")[0].as_buffer()).hexdigest(),
                                 hashlib.sha256(text).hexdigest()))
                n, ids, decoded = zip(*rows) if rows else ((), (), ())
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id"), pa.array(n, pa.int64()), pa.array(ids, pa.string()),
                     pa.array(decoded, pa.string())], ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return (docs.select(F.col("doc_id").cast("long"), "text")
            .mapInArrow(digest, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"))


def token_round_trip(spark: SparkSession, tables_dir: str, ranks_path: str | None = None) -> DataFrame:
    """Token and text digests of every document; the vocabulary lies in the folder TOKENIZER_DIR by default."""
    return round_trip(tables.documents(spark, tables_dir), ranks_path or tables.tokenizer_file())
