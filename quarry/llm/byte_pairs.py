"""Byte-level BPE encoding and decoding of whole texts with recursive queries in DuckDB.

A text is cut into words by the vocabulary's split pattern. A word begins as one row per byte: word, position and token.
A recursive query joins neighbouring tokens with the merge table, contracts the pair of the lowest rank, the leftmost one
first, and repeats that until no pair of any word is in the table. Each Spark task runs these queries in its own
process on the words it hasn't met before, so nothing is shuffled. Decoding joins tokens with their bytes and
aggregates them in order of position.

Null and empty texts have no tokens. Repeated rows get equal results, and an empty table gives an empty result. A single
word of many thousand different letters takes time in proportion to its length times its number of different merges.
"""

from __future__ import annotations

import base64
import os
import uuid
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import chain, count, islice

import duckdb
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.textbytes import schema_with, slices, text_buffers
from quarry.sources.tables import read_table

RANKS_FILE = "byte_bpe_multi_50k.tiktoken"
# How the texts were cut into words when the vocabulary was made.
SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
REMEMBERED_WORDS = 1 << 19  # by each Python worker; then it starts anew
LONG_WORD = 64  # bytes
BYTES_AT_ONCE = 1 << 18  # of the words in one query; a longer word stands alone
ENCODED_AT_ONCE = 3 << 20  # bytes of texts; larger queries have less overhead for each step
DECODED_AT_ONCE = 1 << 18  # tokens

# ``state`` is what the last step gave for the words that still have a pair to contract. ``place`` counts all bytes, and a
# word whose tokens stay as they are isn't live any more.
_FIRST_PAIR_OF_EACH_WORD = """
WITH RECURSIVE state(place, word, token, live) AS (
    SELECT place, word, token, true FROM word_bytes
    UNION ALL
    (
        WITH neighbours AS MATERIALIZED (
            SELECT place, word, token, before, CASE WHEN next_word = word THEN id << 32 | place END AS pair
            FROM (
                SELECT place, word, token, lag(place) OVER line AS before, lead(token) OVER line AS next, lead(word) OVER line AS next_word
                FROM state WHERE live WINDOW line AS (ORDER BY place)
            ) LEFT JOIN merges ON tokens = token << 32 | next
        )
        SELECT place, word, CASE WHEN place = best & 4294967295 THEN best >> 32 ELSE token END, best IS NOT NULL
        FROM neighbours JOIN (SELECT word, min(pair) AS best FROM neighbours GROUP BY word) USING (word)
        WHERE best IS NULL OR before IS NULL OR before <> best & 4294967295
    )
)
SELECT word, token FROM state WHERE NOT live ORDER BY place
"""
# Long words take all places of the best pair in one step. Where places overlap, as in a run of one letter, that is every
# other one from the left: what contracting them one by one gives, as a new token never starts a pair of a lower rank.
# Only the last row of each place is kept, so that memory doesn't grow with the number of steps.
_BEST_PAIR_EVERYWHERE = """
WITH RECURSIVE state(place, word, token) USING KEY (place) AS (
    SELECT place, word, token FROM word_bytes
    UNION ALL
    SELECT place, word, CASE WHEN taken THEN id WHEN lag(taken) OVER (PARTITION BY word ORDER BY place) THEN NULL ELSE token END
    FROM (
        SELECT place, word, token, id, is_best
            AND (number - coalesce(max(CASE WHEN NOT is_best THEN number END) OVER (PARTITION BY word ORDER BY place), 0)) % 2 = 1 AS taken
        FROM (
            SELECT place, word, token, number, id, min(id) OVER (PARTITION BY word) AS best, coalesce(id = best, false) AS is_best
            FROM (
                SELECT place, word, token, lead(token) OVER line AS next, row_number() OVER line AS number
                FROM state WHERE token IS NOT NULL WINDOW line AS (PARTITION BY word ORDER BY place)
            ) LEFT JOIN merges ON tokens = token << 32 | next
        ) WHERE best IS NOT NULL
    )
)
SELECT word, token FROM state WHERE token IS NOT NULL ORDER BY place
"""
_DECODE = """
SELECT CASE WHEN count(bytes) = count(*) THEN array_to_string(list(bytes ORDER BY pos), '') END AS bytes
FROM text_tokens LEFT JOIN vocabulary USING (token) GROUP BY text ORDER BY text
"""


@dataclass(frozen=True)
class Vocabulary:
    """The bytes of each token, and ``(first, second, id)`` of each pair of tokens that is a token itself.

    Some two megabytes for 50,000 tokens. Ids are ranks: a pair with a lower id is contracted first.
    """

    tokens: dict[int, bytes]
    merges: np.ndarray
    key: str = field(default_factory=lambda: uuid.uuid4().hex)


def read_vocabulary(path: str) -> Vocabulary:
    """Read a file with a line ``<token in base64> <rank>`` for each token."""
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    if missing := [b for b in range(256) if bytes([b]) not in ranks]:
        raise ValueError(f"{path} has no token for the bytes {missing}")
    merges = [(ranks[t[:i]], ranks[t[i:]], rank) for t, rank in ranks.items() for i in range(1, len(t)) if t[:i] in ranks and t[i:] in ranks]
    return Vocabulary({rank: token for token, rank in ranks.items()}, np.array(merges, np.int64).reshape(-1, 3))


class Codec:
    """Encodes and decodes in this process, and remembers words."""

    def __init__(self, vocabulary: Vocabulary, pattern: str = SPLIT_PATTERN) -> None:
        self._split = regex.compile(pattern).findall
        self._database = duckdb.connect(config={"threads": 1, "memory_limit": "400MB"})
        first, second, merged = vocabulary.merges.T
        self._load("merges", tokens=first << 32 | second, id=merged)
        ids = sorted(vocabulary.tokens)
        # Each byte as the character of the same number, as DuckDB joins only text in order
        self._load("vocabulary", token=np.array(ids, np.int32), bytes=[vocabulary.tokens[i].decode("latin-1") for i in ids])
        self._byte = np.zeros(256, np.int64)
        for token, value in vocabulary.tokens.items():
            if len(value) == 1:
                self._byte[value[0]] = token
        self._forget()

    def _load(self, name: str, **columns) -> None:
        self._database.register("incoming", pa.table(columns))
        self._database.execute(f"CREATE TABLE {name} AS FROM incoming")
        self._database.unregister("incoming")

    def _forget(self) -> None:
        self._places: defaultdict[str, int] = defaultdict(count().__next__)  # numbers new words in order
        self._ids, self._ends = np.zeros(0, np.int32), np.zeros(1, np.int64)

    def _contract(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The tokens of all ``words`` in a row, and how many each word has."""
        data, bounds = text_buffers(pa.array(words, pa.string()))
        sizes = np.diff(bounds)
        found = []
        for query, chosen in ((_FIRST_PAIR_OF_EACH_WORD, sizes <= LONG_WORD), (_BEST_PAIR_EVERYWHERE, sizes > LONG_WORD)):
            part = np.cumsum(sizes * chosen) // BYTES_AT_ONCE
            for k in np.unique(part[chosen]):
                word = np.flatnonzero(chosen & (part == k))
                word = np.repeat(word, sizes[word])
                place = np.arange(len(word))
                token = self._byte[data[bounds[word] + place - np.searchsorted(word, word)]]
                self._database.register("word_bytes", pa.table({"place": place, "word": word, "token": token}))
                found.append(self._database.sql(query).to_arrow_table())
        word, token = (pa.concat_tables(found)[c].to_numpy() for c in ("word", "token"))
        return token[np.argsort(word, kind="stable")], np.bincount(word, minlength=len(words))

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """The token ids of each text."""
        split = [self._split(text or "") for text in texts.to_pylist()]
        known = len(self._places)
        if known > REMEMBERED_WORDS:
            self._forget()
            known = 0
        places = np.fromiter(map(self._places.__getitem__, chain.from_iterable(split)), np.int64)
        if new := list(islice(reversed(self._places), len(self._places) - known))[::-1]:
            ids, sizes = self._contract(new)
            self._ids = np.concatenate([self._ids, ids.astype(np.int32)])
            self._ends = np.concatenate([self._ends, self._ends[-1] + np.cumsum(sizes)])
        starts, sizes = self._ends[places], np.diff(self._ends)[places]
        ends = np.concatenate([[0], np.cumsum(sizes)])
        ids = self._ids[np.arange(ends[-1]) + np.repeat(starts - ends[:-1], sizes)]
        return pa.ListArray.from_arrays(pa.array(ends[np.cumsum([0, *map(len, split)])], pa.int32()), pa.array(ids))

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """The bytes of each list of token ids; null for a list with an id that is no token's."""
        sizes = ids.value_lengths().fill_null(0).to_numpy()
        token = ids.flatten().to_numpy(zero_copy_only=False)
        text = np.repeat(np.arange(len(ids), dtype=np.int32), sizes)
        self._database.register("text_tokens", pa.table({"text": text, "pos": np.arange(len(text), dtype=np.int32), "token": token}))
        decoded = iter(self._database.sql(_DECODE).to_arrow_table()["bytes"].to_pylist())
        found = [next(decoded) if size else "" for size in sizes.tolist()]
        return pa.array([None if x is None else x.encode("latin-1") for x in found], pa.binary())


_codecs: dict[str, Codec] = {}  # the last vocabulary's; a Python worker runs many tasks


def _codec(vocabulary: Vocabulary) -> Codec:
    if vocabulary.key not in _codecs:
        _codecs.clear()
        _codecs[vocabulary.key] = Codec(vocabulary)
    return _codecs[vocabulary.key]


def encode_texts(documents: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """``documents`` with ``token_ids array<int>`` instead of the column ``text``."""
    if "token_ids" in documents.columns:
        raise ValueError("documents already has a column token_ids")
    shared = documents.sparkSession.sparkContext.broadcast(vocabulary)
    kept = [c for c in documents.columns if c != "text"]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(shared.value)
        for batch in slices(batches, max_bytes=ENCODED_AT_ONCE):
            yield pa.RecordBatch.from_arrays([*map(batch.column, kept), codec.encode(batch.column("text"))], names=[*kept, "token_ids"])

    return documents.mapInArrow(encode, schema_with(documents.select(*kept), "token_ids array<int>"))


def decode_tokens(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """``encoded`` with ``bytes binary`` instead of the column ``token_ids``.

    A null list gives no bytes, and a list with an unknown id gives null.
    """
    if "bytes" in encoded.columns:
        raise ValueError("encoded already has a column bytes")
    shared = encoded.sparkSession.sparkContext.broadcast(vocabulary)
    kept = [c for c in encoded.columns if c != "token_ids"]

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(shared.value)
        for batch in batches:
            ends = np.cumsum(batch.column("token_ids").value_lengths().fill_null(0).to_numpy())
            start = 0
            while start < batch.num_rows:
                before = ends[start - 1] if start else 0
                stop = max(start + 1, int(np.searchsorted(ends, before + DECODED_AT_ONCE, "right")))
                piece = batch.slice(start, stop - start)
                yield pa.RecordBatch.from_arrays([*map(piece.column, kept), codec.decode(piece.column("token_ids"))], names=[*kept, "bytes"])
                start = stop

    return encoded.mapInArrow(decode, schema_with(encoded.select(*kept), "bytes binary"))


def tokenized_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Number and checksum of every document's tokens, and the checksum of the bytes that they decode to.

    The vocabulary's file lies in the folder ``TOKENIZER_DIR`` names.
    """
    vocabulary = read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE))
    encoded = encode_texts(read_table(spark, source_dir, "documents").select("doc_id", "text"), vocabulary)
    described = encoded.select("doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
                               F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), ","), 256).alias("ids_sha256"), "token_ids")
    return decode_tokens(described, vocabulary).select("doc_id", "n_tokens", "ids_sha256", F.sha2("bytes", 256).alias("decoded_sha256"))
