"""Byte-level BPE encoding and decoding of whole texts.

Encoding compiles the merge ranks into a finite-state transducer that is
determinised as texts need it.  Its states are the sets of unfinished tokens
that can end at the byte just read; each transition lists the tokens that end
there.  A segmentation is right exactly when each pair of neighbouring tokens is
what the merges make of their joined bytes, so the transducer takes, of the
tokens that end at a byte, the one that may follow what was chosen before it.
Tokens are emitted once every reading that is still open agrees on them.

Decoding joins the bytes of the tokens and passes them through an incremental
UTF-8 decoder, which holds back a character whose bytes are not complete yet.

Defined results: NULL text counts as empty and gives no tokens; special-token
strings inside a text are ordinary text; texts are never cut.
"""

from __future__ import annotations

import base64
import codecs
import os
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import islice

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# How texts are split before merging: contractions, then runs of letters, digits, other signs and white space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANKS_FILE = "byte_bpe_50k.tiktoken"
# A worker forgets what it knows of token pairs, or its finished pieces, beyond this many; they are then found anew.
MAX_PAIRS = 400_000
MAX_PIECES = 300_000
# Beyond this many bytes of a piece, tokens that are certain are emitted before its end.
MAX_OPEN = 4096
MAX_PIECE_CHARS = 64
DECODE_CHUNK = 8192


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and their merge rank, from a file of base64 tokens and ranks."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class BpeTransducer:
    """Merge ranks as a lazily determinised transducer from bytes to token ids."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.token_bytes = {rank: token for token, rank in ranks.items()}
        # Trie of the vocabulary: the child of a node at a byte, and the token that ends at a node.
        self.child: dict[int, int] = {}
        self.token_at: list[int | None] = [None]
        for token, rank in ranks.items():
            node = 0
            for byte in token:
                edge = node << 8 | byte
                if edge not in self.child:
                    self.child[edge] = len(self.token_at)
                    self.token_at.append(None)
                node = self.child[edge]
            self.token_at[node] = rank
        self.longest = max(map(len, ranks))
        self.halves: dict[int, tuple[int, int] | None] = {}
        self.apart: dict[int, bool] = {}
        self.pieces: dict[str, bytes] = {}
        self.older_pieces: dict[str, bytes] = {}
        self.split = regex.compile(SPLIT_PATTERN).findall
        # A state is the tuple of trie nodes that the last bytes lead to, the longest first; there are no more than nodes.
        self.states = {(): 0}
        self.nodes: list[tuple[int, ...]] = [()]
        self.steps: list[dict[int, tuple[int, tuple[tuple[int, int], ...]]]] = [{}]

    def _last_merge(self, token: int) -> tuple[int, int] | None:
        """The two tokens whose merge makes ``token``; None for a single byte."""
        if token not in self.halves:
            parts = [bytes([b]) for b in self.token_bytes[token]]
            while len(parts) > 2:
                rank, at = min(
                    (self.ranks.get(a + b, 1 << 60), i) for i, (a, b) in enumerate(zip(parts, parts[1:], strict=False))
                )
                if rank == 1 << 60:
                    break
                parts[at : at + 2] = [parts[at] + parts[at + 1]]
            self.halves[token] = (self.ranks[parts[0]], self.ranks[parts[1]]) if len(parts) == 2 else None
        return self.halves[token]

    def _stay_apart(self, left: int, right: int) -> bool:
        """True if merging the joined bytes of two tokens gives those two tokens again.

        Walks back through the merges next to the border, the latest first.
        The tokens stay apart unless, at some moment, the two parts at the
        border could merge before the merge that took one of them.
        """
        before, from_left = 1 << 60, False
        while True:
            joined = self.ranks.get(self.token_bytes[left] + self.token_bytes[right])
            # At equal ranks the merge further left comes first.
            if joined is not None and (joined < before or (joined == before and not from_left)):
                return False
            a, b = self._last_merge(left), self._last_merge(right)
            if a is None and b is None:
                return True
            if b is None or (a is not None and left > right):
                before, from_left, left = left, True, a[1]
            else:
                before, from_left, right = right, False, b[0]

    def _follows(self, left: int, right: int) -> bool:
        """``_stay_apart``, remembered for pairs seen before; any token may come first."""
        if len(self.apart) >= MAX_PAIRS:
            self.apart.clear()
        known = self.apart[left << 32 | right] = left < 0 or self._stay_apart(left, right)
        return known

    def _step(self, state: int, byte: int) -> tuple[int, tuple[tuple[int, int], ...]]:
        """Follow one byte from a state: the next state and the tokens that end there, with their lengths."""
        after = tuple(node for at in (*self.nodes[state], 0) if (node := self.child.get(at << 8 | byte)) is not None)
        target = self.states.setdefault(after, len(self.nodes))
        if target == len(self.nodes):
            self.nodes.append(after)
            self.steps.append({})
        ends = [token for node in after if (token := self.token_at[node]) is not None]
        found = target, tuple((token, len(self.token_bytes[token])) for token in ends)
        self.steps[state][byte] = found
        return found

    def _certain(self, chosen: list[int]) -> int:
        """The position up to which every open reading has the same tokens."""
        ends = set(range(max(1, len(chosen) - self.longest), len(chosen)))
        while len(ends) > 1:
            last = max(ends)
            ends.remove(last)
            ends.add(last - len(self.token_bytes[chosen[last]]))
        return ends.pop()

    def _tokens(self, chosen: list[int], end: int) -> list[int]:
        """The tokens of the reading that ends at a position."""
        out = []
        while end:
            out.append(chosen[end])
            end -= len(self.token_bytes[chosen[end]])
        return out[::-1]

    def encode_piece(self, piece: bytes) -> list[int]:
        """Token ids of one piece that the split pattern found."""
        state, out, steps, apart = 0, [], self.steps, self.apart
        # The token that ends at each open position, in the one right segmentation up to there.
        chosen = [-1]
        for byte in piece:
            state, ends = steps[state].get(byte) or self._step(state, byte)
            for token, length in ends:
                before = chosen[-length]
                known = apart.get(before << 32 | token)
                if known or (known is None and self._follows(before, token)):
                    chosen.append(token)
                    break
            if len(chosen) > MAX_OPEN:
                certain = self._certain(chosen)
                out += self._tokens(chosen, certain)
                del chosen[:certain]
        return out + self._tokens(chosen, len(chosen) - 1)

    def _new_piece(self, piece: str) -> bytes:
        """Token ids of a piece as 32-bit integers, remembered if the piece is short.

        Of the remembered pieces, those not used since the last turnover go first.
        """
        ids = self.older_pieces.get(piece)
        if ids is None:
            ids = array("i", self.encode_piece(piece.encode())).tobytes()
        if len(piece) <= MAX_PIECE_CHARS:
            if len(self.pieces) >= MAX_PIECES:
                self.older_pieces, self.pieces = self.pieces, {}
            self.pieces[piece] = ids
        return ids

    def encode(self, text: str) -> bytes:
        """Token ids of a whole text, as 32-bit integers."""
        pieces = self.split(text)
        out = list(map(self.pieces.get, pieces))
        missing = out.count(None)
        at = -1
        for _ in range(missing):
            at = out.index(None, at + 1)
            out[at] = self.pieces.get(pieces[at]) or self._new_piece(pieces[at])
        return b"".join(out)


def decode_stream(ids: Iterable[int], token_bytes: dict[int, bytes]) -> Iterator[str]:
    """Text of a stream of token ids, in parts that end at whole characters."""
    utf8 = codecs.getincrementaldecoder("utf-8")("replace")
    ids = iter(ids)
    while part := list(islice(ids, DECODE_CHUNK)):
        yield utf8.decode(b"".join(map(token_bytes.__getitem__, part)))
    yield utf8.decode(b"", final=True)


@lru_cache(maxsize=2)
def transducer(path: str) -> BpeTransducer:
    """The transducer of a rank file, built once in each Python worker."""
    return BpeTransducer(read_ranks(path))


@lru_cache(maxsize=2)
def tokens_by_id(path: str) -> dict[int, bytes]:
    """Token bytes of a rank file by id, read once in each Python worker."""
    return {rank: token for token, rank in read_ranks(path).items()}


def _id_lists(rows: list[bytes]) -> pa.ListArray:
    """Arrow lists from the ids of each text."""
    ends = np.cumsum([0, *[len(row) // 4 for row in rows]], dtype=np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(rows), np.int32)))


def encode_text(text: Column | str, ranks_path: str) -> Column:
    """Column of token ids (array<int>) of a text column."""

    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        bpe = transducer(ranks_path)
        return _id_lists([bpe.encode(text.as_py() or "") for text in texts])

    return encode(text)


def decode_ids(ids: Column | str, ranks_path: str) -> Column:
    """Text column of a column of token ids; NULL ids give an empty text."""

    @F.arrow_udf("string")
    def decode(rows: pa.Array) -> pa.Array:
        tokens = tokens_by_id(ranks_path)
        return pa.array(["".join(decode_stream(row.as_py() or (), tokens)) for row in rows], pa.string())

    return decode(ids)


def encode_and_decode(text: Column | str, ranks_path: str) -> Column:
    """Struct column of a text's ``token_ids`` and the text ``decoded`` from them, in one pass."""

    @F.arrow_udf("token_ids array<int>, decoded string")
    def round_trip(texts: pa.Array) -> pa.Array:
        bpe = transducer(ranks_path)
        ids = [bpe.encode(text.as_py() or "") for text in texts]
        decoded = pa.array(["".join(decode_stream(memoryview(row).cast("i"), bpe.token_bytes)) for row in ids], pa.string())
        return pa.StructArray.from_arrays([_id_lists(ids), decoded], ["token_ids", "decoded"])

    return round_trip(text)


def encode_documents(docs: DataFrame, ranks_path: str, text_col: str = "text", ids_col: str = "token_ids") -> DataFrame:
    """``docs`` with the token ids of ``text_col`` in ``ids_col`` (replaced if it exists); all other columns stay."""
    return docs.withColumn(ids_col, encode_text(F.col(text_col), ranks_path))


def default_ranks_path() -> str:
    """The 50k rank file in the folder named by the environment variable TOKENIZER_DIR."""
    return os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE)


def bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Encode every document and decode the ids again: token count and digests of both, to prove the round trip."""
    path = default_ranks_path()
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    ids = docs.select("doc_id", encode_and_decode("text", path).alias("r")).select("doc_id", "r.*")
    return ids.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("token_ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
