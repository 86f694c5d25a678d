"""Byte-level BPE encoding by a lazily built transducer, and streaming decoding.

A byte-pair encoding is correct exactly when every two neighbouring tokens are what the
merges make of their joined bytes.  So the last token of every prefix of a text can be
found from the last tokens of shorter prefixes.  A finite-state machine reads the text:
its state is the longest end of what it has read that a token may still go on from, and
each move gives the tokens that end with the new byte.  The longest of them that can follow
the last token before it is the last token here.  From the end of the text, these tokens
lead back to its start.  States, moves and pairs of tokens are made when a text first needs
them.
"""

from __future__ import annotations

import base64
import sys
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wager_analytics.llm.word_ids import ids_of_words

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
MAX_PAIRS = 1_000_000
MAX_CACHED_WORDS = 600_000
MAX_CACHED_PIECES = 400_000
MAX_CACHED_CHARS = 48
ROWS_AT_ONCE = 500


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and ids of a rank file: base64 text and a number on each line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class State(dict):
    """Moves by byte: the next state, and the tokens that end with this byte by length, the
    longest first."""

    __slots__ = ("transducer", "tail")

    def __init__(self, transducer: Transducer, tail: bytes):
        self.transducer, self.tail = transducer, tail

    def __missing__(self, byte: int) -> tuple[State, list[tuple[int, bytes, Before]]]:
        move = self[byte] = self.transducer.move(self.tail + bytes((byte,)))
        return move


class Before(dict):
    """Whether a token can follow another one, by the token before it."""

    __slots__ = ("transducer", "token")

    def __init__(self, transducer: Transducer, token: bytes):
        self.transducer, self.token = transducer, token

    def __missing__(self, left: bytes) -> bool:
        self.transducer.pairs += 1
        fits = self[left] = not left or self.transducer.follows(left, self.token)
        return fits


class Transducer:
    """Byte-pair encoder of single pieces that reads one byte at a time."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.packed = {token: rank.to_bytes(4, "little") for token, rank in ranks.items()}
        self.prefixes = {token[:n] for token in ranks for n in range(len(token))}
        self._halves: dict[bytes, tuple[bytes, bytes] | None] = {}
        self._reset()

    def _reset(self) -> None:
        self.pairs = 0
        self.before: dict[bytes, Before] = {}
        self.states = {b"": State(self, b"")}

    def halves(self, token: bytes) -> tuple[bytes, bytes] | None:
        """The two tokens whose merge makes ``token``; None if the merges never make it."""
        if token not in self._halves:
            parts = [token[i : i + 1] for i in range(len(token))]
            while len(parts) > 2:
                ranked = [(self.ranks.get(x + y, sys.maxsize), i) for i, (x, y) in enumerate(zip(parts, parts[1:]))]
                rank, i = min(ranked)
                if rank == sys.maxsize:
                    break
                parts[i : i + 2] = [parts[i] + parts[i + 1]]
            self._halves[token] = (parts[0], parts[1]) if len(parts) == 2 else None
        return self._halves[token]

    def follows(self, left: bytes, right: bytes) -> bool:
        """Whether ``right`` can come directly after ``left`` in an encoding.

        It can't if, at some moment, the merges would have joined the token then at the
        end of ``left`` with the one then at the start of ``right``.  Merges happen in
        order of rank, the leftmost of equals first, so the moments are visited backwards
        by undoing the latest merge beside the boundary.
        """
        ranks = self.ranks
        left_until = right_until = sys.maxsize
        while True:
            across = ranks.get(left + right)
            if across is not None and across < left_until and across <= right_until:
                return False
            made_left = ranks[left] if len(left) > 1 else -1
            made_right = ranks[right] if len(right) > 1 else -1
            if made_left < 0 and made_right < 0:
                return True
            if made_left > made_right:
                left_until, left = made_left, self.halves(left)[1]
            else:
                right_until, right = made_right, self.halves(right)[0]

    def move(self, read: bytes) -> tuple[State, list[tuple[int, bytes, Before]]]:
        """The state after the bytes ``read``, and the tokens at their end."""
        ends = [read[i:] for i in range(len(read) + 1)]
        tokens = [t for t in ends if t in self.ranks and (len(t) == 1 or self.halves(t))]
        tail = next(end for end in ends if end in self.prefixes)
        if tail not in self.states:
            self.states[tail] = State(self, tail)
        return self.states[tail], [(len(t), t, self.before.setdefault(t, Before(self, t))) for t in tokens]

    def encode(self, piece: bytes) -> bytes:
        """Packed token ids of one piece of the split pattern."""
        packed = self.packed
        if piece in packed:
            return packed[piece]
        if self.pairs > MAX_PAIRS:
            self._reset()
        state, last = self.states[b""], [b""]
        for end, byte in enumerate(piece, 1):
            state, tokens = state[byte]
            for size, token, before in tokens:
                if before[last[end - size]]:
                    break
            last.append(token)
        end, ids = len(piece), []
        while end:
            token = last[end]
            ids.append(packed[token])
            end -= len(token)
        ids.reverse()
        return b"".join(ids)


class PieceIds(dict):
    """Packed ids of pieces, made when a piece is first asked for."""

    def __init__(self, ranks: dict[bytes, int]):
        super().__init__()
        self.transducer = Transducer(ranks)

    def __missing__(self, piece: str) -> bytes:
        packed = self.transducer.encode(piece.encode("utf-8", "replace"))
        if len(piece) <= MAX_CACHED_CHARS:
            self[piece] = packed
        return packed


# Texts are cut at spaces.  A space beside other white space shares a piece with it and is
# written as INNER until then; FIRST marks a text's first word, which has no space before it.
MARK, INNER, FIRST, ITSELF = "\0", "\0s", "\0f", "\0m"


class Encoder(dict):
    """Encodes whole texts; remembers the ids of words it has seen, as packed bytes."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        super().__init__()
        self.piece_ids = PieceIds(ranks)
        self.pieces = regex.compile(pattern).findall
        self.two_spaces = regex.compile(r"\s\s").search
        self.inner_space = regex.compile(r"(?<=\s) | (?=\s)").sub

    def _marked(self, text: str) -> str:
        text = text.replace(MARK, ITSELF)
        return FIRST + (self.inner_space(INNER, text) if self.two_spaces(text) else text)

    def _packed(self, text: str) -> bytes:
        return b"".join(map(self.piece_ids.__getitem__, self.pieces(text)))

    def _learn(self, words: list[str]) -> None:
        """Words without marks are cut into pieces together: only a word's first piece
        starts with a space."""
        pieces = self.pieces(" " + " ".join(words))
        ids = list(map(self.piece_ids.__getitem__, pieces))
        starts = [i for i, piece in enumerate(pieces) if piece[0] == " "]
        for word, start, end in zip(words, starts, [*starts[1:], len(ids)]):
            self[word] = ids[start] if end == start + 1 else b"".join(ids[start:end])

    def look_up(self, words: list[str]) -> list[bytes]:
        """Ids of words as they stand in marked texts."""
        if len(self) > MAX_CACHED_WORDS:
            self.clear()
        if len(self.piece_ids) > MAX_CACHED_PIECES:
            self.piece_ids.clear()
        new = [word for word in words if word not in self]
        self._learn([word for word in new if word and MARK not in word])
        for word in new:
            if not word or MARK in word:
                text = word.removeprefix(FIRST) if word.startswith(FIRST) else f" {word}"
                self[word] = self._packed(text.replace(INNER, " ").replace(ITSELF, MARK))
        found = [self[word] for word in words]
        for word in new:
            if len(word) > MAX_CACHED_CHARS:
                del self[word]
        return found

    def encode(self, texts: list[str]) -> pa.BinaryArray:
        """Ids of each text as little-endian unsigned 32-bit integers."""
        return ids_of_words([self._marked(text) for text in texts], self.look_up)


class Utf8Stream:
    """Turns chunks of bytes into text as they arrive, keeping a character that a chunk
    cuts in two until its last byte is there."""

    def __init__(self) -> None:
        self.held = b""

    def feed(self, chunk: bytes, last: bool = False) -> str:
        data = self.held + chunk
        cut = len(data) if last else len(data) - self._unfinished(data)
        self.held = data[cut:]
        return data[:cut].decode("utf-8", "replace")

    @staticmethod
    def _unfinished(data: bytes) -> int:
        """Bytes at the end that start a character but don't complete it."""
        for back in range(1, min(3, len(data)) + 1):
            byte = data[-back]
            if byte & 0xC0 == 0x80:
                continue
            needs = 4 if byte >= 0xF0 else 3 if byte >= 0xE0 else 2 if byte >= 0xC0 else 1
            return back if needs > back else 0
        return 0


class Decoder:
    """Turns token ids back into text, chunk by chunk."""

    def __init__(self, ranks: dict[bytes, int]):
        self.tokens = {rank: token for token, rank in ranks.items()}

    def stream(self, chunks: Iterable[np.ndarray]) -> Iterator[str]:
        """Text of each chunk of ids as it arrives; no character is ever cut."""
        text = Utf8Stream()
        for ids in chunks:
            yield text.feed(b"".join(map(self.tokens.__getitem__, ids.tolist())))
        yield text.feed(b"", last=True)

    def decode(self, packed: bytes, chunk_ids: int = 65_536) -> str:
        ids = np.frombuffer(packed, dtype="<u4")
        return "".join(self.stream(ids[i : i + chunk_ids] for i in range(0, len(ids), chunk_ids)))


@lru_cache(maxsize=2)
def coder(ranks_path: str) -> tuple[Encoder, Decoder]:
    """The encoder and decoder of a rank file, kept for the life of a worker process."""
    ranks = read_ranks(ranks_path)
    return Encoder(ranks), Decoder(ranks)


def encode_and_decode(docs: DataFrame, ranks_path: str) -> DataFrame:
    """Token ids of every text, and the text decoded from them again.

    Returns ``doc_id``, ``token_ids`` (little-endian unsigned 32-bit integers), ``n_tokens``
    and ``decoded``.  A null text counts as empty and has no tokens; rows that repeat give
    equal rows; other columns are ignored.  ``ranks_path`` must be readable on every
    worker.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, decoder = coder(ranks_path)
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS_AT_ONCE):
                part = batch.slice(start, ROWS_AT_ONCE)
                packed = encoder.encode([text or "" for text in part.column(1).to_pylist()])
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column(0),
                        packed,
                        pc.divide(pc.binary_length(packed), 4).cast(pa.int64()),
                        pa.array([decoder.decode(ids) for ids in packed.to_pylist()], pa.string()),
                    ],
                    ["doc_id", "token_ids", "n_tokens", "decoded"],
                )

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        run, "doc_id long, token_ids binary, n_tokens long, decoded string"
    )
