"""Encode texts with a merge-type SentencePiece vocabulary, and decode token ids.

A text begins as single characters. An agenda holds every adjacent pair that
joins to a piece of the vocabulary, best score first and leftmost among equals;
the pair on top is merged and its new neighbours are added, until none is left.
Characters outside the vocabulary become byte pieces.

No piece of such a vocabulary has a space mark behind another character, so texts
are cut before each run of space marks, and each distinct part is encoded once.
Short parts share one agenda in numpy, whose rounds merge the best pair of every
part at once. The new parts of each Arrow batch are also encoded by the
sentencepiece library, and any difference stops the job.
"""

from __future__ import annotations

import codecs
import re
from collections.abc import Callable, Iterator
from functools import lru_cache
from heapq import heappop, heappush
from itertools import filterfalse

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from sentencepiece import SentencePieceProcessor

from pvpsettle.llm.texts import fields_of

MARK = "▁"
PART = re.compile(f"{MARK}+[^{MARK}]*|[^{MARK}]+")
IDS = "<u4"
ROWS_AT_ONCE = 256
# Distinct parts that a task remembers; about 200 bytes each.
MOST_PARTS = 1_000_000
# Longer parts get an agenda of their own, as the shared one looks at every pair in each round.
SHORT_PART = 32
PARTS_AT_ONCE = 64
NO_PAIR = np.int64(2**62)

# Each byte that fits no character becomes one replacement character.
codecs.register_error("each-byte", lambda error: ("�", error.start + 1))


def pack(ids: list[int]) -> bytes:
    return np.array(ids, IDS).tobytes()


class PieceTokens:
    """Token ids of texts, as little-endian unsigned 32-bit integers."""

    def __init__(self, path: str):
        self.library = library = SentencePieceProcessor(model_file=path)
        if not library.is_byte(library.piece_to_id("<0x00>")):
            raise ValueError(f"{path} has no byte pieces")
        size = library.get_piece_size()
        self.byte_ids = np.array([library.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)])
        self.pieces = {library.id_to_piece(i): i for i in range(size)
                       if not (library.is_byte(i) or library.is_control(i) or library.is_unknown(i))}
        if any(MARK in piece.lstrip(MARK) for piece in self.pieces):
            raise ValueError(f"{path} has pieces of several words")
        scores = np.array([library.get_score(i) for i in range(size)])
        # Equal scores share a rank; the best has rank 0.
        self.ranks = np.unique(-scores, return_inverse=True)[1]
        self.size = size
        self.letters = np.full(0x110000, -1)
        for piece, i in self.pieces.items():
            if len(piece) == 1:
                self.letters[ord(piece)] = i
        pairs = sorted((self.pieces[piece[:cut]] * size + self.pieces[piece[cut:]], i)
                       for piece, i in self.pieces.items() for cut in range(1, len(piece))
                       if piece[:cut] in self.pieces and piece[cut:] in self.pieces)
        self.pairs, self.joined = np.array([*pairs, (NO_PAIR, 0)]).T.copy()
        self.control = np.array([library.is_control(i) for i in range(size)])
        self.surfaces = [self.surface(i) for i in range(size)]
        self.begin, self.end = pack([library.bos_id()]), pack([library.eos_id()])
        # The space that the library puts before every text.
        self.prefix = library.normalize("a").removesuffix("a").replace(MARK, " ")
        self.known: dict[str, bytes] = {}

    def surface(self, i: int) -> bytes:
        piece = self.library.id_to_piece(i)
        if self.library.is_byte(i):
            return bytes([int(piece[1:-1], 16)])
        if self.library.is_control(i):
            return b""
        return (self.library.decode([i]) if self.library.is_unknown(i) else piece.replace(MARK, " ")).encode()

    def symbols(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """The id of each character, or of each of its bytes, and how many ids each character has."""
        ids = self.letters[np.frombuffer(text.encode("utf-32-le"), "<u4")]
        counts = np.ones(len(ids), int)
        if len(foreign := np.flatnonzero(ids < 0)):
            spelt = [text[at].encode() for at in foreign.tolist()]
            counts[foreign] = list(map(len, spelt))
            ids = np.repeat(ids, counts)
            ids[ids < 0] = self.byte_ids[np.frombuffer(b"".join(spelt), np.uint8)]
        return ids, counts

    def join(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The piece that each pair joins to, and its rank (``NO_PAIR`` for none)."""
        keys = left * self.size + right
        at = np.searchsorted(self.pairs, keys)
        pieces = self.joined[at]
        return pieces, np.where(self.pairs[at] == keys, self.ranks[pieces], NO_PAIR)

    def merge_short(self, parts: list[str]) -> list[bytes]:
        """Merge each part's best pair, round by round, until no part has one."""
        if not parts:
            return []
        ids, counts = self.symbols("".join(parts))
        owners = np.repeat(np.repeat(np.arange(len(parts)), list(map(len, parts))), counts)
        done: list[tuple[np.ndarray, np.ndarray]] = []
        pieces, ranks = self.join(ids, np.append(ids[1:], 0))
        while len(ids):
            starts = np.flatnonzero(np.diff(owners, prepend=-1))
            ranks[np.append(starts[1:], len(ids)) - 1] = NO_PAIR
            # Positions in the low bits put the leftmost of equal pairs first.
            order = np.where(ranks == NO_PAIR, NO_PAIR, (ranks << 32) + np.arange(len(ids)))
            best = np.minimum.reduceat(order, starts)
            going = best != NO_PAIR
            at = best[going] & 0xFFFFFFFF
            ids[at] = pieces[at]
            stay = np.repeat(going, np.diff(starts, append=len(ids)))
            done.append((owners[~stay], ids[~stay]))
            stay[at + 1] = False
            moved = np.cumsum(stay)[at] - 1
            ids, owners, pieces, ranks = ids[stay], owners[stay], pieces[stay], ranks[stay]
            changed = np.concatenate([moved, moved[moved > 0] - 1])
            pieces[changed], ranks[changed] = self.join(ids[changed], ids[np.minimum(changed + 1, len(ids) - 1)])
        owners, ids = map(np.concatenate, zip(*done, strict=True))
        packed = ids[np.argsort(owners, kind="stable")].astype(IDS).tobytes()
        ends = (np.cumsum(np.bincount(owners, minlength=len(parts))) * 4).tolist()
        return [packed[start:end] for start, end in zip([0, *ends], ends, strict=False)]

    def merge_long(self, part: str) -> bytes:
        """Merge the best adjacent pair, taken from a heap, until no pair is a piece."""
        ids = self.symbols(part)[0].tolist()
        texts = [self.library.id_to_piece(i) for i in ids]
        size = len(ids)
        after, before = list(range(1, size + 1)), list(range(-1, size - 1))
        agenda: list[tuple[int, int, int, str]] = []

        def add(left: int, right: int) -> None:
            if left >= 0 and right < size and (piece := self.pieces.get(texts[left] + texts[right])) is not None:
                heappush(agenda, (self.ranks[piece], left, right, texts[left] + texts[right]))

        for at in range(size - 1):
            add(at, at + 1)
        while agenda:
            _, left, right, piece = heappop(agenda)
            # A symbol that has been merged since is longer, or empty.
            if texts[left] and texts[right] and len(texts[left]) + len(texts[right]) == len(piece):
                texts[left], texts[right], ids[left] = piece, "", self.pieces[piece]
                after[left] = after[right]
                if after[left] < size:
                    before[after[left]] = left
                add(before[left], left)
                add(left, after[left])
        return pack([i for i, text in zip(ids, texts, strict=True) if text])

    def learn(self, parts: list[str]) -> None:
        """Encode new parts, and compare them with what the library makes of them."""
        short = [part for part in parts if len(part) <= SHORT_PART]
        long = [part for part in parts if len(part) > SHORT_PART]
        found = dict(zip(short, self.merge_short(short), strict=True)) | {part: self.merge_long(part) for part in long}
        marked = [part for part in found if part.startswith(MARK)]
        # Space marks alone would merge with those of a part behind them.
        alone = [part for part in marked if part.endswith(MARK)]
        marked = [part for part in marked if not part.endswith(MARK)]
        texts = ["".join(marked[at : at + PARTS_AT_ONCE]) for at in range(0, len(marked), PARTS_AT_ONCE)] + alone
        # A letter in front keeps the library from changing the first space marks.
        front = len(self.library.encode("a"))
        checked = [ids[front:] for ids in self.library.encode([f"a{text}" for text in texts], num_threads=1)]
        if b"".join(map(found.__getitem__, marked + alone)) != b"".join(map(pack, checked)):
            raise ValueError("token ids differ from the sentencepiece library's")
        self.known.update(found)

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text between the begin and the end id."""
        split = [PART.findall(text) for text in self.library.normalize(texts)]
        if len(self.known) > MOST_PARTS:
            self.known.clear()
        new: set[str] = set()
        for parts in split:
            new.update(filterfalse(self.known.__contains__, parts))
        self.learn(list(new))
        return [b"".join((self.begin, *map(self.known.__getitem__, parts), self.end)) for parts in split]

    def decode(self, ids: bytes) -> str:
        """The text of any ids; a space mark that begins it is the library's own."""
        numbers = np.frombuffer(ids, IDS)
        # Bytes on either side of a control id never form one character.
        runs = np.split(numbers, np.flatnonzero(self.control[numbers]))
        text = "".join([b"".join(map(self.surfaces.__getitem__, run.tolist())).decode(errors="each-byte") for run in runs])
        first = next(filter(self.surfaces.__getitem__, numbers.tolist()), 0)
        return text.removeprefix(self.prefix) if self.library.id_to_piece(first).startswith(MARK) else text


@lru_cache(1)
def piece_tokens(path: str) -> PieceTokens:
    return PieceTokens(path)


def map_column(frame: DataFrame, source: str, fields: str, change: Callable[[list], list[tuple]]) -> DataFrame:
    """Replace column ``source``, and any named in ``fields``, with what ``change`` makes of a batch of values."""
    added = fields_of(fields)
    keep = [name for name in frame.columns if name != source and name not in added.names]
    schema = StructType([frame.schema[name] for name in keep] + added.fields)
    types = to_arrow_schema(added).types

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS_AT_ONCE):
                part = batch.slice(at, ROWS_AT_ONCE)
                found = zip(*change(part.column(source).to_pylist()), strict=True)
                yield pa.RecordBatch.from_arrays(
                    [part.column(name) for name in keep] + [pa.array(x, t) for x, t in zip(found, types, strict=True)],
                    names=schema.names)

    return frame.select(*keep, source).mapInArrow(run, schema)


def encode_texts(docs: DataFrame, model: str) -> DataFrame:
    """Replace ``text`` with ``ids`` and ``n_tokens``, begin and end ids included.

    ``model`` is a vocabulary file that every executor can open. ``ids`` holds
    little-endian unsigned 32-bit integers. A null text counts as empty and has just
    the begin and end ids. Repeated rows are kept; columns that are already
    called ``ids`` or ``n_tokens`` are replaced. An empty table gives an empty one.
    """
    return map_column(docs, "text", "ids binary, n_tokens long", lambda texts: [
        (ids, len(ids) // 4) for ids in piece_tokens(model).encode([text or "" for text in texts])])


def decode_ids(tokens: DataFrame, model: str) -> DataFrame:
    """Replace ``ids`` with the ``text`` that they stand for; null ids give an empty text.

    Begin and end ids stand for nothing, and bytes that fit no character for "\ufffd".
    """
    return map_column(tokens, "ids", "text string", lambda rows: [
        (piece_tokens(model).decode(ids or b""),) for ids in rows])
