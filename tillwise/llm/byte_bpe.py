"""Byte-level BPE: texts to token ids with character offsets, and ids back to bytes.

The tokenizers library does the merging. Its model is built from a file of ranks (a token's bytes
and its id per line), so any such vocabulary works. Byte-level BPE never merges across a space that
follows a visible character, which lets a task encode each distinct chunk once and reuse its ids.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

CACHED_CHUNKS = 400_000
"""Chunks remembered by a worker before it starts afresh; bounds memory, not results."""

CHUNKS_A_LINE = 64

BYTES_AT_ONCE = 2 << 20
"""Text encoded in one go, unless a single one is longer."""

_CHUNK_BREAK = re.compile(r"(?<=\S) ")
_WHITE = r"[\s\x0b\x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"
_ODD_SPACE = rf"\A |{_WHITE} "  # in Arrow's notation, which knows only ASCII white space by name


def byte_characters() -> list[str]:
    """The printable character that stands for each byte in a byte-level vocabulary.

    Visible Latin-1 characters stand for themselves, the other bytes for the characters from
    U+0100 on, in order.
    """
    visible = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = iter(range(0x100, 0x200))
    return [chr(byte if byte in visible else next(spare)) for byte in range(256)]


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes to id from a rank file: base64 and number on each line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in lines if line.strip())}


def merge_pairs(ranks: dict[bytes, int]) -> list[tuple[bytes, bytes]]:
    """The pair each token of two or more bytes was merged from, lowest rank first."""
    pairs = []
    for token, rank in sorted(ranks.items(), key=lambda item: item[1]):
        if len(token) < 2:
            continue
        parts = [token[i : i + 1] for i in range(len(token))]
        while len(parts) > 2:
            best = min(range(len(parts) - 1), key=lambda i: ranks.get(parts[i] + parts[i + 1], rank))
            parts[best : best + 2] = [parts[best] + parts[best + 1]]
        pairs.append((parts[0], parts[1]))
    return pairs


def tokenizer_from_ranks(path: str, pattern: str = SPLIT_PATTERN) -> str:
    """A byte-level BPE tokenizer of the tokenizers library for a rank file, serialised as JSON."""
    from tokenizers import Regex, Tokenizer, models, pre_tokenizers

    ranks, shown = read_ranks(path), byte_characters()
    name = lambda token: "".join(shown[byte] for byte in token)
    model = models.BPE({name(t): i for t, i in ranks.items()}, [(name(a), name(b)) for a, b in merge_pairs(ranks)])
    tokenizer = Tokenizer(model)
    tokenizer.pre_tokenizer = pre_tokenizers.Sequence(
        [pre_tokenizers.Split(Regex(pattern), "isolated"), pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)]
    )
    return tokenizer.to_str()


class ByteCodec:
    """Encodes whole texts and decodes ids; holds one serialised tokenizer in a task.

    Special tokens are never produced: their spelling in a text is encoded as ordinary text.
    """

    def __init__(self, tokenizer_json: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.encode_special_tokens = True
        byte_of = {shown: byte for byte, shown in enumerate(byte_characters())}
        vocabulary = self.tokenizer.get_vocab(with_added_tokens=False)
        self.token_bytes = [b""] * (max(vocabulary.values(), default=-1) + 1)
        for token, number in vocabulary.items():
            if all(c in byte_of for c in token):
                self.token_bytes[number] = bytes(byte_of[c] for c in token)
        self.opens_chunk = np.array([token[:1] == b" " for token in self.token_bytes])
        self._forget()

    def _forget(self) -> None:
        """Start with no known chunks. Chunk k has the ids from starts[k] to starts[k] + sizes[k]."""
        self.known: dict[str, int] = {}
        self.ids, self.used = np.zeros(1 << 16, "<u4"), 0
        self.starts, self.sizes = np.zeros(1 << 14, np.int64), np.zeros(1 << 14, np.int64)

    def encode(self, texts: list[str | None] | pa.Array) -> list[np.ndarray]:
        """The ids of each whole text as unsigned 32-bit numbers; null and empty give none."""
        if not len(texts):
            return []
        if len(self.known) > CACHED_CHUNKS:
            self._forget()
        chunks = self._chunks(pc.fill_null(pa.array(texts, pa.string()) if isinstance(texts, list) else texts, ""))
        firsts = chunks.offsets.to_numpy()
        flat = chunks.values
        later = np.ones(len(flat), bool)
        later[firsts[:-1]] = False
        coded = flat.filter(pa.array(later)).dictionary_encode()
        slots = self._slots(coded.dictionary.to_pylist())[coded.indices.to_numpy()]
        starts, sizes = np.empty(len(flat), np.int64), np.empty(len(flat), np.int64)
        starts[later], sizes[later] = self.starts[slots], self.sizes[slots]
        kept = self.used  # the first chunks of the texts are used once and then overwritten
        starts[firsts[:-1]], sizes[firsts[:-1]] = self._stored(flat.take(pa.array(firsts[:-1])).to_pylist())
        self.used = kept
        stops = np.append(0, np.cumsum(sizes))
        ids = self.ids[np.repeat(starts - stops[:-1], sizes) + np.arange(stops[-1])]
        return np.split(ids, stops[firsts[1:-1]])

    def _chunks(self, texts: pa.Array) -> pa.ListArray:
        """Each text cut at the spaces that follow a visible character; the spaces are left out."""
        odd = pc.match_substring_regex(texts, _ODD_SPACE)
        plain = pc.split_pattern(texts.filter(pc.invert(odd)), " ")
        if not pc.any(odd).as_py():
            return plain
        cut = pa.array([_CHUNK_BREAK.split(text) for text in texts.filter(odd).to_pylist()], plain.type)
        places = np.argsort(np.argsort(odd.to_numpy(zero_copy_only=False), kind="stable"))
        return pa.concat_arrays([plain, cut]).take(pa.array(places))

    def _slots(self, chunks: list[str]) -> np.ndarray:
        """The number of each chunk, which is encoded first if it is new.

        Chunks without an inner space are encoded as lines of many: there a token that begins with
        a space begins the next chunk.
        """
        fresh = [chunk for chunk in chunks if chunk not in self.known]
        plain = [chunk for chunk in fresh if chunk and " " not in chunk]
        others = [chunk for chunk in fresh if not chunk or " " in chunk]
        for group, store in ((plain, self._stored_lines), (others, lambda group: self._stored([" " + chunk for chunk in group]))):
            if group:
                first, last = len(self.known), len(self.known) + len(group)
                self.starts, self.sizes = (_with_room(numbers, last) for numbers in (self.starts, self.sizes))
                self.starts[first:last], self.sizes[first:last] = store(group)
                self.known.update(zip(group, range(first, last), strict=True))
        return np.fromiter(map(self.known.__getitem__, chunks), np.int64, len(chunks))

    def _encoded(self, texts: list[str]) -> tuple[np.ndarray, list[int]]:
        """Adds the ids of texts; returns them and their number in each text."""
        encoded = [one.ids for one in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        ids = np.fromiter(chain.from_iterable(encoded), "<u4")
        self.ids = _with_room(self.ids, self.used + len(ids))
        self.ids[self.used : self.used + len(ids)] = ids
        self.used += len(ids)
        return ids, [len(one) for one in encoded]

    def _stored(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Where the ids of each text are kept from now on: starts and sizes."""
        start = self.used
        _, sizes = self._encoded(texts)
        stops = start + np.cumsum(sizes, dtype=np.int64)
        return stops - sizes, np.array(sizes, np.int64)

    def _stored_lines(self, chunks: list[str]) -> tuple[np.ndarray, np.ndarray]:
        start = self.used
        ids, _ = self._encoded([" " + " ".join(chunks[at : at + CHUNKS_A_LINE]) for at in range(0, len(chunks), CHUNKS_A_LINE)])
        starts = np.flatnonzero(self.opens_chunk[ids])
        return start + starts, np.diff(np.append(starts, len(ids)))

    def decode(self, ids: np.ndarray) -> bytes:
        """The bytes that the ids stand for. A character may be split over several tokens, so
        bytes are joined first and only whole sequences are turned into text."""
        return b"".join(map(self.token_bytes.__getitem__, ids.tolist()))

    def character_starts(self, text: str, ids: np.ndarray) -> np.ndarray:
        """For each token the index of the character that its first byte belongs to."""
        data = np.frombuffer(text.encode(), np.uint8)
        character = np.cumsum((data & 0xC0) != 0x80) - 1
        sizes = np.array([len(self.token_bytes[i]) for i in ids.tolist()], np.int64)
        return character[np.cumsum(sizes) - sizes] if len(ids) else np.zeros(0, np.int64)


def _with_room(numbers: np.ndarray, size: int) -> np.ndarray:
    """``numbers``, or a copy of at least twice the length if they have no room for ``size``."""
    if size <= len(numbers):
        return numbers
    grown = np.zeros(max(size, 2 * len(numbers)), numbers.dtype)
    grown[: len(numbers)] = numbers
    return grown


def text_slices(batches: Iterator[pa.RecordBatch], column: int = 1) -> Iterator[pa.RecordBatch]:
    """The batches' rows in slices whose texts in ``column`` have about BYTES_AT_ONCE together."""
    for batch in batches:
        bytes_before = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy())
        at = 0
        while at < len(batch):
            limit = BYTES_AT_ONCE + (bytes_before[at - 1] if at else 0)
            until = max(int(np.searchsorted(bytes_before, limit, "right")), at + 1)
            yield batch.slice(at, until - at)
            at = until


@lru_cache(maxsize=1)
def codec_of(tokenizer_json: str) -> ByteCodec:
    """The codec of a Python worker, kept for its later tasks with the chunks it knows."""
    return ByteCodec(tokenizer_json)


def encode_texts(docs: DataFrame, tokenizer_json: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Token ids of every text with the character each token starts at: id, ``ids``, ``starts``."""

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = codec_of(tokenizer_json)
        for part in text_slices(batches):
            texts = [text or "" for text in part.column(1).to_pylist()]
            ids = codec.encode(texts)
            starts = [codec.character_starts(text, own) for text, own in zip(texts, ids, strict=True)]
            yield pa.RecordBatch.from_arrays(
                [part.column(0), pa.array(ids, pa.list_(pa.int32())), pa.array(starts, pa.list_(pa.int32()))],
                ["id", "ids", "starts"],
            )

    kind = docs.schema[id_col].dataType.simpleString()
    rows = docs.select(docs[id_col].alias("id"), docs[text_col].alias("text"))
    return rows.mapInArrow(encoded, f"id {kind}, ids array<int>, starts array<int>").withColumnRenamed("id", id_col)


def decode_ids(tokens: DataFrame, tokenizer_json: str, id_col: str = "doc_id", ids_col: str = "ids") -> DataFrame:
    """The text of every list of ids; bytes that form no whole character become U+FFFD."""

    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = codec_of(tokenizer_json)
        for batch in batches:
            texts = [codec.decode(np.array(ids or [], np.int64)).decode(errors="replace") for ids in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.string())], ["id", "text"])

    kind = tokens.schema[id_col].dataType.simpleString()
    rows = tokens.select(tokens[id_col].alias("id"), tokens[ids_col].alias("ids"))
    return rows.mapInArrow(decoded, f"id {kind}, text string").withColumnRenamed("id", id_col)
