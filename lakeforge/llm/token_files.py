"""Token ids of a corpus in binary files with Elias-Fano coded document boundaries.

A file holds the ids of consecutive documents, in ascending doc_id order, as one
little-endian array that a trainer can map into memory, then a tail:

    ids        2 bytes each, or 4 where the vocabulary has more than 65,536 ids
    documents  Elias-Fano: doc_id less the file's smallest one
    ends       Elias-Fano: the position after each document's last id
    footer     48 bytes: six numbers of 8 bytes: bytes per id, documents without doc_id (they come
               first), smallest doc_id, bytes of ``documents``, bytes of ``ends``, the mark

Tasks write files of their own under names of their own to the shared folder,
and a Parquet list names the files of the tasks that succeeded.  What a lost or repeated task leaves is in
no list and is never read.
"""

from __future__ import annotations

import json
import os
import re
import uuid
import zlib
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakeforge.llm.elias_fano import EliasFano
from lakeforge.sources.tables import written
from lakeforge.session import fresh_path

MARK = int.from_bytes(b"TOKENSEF", "little")
FOOTER = 48
IDS_PER_FILE = 1 << 25
CACHE_BYTES = 70_000_000
WORD_BYTES = 200  # what a known word takes besides its letters
WORDS_AT_ONCE = 100
DIVIDER = b"\x01"
SPACE, OTHER, LETTER, DIGIT, APOSTROPHE, BEYOND = range(6)  # kinds of bytes; the last is all beyond ASCII
KIND = np.array([SPACE if c in b" \t\n\r\x0b\f" else APOSTROPHE if c == ord("'") else BEYOND if c > 127 else
                 LETTER if chr(c).isalpha() else DIGIT if chr(c).isdigit() else OTHER for c in range(256)], dtype=np.uint8)
# What a tokenizer does before it looks for ids if case doesn't count and letters, digits and other signs never share an id.
BY_KIND = {
    "normalizer": {"type": "Sequence", "normalizers": [
        {"type": "NFC"}, {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}, {"type": "Lowercase"}]},
    "pre_tokenizer": {"type": "Sequence", "pretokenizers": [
        {"type": "Split", "pattern": {"Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"},
         "behavior": "Removed", "invert": True},
        {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True, "use_regex": False}]},
}
READ_BYTES = 1 << 22
TEXT_BYTES = 1 << 22  # of texts encoded together
DEALT_BY = 64  # bytes of the text by which rows with equal doc_id are dealt to tasks
BATCH_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"


def _cuts(by_kind: bool) -> np.ndarray:
    """For each kind of byte and each kind that may follow, whether a word ends between them."""
    cuts = np.zeros((6, 6), dtype=bool)
    cuts[SPACE, SPACE + 1:] = cuts[SPACE + 1:, SPACE] = True
    if by_kind:  # nothing is cut off after an apostrophe: it may belong to the letters behind it
        cuts[OTHER, [LETTER, DIGIT]] = True
        cuts[LETTER, [OTHER, DIGIT, APOSTROPHE]] = True
        cuts[DIGIT, [OTHER, LETTER, DIGIT, APOSTROPHE]] = True
    return cuts


def _splits_by_kind(definition: dict) -> bool:
    """Whether words may be cut by kind and put in lower case before they are encoded."""
    def safe(token: dict) -> bool:  # found as it stands, and cut where it is written in another case
        kinds = KIND[np.frombuffer(token["content"].encode(), np.uint8)]
        return not token["normalized"] and not token["single_word"] and _cuts(True)[kinds[:-1], kinds[1:]].any()

    return (all(definition[part] == steps for part, steps in BY_KIND.items()) and all(map(safe, definition["added_tokens"]))
            and bool(definition["model"].get("end_of_word_suffix")))


def _cut_words(line: bytes, by_kind: bool, added: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Where the words of ``line`` and the white space between them start, and the bytes to encode in its place."""
    given = np.frombuffer(line, np.uint8)
    kind = KIND[given]
    cut = _cuts(by_kind).ravel()[kind[:-1] * 6 + kind[1:]]
    letters = given
    if by_kind:
        letters = np.frombuffer(bytearray(line.lower()), np.uint8)
        marked = np.flatnonzero(kind[1:] == BEYOND)  # an accent may follow, and not every accented letter has both cases
        letters[marked] = given[marked]
        for start, end in (found.span() for token in added for found in re.finditer(re.escape(token), line)):
            letters[start:end] = given[start:end]
            cut[start:end - 1] = False
    return np.concatenate(([0], np.flatnonzero(cut) + 1)), letters


@lru_cache(maxsize=2)
def encoder(tokenizer_json: str, by_word: bool) -> tuple[Callable[[list[bytes]], list[bytes]], int]:
    """A function from UTF-8 texts to their id arrays as bytes, and the bytes per id.

    ``by_word`` is for tokenizers that drop white space and treat the words between
    it on their own: each word's ids are then worked out once and looked up from there.
    Where the tokenizer also takes letters, digits and other signs apart, so does the look-up:
    "Word", "word," and "(word)" are then one word to know.
    """
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(tokenizer_json)
    width = 2 if tokenizer.get_vocab_size(with_added_tokens=True) <= 1 << 16 else 4

    def encode(texts: list[bytes]) -> list[bytes]:
        found = (tokenizer.encode_batch_fast([t.decode()], add_special_tokens=False)[0] for t in texts)
        return [np.array(x.ids, dtype=f"<u{width}").tobytes() for x in found]

    if not by_word:
        return encode, width

    divider = encode([DIVIDER])[0]

    def encode_each(words: list[bytes]) -> list[bytes]:
        """Many words in one call, told apart by the id of a divider that none of them holds."""
        if len(divider) != width or not words:
            return encode(words)
        line = encode([b" %b " % DIVIDER + (b" %b " % DIVIDER).join(words)])[0]
        cuts = np.flatnonzero(np.frombuffer(line, f"<u{width}") == int.from_bytes(divider, "little")) * width
        return [line[a + width:b] for a, b in zip(cuts.tolist(), [*cuts[1:].tolist(), len(line)])]

    definition = json.loads(tokenizer_json)
    by_kind = _splits_by_kind(definition)
    added = [t["content"].encode() for t in definition["added_tokens"]]
    vocabulary = tokenizer.get_vocab()
    last = np.zeros(max(vocabulary.values()) + 1, dtype=bool)  # the ids that end a word
    if by_kind:
        last[[i for token, i in vocabulary.items() if token.endswith(definition["model"]["end_of_word_suffix"])]] = True
    del definition, vocabulary

    def encode_letters(words: list[bytes]) -> list[bytes]:
        """As ``encode_each``, for words of letters alone: each has one id that ends it, so no divider is needed."""
        line = encode([b" ".join(words)])[0]
        ends = ((np.flatnonzero(last[np.frombuffer(line, f"<u{width}")]) + 1) * width).tolist()
        if len(ends) != len(words):  # a few letters turn into a letter and a sign when their case is lost
            return encode_each(words)
        return [line[a:b] for a, b in zip([0, *ends], ends)]

    known: dict[bytes, bytes] = {}  # outlives a task: the worker's next one needs the same words
    older: dict[bytes, bytes] = {}  # what was known when ``known`` last was full; frequent words come back from here
    held = 0

    def look_up(words: list[bytes]) -> list[bytes]:
        """The ids of words that all differ."""
        nonlocal known, older, held
        found = list(map(known.get, words))
        new = [w for w, ids in zip(words, found) if ids is None]
        size = WORD_BYTES * len(new) + sum(map(len, new))
        if held + size > CACHE_BYTES:
            known, older, held = {}, known, 0
        held += size
        known.update((w, older[w]) for w in new if w in older)
        ways = {encode_letters: [], encode_each: [], encode: []}
        for word in new:
            if word not in known:
                letters = by_kind and word.decode().isalpha()
                ways[encode if DIVIDER in word else encode_letters if letters else encode_each].append(word)
        for way, some in ways.items():
            for at in range(0, len(some), WORDS_AT_ONCE):
                piece = some[at:at + WORDS_AT_ONCE]
                known.update(zip(piece, way(piece), strict=True))
        return [known[w] if ids is None else ids for w, ids in zip(words, found)]

    def encode_words(texts: list[bytes]) -> list[bytes]:
        line = b"\n".join([*texts, b""])
        starts, letters = _cut_words(line, by_kind, added)
        offsets = np.append(starts, len(line))
        words = pa.Array.from_buffers(pa.large_binary(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(letters)])
        words = words.dictionary_encode()
        each = look_up(words.dictionary.to_numpy(zero_copy_only=False).tolist())
        _, ends, ids = pa.array(each, pa.large_binary()).take(words.indices).buffers()
        first = np.cumsum([0, *(len(t) + 1 for t in texts)])  # white space has no ids, so it may lie across two texts
        bounds = np.frombuffer(ends, np.int64)[np.searchsorted(offsets, first)].tolist()
        return [bytes((ids or b"")[a:b]) for a, b in zip(bounds, bounds[1:])]

    return encode_words, width


def _write_files(folder: str, tokenizer_json: str, by_word: bool, end_id: int):
    """Writes a task's sorted documents; returns a row per file."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, width = encoder(tokenizer_json, by_word)
        end = end_id.to_bytes(width, "little")
        part, file_no = TaskContext.get().partitionId(), 0
        store, root = fs.FileSystem.from_uri(folder)
        out, name, doc_ids, ends = None, "", [], []

        def close() -> pa.RecordBatch:
            nonlocal out, file_no
            given = np.array([d for d in doc_ids if d is not None], dtype=np.int64)
            lowest = int(given[0]) if len(given) else 0
            apart = given.view(np.uint64) - np.uint64(lowest % (1 << 64))  # ids may lie further apart than a long reaches
            tail = [EliasFano.encode(apart).to_bytes(), EliasFano.encode(np.array(ends)).to_bytes()]
            footer = [width, len(doc_ids) - len(given), lowest, *map(len, tail), MARK]
            out.write(b"".join([*tail, np.array(footer, dtype="<i8").tobytes()]))
            out.close()
            row = pa.RecordBatch.from_pydict({"part": [part], "file_no": [file_no], "name": [name], "ids": [ends[-1]]})
            out, file_no = None, file_no + 1
            doc_ids.clear()
            ends.clear()
            return row

        for batch in batches:
            sizes = pc.fill_null(pc.binary_length(batch.column("text")), 0).to_numpy().astype(np.int64)
            cuts = (np.flatnonzero(np.diff(np.cumsum(sizes) // TEXT_BYTES)) + 1).tolist()
            for at, to in zip([0, *cuts], [*cuts, len(batch)]):
                piece = batch.slice(at, to - at)
                texts = [t or b"" for t in piece.column("text").to_pylist()]
                for doc_id, ids in zip(piece.column("doc_id").to_pylist(), encode(texts)):
                    if out is None:
                        name = f"{part:06d}-{file_no:04d}-{uuid.uuid4().hex}.tokens"
                        out = store.open_output_stream(f"{root}/{name}", buffer_size=1 << 20)
                    out.write(ids)
                    out.write(end)
                    doc_ids.append(doc_id)
                    ends.append((ends[-1] if ends else 0) + len(ids) // width + 1)
                    if ends[-1] >= IDS_PER_FILE:
                        yield close()
        if out is not None:
            yield close()

    return run


def write_token_files(docs: DataFrame, folder: str, tokenizer_json: str, end_id: int, by_word: bool = False) -> DataFrame:
    """Encodes ``docs(doc_id, text)`` into files under ``folder``; returns the list of files.

    The list is ``(name, start, ids)``: ``start`` counts the ids in all files before.  Every row is a
    document, repeated ones too; a null or empty text has ``end_id`` alone.  Rows without doc_id
    come first, rows with the same doc_id in the order of their texts.
    """
    _folder_for(folder)
    parts = (docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))
             .repartitionByRange("doc_id", F.substring("text", 1, DEALT_BY)).sortWithinPartitions("doc_id", "text"))
    conf = docs.sparkSession.conf
    rows = conf.get(BATCH_ROWS)
    conf.set(BATCH_ROWS, "500")  # whole texts are long rows, and an executor holds several batches of them
    try:
        files = written(parts.mapInArrow(_write_files(folder, tokenizer_json, by_word, end_id),
                                         "part long, file_no long, name string, ids long"), "token-file-list")
    finally:
        conf.set(BATCH_ROWS, rows)
    before = Window.orderBy("part", "file_no").rowsBetween(Window.unboundedPreceding, -1)
    return files.select("name", F.coalesce(F.sum("ids").over(before), F.lit(0)).alias("start"), "ids")


def _folder_for(folder: str) -> None:
    store, root = fs.FileSystem.from_uri(folder)
    store.create_dir(root, recursive=True)


class TokenFile:
    """One file, opened for reading a document at a time."""

    def __init__(self, store: fs.FileSystem, path: str):
        self.file = store.open_input_file(path)
        size = self.file.size()
        self.width, self.unnamed, lowest, documents, ends, mark = (
            int(x) for x in np.frombuffer(self.file.read_at(FOOTER, size - FOOTER), "<i8"))
        if mark != MARK:
            raise ValueError(f"{path} is not a token file")
        tail = self.file.read_at(documents + ends, size - FOOTER - documents - ends)
        self.doc_ids, self.ends = EliasFano.from_bytes(tail[:documents]), EliasFano.from_bytes(tail[documents:])
        self.lowest = lowest

    def __len__(self) -> int:
        return self.ends.count

    def ids(self, i: int) -> np.ndarray:
        """The ids of the i-th document, its end id included."""
        start = self.ends.select(i - 1) if i else 0
        return self.between(start, self.ends.select(i))

    def between(self, start: int, end: int) -> np.ndarray:
        return np.frombuffer(self.file.read_at((end - start) * self.width, start * self.width), f"<u{self.width}")


def _read_files(folder: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for name, start in zip(batch.column("name").to_pylist(), batch.column("start").to_pylist()):
                file = TokenFile(store, f"{root}/{name}")
                ends = file.ends.decode().astype(np.int64)
                starts = np.concatenate(([0], ends[:-1]))
                sums, at = [], 0
                while at < len(file):  # many small documents, or one large one, per read
                    to = max(at + 1, int(np.searchsorted(ends, starts[at] + READ_BYTES // file.width, "right")))
                    ids = file.between(int(starts[at]), int(ends[to - 1]))
                    sums += [zlib.crc32(ids[a:b].astype("<u4")) for a, b in
                             zip((starts[at:to] - starts[at]).tolist(), (ends[at:to] - starts[at]).tolist())]
                    at = to
                named = (file.doc_ids.decode() + np.uint64(file.lowest % (1 << 64))).view(np.int64)
                doc_ids = pa.array([None] * file.unnamed + named.tolist(), pa.int64())
                yield pa.RecordBatch.from_arrays(
                    [doc_ids, pa.array(starts + start), pa.array(ends - starts), pa.array(sums, pa.int64())],
                    ["doc_id", "start", "n_tokens", "ids_crc32"])

    return run


def read_token_documents(files: DataFrame, folder: str) -> DataFrame:
    """``(doc_id, start, n_tokens, ids_crc32)`` of every document, read from the listed files."""
    files = written(files, "token-files")
    return (files.repartition(max(1, files.count())).mapInArrow(
        _read_files(folder), "doc_id long, start long, n_tokens long, ids_crc32 long"))


def token_documents(docs: DataFrame, tokenizer_json: str, end_id: int, by_word: bool = False) -> DataFrame:
    """Writes ``docs`` to token files in the session's shared folder and returns what the files hold per document."""
    folder = fresh_path(docs.sparkSession, "token-files")
    return read_token_documents(write_token_files(docs, folder, tokenizer_json, end_id, by_word), folder)
