"""Token files: the ids of a tokenised corpus in compressed blocks.

Documents are written in the order of their ids, one file per range of ids. A
file holds the tokens of its documents one behind another, in blocks of 1,024
values. A block stores what its values exceed their minimum by (a frame of
reference) in as many bits as most of them need; the few that need more keep
their high bits in an exception list that patches the block when it is read.

File layout, all numbers little-endian::

    "PFOR" | u32 documents | u32 blocks | u64 tokens
    i64 document ids | u8 whether a document has an id | u64 tokens of each document
    u64 start of each block, from the first block's
    blocks: u32 minimum | u8 width | u16 exceptions | packed bits
            | u16 place of each exception | u32 its high bits
"""

from __future__ import annotations

import os
import re
import struct
import uuid
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corpusweave.llm.bpe import forget_rare, of_worker, read_file, stretches

BLOCK = 1024
#: Encoded pieces kept by a Python worker.
KEPT = 900_000
#: New pieces that the library gets in one line.
IN_LINE = 1000
#: The share of a block's values that fit its width without a patch.
FITTING = 0.95
_HEAD = "<4sIIQ"
_BLOCK_HEAD = "<IBH"


def pack_block(values: np.ndarray) -> bytes:
    """One block of up to 1,024 unsigned 32-bit values."""
    low = int(values.min())
    over = (values - np.uint32(low)).astype("<u4")
    width = int(np.sort(over)[int(np.ceil(FITTING * len(over))) - 1]).bit_length()
    high = over >> np.uint32(width) if width < 32 else np.zeros_like(over)
    places = np.flatnonzero(high)
    bits = np.unpackbits(over.view("u1").reshape(-1, 4), axis=1, bitorder="little")[:, :width]
    return b"".join((
        struct.pack(_BLOCK_HEAD, low, width, len(places)),
        np.packbits(bits, bitorder="little").tobytes(),
        places.astype("<u2").tobytes(),
        high[places].tobytes(),
    ))


def unpack_block(data: memoryview, count: int) -> np.ndarray:
    """The ``count`` values of a packed block."""
    low, width, exceptions = struct.unpack_from(_BLOCK_HEAD, data)
    at, size = struct.calcsize(_BLOCK_HEAD), (count * width + 7) // 8
    bits = np.zeros((count, 32), "u1")
    packed = np.frombuffer(data, "u1", size, at)
    bits[:, :width] = np.unpackbits(packed, count=count * width, bitorder="little").reshape(count, width)
    over = np.packbits(bits, axis=1, bitorder="little").view("<u4").ravel()
    places = np.frombuffer(data, "<u2", exceptions, at + size)
    over[places] |= np.frombuffer(data, "<u4", exceptions, at + size + 2 * exceptions) << np.uint32(width)
    return over + np.uint32(low)


def pack_file(ids: list[int | None], tokens: list[np.ndarray]) -> bytes:
    line = np.concatenate([np.zeros(0, "<u4"), *tokens])
    blocks = [pack_block(line[at : at + BLOCK]) for at in range(0, len(line), BLOCK)]
    starts = np.cumsum([0, *map(len, blocks)])[:-1]
    return b"".join((
        struct.pack(_HEAD, b"PFOR", len(ids), len(blocks), len(line)),
        np.array([i or 0 for i in ids], "<i8").tobytes(),
        np.array([i is not None for i in ids], "u1").tobytes(),
        np.array([len(t) for t in tokens], "<u8").tobytes(),
        starts.astype("<u8").tobytes(),
        *blocks,
    ))


class TokenFile:
    """Reads the documents of a packed file, each without those before it."""

    def __init__(self, data: bytes):
        magic, documents, blocks, self.tokens = struct.unpack_from(_HEAD, data)
        if magic != b"PFOR":
            raise ValueError("not a token file")
        at, self.data = struct.calcsize(_HEAD), memoryview(data)
        ids = np.frombuffer(data, "<i8", documents, at).tolist()
        known = np.frombuffer(data, "u1", documents, at + 8 * documents).tolist()
        self.ids = [i if k else None for i, k in zip(ids, known)]
        sizes = np.frombuffer(data, "<u8", documents, at + 9 * documents).astype("i8")
        self.first = np.concatenate(([0], np.cumsum(sizes)))
        at += 17 * documents
        self.starts = np.frombuffer(data, "<u8", blocks, at).astype("i8") + at + 8 * blocks

    def read(self, start: int, stop: int) -> np.ndarray:
        """Tokens ``start`` to ``stop`` of the file, from their blocks alone."""
        blocks = range(start // BLOCK, -(-stop // BLOCK) if stop > start else start // BLOCK)
        parts = [unpack_block(self.data[self.starts[b] :], min(BLOCK, self.tokens - b * BLOCK)) for b in blocks]
        return np.concatenate([np.zeros(0, "<u4"), *parts])[start % BLOCK :][: stop - start]

    def documents(self) -> Iterator[tuple[int | None, int, np.ndarray]]:
        """Id, first token's place and tokens of each document."""
        line = self.read(0, self.tokens)
        for n, doc in enumerate(self.ids):
            yield doc, int(self.first[n]), line[self.first[n] : self.first[n + 1]]


def _folder(uri: str):
    """The file system of a folder that all executors share, and its path there."""
    from pyarrow.fs import FileSystem, LocalFileSystem

    local = re.sub(r"^file:/*", "/", uri)
    return (LocalFileSystem(), local) if local.startswith("/") else FileSystem.from_uri(uri)


def write_token_files(
    docs: DataFrame,
    folder: str,
    encoder: Callable[[], Callable[[list[str | None]], list[np.ndarray]]],
    id_col: str = "doc_id",
    text_col: str = "text",
    end_id: int = 0,
) -> DataFrame:
    """Writes the tokens of every row, ``end_id`` behind each, in ascending
    order of id (null first, equal ids by a hash of their text) and returns
    ``file, part, n_documents, n_tokens``, one row per file.

    ``encoder`` makes, in a task, the function from texts to token ids. A file
    gets its name when it is complete and no two attempts share one; the
    returned rows name the files that count."""
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    run = uuid.uuid4().hex[:8]

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode, ids, tokens = encoder(), [], []
        for rows in batches:
            ids += [None if pd.isna(i) else int(i) for i in rows["id"]]
            tokens += [np.append(t, np.uint32(end_id)).astype("<u4") for t in encode(rows["text"].tolist())]
        if ids:
            fs, path = _folder(folder)
            fs.create_dir(path)
            part = TaskContext.get().partitionId()
            name = f"tokens-{run}-{part:06d}-{TaskContext.get().taskAttemptId()}.pfor"
            with fs.open_output_stream(f"{path}/.{name}") as out:
                out.write(pack_file(ids, tokens))
            fs.move(f"{path}/.{name}", f"{path}/{name}")
            yield pd.DataFrame({"file": [name], "part": [part], "n_documents": [len(ids)], "n_tokens": [sum(map(len, tokens))]})

    rows = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).alias("text"))
    order = ["id", F.xxhash64("text")]
    ordered = rows.repartitionByRange(parts, *order).sortWithinPartitions(*order)
    return ordered.mapInPandas(write, "file string, part long, n_documents long, n_tokens long")


def read_token_files(files: DataFrame, folder: str) -> DataFrame:
    """Per document of written files: ``doc_id``, ``start`` (tokens of all
    documents before it), ``n_tokens`` and ``ids_crc32`` (of its ids as unsigned
    32-bit numbers). ``files`` is what the writer returned, saved."""
    rows = sorted(files.select("part", "file", "n_tokens").collect())  # one row per file
    starts = np.cumsum([0, *(r["n_tokens"] for r in rows)]).tolist()

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        fs, path = _folder(folder)
        for batch in batches:
            for name, before in zip(batch["file"], batch["before"]):
                with fs.open_input_stream(f"{path}/{name}") as file:
                    found = [(doc, before + at, len(t), zlib.crc32(t.tobytes())) for doc, at, t in TokenFile(file.read()).documents()]
                out = pd.DataFrame(found, columns=["doc_id", "start", "n_tokens", "ids_crc32"])
                yield out.astype({"doc_id": "Int64"})

    listed = files.sparkSession.createDataFrame(
        [(r["file"], s) for r, s in zip(rows, starts)], "file string, before long"
    )
    spread = listed.repartition(max(1, len(rows)))
    return spread.mapInPandas(read, "doc_id long, start long, n_tokens long, ids_crc32 long")


class LibraryEncoder:
    """Calls the tokenizers library, once for each piece of text that it hasn't
    seen. Pieces begin at spaces, line breaks, and full stops and commas behind a
    word, where a byte-level splitter begins a new word as well; texts where it
    would look further, or that hold a special token, are encoded whole. New pieces go to the library many in a
    line, whose tokens are told apart by their lengths in bytes."""

    def __init__(self, file: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.library = Tokenizer.from_str(file)
        self.kept: dict[str, bytes] = {}
        special = [re.escape(t.content) for t in self.library.get_added_tokens_decoder().values()]
        # Apart from each other, as a pattern of several kinds is tried at every character.
        self.runs = [re.compile(p) for p in (r"\s[ \n](?!\S)", r"[.,](?<=[\W_][.,])", "|".join([r"\0", *special]))]
        # A byte-level vocabulary writes each byte as one character.
        vocab = self.library.get_vocab(with_added_tokens=True)
        self.sizes = np.zeros(max(vocab.values(), default=0) + 1, "i8")
        self.sizes[list(vocab.values())] = [*map(len, vocab)]

    def _pieces(self, text: str) -> list[str]:
        if any(run.search(text) for run in self.runs):
            return [text]
        for start in " \n.,":
            text = text.replace(start, "\0" + start)
        return text.split("\0")

    def _library_ids(self, texts: list[str]) -> Iterator[np.ndarray]:
        for found in self.library.encode_batch_fast(texts, add_special_tokens=False):
            yield np.array(found.ids, "<u4")

    def _learn(self, pieces: set[str]) -> None:
        """Keeps the encodings of new pieces."""
        # Behind a letter or number, these starts begin a new word.
        joined = [p for p in pieces if p.startswith((" ", "\n", ".", ",")) and p[-1].isalnum()]
        lines = [joined[at : at + IN_LINE] for at in range(0, len(joined), IN_LINE)]
        alone = list(pieces.difference(joined))
        for line, ids in zip(lines, self._library_ids(["".join(line) for line in lines])):
            ends = np.cumsum(self.sizes[ids])
            borders = np.cumsum([len(p.encode()) for p in line])
            if not np.isin(borders, ends).all():
                alone += line
                continue
            stops, raw = (4 * np.searchsorted(ends, borders) + 4).tolist(), ids.tobytes()
            self.kept.update((p, raw[a:b]) for p, a, b in zip(line, [0, *stops], stops))
        self.kept.update((p, ids.tobytes()) for p, ids in zip(alone, self._library_ids(alone)))

    def _encode(self, texts: list[str]) -> Iterator[np.ndarray]:
        forget_rare(self.kept, KEPT)
        cut = [self._pieces(t) for t in texts]
        self._learn(set().union(*cut).difference(self.kept))
        for pieces in cut:
            yield np.frombuffer(b"".join(map(self.kept.__getitem__, pieces)), "<u4")

    def __call__(self, texts: list[str | None]) -> list[np.ndarray]:
        return [ids for some in stretches(texts) for ids in self._encode(some)]


def library_encoder(tokenizer_path: str) -> Callable[[], LibraryEncoder]:
    """What makes the encoder of a tokenizer file in a task. The file is read
    here and goes to the tasks."""
    file = read_file(tokenizer_path)
    return lambda: of_worker(LibraryEncoder, file)
