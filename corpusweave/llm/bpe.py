"""Byte-pair encoding with the work on shared word beginnings done once.

Every beginning of a word has exactly one encoding, which is the encoding of a
shorter beginning and one last token. So the state of a beginning is just its
last token, found among the tokens it ends with: the one that leaves its
neighbour alone, that is, where merging the two tokens' letters gives the same
two tokens. Distinct words, visited in order like the depth-first walk of their
trie, keep the states of the beginning they share with the word before.

A vocabulary is read from a tokenizer file whose model is BPE. Its normaliser
and word splitter come from the same file.
"""

from __future__ import annotations

import json
import math
import re
import sys
from collections.abc import Callable, Iterable, Iterator
from types import ModuleType

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Encodings kept by a Python worker, of chunks between spaces and of words.
KEPT = 150_000
#: Characters of text whose words are looked at together.
AT_ONCE = 1_000_000


class TrieEncoder:
    """Encodes sets of words, given as the strings the word splitter yields."""

    def __init__(self, model: dict):
        unsupported = [k for k in ("dropout", "unk_token", "continuing_subword_prefix", "byte_fallback", "ignore_merges") if model.get(k)]
        if model.get("type", "BPE") != "BPE" or unsupported:
            raise ValueError(f"not a plain BPE model: {unsupported or model['type']}")
        self.ids: dict[str, int] = model["vocab"]
        self.end: str = model.get("end_of_word_suffix") or ""
        # Tokens at the end of a word, by their letters alone.
        self.last_ids = {t[: len(t) - len(self.end)]: i for t, i in self.ids.items() if t.endswith(self.end)}
        self.longest = max(map(len, self.ids), default=0)
        # Of a merged token: the step that makes it and its two parts.
        self.step: dict[tuple[int, int], int] = {}
        self.made: dict[int, tuple[int, int, int]] = {}
        for n, merge in enumerate(model["merges"]):
            left, right = merge.split(" ") if isinstance(merge, str) else merge
            pair = self.ids[left], self.ids[right]
            self.step[pair] = n
            self.made.setdefault(self.ids[left + right], (n, *pair))
        self.known: dict[tuple[int, int], bool] = {}

    def _apart(self, left: int, right: int) -> bool:
        """Whether two neighbouring tokens stay two tokens.

        Goes back through the merges that made them, latest first: at no time
        may the two parts that touch have been due to merge with each other
        before either was merged away from the border."""
        made, step = self.made, self.step
        left_gone = right_gone = math.inf
        while True:
            due = step.get((left, right))
            if due is not None and due < left_gone and due <= right_gone:
                return False
            of_left, of_right = made.get(left), made.get(right)
            if of_left is None and of_right is None:
                return True
            # Of equal merges the one on the left happens first.
            if of_right is None or (of_left is not None and of_left[0] > of_right[0]):
                left_gone, left = of_left[0], of_left[2]
            else:
                right_gone, right = of_right[0], of_right[1]

    def _last(self, word: str, ids: dict[str, int], tokens: list[int], starts: list[int]) -> None:
        """Adds the last token of ``word`` and where it starts to the same of
        each shorter beginning."""
        size, known = len(word), self.known
        for start in range(size - 1, max(0, size - self.longest) - 1, -1):
            token = ids.get(word[start:])
            if token is None:
                continue
            if start:
                pair = tokens[start], token
                apart = known.get(pair)
                if apart is None:
                    apart = known[pair] = self._apart(*pair)
                if not apart:
                    continue
            tokens.append(token)
            starts.append(start)
            return
        raise ValueError(f"the vocabulary lacks a symbol of {word!r}")

    def encode(self, words: Iterable[str]) -> Iterator[tuple[str, list[int]]]:
        """Each distinct word and its token ids."""
        if len(self.known) > KEPT:
            self.known.clear()
        before, tokens, starts = "", [-1], [0]
        for word in sorted(set(words)):
            if not word:
                yield word, []
                continue
            shared = min(len(before), len(word) - 1)
            while not word.startswith(before[:shared]):
                shared -= 1
            del tokens[shared + 1 :], starts[shared + 1 :]
            while len(tokens) < len(word):
                self._last(word[: len(tokens)], self.ids, tokens, starts)
            self._last(word, self.last_ids, tokens, starts)
            found, at = [], len(word)
            while at:
                found.append(tokens[at])
                at = starts[at]
            yield word, found[::-1]
            # What ends the word isn't the state of a beginning.
            tokens.pop(), starts.pop()
            before = word[:-1]


def stretches(texts: Iterable[str | None]) -> Iterator[list[str]]:
    """The texts in groups of bounded length, or one text each beyond that."""
    some, size = [], 0
    for text in texts:
        some.append(text or "")
        size += len(some[-1])
        if size >= AT_ONCE:
            yield some
            some, size = [], 0
    if some:
        yield some


def forget_rare(kept: dict[str, bytes], room: int) -> None:
    """Makes room once there are too many entries: short words, which come back
    most, stay up to half of the room."""
    if len(kept) > room:
        short = sorted(kept, key=len)[: room // 2]
        left = {w: kept[w] for w in short}
        kept.clear()
        kept.update(left)


class TextEncoder:
    """Encodes whole texts as the file's own library does, special tokens in a
    text included, without adding any."""

    def __init__(self, file: str):
        from tokenizers import Tokenizer

        spec, self.library = json.loads(file), Tokenizer.from_str(file)
        self.trie = TrieEncoder(spec["model"])
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.specials = re.compile("|".join(map(re.escape, sorted(self.special, key=len, reverse=True))) or r"(?!)")
        if any(re.search(r"\s", t) for t in self.special) or any(t["lstrip"] or t["rstrip"] or t["single_word"] or t["normalized"] for t in spec["added_tokens"]):
            raise ValueError("special tokens that depend on the text around them are not supported")
        self.ascii_words = _ascii_splitter(spec)
        self.chunks: dict[str, bytes] = {}
        self.words: dict[str, bytes] = {}

    def _split(self, chunk: str) -> list[str | int]:
        """The words of a chunk without spaces, and the ids of special tokens."""
        if self.special and self.specials.search(chunk):
            at, out = 0, []
            for m in self.specials.finditer(chunk):
                out += [*self._split(chunk[at : m.start()]), self.special[m[0]]]
                at = m.end()
            return out + self._split(chunk[at:])
        if self.ascii_words and chunk.isascii() and chunk.isprintable():
            return self.ascii_words(chunk.lower())
        normal = self.library.normalizer.normalize_str(chunk) if self.library.normalizer else chunk
        return [w for w, _ in self.library.pre_tokenizer.pre_tokenize_str(normal)]

    def encode(self, texts: Iterable[str | None]) -> Iterator[bytes]:
        """Token ids of each text as little-endian unsigned 32-bit numbers."""
        for some in stretches(texts):
            yield from self._encode(some)

    def _encode(self, texts: list[str]) -> list[bytes]:
        forget_rare(self.chunks, KEPT)
        forget_rare(self.words, KEPT)
        # Words never reach over a space or line break.
        split = [t.replace("\n", " ").split(" ") for t in texts]
        new = {c: self._split(c) for c in set().union(*split).difference(self.chunks)}
        unseen = {w for words in new.values() for w in words if type(w) is str}.difference(self.words)
        self.words.update((w, np.array(ids, "<u4").tobytes()) for w, ids in self.trie.encode(unseen))
        word = self.words
        for chunk, words in new.items():
            self.chunks[chunk] = b"".join([word[w] if type(w) is str else w.to_bytes(4, "little") for w in words])
        return [b"".join(map(self.chunks.__getitem__, chunks)) for chunks in split]


def _ascii_splitter(spec: dict) -> Callable[[str], list[str]] | None:
    """A quick splitter for lower-cased printable ASCII, if the file splits by
    a pattern: there letters are a-z, numbers 0-9, and bytes their own symbols."""
    kinds = [p["type"] for p in (spec["pre_tokenizer"] or {}).get("pretokenizers", [])]
    normal = [n["type"] for n in (spec["normalizer"] or {}).get("normalizers", [])]
    if kinds != ["Split", "ByteLevel"] or normal != ["NFC", "Replace", "Lowercase"]:
        return None
    split, level = spec["pre_tokenizer"]["pretokenizers"]
    if not split["invert"] or split["behavior"] != "Removed" or level["add_prefix_space"] or level["use_regex"]:
        return None
    return re.compile(split["pattern"]["Regex"].replace(r"\p{L}", "a-z").replace(r"\p{N}", "0-9")).findall


class TextDecoder:
    """Turns token ids back into text, special tokens included."""

    def __init__(self, file: str):
        from tokenizers import Tokenizer

        spec = json.loads(file)
        self.decoder = Tokenizer.from_str(file).decoder
        self.tokens = {i: t for t, i in spec["model"]["vocab"].items()} | {t["id"]: t["content"] for t in spec["added_tokens"]}

    def decode(self, ids: bytes) -> str:
        tokens = list(map(self.tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))
        return self.decoder.decode(tokens) if self.decoder else " ".join(tokens)


def of_worker(kind: type, file: str):
    """This Python worker's encoder or decoder. Spark hands a worker one task
    after another, and words seen in one need no work in the next."""
    kept = sys.modules.setdefault("_corpusweave_bpe", ModuleType("_corpusweave_bpe")).__dict__
    key = kind.__name__, file
    if key not in kept:
        kept[key] = kind(file)
    return kept[key]


def free_encoders() -> None:
    """Lets go of all encoders and decoders of this Python worker, and of the
    words they know. Tasks that need much memory for something else begin so."""
    if "_corpusweave_bpe" in sys.modules:
        sys.modules["_corpusweave_bpe"].__dict__.clear()


def read_file(tokenizer_path: str) -> str:
    """A tokenizer file, read where the query is written and sent to the tasks."""
    with open(tokenizer_path, encoding="utf-8") as file:
        return file.read()


def encode_column(text: str, tokenizer_path: str) -> Column:
    """Token ids of a text column as packed little-endian unsigned 32-bit
    numbers. A null or empty text has none."""
    file = read_file(tokenizer_path)
    encode = lambda texts: pd.Series([*of_worker(TextEncoder, file).encode(texts)], dtype=object)
    return F.pandas_udf(encode, "binary")(F.col(text))


def round_trip_column(text: str, tokenizer_path: str) -> Column:
    """``ids`` like those of the encoding column, and ``decoded``, the text that
    they decode to."""
    file = read_file(tokenizer_path)

    def encode_and_decode(texts: pd.Series) -> pd.DataFrame:
        ids = [*of_worker(TextEncoder, file).encode(texts)]
        return pd.DataFrame({"ids": ids, "decoded": [*map(of_worker(TextDecoder, file).decode, ids)]}, dtype=object)

    return F.pandas_udf(encode_and_decode, "ids binary, decoded string")(F.col(text))
