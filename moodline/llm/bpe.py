"""BPE encoding that encodes each piece of text once, and decoding.

Texts are cut into content-defined chunks: white space always ends a chunk.  In a
run of more than ``LONG_RUN`` bytes without white space, a rolling hash of the last
characters picks further cuts among the places where the tokenizer itself parts
words, so equal stretches of different documents give equal chunks.  A chunk that a
task has met before, in any document, is taken from its store instead of being
encoded again.

A tokenizer that drops white space encodes such chunks independently; this is
tested when it is loaded.  A word that the tokenizer does not part, such as a long
genetic sequence, is never cut, so no join can disagree.

Most chunks are plain words of Latin letters, digits and punctuation.  Their
merges are done by ``tiktoken`` from the same vocabulary, which gives the same
ids in a third of the time; all others go through the ``tokenizers`` library.
"""

from __future__ import annotations

import hashlib
import json
import re
from array import array
from collections.abc import Callable
from functools import lru_cache
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from moodline.llm.text_arrays import add_columns

#: Bytes up to which a run without white space is one chunk; above the length of any special token.
LONG_RUN = 256

#: In longer runs, characters before a border that decide whether it is a cut, and how many borders there are for each cut.
ROLLED, PIECES = 8, 16

#: Chunks that a task keeps; beyond, the store starts anew (a chunk takes about 300 bytes).
STORE_LIMIT = 200_000


#: Characters that lower-casing and Unicode normalisation treat one by one.
PLAIN = re.compile("[!-~À-ÖØ-öø-ÿ]*")

#: Stands for the end of a word; no UTF-8 text holds this byte.
WORD_END = b"\xff"


def _byte_of_character() -> dict[str, int]:
    """Byte-level vocabularies write a byte as itself if printable in Latin-1, and as U+0100 and on otherwise."""
    printable = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 255 and b != 173]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


def _plain_encoder(path: str) -> Callable[[str], list[int]] | None:
    """Ids of a plain word by its ranked merges; None if the file at ``path`` is not of the kind that allows it."""
    import regex
    import tiktoken

    with open(path, encoding="utf-8") as file:
        spec = json.load(file)
    vocabulary, merges = spec["model"].get("vocab", {}), spec["model"].get("merges", [])
    pieces = [p for p in (spec["pre_tokenizer"] or {}).get("pretokenizers", []) if p["type"] == "Split"]
    merged = ["".join(m if isinstance(m, list) else m.split(" ")) for m in merges]
    in_order = all(vocabulary[m] == 512 + i for i, m in enumerate(merged))
    if not (merges and in_order and pieces and spec["model"]["end_of_word_suffix"] == "</w>" and spec["decoder"] is None):
        return None
    byte, special = _byte_of_character(), {t["content"] for t in spec["added_tokens"]}
    ranks = {}
    for token, rank in vocabulary.items():
        if token not in special:
            body = token.removesuffix("</w>")
            ranks[bytes(byte[c] for c in body) + WORD_END * (body != token)] = rank
    merge = tiktoken.Encoding("words", pat_str=r"\S+", mergeable_ranks=ranks, special_tokens={})._core_bpe.encode_single_piece
    split = regex.compile(pieces[0]["pattern"]["Regex"]).findall
    return lambda word: [i for piece in split(word.lower()) for i in merge(piece.encode() + WORD_END)]


class ChunkEncoder:
    """Encodes texts as ``tokenizers`` does with the file at ``path``, without adding special tokens."""

    def __init__(self, path: str) -> None:
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.plain = _plain_encoder(path)
        self.tokens = [b" " + self.tokenizer.decode([i], skip_special_tokens=False).encode() for i in range(self.tokenizer.get_vocab_size())]
        added = sorted((t.content for t in self.tokenizer.get_added_tokens_decoder().values()), key=len, reverse=True)
        #: Tokens that stand for themselves are taken out of a text before anything else.
        self.special = re.compile(f"({'|'.join(map(re.escape, added))})" if added else "(?!)()")
        self.store: dict[bytes, tuple[bytes, bytes]] = {}
        if self._ids("a1 b. c") != self._ids("a1") + self._ids("b.") + self._ids("c"):
            raise ValueError(f"{path}: its tokens depend on white space, which chunk reuse does not allow")

    def _ids(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def _entry(self, ids: list[int]) -> tuple[bytes, bytes]:
        """The ids as little-endian 32-bit integers, and the decoded text with a space before it."""
        decoded = self.tokenizer.decode(ids, skip_special_tokens=False)
        return np.array(ids, dtype="<u4").tobytes(), b" " + decoded.encode() if ids else b""

    def _cut(self, text: str) -> list[str]:
        """Chunks of a run without white space, in the normal form that the tokenizer compares."""
        text = self.tokenizer.normalizer.normalize_str(text) if self.tokenizer.normalizer else text
        borders = [start for _, (start, _) in self.tokenizer.pre_tokenizer.pre_tokenize_str(text)][1:]
        cuts = [0, *(at for at in borders if crc32(text[max(0, at - ROLLED) : at].encode()) % PIECES == 0), len(text)]
        return [text[a:b] for a, b in zip(cuts, cuts[1:], strict=False)]

    def _long_run(self, text: str) -> tuple[bytes, bytes]:
        chunks = [c for i, part in enumerate(self.special.split(text)) for c in ([part] if i % 2 else self._cut(part)) if c]
        keys = [c.encode() for c in chunks]
        new = {k: c for k, c in zip(keys, chunks, strict=True) if k not in self.store}
        encoded = self.tokenizer.encode_batch_fast(list(new.values()), add_special_tokens=False)
        self.store |= {k: self._entry(e.ids) for k, e in zip(new, encoded, strict=True)}
        found = [self.store[k] for k in keys]
        return b"".join([f[0] for f in found]), b"".join([f[1] for f in found])

    def _learn(self, chunks: list[bytes]) -> None:
        rest = []
        for chunk in chunks:
            text = chunk.decode()
            if self.plain and PLAIN.fullmatch(text) and "<|" not in text:
                ids = self.plain(text)
                self.store[chunk] = array("I", ids).tobytes(), b"".join([self.tokens[i] for i in ids])
            else:
                rest.append(chunk)
        if rest:
            encoded = self.tokenizer.encode_batch_fast([c.decode() for c in rest], add_special_tokens=False)
            self.store |= {c: self._entry(e.ids) for c, e in zip(rest, encoded, strict=True)}

    def encode(self, text: bytes) -> tuple[bytes, bytes]:
        """The text's ids as little-endian 32-bit integers, and the text that they decode to."""
        chunks = text.split()
        missing = set(chunks).difference(self.store)
        if len(self.store) + len(missing) > STORE_LIMIT:
            self.store, missing = {}, set(chunks)
        long = {c for c in missing if len(c) > LONG_RUN}
        self._learn(list(missing - long))
        runs = {c: self._long_run(c.decode()) for c in long}
        found = [runs[c] if c in runs else self.store[c] for c in chunks]
        return b"".join([f[0] for f in found]), b"".join([f[1] for f in found])[1:]


@lru_cache(maxsize=1)
def _encoder(path: str) -> ChunkEncoder:
    return ChunkEncoder(path)


def _forget_chunks(path: str) -> Callable[[], None]:
    """Empties the store at the end of a task, as the process may wait long for its next one."""
    return lambda: _encoder(path).store.clear()


def encode_documents(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """``docs`` with ``token_ids`` (array of int) and ``decoded`` (the text that they stand for).

    ``tokenizer_path``: a file for the ``tokenizers`` library that every
    executor can read.  Null text counts as empty and has no tokens.
    """

    def compute(batch: pa.RecordBatch) -> dict:
        encoder = _encoder(tokenizer_path)
        both = [encoder.encode(t or b"") for t in batch.column("text").cast(pa.large_binary()).to_pylist()]
        ids = np.frombuffer(b"".join(i for i, _ in both), dtype="<i4")
        ends = np.cumsum([0, *(len(i) // 4 for i, _ in both)])
        return {
            "token_ids": pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(ids, pa.int32())),
            "decoded": pa.array([d for _, d in both], pa.binary()).cast(pa.string()),
        }

    return add_columns(docs, compute, "token_ids array<int>, decoded string", finish=_forget_chunks(tokenizer_path))


def encoding_digests(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """``docs`` with n_tokens, ids_sha256 (of the ids as little-endian 32-bit integers) and decoded_sha256 (UTF-8).

    The digests are taken beside the encoder, so that no ids leave the task.
    """

    def compute(batch: pa.RecordBatch) -> dict:
        encoder = _encoder(tokenizer_path)
        rows = []
        for text in batch.column("text").cast(pa.large_binary()).to_pylist():
            ids, decoded = encoder.encode(text or b"")
            rows.append((len(ids) // 4, hashlib.sha256(ids).hexdigest(), hashlib.sha256(decoded).hexdigest()))
        counts, ids, decoded = zip(*rows, strict=True) if rows else ((), (), ())
        return {"n_tokens": pa.array(counts, pa.int64()), "ids_sha256": pa.array(ids, pa.string()), "decoded_sha256": pa.array(decoded, pa.string())}

    return add_columns(docs, compute, "n_tokens long, ids_sha256 string, decoded_sha256 string", finish=_forget_chunks(tokenizer_path))
