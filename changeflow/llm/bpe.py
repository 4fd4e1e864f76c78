"""Token ids of byte-pair vocabularies in the ``tokenizers`` JSON format, chunk by chunk.

A text's ids are those of its white-space separated chunks one after another, so a task
encodes each distinct chunk once. Chunks go through tiktoken's merge loop, which takes
ranks instead of merges and gives the same ids several times faster; chunks with special
tokens or rare scripts go to the ``tokenizers`` library itself.
"""

from __future__ import annotations

import json
import os
import re

import numpy as np
import regex
import tiktoken
from tokenizers import Tokenizer

# Split patterns of the two pre-tokenizers, as their published vocabularies define them, save that
# U+0001 stands between chunks: it is a word of its own and ends white space like the end of a text.
MARK = "\x01"
BYTE_LEVEL = (r"\x01|'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}\x01]+"
              r"|\s+(?![^\s\x01])|\s+")
WORD_LEVEL = r"\x01|'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}\x01]+"
WORD_END = "</w>"


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file; the folder is TOKENIZER_DIR unless given."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def read_vocabulary(path: str) -> str:
    with open(path, encoding="utf-8") as f:
        return f.read()


def _byte_of() -> dict[str, int]:
    """Vocabularies write printable Latin-1 bytes as themselves and the others as U+0100 and up."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class ChunkEncoder:
    """Ids of chunks, equal to those of the ``tokenizers`` library without special tokens added.

    In vocabularies with word ends, a zero byte after each word plays the end mark: its pairs
    rank before all merges, which is what starting from marked letters amounts to.
    """

    def __init__(self, vocabulary: str) -> None:
        spec = json.loads(vocabulary)
        self.library = Tokenizer.from_str(vocabulary)
        self.marks_ends = spec["model"].get("end_of_word_suffix") == WORD_END
        added = {t["content"] for t in spec["added_tokens"]}
        bytes_of, ranks = _byte_of(), {}
        for token, rank in spec["model"]["vocab"].items():
            if token not in added:
                ends = self.marks_ends and token.endswith(WORD_END)
                raw = bytes(bytes_of[c] for c in (token[:-len(WORD_END)] if ends else token))
                if not (ends and b"\0" in raw):  # chunks with a real zero byte go to the library
                    ranks[raw + b"\0" * ends] = rank
        self.merges = tiktoken.Encoding("chunks", pat_str=r"[^\x00]+\x00" if self.marks_ends else BYTE_LEVEL,
                                        mergeable_ranks=ranks, special_tokens={})
        self.mark = ranks[MARK.encode() + b"\0" * self.marks_ends]
        self.special = re.compile("|".join(map(re.escape, sorted(added))) or r"(?!)")
        self.plain = re.compile("[\x02-\u024f]*")
        self.words = regex.compile(WORD_LEVEL)

    def _is_plain(self, chunk: str) -> bool:
        return bool(self.plain.fullmatch(chunk)) and not self.special.search(chunk)

    def __call__(self, chunks: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all chunks end to end, and how many each chunk has."""
        odd = [] if self._is_plain("".join(chunks)) else [i for i, c in enumerate(chunks) if not self._is_plain(c)]
        if odd:
            chunks = list(chunks)
            apart = [self.library.encode(chunks[i], add_special_tokens=False).ids for i in odd]
            for i in odd:
                chunks[i] = ""
        text = MARK.join([*chunks, ""])
        if self.marks_ends:
            text = "\0".join([*self.words.findall(text.lower()), ""])
        ids = np.array(self.merges.encode_ordinary(text), "<u4")
        marks = np.flatnonzero(ids == self.mark)
        lengths = np.diff(marks, prepend=-1) - 1
        ids = np.delete(ids, marks)
        if odd:
            more = np.array([len(x) for x in apart])
            ids = np.insert(ids, np.repeat(np.cumsum(lengths)[odd], more), np.concatenate(apart).astype("<u4"))
            lengths[odd] = more
        return ids, lengths
