"""Token ids of texts under a byte-level BPE vocabulary, with known words looked up."""

from __future__ import annotations

import base64
import os
import re
from array import array

import tiktoken

from tuneval.llm.tables import worker_cache

PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
END_OF_TEXT = "<|endoftext|>"
#: A space between two characters that aren't white space always begins a new token.
CUT = re.compile(r"(?<=\S) (?=\S)")


def cut_words(text: str) -> list[str]:
    """Cut a text at its single spaces, dropping them; each part is encoded by itself.

    Spaces next to other white space stay inside their part.
    """
    # As many spaces and line feeds as gaps between words: none of them touches another.
    if len(text.split()) == text.count(" ") + text.count("\n") + 1:
        return text.split(" ")
    return CUT.split(text)


class Encoder:
    """Encodes texts; ids of up to ``max_known`` distinct words are kept in memory."""

    def __init__(self, folder: str, max_known: int = 150_000) -> None:
        with open(os.path.join(folder, "byte_bpe_50k.tiktoken"), "rb") as f:
            ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, f)}
        self.bpe = tiktoken.Encoding("byte_bpe_50k", pat_str=PATTERN, mergeable_ranks=ranks,
                                     special_tokens={END_OF_TEXT: len(ranks)})
        encode = self._encode

        class Known(dict):
            def __missing__(self, word: str) -> bytes:
                ids = encode(" " + word)
                if len(self) < max_known and len(word) < 100:
                    self[word] = ids
                return ids

        self.known = Known()

    def _encode(self, part: str) -> bytes:
        if END_OF_TEXT in part:
            return array("I", self.bpe.encode(part, allowed_special="all")).tobytes()
        return array("I", self.bpe.encode_ordinary(part)).tobytes()

    def ids(self, text: str) -> bytes:
        """Token ids as little-endian unsigned 32-bit integers."""
        first, *rest = cut_words(text)
        return self._encode(first) + b"".join(map(self.known.__getitem__, rest))

    def count(self, text: str) -> int:
        return len(self.ids(text)) // 4

    def counts(self, text: str) -> tuple[list[str], list[int]]:
        """The parts of ``text`` between single spaces, and the number of tokens of each."""
        parts = cut_words(text)
        return parts, [len(self._encode(parts[0])) // 4, *(len(x) // 4 for x in map(self.known.__getitem__, parts[1:]))]


def load_encoder(folder: str) -> Encoder:
    """The encoder for the vocabulary in ``folder``, loaded once in each worker process."""
    cache = worker_cache("encoders")
    if folder not in cache:
        cache[folder] = Encoder(folder)
    return cache[folder]


def default_folder() -> str:
    """The folder with the vocabulary files, from the environment variable TOKENIZER_DIR."""
    return os.environ["TOKENIZER_DIR"]
