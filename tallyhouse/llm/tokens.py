"""Token ids of whole texts from a public byte-level vocabulary file."""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterable

import numpy as np

VOCABULARY = "byte_bpe_50k.json"

#: How byte-level vocabularies of this kind split a text into pieces before merging.
PIECES = r"""'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"""

#: Runs of white space that are too long for the pattern, which remembers every character of a run.
LONG_SPACE = re.compile(r"[^\S\x1c-\x1f]{10000,}")


def vocabulary_path(path: str | None = None) -> str:
    """``path``, or the default vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)


class Encoder:
    """Encodes and decodes texts.

    ``encode`` takes the vocabulary's special tokens in a text for ordinary
    text, ``encode_document`` gives each its own id.

    Reads a ``tokenizers`` vocabulary file and runs its merges in ``tiktoken``,
    which gives the same ids in a quarter of the time.
    """

    def __init__(self, path: str):
        import tiktoken
        from tokenizers import Tokenizer

        vocabulary = Tokenizer.from_file(path)
        special = {t.content: i for i, t in vocabulary.get_added_tokens_decoder().items()}
        byte_of = {c: b for b, c in enumerate(_byte_characters())}
        ranks = {
            bytes(byte_of[c] for c in token): i
            for token, i in vocabulary.get_vocab().items()
            if token not in special
        }
        self.size = vocabulary.get_vocab_size()
        self._special = tuple(special)
        self._merges = tiktoken.Encoding("corpus", pat_str=PIECES, mergeable_ranks=ranks, special_tokens=special)

    def encode(self, text: str) -> np.ndarray:
        return self._encode(text, self._merges.encode_ordinary, ())

    def encode_document(self, text: str) -> np.ndarray:
        return self._encode(text, lambda part: self._merges.encode(part, allowed_special="all"), self._special)

    def _encode(self, text: str, encode: Callable[[str], list[int]], special: Iterable[str]) -> np.ndarray:
        """``encode`` the text, but a long run of white space apart.

        Such a run is one piece. Its last character goes with what follows, if that is text.
        """
        ids, done = [], 0
        for run in LONG_SPACE.finditer(text):
            ends = run.end() == len(text) or any(text.startswith(s, run.end()) for s in special)
            end = run.end() if ends else run.end() - 1
            ids += encode(text[done : run.start()])
            ids += self._merges._encode_single_piece(text[run.start() : end])
            done = end
        return np.array(ids + encode(text[done:]) if done else encode(text), "<u4")

    def decode(self, ids: np.ndarray) -> str:
        return self._merges.decode(ids.tolist())


def _byte_characters() -> list[str]:
    """The printable character that the vocabulary writes for each byte: itself, or one from 256 on."""
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return [chr(b) if b in plain else chr(next(others)) for b in range(256)]


_ENCODERS: dict[str, Encoder] = {}


def encoder(path: str) -> Encoder:
    """The worker's encoder for a vocabulary file, loaded once."""
    if path not in _ENCODERS:
        _ENCODERS[path] = Encoder(path)
    return _ENCODERS[path]
