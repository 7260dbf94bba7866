"""Fast token ids of a lower-casing word-level BPE vocabulary, equal to those of the ``tokenizers`` library.

Its splits never cross a space, so the ids of a text are those of its
space-separated chunks.  Each chunk is encoded once and remembered, and plain
words go straight to the merge step.
"""

from __future__ import annotations

import os
import re
import struct

from tokenizers import Tokenizer

_PLAIN = re.compile("([A-Za-zÀ-ÖØ-öø-ÿ]+)([.,;:!?]*)")
_KEPT = [*range(33, 127), *range(161, 173), *range(174, 256)]
#: The printable character that stands for each byte in byte-level vocabularies.
_BYTE_CHARS = {b: chr(b) for b in _KEPT} | {
    b: chr(256 + i) for i, b in enumerate(x for x in range(256) if x not in _KEPT)}


def vocabulary(folder: str | None, name: str) -> str:
    """The path of a vocabulary file in ``folder``, or in the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class ChunkEncoder(dict):
    """Ids of texts as little-endian 32-bit numbers.

    The mapping itself holds the ids of the chunks met so far, at most
    ``remember`` of them (and as many words), after which it starts anew.
    """

    def __init__(self, vocabulary_json: str, remember: int = 600_000) -> None:
        super().__init__({"": b""})
        self.tokenizer = Tokenizer.from_str(vocabulary_json)
        self.merge = self.tokenizer.model.tokenize
        self.remember = remember
        self.words: dict[str, bytes] = {}

    def ids(self, text: str | None) -> bytes:
        """The ids of the whole text, without added special tokens; null counts as empty."""
        if len(self) > self.remember:
            self.clear()
        return b"".join(map(self.__getitem__, (text or "").replace("\n", " ").split(" ")))

    def __missing__(self, chunk: str) -> bytes:
        short = len(chunk) <= 64
        plain = _PLAIN.fullmatch(chunk) if short else None
        if plain:
            word, marks = plain.groups()
            ids = self._word(word.lower())
            if marks:
                ids += self._word(marks)
        else:
            ids = _packed(self.tokenizer.encode(chunk, add_special_tokens=False).ids)
        if short:
            self[chunk] = ids
        return ids

    def _word(self, word: str) -> bytes:
        ids = self.words.get(word)
        if ids is None:
            plain = word if word.isascii() else word.encode().decode("latin-1").translate(_BYTE_CHARS)
            if len(self.words) > self.remember:
                self.words.clear()
            ids = self.words[word] = _packed([t.id for t in self.merge(plain)])
        return ids


def _packed(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)
