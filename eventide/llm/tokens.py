"""Fast tokenisation of whole texts with a BPE vocabulary that marks word ends."""

from __future__ import annotations

import os
from collections.abc import Iterator
from unicodedata import category, normalize

import numpy as np
import tiktoken
from tokenizers import Tokenizer

VOCABULARY = "word_bpe_49k.json"
WORD_END = "</w>"
# Stands for the end of a piece inside the merge engine; no vocabulary entry holds it.
END = "\x01"
# Bytes tokenised at once, so that a very long text needs little memory.
BLOCK = 1 << 20
SPACE, LETTER, NUMBER, OTHER, UNASSIGNED = range(5)
# Unicode white space.
SPACES = [*range(9, 14), 32, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]
# Endings that form a piece with the apostrophe before them.
CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")


def vocabulary_path(folder: str | None = None) -> str:
    """The vocabulary file in ``folder`` (default: the folder TOKENIZER_DIR names)."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY)


def byte_characters() -> list[str]:
    """The printable character that byte-level vocabularies write for each byte.

    Visible Latin-1 characters stand for themselves; the other bytes take the
    characters from 256 on, in order.
    """
    spare = iter(range(256, 512))
    return [chr(b) if 33 <= b <= 126 or b >= 161 and b != 173 else chr(next(spare)) for b in range(256)]


def character_kinds() -> np.ndarray:
    """Kind of every code point: white space, letter, number, other or not assigned."""
    named = {"L": LETTER, "N": NUMBER}
    kinds = np.array([UNASSIGNED if (name := category(chr(c))) == "Cn" else named.get(name[0], OTHER)
                      for c in range(0x110000)], dtype=np.uint8)
    kinds[SPACES] = SPACE
    return kinds


class WordTokenizer:
    """Gives exactly the ids of the vocabulary's own tokenizer.

    The text is cut into pieces (letters, single digits, other characters,
    contractions) with array operations.  A merge engine for bytes then gives
    the ids: the end of a piece is one more byte, and its merge comes first.
    Parts with special tokens, the reserved character or characters newer than
    this Python go to the tokenizer itself.
    """

    def __init__(self, path: str) -> None:
        self.own = Tokenizer.from_file(path)
        self.kinds = character_kinds()
        byte_of = {char: byte for byte, char in enumerate(byte_characters())}
        ranks = {}
        for token, number in self.own.get_vocab(with_added_tokens=False).items():
            body, end = (token[:-len(WORD_END)], END) if token.endswith(WORD_END) else (token, "")
            if all(c in byte_of for c in body):
                ranks[bytes(byte_of[c] for c in body) + end.encode()] = number
        self.engine = tiktoken.Encoding("words", pat_str=f"[^{END}]+{END}", mergeable_ranks=ranks,
                                        special_tokens={})

    def encode(self, text: bytes) -> np.ndarray:
        """Ids of a UTF-8 text, special tokens not added."""
        parts = [self._block(block.decode("utf-8", "replace")) for block in blocks(text)]
        return parts[0] if len(parts) == 1 else np.concatenate([np.empty(0, "<u4"), *parts])

    def _block(self, text: str) -> np.ndarray:
        lowered = normalize("NFC", text).replace("Σ", "σ").lower()
        points = np.frombuffer(lowered.encode("utf-32-le", "replace"), dtype="<u4")
        kinds = self.kinds[points]
        if END in text or "<|" in text or (kinds == UNASSIGNED).any():
            return np.array(self.own.encode(text, add_special_tokens=False).ids, dtype="<u4")
        return np.array(self.engine.encode_ordinary(pieces(lowered, points, kinds)), dtype="<u4")


def pieces(text: str, points: np.ndarray, kinds: np.ndarray) -> str:
    """``text`` without white space, each piece followed by ``END``."""
    last = kinds == NUMBER
    last[:-1] |= kinds[:-1] != kinds[1:]
    last[-1:] = True
    if "'" in text:
        starts = np.flatnonzero(points == ord("'"))
        for at in starts[(starts == 0) | (kinds[starts - 1] != OTHER)].tolist():
            ending = next((e for e in CONTRACTIONS if text.startswith(e, at + 1)), None)
            if ending:
                last[at:at + len(ending)] = False
                last[at + len(ending)] = True
    last &= kinds != SPACE
    width = (kinds != SPACE).astype(np.int64) + last
    out = np.repeat(points, width)
    out[np.cumsum(width)[last] - 1] = ord(END)
    return out.tobytes().decode("utf-32-le")


def blocks(text: bytes, size: int = BLOCK) -> Iterator[bytes]:
    """``text`` in parts of about ``size`` bytes that end at a space or line feed."""
    start = 0
    while len(text) - start > size:
        cut = min((c for c in (text.find(b" ", start + size), text.find(b"\n", start + size)) if c >= 0),
                  default=len(text))
        yield text[start:cut]
        start = cut
    yield text[start:]
