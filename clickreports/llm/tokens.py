"""Subword ids of whole texts from public tokenizer files.

A tokenizer file of the ``tokenizers`` library splits a text at white space
before it looks for subwords, so the ids of a text are the ids of its pieces in
order.  Corpora repeat their words, so each worker process keeps the ids of
the pieces it has met and only encodes new ones.  The result equals encoding
the text as a whole.
"""

from __future__ import annotations

import os
import re
import string
from array import array

import tiktoken
from tokenizers import Tokenizer

#: White space as the tokenizer files' own patterns see it.
_SPACE = "\t-\r \x85\xa0  -     　"
#: A word with the one space before it, or a run of white space.
_SPACED_PIECES = re.compile(f" ?[^{_SPACE}]+|[{_SPACE}]+(?![^{_SPACE}])|[{_SPACE}]")
_WORD_PIECES = re.compile(f"[^{_SPACE}]+")

#: Pieces kept per worker process: the first ones, which hold the frequent words.
CACHED_PIECES = 400_000

#: Longer pieces, such as long runs of white space, are left to the ``tokenizers`` library.
MERGED_CHARACTERS = 1000
#: Ids are stored in 16 bits.
MOST_IDS = 1 << 16

#: How byte-level files cut a text before they merge bytes.
_CUTS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Stands for the end of a word where a file's merges tell word ends apart.
_WORD_END = "\0"

_encoders: dict[tuple[str, bool], "PieceEncoder"] = {}


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file in ``folder``, by default ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def _byte_of_character() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for:
    printable bytes for themselves, the others in order from U+0100 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [byte for byte in range(256) if byte not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


def _merger(vocabulary: dict[str, int], cuts: str) -> tiktoken.Encoding:
    """Fast byte-pair merging by a vocabulary whose ids follow its merges."""
    byte_of = _byte_of_character()
    ranks: dict[bytes, int] = {}
    for token, number in vocabulary.items():
        if token.startswith("<|"):
            continue
        body = token.removesuffix("</w>")
        end = _WORD_END.encode() if body != token else b""
        ranks[bytes(byte_of[c] for c in body) + end] = number
    return tiktoken.Encoding("merger", pat_str=cuts, mergeable_ranks=ranks, special_tokens={})


class PieceEncoder(dict):
    """Ids of text pieces as little-endian 32-bit numbers.

    ``keeps_spaces`` tells whether the tokenizer encodes white space (byte-level
    files) or drops it and lower-cases the text (files with word ends).
    The strings of special tokens in a text become those tokens, as in the library.
    """

    def __init__(self, path: str, keeps_spaces: bool) -> None:
        self.tokenizer = Tokenizer.from_file(path)
        self.special = {t.content: array("I", [i]).tobytes() for i, t in self.tokenizer.get_added_tokens_decoder().items()}
        self.at_special = re.compile("|".join(map(re.escape, self.special)) or r"(?!)")
        self.keeps_spaces = keeps_spaces
        self.find = (_SPACED_PIECES if keeps_spaces else _WORD_PIECES).findall
        cuts = _CUTS if keeps_spaces else "(?s).+"
        self.merge = _merger(self.tokenizer.get_vocab(), cuts).encode_ordinary

    def __missing__(self, piece: str) -> bytes:
        # A letter or digit before trailing punctuation always ends a piece.
        head = piece.rstrip(string.punctuation)
        if head and len(head) < len(piece) and head[-1].isalnum():
            ids = self[head] + self[piece[len(head) :]]
        elif len(piece) > MERGED_CHARACTERS:
            ids = array("I", self.tokenizer.encode(piece, add_special_tokens=False).ids).tobytes()
        elif self.keeps_spaces:
            ids = array("I", self.merge(piece)).tobytes()
        elif piece.isalpha() and _is_plain(piece):
            ids = array("I", self.merge(piece.lower() + _WORD_END)).tobytes()
        else:
            encoded = self.tokenizer.encode(piece, add_special_tokens=False)
            ids = array("I", encoded.ids).tobytes()
        if len(self) < CACHED_PIECES and len(piece) <= 100:
            self[piece] = ids
        return ids

    def encode(self, text: str) -> bytes:
        """The ids of one whole text."""
        if not any(name in text for name in self.special):
            return self._encode_plain(text)
        ids, end = [], 0
        for found in self.at_special.finditer(text):
            ids += [self._encode_plain(text[end : found.start()]), self.special[found[0]]]
            end = found.end()
        return b"".join([*ids, self._encode_plain(text[end:])])

    def _encode_plain(self, text: str) -> bytes:
        if not self.keeps_spaces and _is_plain(text):
            text = text.lower()
        return b"".join(map(self.__getitem__, self.find(text)))


def _is_plain(text: str) -> bool:
    """Whether lower-casing commutes with the tokenizer's own steps on a text."""
    try:
        text.encode("latin-1")
    except UnicodeEncodeError:
        return False
    return True


def piece_encoder(path: str, keeps_spaces: bool) -> PieceEncoder:
    """The worker process's encoder for a tokenizer file, made on first use."""
    key = (path, keeps_spaces)
    if key not in _encoders:
        _encoders[key] = PieceEncoder(path, keeps_spaces)
    return _encoders[key]


def check_short_ids(path: str) -> str:
    """``path`` again, if all ids of its tokenizer fit into 16 bits; an error otherwise."""
    ids = Tokenizer.from_file(path).get_vocab_size()
    if ids > MOST_IDS:
        raise ValueError(f"{path} has {ids} ids; only {MOST_IDS} can be stored")
    return path
