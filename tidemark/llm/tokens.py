"""Token ids of whole texts by a public tokenizer file, one library call per distinct word.

Byte-pair encodings split a text before they merge anything, and never join
characters on both sides of the point where white space begins. A text is
cut at such points, each distinct piece is encoded by the library once per
worker process, and the ids of a text are its pieces' ids in order. Texts
for which these cuts aren't certain to be harmless are encoded whole: those
with runs of white space, white space beyond ASCII, or special tokens.

A piece made only of Latin letters needs no normalising or splitting, so it
goes straight to the library's merge model; marks at its end are looked up
on their own.

For tokenizers that keep white space, texts are handled in groups, and a
group's distinct words are looked up once.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tidemark.llm.common import CACHED_WORDS

#: Marks that may end a word; a run of them never shares a token with the letter before it.
_MARKS = b"!\"#$%&()*+,-./:;<=>?@[\\]^_`{|}~"
_ASCII_LETTERS = frozenset(b"abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ")

_UNSURE = re.compile(rb"<\||\xc2[\x85\xa0]|\xe1\x9a\x80|\xe2\x80[\x80-\x8a\xa8\xa9\xaf]|\xe2\x81\x9f|\xe3\x80\x80")
_RUNS = (b"  ", b" \n", b"\n ", b"\n\n")
_RARE_SPACES = (b"\t", b"\r", b"\x0b", b"\x0c")


#: Letters below 256, and bytes of texts whose words are looked up together.
_LATIN_WORD = re.compile("[A-Za-z\u00aa\u00b5\u00ba\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u00ff]+").fullmatch
_GROUP_BYTES = 4_000_000


def gather_runs(flat: np.ndarray, lengths: np.ndarray, which: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Runs that lie one after the other in ``flat``, put together in the order ``which``; also where each ends."""
    size = lengths[which]
    end = np.cumsum(size)
    shift = (np.cumsum(lengths) - lengths)[which] - (end - size)
    return flat[np.repeat(shift, size) + np.arange(size.sum())], end


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """A tokenizer file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class _ByteLetters(dict):
    """A table for ``str.translate``: the letters by which the library's models write the bytes of a character."""

    def __missing__(self, code: int) -> str:
        from tokenizers.pre_tokenizers import ByteLevel

        (written, _), = ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str(chr(code))
        self[code] = written
        return written


class Encoder(dict):
    """Piece of text to its ids as bytes of little-endian 16- or 32-bit integers."""

    def __init__(self, path: str, drops_space: bool):
        from tokenizers import Tokenizer

        super().__init__()
        self.library = Tokenizer.from_file(path)
        self.drops_space = drops_space
        self.code = "H" if self.library.get_vocab_size() <= 1 << 16 else "I"
        self.letters = _ByteLetters()
        self.marks: dict[bytes, bytes] = {}
        self.dtype = np.dtype("<u2" if self.library.get_vocab_size() <= 1 << 16 else "<u4")
        self.model = self.library.model
        self.space = "" if drops_space else self.letters[32]

    def whole(self, text: bytes) -> bytes:
        ids = self.library.encode(text.decode("utf-8", "replace"), add_special_tokens=False).ids
        return np.array(ids, self.dtype).tobytes()

    def __missing__(self, piece: bytes) -> bytes:
        if len(self) >= CACHED_WORDS:
            self.clear()
        value = self[piece] = self.piece(piece)
        return value

    def piece(self, piece: bytes) -> bytes:
        """Ids of a piece; it follows a space unless it begins with a line feed."""
        if piece[:1] == b"\n" and not self.drops_space:
            return self.after_letter(b"\n") + self.bare(piece[1:])
        stem = piece.rstrip(_MARKS)
        if len(stem) < len(piece) and stem and stem[-1] in _ASCII_LETTERS:
            return self[stem] + self.after_letter(piece[len(stem):])
        return self.bare(piece, b"" if self.drops_space else b" ")

    def bare(self, piece: bytes, before: bytes = b"") -> bytes:
        """Ids of ``before`` and a piece, taken as the beginning of a text."""
        stem = piece.rstrip(_MARKS)
        if stem.isalpha():  # ASCII letters, which stand for themselves
            letters = (stem.lower() if self.drops_space else stem).decode()
        else:
            word = stem.decode("utf-8", "replace")
            if not _LATIN_WORD(word) or len(stem) < len(piece) and stem[-1] not in _ASCII_LETTERS:
                return self.whole(before + piece)
            letters = (word.lower() if self.drops_space else word).translate(self.letters)
        if before:
            letters = self.space + letters
        ids = array(self.code, [t.id for t in self.model.tokenize(letters)]).tobytes()
        return ids + self.after_letter(piece[len(stem):]) if len(stem) < len(piece) else ids

    def after_letter(self, marks: bytes) -> bytes:
        """Ids of a run of marks that directly follows a letter."""
        if marks not in self.marks:
            if len(self.marks) >= CACHED_WORDS // 10:
                self.marks.clear()
            self.marks[marks] = self.whole(marks)
        return self.marks[marks]

    def spaced(self, texts: list[bytes]) -> list[np.ndarray]:
        """The ids of texts whose white space is single spaces and line feeds."""
        parts = [t.replace(b"\n", b" \n").partition(b" ") for t in texts]
        words = pc.split_pattern(pa.array([rest if space else None for _, space, rest in parts], pa.large_binary()), " ")
        found = words.flatten().dictionary_encode()
        _, offsets, data = found.dictionary.buffers()
        at, held = np.frombuffer(offsets, np.int64)[:len(found.dictionary) + 1].tolist(), data.to_pybytes() if data else b""
        runs = [self[held[a:b]] for a, b in zip(at, at[1:])]
        ids, ends = gather_runs(np.frombuffer(b"".join(runs), self.dtype),
                                np.array([len(r) for r in runs], np.int64) // self.dtype.itemsize, found.indices.to_numpy())
        last = np.cumsum(pc.list_value_length(words).fill_null(0).to_numpy(zero_copy_only=False))
        cuts = np.append(0, ends)[np.append(0, last)]
        return [np.append(np.frombuffer(self.bare(first), self.dtype), ids[a:b])
                for (first, _, _), a, b in zip(parts, cuts, cuts[1:], strict=False)]

    def many(self, texts: list[bytes]) -> list[np.ndarray]:
        """The ids of whole texts, without special tokens."""
        odd = [bool(_UNSURE.search(t)) or not self.drops_space and any(x in t for x in _RUNS + _RARE_SPACES) for t in texts]
        plain = [t for t, o in zip(texts, odd, strict=True) if not o]
        if self.drops_space:
            ids = iter([np.frombuffer(b"".join(map(self.__getitem__, t.split())), self.dtype) for t in plain])
        else:
            ids = iter(self.spaced(plain))
        return [np.frombuffer(self.whole(t), self.dtype) if o else next(ids) for t, o in zip(texts, odd, strict=True)]

    def ids(self, text: bytes) -> np.ndarray:
        """The ids of a whole text, without special tokens."""
        return self.many([text])[0]

    def rows(self, rows: Iterable[tuple[int | None, bytes]]) -> Iterator[tuple[int | None, np.ndarray]]:
        """(id, ids of the text) for every (id, text), encoded in groups of bounded size."""
        group: list[tuple[int | None, bytes]] = []
        size = 0
        for row in rows:
            group.append(row)
            size += len(row[1])
            if size >= _GROUP_BYTES:
                yield from zip([r[0] for r in group], self.many([r[1] for r in group]), strict=True)
                group, size = [], 0
        yield from zip([r[0] for r in group], self.many([r[1] for r in group]), strict=True)


_ENCODERS: dict[tuple[str, bool], Encoder] = {}


def encoder(path: str, drops_space: bool) -> Encoder:
    """This worker process's encoder for a file; loading it takes a second.

    ``drops_space`` says that the tokenizer ignores white space but for
    ending words at it.
    """
    key = (path, drops_space)
    if key not in _ENCODERS:
        _ENCODERS[key] = Encoder(path, drops_space)
    return _ENCODERS[key]
