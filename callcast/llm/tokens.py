"""Token ids of whole texts, encoding each distinct piece of text once per worker.

Public byte-pair tokenizers first split a text where a word meets white space or punctuation
and never merge across such a place. A text is therefore cut before white space that follows
another character, and before ASCII punctuation (other than an apostrophe) that follows an
ASCII letter. The distinct pieces are encoded and remembered by 64-bit hashes in compact arrays,
and the ids are put together in numpy. Texts with other kinds of white space, or with strings that may be special tokens,
are encoded whole. The ids are the same as from encoding every text in one go.
"""

from __future__ import annotations

import os
import re
from array import array
from functools import lru_cache

import numpy as np
import pyarrow as pa

from callcast.llm.textbytes import SPACE, look, prefix_sums, span_hashes

_KINDS = SPACE.astype(np.uint8)
_KINDS[[*range(0x41, 0x5B), *range(0x61, 0x7B)]] = 2
_KINDS[[x for x in range(0x21, 0x7F) if not chr(x).isalnum() and chr(x) != "'"]] = 4
_KINDS[[0x1C, 0x1D, 0x1E, 0x1F, 0xC2, 0xE1, 0xE2, 0xE3]] = 8
_KINDS[ord("<")] = 12
"""1: white space; 2: letters; 4: punctuation; 8: bytes that may begin what ``_WHOLE`` finds."""

_WHOLE = re.compile(rb"[\x1c-\x1f]|\xc2[\x85\xa0]|\xe1\x9a\x80|\xe2\x80[\x80-\x8a\xa8\xa9\xaf]|\xe2\x81\x9f|\xe3\x80\x80|<\|")
"""Characters that other definitions of white space include, and the opening of a special token."""


_PRINTED = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_HIDDEN = [x for x in range(256) if x not in _PRINTED]
_BYTES = {x: chr(256 + i) for i, x in enumerate(_HIDDEN)}
"""Byte-level vocabularies write bytes that have no visible Latin-1 character from U+0100 up."""


class Encoder:
    """Encodes blocks of texts with a tokenizer file of the ``tokenizers`` library."""

    def __init__(self, path: str, *, plain_specials: bool = False, remembered: int = 700_000):
        """``plain_specials`` reads special tokens' strings in a text as ordinary text."""
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = plain_specials
        self.remembered = remembered
        self.top = max(self.tokenizer.get_vocab().values())
        self.line_break = (self._ids("\n") or [0])[0]
        self.model = self.tokenizer.model
        self.folds = self._ids("A") == self._ids("a")
        self.drops_space = self._ids(" a") == self._ids("a")
        self.direct = all(self._word(w.encode()) == self._ids(w) for w in ("a", " a", " Straße", " Électricité", "Unbreakable"))
        self._forget()

    def _ids(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def _word(self, piece: bytes) -> list[int] | None:
        """Ids of a Latin word, after one blank or none, straight from the merges; None for anything else."""
        text = piece.decode()
        word = text.removeprefix(" ")
        if not word.isalpha():
            return None
        if self.folds:
            word = word.lower()
        if not word.isascii():
            if max(word) >= "\u0250":
                return None
            word = word.encode().decode("latin-1").translate(_BYTES)
        if text[0] == " " and not self.drops_space:
            word = _BYTES[0x20] + word
        return [token.id for token in self.model.tokenize(word)]

    def _forget(self) -> None:
        self.known, self.slots = np.zeros(0, np.uint64), np.zeros(0, np.int32)
        self.ids, self.starts = array("I"), array("q", [0])

    def __call__(self, data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts of a block, one after another, and each text's offset in them."""
        if not len(data):
            return np.zeros(0, np.uint32), np.zeros(len(bounds), np.int64)
        cut = np.zeros(len(data), bool)
        kinds = look(_KINDS, data)
        space = kinds == 1
        cut[1:] = (space[1:] & ~space[:-1]) | ((kinds[1:] & 4 > 0) & (kinds[:-1] == 2))
        for text in np.unique(np.searchsorted(bounds, np.flatnonzero(kinds & 8), "right") - 1):
            if _WHOLE.search(data[bounds[text] : bounds[text + 1]].tobytes()):
                cut[bounds[text] : bounds[text + 1]] = False
        cut[bounds[:-1][np.diff(bounds) > 0]] = True
        starts = np.flatnonzero(cut)
        offsets = np.append(starts, len(data)).astype(np.int32)
        pieces = pa.Array.from_buffers(pa.binary(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(data)]).dictionary_encode()
        if len(self.known) > self.remembered or len(self.ids) > 16 * self.remembered:
            self._forget()
        slots = self._encode(pieces.dictionary)[pieces.indices.to_numpy()]
        begins = np.frombuffer(self.starts, np.int64)
        first = begins[slots]
        lengths = begins[slots + 1] - first
        ends = np.cumsum(lengths)
        ids = np.frombuffer(self.ids, np.uint32)
        take = np.repeat((first - (ends - lengths)).astype(np.int32), lengths)
        take += np.arange(ends[-1], dtype=np.int32)
        ids = ids.take(take)
        del begins
        return ids, np.append(0, ends)[np.searchsorted(starts, bounds)]

    def _encode(self, pieces: pa.BinaryArray) -> np.ndarray:
        """Where the ids of each piece stand, in ``starts``; new pieces are encoded and those up to 64 bytes remembered."""
        bounds = np.frombuffer(pieces.buffers()[1], np.int32)[pieces.offset : pieces.offset + len(pieces) + 1].astype(np.int64)
        hashes = span_hashes(prefix_sums(np.frombuffer(pieces.buffers()[2], np.uint8)), bounds[:-1], bounds[1:])
        order = np.argsort(hashes)
        at = np.searchsorted(self.known, hashes[order])
        held = np.append(self.known, np.uint64(0))[at] == hashes[order]
        held &= at < len(self.known)
        slots = np.full(len(pieces), -1, np.int64)
        slots[order[held]] = self.slots[at[held]]
        new = order[~held]
        found = pieces.take(pa.array(new)).to_pylist()
        rest = []
        for i, piece in zip(new.tolist(), found, strict=True):
            ids = self._word(piece) if self.direct and len(piece) <= 64 else None
            if ids is None:
                rest.append((i, piece.decode()))
            else:
                slots[i] = self._keep(ids)
        for first in range(0, len(rest), 20_000):
            part = rest[first : first + 20_000]
            for (i, _), encoded in zip(part, self.tokenizer.encode_batch_fast([text for _, text in part], add_special_tokens=False), strict=True):
                slots[i] = self._keep(encoded.ids)
        short = np.diff(bounds)[new] <= 64
        places = at[~held][short]
        self.known = np.insert(self.known, places, hashes[new[short]])
        self.slots = np.insert(self.slots, places, slots[new[short]].astype(np.int32))
        return slots

    def _keep(self, ids: list[int]) -> int:
        self.ids.extend(ids)
        self.starts.append(len(self.ids))
        return len(self.starts) - 2


@lru_cache(maxsize=2)
def encoder(path: str, plain_specials: bool = False) -> Encoder:
    """The worker's encoder for a file. Its tasks share it, with the pieces that it remembers."""
    return Encoder(path, plain_specials=plain_specials)
