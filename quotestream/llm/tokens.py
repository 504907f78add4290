"""Whole text columns to token ids with a public tokenizer file."""

import os
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from quotestream.llm.text import slices

#: Pieces whose ids a worker remembers. Common ones come early; whatever comes
#: later is rare, and is encoded anew for each slice of text.
REMEMBERED_PIECES = 400_000
#: Bytes of text whose pieces are handled at once: the more, the fewer rare
#: pieces are encoded again.
SLICE_BYTES = 1 << 22
_SPACED = re.compile(r"^(?!\n\S)\s|\s\Z")
_CUT = re.compile(r"(?<=\S)(?=[ \n]\S)")


def tokenizer_file(name: str = "byte_bpe_50k.json") -> str:
    """The file ``name`` in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


class PieceEncoder:
    """Encodes texts exactly as the tokenizer file does, but each distinct
    piece only once.

    A byte-level tokenizer never joins a single space or line end to the word
    before it, so a text may be cut before each that stands between two other
    characters. The ids of the pieces, one after the other, are the text's.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self._tokenizer = Tokenizer.from_file(path)
        vocabulary = self._tokenizer.get_vocab()
        #: In a byte-level vocabulary, one character stands for one byte.
        self._bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._bytes[list(vocabulary.values())] = [len(t) for t in vocabulary]
        self._number: dict[str | tuple[str], int] = {}
        self._ids = np.zeros(1 << 20, np.uint32)
        self._ends = np.zeros(1, np.int64)

    def _store(self, pieces: list, ids: np.ndarray, ends: np.ndarray) -> None:
        self._number.update(zip(pieces, range(len(self._ends) - 1, len(self._ends) - 1 + len(pieces))))
        used = self._ends[-1]
        while used + len(ids) > len(self._ids):
            self._ids = np.concatenate([self._ids, np.zeros_like(self._ids)])
        self._ids[used:used + len(ids)] = ids
        self._ends = np.concatenate([self._ends, used + ends])

    def _learn(self, new: set[str | tuple[str]]) -> None:
        """Encode unknown pieces. Plain ones go through the tokenizer in long
        runs; the bytes that each id stands for then tell
        where a piece ends."""
        exact = [p for p in new if type(p) is tuple]
        if exact:
            found = [e.ids for e in self._tokenizer.encode_batch_fast([p[0] for p in exact], add_special_tokens=False)]
            self._store(exact, np.array([i for x in found for i in x], np.uint32), np.cumsum([len(x) for x in found]))
        plain, ids, ends, before = [p for p in new if type(p) is str], [], [], 0
        for i in range(0, len(plain), 256):
            run = [p if p[0] == "\n" else " " + p for p in plain[i:i + 256]]
            found = np.array(self._tokenizer.encode_batch_fast(["".join(run)], add_special_tokens=False)[0].ids, np.uint32)
            sizes = np.fromiter(map(len, map(str.encode, run)), np.int64)
            ids.append(found)
            ends.append(before + 1 + np.searchsorted(np.cumsum(self._bytes[found]), np.cumsum(sizes)))
            before += len(found)
        if plain:
            self._store(plain, np.concatenate(ids), np.concatenate(ends))

    @staticmethod
    def _cut(text: str) -> list[str | tuple[str]]:
        """Pieces of a text in which white space may stand side by side."""
        first, *rest = _CUT.split(text)
        last = [(rest.pop(),)] if rest and rest[-1][-1].isspace() else []
        return [(first,), *(p.removeprefix(" ") for p in rest), *last]

    def _slice(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """A string stands for itself after a space, or as it is if it begins
        with a line end; a tuple stands for exactly its text. Arrow finds the
        distinct pieces, so that each is looked up once for all its places."""
        known, used = len(self._number), len(self._ends)
        parts = pc.split_pattern(pc.replace_substring(texts, "\n", " \n"), " ")
        pieces, ends = parts.flatten(), parts.offsets.to_numpy().astype(np.int64)
        later = np.ones(len(pieces), bool)
        later[ends[:-1]] = False
        coded = pieces.filter(pa.array(later)).dictionary_encode()
        distinct = coded.dictionary.to_numpy(zero_copy_only=False).tolist()
        code = np.empty(len(pieces), np.int64)
        code[later], code[ends[:-1]] = coded.indices.to_numpy(), len(distinct) + np.arange(len(texts))
        distinct += [(p,) for p in pieces.take(pa.array(ends[:-1])).to_pylist()]
        number = np.array([*map(self._number.get, distinct, repeat(-1))], np.int64)
        unknown, cut = np.flatnonzero(number < 0), {}
        new = {distinct[i] for i in unknown.tolist()}
        spaced = {p for p in new if _SPACED.search(p if type(p) is str else p[0]) or not p}
        if spaced:
            odd = np.zeros(len(distinct), bool)
            odd[[i for i in unknown.tolist() if distinct[i] in spaced]] = True
            rows = np.unique(np.searchsorted(ends, np.flatnonzero(odd[code]), "right") - 1)
            cut = {i: self._cut(texts[i].as_py()) for i in rows.tolist()}
            new = (new - spaced).union(*cut.values()).difference(self._number)
        self._learn(new)
        number[unknown] = [self._number.get(distinct[i], -1) for i in unknown.tolist()]
        at = number[code]
        if cut:
            runs, done, counts = [], 0, np.diff(ends)
            for i, own in cut.items():
                runs += [at[done:ends[i]], np.fromiter(map(self._number.__getitem__, own), np.int64, len(own))]
                done, counts[i] = ends[i + 1], len(own)
            at, ends = np.concatenate([*runs, at[done:]]), np.concatenate([[0], np.cumsum(counts)])
        starts, sizes = self._ends[at], self._ends[at + 1] - self._ends[at]
        stops = np.cumsum(sizes)
        ids = self._ids[np.repeat(starts - stops + sizes, sizes) + np.arange(stops[-1] if len(stops) else 0)]
        if len(self._number) > REMEMBERED_PIECES:
            for piece in [*islice(reversed(self._number), len(self._number) - known)]:
                del self._number[piece]
            self._ends = self._ends[:used]
        return ids, np.concatenate([[0], stops])[ends]

    def encode(self, texts: pa.Array | list[str | None]) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield (position of the first text, ids, offsets) for runs of texts
        of bounded size; null is an empty text."""
        texts = pc.fill_null(pa.array(texts, pa.large_string()) if isinstance(texts, list) else texts.cast(pa.large_string()), "")
        for begin, some in slices(texts, SLICE_BYTES):
            yield begin, *self._slice(some)


@lru_cache(1)
def encoder(path: str) -> PieceEncoder:
    """This worker's encoder, with the pieces it remembers from earlier tasks."""
    return PieceEncoder(path)
