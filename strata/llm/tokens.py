"""Turning texts into token ids inside tasks."""

from __future__ import annotations

import functools
import os
import re
import string
from array import array
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Characters of the words that a worker remembers before it starts afresh, each taking some 30 bytes:
#: of words that came again, and of those met once so far.
REMEMBERED_CHARS, REMEMBERED_ONCE_CHARS = 3_000_000, 2_000_000
#: Words encoded at a time, and characters of text taken together.
WORDS_AT_ONCE, CHARS_AT_ONCE = 10_000, 1_500_000
#: White space other than blanks and line ends.
_RARE_SPACE = re.compile("[\t\v\f\r\x1c-\x1f\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]")
#: A byte-level BPE writes each byte as one letter: printable ones stand for themselves, the others follow from 256 on.
_BYTE_LETTERS = {b: 256 + i for i, b in enumerate(b for b in range(256) if not (33 <= b < 127 or 161 <= b < 173 or b > 173))}


def _has_wide_space(text: str) -> bool:
    """Whether some white space may be more than lone blanks and one or two line
    ends, so that its ids depend on what surrounds it."""
    wide = "  " in text or " \n" in text or "\n " in text or "\n\n\n" in text or text.endswith("\n\n")
    return wide or _RARE_SPACE.search(text) is not None


def _strings(found: pa.StringArray) -> list[str]:
    return found.to_numpy(zero_copy_only=False).tolist()


def _copied(row: np.ndarray, ends: np.ndarray, place: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The runs of ``row`` at each place, one after another, and where they begin
    and end.  Run ``i`` lies between ``ends[i]`` and ``ends[i + 1]``."""
    size = np.diff(ends)[place]
    found = np.concatenate(([0], np.cumsum(size)))
    return row[np.repeat(ends[place] - found[:-1], size) + np.arange(found[-1])], found


def default_tokenizer() -> str:
    """The byte-level BPE file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


class TokenEncoder:
    """Encodes whole texts with a byte-level BPE of the tokenizers library.

    Such a BPE never merges across a lone blank or line end, so each word is
    encoded once, with the blank or line end before it, and remembered.  A text
    with wider white space or a special token is encoded as a whole.  Either
    way the ids are those of the whole text.
    """

    def __init__(self, spec: str) -> None:
        from tokenizers import Tokenizer
        from tokenizers.pre_tokenizers import ByteLevel

        self._tokenizer = Tokenizer.from_str(spec)
        special = [re.escape(t.content) for t in self._tokenizer.get_added_tokens_decoder().values()]
        self._has_special = re.compile("|".join(special) or "(?!)").search
        self._forget()
        self._once, self._once_chars = {}, 0
        self._merge = self._tokenizer.model.tokenize
        # Whether letters, with the blank before them, and the marks after them are merged apart from all else.
        before = self._tokenizer.pre_tokenizer
        self._letters_apart = self._tokenizer.normalizer is None and isinstance(before, ByteLevel) and before.use_regex and not before.add_prefix_space
        # A byte-level token is written with one letter for each of its bytes.
        self._lengths = np.zeros(self._tokenizer.get_vocab_size(), dtype=np.int64)
        for token, i in self._tokenizer.get_vocab().items():
            self._lengths[i] = len(token)

    def _forget(self) -> None:
        self._known = {"": self._ids([" "])[0].tobytes()}  # a blank that ends a text
        self._known_chars = 0

    def __call__(self, texts: Iterable[str]) -> Iterator[np.ndarray]:
        """Ids of each text as unsigned 32-bit numbers, without special tokens.

        Texts are taken some megabytes at a time, as new words cost least
        when many are encoded together."""
        held, size = [], 0
        for text in texts:
            held.append(text)
            size += len(text)
            if size >= CHARS_AT_ONCE:
                yield from self._encode(held)
                held, size = [], 0
        yield from self._encode(held)

    def _encode(self, texts: list[str]) -> Iterator[np.ndarray]:
        # The first word follows a line end too, whose id is dropped below.
        plain = [not (_has_wide_space("\n" + t) or self._has_special(t)) for t in texts]
        lines = pa.array([("\n" + t.replace("\n", " \n")) for t, p in zip(texts, plain) if p], pa.string())
        split = pc.split_pattern(lines, " ")
        words = split.flatten().dictionary_encode()
        row, ends = self._spell(words.dictionary)
        row, ends = _copied(row, ends, words.indices.to_numpy())
        cuts = ends[split.offsets.to_numpy()].tolist()
        spelt = (row[a + 1 : b] for a, b in zip(cuts, cuts[1:]))
        whole = iter(self._ids([t for t, p in zip(texts, plain) if not p]))
        return (next(spelt if p else whole) for p in plain)

    def _ids(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(c.ids, dtype="<u4") for c in self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _spell(self, words: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of distinct words in a row, and where each word's begin and end.

        Marks after a letter or digit are merged apart from it, so a word is
        looked up without those that close it."""
        stems = pc.ascii_rtrim(words, characters=string.punctuation if self._letters_apart else "")
        stems = pc.if_else(pc.utf8_is_alnum(pc.utf8_slice_codeunits(stems, -1)), stems, words)
        cut = pc.subtract(pc.binary_length(words), pc.binary_length(stems)).to_numpy()
        closed = np.flatnonzero(cut)
        closing = pa.array([w[-n:] for w, n in zip(_strings(words.take(pa.array(closed))), cut[closed].tolist())], pa.string()).dictionary_encode()
        stems = stems.dictionary_encode()
        parts = self._words(_strings(stems.dictionary))
        # Each word is a stem and its marks; the last part is empty, for words without marks.
        place = np.full((len(words), 2), len(parts) + len(closing.dictionary))
        place[:, 0] = stems.indices.to_numpy()
        place[closed, 1] = len(parts) + closing.indices.to_numpy()
        parts += [*map(self._merged, _strings(closing.dictionary)), b""]
        ends = np.cumsum([0, *map(len, parts)]) // 4
        row, ends = _copied(np.frombuffer(b"".join(parts), dtype="<u4"), ends, place.ravel())
        return row, ends[::2]

    def _words(self, words: list[str]) -> list[bytes]:
        """Ids of distinct words.  Those met for the first time are remembered
        apart, as most of them never come again."""
        found = list(map(self._known.get, words))
        others = []
        for i in [i for i, ids in enumerate(found) if ids is None]:
            word = words[i]
            if ids := self._once.pop(word, None):
                self._known[word] = found[i] = ids
                self._known_chars += len(word)
                self._once_chars -= len(word)
                continue
            self._once_chars += len(word)
            if self._letters_apart and word.isalpha():
                self._once[word] = found[i] = self._merged(" " + word)
            else:
                others.append(i)
        for i, ids in zip(others, self._together([words[i] for i in others])):
            self._once[words[i]] = found[i] = ids
        if self._known_chars > REMEMBERED_CHARS:
            self._forget()
        if self._once_chars > REMEMBERED_ONCE_CHARS:
            self._once, self._once_chars = {}, 0
        return found

    def _merged(self, piece: str) -> bytes:
        """Ids of letters with the blank before them, or of marks."""
        if piece.isascii():
            piece = piece.replace(" ", "\u0120")
        else:
            piece = piece.encode().decode("latin-1").translate(_BYTE_LETTERS)
        return array("I", [token.id for token in self._merge(piece)]).tobytes()

    def _together(self, words: list[str]) -> list[bytes]:
        """Ids of words encoded many in a row; the bytes that each token spells
        tell where a word's ids end."""
        found = []
        for at in range(0, len(words), WORDS_AT_ONCE):
            part = words[at : at + WORDS_AT_ONCE]
            spelt = [w if w[0] == "\n" else " " + w for w in part]
            (ids,) = self._ids(["".join(spelt)])
            word_ends = np.cumsum([len(w.encode()) for w in spelt])
            ends = (np.searchsorted(np.cumsum(self._lengths[ids]), word_ends) + 1).tolist()
            raw = ids.tobytes()
            found += [raw[4 * a : 4 * b] for a, b in zip([0, *ends], ends)]
        return found

    def sentence_ends(self) -> np.ndarray:
        """For each id, whether its token ends a sentence or a line."""
        size = self._tokenizer.get_vocab_size(with_added_tokens=True)
        return np.array([self._tokenizer.decode([i]).rstrip(" ").endswith((".", "!", "?", "\n")) for i in range(size)])


@functools.lru_cache(maxsize=2)
def encoder(spec: str) -> TokenEncoder:
    """One encoder per worker, kept between tasks."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return TokenEncoder(spec)


def tokenizer_spec(path: str | None = None) -> str:
    """A tokenizer file's text, read where the job starts and sent with its tasks."""
    with open(path or default_tokenizer(), encoding="utf-8") as file:
        return file.read()
