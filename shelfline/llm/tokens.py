"""Token ids of whole texts, with a memory for words that recur.

Running a byte-pair encoder over every word of a corpus repeats the same work:
most words have been seen before. A tokenizer that drops white space and never
joins text across it gives the same ids for a text as for its words one by one,
so each distinct word is encoded once and looked up afterwards. Tokenizers that
do look across white space are applied to the whole text.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator
from unicodedata import is_normalized

os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")

import numpy as np
from tokenizers import Tokenizer

#: Words remembered in a task; all are forgotten together when there are more.
REMEMBERED_WORDS = 400_000

#: Stands between words that are encoded in one call; it has an id of its own.
_BETWEEN = "\x01"
_MARKS = b".,;:!?*#$%&|)"

#: Texts that tell whether a tokenizer treats words apart, marks at the end of a
#: word apart from it, and A to Z like a to z.
_PLAIN_PROBES = ("the", "unbelievably", "straße", "éléphants", "señoritas", "ж", "日本")
_PROBES = ("It's A tEst, 12 of\n\tThe  END*** ", " x|", "Don'T!! STOP, 'll 7% me")


class WordwiseEncoder:
    """Encodes texts to little-endian unsigned 32-bit ids, without special tokens added."""

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        self.words: dict[bytes, bytes] = {}
        self.stems: dict[bytes, bytes] = {b"": b""}
        self.between = np.frombuffer(self._encode([_BETWEEN])[0], "<u4")
        whole = self._encode(list(_PROBES))
        self.any_case = whole == self._encode([p.lower() for p in _PROBES])
        parts = [[x for w in p.split() for x in self._stem_and_marks(w.encode())] for p in _PROBES]
        apart = [b"".join(self._encode([x.decode() for x in p])) for p in parts]
        self.by_word = whole == apart and len(self.between) == 1
        self.letters = _byte_letters()
        self.id_bytes = [i.to_bytes(4, "little") for i in range(self.tokenizer.get_vocab_size())]
        self.direct = self._encode(list(_PLAIN_PROBES)) == [self._letters_only(p.encode()) for p in _PLAIN_PROBES]

    def _encode(self, texts: list[str]) -> list[bytes]:
        found = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(e.ids, "<u4").tobytes() for e in found]

    @staticmethod
    def _stem_and_marks(word: bytes) -> tuple[bytes, bytes]:
        """A word without the marks after its last letter, and the marks."""
        stem = word.rstrip(_MARKS)
        if not stem or stem[-1:].isalnum() or (stem[-1] > 127 and stem.decode()[-1].isalpha()):
            return stem, word[len(stem) :]
        return word, b""  # other marks before them belong to the same run

    def _encode_apart(self, parts: list[bytes]) -> list[bytes]:
        """Ids of each part; all go through the tokenizer as one text."""
        joined = f" {_BETWEEN} ".join([p.decode() for p in parts])
        raw = self._encode([joined])[0]
        ids = np.frombuffer(raw, "<u4")
        ends = np.flatnonzero(ids == self.between[0])
        if len(ends) != len(parts) - 1:  # a part holds the separator itself
            return self._encode([p.decode() for p in parts])
        ends = [*(4 * ends).tolist(), len(raw)]
        return [raw[a:b] for a, b in zip([0, *(e + 4 for e in ends)], ends)]

    def _letters_only(self, word: bytes) -> bytes | None:
        """Ids of a word of lower-case letters, straight from the vocabulary; null for others.

        Such a word is not changed or split before it gets there.
        """
        text = word.decode()
        if not word.isalpha():
            if not text.isalpha() or text != text.lower() or not is_normalized("NFC", text):
                return None
            text = word.decode("latin-1").translate(self.letters)
        return b"".join([self.id_bytes[t.id] for t in self.model.tokenize(text)])

    def _learn(self, words: list[bytes]) -> dict[bytes, bytes]:
        stems = self.stems
        split = [self._stem_and_marks(w) for w in words]
        if new := list({x for pair in split for x in pair if x not in stems}):
            if self.direct:
                stems.update((x, ids) for x in new if (ids := self._letters_only(x)) is not None)
                new = [x for x in new if x not in stems]
            if new:
                stems.update(zip(new, self._encode_apart(new)))
        found = {w: stems[a] + stems[b] for w, (a, b) in zip(words, split)}
        self.words.update(found)
        return found

    def encode(self, texts: Iterable[str | None]) -> Iterator[bytes]:
        """The ids of each text in turn; null counts as an empty text."""
        for text in texts:
            if not text:
                yield b""
                continue
            raw = text.encode()
            # A special token such as <|end|> is found in its exact spelling only.
            if not self.by_word or b"<|" in raw:
                yield self._encode([text])[0]
                continue
            words = (raw.lower() if self.any_case else raw).split()
            if len(self.words) > REMEMBERED_WORDS:
                self.words.clear()
                self.stems = {b"": b""}
            # Each distinct word is looked up once in the large memory, then in this small one.
            own = set(words)
            ids = dict(zip(own, map(self.words.get, own)))
            if new := [w for w, known in ids.items() if known is None]:
                ids.update(self._learn(new))
            yield b"".join(map(ids.__getitem__, words))


def _byte_letters() -> dict[int, str]:
    """The letter by which a byte-level vocabulary writes each byte.

    Visible characters stand for themselves, all others follow from 256 on.
    """
    seen = {*range(33, 127), *range(161, 173), *range(174, 256)}
    hidden = [b for b in range(256) if b not in seen]
    return {b: chr(b) if b in seen else chr(256 + hidden.index(b)) for b in range(256)}


def encoder(path: str) -> WordwiseEncoder:
    """An encoder for one task. Its memory goes with it, as later tasks of the worker may not tokenize."""
    return WordwiseEncoder(path)


def default_tokenizer() -> str:
    """The word tokenizer in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
