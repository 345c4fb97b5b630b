"""Batch encoding of texts with a public tokenizer file, cut into words where that changes nothing.

Most words of a corpus repeat. When a tokenizer drops white space and never joins
tokens across it, a text's tokens are those of its words one after the other, so each
worker encodes a word once and looks it up afterwards. Other tokenizers get whole texts.

A tokenizer file's regular expressions take most of the time, but leave a word of letters
alone, and cut signs off its end. Letters are normalised many words at a time and go straight
to the model of the same tokenizer.
"""

from __future__ import annotations

import codecs
import json
import os
import string
from collections.abc import Callable, Collection, Iterable, Iterator
from functools import lru_cache
from typing import Any

#: Characters encoded or looked up together; longer texts are cut at a space, if they may be.
GROUP_CHARS = 1_000_000
#: Memory for known words, counted as their length and 150 bytes of Python objects each.
CACHE_BYTES = 120_000_000
#: Words that tokenizer and model must encode alike for the model to be used alone.
_PROBES = "a Word thereof ÉTÉ ñandú Straße ŒUVRE Ωmega Привет שלום 中文 한국어 ﬁn Ǆ".split()
#: The letter that stands for each byte in the vocabulary of a byte-level model; a space still parts words.
_SHOWN = {32, *range(33, 127), *range(161, 173), *range(174, 256)}
_BYTE_LETTERS = "".join(chr(b if b in _SHOWN else 256 + b - sum(x < b for x in _SHOWN - {32})) for b in range(256))


def pieces(text: str, size: int = GROUP_CHARS) -> Iterator[str]:
    """The text in parts of about ``size``, cut at spaces, which are left out there."""
    start = 0
    while len(text) - start > size:
        cut = text.rfind(" ", start, start + size)
        cut = text.find(" ", start + size) if cut < 0 else cut
        if cut < 0:
            break
        yield text[start:cut]
        start = cut + 1
    yield text[start:]


class TextEncoder:
    """Encodes texts; ``keep`` turns the token ids of a word (or of a whole text) into what is wanted of them.

    What it gives for two texts in a row must be the sum (``+``) of what it gives for each.
    """

    def __init__(self, path: str, keep: Callable[[Any], Any]) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core already
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.keep, self.known, self.room = keep, {}, CACHE_BYTES
        alone = self._ids(["a", "b"])
        self.by_word = self._ids(["a b", " a  b ", "a\nb", ""]) == [sum(alone, [])] * 3 + [[]]
        self.model = self._model_of_letters()
        if self.model and self._ids(_PROBES) != list(self._letter_ids(self._normal(_PROBES))):
            self.model = None
        letters = "abcdefghijklmnopqrstuvwxyz"
        self.folds = self.model and self._ids([letters.upper()]) == self._ids([letters]) == list(self._letter_ids([letters]))
        self.ends: dict[str, Any] = {}  # what is kept of signs after a word; None if they change its tokens

    def _ids(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _model_of_letters(self) -> Any:
        """The tokenizer's model, if a word of letters reaches it whole, as the letters of its bytes; else None."""
        config = json.loads(self.tokenizer.to_str())
        splitter = config["pre_tokenizer"] or {}
        steps = [x for x in splitter.get("pretokenizers", [splitter]) if "pattern" not in x]
        by_bytes = len(steps) == 1 and steps[0].get("type") == "ByteLevel" and not (
            steps[0]["add_prefix_space"] or steps[0]["use_regex"])
        if not (self.by_word and by_bytes and self.tokenizer.normalizer) or any(
                token["content"][:1].isalpha() for token in config["added_tokens"]):
            return None
        return self.tokenizer.model

    def _normal(self, words: Collection[str]) -> list[str]:
        normalize = self.tokenizer.normalizer.normalize_str
        forms = normalize(" ".join(words)).split(" ")
        return forms if len(forms) == len(words) else list(map(normalize, words))

    def _letter_ids(self, words: Iterable[str]) -> Iterator[list[int]]:
        """Ids of normalised words that have only letters."""
        shown = codecs.charmap_decode(" ".join(words).encode(), "strict", _BYTE_LETTERS)[0]
        tokens = self.model.tokenize
        return ([token.id for token in tokens(word)] for word in shown.split(" "))

    def _units(self, piece: str) -> list[str]:
        return piece.replace("\n", " ").split(" ") if self.by_word else [piece]

    def _learn_ends(self, ends: set[str]) -> None:
        """Encode new signs, and find out whether they have the same tokens after a word as alone."""
        new = list(ends.difference(self.ends))
        a, accented = self._ids(["a", "é"])
        found = (self._ids([start + end for end in new]) for start in ("", "a", "é"))
        for end, alone, after_a, after_accented in zip(new, *found, strict=True):
            same = after_a == a + alone and after_accented == accented + alone
            self.ends[end] = self.keep(alone) if same else None

    def _learn(self, words: set[str]) -> None:
        """Encode new words and remember them.

        A word of letters that ends in signs has the tokens of both parts.
        """
        known, before = self.known, len(self.known)
        others, joined = [], []
        letters: dict[str, str] = {}  # normal forms
        accented: set[str] = set()
        for word in words:
            core = word.rstrip(string.punctuation)
            if not (self.model and core.isalpha()):
                others.append(word)
                continue
            end = word[len(core):]
            if self.folds and core.isascii():
                core = core.lower()
                if core not in known:
                    letters[core] = core
            else:
                accented.add(core)
            if core != word:
                joined.append((word, core, end))
        # normal form may turn a letter into a letter and a mark, which the patterns split
        split = set()
        if accented:
            for core, form in zip(accented, self._normal(accented), strict=True):
                if not form.isalpha():
                    split.add(core)
                elif core not in known:
                    letters[core] = form
        if letters:
            known.update(zip(letters, map(self.keep, self._letter_ids(letters.values())), strict=True))
        self._learn_ends({end for _, _, end in joined})
        for word, core, end in joined:
            if core in split or self.ends[end] is None:
                others.append(word)
            else:
                known[word] = known[core] + self.ends[end]
        others += split & words
        known.update(zip(others, map(self.keep, self._ids(others)), strict=True))
        self.room -= sum(map(len, words)) + 150 * (len(known) - before)

    def encode(self, texts: Iterable[str]) -> Iterator[tuple[int, Iterable[Any]]]:
        """(place of the text, what is kept of its next part's words), in order; a long text has several parts."""
        group: list[tuple[int, list[str]]] = []
        chars = 0
        for i, text in enumerate(texts):
            for piece in pieces(text) if self.by_word else [text]:
                group.append((i, self._units(piece)))
                chars += len(piece)
                if chars >= GROUP_CHARS:
                    yield from self._look_up(group)
                    group, chars = [], 0
        yield from self._look_up(group)

    def _look_up(self, group: list[tuple[int, list[str]]]) -> Iterator[tuple[int, Iterable[Any]]]:
        words = set().union(*(units for _, units in group))
        if self.room < 0:  # forget all but the words in use
            self.known = {word: self.known[word] for word in words if word in self.known}
            self.ends = {}
            self.room = CACHE_BYTES - sum(map(len, self.known)) - 150 * len(self.known)
        self._learn(words.difference(self.known))
        for i, units in group:
            yield i, map(self.known.__getitem__, units)


@lru_cache(maxsize=2)
def encoder(path: str, keep: Callable[[Any], Any]) -> TextEncoder:
    """One encoder per worker process, which later tasks use again."""
    return TextEncoder(path, keep)
