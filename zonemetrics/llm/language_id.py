"""Language of a text by compression: the language whose sample compresses it best.

For each language, a sample of its texts becomes a raw-content dictionary for Zstandard.
A text is compressed in short blocks with each dictionary, so that not the text itself but
the dictionary supplies the repetitions; the smallest total names the language. When the
best two are close, a stronger compression level and shorter blocks decide. A text whose
margin is still narrow is rejected.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from typing import NamedTuple

import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zonemetrics.llm.common import sample_slices

#: Texts per language in its dictionary, and characters taken from each.
SAMPLE_TEXTS, SAMPLE_CHARS = 64, 1000
#: Compression level and block size; the second pair decides close cases.
FIRST, SECOND = (5, 500), (12, 300)
CLOSE, NARROW = 0.03, 0.005
UNKNOWN = "und"

_OTHERS = re.compile(r"[\W\d_]+")


class Language(NamedTuple):
    name: str
    rows: int
    sample: bytes


def letters_of(text: str) -> bytes:
    """The words of a text in lower case, without digits and signs; empty if it has no letter."""
    if not any(map(str.isalpha, text)):  # word characters include signs such as ½
        return b""
    return _OTHERS.sub(" ", text.lower()).strip().encode()


def learn_languages(docs: DataFrame, text_col: str = "text", lang_col: str = "lang") -> list[Language]:
    """A bounded sample of each language's texts; rows without text or language teach nothing.

    The most frequent language comes first; it takes texts that no dictionary shortens.
    """
    rows = sample_slices(docs, lang_col, text_col, SAMPLE_TEXTS, SAMPLE_CHARS)
    found = [Language(label, n, b" ".join(letters_of(t) for t in texts)) for label, n, texts in rows]
    return sorted((x for x in found if x.sample.strip()), key=lambda x: (-x.rows, x.name))


def _compressor(sample: bytes, level: int) -> Callable[[bytes], bytes]:
    content = zstandard.ZstdCompressionDict(sample, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    content.precompute_compress(level=level)
    return zstandard.ZstdCompressor(level=level, dict_data=content, write_content_size=False, write_dict_id=False).compress


class Identifier:
    def __init__(self, languages: list[Language]) -> None:
        self.names = [x.name for x in languages]
        self.looks = [([_compressor(x.sample, level) for x in languages], size) for level, size in (FIRST, SECOND)]

    def identify(self, text: str | None) -> tuple[str, float, float]:
        """(language, score from 0 to 1, margin as a share of the second smallest size)."""
        data = letters_of(text or "")
        if not data or not self.names:
            return UNKNOWN, 0.0, float(bool(data))
        for compressors, block in self.looks:
            blocks = [data[at:at + block] for at in range(0, len(data), block)]
            sizes = [sum(len(compress(b)) for b in blocks) for compress in compressors]
            best = min(range(len(sizes)), key=sizes.__getitem__)
            second = min((size for i, size in enumerate(sizes) if i != best), default=2 * sizes[best])
            margin = (second - sizes[best]) / second
            if margin >= CLOSE:
                break
        return self.names[best], 1 / sum(2.0 ** max(-60, (sizes[best] - size) / 2) for size in sizes), margin


def identify_language(text: Column, languages: list[Language]) -> Column:
    """Struct of ``lang``, ``score`` and ``rejected`` for a text.

    Null texts and texts without letters are ``und``, with score 0, and rejected. If
    ``languages`` is empty, all others are ``und`` too, but not rejected.
    """
    @F.arrow_udf("struct<lang:string,score:double,rejected:boolean>")
    def identify(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        identifier = Identifier(languages)
        for batch in batches:
            found = [identifier.identify(t.as_py()) for t in batch]
            yield pa.StructArray.from_arrays(
                [pa.array([x[0] for x in found], pa.string()), pa.array([x[1] for x in found], pa.float64()),
                 pa.array([x[2] < NARROW for x in found], pa.bool_())], ["lang", "score", "rejected"])

    return identify(text)
