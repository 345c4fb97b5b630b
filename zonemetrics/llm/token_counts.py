"""Token counts of texts under a public tokenizer."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from zonemetrics.llm.tokenizing import encoder


def count_tokens(text: Column, tokenizer: str) -> Column:
    """How many tokens the tokenizer file's library gives for a text, without added special tokens.

    Special strings inside a text count as the library's default has it. Null and empty
    texts have none. Only counts leave the workers, never ids.
    """
    @F.arrow_udf("long")
    def counts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            totals = np.zeros(len(batch), np.int64)
            texts = (t.as_py() or "" for t in batch)
            for i, lengths in encoder(tokenizer, len).encode(texts):
                totals[i] += sum(lengths)
            yield pa.array(totals)

    return counts(text)
