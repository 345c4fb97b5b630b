"""Table maintenance on immutable snapshots: upsert, insert-if-absent and schema conforming.

Plain Parquet has no MERGE, so each operation computes the next version of a
table from the current one and a change set with joins; the caller writes it as
a new snapshot.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def upsert(target: DataFrame, changes: DataFrame, keys: list[str]) -> DataFrame:
    """Insert new keys and overwrite every column of existing keys, nulls included; other rows stay.

    Target rows with a change are dropped by a left-anti join, and all change
    rows are added: one shuffle on the keys, idempotent when applied twice.
    ``changes`` must hold at most one row per key.
    """
    cols = target.columns
    kept = target.join(changes.select(*keys), keys, "left_anti")
    return kept.unionByName(changes.select(*cols))


def insert_if_absent(target: DataFrame, candidates: DataFrame, keys: list[str],
                     parent: DataFrame | None = None, parent_keys: list[str] | None = None) -> DataFrame:
    """Add only candidate rows whose keys are unseen (and, when given, whose parent exists)."""
    new = candidates
    if parent is not None:
        new = new.join(parent.select(*(parent_keys or keys)).distinct(), parent_keys or keys, "left_semi")
    new = new.join(target.select(*keys), keys, "left_anti").dropDuplicates(keys)
    return target.unionByName(new.select(*target.columns))


def conform_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Exactly ``schema``'s columns in its order and types; absent columns become typed nulls."""
    present = set(df.columns)
    return df.select(*[
        (F.col(f.name) if f.name in present else F.lit(None)).cast(f.dataType).alias(f.name)
        for f in schema.fields
    ])


def resolve_columns(headers: list[str], rules: dict[str, list[tuple[str, str]]]) -> dict[str, str | None]:
    """Match each wanted field to a header by rules applied in order of the headers.

    Headers are trimmed and lower-cased. A rule is (kind, text) with kind
    'exact', 'prefix', 'contains' or 'contains_all' (text holds '|'-separated
    parts). For each field the first header in file order matching any of its
    rules wins. Returns field -> normalised header (None when nothing matches).
    """
    normalised = [h.strip().lower() for h in headers]

    def matches(h: str, kind: str, text: str) -> bool:
        if kind == "exact":
            return h == text
        if kind == "prefix":
            return h.startswith(text)
        if kind == "contains":
            return text in h
        if kind == "contains_all":
            return all(part in h for part in text.split("|"))
        raise ValueError(kind)

    found = {}
    for field, field_rules in rules.items():
        found[field] = next((h for h in normalised if any(matches(h, k, t) for k, t in field_rules)), None)
    return found
