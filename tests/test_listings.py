"""Listing and favourite replays compared with a straightforward sequential replay in Python."""
import json

import pandas as pd
import pytest
from pyspark.sql import functions as F

from zonemetrics.operators import favourites, listings
from zonemetrics.sources.tables import read_table

TYPES = {"Studio", "T2", "T3", "T4", "T5+", "Maison"}
STATUSES = {"disponible", "sous_offre", "vendu"}
FIELDS = ["titre", "description", "arrondissement", "type_bien", "prix", "surface_m2", "photo_url", "statut",
          "caracteristiques"]


def is_obj(text):
    try:
        return isinstance(json.loads(text), dict)
    except (TypeError, ValueError):
        return False


def given(v):
    return v is not None and not (isinstance(v, float) and pd.isna(v))


def rule_failures(e):
    fails = []
    create = e["action"] == "create"
    if e["action"] not in ("create", "update"):
        return fails
    g = {f: given(e[f]) for f in FIELDS}
    if (create and not g["titre"]) or (g["titre"] and len(e["titre"]) > 255):
        fails.append("titre")
    if (create and not g["arrondissement"]) or (g["arrondissement"] and not 1 <= e["arrondissement"] <= 20):
        fails.append("arrondissement")
    if (create and not g["type_bien"]) or (g["type_bien"] and e["type_bien"] not in TYPES):
        fails.append("type_bien")
    if (create and not g["prix"]) or (g["prix"] and not e["prix"] > 0):
        fails.append("prix")
    if (create and not g["surface_m2"]) or (g["surface_m2"] and not e["surface_m2"] > 0):
        fails.append("surface_m2")
    if g["statut"] and e["statut"] not in STATUSES:
        fails.append("statut")
    if g["caracteristiques"] and not is_obj(e["caracteristiques"]):
        fails.append("caracteristiques")
    return fails


def replay(changes: pd.DataFrame):
    """Sequential replay: (reasons per change_id, final store, existence timeline)."""
    ch = changes.drop_duplicates("change_id").sort_values(["changed_at", "change_id"])
    store, reasons, toggles = {}, {}, []
    for e in ch.to_dict("records"):
        b = e["bien_id"]
        r = rule_failures(e)
        exists = b in store
        if e["action"] == "create" and exists:
            r.append("exists")
        if e["action"] != "create" and not exists:
            r.append("unknown")
        if e["action"] == "update" and not any(given(e[f]) for f in FIELDS):
            r.append("empty")
        reasons[e["change_id"]] = sorted(set(r))
        if r:
            continue
        if e["action"] == "create":
            rec = {f: (e[f] if given(e[f]) else None) for f in FIELDS}
            rec["statut"] = rec["statut"] or "disponible"
            rec["caracteristiques"] = json.loads(rec["caracteristiques"] or "{}")
            rec.update(employe_id=e["employe_id"], created_at=e["changed_at"], updated_at=e["changed_at"])
            store[b] = rec
            toggles.append((b, e["changed_at"], True))
        elif e["action"] == "update":
            for f in FIELDS:
                if given(e[f]):
                    store[b][f] = json.loads(e[f]) if f == "caracteristiques" else e[f]
            store[b]["updated_at"] = e["changed_at"]
        elif e["action"] == "attributes":
            store[b]["caracteristiques"].update(json.loads(e["caracteristiques"]) if is_obj(e["caracteristiques"])
                                                else {})
        else:
            del store[b]
            toggles.append((b, e["changed_at"], False))
    return reasons, store, toggles


@pytest.fixture(scope="module")
def changes(spark, small):
    return read_table(spark, small, "listing_changes")


@pytest.fixture(scope="module")
def expected(changes):
    return replay(changes.toPandas())


@pytest.fixture(scope="module")
def validated(changes):
    return listings.validate_changes(changes).cache()


def test_validation_matches_replay(validated, expected):
    reasons, _, _ = expected
    got = {r.change_id: list(r.reasons) for r in validated.select("change_id", "reasons").collect()}
    assert got == reasons


def test_apply_changes_matches_replay(validated, expected):
    _, store, _ = expected
    got = {r.id: r.asDict() for r in listings.apply_changes(validated).collect()}
    assert set(got) == set(store)
    for b, rec in store.items():
        row = got[b]
        for f in FIELDS:
            if f == "caracteristiques":
                assert json.loads(row[f]) == rec[f], b
            else:
                assert row[f] == rec[f], (b, f)
        assert row["employe_id"] == rec["employe_id"]
        assert row["created_at"].timestamp() == rec["created_at"].timestamp()
        assert row["updated_at"].timestamp() == rec["updated_at"].timestamp()


def test_attribute_merge_keeps_old_keys(spark):
    # made up for the test: one listing, a create, two attribute merges and an update without attributes
    rows = [(1, 7, "create", "2024-01-01 00:00:00", 1, "t", None, 3, "T2", 1.0, 10.0, None, None, '{"a": 1, "b": 2}'),
            (2, 7, "attributes", "2024-01-02 00:00:00", 1, None, None, None, None, None, None, None, None, '{"b": 3}'),
            (3, 7, "attributes", "2024-01-03 00:00:00", 1, None, None, None, None, None, None, None, None,
             '{"c": {"x": 1}}'),
            (4, 7, "update", "2024-01-04 00:00:00", 1, None, None, None, None, 2.0, None, None, None, None)]
    df = spark.createDataFrame(rows, "change_id long, bien_id long, action string, changed_at string, employe_id long, "
                                     "titre string, description string, arrondissement int, type_bien string, "
                                     "prix double, surface_m2 double, photo_url string, statut string, "
                                     "caracteristiques string")
    df = df.withColumn("changed_at", F.col("changed_at").cast("timestamp"))
    v = listings.validate_changes(df)
    cur = listings.apply_changes(v).collect()[0]
    assert json.loads(cur.caracteristiques) == {"a": 1, "b": 3, "c": {"x": 1}}
    assert cur.prix == 2.0 and cur.statut == "disponible"
    assert str(cur.updated_at).startswith("2024-01-04")
    merged = listings.merge_attribute_documents(v).collect()[0]
    assert merged.n_keys == 3


def test_favourites_match_replay(spark, small, validated, expected):
    _, _, toggles = expected
    favs = read_table(spark, small, "favourites", ordered=True)
    pdf = favs.select("client_id", "bien_id", "action", "created_at", "_ord.row").toPandas()
    events = [(t, 0, i, "toggle", b, alive) for i, (b, t, alive) in enumerate(toggles)]
    events += [(r.created_at, 1, r.row, r.action, r.bien_id, r.client_id) for r in pdf.itertuples()]
    events.sort(key=lambda e: (e[0], e[1], e[2]))
    alive, present, cascade = set(), {}, set()
    for t, kind, _, action, b, extra in events:
        if kind == 0:
            if extra:
                alive.add(b)
            else:
                alive.discard(b)
                for pair in [p for p in present if p[1] == b]:
                    del present[pair]
                    cascade.add((pair[0], b, t))
        elif action == "add":
            if (extra, b) not in present and b in alive:
                present[(extra, b)] = t
        else:
            present.pop((extra, b), None)
    periods = favourites.presence_periods(favs, validated)
    got = {(r.client_id, r.bien_id): r.created_at for r in favourites.current_favourites(periods).collect()}
    assert set(got) == set(present)
    got_cascade = {(r.client_id, r.bien_id) for r in favourites.cascaded_removals(periods).collect()}
    assert got_cascade == {(c, b) for c, b, _ in cascade}
