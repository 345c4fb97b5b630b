"""Agency listings rebuilt from their change log, as set operations over the whole log.

A change is a create, update, attributes merge or delete of one listing. The
rules depend on whether the listing exists at that moment. Existence only
changes at creates that pass the field rules (after them it exists, whether or
not it already did) and at deletes (after them it does not), so "exists before
this change" is simply "the last create-or-delete before it was a create": a
windowed ``last`` per listing in (changed_at, change_id) order. Everything else
is aggregation per listing, so no change is replayed row by row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Field rules of the listing table.
LISTING_TYPES = ("Studio", "T2", "T3", "T4", "T5+", "Maison")
LISTING_STATUSES = ("disponible", "sous_offre", "vendu")
MAX_TITLE_LENGTH = 255
DEFAULT_STATUS = "disponible"

FIELDS = ["titre", "description", "arrondissement", "type_bien", "prix", "surface_m2", "photo_url", "statut",
          "caracteristiques"]
LISTING_COLUMNS = ["id", "titre", "description", "arrondissement", "type_bien", "prix", "surface_m2", "photo_url",
                   "statut", "employe_id", "caracteristiques", "created_at", "updated_at"]

ATTR_MAP = "map<string,variant>"


def _seq() -> Column:
    return F.struct(F.col("changed_at").alias("t"), F.col("change_id").alias("c"))


def attributes_map(text: Column) -> Column:
    """JSON object text as a map of top-level key -> JSON value; null when not a JSON object."""
    return F.from_json(text, ATTR_MAP)


def is_json_object(text: Column) -> Column:
    v = F.try_parse_json(text)
    return F.coalesce(F.schema_of_variant(v).startswith("OBJECT"), F.lit(False))


def map_json(m: Column) -> Column:
    """Serialise an attribute map as a JSON object (keys sorted, so the text is deterministic)."""
    entries = F.array_sort(F.map_entries(m), lambda l, r: F.when(l["key"] < r["key"], -1)
                           .when(l["key"] > r["key"], 1).otherwise(0))
    return F.to_json(F.map_from_entries(entries))


def validate_changes(changes: DataFrame) -> DataFrame:
    """One row per change_id with the failed rule names (sorted) and ``valid``.

    Adds the flags used by the replays: ``_exists_before``, ``_rules_ok``.
    """
    df = changes.dropDuplicates(["change_id"])
    a = F.col("action")
    is_create, is_update = a == "create", a == "update"
    cu = is_create | is_update
    given = {f: F.col(f).isNotNull() for f in FIELDS}
    rules = [
        F.when(cu & ((is_create & ~given["titre"]) | (F.length("titre") > MAX_TITLE_LENGTH)), F.lit("titre")),
        F.when(cu & ((is_create & ~given["arrondissement"]) | ~F.col("arrondissement").between(1, 20)),
               F.lit("arrondissement")),
        F.when(cu & ((is_create & ~given["type_bien"]) | ~F.col("type_bien").isin(*LISTING_TYPES)),
               F.lit("type_bien")),
        F.when(cu & ((is_create & ~given["prix"]) | ~(F.col("prix") > 0)), F.lit("prix")),
        F.when(cu & ((is_create & ~given["surface_m2"]) | ~(F.col("surface_m2") > 0)), F.lit("surface_m2")),
        F.when(cu & given["statut"] & ~F.col("statut").isin(*LISTING_STATUSES), F.lit("statut")),
        F.when(cu & given["caracteristiques"] & ~is_json_object(F.col("caracteristiques")),
               F.lit("caracteristiques")),
    ]
    rule_names = F.array_compact(F.array(*rules))
    df = df.withColumn("_rule_fail", rule_names)
    toggle = (F.when(is_create & (F.size("_rule_fail") == 0), F.lit(True))
              .when(a == "delete", F.lit(False)))
    before = Window.partitionBy("bien_id").orderBy("changed_at", "change_id").rowsBetween(
        Window.unboundedPreceding, -1)
    df = df.withColumn("_exists_before", F.coalesce(F.last(toggle, ignorenulls=True).over(before), F.lit(False)))
    any_field = F.lit(False)
    for f in FIELDS:
        any_field = any_field | given[f]
    state = [
        F.when(is_create & F.col("_exists_before"), F.lit("exists")),
        F.when(~is_create & ~F.col("_exists_before"), F.lit("unknown")),
        F.when(is_update & ~any_field, F.lit("empty")),
    ]
    reasons = F.array_sort(F.array_union(F.col("_rule_fail"), F.array_compact(F.array(*state))))
    df = df.withColumn("reasons", reasons).withColumn("valid", F.size("reasons") == 0)
    return df.withColumn("_rules_ok", F.size("_rule_fail") == 0)


def validation_report(validated: DataFrame) -> DataFrame:
    return validated.select("change_id", "bien_id", "action", "valid", "reasons")


def _stored_create(df: DataFrame) -> DataFrame:
    """Create events as stored: default status and an empty attribute document."""
    return (df.withColumn("statut", F.coalesce(F.col("statut"), F.lit(DEFAULT_STATUS)))
            .withColumn("caracteristiques", F.coalesce(F.col("caracteristiques"), F.lit("{}"))))


def _fold(events: DataFrame, keys: list[str]) -> DataFrame:
    """Per listing life: the latest non-null value of every field, creator, creation and update times.

    ``events`` are one create plus updates, with the create first in ``_seq`` order.
    The attribute document is the latest non-null one (updates replace it whole).
    """
    seq = _seq()
    aggs = [F.max_by(F.col(f), F.when(F.col(f).isNotNull(), seq)).alias(f) for f in FIELDS]
    aggs += [
        F.max_by(F.col("employe_id"), F.when(F.col("action") == "create", seq)).alias("employe_id"),
        F.max_by(F.col("changed_at"), F.when(F.col("action") == "create", seq)).alias("created_at"),
        F.max(F.when(F.col("action").isin("create", "update"), F.col("changed_at"))).alias("updated_at"),
        F.max(F.when(F.col("caracteristiques").isNotNull(), seq)).alias("_doc_seq"),
    ]
    return events.groupBy(*keys).agg(*aggs)


def _merge_attributes(lives: DataFrame, attr_events: DataFrame, keys: list[str]) -> DataFrame:
    """Merge attribute events later than each life's document into it, new keys winning.

    Base keys and event keys are exploded to (key, value, seq) rows and the
    latest value per key wins: an aggregation per (listing, key), never a loop.
    """
    base = lives.select(*keys, F.col("_doc_seq").alias("_s"),
                        F.explode_outer(attributes_map(F.col("caracteristiques"))).alias("k", "v"))
    ev = (attr_events.join(lives.select(*keys, "_doc_seq"), keys)
          .where(_seq() > F.col("_doc_seq"))
          .select(*keys, _seq().alias("_s"), F.explode(attributes_map(F.col("caracteristiques"))).alias("k", "v")))
    entries = base.unionByName(ev).where(F.col("k").isNotNull())
    latest = entries.groupBy(*keys, "k").agg(F.max_by("v", "_s").alias("v"))
    docs = latest.groupBy(*keys).agg(F.map_from_entries(F.collect_list(F.struct("k", "v"))).alias("_m"))
    out = lives.join(docs, keys, "left")
    empty = F.create_map().cast(ATTR_MAP)
    return out.withColumn("caracteristiques", map_json(F.coalesce(F.col("_m"), empty))).drop("_m", "_doc_seq")


def _life(validated: DataFrame) -> DataFrame:
    """Number the lives of each listing: a valid create starts a new one."""
    w = Window.partitionBy("bien_id").orderBy("changed_at", "change_id").rowsBetween(Window.unboundedPreceding, 0)
    is_valid_create = (F.col("action") == "create") & F.col("valid")
    return validated.withColumn("_life", F.sum(is_valid_create.cast("int")).over(w))


def apply_changes(validated: DataFrame) -> DataFrame:
    """Current listings after replaying all valid changes in (changed_at, change_id) order."""
    v = _life(validated.where(F.col("valid")))
    last_toggle = v.where(F.col("action").isin("create", "delete")).groupBy("bien_id").agg(
        F.max_by(F.col("action"), _seq()).alias("_last"), F.max("_life").alias("_life"))
    alive = last_toggle.where(F.col("_last") == "create").select("bien_id", "_life")
    current = v.join(alive, ["bien_id", "_life"], "left_semi")
    body = _stored_create(current.where(F.col("action") == "create")).unionByName(
        current.where(F.col("action") == "update"))
    lives = _fold(body, ["bien_id"])
    merged = _merge_attributes(lives, current.where(F.col("action") == "attributes"), ["bien_id"])
    return merged.withColumnRenamed("bien_id", "id").select(*LISTING_COLUMNS)


def insert_listings(validated: DataFrame) -> DataFrame:
    """Each valid create as stored right after it (later events ignored)."""
    creates = _stored_create(validated.where((F.col("action") == "create") & F.col("valid")))
    return creates.select(
        F.col("bien_id").alias("id"), *FIELDS[:-1], "employe_id",
        map_json(F.coalesce(attributes_map(F.col("caracteristiques")), F.create_map().cast(ATTR_MAP)))
        .alias("caracteristiques"),
        F.col("changed_at").alias("created_at"), F.col("changed_at").alias("updated_at")).select(*LISTING_COLUMNS)


def patch_validity(validated: DataFrame) -> DataFrame:
    """Updates judged against listings created so far (deletes ignored): rule, empty and unknown checks."""
    w = Window.partitionBy("bien_id").orderBy("changed_at", "change_id").rowsBetween(Window.unboundedPreceding, -1)
    created = F.sum(((F.col("action") == "create") & F.col("valid")).cast("int")).over(w)
    df = validated.withColumn("_created_before", F.coalesce(created, F.lit(0)) > 0)
    updates = df.where(F.col("action") == "update")
    any_field = F.lit(False)
    for f in FIELDS:
        any_field = any_field | F.col(f).isNotNull()
    reasons = F.array_sort(F.array_union(F.col("_rule_fail"), F.array_compact(F.array(
        F.when(~F.col("_created_before"), F.lit("unknown")), F.when(~any_field, F.lit("empty"))))))
    return updates.withColumn("reasons", reasons).withColumn("valid", F.size("reasons") == 0)


def patch_listings(validated: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(listings of insert_listings with valid updates applied, rejected updates with reasons)."""
    updates = patch_validity(validated)
    creates = _stored_create(validated.where((F.col("action") == "create") & F.col("valid")))
    body = creates.unionByName(updates.where(F.col("valid")).select(*creates.columns))
    folded = _fold(body, ["bien_id"]).drop("_doc_seq")
    folded = folded.withColumn("caracteristiques", map_json(F.coalesce(attributes_map(F.col("caracteristiques")),
                                                                        F.create_map().cast(ATTR_MAP))))
    out = folded.withColumnRenamed("bien_id", "id").select(*LISTING_COLUMNS)
    rejected = updates.where(~F.col("valid")).select("change_id", "bien_id", "reasons")
    return out, rejected


def merge_attribute_documents(validated: DataFrame) -> DataFrame:
    """One attribute document per validly created listing: its latest valid create's document,
    with every later valid attributes event merged in (new keys win, others survive)."""
    creates = validated.where((F.col("action") == "create") & F.col("valid"))
    base = creates.groupBy("bien_id").agg(
        F.max_by(F.col("caracteristiques"), _seq()).alias("caracteristiques"), F.max(_seq()).alias("_doc_seq"))
    merged = _merge_attributes(base, validated.where((F.col("action") == "attributes") & F.col("valid")),
                               ["bien_id"])
    return merged.select("bien_id", "caracteristiques",
                         F.size(attributes_map(F.col("caracteristiques"))).alias("n_keys"))


def listing_attributes(listings: DataFrame) -> DataFrame:
    """Stored attributes when they are a JSON object, else {}; key count; whole-number 'etage'."""
    m = attributes_map(F.col("caracteristiques"))
    ok = is_json_object(F.col("caracteristiques"))
    doc = F.when(ok, F.col("caracteristiques")).otherwise(F.lit("{}"))
    etage = F.try_variant_get(F.try_parse_json(F.col("caracteristiques")), "$.etage", "variant")
    kind = F.schema_of_variant(etage)
    numeric = kind.rlike(r"^(BIGINT|INT|SMALLINT|TINYINT|DECIMAL.*|DOUBLE|FLOAT)$")
    as_double = F.try_variant_get(etage, "$", "double")
    whole = numeric & (as_double == F.floor(as_double))
    return listings.select("id", doc.alias("caracteristiques"),
                           F.coalesce(F.size(F.when(ok, m)), F.lit(0)).alias("n_keys"),
                           F.when(whole, as_double.try_cast("long")).alias("etage"))


def search_listings(listings: DataFrame, arrondissement: int | None = None, type_bien: str | None = None,
                    statut: str | None = None, prix_max: float | None = None) -> DataFrame:
    out = listings
    if arrondissement is not None:
        out = out.where(F.col("arrondissement") == arrondissement)
    if type_bien is not None:
        out = out.where(F.col("type_bien") == type_bien)
    if statut is not None:
        out = out.where(F.col("statut") == statut)
    if prix_max is not None:
        out = out.where(F.col("prix") <= prix_max)
    return (out.select("id", "titre", "arrondissement", "type_bien", "prix", "surface_m2", "statut", "created_at")
            .orderBy(F.desc("created_at"), F.asc("id")))


def featured_listings(listings: DataFrame, k: int = 3) -> DataFrame:
    """The k newest available listings (a top-k: the limit is the feature)."""
    return (listings.where(F.col("statut") == DEFAULT_STATUS)
            .select("id", "titre", "arrondissement", "prix", "surface_m2", "created_at")
            .orderBy(F.desc("created_at"), F.asc("id")).limit(k))


def listing_price_history(listings: DataFrame, prices: DataFrame) -> DataFrame:
    """Each listing's district timeline, each year as a percentage of the district's peak."""
    peak = F.max("prix_m2_median").over(Window.partitionBy("arrondissement"))
    timeline = prices.select("arrondissement", "annee", "prix_m2_median",
                             (F.lit(100.0) * F.col("prix_m2_median") / peak).alias("pct_of_peak"))
    return (listings.select("id", "arrondissement").join(timeline, "arrondissement")
            .select("id", "annee", "prix_m2_median", "pct_of_peak"))


def listing_price_vs_market(listings: DataFrame, prices: DataFrame) -> DataFrame:
    """Asking price per m2 against the district's latest median (gap in percent)."""
    latest = prices.groupBy("arrondissement").agg(
        F.max_by(F.struct("annee", "prix_m2_median"), F.col("annee")).alias("l"))
    joined = listings.join(latest, "arrondissement", "left")
    prix_m2 = F.try_divide(F.col("prix"), F.when(F.col("surface_m2") != 0, F.col("surface_m2")))
    return joined.select(
        "id", "arrondissement", prix_m2.alias("prix_m2"), F.col("l.annee").alias("annee"),
        F.col("l.prix_m2_median").alias("prix_m2_median"),
        ((prix_m2 / F.col("l.prix_m2_median") - F.lit(1.0)) * F.lit(100.0)).alias("ecart_pct"))
