"""Client favourites replayed from their add/remove log against listing existence.

An 'add' inserts a (client, listing) pair when the pair is absent and the
listing exists at that moment; a 'remove' deletes it; a valid delete of the
listing removes every pair of that listing (cascade). For one pair, the first
effective add after a reset (remove or listing delete) inserts it, and the pair
stays until the next reset. So each effective add is labelled with the next
reset that follows it, and the adds sharing a label form one presence period:
its first add gives ``created_at``, and its label says how the period ended
(still present, removed by the client, or removed by a cascade).

All of this is windows over each listing's and each pair's own timeline plus
aggregations, with no replay loop and no pairing of rows within a group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from zonemetrics.sources.tables import ORDER_COL


def _timeline(favourites: DataFrame, validated_changes: DataFrame) -> DataFrame:
    """Favourite events and listing create/delete toggles on one ordered timeline per listing.

    Listing changes at the same instant come before favourite events (seq 0 < 1).
    """
    toggles = (validated_changes
               .where(F.col("valid") & F.col("action").isin("create", "delete"))
               .select(F.lit(None).cast("long").alias("client_id"), "bien_id", F.col("action").alias("kind"),
                       F.col("changed_at").alias("t"),
                       F.struct(F.col("changed_at").alias("t"), F.lit(0).alias("s"),
                                F.struct(F.lit("").alias("file"), F.col("change_id").alias("row")).alias("o"))
                       .alias("seq")))
    events = favourites.select(
        "client_id", "bien_id", F.col("action").alias("kind"), F.col("created_at").alias("t"),
        F.struct(F.col("created_at").alias("t"), F.lit(1).alias("s"), F.col(ORDER_COL).alias("o")).alias("seq"))
    both = toggles.unionByName(events)
    past = Window.partitionBy("bien_id").orderBy("seq").rowsBetween(Window.unboundedPreceding, 0)
    future = Window.partitionBy("bien_id").orderBy("seq").rowsBetween(1, Window.unboundedFollowing)
    state = F.when(F.col("kind") == "create", F.lit(True)).when(F.col("kind") == "delete", F.lit(False))
    both = both.withColumn("_exists", F.coalesce(F.last(state, ignorenulls=True).over(past), F.lit(False)))
    both = both.withColumn("_next_delete", F.first(F.when(F.col("kind") == "delete", F.col("seq")),
                                                    ignorenulls=True).over(future))
    return both.where(F.col("client_id").isNotNull())


def presence_periods(favourites: DataFrame, validated_changes: DataFrame) -> DataFrame:
    """One row per presence period of a pair: client_id, bien_id, created_at, end, deleted_at.

    ``end`` is 'present', 'removed' or 'cascade'; ``deleted_at`` is the cascading delete's time.
    """
    ev = _timeline(favourites, validated_changes)
    after = Window.partitionBy("client_id", "bien_id").orderBy("seq").rowsBetween(1, Window.unboundedFollowing)
    ev = ev.withColumn("_next_remove", F.first(F.when(F.col("kind") == "remove", F.col("seq")),
                                               ignorenulls=True).over(after))
    adds = ev.where((F.col("kind") == "add") & F.col("_exists"))
    reset = F.least(F.col("_next_remove"), F.col("_next_delete"))
    adds = adds.withColumn("_reset", reset).withColumn(
        "end", F.when(F.col("_reset").isNull(), F.lit("present"))
        .when(F.col("_next_delete").isNotNull() & (F.col("_reset") == F.col("_next_delete")), F.lit("cascade"))
        .otherwise(F.lit("removed")))
    periods = adds.groupBy("client_id", "bien_id", "_reset", "end").agg(
        F.min_by(F.col("t"), F.col("seq")).alias("created_at"))
    return periods.select("client_id", "bien_id", "created_at", "end",
                          F.when(F.col("end") == "cascade", F.col("_reset.t")).alias("deleted_at"))


def current_favourites(periods: DataFrame) -> DataFrame:
    """Pairs present at the end (their listing still exists): client_id, bien_id, created_at."""
    return periods.where(F.col("end") == "present").select("client_id", "bien_id", "created_at")


def cascaded_removals(periods: DataFrame) -> DataFrame:
    """Pairs removed because their listing was deleted: client_id, bien_id, deleted_at."""
    return periods.where(F.col("end") == "cascade").select("client_id", "bien_id", "deleted_at")


def rejected_adds(favourites: DataFrame, validated_changes: DataFrame) -> DataFrame:
    """Adds for listings that do not exist at that moment, with the reason."""
    ev = _timeline(favourites, validated_changes)
    return (ev.where((F.col("kind") == "add") & ~F.col("_exists"))
            .select("client_id", "bien_id", F.col("t").alias("created_at"),
                    F.lit("listing does not exist").alias("reason")))


def client_favourites(favs: DataFrame, listings: DataFrame, client_id: int) -> DataFrame:
    """A client's favourite listings, newest favourite first."""
    mine = favs.where(F.col("client_id") == client_id)
    shown = listings.select(F.col("id").alias("bien_id"), "titre", "arrondissement", "prix", "statut")
    return (mine.join(shown, "bien_id")
            .select("bien_id", "titre", "arrondissement", "prix", "statut", "created_at")
            .orderBy(F.desc("created_at"), F.asc("bien_id")))


def flag_favourites(listings: DataFrame, favs: DataFrame, client_id: int) -> DataFrame:
    """Every listing with is_favourite for one client (left join to that client's distinct pairs)."""
    mine = favs.where(F.col("client_id") == client_id).select(F.col("bien_id").alias("id")).distinct() \
        .withColumn("_fav", F.lit(True))
    return listings.select("id").join(mine, "id", "left").select(
        "id", F.coalesce(F.col("_fav"), F.lit(False)).alias("is_favourite"))


def favourite_zone_trends(client_favs: DataFrame, prices: DataFrame, year: int) -> DataFrame:
    """Distinct districts of a client's favourites with that year's price and change (null when absent)."""
    zones = client_favs.select("arrondissement").where(F.col("arrondissement").isNotNull()).distinct()
    p = prices.where(F.col("annee") == year).select("arrondissement", "prix_m2_median", "variation_pct")
    return zones.join(p, "arrondissement", "left")


def remove_users(favs: DataFrame, listings: DataFrame, users: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Remove accounts (column ``user_id``) from both tables that refer to them.

    A removed client's favourites go. A listing that a removed employee managed stays, with
    no employee. Returns the favourites left, the listings, and one row per change:
    user_id, bien_id, effect.
    """
    gone = users.select("user_id").where(F.col("user_id").isNotNull()).distinct()
    left = favs.join(gone, F.col("client_id") == F.col("user_id"), "left_anti")
    cleared = (listings.join(gone, F.col("employe_id") == F.col("user_id"), "left")
               .withColumn("employe_id", F.when(F.col("user_id").isNull(), F.col("employe_id"))))
    deleted = (favs.join(gone, F.col("client_id") == F.col("user_id"))
               .select("user_id", "bien_id", F.lit("favourite_deleted").alias("effect")))
    changed = (cleared.where(F.col("user_id").isNotNull())
               .select("user_id", F.col("id").alias("bien_id"), F.lit("employee_cleared").alias("effect")))
    return left, cleared.select(*listings.columns), deleted.unionByName(changed)
