"""Batch run bookkeeping: per-run summaries, the run log with metrics, and its queries."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zonemetrics.functions.expressions import parse_number, round_half_even

MIN_SECONDS = 0.01
METRICS = ["duree_s", "debit_lignes_par_s", "debit_octets_par_s", "taux_succes_pct"]
RUN_LOG_COLUMNS = ["run_id", "stage", "run_started", "duree_s", "volume_octets", "debit_lignes_par_s",
                   "debit_octets_par_s", "taux_succes_pct", "payload"]


def run_summary(outcomes: DataFrame) -> DataFrame:
    """Per run: succeeded/failed/skipped sources, volume, throughput and success rate.

    Skipped sources count in the rate's denominator.
    """
    ok = F.col("status") == "success"
    agg = outcomes.groupBy("run_id").agg(
        F.min("stage").alias("stage"),
        F.min("started_at").alias("run_started"),
        F.count_if(ok).alias("succeeded"),
        F.count_if(F.col("status") == "error").alias("failed"),
        F.count_if(F.col("status") == "skipped").alias("skipped"),
        F.coalesce(F.sum(F.when(ok, F.col("bytes"))), F.lit(0)).cast("long").alias("volume_octets"),
        F.coalesce(F.sum(F.when(ok, F.col("rows_out"))), F.lit(0)).cast("long").alias("lignes"),
        F.sum("duration_s").alias("duree_s"),
        F.count("*").alias("_n"))
    secs = F.greatest(F.col("duree_s"), F.lit(MIN_SECONDS))
    return agg.select(
        "run_id", "stage", "run_started", "succeeded", "failed", "skipped", "volume_octets", "lignes", "duree_s",
        (F.col("volume_octets") / secs).alias("debit_octets_par_s"),
        (F.col("lignes") / secs).alias("debit_lignes_par_s"),
        round_half_even(F.lit(100.0) * F.col("succeeded") / F.col("_n"), 1).alias("taux_succes_pct"))


def _metric(source: Column, key: str) -> Column:
    """A metric as a double when the JSON value is a number or numeric text, else null."""
    value = F.try_variant_get(source, f"$.{key}", "variant")
    kind = F.schema_of_variant(value)
    numeric = kind.rlike(r"^(BIGINT|INT|SMALLINT|TINYINT|DECIMAL.*|DOUBLE|FLOAT)$")
    text = F.try_variant_get(value, "$", "string")
    return (F.when(numeric, F.try_variant_get(value, "$", "double"))
            .when(kind == "STRING", parse_number(text)))


def run_log(outcomes: DataFrame) -> DataFrame:
    """One log row per outcome carrying a JSON report, with five metrics extracted.

    Metrics come from the report's 'summary' object when there is one, else from
    the report itself; an unparseable report gives null metrics.
    """
    rows = outcomes.where(F.col("report").isNotNull())
    doc = F.try_parse_json(F.col("report"))
    is_obj = F.coalesce(F.schema_of_variant(doc).startswith("OBJECT"), F.lit(False))
    summary = F.try_variant_get(doc, "$.summary", "variant")
    summary_obj = F.coalesce(F.schema_of_variant(summary).startswith("OBJECT"), F.lit(False))
    rows = rows.withColumn("_src", F.when(is_obj, F.when(summary_obj, summary).otherwise(doc)))
    volume = _metric(F.col("_src"), "volume_octets")
    return rows.select(
        "run_id", "stage", F.col("started_at").alias("run_started"),
        _metric(F.col("_src"), "duree_s").alias("duree_s"),
        F.when(F.abs(volume) < 9.2e18, volume).try_cast("long").alias("volume_octets"),
        _metric(F.col("_src"), "debit_lignes_par_s").alias("debit_lignes_par_s"),
        _metric(F.col("_src"), "debit_octets_par_s").alias("debit_octets_par_s"),
        _metric(F.col("_src"), "taux_succes_pct").alias("taux_succes_pct"),
        F.col("report").alias("payload"))


def append_report(outcomes: DataFrame, table: str, seconds: float) -> None:
    """Append one row per run of ``outcomes``, which took ``seconds`` as a whole, to the run log ``table``."""
    took = F.lit(max(float(seconds), MIN_SECONDS))
    summary = run_summary(outcomes).withColumns({
        "duree_s": took, "debit_octets_par_s": F.col("volume_octets") / took,
        "debit_lignes_par_s": F.col("lignes") / took})
    (summary.withColumn("payload", F.to_json(F.struct(F.struct(*summary.columns).alias("summary"))))
     .select(*RUN_LOG_COLUMNS).write.mode("append").parquet(table))


def degraded_runs(log: DataFrame, stage: str | None = "silver", threshold: float = 80.0,
                  limit: int = 20) -> DataFrame:
    """Newest runs whose success rate is below ``threshold`` or unknown (a top-k report)."""
    out = log
    if stage is not None:
        out = out.where(F.col("stage") == stage)
    out = out.where((F.col("taux_succes_pct") < threshold) | F.col("taux_succes_pct").isNull())
    return (out.select("run_id", "stage", "run_started", "taux_succes_pct")
            .orderBy(F.desc("run_started"), F.desc("run_id")).limit(limit))


def recent_run_metrics(log: DataFrame, stage: str | None = None, limit: int = 30) -> DataFrame:
    """Metrics of the newest runs (a top-k report); ``limit`` must be 1-200."""
    if not 1 <= limit <= 200:
        raise ValueError("limit must be between 1 and 200")
    out = log if stage is None else log.where(F.col("stage") == stage)
    return (out.select(*RUN_LOG_COLUMNS[:-1]).orderBy(F.desc("run_started"), F.desc("run_id")).limit(limit))
