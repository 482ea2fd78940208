"""Per-license history: follow-ups, streaks, transitions, time to failure, attribute versions and status snapshots."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from platewatch.functions.outcomes import is_failure, is_pass, result_key
from platewatch.functions.text import name_key
from platewatch.operators.lookups import join_aggregate
from platewatch.operators.sequences import with_window_columns
from platewatch.schemas import PRIMARY_KEY
from platewatch.sources.stored import StoredTable
from platewatch.sources.tables import read_published
from platewatch.sources.workspace import checkpoint, work_folder

LICENSE_KEY = ["license_"]
VISIT_ORDER = ["inspection_date", PRIMARY_KEY]


def visits(inspections: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Select the license, date, id and ``extra_cols`` of inspections with a non-null license and date."""
    valid_inspections = inspections.where(
        F.isnotnull("license_") & F.isnotnull("inspection_date")
    )
    return valid_inspections.select(*LICENSE_KEY, *VISIT_ORDER, *extra_cols)


def find_follow_ups(inspections: DataFrame) -> DataFrame:
    """Return each failure with the license's next inspection and next pass, and the days until each."""
    lead_cols = {
        "next": F.struct(*VISIT_ORDER, "results"),
        "pass": F.when(is_pass(), F.struct(*VISIT_ORDER)),
    }
    history = with_window_columns(
        visits(inspections, "results"), LICENSE_KEY, VISIT_ORDER, after=lead_cols
    )
    return history.where(is_failure()).select(
        PRIMARY_KEY,
        "license_",
        "inspection_date",
        F.col("next")[PRIMARY_KEY].alias("next_id"),
        F.col("next.results").alias("next_results"),
        F.datediff("next.inspection_date", "inspection_date").alias("days_to_next"),
        F.col("pass")[PRIMARY_KEY].alias("pass_id"),
        F.datediff("pass.inspection_date", "inspection_date").alias("days_to_pass"),
    )


def find_failure_streaks(inspections: DataFrame, min_length: int = 2) -> DataFrame:
    """Find streaks of consecutive failures per license. A streak is ``ongoing`` if no inspection has ended it."""
    # Gaps and islands: failures belong to the same streak exactly when they share the next non-failing inspection.
    lead_cols = {"ended_by": F.when(~F.col("failed"), F.col(PRIMARY_KEY))}
    history = with_window_columns(
        visits(inspections, is_failure().alias("failed")),
        LICENSE_KEY,
        VISIT_ORDER,
        after=lead_cols,
    )
    sort_key = F.struct(*VISIT_ORDER)
    streaks = (
        history.where("failed")
        .groupBy("license_", "ended_by")
        .agg(
            F.min(sort_key).alias("first"),
            F.max(sort_key).alias("last"),
            F.count("*").alias("failures"),
        )
    )
    return streaks.where(F.col("failures") >= min_length).select(
        "license_",
        F.col("first")[PRIMARY_KEY].alias("first_id"),
        F.col("last")[PRIMARY_KEY].alias("last_id"),
        F.col("first.inspection_date").alias("first_date"),
        F.col("last.inspection_date").alias("last_date"),
        "failures",
        F.isnull("ended_by").alias("ongoing"),
    )


def transitions(inspections: DataFrame) -> DataFrame:
    """Compute the count, probability and mean days of transitions between a license's normalised results."""
    results = visits(
        inspections.where(F.isnotnull("results")), result_key().alias("to_result")
    )
    lag_cols = {
        "from_result": F.col("to_result"),
        "from_date": F.col("inspection_date"),
    }
    transition_stats = checkpoint(
        with_window_columns(results, LICENSE_KEY, VISIT_ORDER, before=lag_cols)
        .where(F.isnotnull("from_result"))
        .groupBy("from_result", "to_result")
        .agg(
            F.count("*").alias("transitions"),
            F.avg(F.datediff("inspection_date", "from_date")).alias("mean_days"),
        )
    )
    outgoing_totals = transition_stats.groupBy("from_result").agg(
        F.sum("transitions").alias("departures")
    )
    probability = (F.col("transitions") / F.col("departures")).alias("probability")
    return join_aggregate(transition_stats, outgoing_totals, ["from_result"]).select(
        "from_result", "to_result", "transitions", probability, "mean_days"
    )


def compute_survival_intervals(inspections: DataFrame) -> DataFrame:
    """Return each interval from a pass to the license's next failure: initial ``risk``, ``days`` and ``failed`` flag.

    An interval without a failure is right-censored at the license's last inspection.
    """
    outcomes = visits(
        inspections, "risk", is_pass().alias("passed"), is_failure().alias("failed")
    )
    # An interval covers the inspections that share the same next failure, starting at their first pass.
    lead_cols = {"ended_by": F.when(F.col("failed"), F.struct(*VISIT_ORDER))}
    first_pass = F.min(F.when(F.col("passed"), F.struct(*VISIT_ORDER, "risk")))
    intervals = (
        with_window_columns(outcomes, LICENSE_KEY, VISIT_ORDER, after=lead_cols)
        .where(~F.col("failed"))
        .groupBy("license_", "ended_by")
        .agg(first_pass.alias("first"), F.max("inspection_date").alias("last_date"))
        .where(F.isnotnull("first"))
    )
    days = F.datediff(
        F.coalesce("ended_by.inspection_date", "last_date"), "first.inspection_date"
    )
    return intervals.select(
        "license_",
        "first.risk",
        days.alias("days"),
        F.isnotnull("ended_by").alias("failed"),
    )


def compute_survival_curves(intervals: DataFrame) -> DataFrame:
    """Compute a Kaplan-Meier curve per risk level. Pre-aggregation limits each curve to one row per duration."""
    event_counts = F.count_if("failed").alias("failed"), F.count_if(
        ~F.col("failed")
    ).alias("censored")
    counts_by_duration = (
        intervals.where(F.isnotnull("risk")).groupBy("risk", "days").agg(*event_counts)
    )
    risk_window = Window.partitionBy("risk")
    at_risk = (
        F.sum(F.col("failed") + F.col("censored"))
        .over(risk_window.orderBy(F.desc("days")))
        .alias("at_risk")
    )
    survival = F.product((F.col("at_risk") - F.col("failed")) / F.col("at_risk")).over(
        risk_window.orderBy("days")
    )
    return counts_by_duration.select(
        "risk", "days", at_risk, "failed", "censored"
    ).withColumn("survival", survival)


def build_attribute_history(inspections: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each license's name, address and risk. A version is valid until the next."""
    tracked_cols = ["dba_name", "address", "risk"]
    attributes = F.struct(*(name_key(name).alias(name) for name in tracked_cols))
    history = with_window_columns(
        visits(inspections, attributes.alias("values")),
        LICENSE_KEY,
        VISIT_ORDER,
        before={"previous": F.col("values")},
        remaining={"visits_left": F.lit(1)},
    )
    version_starts = checkpoint(
        history.where(~F.col("values").eqNullSafe(F.col("previous"))).drop("previous")
    )
    versions = with_window_columns(
        version_starts,
        LICENSE_KEY,
        VISIT_ORDER,
        after={
            "valid_to": F.col("inspection_date"),
            "left_afterwards": F.col("visits_left"),
        },
        running={"version": F.lit(1)},
    )
    return versions.select(
        "license_",
        "version",
        "values.*",
        F.col("inspection_date").alias("valid_from"),
        "valid_to",
        (F.col("visits_left") - F.coalesce("left_afterwards", F.lit(0))).alias(
            "inspections"
        ),
    )


def license_register(inspections: DataFrame, as_of: date) -> DataFrame:
    """Return each license's latest attributes, inspection statistics and days since last inspection as of a date."""
    attribute_cols = ["dba_name", "address", "zip", "risk", "results"]
    latest = F.struct(
        F.col(PRIMARY_KEY).alias("last_id"),
        F.col("inspection_date").alias("last_date"),
        *attribute_cols,
    )
    return (
        visits(inspections.where(F.col("inspection_date") <= as_of), *attribute_cols)
        .groupBy("license_")
        .agg(
            F.max_by(latest, F.struct(*VISIT_ORDER)).alias("latest"),
            F.min("inspection_date").alias("first_date"),
            F.count("*").alias("inspections"),
            F.count_if(is_failure()).alias("failures"),
        )
        .select("license_", "latest.*", "first_date", "inspections", "failures")
        .withColumn("days_since", F.datediff(F.lit(as_of), "last_date"))
    )


def failed_inspection_follow_up(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the next inspection and the time to the next pass for every failed inspection.

    A license's inspections are ordered by date and id. A pass with conditions counts as a pass, and follow-up
    columns are null if that inspection has not happened yet.
    """
    return find_follow_ups(read_published(spark, data_dir))


def failure_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find licenses with consecutive failed inspections.

    One row per streak of two or more failures. Any other result ends a streak, but a long time gap does not.
    """
    return find_failure_streaks(read_published(spark, data_dir))


def result_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute result transitions between consecutive inspections of the same license.

    One row per pair of consecutive results, with the probability of the second given the first and the mean
    days between them.
    """
    return transitions(read_published(spark, data_dir))


def time_to_failure_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the time to failure after a pass for each risk level, to guide inspection scheduling.

    One row per risk and duration in ``days``. ``survival`` estimates the fraction that have not failed by then.
    Businesses that never failed count as ``at_risk`` until their last inspection, where they are ``censored``.
    """
    return compute_survival_curves(
        compute_survival_intervals(read_published(spark, data_dir))
    )


def license_attribute_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each license's name, address and risk history as versions with validity dates (SCD Type 2).

    One row per license and version. Changes in case or surrounding whitespace do not start a new version, and the
    current version has a null ``valid_to``.
    """
    return build_attribute_history(read_published(spark, data_dir))


def license_current_status(
    spark: SparkSession, data_dir: str, as_of: date = date(2025, 5, 1)
) -> DataFrame:
    """Write and return a snapshot of license status as of a date.

    One row per license, with the attributes of its latest inspection up to that date, its inspection and failure
    counts, and the days since its last inspection.
    """
    snapshot_table = StoredTable(spark, work_folder(spark, "license-register"))
    return snapshot_table.replace(
        license_register(read_published(spark, data_dir), as_of)
    )
