"""Complaint analytics by area and time: rollups, rankings, spikes and recurring problems.

Complaints are always pre-aggregated by day or month before any join or window function, so
high-volume parishes do not cause data skew.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    datediff,
    desc,
    grouping,
    lit,
    unix_date,
)

from kerbside.functions.dates import month_start, to_local_date
from kerbside.functions.numbers import ratio
from kerbside.functions.text import classify
from kerbside.operators.ranking import assign_run_ids, add_rank_counts, top_k_per_group
from kerbside.operators.relational import (
    count_by,
    add_pushdown_barrier,
    sum_by,
    compute_num_partitions,
)
from kerbside.plans import gold, silver
from kerbside.plans.silver import SilverViews
from kerbside.schemas import PARISH
from kerbside.storage.scratch import materialize
from kerbside.storage.tables import ParquetTables

# A spike needs at least MIN_SPIKE_COMPLAINTS and more than SPIKE_FACTOR times the trailing daily
# mean. The baseline window needs MIN_ACTIVE_DAYS with complaints for that mean to be meaningful.
BASELINE_DAYS = 28
MIN_SPIKE_COMPLAINTS = 10
SPIKE_FACTOR = 3
MIN_ACTIVE_DAYS = 14

# Minimum number of days with complaints in an episode, and maximum gap between consecutive ones.
MIN_EPISODE_DAYS = 3
MAX_EPISODE_GAP_DAYS = 3

COMPLAINTS_PER_TASK = 500_000


def count_monthly_incidents(incidents: DataFrame) -> DataFrame:
    """Count complaints, collection requests and pest reports by month and parish, without nulls."""
    month = month_start(gold.filing_date()).alias("month_start")
    projected = add_pushdown_barrier(
        incidents.select(month, PARISH, "is_pedido_recolha", "is_pragas")
    )
    return (
        projected.dropna()
        .groupBy("month_start", PARISH)
        .agg(
            count("*").alias("total_queixas"),
            F.sum("is_pedido_recolha").alias("queixas_recolha"),
            F.sum("is_pragas").alias("queixas_pragas"),
        )
    )


def roll_up_complaints(geography: DataFrame, incidents: DataFrame) -> DataFrame:
    """Roll up monthly complaints to parish, municipality, district and overall totals.

    Complaints are counted the same way as in the fact table.
    """
    geo_cols = ["distrito", "concelho", "freguesia"]
    measures = ["total_queixas", "queixas_recolha", "queixas_pragas"]
    parent_levels = zip(geo_cols, ("all", "district", "municipality"))
    level = classify(
        [(grouping(geo_col) == 1, name) for geo_col, name in parent_levels], "parish"
    )
    grouping_sets = [
        ["month_start", *geo_cols[:depth]] for depth in range(len(geo_cols) + 1)
    ]
    return (
        count_monthly_incidents(incidents)
        .join(geography, col(PARISH) == col("freguesia_norm"))
        .groupingSets(grouping_sets, "month_start", *geo_cols)
        .agg(level.alias("geo_level"), *[F.sum(name).alias(name) for name in measures])
        .select("month_start", "geo_level", *geo_cols, *measures)
    )


def get_top_complaint_types(incidents: DataFrame, k: int = 5) -> DataFrame:
    """Return the top ``k`` complaint types per parish key, with their share of the parish total."""
    projected = add_pushdown_barrier(incidents.select(PARISH, "tipo")).dropna()
    type_counts = materialize(count_by(projected, [PARISH, "tipo"], "complaints"))
    totals = sum_by(type_counts, [PARISH], ["complaints"]).toDF(PARISH, "total")
    return (
        top_k_per_group(
            type_counts, [PARISH], [desc("complaints"), "tipo"], k, "rank_no"
        )
        .join(totals, PARISH)
        .withColumn("share", col("complaints") / col("total"))
        .select(PARISH, "rank_no", "tipo", "complaints", "share")
    )


def rank_by_complaints_per_litre(
    geography: DataFrame, incidents: DataFrame, capacity: DataFrame
) -> DataFrame:
    """Rank parishes by complaints per litre each month; parishes with no capacity rank first."""
    complaints = col("total_queixas")
    litres = coalesce("capacidade_total_litros", lit(0))
    complaint_rate = ratio(1000 * complaints, litres)
    parish_months = materialize(
        count_monthly_incidents(incidents)
        .join(silver.get_parish_keys(geography), PARISH)
        .join(capacity, PARISH, "left")
        .select(
            "month_start",
            col(PARISH).alias("freguesia_norm"),
            complaints.alias("complaints"),
            litres.alias("litres"),
            complaint_rate.alias("complaints_per_1000_litres"),
            complaint_rate.isNotNull().alias("has_capacity"),
            (-coalesce(complaint_rate, complaints)).alias("ease"),
        )
    )
    order_cols = ["has_capacity", "ease"]
    ranked = add_rank_counts(parish_months, ["month_start"], order_cols)
    rank = (col("ahead") + 1).cast("int")
    return ranked.withColumn("rank_no", rank).drop(*order_cols, "ahead", "tied")


def find_spikes(daily_counts: DataFrame) -> DataFrame:
    """Find days when a parish's complaint count far exceeds its trailing four-week mean."""
    baseline_window = Window.partitionBy(PARISH).orderBy(unix_date("data_ref"))
    baseline_window = baseline_window.rangeBetween(-BASELINE_DAYS, -1)
    daily_total = col("total_queixas")
    trailing_total = col("earlier")
    baseline = trailing_total / BASELINE_DAYS
    return (
        daily_counts.dropna()
        .withColumn("earlier", F.sum(daily_total).over(baseline_window))
        .withColumn("active_days", count("*").over(baseline_window).cast("int"))
        .filter(
            (daily_total >= MIN_SPIKE_COMPLAINTS)
            & (col("active_days") >= MIN_ACTIVE_DAYS)
        )
        .filter(daily_total * BASELINE_DAYS > trailing_total * SPIKE_FACTOR)
        .withColumns({"baseline": baseline, "times_baseline": daily_total / baseline})
        .select(
            PARISH, "data_ref", daily_total, "baseline", "active_days", "times_baseline"
        )
    )


def find_episodes(
    landed_incidents: DataFrame, rows_per_task: int = COMPLAINTS_PER_TASK
) -> DataFrame:
    """Sessionize landed complaints into episodes by city block and complaint type.

    Few complaints share a block, type and day, so a partial aggregation holds nearly all its input
    in memory. Rows are therefore repartitioned first, with the day included in the key to spread
    high-volume blocks across tasks.
    """
    group_cols = ["subseccao", "tipo"]
    num_partitions = compute_num_partitions(landed_incidents, rows_per_task)
    dated = landed_incidents.dropna(subset=group_cols).select(
        *group_cols, to_local_date(col("dt_registo")).alias("day")
    )
    repartitioned = (
        add_pushdown_barrier(dated).dropna().repartition(num_partitions, *dated.columns)
    )
    daily_counts = count_by(repartitioned, dated.columns, "complaints").repartition(
        num_partitions, *group_cols
    )
    runs = assign_run_ids(
        daily_counts,
        group_cols,
        "day",
        lambda lag: datediff("day", lag("day")) <= MAX_EPISODE_GAP_DAYS,
    )
    return (
        runs.groupBy(*group_cols, "run_no")
        .agg(
            F.min("day").alias("first_day"),
            F.max("day").alias("last_day"),
            count("*").cast("int").alias("active_days"),
            F.sum("complaints").alias("complaints"),
        )
        .filter(col("active_days") >= MIN_EPISODE_DAYS)
        .drop("run_no")
    )


def monthly_complaint_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly complaint counts at every geographic level, for dashboards."""
    views = SilverViews.over(spark, data_dir)
    return roll_up_complaints(views.geography, views.incidents)


def top_complaint_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most frequent complaint types in each parish."""
    return get_top_complaint_types(SilverViews.over(spark, data_dir).incidents)


def parish_pressure_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank parishes each month by complaints relative to installed capacity."""
    views = SilverViews.over(spark, data_dir)
    return rank_by_complaints_per_litre(
        views.geography, views.incidents, gold.aggregate_landed_capacity(views.landed)
    )


def complaint_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the days with a complaint spike in each parish."""
    return find_spikes(gold.daily_parish_incidents(spark, data_dir))


def recurring_problem_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return episodes of repeated complaints of the same type at the same city block."""
    return find_episodes(ParquetTables(spark, data_dir)["incidents"])
