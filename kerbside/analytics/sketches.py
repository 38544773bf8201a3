"""Approximate aggregations using mergeable sketches. Only sketches are shuffled, not raw values."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    count,
    from_json,
    inline,
    lit,
    percentile_approx,
    pmod,
    spark_partition_id,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    to_json,
    xxhash64,
)

from kerbside.functions.dates import month_start, to_local_date
from kerbside.functions.text import normalize_text
from kerbside.operators.relational import add_pushdown_barrier
from kerbside.plans.silver import SilverViews
from kerbside.schemas import DAY, MUNICIPALITY
from kerbside.storage.tables import ParquetTables

# Theta sketches keep 2^14 hashes: exact up to that cardinality, with about 0.8% error above it.
THETA_LOG_ENTRIES = 14

# Quantiles have a rank error of at most 0.1%.
QUANTILES = {"temp_p05": 0.05, "temp_p50": 0.5, "temp_p95": 0.95}
QUANTILE_ACCURACY = 1_000

# A problem is frequent if it accounts for at least 1/2,000 of all complaints. With this many
# counters, the sketch never undercounts and overcounts by less than 1/18,000 of all complaints.
FREQUENCY_THRESHOLD_DIVISOR = 2_000
FREQUENCY_COUNTERS = 49_000
MERGE_GROUPS = 256


def estimate_affected_blocks(incidents: DataFrame) -> DataFrame:
    """Estimate monthly and cumulative distinct city blocks with complaints per service area."""
    complaints = incidents.dropna(subset=["tipo", "subseccao"]).select(
        "area",
        month_start(to_local_date(col("dt_registo"))).alias("month_start"),
        # Sketches ignore empty strings, so hash the value to make sure they are counted.
        xxhash64("subseccao").alias("block"),
    )
    cumulative_window = Window.partitionBy("area").orderBy("month_start")
    cumulative_sketch = theta_union_agg("sketch", THETA_LOG_ENTRIES).over(
        cumulative_window
    )
    return (
        add_pushdown_barrier(complaints)
        .dropna(subset="month_start")
        .groupBy("area", "month_start")
        .agg(
            count("*").alias("complaints"),
            theta_sketch_agg("block", THETA_LOG_ENTRIES).alias("sketch"),
        )
        .withColumn("blocks", theta_sketch_estimate("sketch"))
        .withColumn("blocks_to_date", theta_sketch_estimate(cumulative_sketch))
        .drop("sketch")
    )


def estimate_temperature_percentiles(weather: DataFrame) -> DataFrame:
    """Estimate the p5, p50 and p95 hourly temperature per municipality and month."""
    readings = weather.dropna(subset=["concelho", "temperatura_c"]).select(
        normalize_text("concelho").alias(MUNICIPALITY),
        month_start(DAY).alias("month_start"),
        "temperatura_c",
    )
    quantiles = percentile_approx(
        "temperatura_c", list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    return (
        add_pushdown_barrier(readings)
        .dropna()
        .groupBy(MUNICIPALITY, "month_start")
        .agg(
            count("*").alias("readings"),
            *[quantiles[index].alias(name) for index, name in enumerate(QUANTILES)],
        )
    )


def find_frequent_problems(
    incidents: DataFrame, num_counters: int = FREQUENCY_COUNTERS
) -> DataFrame:
    """Find the (city block, type) pairs that account for at least 1/2,000 of all complaints.

    Each task builds one frequent-items sketch. The sketches are merged in two stages so that no
    single task has to merge the sketches of the whole cluster.
    """
    key_columns = ["subseccao", "tipo"]
    sketch_size = lit(num_counters)
    items = incidents.dropna(subset=key_columns).select(
        to_json(array(*key_columns)).alias("item"),
        pmod(spark_partition_id(), MERGE_GROUPS).alias("group"),
    )
    partial_sketches = items.groupBy("group").agg(
        call_function("approx_top_k_accumulate", col("item"), sketch_size).alias(
            "sketch"
        ),
        count("*").alias("rows"),
    )
    # Group by a constant so that empty input yields no rows rather than an empty sketch.
    merged = partial_sketches.groupBy(lit("all")).agg(
        call_function("approx_top_k_combine", col("sketch"), sketch_size).alias(
            "sketch"
        ),
        F.sum("rows").alias("all_complaints"),
    )
    # Overcounting can put slightly more than 2,000 pairs over the threshold, but never twice that.
    top_k = call_function(
        "approx_top_k_estimate", col("sketch"), lit(2 * FREQUENCY_THRESHOLD_DIVISOR)
    )
    key_values = from_json("item", "array<string>")
    return (
        merged.select(inline(top_k), "all_complaints")
        .filter(col("count") * FREQUENCY_THRESHOLD_DIVISOR >= col("all_complaints"))
        .select(
            *[key_values[index].alias(name) for index, name in enumerate(key_columns)],
            col("count").alias("estimated_complaints"),
            "all_complaints",
        )
    )


def approx_affected_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of city blocks with complaints by service area and month."""
    return estimate_affected_blocks(ParquetTables(spark, data_dir)["incidents"])


def approx_weather_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly thresholds for unusual cold and heat in each municipality."""
    return estimate_temperature_percentiles(SilverViews.over(spark, data_dir).weather)


def approx_frequent_problems(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the (city block, type) pairs that account for a large share of all complaints."""
    return find_frequent_problems(ParquetTables(spark, data_dir)["incidents"])
