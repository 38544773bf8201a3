"""Change history (SCD Type 2) and snapshot synchronization for official recycling sites."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_sort,
    arrays_zip,
    broadcast,
    coalesce,
    col,
    collect_set,
    inline,
    lag,
    max_by,
    size,
    struct,
)

from kerbside.functions.geo import distance_m, mercator_to_degrees
from kerbside.functions.text import classify
from kerbside.operators.ranking import assign_run_ids
from kerbside.operators.relational import get_latest_per_key
from kerbside.operators.spatial import COORDINATE_COLUMNS, filter_valid_coordinates
from kerbside.storage.tables import ParquetTables
from kerbside.storage.warehouse import Warehouse

SITES_TABLE = "recycling_sites"
SITE_CHANGES_TABLE = "recycling_site_changes"
SITE_HISTORY_TABLE = "recycling_site_history"

SITE_VALUE_COLUMNS = ("tprs_desc", "fre_ab", "top_mod_1", "x", "y")


def deduplicate_sites(
    points: DataFrame, partition_cols: Sequence[str] = ()
) -> DataFrame:
    """Keep the row with the highest ``objectid`` per site code and partition; drop null codes."""
    with_site_code = points.dropna(subset="cod_sig").select(
        *partition_cols, "cod_sig", "objectid", *SITE_VALUE_COLUMNS
    )
    return get_latest_per_key(
        with_site_code, [*partition_cols, "cod_sig"], ["objectid"]
    ).drop("objectid")


def build_site_history(editions: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history with one row per site version.

    A version is a run of consecutive editions in which the site is unchanged. ``valid_to`` is the
    first edition in which the site changed or was absent, and is null for a current version.
    """
    # Safe to collect and broadcast: one entry per publication date, regardless of the site count.
    edition_dates = editions.agg(array_sort(collect_set("edition")).alias("edition"))
    shifted_dates = edition_dates.withColumn(
        "next_edition", F.slice("edition", 2, size("edition"))
    )
    next_editions = shifted_dates.select(inline(arrays_zip("edition", "next_edition")))
    site_snapshots = deduplicate_sites(editions, ["edition"]).join(
        broadcast(next_editions), "edition"
    )
    versions = assign_run_ids(
        site_snapshots.withColumn("values", struct(*SITE_VALUE_COLUMNS)),
        ["cod_sig"],
        "edition",
        lambda previous: (previous("next_edition") == col("edition"))
        & (previous("values") == col("values")),
        name="version_no",
    )
    return (
        versions.groupBy("cod_sig", "version_no", *SITE_VALUE_COLUMNS)
        .agg(
            F.min("edition").alias("valid_from"),
            max_by("next_edition", "edition").alias("valid_to"),
        )
        .select("cod_sig", "version_no", "valid_from", "valid_to", *SITE_VALUE_COLUMNS)
    )


def find_relocations(history: DataFrame) -> DataFrame:
    """Return site versions that moved since the previous version with valid coordinates."""
    coordinates = mercator_to_degrees(col("x"), col("y"))
    version_window = Window.partitionBy("cod_sig").orderBy("version_no")
    distance = distance_m(
        *[lag(name).over(version_window) for name in COORDINATE_COLUMNS],
        *map(col, COORDINATE_COLUMNS),
    )
    return (
        filter_valid_coordinates(
            history.withColumns(dict(zip(COORDINATE_COLUMNS, coordinates)))
        )
        .select(
            "cod_sig",
            col("valid_from").alias("moved_by"),
            lag("top_mod_1").over(version_window).alias("from_street"),
            col("top_mod_1").alias("to_street"),
            distance.alias("distance_m"),
        )
        .filter(col("distance_m") > 0)
    )


def detect_site_changes(stored_sites: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Diff the stored sites against a layer snapshot and return a ``change_kind`` per site code."""
    old, new = col("old"), col("new")
    old_sites = stored_sites.select("cod_sig", struct(*SITE_VALUE_COLUMNS).alias("old"))
    new_sites = deduplicate_sites(snapshot).select(
        "cod_sig", struct(*SITE_VALUE_COLUMNS).alias("new")
    )
    change_rules = [
        (old.isNull(), "insert"),
        (new.isNull(), "delete"),
        (old != new, "update"),
    ]
    return (
        old_sites.join(new_sites, "cod_sig", "full")
        .withColumn("values", coalesce(new, old))
        .select(
            "cod_sig", classify(change_rules, "keep").alias("change_kind"), "values.*"
        )
    )


def sync_sites(warehouse: Warehouse, snapshot: DataFrame) -> DataFrame:
    """Sync the sites table with a full layer snapshot and return the action taken for each site.

    The change set is written before it is applied, so it remains as the audit log of this sync.
    """
    is_initial_load = not warehouse.exists(SITES_TABLE)
    change_kind = col("change_kind")
    stored_sites = snapshot.limit(0) if is_initial_load else warehouse.read(SITES_TABLE)
    changes = warehouse.replace(
        SITE_CHANGES_TABLE, detect_site_changes(stored_sites, snapshot)
    )
    if is_initial_load or not changes.filter(change_kind != "keep").isEmpty():
        warehouse.replace(
            SITES_TABLE, changes.filter(change_kind != "delete").drop(change_kind)
        )
    return changes


def council_point_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the version history of every site across the layer's editions."""
    history = build_site_history(ParquetTables(spark, data_dir)["point_editions"])
    return Warehouse.scratch(spark).replace(SITE_HISTORY_TABLE, history)


def site_relocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the recycling sites that moved between editions, with the distance moved."""
    return find_relocations(
        build_site_history(ParquetTables(spark, data_dir)["point_editions"])
    )


def council_layer_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the latest edition's sites, sync them with the current layer and return the changes."""
    tables = ParquetTables(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    editions = tables["point_editions"]
    latest_edition = editions.filter(
        col("edition") == editions.select(F.max("edition")).scalar()
    )
    warehouse.replace(SITES_TABLE, deduplicate_sites(latest_edition))
    return sync_sites(warehouse, tables["council_points"])
