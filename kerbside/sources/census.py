"""Build census indicator requests and parse the data cells in their replies."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    exists,
    explode,
    get,
    inline,
    lit,
    map_contains_key,
    map_entries,
    size,
    struct,
)

from kerbside import schemas
from kerbside.functions.json_text import items, is_object_start, parse_json
from kerbside.functions.numbers import parse_as
from kerbside.functions.text import classify
from kerbside.operators.maps import widen_map
from kerbside.operators.relational import get_latest_per_key
from kerbside.sources.endpoints import EXAMPLE_ENDPOINTS, Endpoints
from kerbside.sources.replies import (
    REQUEST_KEY_COLUMNS,
    ExtractResult,
    join_latest_replies,
    get_latest_replies,
    apply_rejection_checks,
    filter_rejected,
    build_requests,
    valid_body,
)
from kerbside.storage.scratch import materialize
from kerbside.storage.tables import ParquetTables

# Maps each statistics office indicator code to its target bronze dataset.
INDICATORS = {
    "0011638": "populacao_idade_sexo",
    "0012582": "edificios",
    "0011697": "populacao_escolaridade",
}

CELL_TYPE = "map<string,string>"
CELL_FIELDS = schemas.drop_fields(schemas.CENSUS_CELLS, "ano_referencia")


def build_census_requests(geography: DataFrame) -> DataFrame:
    """Build one request per indicator and municipality code."""
    return _explode_indicators(build_requests("census", geography, "codigoine"))


def plan_census_requests(parishes: DataFrame, endpoints: Endpoints) -> DataFrame:
    """Build census requests with URLs, using each code's most recently introduced name."""
    by_code_and_name = parishes.dropna(subset="codigoine").groupBy(
        "codigoine", "concelho"
    )
    first_seen = by_code_and_name.agg(F.min("line_no").alias("line_no"))
    indicator_code = col("varcd")
    municipality_code = col("codigoine")
    return _explode_indicators(
        get_latest_per_key(first_seen, ["codigoine"], ["line_no"])
    ).select(
        municipality_code,
        indicator_code,
        classify(
            [(indicator_code == code, dataset) for code, dataset in INDICATORS.items()]
        ).alias("dataset"),
        "concelho",
        endpoints.census_url(indicator_code, municipality_code).alias("url"),
    )


def parse_indicator(replies: DataFrame) -> DataFrame:
    """Replace each body with ``years``, an array of (year, cells), handling three JSON formats.

    The first item's ``Dados`` field is either a map of year to cells or an array of cells. If it
    is absent, the items themselves are the cells. The year is null in the last two formats.
    """
    body_items = col("listed")
    first_item = get("listed", 0)

    def wrap_with_null_year(cells: Column) -> Column:
        return array(
            struct(lit(None).cast("string").alias("key"), cells.alias("value"))
        )

    data = first_item["Dados"]
    years = classify(
        [
            (
                is_object_start(data),
                map_entries(parse_json(data, f"map<string,array<{CELL_TYPE}>>")),
            ),
            (
                map_contains_key(first_item, "Dados"),
                wrap_with_null_year(items(data, CELL_TYPE)),
            ),
        ],
        wrap_with_null_year(body_items),
    )
    parsed = replies.withColumn("listed", items(valid_body(), CELL_TYPE)).withColumn(
        "years", years
    )
    has_cells = exists("years", lambda year: size(year["value"]) > 0).eqNullSafe(True)
    return apply_rejection_checks(parsed.drop("body", "listed"), (~has_cells, "empty"))


def flatten_indicator(parsed: DataFrame) -> DataFrame:
    """Explode to ``(varcd, codigoine, ano_referencia, cell)``, with each cell's fields in a map."""
    by_year = parsed.select(
        "varcd", col("request_key").alias("codigoine"), inline("years")
    )
    return by_year.select(
        "varcd",
        "codigoine",
        col("key").alias("ano_referencia"),
        explode("value").alias("cell"),
    )


def extract_census(replies: DataFrame, geography: DataFrame) -> ExtractResult:
    """Extract the cells of all indicators for the municipalities in ``geography``."""
    latest_replies = get_latest_replies(replies, "census", keys=REQUEST_KEY_COLUMNS)
    parsed = materialize(
        parse_indicator(
            join_latest_replies(
                build_census_requests(geography), latest_replies, REQUEST_KEY_COLUMNS
            )
        )
    )
    return ExtractResult(flatten_indicator(parsed), filter_rejected(parsed))


def to_typed_cells(cells: DataFrame) -> DataFrame:
    """Parse the known fields of each cell into typed columns."""
    typed_columns = [
        parse_as(col("cell")[field.name], field.dataType).alias(field.name)
        for field in CELL_FIELDS
    ]
    return cells.select("varcd", "codigoine", *typed_columns, "ano_referencia")


def pivot_cells(cells: DataFrame, indicator: str) -> DataFrame:
    """Pivot one indicator's cells to wide format, with a column for every field present."""
    indicator_cells = cells.filter(col("varcd") == indicator).drop("varcd")
    return widen_map(indicator_cells, "cell", reserved=CELL_FIELDS.names)


def census_request_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the census requests for the ingested parishes without sending them (dry run)."""
    return plan_census_requests(
        ParquetTables(spark, data_dir)["parishes"], EXAMPLE_ENDPOINTS
    )


def _explode_indicators(municipalities: DataFrame) -> DataFrame:
    return municipalities.withColumn("varcd", explode(lit(list(INDICATORS))))
