"""Parish name checks across sources: spelling variants, and unmatched or ambiguous join keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    explode,
    flatten,
    isnull,
    length,
    lit,
    min_by,
    position,
    regexp_extract_all,
    regexp_replace,
    right,
    rlike,
    struct,
    substr,
    transform,
)

from kerbside.functions.text import classify, normalize_text, register_functions
from kerbside.operators.joins import salted_join
from kerbside.operators.relational import (
    count_by,
    add_pushdown_barrier,
    spread,
    sum_by,
    union_all,
    exclude_keys,
    fill_nulls_with_zero,
)
from kerbside.operators.spine import Period
from kerbside.plans import silver
from kerbside.plans.gold import REPORTING_PERIOD, filing_date
from kerbside.plans.silver import SilverViews
from kerbside.schemas import PARISH
from kerbside.storage.scratch import materialize_to_table
from kerbside.storage.tables import ParquetTables, TableSource

# The parish name column of each bronze table.
NAME_COLUMNS = {
    "parishes": "freguesia",
    "incidents": "freguesia",
    "council_points": "fre_ab",
    "route_containers": "ponto_recolha_freguesia",
}

# An abbreviation must share its first letter and a suffix of this length with the full name.
MATCH_SUFFIX_LENGTH = 5

SPELLING_KEYS_SQL = """
    SELECT source_table, spelling, normalizar_texto(spelling) AS name_key, row_count,
           official.name_key IS NOT NULL AS listed
    FROM {spellings}
    LEFT JOIN (
        SELECT normalizar_texto(freguesia) AS name_key FROM {parishes}
        GROUP BY normalizar_texto(freguesia)
    ) AS official ON official.name_key = normalizar_texto(spelling)
    WHERE spelling IS NOT NULL
"""


def count_spellings(
    tables: TableSource, table_names: Sequence[str] = tuple(NAME_COLUMNS)
) -> DataFrame:
    """Count rows per source table and spelling, so callers normalize per spelling, not per row."""
    spellings = union_all(
        tables[table_name]
        .select(lit(table_name), NAME_COLUMNS[table_name])
        .toDF("source_table", "spelling")
        for table_name in table_names
    )
    return count_by(spellings, spellings.columns, "row_count")


def find_unmatched_keys(tables: TableSource) -> DataFrame:
    """Return complaint and point name keys missing from the geography dimension, with a reason."""
    sources = {
        "incidents": tables["incidents"].dropna(subset="tipo"),
        "council_points": tables["council_points"],
    }
    spelling_counts = count_spellings(sources, list(sources)).withColumn(
        "name_key", _spelling_key()
    )
    dimension_keys = silver.get_parish_keys(SilverViews(tables).geography).toDF(
        "name_key"
    )
    official_keys = (
        _get_official_keys(tables["parishes"])
        .toDF("name_key")
        .withColumn("listed", lit(True))
    )
    reason_rules = [(isnull("name_key"), "no_name"), (col("listed"), "no_population")]
    return (
        exclude_keys(
            sum_by(spelling_counts, ["source_table", "name_key"], ["row_count"]),
            dimension_keys,
        )
        .join(official_keys, "name_key", "left")
        .withColumn("reason", classify(reason_rules, "unknown_name"))
        .select("source_table", "name_key", "reason", "row_count")
    )


def find_ambiguous_keys(
    geography: DataFrame, incidents: DataFrame, period: Period = REPORTING_PERIOD
) -> DataFrame:
    """Return duplicate name keys in the dimension and the complaint overcount that each causes."""
    duplicate_keys = (
        geography.dropna(subset="freguesia_norm")
        .groupBy("freguesia_norm")
        .agg(
            count("*").alias("parish_rows"),
            count_distinct("codigoine").alias("municipalities"),
        )
        .filter(col("parish_rows") > 1)
    )
    incident_dates = incidents.select(PARISH, filing_date()).toDF(
        "freguesia_norm", "day"
    )
    in_period = add_pushdown_barrier(incident_dates).filter(period.holds(col("day")))
    complaint_counts = count_by(in_period, ["freguesia_norm"], "complaints")
    key_counts = fill_nulls_with_zero(
        duplicate_keys.join(complaint_counts, "freguesia_norm", "left"), ["complaints"]
    )
    return key_counts.withColumn(
        "overcounted", col("complaints") * (col("parish_rows") - 1)
    )


def resolve_aliases(tables: TableSource) -> DataFrame:
    """Match each unofficial name key to the shortest official key it may abbreviate.

    An official key is a candidate if it shares the alias's first letter and last five letters, and
    contains the alias as a subsequence. Only the letters a to z are compared.
    """
    official_keys = _get_official_keys(tables["parishes"])
    spellings = count_spellings(tables, ["incidents", "council_points"]).dropna()
    key_counts = sum_by(spellings, [_spelling_key().alias("alias_key")], ["row_count"])
    aliases = materialize_to_table(
        exclude_keys(key_counts, official_keys.toDF("alias_key"))
    )

    shortest_key = min_by("official_key", struct(length("letters"), "official_key"))
    best_matches = (
        _find_alias_candidates(aliases.select("alias_key"), official_keys)
        .groupBy("alias_key")
        .agg(count("*").alias("candidates"), shortest_key.alias("official_key"))
    )
    return fill_nulls_with_zero(
        aliases.join(best_matches, "alias_key", "left"), ["candidates"]
    )


def _find_alias_candidates(aliases: DataFrame, official_keys: DataFrame) -> DataFrame:
    """Join each alias to the official keys it may abbreviate, including their ``letters``.

    Many names can share a prefix and suffix, so those alone are not a selective join key. However,
    any two letters of an alias must appear in the same order in a candidate. Names are therefore
    indexed by prefix, suffix and ordered letter pair, and each alias joins only on its rarest pair.
    """
    blocking_keys = ["ends", "pair"]
    index = materialize_to_table(_build_blocking_index(official_keys, "official_key"))
    rarest_pair = min_by("pair", struct(coalesce("names", lit(0)), "pair")).alias(
        "pair"
    )
    # Possessive quantifiers skip to the next letter without backtracking, so matching is linear.
    subsequence_pattern = concat(lit("^"), regexp_replace("letters", ".", "[^$0]*+$0"))
    lookups = materialize_to_table(
        _build_blocking_index(aliases, "alias_key")
        .join(count_by(index, blocking_keys, "names"), blocking_keys, "left")
        .groupBy("alias_key", "letters", "alphabet", "ends")
        .agg(rarest_pair)
        .select(
            "alias_key",
            *blocking_keys,
            col("alphabet").alias("needed"),
            subsequence_pattern.alias("pattern"),
        )
    )
    has_all_letters = col("alphabet").bitwiseAND(col("needed")) == col("needed")
    return salted_join(lookups, index, blocking_keys).filter(
        has_all_letters & rlike("letters", "pattern")
    )


def _build_blocking_index(names: DataFrame, key_col: str) -> DataFrame:
    """Build an index with one row per name and distinct ordered ``pair`` of its ``letters``.

    Names with fewer than ``MATCH_SUFFIX_LENGTH`` letters are skipped. ``ends`` is the first letter
    plus the suffix, and ``alphabet`` is a bitmask of the letters in the name.
    """
    letters = col("letters")

    def get_distinct_chars(text: Column) -> Column:
        return array_distinct(regexp_extract_all(text, lit("."), 0))

    def build_pairs(first: Column) -> Column:
        remainder = substr(letters, position(first, letters) + 1)
        return transform(
            get_distinct_chars(remainder), lambda second: concat(first, second)
        )

    def set_letter_bit(mask: Column, letter: Column) -> Column:
        return mask + F.pow(2, F.ascii(letter) - ord("a")).cast("int")

    return (
        spread(names)
        .withColumn("letters", regexp_replace(key_col, "[^a-z]", ""))
        .filter(length(letters) >= MATCH_SUFFIX_LENGTH)
        .withColumn(
            "ends",
            concat(letters.substr(1, 1), right(letters, lit(MATCH_SUFFIX_LENGTH))),
        )
        .withColumn(
            "alphabet", aggregate(get_distinct_chars(letters), lit(0), set_letter_bit)
        )
        .withColumn(
            "pair",
            explode(flatten(transform(get_distinct_chars(letters), build_pairs))),
        )
    )


def recoverable_rows(tables: TableSource) -> DataFrame:
    """Count unmatched rows whose alias has exactly one candidate, per official key and source."""
    unambiguous_aliases = resolve_aliases(tables).filter(col("candidates") == 1)
    return (
        find_unmatched_keys(tables)
        .join(
            unambiguous_aliases.select(
                col("alias_key").alias("name_key"), "official_key"
            ),
            "name_key",
        )
        .groupBy("official_key", "source_table")
        .agg(count("*").alias("aliases"), F.sum("row_count").alias("recoverable_rows"))
    )


def sql_parish_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every parish name spelling with its key, computed by the registered SQL function."""
    tables = ParquetTables(spark, data_dir)
    register_functions(spark)
    spellings = count_spellings(tables)
    return spark.sql(
        SPELLING_KEYS_SQL, spellings=spellings, parishes=tables["parishes"]
    )


def unmatched_parish_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the complaints and points dropped from the fact table by an unmatched parish name."""
    return find_unmatched_keys(ParquetTables(spark, data_dir))


def ambiguous_parish_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the parish names whose complaints are counted more than once in the fact table."""
    views = SilverViews.over(spark, data_dir)
    return find_ambiguous_keys(views.geography, views.incidents)


def parish_alias_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most likely official parish for each abbreviated or incorrectly spaced name."""
    return resolve_aliases(ParquetTables(spark, data_dir))


def alias_recoverable_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the complaints and points each parish would gain by accepting unambiguous aliases."""
    return recoverable_rows(ParquetTables(spark, data_dir))


def _spelling_key() -> Column:
    return normalize_text("spelling")


def _get_official_keys(parishes: DataFrame) -> DataFrame:
    named_parishes = parishes.dropna(subset="freguesia")
    return named_parishes.select(
        normalize_text("freguesia").alias("official_key")
    ).distinct()
