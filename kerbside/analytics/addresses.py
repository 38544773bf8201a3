"""Standardization and fuzzy matching of free-text recycling point addresses."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    count,
    get,
    isnull,
    lit,
    regexp_extract,
    regexp_extract_all,
    replace,
    struct,
    transform,
    upper,
)

from kerbside.functions.text import classify, empty_as_null, normalize_text
from kerbside.operators.fuzzy import edit_distance_join
from kerbside.operators.joins import salted_join
from kerbside.operators.relational import (
    count_by,
    add_pushdown_barrier,
    union_all,
    fill_nulls_with_zero,
)
from kerbside.schemas import PARISH
from kerbside.storage.scratch import materialize_to_table
from kerbside.storage.tables import ParquetTables

# Portuguese street types and their common abbreviations, in normalized form.
STREET_TYPES = {
    "alameda": ("al",),
    "avenida": ("av", "avda"),
    "azinhaga": ("az", "azinh"),
    "bairro": ("br", "bº"),
    "beco": ("bc",),
    "calcada": ("calc", "cc"),
    "caminho": ("cam",),
    "estrada": ("estr", "est"),
    "largo": ("lg", "lgo"),
    "praca": ("pc", "pca"),
    "praceta": ("pct", "pcta"),
    "rua": ("r",),
    "travessa": ("tv", "trav"),
}

# Titles within street names and their abbreviations.
TITLES = {
    "almirante": ("alm",),
    "doutor": ("dr",),
    "doutora": ("dra", "drª"),
    "engenheiro": ("eng", "engº"),
    "general": ("gen",),
    "padre": ("pe",),
    "professor": ("prof",),
    "santa": ("sta", "stª"),
    "santo": ("sto", "stº"),
    "sao": ("s",),
}

# Stopwords that appear inconsistently in street names.
STREET_STOPWORDS = ("da", "das", "de", "do", "dos")

# Labels that can precede a number in a location description, and their abbreviations.
NUMBERED_LOCATION_TYPES = {
    "bloco": ("bl",),
    "cais": (),
    "lote": ("lt",),
    "parque": (),
    "porta": ("n", "nº", "n º", "num", "numero"),
}

# Phrases that describe a location relative to a landmark.
SPATIAL_RELATIONS = {
    "opposite": ("frente", "defronte", "ft", "fte"),
    "beside": ("ao lado", "junto", "jt"),
    "behind": ("atras", "traseiras"),
    "corner": ("esquina", "cruzamento"),
    "between": ("entre",),
}


def words(text: Column | str) -> Column:
    """Split normalized text into separate word and number tokens, dropping punctuation."""
    return regexp_extract_all(normalize_text(text), lit(r"\p{L}+|\d+"), 0)


def expand_abbreviation(
    word: Column, abbreviations: Mapping[str, Sequence[str]]
) -> Column:
    """Return the full form of a known word or abbreviation, or null if it is unknown."""
    return classify(
        [(word.isin(full, *variants), full) for full, variants in abbreviations.items()]
    )


def standardize_addresses(points: DataFrame) -> DataFrame:
    """Add standardized columns for the street (``top_mod_1``) and location (``prsl_local``).

    ``address_key`` is the same for any two spellings of a street that differ only in case, accents,
    punctuation, abbreviations or stopwords: "Av. Dr. João de Sá" and "AVENIDA DOUTOR JOAO SA".
    """
    street_tokens = col("street_words")
    location = col("spot")
    parsed = points.withColumns(
        {
            "street_words": words("top_mod_1"),
            "spot": array_join(words("prsl_local"), " "),
        }
    )
    street_type = expand_abbreviation(get(street_tokens, 0), STREET_TYPES)
    parsed = add_pushdown_barrier(parsed).withColumn("street_type", street_type)

    name_tokens = F.filter(
        street_tokens,
        lambda word, position: ~word.isin(*STREET_STOPWORDS)
        & ((position > 0) | isnull("street_type")),
    )
    expanded_tokens = transform(
        name_tokens, lambda word: coalesce(expand_abbreviation(word, TITLES), word)
    )

    labels = [
        label
        for full, variants in NUMBERED_LOCATION_TYPES.items()
        for label in (full, *variants)
    ]
    number_pattern = rf"(?:^| )({'|'.join(labels)}) (\d+(?: [a-z]$)?)"
    relation_rules = [
        (location.rlike(rf"(?:^| )(?:{'|'.join(phrases)})(?: |$)"), relation)
        for relation, phrases in SPATIAL_RELATIONS.items()
    ]
    number = upper(replace(regexp_extract(location, number_pattern, 2), lit(" ")))
    return parsed.withColumn(
        "street_name", empty_as_null(array_join(expanded_tokens, " "))
    ).select(
        *points.columns,
        "street_type",
        "street_name",
        empty_as_null(concat_ws(" ", "street_type", "street_name")).alias(
            "address_key"
        ),
        empty_as_null(location).alias("spot_key"),
        classify(relation_rules).alias("spot_relation"),
        expand_abbreviation(
            regexp_extract(location, number_pattern, 1), NUMBERED_LOCATION_TYPES
        ).alias("number_kind"),
        empty_as_null(number).alias("spot_number"),
    )


def match_streets(
    addresses: DataFrame, points: DataFrame, max_edits: int = 2
) -> DataFrame:
    """Fuzzy-match each address to the official streets in its parish.

    Returns the number of candidates within ``max_edits`` and the closest match. Streets are
    deduplicated first, so each is matched once regardless of how many addresses or points share it.
    """

    def extract_streets(df: DataFrame, street_col: str) -> DataFrame:
        parish = normalize_text("fre_ab").alias(PARISH)
        street = col("address_key").alias(street_col)
        return materialize_to_table(
            standardize_addresses(df).select("objectid", parish, street)
        )

    input_streets = extract_streets(addresses, "street")
    join_keys = [PARISH, "street"]
    official_streets = (
        extract_streets(points, "official_street").drop("objectid").dropna()
    )
    official_streets = count_by(
        official_streets, official_streets.columns, "official_points"
    )
    distinct_streets = input_streets.select(join_keys).dropna().distinct()
    text_cols = ("street", "official_street")
    candidates = edit_distance_join(
        distinct_streets, official_streets, [PARISH], text_cols, max_edits
    )
    nearest = F.min(struct("edits", "official_street", "official_points")).alias(
        "nearest"
    )
    best_matches = materialize_to_table(
        candidates.groupBy(join_keys).agg(count("*").alias("candidates"), nearest)
    )
    match_cols = [
        f"nearest.{name}" for name in ("official_street", "edits", "official_points")
    ]
    matched = salted_join(input_streets, best_matches, join_keys, keep_unmatched=True)
    return fill_nulls_with_zero(
        matched.select("objectid", "candidates", *match_cols),
        ["candidates", "official_points"],
    )


def match_crew_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each crew-reported address to an official street, tolerating typos."""
    tables = ParquetTables(spark, data_dir)
    return match_streets(tables["crew_addresses"], tables["council_points"])


def standardize_point_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize point addresses in every ``edition``; a null edition is the current layer."""
    tables = ParquetTables(spark, data_dir)
    points = union_all([tables["point_editions"], tables["council_points"]])
    return standardize_addresses(
        points.select("edition", "objectid", "cod_sig", "top_mod_1", "prsl_local")
    )
