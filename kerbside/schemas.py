"""Schemas for the bronze tables and the recorded API replies."""

from __future__ import annotations

from pyspark.sql.types import (
    BinaryType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
WHOLE = LongType()
REAL = DoubleType()
DATE = DateType()
LOCAL_TIME = TimestampNTZType()
STATUS = IntegerType()

# Join keys for the conformed tables: the date and the normalized municipality and parish names.
DAY = "data_referencia"
MUNICIPALITY = "concelho_norm"
PARISH = "freguesia_join_key"


def schema(**columns: DataType) -> StructType:
    """Build a schema in which every column is nullable."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def drop_fields(table_schema: StructType, *names: str) -> StructType:
    """Return the schema without the named fields."""
    return StructType([field for field in table_schema if field.name not in names])


PARISHES = schema(
    line_no=WHOLE, codigoine=TEXT, distrito=TEXT, concelho=TEXT, freguesia=TEXT
)

CENSUS_CELLS = schema(
    geocod=TEXT,
    geodsg=TEXT,
    dim_3=TEXT,
    dim_3_t=TEXT,
    dim_4=TEXT,
    dim_4_t=TEXT,
    dim_5=TEXT,
    dim_5_t=TEXT,
    valor=WHOLE,
    ano_referencia=TEXT,
)

INCIDENTS = schema(
    dt_registo=TEXT,
    area=TEXT,
    tipo=TEXT,
    subseccao=TEXT,
    latitude_subseccao=REAL,
    longitude_subseccao=REAL,
    freguesia=TEXT,
    loaded_on=DATE,
)

WEATHER_HOURS = schema(
    datetime=TEXT,
    temperatura_c=REAL,
    chuva_mm=REAL,
    vento_kmh=REAL,
    umidade_relativa=WHOLE,
    concelho=TEXT,
    loaded_on=DATE,
)

COUNCIL_POINTS = schema(
    objectid=WHOLE,
    cod_sig=TEXT,
    idtipo=WHOLE,
    tprs_desc=TEXT,
    fre_ab=TEXT,
    top_mod_1=TEXT,
    prsl_local=TEXT,
    se_anno_cad_data=TEXT,
    tprs_ab=TEXT,
    globalid=TEXT,
    x=REAL,
    y=REAL,
)

POINT_EDITIONS = schema(
    edition=DATE,
    objectid=WHOLE,
    cod_sig=TEXT,
    tprs_desc=TEXT,
    fre_ab=TEXT,
    top_mod_1=TEXT,
    x=REAL,
    y=REAL,
)

ROUTE_CONTAINERS = schema(
    objectid=WHOLE,
    cod_sig=TEXT,
    circuito_codigo=TEXT,
    circuito_residuo=TEXT,
    circuito_regra=TEXT,
    circuito_periodicidade=TEXT,
    circuito_hora_inicio=TEXT,
    ponto_recolha_tipo=TEXT,
    ponto_recolha_freguesia=TEXT,
    contentor_residuo=TEXT,
    contentor_capacidade=WHOLE,
    contentor_quantidade=WHOLE,
    contentor_total_litros=REAL,
    x=REAL,
    y=REAL,
)

MAP_NODES = schema(
    osm_id=WHOLE,
    lat=REAL,
    lon=REAL,
    amenity=TEXT,
    recycling_type=TEXT,
    recycling_glass=TEXT,
    recycling_glass_bottles=TEXT,
    recycling_paper=TEXT,
    recycling_cardboard=TEXT,
    recycling_plastic=TEXT,
    recycling_plastic_bottles=TEXT,
    recycling_plastic_packaging=TEXT,
    note=TEXT,
)

# Maps each material column to its OpenStreetMap tag.
MATERIAL_TAGS = {
    "recycling_glass": "recycling:glass",
    "recycling_glass_bottles": "recycling:glass_bottles",
    "recycling_paper": "recycling:paper",
    "recycling_cardboard": "recycling:cardboard",
    "recycling_plastic": "recycling:plastic",
    "recycling_plastic_bottles": "recycling:plastic_bottles",
    "recycling_plastic_packaging": "recycling:plastic_packaging",
}

API_REPLIES = schema(
    reply_id=WHOLE,
    service=TEXT,
    request_key=TEXT,
    varcd=TEXT,
    url=TEXT,
    status=STATUS,
    body=TEXT,
    failure=TEXT,
    fetched_at=LOCAL_TIME,
)

LAYER_PAGES = schema(
    page_id=WHOLE,
    layer_url=TEXT,
    kind=TEXT,
    result_offset=WHOLE,
    status=STATUS,
    body=TEXT,
    failure=TEXT,
    fetched_at=LOCAL_TIME,
)

DOWNLOADS = schema(
    download_id=WHOLE,
    url=TEXT,
    status=STATUS,
    media_type=TEXT,
    payload=BinaryType(),
    failure=TEXT,
    fetched_at=LOCAL_TIME,
)

CREW_ADDRESSES = schema(objectid=WHOLE, fre_ab=TEXT, top_mod_1=TEXT, prsl_local=TEXT)

TABLES = {
    "parishes": PARISHES,
    "census_cells": CENSUS_CELLS,
    "incidents": INCIDENTS,
    "weather_hours": WEATHER_HOURS,
    "council_points": COUNCIL_POINTS,
    "point_editions": POINT_EDITIONS,
    "route_containers": ROUTE_CONTAINERS,
    "map_nodes": MAP_NODES,
    "api_replies": API_REPLIES,
    "layer_pages": LAYER_PAGES,
    "downloads": DOWNLOADS,
    "crew_addresses": CREW_ADDRESSES,
}
