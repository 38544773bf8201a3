"""Edge cases for every input table. All data, including malformed responses, is synthetic."""

from __future__ import annotations

import math
import random
from datetime import date, timedelta

from kerbside import schemas
from tests.builders import hourly, page, read_records, records, make_reply

PARISH_SPELLINGS = [
    *(
        "Belém",
        " BELEM ",
        "Bele\u0301m",
        "\u3000belém\u00a0",
        "\tBelém",
        "Ventosa",
        "Ota",
        "Zebra",
    ),
    *(
        "Águas Livres",
        "A.Livres",
        "ÁguasLivres",
        "Livres",
        "São Vicente",
        "S.Vicente",
        "Sª Ana",
    ),
    *("Đông Hà", "Ἀθῆναι", "Санкт-Йорг", "𝒜stral", "", " ", "N/A", None),
]
MUNICIPALITY_SPELLINGS = [
    "NORTE",
    " norte ",
    "Sertã",
    "SERTA",
    "SUL",
    "Nenhures",
    "",
    None,
]
EDGE_CASE_TIMESTAMPS = [
    *(
        "2024-02-29",
        "29-02-2024",
        "2025-02-29",
        "31-04-2025",
        "2025-12-30 23:59:59",
        "2025-12-31",
    ),
    *(
        "2022-12-31T23:59",
        "2023-01-01T00:00:00",
        "2025-12-31T23:00",
        "2026-01-01T00:00",
    ),
    *(
        "2025-07-01T24:00",
        "2025-07-01 10:60",
        "2025-07-01 10:00:60",
        "2025-07-01T10:30",
    ),
    *(
        "2025-7-1",
        " 2025-07-01",
        "2025-07-01\n",
        "2025-07-01T10",
        "2025-07-01T10:00Z",
        "2025",
    ),
    *(
        "01-07-2025 10:00",
        "0000-01-01",
        "2018-11-04T00:30",
        "1500-03-01",
        "9999-01-01",
        "",
        None,
    ),
]
INCIDENT_TYPES = [
    "Recolha de pragas",
    "DOENÇAS",
    "doencas",
    "doenc\u0327as",
    "recolher",
    "",
    " ",
    None,
]
SCHEDULE_RULES = [
    *(
        "6ªfeira a 2ª",
        "2ª a 4ª a 6ª",
        "SÁBADO À domingo",
        "3ª a 3ª",
        "2ª-feira a 6ª",
        "12ª e 7ª",
    ),
    *(
        "2ª a todos os dias",
        "domingoa3ª",
        " 4ª\u00a0feira  a  5ª ",
        "2ª até 6ª",
        "nunca",
        "",
        None,
    ),
]
CSV_SPECIAL_STRINGS = [
    '"',
    '""',
    "a,b",
    "a\r\nb",
    "a\rb",
    "\n",
    "\\",
    '\\"',
    " x ",
    "#",
    "\ufeff",
    "",
]
START_TIMES = [
    "0:00",
    "6:05",
    "06:05",
    "23:59",
    "24:00",
    "6:5",
    "6:05 ",
    "6:05:00",
    "",
    None,
]
SITE_CODES = ["0042", "42", "42.0", "7", "", None]
LITRES = [0.5, 1.5, 2.5, -3.5, 0.0, 140.0, 2147483647.4, 2147483647.5, 1e12, None]
BOOLEAN_TAG_VALUES = ["yes", "YES", "True", "1", "no", " yes", "yes;no", "", None]
INVALID_COORDINATES = [
    (0.0, 10.0),
    (10.0, -0.0),
    (None, 10.0),
    (91.0, 10.0),
    (10.0, -180.5),
]
CLUSTER_CENTRES = [(38.7, -9.1), (-16.8, 179.9995), (89.998, 40.0), (0.0005, 0.0005)]


def load_with_edge_cases(input_dir: str) -> dict[str, list[dict]]:
    """Read every input table from a directory and append its edge-case records."""
    rng = random.Random(7)
    edge_cases = {
        "parishes": _build_parishes(),
        "census_cells": _generate_census_cells(rng),
        "incidents": _incidents(rng),
        "weather_hours": _generate_hourly_weather(rng),
        "council_points": _generate_council_points(rng),
        "point_editions": _generate_point_editions(rng),
        "route_containers": _generate_route_containers(rng),
        "map_nodes": _generate_map_nodes(rng),
        "api_replies": _build_geography_replies() + _build_other_replies(),
        "layer_pages": _build_layer_pages(),
    }
    return {
        name: read_records(input_dir, name) + edge_cases.get(name, [])
        for name in schemas.TABLES
    }


def _sample_records(rng: random.Random, count: int, **choices: list) -> list[dict]:
    return [
        {name: rng.choice(values) for name, values in choices.items()}
        for _ in range(count)
    ]


def _generate_coordinates(rng: random.Random, count: int) -> list[tuple]:
    """Generate coordinates near a town, the antimeridian, a pole and (0, 0), plus invalid ones."""
    coordinates = []
    for latitude, longitude in rng.choices(CLUSTER_CENTRES, k=count):
        spread = rng.choice([0.0003, 0.0018])
        longitude += rng.uniform(-3, 3) * spread / math.cos(math.radians(latitude))
        coordinates.append(
            (latitude + rng.uniform(-1, 1) * spread, (longitude + 180) % 360 - 180)
        )
    return coordinates + INVALID_COORDINATES


def _build_parishes() -> list[dict]:
    return records(
        "codigoine concelho freguesia",
        *[
            ("01", "NORTE", name)
            for name in ("Belém", "Belém", "Ventosa", "Zebra", "", None)
        ],
        ("01", "Norte ", "Águas Livres"),
        ("01", "NORTE", "Águas Muito Livres"),
        ("02", "SERTÃ", "Ventosa"),
        ("02", None, "São Vicente"),
        ("03", "SUL", "Ota"),
        ("04", "ENORME", "Đông Hà"),
        ("05", "VAZIO", "Ἀθῆναι"),
        ("06", "NULO", "Санкт-Йорг"),
        ("a b/ç", "OUTRO", "N/A"),
        (None, "SEM CÓDIGO", "𝒜stral"),
    )


def _generate_census_cells(rng: random.Random) -> list[dict]:
    totals = records(
        "geocod dim_3 dim_3_t valor ano_referencia",
        ("01", "T", "HM", 900, "2021"),
        ("01", "T", None, 800, "2011"),
        ("02", None, "HM", 50, None),
        ("03", "1", "H", 7, "2021"),
        ("04", "T", "HM", 2**31 - 1, "2021"),
        ("04", "T", "HM", 1, "2021"),
        ("05", "T", "HM", 0, "2021"),
        ("06", "T", "HM", None, "2021"),
        (None, "T", "HM", 5, "2021"),
    )
    details = _sample_records(
        rng,
        120,
        geocod=["01", "02", "05", "07", None],
        dim_3=["T", "1", "2", None],
        dim_4=["1", "5", None],
        dim_5=["T", "4"],
        valor=[1, 2, None],
        ano_referencia=["2021", "2011", None],
    )
    return [{**cell, "dim_4": "T", "dim_5": "T"} for cell in totals] + details


def _incidents(rng: random.Random) -> list[dict]:
    days = [
        str(date(2025, 12, 30) - timedelta(days=days_ago)) for days_ago in range(40)
    ]
    incidents = _sample_records(
        rng,
        4_000,
        dt_registo=EDGE_CASE_TIMESTAMPS + days + days[:1] * 6,
        area=["Limpeza", "", None],
        tipo=INCIDENT_TYPES,
        subseccao=["007", "7", "", None],
        freguesia=PARISH_SPELLINGS,
        loaded_on=[
            date(2025, 9, 30),
            date(2025, 12, 15),
            date(2025, 12, 16),
            date(2026, 1, 1),
        ],
        place=_generate_coordinates(rng, 90),
    )
    coordinate_columns = ("latitude_subseccao", "longitude_subseccao")
    return [{**row, **dict(zip(coordinate_columns, row["place"]))} for row in incidents]


def _generate_hourly_weather(rng: random.Random) -> list[dict]:
    hours = [
        f"2025-12-{day:02}T{hour:02}:00" for day in range(1, 31) for hour in (0, 1, 23)
    ]
    readings = _sample_records(
        rng,
        1_500,
        datetime=EDGE_CASE_TIMESTAMPS + hours,
        concelho=MUNICIPALITY_SPELLINGS,
        temperatura_c=[-0.0, 0.0, 12.5, 20.1, 31.9, 32.0, None, None],
        chuva_mm=[0.0, 0.1, 9.9, None],
        vento_kmh=[1.0, None],
        umidade_relativa=[50, None],
        loaded_on=[date(2025, 9, 30), date(2025, 10, 1), date(2026, 1, 1)],
    )
    return readings + [
        {**row, "loaded_on": date(2025, 12, 31)} for row in readings[:200]
    ]


def _generate_council_points(rng: random.Random) -> list[dict]:
    def to_web_mercator(latitude: float | None, longitude: float) -> dict:
        y = latitude and math.asinh(math.tan(math.radians(latitude))) * 6_378_137
        return {"x": math.radians(longitude) * 6_378_137, "y": y}

    points = _sample_records(
        rng,
        60,
        cod_sig=SITE_CODES,
        fre_ab=PARISH_SPELLINGS,
        prsl_local=CSV_SPECIAL_STRINGS,
        place=_generate_coordinates(rng, 25),
    )
    return [{**row, **to_web_mercator(*row["place"])} for row in points]


def _generate_point_editions(rng: random.Random) -> list[dict]:
    return _sample_records(
        rng,
        60,
        edition=[date(2024, 1, 1), *[date(2025, month, 1) for month in (5, 7, 9, 11)]],
        cod_sig=[*SITE_CODES, "gone"],
        tprs_desc=["Ilha", "Ilha", "ilha", None],
        x=[0.0, -0.0],
    )


def _generate_route_containers(rng: random.Random) -> list[dict]:
    return _sample_records(
        rng,
        150,
        cod_sig=SITE_CODES + [f"stop {n}" for n in range(150)],
        circuito_codigo=["Á", "Z", "a", "", None] + [f"R{n}" for n in range(30)],
        circuito_regra=SCHEDULE_RULES,
        circuito_periodicidade=["DIÁRIO", "Diario", "Dia\u0301rio", None],
        circuito_hora_inicio=START_TIMES,
        ponto_recolha_freguesia=PARISH_SPELLINGS,
        contentor_residuo=["Vidro", "vidro", None],
        contentor_total_litros=LITRES,
    ) + _sample_records(rng, 40, cod_sig=SITE_CODES, contentor_total_litros=LITRES)


def _generate_map_nodes(rng: random.Random) -> list[dict]:
    tags = dict.fromkeys(schemas.MATERIAL_TAGS, BOOLEAN_TAG_VALUES)
    nodes = _sample_records(rng, 200, place=_generate_coordinates(rng, 150), **tags)
    return [{**row, **dict(zip(("lat", "lon"), row["place"]))} for row in nodes]


def _build_geography_replies() -> list[dict]:
    municipalities = [
        {"nome": "Straße", "codigoine": "g1", "ine": "no"},
        {"nome": "Dois", "ine": 2},
        {"nome": "Três", "codigoine": None, "ine": "no"},
        {"nome": "Quatro", "codigoine": ""},
        *(
            "Cinco",
            "Cinco",
            "Seis",
            "Sete",
            "Oito",
            "Nove",
            "Dez",
            "",
            None,
            {"ine": "x"},
        ),
    ]
    return [
        make_reply("district", "évora", {"municipios": municipalities}),
        make_reply("district", "Perdido", {"municipios": ["Dois"]}),
        make_reply("district", "Perdido", None, 503),
        make_reply("district", "Torto", {"municipios": {"nome": "Dois"}}),
        make_reply("municipality", "Três", {"ine": "g3"}),
        make_reply("municipality", "Quatro", "", 404),
        make_reply("municipality", "Cinco", {"codigoine": None, "ine": "no"}),
        make_reply("municipality", "Seis", '{"codigoine":"no"'),
        make_reply("municipality", "Sete", []),
        make_reply("parishes", "Straße", {"freguesias": ["A", "A", None, "", 7]}),
        make_reply("parishes", "Dois", ' \n["B"] '),
        make_reply("parishes", "Três", {"freguesias": None, "results": ["no"]}),
        make_reply("parishes", "Quatro", {"results": ["D"]}),
        make_reply("parishes", "Cinco", ["no"], 429),
        make_reply("parishes", "Seis", []),
        make_reply("parishes", "Sete", "null"),
        make_reply("parishes", "Oito", ["no"], None),
        make_reply("parishes", "Nove", '["no"] trailing'),
    ]


def _build_other_replies() -> list[dict]:
    cell = {
        "geocod": "g1",
        "dim_3": "T",
        "dim_4": "T",
        "dim_5": "T",
        "ano_referencia": "no",
    }
    values = [
        {**cell, "valor": value} for value in ("12", 13, "-4", "1.5", "x", "", None)
    ]
    tags = {
        "amenity": "recycling",
        "note": "",
        "NOTE": "b",
        "a.b": None,
        "lat": "n",
        "osm_id": "9",
    }
    nodes = [
        {"id": 1, "lat": 1.5, "lon": 2, "tags": tags},
        {
            "id": 2,
            "lat": 1.5,
            "tags": {"Amenity": "recycling", "lon": "3.5", "note": "Á"},
        },
        {"id": 3, "tags": {"amenity": "Recycling", "note": "Z"}},
        {"id": 4, "tags": None},
        {"id": 5, "tags": {"`": "", "": "", "search_area": ""}},
    ]
    resources = [
        {"format": " csv"},
        {"format": None},
        {},
        {"format": "Csv"},
        {"format": "EXCEL"},
    ]
    bodies = [
        "",
        "{",
        "{'a':1}",
        '{"a":1}}',
        "[1] [2]",
        "7",
        '"text"',
        "{ }",
        "[[]]",
        None,
    ]
    return [
        make_reply(
            "census",
            "g1",
            [{"Dados": {"2011": values, "2021": values[:1]}}],
            varcd="0011697",
        ),
        make_reply(
            "census", "g1", [{"Dados": values}, {"Dados": values}], varcd="0011638"
        ),
        make_reply("census", "g1", values, varcd="0012582"),
        make_reply("census", "2", {"Dados": values}, varcd="0011697"),
        make_reply("census", "2", [{"Dados": None}], varcd="0011638"),
        make_reply(
            "census", "2", [{"Dados": {"2011": None, "2021": [{}]}}], varcd="0012582"
        ),
        make_reply("census", "g3", values, varcd="other"),
        make_reply(
            "geocode", "DOIS", [{"lat": "38.5", "lon": -9}, {"lat": "1", "lon": "1"}]
        ),
        make_reply("geocode", "TRÊS", [{"lat": "0.0", "lon": "1"}]),
        make_reply("geocode", "QUATRO", [{"lat": "1d", "lon": "1"}]),
        make_reply("geocode", "CINCO", {"lat": "1", "lon": "1"}),
        make_reply("geocode", "SEIS", [{"lat": "1e1", "lon": ".5"}]),
        make_reply("geocode", "SETE", [{"lat": "1", "lon": "1"}]),
        make_reply("weather", "DOIS", hourly(["2025-01-01T00:00", "old"], [1.5, 2.5])),
        make_reply(
            "weather",
            "DOIS",
            hourly(["2025-01-01T00:00"] * 2 + [None, ""], [3, None, 5, 6]),
        ),
        make_reply("weather", "TRÊS", hourly(["2025-01-01T00:00"])),
        make_reply(
            "weather", "SEIS", hourly(["2025-01-01T00:00"], relative_humidity_2m=[80.0])
        ),
        make_reply("weather", "SEIS", hourly(["2025-01-01T00:00"], rain=[])),
        make_reply("weather", "Texts", hourly(["a", "b", "c"], ["1.5", "n/a", 2])),
        make_reply("weather", "Empty", hourly([])),
        make_reply("weather", "Null", hourly([], rain=None)),
        make_reply("weather", "Bare", {"hourly": {}}),
        make_reply("map", "one", {"elements": nodes}),
        make_reply("map", "two", {"elements": nodes[:1], "error": None}),
        make_reply(
            "catalog", "first", {"success": True, "result": {"resources": resources}}
        ),
        make_reply(
            "catalog",
            "second",
            {"success": True, "result": {"resources": resources[:4]}},
        ),
        make_reply(
            "catalog", "quoted", {"success": "true", "result": {"resources": resources}}
        ),
        make_reply("catalog", "hollow", {"success": True, "result": None}),
        *[make_reply("map", f"broken {n}", body) for n, body in enumerate(bodies)],
        *[
            make_reply("municipality", f"broken {n}", body)
            for n, body in enumerate(bodies)
        ],
    ]


def _build_layer_pages() -> list[dict]:
    features = [
        {
            "attributes": {"ObjectId": 1, "COD_SIG": 42, "X": 1.5, "y": 2},
            "geometry": {"x": 3.5},
        },
        {
            "attributes": {"OBJECTID": 2, "COD_SIG": 42.5, "x": 1},
            "geometry": {"x": None},
        },
        {"attributes": {"OBJECTID": 3, "cod_sig": "", "NOVO": [1]}, "geometry": None},
    ]
    return [
        page("odd features", 0, {"features": features}),
        page("odd features", 0, {"features": features}, kind="routes"),
        *(page("empty end", 0, 1000), page("empty end", 1000, {"features": None})),
        *(
            page("empty end", 2000, 5),
            page("empty end", 500, 5),
            page("empty end", -1000, 5),
        ),
        *(page("hole", 0, 1001), page("hole", 2000, 1)),
        page("no start", 1000, 1),
        *(page("relapse", 0, 1), page("relapse", 0, None, None)),
        *(page("recovery", 0, "", 500), page("recovery", 0, 1)),
        page("null error", 0, {"error": None, "features": features}),
        page("list", 0, []),
        page("cut", 0, '{"features":[{"attributes":{}}]'),
    ]
