"""Helpers for building small test corpora. All text is synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "pages": "page_id bigint, url string, html string",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
    "embeddings": "vec_id bigint, embedding array<float>",
}
# Column names that the operators use internally, added to inputs to test for collisions.
CONFLICTING_COLUMN_NAMES = (
    "key row blob fingerprint findings size copies score place page part order terms vector leader"
).split() + ["a.b"]

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "Two WORDS",
    "ÉCOLE École İstanbul ß\N{NO-BREAK SPACE}x \N{GRINNING FACE} 中文 \x00 \x1c end",
]


def generate_text(seed: int, num_words: int) -> str:
    """Generate random words of one to three syllables, deterministically for a given seed."""
    rng = random.Random(seed)
    syllables = "ba de fi go hu ka le mi no pu ra se ti vo zu ção".split()
    word_syllables = (
        rng.choices(syllables, k=rng.randint(1, 3)) for _ in range(num_words)
    )
    return " ".join(map("".join, word_syllables))


def build_arrow_table(rows: Iterable[tuple], schema: str) -> pa.Table:
    """Build an Arrow table from a table name or DDL schema, padding short rows with nulls."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(SCHEMAS.get(schema, schema)))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )


def create_df(
    spark: SparkSession, rows: Iterable[tuple], schema: str = "documents"
) -> DataFrame:
    return spark.createDataFrame(build_arrow_table(rows, schema))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *[lit(name).alias(name) for name in CONFLICTING_COLUMN_NAMES])


def write_corpus(output_dir: Path, **tables: Iterable[tuple]) -> str:
    """Write all corpus tables with the conflicting columns added. Omitted tables are empty."""
    for name in SCHEMAS:
        table = build_arrow_table(tables.get(name, []), name)
        for column in CONFLICTING_COLUMN_NAMES:
            table = table.append_column(
                column, pa.array([column] * table.num_rows, pa.string())
            )
        pq.write_table(table, output_dir / f"{name}.parquet")
    return str(output_dir)


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
