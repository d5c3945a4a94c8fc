"""Small corpora for the tests. All texts are synthetic."""

import random
import zlib
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from tallyhouse.llm.corpus import SCHEMAS

# The operators' output and intermediate column names, plus some names that need quoting.
CONFLICTING_COLUMNS = """
    score spans lang_pred secrets fingerprint node kept keep_id text_sha256 ids decoded words ends
    start piece item pool offset sequence_id content count bucket _salt _part a.b back`tick
""".split()


def random_text(seed: int, num_words: int) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("abcdefgh", k=rng.randint(1, 4))) for _ in range(num_words)
    )


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "One",
    "one",
    "one ",
    "Two  WORDS, twice.\nTwo words",
    "ΣΑΣ İß é é 😀   x\x00y 漢字",
    "it's 1234 <|endoftext|>, <|startoftext|>ed <|ENDOFTEXT|>",
    "o" * 70_000,
    random_text(0, 30_000),
    random_text(0, 30_000),
]
# The texts above, plus extreme ids, a duplicate row, an id with two texts, and null ids.
EDGE_CASE_ROWS = [
    *enumerate(EDGE_CASE_TEXTS),
    (-(2**63), "One"),
    (2**63 - 1, "last"),
    (20, "repeated row"),
    (20, "repeated row"),
    (21, "first of two texts"),
    (21, "the other"),
    (None, "last"),
    (None, "no id"),
]


def make_arrow_table(schema: str, rows: list[tuple]) -> pa.Table:
    """Build an Arrow table, filling omitted trailing columns with nulls."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )


def make_df(
    spark: SparkSession, rows: list[tuple], schema: str = SCHEMAS["documents"]
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(schema, rows)).repartition(2)


def add_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(dict.fromkeys(CONFLICTING_COLUMNS, F.lit("other")))


def write_tables(data_dir: Path, **tables: list[tuple]) -> str:
    for name, rows in tables.items():
        pq.write_table(
            make_arrow_table(SCHEMAS[name], rows), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def ask(data_dir: str, sql: str) -> list[tuple]:
    """Run a DuckDB query against the corpus tables in ``data_dir``."""
    with duckdb.connect() as connection:
        connection.create_function(
            "crc32", lambda x: zlib.crc32(x.encode()), ["TEXT"], "BIGINT"
        )
        for name in SCHEMAS:
            if (path := Path(data_dir, f"{name}.parquet")).exists():
                connection.execute(f"CREATE VIEW {name} AS SELECT * FROM '{path}'")
        return connection.execute(sql).fetchall()


def reference_token_ids(path: str, texts: list[str | None]) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(path)
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]
