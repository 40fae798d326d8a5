"""Small test corpora. All texts are synthetic."""

import random
import re
from collections.abc import Iterable, Sequence

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadstead.operators.frames import create_small_df

# Column names that the operators use internally, plus one that needs quoting.
CLASHING_NAMES = (
    "_block",
    "_row",
    "_rows",
    "_salt",
    "a.b",
    "count",
    "fingerprint",
    "n_tokens",
    "row",
    "score",
    "size",
    "spans",
    "start",
    "tokens",
    "toxic",
    "weight",
    "words",
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "Two\u00a0words ONLY",
    "\x00 nul \x1c and \x85 next \u2028 line",
    "Ünï ÇÖDÉ İı ß 😀 漢字 e\u0301 \ufeff",
    "<|endoftext|> <s> </s> a<|endoftext|>b",
]


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(seed: int, num_words: int, vocabulary: int = 5000) -> str:
    """Generate a deterministic text of `num_words` synthetic words."""
    rng = random.Random(seed)
    syllables = ["ka", "ro", "mu", "ve", "zan", "pe", "dor", "fu", "wy", "che"]
    word_ids = (str(rng.randrange(vocabulary)) for _ in range(num_words))
    return " ".join(
        "".join(syllables[int(digit)] for digit in word_id) for word_id in word_ids
    )


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit("clash") for name in CLASHING_NAMES})


def documents(
    spark: SparkSession,
    rows: Iterable[Sequence],
    schema: str = "doc_id bigint, text string",
) -> DataFrame:
    """Create a multi-partition DataFrame with extra clashing columns that must not affect any operator."""
    return with_clashing_columns(create_small_df(spark, rows, schema).repartition(3))


def table(source: str, name: str) -> list[dict]:
    return pq.read_table(f"{source}/{name}.parquet").to_pylist()


def fetch_sql_rows(source: str, name: str, query: str) -> list[tuple]:
    connection = duckdb.connect()
    connection.read_parquet(f"{source}/{name}.parquet").create_view(name)
    return connection.sql(query).fetchall()
