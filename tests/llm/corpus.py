"""Small test corpora and reference implementations of the operators. All text is synthetic."""

import os
import random
import re
import string
from collections.abc import Callable, Sequence
from functools import cache
from itertools import combinations
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from tailrace.llm.texts import WORD_PATTERN
from tailrace.llm.tokens import DEFAULT_TOKENIZER
from tailrace.session import create_local_dataframe
from tests.comparison import assert_arrow_tables_equal

# Names of the operators' internal columns, plus two names that require quoting.
CONFLICTING_COLUMN_NAMES = (
    "row row_key node group draw count cell lines verdict label a.b c`d".split()
)
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "one",
    "\x00",
    "Ünï ✓ 𝒜\u00a0 x\u2003\u2003y",
    "x" * 5000,
]


def make_random_text(seed: int, num_words: int) -> str:
    """Generate words of random letters, so that texts from different seeds share no passage."""
    rng = random.Random(seed)
    lengths = (rng.randint(2, 9) for _ in range(num_words))
    return " ".join("".join(rng.choices(string.ascii_lowercase, k=n)) for n in lengths)


def replace_random_words(text: str, seed: int, num_edits: int) -> str:
    """Return the text with `num_edits` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split(" ")
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = make_random_text(rng.getrandbits(40), 1)
    return " ".join(words)


def documents(
    spark: SparkSession, rows, schema: str = "doc_id LONG, text STRING"
) -> DataFrame:
    return create_local_dataframe(spark, list(rows), schema).repartition(3)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    extra_columns = [
        lit(name).alias(name)
        for name in CONFLICTING_COLUMN_NAMES
        if name not in df.columns
    ]
    return df.select("*", *extra_columns)


def split_words(text: str | None) -> list[str]:
    return re.findall(WORD_PATTERN, text or "")


def get_tokenizer_path(name: str = DEFAULT_TOKENIZER) -> Path:
    return Path(os.environ["TOKENIZER_DIR"], name)


@cache
def _tokenizer(name: str) -> Tokenizer:
    return Tokenizer.from_file(str(get_tokenizer_path(name)))


def encode_text(text: str | None, name: str = DEFAULT_TOKENIZER) -> list[int]:
    return _tokenizer(name).encode(text or "", add_special_tokens=False).ids


def brute_force_connected_components(
    items: Sequence, is_linked: Callable[..., bool]
) -> list[int]:
    """Label each item with the smallest index in its connected component by testing all pairs."""
    labels = list(range(len(items)))
    for i, j in combinations(range(len(items)), 2):
        if labels[i] != labels[j] and is_linked(items[i], items[j]):
            low, high = sorted([labels[i], labels[j]])
            labels = [low if label == high else label for label in labels]
    return labels


def assert_matches_sql(actual: DataFrame, sql: str, path: Path) -> None:
    with duckdb.connect() as connection:
        connection.sql(f"CREATE VIEW {path.stem} AS FROM '{path}'")
        assert_arrow_tables_equal(
            actual.toArrow(), connection.sql(sql).to_arrow_table()
        )
