"""Small test corpora. All texts, including the edge cases, are synthetic."""

import itertools
import random
from collections.abc import Iterable

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.tables import make_df

_SYLLABLES = [
    "ta",
    "ri",
    "mon",
    "el",
    "su",
    "ka",
    "vé",
    "ning",
    "po",
    "sha",
    "lu",
    "dor",
]
WORDS = [
    "".join(parts)
    for length in (1, 2, 3)
    for parts in itertools.product(_SYLLABLES, repeat=length)
]
_CUMULATIVE_WEIGHTS = list(
    itertools.accumulate(1 / rank for rank in range(3, len(WORDS) + 3))
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "One",
    "Two WORDS",
    "it's  spaced   oddly \n\n\nand ends in blanks  ",
    "ÉCOLE İstanbul ΟΔΟΣ straße é no break thin\x85next\x1cfile",
    "漢字とかな 한국어 русский عربى 👩‍👩‍👧 𠮷 �",
    "nul\x00byte, 12345 3.14 --- ... <|endoftext|> aaaaaaa abababab !!!!!",
]
# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "fingerprint component_id root first id content row score keep label draw word words stretches token_ids parts "
    "text_key grams item_id figures toxic quality start end section count size level digest payload original"
).split()


def generate_text(rng: random.Random, num_words: int) -> str:
    """Generate sentences of synthetic words with Zipf-like frequencies."""
    words = rng.choices(WORDS, cum_weights=_CUMULATIVE_WEIGHTS, k=num_words)
    sentences = (
        " ".join(words[start : start + 9]).capitalize() + "."
        for start in range(0, num_words, 9)
    )
    return "".join(sentence + rng.choice("   \n") for sentence in sentences).rstrip()


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add a placeholder column for each name in ``CONFLICTING_COLUMNS`` that is not already present."""
    return df.withColumns(
        {
            name: F.lit("theirs")
            for name in CONFLICTING_COLUMNS
            if name not in df.columns
        }
    )


def documents(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Build a multi-partition DataFrame from (doc_id, text) rows, with conflicting columns added."""
    return with_conflicting_columns(
        make_df(spark, "doc_id long, text string", list(rows)).repartition(3)
    )


def make_edge_case_rows(
    long_text_words: int = 60_000,
) -> list[tuple[int | None, str | None]]:
    """Return rows with the edge-case texts, a very long text, a duplicate row, and duplicate, negative and null IDs."""
    rows = list(
        enumerate([*EDGE_CASE_TEXTS, generate_text(random.Random(1), long_text_words)])
    )
    return [
        *rows,
        rows[4],
        (4, "another text under that id"),
        (-7, "below zero"),
        (None, "without an id"),
    ]


def read_table_rows(data_dir: str, table: str, *columns: str) -> list[tuple]:
    """Read the selected columns of a Parquet table as row tuples, without Spark."""
    return list(
        zip(
            *pq.read_table(f"{data_dir}/{table}.parquet", columns=list(columns))
            .to_pydict()
            .values()
        )
    )
