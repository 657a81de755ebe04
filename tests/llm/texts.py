"""Helpers for building small test corpora. All words, documents and data defects are synthetic."""

import random
import re
import string

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DOCUMENTS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)

SYLLABLES = {
    "north": "sk ur vin gar thor eld rim hol ny bj".split(),
    "south": "ma lo zi que ña ri ta be ció su".split(),
    "east": "жи ко да ве ль шу ры на ст ом".split(),
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\x0b\x0c",
    "a",
    "a ",
    " a  b   c ",
    "Éa ÀB c  d　 \u0085 e",
    "▁ a▁ ▁b ▁",
    "line one\n\nLine two\r\n \n it's 'tis don't 12,5% x1",
    "\x00 nul \x1c \U0001f600\U0001f600 漢字漢字 ﬁ",
    "before<|endoftext|> after <s></s><unk>",
]

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "row row_key record leader keep_id kept size label group_id set_id token tokens seed place length block "
    "chunk count score language hash cell host path lowered licenses quality item_id"
).split()


def words(count: int, seed: int, language: str = "north") -> list[str]:
    rng = random.Random(f"{seed} {language}")
    return [
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(count)
    ]


def generate_text(count: int, seed: int, language: str = "north") -> str:
    return " ".join(words(count, seed, language))


def replace_words(text: str, *positions: int, tag: str = "changed") -> str:
    return " ".join(
        f"{tag}{position}" if position in positions else word
        for position, word in enumerate(text.split())
    )


def lower_ascii(text: str | None) -> str:
    return (text or "").translate(
        str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    )


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", lower_ascii(text))


def make_edge_case_rows(first_id: int) -> list[tuple]:
    """Build rows covering edge-case and very long texts, a duplicate row, a duplicate ID and a null ID."""
    rows = list(
        enumerate(
            [*EDGE_CASE_TEXTS, generate_text(60_000, 1), "ab" * 100_000], first_id
        )
    )
    return [
        *rows,
        rows[4],
        (first_id + 4, "another text under the same id"),
        (None, "a text without an id"),
    ]


def documents(spark: SparkSession, rows: list[tuple], partitions: int = 3) -> DataFrame:
    """Create a DataFrame from tuples of the leading :data:`DOCUMENTS_SCHEMA` columns; the remaining columns are null."""
    table = pa.Table.from_pylist(
        [dict(zip(DOCUMENTS_SCHEMA.names, row)) for row in rows], DOCUMENTS_SCHEMA
    )
    return spark.createDataFrame(table).repartition(partitions)


def with_conflicting_columns(docs: DataFrame) -> DataFrame:
    return docs.withColumns(
        {name: F.lit(f"own {name}") for name in [*CONFLICTING_COLUMN_NAMES, "a.b c"]}
    )
