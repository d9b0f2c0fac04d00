"""Synthetic documents for testing the corpus operators."""

import random
from urllib.parse import urlsplit

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tallyhouse.sources.scratch import new_scratch_path

# Extra columns whose names deliberately collide with those the operators use.
COLLIDING_COLUMNS = (
    "text_hash",
    "words",
    "kept",
    "score",
    "n_words",
    "row",
    "pages",
    "tail",
    "held_out",
    "items",
    "a.b",
)

_TYPES = {"long": pa.int64(), "int": pa.int32(), "string": pa.string()}
_SYLLABLES = (
    "ba",
    "do",
    "fi",
    "gu",
    "ke",
    "lo",
    "mé",
    "ni",
    "pa",
    "ru",
    "sa",
    "te",
    "vo",
    "zü",
)


def generate_text(seed: int, n_words: int) -> str:
    """Generate text from random pseudo-words. Short words repeat more often than long ones."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3))) for _ in range(n_words)
    )


def replace_random_words(text: str, seed: int, n_edits: int) -> str:
    """Replace ``n_edits`` randomly chosen words with new ones."""
    rng, words = random.Random(seed), text.split(" ")
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"new{rng.randrange(10**6)}"
    return " ".join(words)


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\v\f\r",
    "one",
    " two  Words\n",
    "no\u00a0break\u2003em\u0085next\x1cfile\x00nul",
    "ÉCOLE École école İ ẞ ΟΔΟΣ e\u0301 😀😀 漢字 \ufeff",
    "a b c a b c a b c\na b c\n\n \na b c\r\na b c",
    "It's <|endoftext|> <|ENDOFTEXT|> we'LL 12,5% #1 ▁x",
    "x" * 5000,
    generate_text(1, 30_000),
]


def with_ids(
    texts: list[str | None], start_id: int = 0
) -> list[tuple[int, str | None]]:
    """Return ``(id, text)`` pairs with consecutive ids."""
    return list(enumerate(texts, start_id))


def documents(
    spark: SparkSession, rows: list[tuple], ddl: str = "doc_id long, text string"
) -> DataFrame:
    """Create a Parquet-backed DataFrame from rows, with ``COLLIDING_COLUMNS`` appended."""
    column_types = {
        name: _TYPES[type_name] for name, type_name in map(str.split, ddl.split(","))
    }
    schema = pa.schema(column_types | dict.fromkeys(COLLIDING_COLUMNS, pa.string()))
    path = urlsplit(new_scratch_path(spark, "made-up")).path
    pq.write_table(
        pa.Table.from_pylist(
            [dict(zip(schema.names, (*row, *COLLIDING_COLUMNS))) for row in rows],
            schema,
        ),
        path,
    )
    return spark.read.parquet(path)


def ascii_words(text: str | None) -> list[str]:
    """Split text on ASCII whitespace."""
    return [word.decode() for word in (text or "").encode().split()]


def ascii_lower(text: str | None) -> str:
    """Lowercase ASCII letters only."""
    return (text or "").encode().lower().decode()
