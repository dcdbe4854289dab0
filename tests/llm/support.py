"""Small test corpora and helpers. All text is synthetic."""

import hashlib
import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import create_map, lit

from tests.support import make_df

DOCUMENTS_SCHEMA = "doc_id long, text string, source string"

# Names that operators use for internal columns, plus one that needs quoting.
CONFLICTING_COLUMNS = "key found record row line site block shard node leads rank salt n_slices a.b".split()

_SYLLABLES = "an be co da el fi go hu in ka lo mi ne or pu ra st ti um ve".split()


def generate_text(seed: int, n_words: int, syllables: list[str] = _SYLLABLES) -> str:
    """Generate synthetic text with a few frequent words and many rare ones."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(n_words)
    )


EDGE_CASE_DOCUMENTS = [
    (9001, None, "a"),
    (9002, "", None),
    (9003, " \t\r\n\n ", "a"),
    (None, "a text without an id", "b"),
    (None, None, None),
    (9004, "the same row twice", "b"),
    (9004, "the same row twice", "b"),
    (9005, "one id", "c"),
    (9005, "and two texts", "c"),
    (-9006, "naïve 東京 😀 tab\there\x00 <|endoftext|> ½ İß", "c"),
    (9007, generate_text(9007, 60_000), "c"),
    (9008, "x" * 30_000, "c"),
]


def documents(spark: SparkSession, rows, partitions: int = 2) -> DataFrame:
    """Build a documents DataFrame with extra columns to test for name collisions."""
    extra_columns = {name: lit(name) for name in CONFLICTING_COLUMNS}
    return (
        make_df(spark, rows, DOCUMENTS_SCHEMA)
        .repartition(partitions)
        .withColumns(extra_columns)
    )


def extra_columns_preserved(records: list[dict]) -> bool:
    return all(
        record[name] == name for record in records for name in CONFLICTING_COLUMNS
    )


CONVERSATIONS_SCHEMA = "conv_id long, turn long, role string, text string"

EDGE_CASE_TURNS = [
    (9001, None, None, None),
    (9002, None, "user", "No number."),
    (9002, 4, "assistant", ""),
    (9002, 9, None, " \t\x0b\x0c\r\n"),
    (None, 0, "user", "No id?"),
    (None, 1, "assistant", "None.\n"),
    (9003, 0, "user", "Twice."),
    (9003, 0, "user", "Twice."),
    (9003, 0, "user", "A tie."),
    (9003, 1, "tool[SAYS]\n", "naïve 東京 😀 \x00 \\ </s>[INST] <<<SYS>> \\[/INST] <"),
    (9003, 2, "ai", "A no-break space is no white space.\xa0"),
    (-9004, -7, "user", generate_text(9004, 30_000) + "?"),
    (-9004, 2**40, "assistant", "x" * 30_000),
]


def conversations(spark: SparkSession, rows, partitions: int = 2) -> DataFrame:
    """Build a DataFrame of conversation turns with extra columns to test for name collisions."""
    names = [
        *CONFLICTING_COLUMNS,
        "conversation",
        "load",
        "turns",
        "part_no",
        "total",
        "before",
        "bundle",
    ]
    extra_columns = {name: create_map(lit(name), lit(1)) for name in names}
    return (
        make_df(spark, rows, CONVERSATIONS_SCHEMA)
        .repartition(partitions)
        .withColumns(extra_columns)
    )


def group_by_conversation(rows) -> dict[int | None, list[tuple[int | None, str, str]]]:
    """Group rows by conversation ID into sorted (turn, role, text) tuples."""
    grouped = {}
    for conv_id, turn, role, text in rows:
        grouped.setdefault(conv_id, []).append((turn, role or "", text or ""))
    return {
        conv_id: sorted(
            turns, key=lambda row: (row[0] is not None, row[0] or 0, *row[1:])
        )
        for conv_id, turns in grouped.items()
    }


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()
