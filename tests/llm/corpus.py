"""Build small test corpora. All texts are synthetic."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMNS = [
    "mark",
    "rest",
    "position",
    "words",
    "cut",
    "node",
    "digest",
    "draw",
    "page",
    "a.b`c",
]

_SYLLABLES = {
    "en": "th er on an re he in ed nd ing".split(),
    "de": "sch ein ich ung keit ö ß ver ge tz".split(),
    "fr": "é eau que oi è ment aux elle ç ier".split(),
    "ru": "ст но то на ен ов ни ра во ко".split(),
}
LANGUAGES = list(_SYLLABLES)


def words(rng: random.Random, count: int, lang: str = "en") -> list[str]:
    """Generate random words from one to four syllables typical of ``lang``."""
    return [
        "".join(rng.choices(_SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(count)
    ]


def random_text(rng: random.Random, count: int, lang: str = "en") -> str:
    """Generate a text of ``count`` random words."""
    return " ".join(words(rng, count, lang))


def create_documents_df(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Create a documents DataFrame from ``(doc_id, text[, lang[, source]])`` tuples."""
    padded = [(*row, None, None)[:4] for row in rows]
    with_n_chars = [(*row, None if row[1] is None else len(row[1])) for row in padded]
    return spark.createDataFrame(with_n_chars, DOCUMENTS_SCHEMA).coalesce(3)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add ``CONFLICTING_COLUMNS``, each with its own name as a literal value."""
    return df.select("*", *(lit(name).alias(name) for name in CONFLICTING_COLUMNS))


def assert_conflicting_columns_preserved(rows: list) -> None:
    """Assert that rows exist and all retain the values added by ``with_conflicting_columns``."""
    assert rows and all(
        row[name] == name for row in rows for name in CONFLICTING_COLUMNS
    )


def edge_case_rows(rng: random.Random) -> list[tuple]:
    """Return rows with null or blank text, null or duplicate ids, a duplicate row and long text."""
    duplicate_row = (9003, random_text(rng, 70))
    return [
        (9000, None),
        (9001, ""),
        (9002, " \t\n\x0b\x0c\r"),
        duplicate_row,
        duplicate_row,
        (9004, random_text(rng, 60)),
        (9004, random_text(rng, 60, "de")),
        (None, random_text(rng, 60, "fr")),
        (None, random_text(rng, 60, "ru")),
        (None, None),
        (-5, "\x00 \x00\x00 😀 İ ΟΔΟΣ\x1c\x85"),
        (2**63 - 1, random_text(rng, 60_000)),
    ]


def random_overlapping_sequences(
    rng: random.Random, alphabet: list[str], count: int, max_span: int
) -> list[list]:
    """Generate sequences that copy random-length spans from earlier sequences and themselves."""
    sequences = [rng.choices(alphabet, k=max_span)]
    for _ in range(count):
        sequence = []
        for _ in range(rng.randrange(5)):
            source = rng.choice([*sequences[-20:], sequence or sequences[0]])
            start = rng.randrange(len(source) + 1)
            sequence += source[start : start + rng.randrange(max_span)]
            sequence += rng.choices(alphabet, k=rng.randrange(max_span // 2))
        sequences.append(sequence)
    return sequences
