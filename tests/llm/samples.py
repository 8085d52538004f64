"""Small test corpora. All words, languages, sources and addresses are synthetic."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from marquee.schemas import LONG, STRING, schema_of
from tests.rows import table

DOCUMENTS_SCHEMA = schema_of(
    doc_id=LONG, text=STRING, lang=STRING, source=STRING, n_chars=LONG
)
SYLLABLES = {
    "aa": "ta ki mo ru sen na yo shi ka to".split(),
    "bb": "sch ber gü len st ach ei ung dor wa".split(),
    "cc": "llo ña que dor es ción al bi ra me".split(),
}
# Column names that the operators use internally, plus some that require quoting.
COLLIDING_COLUMNS = "row id digest entry node keys count n x0 m0 own cohort bits level part draw start blocks blocked".split()
COLLIDING_COLUMNS += ["a.b", "with space", "back`tick"]
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "12 34",
    "one",
    "a\x00b\xa0c\u2003d\x85e",
]
EDGE_CASE_TEXTS += ["😀 ǅ 봄 <|endoftext|> it's  \n\n x "]


def generate_words(rng: random.Random, num_words: int, lang: str = "aa") -> list[str]:
    """Generate random words in a synthetic language."""
    return [
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(num_words)
    ]


def prose(rng: random.Random, num_words: int, lang: str = "aa") -> str:
    """Generate text of ``num_words`` random words, grouped into sentences and lines."""
    words = generate_words(rng, num_words, lang)
    sentences = [
        " ".join(words[start : start + 9]).capitalize() + "."
        for start in range(0, num_words, 9)
    ]
    return "\n".join(
        " ".join(sentences[start : start + 4]) for start in range(0, len(sentences), 4)
    )


def make_documents_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a multi-partition DataFrame from ``(doc_id, text, lang, source)`` tuples. Trailing fields are optional."""
    return table(
        spark,
        DOCUMENTS_SCHEMA,
        (dict(zip(DOCUMENTS_SCHEMA.names, row, strict=False)) for row in rows),
    ).repartition(3)


def with_colliding_columns(df: DataFrame) -> DataFrame:
    """Add each column in ``COLLIDING_COLUMNS``, with its own name as the value."""
    return df.select("*", *(lit(name).alias(name) for name in COLLIDING_COLUMNS))


def records(df: DataFrame) -> list[dict]:
    """Collect all rows as dictionaries."""
    return df.toArrow().to_pylist()


def colliding_columns_preserved(rows: list[dict]) -> bool:
    """Return whether ``rows`` is non-empty and the columns added by ``with_colliding_columns`` are unchanged."""
    return bool(rows) and all(
        row[name] == name for row in rows for name in COLLIDING_COLUMNS
    )
