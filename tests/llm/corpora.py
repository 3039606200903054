"""Small test corpora. All texts, including their languages and noise, are synthetic."""

import os
from functools import cache
from pathlib import Path
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from blocktime.llm.queries import TOKENIZER_FILE
from blocktime.session import create_local_dataframe

SYLLABLES = {
    "ka": ["ka", "ri", "mo", "tu", "shi", "nen", "ko"],
    "el": ["el", "ou", "é", "ven", "ac", "ière", "du"],
    "zh": ["жа", "ло", "ви", "пре", "ну", "ст"],
}

# Names that the operators use for output or intermediate columns.
CONFLICTING_COLUMN_NAMES = (
    "score fingerprint component_id root node bucket page shard group start length ids offset size draw quota "
    "weight target key count step label place n leads first_id licenses a.b"
).split()


def generate_text(seed: int, num_words: int = 60, language: str = "ka") -> str:
    random = Random(seed)
    return " ".join(
        "".join(random.choices(SYLLABLES[language], k=random.randint(1, 4)))
        for _ in range(num_words)
    )


LONG_TEXT = generate_text(0, 70_000)
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "one",
    "Two WORDS",
    "two words",
    "ÉCOLE école no break \x00 \x1c \U0001f6eb it's  wide   gap\n\n",
    "before<|endoftext|> after",
    "same " * 3000,
    "x" * 3000,
    "12 + 34 = 46",
    LONG_TEXT,
]


def make_corpus(
    spark: SparkSession, rows: list[tuple], num_partitions: int = 3
) -> DataFrame:
    """Create a documents DataFrame from (doc_id, text, lang, source) tuples. Omitted lang and source are null."""
    padded_rows = [(*row, None, None)[:4] for row in rows]
    return create_local_dataframe(
        spark, padded_rows, "doc_id bigint, text string, lang string, source string"
    ).coalesce(num_partitions)


def with_conflicting_columns(docs_df: DataFrame) -> DataFrame:
    return docs_df.withColumns({name: lit("mine") for name in CONFLICTING_COLUMN_NAMES})


def split_words(text: str | None) -> list[bytes]:
    return (text or "").encode().lower().split()


@cache
def library_ids(text: str | None, file: str = TOKENIZER_FILE) -> list[int]:
    """Return reference token IDs by encoding the full text with the tokenizers library."""
    return _tokenizer(file).encode(text or "", add_special_tokens=False).ids


@cache
def _tokenizer(file: str) -> Tokenizer:
    return Tokenizer.from_file(str(Path(os.environ["TOKENIZER_DIR"], file)))
