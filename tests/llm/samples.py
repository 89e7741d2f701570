"""Small corpus tables. All texts here, including the malformed ones, are synthetic test data."""

import random
from functools import cache

import tiktoken
from hypothesis import strategies as st
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from stacktide.llm.bpe import load_ranks
from stacktide.llm.queries import ENCODING_RANKS
from stacktide.llm.splitting import PRE_TOKEN
from stacktide.llm.tables import resolve_tokenizer_path
from tests.support import make_df

TABLE_SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "embeddings": "vec_id bigint, embedding array<double>, label int",
}
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n ",
    "Hello, world. It's  they're we'll\n\n\nNEXT  \u00a0 \u3000x 12345 ...,",
    "a<|endoftext|>b <|endoftext|> <|startoftext|><|endoftext",
    "naïve cafe\u0301 ΟΔΟΣ İ 日本語のテキスト 👩\u200d👩\u200d👧 \x00\x1c\x85\ufeff\ufffd",
    "\u088f's x\U000323b0't \U00011de0'd " + "ab" * 3000 + " " * 700 + "=" * 900,
]
# Generate texts from fragments that exercise pre-tokenization edge cases.
EDGE_CASE_TEXT_STRATEGY = st.lists(
    st.sampled_from(
        [
            *"asrevlT'.,1é日😀 \n\t\x1c\x85\xa0\u1680\u2003\u205f\u3000",
            "  ",
            "the",
            "<|endoftext|>",
        ]
    ),
    max_size=14,
).map("".join)
# Column names that operators use internally or add to their output.
CONFLICTING_COLUMNS = """bucket code component_id copies count distance document draw group ids kept label node origin place
    position prefix_counts rank rate row score sequence_key target tie vector weight word _slice _slices""".split()


def prose(seed: int, num_words: int) -> str:
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(5000)}" for _ in range(num_words))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    extra_columns = [
        name for name in (*CONFLICTING_COLUMNS, "dotted.name") if name not in df.columns
    ]
    return df.select("*", *[lit("extra").alias(name) for name in extra_columns])


def documents(spark: SparkSession, rows) -> DataFrame:
    """Build a documents DataFrame from `(doc_id, text[, source])` tuples and add conflicting columns."""
    records = [dict(zip(("doc_id", "text", "source"), row)) for row in rows]
    return with_conflicting_columns(make_df(spark, TABLE_SCHEMAS["documents"], records))


def labels(spark: SparkSession, column: str, rows) -> DataFrame:
    return make_df(
        spark,
        TABLE_SCHEMAS["labels"],
        [{"doc_id": doc_id, column: value} for doc_id, value in rows],
    )


def embeddings(spark: SparkSession, rows) -> DataFrame:
    records = [{"vec_id": vec_id, "embedding": vector} for vec_id, vector in rows]
    return with_conflicting_columns(
        make_df(spark, TABLE_SCHEMAS["embeddings"], records)
    )


def make_edge_case_rows() -> list[tuple]:
    """Return rows covering `EDGE_CASE_TEXTS`, a very long text, a duplicate row, an ID with two texts, and null IDs."""
    rows = [*enumerate(EDGE_CASE_TEXTS), (-5, prose(0, 40_000))]
    return rows + [
        (50, "twice over"),
        (50, "twice over"),
        (51, "one"),
        (51, "two"),
        (None, "no id"),
        (None, None),
    ]


@cache
def library_tokenizer(name: str) -> Tokenizer:
    return Tokenizer.from_file(str(resolve_tokenizer_path(name)))


@cache
def library_encoding(name: str = ENCODING_RANKS) -> tiktoken.Encoding:
    ranks = load_ranks(resolve_tokenizer_path(name))
    return tiktoken.Encoding(
        name, pat_str=PRE_TOKEN.pattern, mergeable_ranks=ranks, special_tokens={}
    )
