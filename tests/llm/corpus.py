"""Small test corpora. All texts, including the low-quality ones, are synthetic."""

import random
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql.functions import lit

from policyrisk.sources.tables import create_small_dataframe

DOCUMENT_SCHEMA = "doc_id long, text string, source string"

# Column names that collide with the operators' internal columns or require quoting.
CONFLICTING_COLUMNS = (
    "row added key id vector score rank block group size count copies origin number fingerprint "
    "payload content data draw keep target _slice _range a.b x`y"
).split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n \t\x0b\x0c\r",
    "one",
    "Two WORDS",
    "it's 'twas we'll they'RE !'s ''ll  'd'",
    "trailing blanks   ",
    "a \n b  c\u00a0\u2003d\x1ce\x85f",
    "1234 ²Ⅳ ٣ ÄÖÜ é e\u0301 中文字 😀👍🏽 \x00\ufffd\U0010ffff",
    "<|endoftext|>",
    "before <|endoftext|><|endoftext|> after<|endoftext",
    "a" * 20_000,
    " =" * 50 + "=" * 3001,
    "A very long text, and so on. " * 50_000,
]


def prose(seed, n_words=120):
    """Generate sentences of synthetic words mixed with stop words."""
    rng = random.Random(seed)
    syllables = "ba de ki lo mu ran sel tor vin wa".split()
    stop_words = "the of and to a in is it".split()
    words = [
        (
            rng.choice(stop_words)
            if rng.random() < 0.3
            else "".join(rng.choices(syllables, k=rng.randint(2, 4)))
        )
        for _ in range(n_words)
    ]
    return " ".join(
        " ".join(words[i : i + 11]).capitalize() + "." for i in range(0, n_words, 11)
    )


def make_documents(spark, texts, sources=("web",)):
    """Create a documents DataFrame with sequential IDs from 0 and sources assigned round-robin."""
    rows = [(i, text, sources[i % len(sources)]) for i, text in enumerate(texts)]
    return create_small_dataframe(spark, rows, DOCUMENT_SCHEMA)


def make_edge_case_rows():
    """Return rows covering edge-case texts, duplicate texts, duplicate rows and nulls in every column."""
    rows = [
        (i, text, ["web", "books", None][i % 3])
        for i, text in enumerate(EDGE_CASE_TEXTS)
    ]
    rows += [(100 + i, prose(i % 25), "web") for i in range(30)]
    return (
        rows
        + [rows[-8]] * 2
        + [(None, prose(0), "web"), (None, prose(77), None), (None, None, None)]
    )


def with_conflicting_columns(df, *extra_columns):
    """Add string columns whose names may collide with internal columns or require quoting."""
    return df.select(
        "*",
        *(lit("extra").alias(name) for name in (*CONFLICTING_COLUMNS, *extra_columns)),
    )


def read_sample_rows(sample_dir, table):
    """Read a sample table as a list of dictionaries."""
    return pq.read_table(Path(sample_dir, f"{table}.parquet")).to_pylist()
