"""Small test corpora and reference implementations for checking the operators."""

import math
import os
import random
import re
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from tokenizers import Tokenizer

from peerlake.llm.tokens import DEFAULT_TOKENIZER
from tests.support.tables import make_df

# Covers null, blank and very long texts, Unicode whitespace and letters, and control characters.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\r\v\f",
    "one",
    "One",
    "É é É é\u00a0é\u2028é 😀 😀",
    "tab\tnul\0 bell\a <|endoftext|> it's 1.5, a.b,c\r\n\r\n  x",
    "w" * 200_000,
    " ".join(f"w{n % 9973}" for n in range(60_000)),
]

# Column names that could collide with the operators' internal columns.
CONFLICTING_COLUMNS = [
    "row",
    "doc",
    "key",
    "size",
    "class",
    "hits",
    "identity",
    "mentions",
    "host",
    "a.b",
]


def make_docs_from_texts(spark, texts):
    return make_df(spark, list(enumerate(texts)), "doc_id bigint, text string")


def make_edge_case_rows():
    """Return the edge-case texts with ids, plus a duplicate row, a duplicate id and a null id."""
    return [
        *enumerate(EDGE_CASE_TEXTS),
        (3, "one"),
        (4, "another text"),
        (None, "no id at all"),
    ]


def make_docs_from_rows(spark, rows):
    return make_df(spark, rows, "doc_id bigint, text string")


def make_embeddings_df(spark, rows):
    """Create a DataFrame from (vec_id, embedding, label) tuples."""
    column_types = {
        "vec_id": pa.int64(),
        "embedding": pa.list_(pa.float64()),
        "label": pa.int32(),
    }
    table = pa.Table.from_pylist(
        [dict(zip(column_types, row)) for row in rows], pa.schema(column_types)
    )
    return spark.createDataFrame(table)


def random_embeddings(seed, n_rows, dim, values=None, n_labels=3):
    """Generate embedding rows with components drawn from `values`, or uniformly from -1 to 1.

    A short `values` list produces many ties.
    """
    rng = random.Random(seed)

    def sample_component():
        return rng.choice(values) if values else rng.uniform(-1, 1)

    return [
        (vec_id, [sample_component() for _ in range(dim)], rng.randrange(n_labels))
        for vec_id in rng.sample(range(-n_rows, 2 * n_rows), n_rows)
    ]


def make_edge_case_embeddings():
    """Return edge-case embedding rows.

    Covers null and non-finite values, mismatched dimensions, a duplicate row, a duplicate id and a
    null id.
    """
    return [
        (1000, None, 1),
        (1002, [0.5, None, 0.5], 1),
        (1004, [0.5, math.nan], 1),
        (1006, [-math.inf, 0.5], 1),
        (1008, [0.5, 0.5, 0.25], None),
        (1010, [], 1),
        (1012, [0.25] * 13, 2),
        (1014, [-0.001, -0.0, 0.75], 0),
        (1014, [-0.001, -0.0, 0.75], 0),
        (1014, [0.5], 1),
        (None, [0.5, 0.5], 0),
    ]


def quantize_vectors(rows, scale):
    """Scale and floor each vector, dropping those that are null or have null/non-finite values."""
    return [
        (vec_id, [math.floor(scale * x) for x in vector], label)
        for vec_id, vector, label in rows
        if vector is not None
        and all(x is not None and math.isfinite(x) for x in vector)
    ]


def with_conflicting_columns(df):
    return df.selectExpr("*", *[f"'mine' AS `{name}`" for name in CONFLICTING_COLUMNS])


def read_sample_rows(data_dir, table_name, *columns):
    table = pq.read_table(
        Path(data_dir) / f"{table_name}.parquet", columns=list(columns)
    )
    return [tuple(row.values()) for row in table.to_pylist()]


def generate_text(seed, n_words, vocabulary=5000):
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(n_words))


def lower_ascii(text):
    return (text or "").encode().lower().decode()


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def tokenizer_path(name=DEFAULT_TOKENIZER):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def reference_token_ids(texts, name=DEFAULT_TOKENIZER):
    tokenizer = Tokenizer.from_file(tokenizer_path(name))
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


def uses_python_workers(df):
    plan = df._jdf.queryExecution().executedPlan().toString()
    return bool(re.search("Python|Pandas|InArrow", plan))
