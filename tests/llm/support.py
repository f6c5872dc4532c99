"""Synthetic test corpora and helpers for comparing results."""

import random
import re
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from unittest import mock

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrameWriter

from meterline.sources import tables

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")


def create_documents_df(spark, rows, num_partitions=3):
    """Create a documents DataFrame from ``(doc_id, text)`` pairs."""
    ids = pa.array([row[0] for row in rows], pa.int64())
    texts = pa.array([row[1] for row in rows], pa.string())
    return spark.createDataFrame(pa.table({"doc_id": ids, "text": texts})).repartition(
        num_partitions
    )


def write_data_dir(data_dir, documents, labels=(), benchmark=()) -> str:
    """Write ``(doc_id, text)`` documents, ``(doc_id, quality)`` labels and benchmark texts, and return the directory."""
    table_specs = {
        "documents": (documents, [("doc_id", pa.int64()), ("text", pa.string())]),
        "labels": (labels, [("doc_id", pa.int64()), ("quality", pa.int32())]),
        "benchmark": (
            list(enumerate(benchmark)),
            [("item_id", pa.int64()), ("text", pa.string())],
        ),
    }
    for name, (records, fields) in table_specs.items():
        schema = pa.schema(fields)
        table = pa.Table.from_pylist(
            [dict(zip(schema.names, record)) for record in records], schema
        )
        pq.write_table(table, tables.path(data_dir, name))
    return str(data_dir)


def read_table_rows(
    data_dir, table="documents", columns=("doc_id", "text")
) -> list[tuple]:
    return list(
        zip(
            *pq.read_table(tables.path(data_dir, table), columns=list(columns))
            .to_pydict()
            .values()
        )
    )


def collect_row_counts(df, *columns) -> Counter:
    """Collect rows into a ``Counter`` for order-independent comparison."""
    return Counter(tuple(row) for row in df.select(*(columns or df.columns)).collect())


def _find_exchange_columns(plan) -> list[list[str]]:
    exchange_columns = (
        [list(plan.schema().fieldNames())] if plan.nodeName() == "Exchange" else []
    )
    children = plan.children()
    return exchange_columns + [
        columns
        for index in range(children.size())
        for columns in _find_exchange_columns(children.apply(index))
    ]


def get_shuffle_columns(df) -> list[list[str]]:
    """Return the columns of each shuffle in the physical plan of ``df``."""
    plan = df._jdf.queryExecution().executedPlan()
    return _find_exchange_columns(
        plan.executedPlan() if plan.nodeName() == "AdaptiveSparkPlan" else plan
    )


@contextmanager
def stored_shuffles() -> Iterator[list[list[str]]]:
    """Capture the columns of each shuffle in the DataFrames written inside the ``with`` block."""
    shuffle_columns = []
    original_init = DataFrameWriter.__init__

    def init_spy(writer, df) -> None:
        shuffle_columns.extend(get_shuffle_columns(df))
        original_init(writer, df)

    with mock.patch.object(DataFrameWriter, "__init__", init_spy):
        yield shuffle_columns


def generate_text(seed, num_words, vocab_size=5000) -> str:
    """Generate synthetic text that is deterministic for a given seed."""
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocab_size)}" for _ in range(num_words))


def replace_random_words(text, seed, num_replacements) -> str:
    """Replace ``num_replacements`` randomly chosen words in ``text`` with new ones."""
    rng, words = random.Random(seed), text.split(" ")
    for index in rng.sample(range(len(words)), num_replacements):
        words[index] = f"x{rng.randrange(10**9)}"
    return " ".join(words)


def generate_duplicate_corpus(seed=0) -> list[tuple]:
    """Generate exact and near duplicates, shared passages, periodic text and edge cases, with sparse random IDs."""
    rng = random.Random(seed)
    passage = generate_text("passage", 70)
    article = generate_text("article", 400)
    texts = [
        *[
            None,
            "",
            " \n\t\x0b\f\r ",
            "one",
            "One",
            "two words",
            "\x00" * 120,
            "\x00" * 70,
            "é🚕 ß " * 60,
            "é🚕 ß " * 31,
        ],
        *["a" * 300, "a" * 49, "a" * 50, "ab " * 200, "ab " * 20, "ab\n" * 21],
        *[article] * 4,
        *(replace_random_words(article, n, 1 + n % 9) for n in range(12)),
        *(
            f"{generate_text(n, rng.randrange(40))} {passage}\n{generate_text(-n, rng.randrange(40))}"
            for n in range(25)
        ),
        *(" ".join(rng.choices("abc", k=rng.randrange(200))) for _ in range(10)),
        *(
            "".join(rng.choices([passage[:31], passage[40:75], "z"], k=12))
            for _ in range(10)
        ),
        f"{passage} {generate_text('filler', 30)} {passage}",
        f"{generate_text('long', 70_000)} {article}",
    ]
    return list(zip(rng.sample(range(-(2**61), 2**61), len(texts)), texts))
