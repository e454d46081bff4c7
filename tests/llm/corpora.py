"""Helpers for building small test corpora. All text is synthetic."""

import random

import pyarrow as pa
import pyarrow.parquet as pq

DOCUMENTS_SCHEMA = pa.schema({"doc_id": pa.int64(), "text": pa.string()})

# Names that collide with the operators' output and intermediate columns.
CONFLICTING_COLUMN_NAMES = (
    "kept row_id row_variant n_words n_lines dropped_lines score spans redacted shard place start "
    "key node words lines found span signs features row finding document component_id odd.name"
).split()

_SYLLABLES = "an ble ce do ér fa gi ho ïn ju ka lo mé no pe qui ra sü ti vo".split()


def words(rng, num_words):
    return [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    ]


def generate_sentence(rng, num_words=None):
    return " ".join(words(rng, num_words or rng.randint(4, 14))).capitalize() + "."


def generate_text(rng, num_lines=4):
    return "\n".join(
        " ".join(generate_sentence(rng) for _ in range(3)) for _ in range(num_lines)
    )


def replace_random_words(rng, text, num_edits):
    """Return the text with `num_edits` randomly chosen words replaced."""
    tokens = text.split(" ")
    for index in rng.sample(range(len(tokens)), num_edits):
        tokens[index] = f"x{rng.randrange(10**6)}"
    return " ".join(tokens)


def generate_edge_case_rows():
    """Generate normal, null, empty, very long, repetitive and duplicate texts with edge-case IDs."""
    rng = random.Random(7)
    duplicate_text = generate_text(rng, 6)
    shared_passage = generate_text(rng, 3)
    return [
        *((n, generate_text(rng, rng.randint(1, 6))) for n in range(20, 32)),
        (1, None),
        (2, ""),
        (3, " \t\r\n\x0b\x0c \n"),
        (4, "Three short words"),
        (5, "THREE  short\nwords"),
        (6, generate_text(rng, 900)),
        (7, "la " * 3000),
        (8, "a" * 5000),
        (
            9,
            "naïve 😀 日本語 text with\x00odd\x85signs <|endoftext|> it's  \n\n <|endoftext|>",
        ),
        (10, duplicate_text),
        (10, duplicate_text),
        (11, replace_random_words(rng, duplicate_text, 2)),
        (12, f"{generate_text(rng)}\n{shared_passage}"),
        (12, f"{shared_passage}\n{generate_text(rng)}\n"),
        (None, duplicate_text),
        (None, generate_text(rng)),
        (None, None),
        (-(2**63), generate_text(rng)),
        (-5, f"{generate_text(rng, 9)}\n{shared_passage}"),
        (2**63 - 1, generate_text(rng)),
    ]


def table(records):
    return pa.Table.from_pylist(
        [dict(zip(DOCUMENTS_SCHEMA.names, row)) for row in records], DOCUMENTS_SCHEMA
    )


def with_conflicting_columns(documents):
    for name in CONFLICTING_COLUMN_NAMES:
        documents = documents.append_column(
            name, pa.array([name] * len(documents), pa.string())
        )
    return documents


def create_corpus_df(spark, records):
    """Create a DataFrame of `(doc_id, text)` records plus columns with conflicting names."""
    return spark.createDataFrame(with_conflicting_columns(table(records))).coalesce(3)


def write_tables(output_dir, documents, benchmark=(), labels=()):
    """Write documents, `(item_id, text)` benchmark items and `(doc_id, quality)` labels to Parquet."""
    pq.write_table(
        with_conflicting_columns(table(documents)), output_dir / "documents.parquet"
    )
    benchmark_table = table(benchmark).rename_columns(["item_id", "text"])
    pq.write_table(benchmark_table, output_dir / "benchmark.parquet")
    schema = pa.schema({"doc_id": pa.int64(), "quality": pa.int32()})
    labels_table = pa.Table.from_pylist(
        [dict(zip(schema.names, row)) for row in labels], schema
    )
    pq.write_table(labels_table, output_dir / "labels.parquet")
    return str(output_dir)


def read_records(data_dir, table_name="documents"):
    """Read the first two columns of a table in `data_dir` as a list of tuples."""
    columns = pq.read_table(f"{data_dir}/{table_name}.parquet").columns
    return list(zip(columns[0].to_pylist(), columns[1].to_pylist()))
