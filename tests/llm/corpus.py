"""Small synthetic corpora and shared test helpers."""

import hashlib
import random
import struct
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
from tokenizers import Tokenizer

from clipwatch.llm.queries import TRAINING_VOCABULARY
from clipwatch.llm.tokenizing import resolve_vocabulary_path

# Column names the operators use internally, plus two that need quoting.
CONFLICTING_COLUMNS = [
    "id",
    "digest",
    "row",
    "ids",
    "words",
    "spans",
    "lines",
    "leader",
    "fingerprint",
    "role",
    "a.b",
    "c d",
]


def make_prose(seed, n_words):
    rng = random.Random(seed)
    syllables = "ta ne ri mo lu an en or is ka vel din".split()
    words = (
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(n_words)
    )
    return " ".join(word + rng.choice(["", "", "", "", "", ",", "."]) for word in words)


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n ",
    "one",
    "Two WORDS",
    "two\twords\r\n",
    "It's 2024, they're here:  we'll see.\n\n\nDon't 'quote' me  ",
    "Größe É é é ́a ΟΔΟΣ İ 東京タワー 🙂🙂 ٣٤ ՘x",
    "a  b \n c 　　d\x85\te \x1c\x1d f\x00g​",
    "before<|endoftext|> after <|endoftext|><|startoftext|> <|endof",
    "x" * 3000 + " " * 700 + "=" * 900,
    make_prose(0, 30_000),
]
EDGE_CASE_ROWS = [
    *enumerate(EDGE_CASE_TEXTS, start=-3),
    *[(40, make_prose(1, 60))] * 2,
    (41, make_prose(2, 60)),
    (41, make_prose(3, 60)),
    (None, make_prose(4, 60)),
    (None, None),
    (2**62, make_prose(2, 60)),
]


def documents(spark, rows):
    """Create a three-partition DataFrame of IDs and texts, with extra columns to expose name collisions."""
    columns = {"doc_id": pa.array([row[0] for row in rows], pa.int64())}
    columns["text"] = pa.array([row[1] for row in rows], pa.string())
    columns |= {
        name: pa.array([None if name == "id" else name] * len(rows), pa.string())
        for name in CONFLICTING_COLUMNS
    }
    return spark.createDataFrame(pa.table(columns)).repartition(3)


def read_parquet_rows(data_dir, table_name="documents", columns=("doc_id", "text")):
    return list(
        zip(
            *pq.read_table(f"{data_dir}/{table_name}.parquet", columns=list(columns))
            .to_pydict()
            .values()
        )
    )


def to_multiset(rows):
    """Convert a DataFrame or an iterable of rows to a Counter for order-independent comparison."""
    rows = rows.collect() if hasattr(rows, "collect") else rows
    return Counter(
        tuple(tuple(value) if isinstance(value, list) else value for value in row)
        for row in rows
    )


def encode_training_ids(texts):
    """Tokenize each full text directly with the tokenizers library, append the EOS ID and pack the IDs as bytes."""
    tokenizer = Tokenizer.from_file(resolve_vocabulary_path(TRAINING_VOCABULARY))
    encodings = (
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    )
    return [struct.pack(f"<{len(ids) + 1}I", *ids, 1) for ids in encodings]


def splitmix64_finalize(value):
    """Apply the SplitMix64 finalizer."""
    value %= 2**64
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB), (31, 1)):
        value = (value ^ value >> shift) * factor % 2**64
    return value


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()
