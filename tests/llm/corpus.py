"""Small test corpora. All clean and low-quality text is synthetic."""

import random
import re
from collections import Counter
from itertools import combinations
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

DOCUMENTS_SCHEMA = "doc_id long, text string"
LABELS_SCHEMA = "doc_id long, quality int"

_SYLLABLES = "ba ko ri sel tun ma ve lor di pan es ul que né".split()
_FUNCTION_WORDS = "the of and to a in is that".split()


def create_dataframe(
    spark: SparkSession, rows, schema: str = DOCUMENTS_SCHEMA
) -> DataFrame:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return spark.createDataFrame(
        pa.Table.from_pylist(
            [dict(zip(arrow_schema.names, r)) for r in rows], arrow_schema
        )
    )


def write_table(
    spark: SparkSession, output_dir: Path, name: str, rows, schema: str
) -> str:
    create_dataframe(spark, rows, schema).coalesce(2).write.parquet(
        str(output_dir / f"{name}.parquet")
    )
    return str(output_dir)


def query_table(source_dir: str, table: str, sql: str) -> list[tuple]:
    """Run a DuckDB query against one table in `source_dir` and return the rows."""
    path = Path(source_dir, f"{table}.parquet")
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW {table} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
        )
        return connection.sql(sql).fetchall()


def extract_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def prose(dice: random.Random, length: int) -> str:
    def make_word() -> str:
        synthetic_word = "".join(dice.choices(_SYLLABLES, k=dice.randint(2, 4)))
        return dice.choice(_FUNCTION_WORDS) if dice.random() < 0.3 else synthetic_word

    return "".join(
        make_word() + dice.choices((" ", ", ", ". ", ".\n"), (40, 2, 3, 1))[0]
        for _ in range(length)
    ).strip()


def junk(dice: random.Random, length: int) -> str:
    """Generate low-quality text by corrupting prose with symbols, all caps or separators."""
    words = prose(dice, length).split()
    return dice.choice(
        (
            " ".join(word + dice.choice("#*$%&") * 3 for word in words),
            " ".join(f"{word.upper()}!!" for word in words),
            " | ".join(word * 2 for word in words),
        )
    )


def make_labelled_corpus(count: int, seed: int = 0) -> tuple[list[tuple], list[tuple]]:
    """Generate documents and their quality labels. Every sixth document is low quality."""
    dice = random.Random(seed)
    documents = [
        (doc_id, (prose if doc_id % 6 else junk)(dice, dice.randint(80, 200)))
        for doc_id in range(count)
    ]
    return documents, [(doc_id, int(doc_id % 6 > 0)) for doc_id in range(count)]


def apply_random_edits(dice: random.Random, text: str, num_edits: int) -> str:
    words = text.split()
    for position in dice.sample(range(len(words)), num_edits):
        words[position] = f"new{dice.randrange(10**9)}"
    return " ".join(words)


def get_shingles(text: str | None, shingle_size: int) -> frozenset:
    words = [word.encode().lower() for word in extract_words(text)]
    return frozenset(
        tuple(words[i : i + shingle_size])
        for i in range(max(len(words) - shingle_size + 1, bool(words)))
    )


def components_by_brute_force(
    documents: list[tuple], shingle_size: int, threshold_pct: int = 80
) -> list[tuple]:
    shingles = {doc_id: get_shingles(text, shingle_size) for doc_id, text in documents}
    components = {doc_id: {doc_id} for doc_id in shingles}
    for (a, left), (b, right) in combinations(shingles.items(), 2):
        if (
            components[a] is not components[b]
            and left
            and 100 * len(left & right) >= threshold_pct * len(left | right)
        ):
            components |= dict.fromkeys(
                components[a] | components[b], components[a] | components[b]
            )
    return [
        (doc_id, len(shingles[doc_id]), min(members), doc_id == min(members))
        for doc_id, members in components.items()
    ]


def assert_contiguous(placements: list[tuple], capacity: float) -> None:
    """Assert that (bin ID, offset, length) rows fill each bin from offset 0 without gaps, overlaps or overflow."""
    bin_sizes = Counter()
    for bin_id, offset, length in sorted(placements):
        assert offset == bin_sizes[bin_id]
        bin_sizes[bin_id] += length
    assert max(bin_sizes.values(), default=0) <= capacity
