"""Small test corpora. All text is synthetic."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.compare import read_input_records, get_sample_dir

Row = tuple[int | None, str | None]

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "key count size spans start end group label score kept words document component shingle "
    "stratum quality toxic kind host verdict ids offset proposals row"
).split()


def random_text(
    seed: object, num_words: int, alphabet: str = "abcdefghiklmnoprstué"
) -> str:
    """Generate random words that are very unlikely to repeat across seeds."""
    rng = random.Random(str(seed))
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(3, 9))) for _ in range(num_words)
    )


def make_edge_case_rows(first_id: int = 9000) -> list[Row]:
    """Build rows with null, empty, blank, very long and non-ASCII text, a duplicate and null IDs."""
    texts = [
        None,
        "",
        " \t\n\x0b\x0c\r",
        "!!! ... 123",
        "one",
        "😀 Ünḯcode İ 漢字 \x00 ẞ",
    ]
    texts += [random_text("long", 30_000), "x" * 70_000]
    duplicate_row = (first_id + 99, random_text("repeated", 60))
    null_id_rows = [(None, random_text("unnamed", 50)), (None, None)]
    return [*enumerate(texts, first_id), duplicate_row, duplicate_row, *null_id_rows]


def corpus(spark: SparkSession, rows: Iterable[Row]) -> DataFrame:
    """Create a documents DataFrame with extra columns that collide with internal column names."""
    docs = spark.createDataFrame(list(rows), "doc_id long, text string").coalesce(3)
    return docs.withColumns({name: lit("extra") for name in CONFLICTING_COLUMN_NAMES})


def read_sample_rows(
    scale: str, table: str = "documents", id_column: str = "doc_id"
) -> list[Row]:
    return [
        (row[id_column], row["text"])
        for row in read_input_records(get_sample_dir(scale), table)
    ]


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def uses_python_udf(df: DataFrame) -> bool:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return any(keyword in plan for keyword in ("Python", "Pandas", "Arrow"))
