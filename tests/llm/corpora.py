"""Builders for small test corpora. All prose, low-quality text and edge cases are synthetic."""

import random
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from railweave.llm.texts import Texts

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "One",
    "oNE ",
    "two words",
    "Été été\u00a0  x\u2003 \U0001f689\u3000\n\nit's",
    "nul\0 nul\0\0 nul \x1c",
]
# Column names that operators use internally. Same-named input columns must not affect results.
CONFLICTING_COLUMNS = (
    """id label hash length size count start end score strength quality weight key times
    region shingles anchor digest pool term rank mark subtree keep_id component_id document col
    _salt a.b""".split()
)


def generate_prose(seed: int, n_words: int = 120, line_words: int = 10**9) -> str:
    """Generate sentences of synthetic words with a skewed frequency distribution."""
    rng = random.Random(seed)
    syllables = "ka lo mi ren tas vel or und ip sha én qu".split()
    words = []
    for position in range(1, n_words + 1):
        word = "".join(rng.choices(syllables, k=rng.choice([1, 1, 2, 3, 4])))
        word = (
            word.capitalize() if position % 9 == 1 else word + "." * (position % 9 == 0)
        )
        words.append(word + ("\n" if position % line_words == 0 else " "))
    return "".join(words).rstrip()


def replace_random_words(text: str, n_edits: int, seed: int) -> str:
    """Replace ``n_edits`` randomly chosen words in the text."""
    rng, words = random.Random(seed), text.split(" ")
    for position in rng.sample(range(len(words)), n_edits):
        words[position] = f"edit{rng.randrange(10**6)}"
    return " ".join(words)


def junk(seed: int) -> str:
    """Generate low-quality text that is all caps, symbol-heavy or repetitive."""
    words = generate_prose(seed, 60 + seed % 90).split()
    return ["!! ".join(words).upper(), "### ".join(words), " ".join(words[:2] * 40)][
        seed % 3
    ]


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build documents from (ID, text[, source]), adding a null-ID row and conflicting columns."""
    rows = [(*row, None)[:3] for row in [*rows, (None, "no id")]]
    docs = table(spark, rows, doc_id=pa.int64(), text=pa.string(), source=pa.string())
    return docs.repartition(2).select(
        "*", *[lit("clash").alias(name) for name in CONFLICTING_COLUMNS]
    )


def table(
    spark: SparkSession, rows: Sequence[tuple], **columns: pa.DataType
) -> DataFrame:
    """Create a DataFrame from tuples with the given column names and Arrow types."""
    records = [dict(zip(columns, row, strict=True)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, pa.schema(columns)))


def as_texts(texts: Sequence[str | bytes]) -> Texts:
    """Build the ``Texts`` batch that a task would receive, with sequential IDs from 0."""
    ids = list(range(len(texts)))
    return Texts.of(pa.record_batch({"id": ids, "doc_id": ids, "text": texts}))
