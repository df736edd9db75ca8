"""Small documents that the tests share, odd ones included. All texts are made up."""

import random

from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

DOCUMENTS = StructType(
    [
        StructField("doc_id", LongType()),
        StructField("text", StringType()),
        StructField("lang", StringType()),
        StructField("source", StringType()),
        StructField("n_chars", LongType()),
    ]
)
LABELS = StructType([StructField("doc_id", LongType()), StructField("quality", IntegerType()), StructField("toxic", IntegerType())])


def sentence(seed: int, words: int) -> str:
    """Invented words, the same for the same seed."""
    rng = random.Random(seed)
    return " ".join("".join(rng.choice(("ba", "ko", "ri", "tu", "né", "sol")) for _ in range(rng.randint(2, 5))) for _ in range(words))


ODD_TEXTS = [
    None,
    "",
    " \t\n\r ",
    "word",
    "two words",
    "Ünïcode  天気 \U0001f600 text with no-break space and separators",
    "a b c a b c",
    "same line here\nsame line here\n\n \nsame line here",
    "x" * 5000,
    sentence(1, 30000),
]


def documents(spark, texts, first_id=0):
    rows = [(i, t, "en", "src", None if t is None else len(t)) for i, t in enumerate(texts, first_id)]
    return spark.createDataFrame(rows, DOCUMENTS)
