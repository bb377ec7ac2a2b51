"""Helpers for building small test corpora. All texts in this test package are synthetic."""

import random

# Covers null, empty and blank texts, unusual characters, a duplicate row, a duplicate ID and null IDs.
EDGE_CASE_ROWS = [
    (9001, None),
    (9002, ""),
    (9003, " \t\r\n "),
    (9004, "x"),
    (9005, "ÉCOLE İstanbul ß 漢字かな 😀 \x00 end of it"),
    (
        9006,
        "the very same row comes twice and is long enough to hold a passage of fifty bytes",
    ),
    (
        9006,
        "the very same row comes twice and is long enough to hold a passage of fifty bytes",
    ),
    (9007, "one id with two texts"),
    (9007, "and this is the other of them"),
    (None, "a row without an id"),
    (None, None),
    (-5, "12345 !!! ???"),
]


def create_df(spark, rows, schema="doc_id long, text string"):
    return spark.createDataFrame(list(rows), schema)


def create_df_with_extra_columns(spark, rows, *extra_columns):
    """Create a documents DataFrame with extra string columns, each filled with its column name."""
    schema = ", ".join(
        ["doc_id long, text string", *(f"{name} string" for name in extra_columns)]
    )
    return create_df(spark, [(*row, *extra_columns) for row in rows], schema)


def generate_text(
    rng: random.Random,
    num_words: int,
    syllables: str = "ba be ko lu mi na po ra se ti vo zu",
) -> str:
    syllable_pool = syllables.split()
    return " ".join(
        "".join(rng.choices(syllable_pool, k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def apply_random_edits(rng: random.Random, text: str, num_edits: int) -> str:
    words = text.split(" ")
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"edit{rng.randrange(10**9)}"
    return " ".join(words)


def rows_equal(actual, expected) -> bool:
    return sorted(map(tuple, actual), key=repr) == sorted(
        map(tuple, expected), key=repr
    )


def uses_python_udf(df) -> bool:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return any(operator in plan for operator in ("EvalPython", "InPandas", "InArrow"))
