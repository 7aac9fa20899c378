"""Small made-up corpora with the odd rows that every operator must accept."""

import random
import string

LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
BLANKS = " \t\n\x0b\x0c\r"
SCHEMA = "doc_id long, text string, hits string, n_words string, shard string, bands string"


def prose(seed: int, n: int) -> str:
    random.seed(seed)
    return " ".join("".join(random.choice("abcdeéñ") for _ in range(random.randint(2, 7))) for _ in range(n))


def odd_rows() -> list[tuple[int | None, str | None]]:
    """Nulls, blanks, a repeated row, a repeated id, a long text, and ties."""
    return [
        (1, None), (2, ""), (3, " \n\t "), (4, "One word"), (4, "another text"), (5, prose(1, 40)), (5, prose(1, 40)),
        (None, prose(2, 30)), (None, None), (6, prose(3, 3000)), (7, "Éa éA\n\nÉa éA\n"), (8, prose(1, 40).upper()),
    ]


def table(spark, rows):
    """The rows with extra columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, text, "x", "x", "x", "x") for i, text in rows], SCHEMA)


def ordered(rows):
    return sorted(rows, key=repr)
