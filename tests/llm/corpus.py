"""Small test corpora. All text, including any insults, is synthetic."""

import random

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

SCHEMA = "doc_id long, text string, lang string, source string"

# Output and intermediate column names used by the operators, for testing name collisions.
CLASHING_NAMES = """
    count key _key __key _facts _lines _cell _before _position _weight _leaf _plan tie _copy row
    shard SLOT score predicted passages lang_pred label fold fingerprint content digest seed spans
    n_lines n_dropped n_tokens epoch domain budget item_id coverage a.b
""".split()


def generate_text(
    seed: int, num_words: int, syllables: str = "ka lo mi ne ru sa ti vo ze wu"
) -> str:
    """Generate random three-syllable words, varied enough to avoid accidental duplicate passages."""
    rng = random.Random(seed)
    parts = syllables.split()
    return " ".join("".join(rng.choices(parts, k=3)) for _ in range(num_words))


def documents(spark, rows: list[tuple], num_partitions: int = 3) -> DataFrame:
    """Build a DataFrame from (doc_id, text[, lang, source]) rows, adding ``CLASHING_NAMES`` columns."""
    full_rows = [(*row, "en", "web")[:4] if len(row) == 2 else row for row in rows]
    df = spark.createDataFrame(full_rows, SCHEMA).coalesce(num_partitions)
    return df.select("*", *(lit("other").alias(name) for name in CLASHING_NAMES))


def make_edge_case_rows() -> list[tuple]:
    """Build rows with nulls, duplicates, shared passages, unusual whitespace and one very long text."""
    passage = generate_text(1, 90)
    footer = "All rights reserved by the Institute of Made-Up Texts."
    base_words = generate_text(2, 400).split()
    return [
        (1, None),
        (2, ""),
        (3, " \t\n\x0b\x0c\r"),
        (4, "one"),
        (5, "Two WORDS"),
        (6, "two\twords"),
        *[(7, generate_text(7, 80))] * 2,
        (8, f"{generate_text(8, 70)}\n{footer}"),
        (8, f"{passage} {generate_text(9, 70)}"),
        (None, f"{footer}\n{generate_text(10, 60)}"),
        (None, generate_text(7, 80)),
        (None, None),
        (-(2**63) + 1, passage.replace(" ", "\n  ")),
        (2**63 - 1, f"{generate_text(11, 30)} {passage}\n"),
        *(
            (20 + n, f"{generate_text(20 + n, 40)}\n\t{footer.upper()} \r\n\n{footer}")
            for n in range(4)
        ),
        *(
            (
                30 + n,
                " ".join([*base_words[: 90 * n], "édité", *base_words[90 * n + 1 :]]),
            )
            for n in range(4)
        ),
        (40, "дом 🏠\N{NO-BREAK SPACE}\x00 " * 70),
        (41, "=" * 401),
        (42, "la " * 36),
        (
            43,
            f"{generate_text(43, 30_000)} {passage} {generate_text(44, 20_000)} {'x' * 3000}",
        ),
    ]
