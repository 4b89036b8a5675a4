"""Helpers for building small test corpora. All texts are synthetic."""

from collections.abc import Iterable
from itertools import product
from random import Random

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tests.support import make_df

VOCABULARY = [
    "".join(syllables)
    for syllables in product(["ba", "ké", "lo", "mi", "nu", "ra", "so", "ti"], repeat=3)
]

# Names of the operators' output and intermediate columns, plus some names that need quoting.
CLASHING_NAMES = (
    "row text_hash kept score predicted found hits fingerprint recipe chunk digest length piece key slot host place "
    "count _salt _piece TEXT a.b `"
).split()


def generate_text(seed: int, n_words: int = 60) -> str:
    """Generate seeded random text with punctuation and line breaks."""
    rng = Random(seed)
    return "".join(
        rng.choice(VOCABULARY) + rng.choice([" "] * 12 + [", ", ". ", ".\n"])
        for _ in range(n_words)
    )


LONG_TEXT = generate_text(99, 120_000)

EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\n\x0b\x0c\r"),
    (4, "one"),
    (5, generate_text(5)),
    (5, generate_text(5)),
    (6, generate_text(5)),
    (7, generate_text(7)),
    (7, generate_text(8)),
    (None, generate_text(7)),
    (None, generate_text(9)),
    (None, None),
    (-8, "ÉCOLE İß   漢字 😀 é \x00 <|endoftext|>"),
    (2**62, LONG_TEXT),
]


def make_documents_df(rows: Iterable[tuple[int | None, str | None]]) -> DataFrame:
    """Create a DataFrame from ``(doc_id, text)`` pairs."""
    return make_df("doc_id bigint, text string", rows)


def with_clashing_columns(df: DataFrame) -> DataFrame:
    """Add columns whose names collide with an operator's own columns or need quoting."""
    return df.select("*", *(F.lit(name).alias(name) for name in CLASHING_NAMES))


def id_order(doc_id: int | None) -> tuple[bool, int]:
    """Return a sort key that orders IDs ascending, nulls last."""
    return doc_id is None, doc_id or 0
