"""Small synthetic corpora for the tests, including deliberate edge cases."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stayrate.llm.corpus import TABLE_SCHEMAS
from tests.tables import make_df

SYLLABLES = {
    "en": "th er an ing ou ed st ly wh ea".split(),
    "de": "sch ung ei ch ver ä keit zu ü pf".split(),
}
STOP_WORDS = {
    "en": "the of and to in is it that".split(),
    "de": "der die und das von mit".split(),
}

# Column names that the operators use themselves, for testing collisions with input columns.
CONFLICTING_COLUMN_NAMES = """
    version document row spans pieces sketch digest signature leader block root key words lines
    parts start length rank count score votes kept held_out verdict sign draw item toxic label
""".split()


def generate_text(seed: int, num_words: int, lang: str = "en") -> str:
    """Generate sentences of synthetic words. Texts from different seeds share no passage."""
    rng = random.Random(seed)

    def generate_word() -> str:
        if rng.random() < 0.3:
            return rng.choice(STOP_WORDS[lang])
        return "".join(rng.choices(SYLLABLES[lang], k=3)) + rng.choice([""] * 9 + ["."])

    return " ".join(generate_word() for _ in range(num_words))


def replace_random_words(text: str, seed: int, num_edits: int) -> str:
    """Return ``text`` with ``num_edits`` random words replaced by words unique to ``seed``."""
    rng, words = random.Random(seed), text.split(" ")
    for pos in rng.sample(range(len(words)), num_edits):
        words[pos] = f"x{seed}y{pos}"
    return " ".join(words)


def make_documents_df(
    spark: SparkSession, texts: list[str | None], lang: str = "en"
) -> DataFrame:
    """Build a multi-partition documents DataFrame from ``texts``, with ``doc_id`` starting at 0."""
    rows = [(doc_id, text, lang, "web", None) for doc_id, text in enumerate(texts)]
    return make_df(spark, TABLE_SCHEMAS["documents"], rows).repartition(3)


LONG_TEXT = generate_text(900, 40_000)
EDGE_CASE_ROWS = [
    (1, None, "en", "web", None),
    (2, "", None, None, 0),
    (3, " \t\r\n\x0b\x0c", "en", "web", 6),
    (4, LONG_TEXT, "en", "web", len(LONG_TEXT)),
    (5, generate_text(901, 120), "en", "web", None),
    (5, generate_text(901, 120), "en", "web", None),
    (None, generate_text(902, 90), "en", None, None),
    (-7, "Ünï \U0001f600 中文 text\x00 END", None, "web", None),
    (8, "a" * 30_000, "en", "web", 30_000),
    (9, generate_text(903, 80, "de"), "de", "books", None),
    (9, generate_text(904, 80, "de"), "de", "books", None),
    (None, None, None, None, None),
]
EDGE_CASE_TEXTS = [text for _, text, *_ in EDGE_CASE_ROWS]


def make_edge_case_documents_df(spark: SparkSession) -> DataFrame:
    """Build a DataFrame of ``EDGE_CASE_ROWS`` with an extra column for each of ``CONFLICTING_COLUMN_NAMES``."""
    df = make_df(spark, TABLE_SCHEMAS["documents"], EDGE_CASE_ROWS).repartition(3)
    return df.withColumns(dict.fromkeys(CONFLICTING_COLUMN_NAMES, F.lit("extra")))
