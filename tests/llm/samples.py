"""Small test corpora. All texts are synthetic, and some are deliberately low quality."""

from collections.abc import Iterable, Mapping
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightmart.sources.literals import create_literal_df

SYLLABLES = {
    "north": "ka lo mi sen tur vek bra ul".split(),
    "south": "ñe dó pa qui zo cha é ri".split(),
    "east": "да ни ко жу ще ва ры то".split(),
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "one",
    "Two WORDS",
    "12 34 !?",
    "nul\0byte and\x0bvertical\x0ctabs\x1c\n\n",
    "no\xa0break space ΣΊΣΥΦΟΣ İ é 😀 漢字",
    "<|endoftext|>a  <|endoftext|>\n\n<|startoftext|> it's",
    "same line\nsame line\n \n \nsame line\r\n",
    "ab" * 20_000,
    "echo " * 5_000,
]

# Column names that the operators also use, for testing name collisions.
CONFLICTING_COLUMN_NAMES = (
    "ids decoded score kept rejected_by n_words language margin closest_language fingerprint "
    "component_id node removed n_removed kept_text kept_bytes source_ids source_id text_key chunk "
    "start end length piece sequence_id offset rank row lane key draw features count cell vector"
).split()


def words(seed: int, count: int, language: str = "north") -> list[str]:
    rng, syllables = Random(seed), SYLLABLES[language]
    return ["".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(count)]


def generate_prose(seed: int, count: int = 80, language: str = "north") -> str:
    """Generate `count` words as ten-word sentences, one per line."""
    tokens = words(seed, count, language)
    return "\n".join(
        " ".join(tokens[n : n + 10]).capitalize() + "." for n in range(0, count, 10)
    )


def junk(seed: int) -> str:
    """Generate one of five kinds of low-quality text, selected by `seed`."""
    tokens = words(seed, 80)
    variants = [
        " ".join(f"{word}$$$" for word in tokens),
        " | ".join(tokens),
        " ".join(f"{word.upper()}!!" for word in tokens),
        " ".join(word for word in tokens[:4] for _ in range(20)),
        "\n".join([generate_prose(seed, 10)] * 12),
    ]
    return variants[seed % len(variants)]


def documents(spark: SparkSession, texts: Mapping | Iterable[tuple]) -> DataFrame:
    """Build a documents DataFrame from a {doc_id: text} mapping or (doc_id, text) rows."""
    rows = texts.items() if isinstance(texts, Mapping) else texts
    return create_literal_df(spark, rows, "doc_id bigint, text string")


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    extra_cols = [name for name in CONFLICTING_COLUMN_NAMES if name not in df.columns]
    return df.withColumns(dict.fromkeys(extra_cols, F.lit("x")))
