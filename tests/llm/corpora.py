"""Helpers for building small test corpora. All text is synthetic."""

import random
import re

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tests.frames import make_dataframe

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# Names that the operators use for their intermediate and output columns.
CONFLICTING_COLUMNS = (
    "candidate names spans digest rows leads component_id n_shingles epoch leaf domain n_tokens draw cutoff quality "
    "kept vocabulary n_words word count piece_id shard score host path rule verdict licenses vector rank"
).split()

_FUNCTION_WORDS = "the of and to a in is that it was for on with as by at".split()
_SYLLABLES = "ba ke li mo nu ra se ti vo ze dan fel gor hun".split()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^ \t-\r]+", text or "")


def generate_prose(rng: random.Random, length: int) -> str:
    """Generate `length` words of synthetic prose, about 40% of which are function words."""

    def random_word() -> str:
        if rng.random() < 0.4:
            return rng.choices(_FUNCTION_WORDS, [1 / rank for rank in range(1, 17)])[0]
        return "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4)))

    words = [random_word() for _ in range(length)]
    return " ".join(
        " ".join(words[start : start + 9]).capitalize() + "."
        for start in range(0, length, 9)
    )


JUNK_TRANSFORMS = {
    "symbols": lambda text: " ".join(f"{word}###" for word in text.split()),
    "shouting": lambda text: " ".join(f"{word.upper()}!!" for word in text.split()),
    "stutter": lambda text: " ".join(" ".join([word] * 6) for word in text.split()),
    "menu": lambda text: " | ".join(word for word in text.split() if len(word) > 4),
}


def generate_fuzz_texts(
    rng: random.Random, fragments: list[str], count: int, most: int = 14
) -> list[str]:
    """Generate texts by concatenating up to `most` random fragments, so matches can be adjacent, nested or overlapping."""
    return [
        "".join(rng.choices(fragments, k=rng.randint(0, most))) for _ in range(count)
    ]


def make_documents_df(spark, texts, partitions: int = 3) -> DataFrame:
    """Build a documents DataFrame from texts (IDs start at 0) or from (doc_id, text[, lang, source]) tuples."""
    records = [
        text if isinstance(text, tuple) else (doc_id, text)
        for doc_id, text in enumerate(texts)
    ]
    full_records = [
        (*row, "en", "web")[:4] + (None if row[1] is None else len(row[1]),)
        for row in records
    ]
    return make_dataframe(spark, full_records, DOCUMENT_SCHEMA).repartition(partitions)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit(name) for name in CONFLICTING_COLUMNS})


def uses_python_udf(df: DataFrame) -> bool:
    return bool(
        re.search(
            "Python|Pandas|Arrow", df._jdf.queryExecution().executedPlan().toString()
        )
    )
