"""Helpers for building small test corpora. All text is synthetic."""

import random

from pyspark.sql import functions as F

SYLLABLES = {
    "en": "th er on an re he in ed nd ha at ou ea ing tion wh sh ly".split(),
    "de": "sch ein ung ich ch ge ver zu keit heit ü ä ö ß tz pf".split(),
    "ru": "пр ст ов ен на ко ра ли то ни ый ть".split(),
}
# Null, empty, whitespace-only, non-alphabetic, single-character, non-BMP, duplicate,
# and very long texts (with and without spaces).
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "12 + 34",
    "a",
    "😀 \x00 𝒳",
    "twice over",
    "twice over",
]
EDGE_CASE_TEXTS += ["long road " * 40_000, "ab" * 20_000]


def generate_text(seed, num_words=60, language="en"):
    rng = random.Random(f"{language}{seed}")
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def perturb_words(text, num_changes, seed):
    rng, words = random.Random(seed), text.split(" ")
    for index in rng.sample(range(len(words)), num_changes):
        words[index] = f"new{rng.randrange(10**9)}"
    return " ".join(words)


def documents(spark, texts):
    return spark.createDataFrame(
        list(enumerate(texts)), "doc_id long, text string"
    ).coalesce(2)


def with_conflicting_columns(df, *names):
    """Add columns whose names could collide with an operator's internal or output columns."""
    default_names = (
        "_record0",
        "_key0",
        "_facts0",
        "id",
        "key",
        "fact",
        "size",
        "count",
        "dotted.name",
    )
    return df.select(
        "*",
        *(
            F.lit("mine").alias(name)
            for name in dict.fromkeys((*default_names, *names))
        ),
    )


def column(df, name, order_by="doc_id"):
    return [row[name] for row in sorted(df.collect(), key=lambda row: row[order_by])]
