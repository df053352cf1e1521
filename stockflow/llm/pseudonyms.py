"""Replace PII with surrogates that are consistent across a corpus.

Each entity maps to the same surrogate regardless of location or formatting. Surrogates never collide
with each other or with real entities in the corpus. Collision checks run as joins over the distinct
entities. Most entities keep their first candidate, which a task can compute locally, so only the
overrides are joined back to the documents.
"""

from collections.abc import Iterator
from functools import reduce
from itertools import count

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockflow.llm.frames import (
    Stage,
    as_text,
    join_facts,
    broadcast_if_small,
    chunk_udf,
    row_key,
    staging,
    unique_column_name,
    with_struct_fields,
)
from stockflow.llm.personal_data import (
    IDENTIFIER_HINT,
    NAME_HINT,
    Mention,
    find_identifiers,
    find_names,
    drop_overlapping_mentions,
)
from stockflow.llm.surrogates import generate_surrogate, format_surrogate
from stockflow.sources.scratch import checkpoint

_ATTEMPTS_PER_PASS = 12


def pseudonymize(
    docs: DataFrame, key: bytes, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Replace PII in the text column and add ``replacements`` with each surrogate's ``kind``, ``start`` and ``end``.

    Keep ``key`` secret: anyone who has it can test guesses of the original values. Texts are scanned in
    full; null, empty and PII-free texts are unchanged. Ids may be null or duplicated. Collisions within a
    pass are resolved by lowest attempt, then lowest value. Offsets refer to the rewritten text. All rows
    are preserved, and an existing ``replacements`` column is overwritten.
    """
    if not key:
        raise ValueError("surrogates need a key")
    text = as_text(text_column)
    join_key = row_key(id_column, text_column)
    entities_udf = chunk_udf(
        _extract_entities, "entities array<struct<kind string, value string>>"
    )
    with staging() as stage:
        mentions = stage(
            docs.select(join_key.alias("key"), F.inline(entities_udf(text)["entities"]))
        )
        overrides = choose_surrogates(mentions.drop("key"), key, stage).filter(
            F.col("attempt") > 0
        )
        affected_mentions = mentions.join(
            broadcast_if_small(overrides), ["kind", "value"]
        )
        doc_overrides = checkpoint(
            affected_mentions.select(
                "key", F.struct("kind", "value", "attempt").alias("fact")
            )
        )

    def rewrite(
        texts: pa.Array, attempts: pa.Array
    ) -> tuple[list[str | None], list[list[tuple]]]:
        rewritten = [None] * len(texts)
        replacements = [[]] * len(texts)
        for row, original, row_mentions in _iter_mentions(texts):
            rewritten[row], replacements[row] = _replace_mentions(
                original, row_mentions, key, attempts[row].as_py()
            )
        return rewritten, replacements

    attempts_column = unique_column_name(docs, "attempts")
    rewritten_column = unique_column_name(docs, "changed")
    schema = f"{rewritten_column} string, replacements array<struct<kind string, start int, end int>>"
    rewritten_docs = with_struct_fields(
        join_facts(docs, join_key, doc_overrides, attempts_column),
        chunk_udf(rewrite, schema)(text, attempts_column),
    )
    return rewritten_docs.withColumn(
        text_column, F.coalesce(rewritten_column, text)
    ).drop(attempts_column, rewritten_column)


def choose_surrogates(entities: DataFrame, key: bytes, stage: Stage) -> DataFrame:
    """Assign each distinct (``kind``, ``value``) a unique ``surrogate``, with the ``attempt`` that generated it."""
    surrogate_udf = chunk_udf(
        lambda *columns: [
            [
                generate_surrogate(key, *entity)
                for entity in zip(*(c.to_pylist() for c in columns), strict=True)
            ]
        ],
        "surrogate string",
    )
    pending = stage(entities.select("kind", "value").distinct())
    reserved = pending.select(F.col("value").alias("surrogate"))
    assignments = []
    for last_attempt in count(0, _ATTEMPTS_PER_PASS):
        attempts = F.sequence(
            F.lit(max(0, last_attempt - _ATTEMPTS_PER_PASS + 1)), F.lit(last_attempt)
        )
        candidates = with_struct_fields(
            pending.withColumn("attempt", F.explode(attempts)),
            surrogate_udf("kind", "value", "attempt"),
        )
        available = candidates.join(reserved, "surrogate", "left_anti").groupBy(
            "surrogate"
        )
        deduplicated = available.agg(
            F.min(F.struct("attempt", "value", "kind")).alias("winner")
        ).select("winner.*", "surrogate")
        min_attempt_aggs = F.min("attempt").alias("attempt"), F.min_by(
            "surrogate", "attempt"
        ).alias("surrogate")
        assignments.append(
            stage(deduplicated.groupBy("kind", "value").agg(*min_attempt_aggs))
        )
        if assignments[-1].count() == pending.count():
            return reduce(DataFrame.union, assignments)
        pending = stage(pending.join(assignments[-1], ["kind", "value"], "left_anti"))
        reserved = reserved.union(assignments[-1].select("surrogate"))


def _iter_mentions(texts: pa.Array) -> Iterator[tuple[int, str, list[Mention]]]:
    """Iterate over (row index, text, mentions) for each text with at least one mention."""
    mentions_by_row: dict[int, list[Mention]] = {}
    for prefilter, detector in (
        (IDENTIFIER_HINT, find_identifiers),
        (NAME_HINT, find_names),
    ):
        for row in pc.indices_nonzero(
            pc.match_substring_regex(texts, prefilter)
        ).to_pylist():
            mentions_by_row.setdefault(row, []).extend(detector(texts[row].as_py()))
    return (
        (row, texts[row].as_py(), drop_overlapping_mentions(mentions))
        for row, mentions in mentions_by_row.items()
        if mentions
    )


def _extract_entities(texts: pa.Array) -> list[list[list[tuple[str, str]]]]:
    entities_by_row = {
        row: sorted({(m.kind, m.value) for m in mentions})
        for row, _, mentions in _iter_mentions(texts)
    }
    return [[entities_by_row.get(row, []) for row in range(len(texts))]]


def _replace_mentions(
    text: str, mentions: list[Mention], key: bytes, overrides: list[dict]
) -> tuple[str, list[tuple]]:
    attempts = {
        (entity["kind"], entity["value"]): entity["attempt"] for entity in overrides
    }
    parts, spans, cursor, shift = [], [], 0, 0
    for start, end, kind, value in mentions:
        surrogate = format_surrogate(
            kind,
            text[start:end],
            generate_surrogate(key, kind, value, attempts.get((kind, value), 0)),
        )
        parts += [text[cursor:start], surrogate]
        spans.append((kind, start + shift, start + shift + len(surrogate)))
        cursor = end
        shift = shift + len(surrogate) - (end - start)
    return "".join([*parts, text[cursor:]]), spans
