"""PII pseudonymization with surrogates that are consistent and unique across a corpus.

A surrogate is derived deterministically from the key and the entity, so tasks agree on it without
coordination. Only uniqueness needs a global step: the first pass extracts the corpus's distinct
entities and finds those whose surrogate collides with another surrogate or with a real entity in
the corpus. Only these few are retried, and only their attempt numbers are joined to the documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count_if,
    explode,
    inline,
    lit,
    make_valid_utf8,
    size,
    struct,
    xxhash64,
)

from layered_mart.llm.columns import (
    make_text_udf,
    unique_column_name,
    sanitized_text,
    with_struct_fields,
)
from layered_mart.llm.entities import MENTION_PREFILTER, Mention, find_mentions
from layered_mart.llm.surrogates import (
    entity_digest,
    is_listed_name,
    surrogate,
    match_format,
)
from layered_mart.llm.words import to_struct_array
from layered_mart.operators.lookup import join_lookup
from layered_mart.storage.scratch import ScratchSpace, materialize

_ATTEMPTS_PER_PASS = 8
_ENTITIES_TYPE = pa.list_(
    pa.struct({"entity": pa.binary(), "kind": pa.string(), "value": pa.string()})
)
_REPLACED_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
)


def replace_personal_data(docs: DataFrame, key: bytes) -> DataFrame:
    """Replace the PII entities in ``text`` with surrogates, and add ``n_replaced`` and the ``replaced`` spans.

    Entities are names, email and IP addresses, phone, card, account and social security numbers,
    and credentials. An entity maps to the same surrogate regardless of location or formatting, and two
    entities never share one. No surrogate equals a real entity in the corpus, except that common given
    names are swapped with each other. Texts without entities, including nulls, are left unchanged.
    ``replaced`` holds each surrogate's ``kind``, ``start`` and ``end``, in code points of the output text.

    Anyone with ``key`` can test guesses of the original values. The originals are staged in the shared
    directory only until this function returns.
    """
    if not key:
        raise ValueError("surrogates need a secret key")
    spark = docs.sparkSession
    doc_hash = xxhash64("doc_id", "text")
    extract_udf = make_text_udf(
        spark,
        partial(_extract_entities, key),
        "array<struct<entity: binary, kind: string, value: string>>",
    )
    with ScratchSpace(spark) as scratch:
        mentions = scratch.stage(
            docs.select(
                doc_hash.alias("document"), inline(extract_udf(sanitized_text()))
            )
        ).rows
        retries = _resolve_surrogate_collisions(
            scratch, mentions.drop("document").distinct(), key
        )
        # Document hash collisions are harmless: they only add attempt numbers that are never looked up.
        by_document = join_lookup(
            mentions.select("document", "entity"), retries, ["entity"], "inner"
        ).groupBy("document")
        attempts = materialize(
            by_document.agg(collect_set(struct("entity", "attempt")).alias("attempts"))
        ).rows
    retry_col = unique_column_name(docs, "redrawn")
    docs = docs.join(
        attempts.select(struct("*").alias(retry_col)),
        doc_hash == col(f"{retry_col}.document"),
        "left",
    )
    return_type = (
        "text string, replaced array<struct<kind: string, start: bigint, end: bigint>>"
    )
    replace_udf = make_text_udf(spark, partial(_replace_mentions, key), return_type)
    replaced_df = with_struct_fields(
        docs, replace_udf(make_valid_utf8("text"), f"{retry_col}.attempts")
    ).drop(retry_col)
    return replaced_df.withColumn("n_replaced", size("replaced").cast("bigint"))


def _resolve_surrogate_collisions(
    scratch: ScratchSpace, entities: DataFrame, key: bytes
) -> DataFrame:
    """Return the entities whose first surrogate collides, each with the first ``attempt`` that gives it a unique one.

    Candidates are grouped by surrogate, and the lowest (attempt, entity) wins. Real entity values
    and surrogates assigned in earlier passes are reserved with attempt -1, which always takes precedence.
    """
    generate_udf = make_text_udf(
        entities.sparkSession, partial(_generate_surrogates, key), "string"
    )
    reserved = entities.selectExpr("value AS surrogate")
    pending = entities
    attempts = range(1)
    resolved = []
    while True:
        candidates = pending.withColumn("attempt", explode(lit(list(attempts))))
        candidates = candidates.withColumn(
            "surrogate", generate_udf("value", "kind", "attempt")
        )
        all_candidates = candidates.unionByName(
            reserved.withColumn("attempt", lit(-1)), allowMissingColumns=True
        )
        winners = all_candidates.groupBy("surrogate").agg(
            F.min(struct("attempt", "entity")).alias("claim")
        )
        assigned = winners.filter("claim.attempt >= 0").selectExpr(
            "claim.entity", "struct(claim.attempt, surrogate) AS won"
        )
        results = pending.unionByName(assigned, allowMissingColumns=True).groupBy(
            "entity"
        )
        results = results.agg(
            *(F.min(column).alias(column) for column in ("kind", "value", "won"))
        )
        staged = scratch.stage(results, waiting=count_if(col("won").isNull()))
        resolved.append(staged.rows.filter("won IS NOT NULL").select("entity", "won.*"))
        if not staged.figures["waiting"]:
            return scratch.stage(
                reduce(DataFrame.union, resolved)
                .filter("attempt > 0")
                .drop("surrogate")
            ).rows
        pending = staged.rows.filter("won IS NULL").drop("won")
        reserved = reserved.union(resolved[-1].select("surrogate"))
        attempts = range(attempts.stop, attempts.stop + _ATTEMPTS_PER_PASS)


def _iter_texts_with_mentions(
    texts: pa.Array,
) -> Iterator[tuple[int, str, list[Mention]]]:
    for row_idx in pc.indices_nonzero(
        pc.match_substring_regex(texts, MENTION_PREFILTER)
    ).to_pylist():
        text = texts[row_idx].as_py()
        if mentions := find_mentions(text):
            yield row_idx, text, mentions


def _extract_entities(key: bytes, texts: pa.Array) -> pa.Array:
    results = [()] * len(texts)
    for row_idx, _, mentions in _iter_texts_with_mentions(texts):
        entities = {(mention.kind, mention.value) for mention in mentions}
        results[row_idx] = [
            (entity_digest(key, *entity), *entity)
            for entity in sorted(entities)
            if not is_listed_name(*entity)
        ]
    return pa.array(results, _ENTITIES_TYPE)


def _generate_surrogates(
    key: bytes, values: pa.Array, kinds: pa.Array, attempts: pa.Array
) -> pa.Array:
    surrogates = map(
        partial(surrogate, key),
        kinds.to_pylist(),
        values.to_pylist(),
        attempts.to_pylist(),
    )
    return pa.array(surrogates, pa.string())


def _replace_mentions(key: bytes, texts: pa.Array, redrawn: pa.Array) -> pa.Array:
    new_texts = [None] * len(texts)
    replaced_spans = [()] * len(texts)
    for row_idx, text, mentions in _iter_texts_with_mentions(texts):
        attempts = {
            retry["entity"]: retry["attempt"]
            for retry in redrawn[row_idx].as_py() or ()
        }
        parts, spans, last_end, shift = [], [], 0, 0
        for start, end, kind, value in mentions:
            attempt = attempts.get(entity_digest(key, kind, value), 0)
            replacement = match_format(
                surrogate(key, kind, value, attempt), kind, text[start:end]
            )
            parts += [text[last_end:start], replacement]
            spans.append((kind, start + shift, start + shift + len(replacement)))
            last_end = end
            shift = shift + len(replacement) - (end - start)
        new_texts[row_idx], replaced_spans[row_idx] = (
            "".join(parts) + text[last_end:],
            spans,
        )
    return to_struct_array(
        text=pc.coalesce(pa.array(new_texts, texts.type), texts),
        replaced=pa.array(replaced_spans, _REPLACED_TYPE),
    )
