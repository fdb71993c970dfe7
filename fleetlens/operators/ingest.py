"""Decode broker records into raw and silver tables.

``raw`` keeps the envelope's core columns plus the whole payload as VARIANT;
``silver`` lifts the payload sections a mapping names into VARIANT columns of
their own.  Nothing is filtered, trimmed or deduplicated: a record delivered
twice is two rows, and an undecodable record is a row of NULLs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.functions.decode import envelope, instant, payload, typed_at, variant_at
from fleetlens.mappings import CORE_COLUMNS, OemMapping

RECORD_ID = ("topic", "partition", "offset")


def _opened(messages: DataFrame, *columns: str) -> DataFrame:
    """``columns`` and the envelope's fields; ``inline`` makes later filters reuse the one parse."""
    return (messages.select(*columns, F.inline(envelope(F.col("value"))))
            .withColumn("ingestion_timestamp", instant(F.col("ingestion_timestamp"))))


def envelope_decode(messages: DataFrame, *carry: str) -> DataFrame:
    """One row per broker record with its ``carry`` columns and four envelope fields decoded."""
    return _opened(messages, *RECORD_ID, *carry)


def payload_to_variant(messages: DataFrame, strict: bool = False) -> DataFrame:
    """One row per broker record with the payload parsed into VARIANT."""
    return _opened(messages, *RECORD_ID).select(*RECORD_ID, payload(F.col("response"), strict).alias("payload"))


def raw_ingest(messages: DataFrame, strict: bool = False, carry: tuple[str, ...] = ()) -> DataFrame:
    """The raw table: core columns plus the parsed payload, one row per record.

    ``carry`` names record columns (such as the broker ``timestamp``) to keep
    after the payload.
    """
    return (_opened(messages, *carry)
            .select(*CORE_COLUMNS, payload(F.col("response"), strict).alias("record_variant"), *carry))


def silver_sections(raw: DataFrame, mapping: OemMapping, carry: tuple[str, ...] = ()) -> DataFrame:
    """The silver table: core columns plus one VARIANT column per mapped section.

    An absent path gives NULL; a JSON null stays a JSON null.  ``carry``
    columns of ``raw`` are kept at the end.
    """
    v = F.col("record_variant")
    return raw.select(*CORE_COLUMNS,
                      *[variant_at(v, s.path).alias(s.column) for s in mapping.sections], *carry)


def unmatched_paths(raw: DataFrame, mapping: OemMapping) -> DataFrame:
    """The mapped payload paths that no record of ``raw`` has: ``oem``, ``section`` and ``path``.

    Such a path is likely misspelt; the job treats its readings as missing.
    """
    met = raw.agg(*[F.coalesce(F.bool_or(variant_at(F.col("record_variant"), s.path).isNotNull()), F.lit(False)).alias(s.column)
                    for s in mapping.sections])
    rows = F.array(*[F.struct(F.lit(mapping.name).alias("oem"), F.lit(s.column).alias("section"), F.lit(s.path).alias("path"),
                              F.col(s.column).alias("met")) for s in mapping.sections])
    return met.select(F.inline(rows)).where(~F.col("met")).drop("met")


def messages_once(messages: DataFrame) -> DataFrame:
    """One record for each distinct non-NULL ``value``, however often the sender or the broker repeated it.

    Only ``value`` is kept: where and when a message was received differs between its copies.
    """
    return messages.select("value").where(F.col("value").isNotNull()).distinct()


def _rejection(has_envelope: Column) -> Column:
    return (F.when(F.col("value").isNull(), "null_value").when(~has_envelope, "bad_envelope")
            .when(F.col("response").isNotNull() & payload(F.col("response")).isNull(), "bad_payload"))


def _judged(messages: DataFrame) -> DataFrame:
    """Each record with its envelope, and why strict decoding rejects it or NULL."""
    opened = messages.select(*RECORD_ID, "value", F.explode(envelope(F.col("value"))).alias("e"))
    return (opened.select(*RECORD_ID, "value", "e.*", F.col("e").isNotNull().alias("opened"))
            .withColumn("reason", _rejection(F.col("opened"))).drop("opened"))


def quarantine(messages: DataFrame) -> DataFrame:
    """Records strict decoding rejects, once per (topic, partition, offset), with the reason.

    ``null_value``: no bytes; ``bad_envelope``: the bytes are not a JSON
    object; ``bad_payload``: ``response`` is empty, malformed or repeats a
    key.  A NULL ``response``, a missing field or a bad timestamp is not a
    rejection.  The filter runs before the de-duplicating shuffle, so only
    rejected records move.
    """
    flagged = _judged(messages).select(*RECORD_ID, "reason", "value").where(F.col("reason").isNotNull())
    return flagged.dropDuplicates(list(RECORD_ID))


def sorted_records(messages: DataFrame, mapping: OemMapping) -> DataFrame:
    """Every record with its raw row and, if strict ingest can't take it, the ``reason``.

    Beyond the quarantine's reasons, ``bad_value`` marks a record with a mapped
    reading that strict typing refuses.  The accepted records (NULL reason) are
    fit for a strict job; the two parts add up to the input.
    """
    paths = {s.column: s.path for s in mapping.sections}
    document = F.col("record_variant")
    refused = F.lit(False)
    for m in mapping.scalars:
        for leaf, kind in ((m.value, "double"), (m.timestamp, "timestamp"), (m.unit, "string")):
            if leaf:
                path = paths[m.section] + leaf[1:]
                refused |= F.try_variant_get(document, path, "string").isNotNull() & typed_at(document, path, kind).isNull()
    return (_judged(messages).withColumn("ingestion_timestamp", instant(F.col("ingestion_timestamp")))
            .withColumn("record_variant", payload(F.col("response")))
            .withColumn("reason", F.coalesce("reason", F.when(refused, "bad_value")))
            .select(*RECORD_ID, *CORE_COLUMNS, "record_variant", "reason", "value"))


def oem_topic_mismatch(messages: DataFrame, oem: str) -> DataFrame:
    """Records whose envelope ``oem`` is set but not exactly the topic's manufacturer."""
    decoded = envelope_decode(messages)
    return (decoded
            .where(F.col("oem").isNotNull() & (F.col("oem") != F.lit(oem)))
            .select(*RECORD_ID, *CORE_COLUMNS))
