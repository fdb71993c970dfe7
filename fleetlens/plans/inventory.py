"""List what the payloads of each maker hold, to write or check a mapping."""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.mappings import DEFAULT_OEMS, OemMapping, mapping_from_json
from fleetlens.operators.combine import union_by_name
from fleetlens.operators.ingest import payload_to_variant
from fleetlens.plans.queries import MAKERS, messages

_KINDS = {dict: "object", list: "array", str: "string", bool: "boolean", type(None): "null", float: "number"}


def paths_of(document) -> dict[str, set[str]]:
    """Every path below the root of a parsed JSON document, at any depth, with the JSON types found there."""
    found, waiting = {}, [(None, document)]
    while waiting:
        path, value = waiting.pop()
        if isinstance(value, dict):
            below = [(key if path is None else f"{path}.{key}", v) for key, v in value.items()]
        elif isinstance(value, list):
            below = [(f"{path or ''}[]", v) for v in value]
        else:
            continue
        for name, v in below:
            found.setdefault(name, set()).add(_KINDS[type(v)])
        waiting += below
    return found


def _count_paths(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        counts = Counter((path, tuple(sorted(kinds))) for text in batch["payload"]
                         for path, kinds in paths_of(json.loads(text, parse_int=float)).items())
        yield pd.DataFrame([(path, list(kinds), n) for (path, kinds), n in counts.items()], columns=["path", "types", "records"])


def payload_paths(records: DataFrame, mapping: OemMapping) -> DataFrame:
    """One row per path in the payloads of ``records``: ``maker``, ``path``, ``types``, ``records``, ``mapped``.

    A path is the keys from the root joined by dots, with ``[]`` for the elements
    of an array.  ``records`` counts the payloads that have it.  ``mapped`` says
    whether the mapping lifts it, or something above it, into a silver column;
    such a column's own path has a row even if no payload has it.  Paths are
    counted where the payloads are read, so only counts are shuffled.
    """
    lifted = [s.path.removeprefix("$.") for s in mapping.sections]
    payloads = payload_to_variant(records).where("payload is not null").select(F.to_json("payload").alias("payload"))
    found = payloads.mapInPandas(_count_paths, "path string, types array<string>, records bigint")
    declared = records.sparkSession.createDataFrame([(path, [], 0) for path in lifted], found.schema)
    path, mapped = F.col("path"), F.lit(False)
    for own in lifted:
        mapped |= (path == own) | path.startswith(f"{own}.") | path.startswith(f"{own}[]")
    return (found.union(declared).groupBy("path")
            .agg(F.array_sort(F.array_distinct(F.flatten(F.collect_set("types")))).alias("types"), F.sum("records").alias("records"))
            .select(F.lit(mapping.name).alias("maker"), "path", "types", "records", mapped.alias("mapped")))


def payload_path_inventory(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every path in the payloads of ford, porsche and quendra, with types, frequency and whether it is mapped."""
    oems = (*DEFAULT_OEMS, mapping_from_json((MAKERS / "quendra.json").read_text(encoding="utf-8")))
    return union_by_name([payload_paths(messages(spark, source_dir, m), m) for m in oems])
