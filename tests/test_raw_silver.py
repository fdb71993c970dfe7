"""Raw and silver tables against a brute-force decoding in plain Python."""

import json

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from folders import data_dir
from fleetlens.mappings import DEFAULT_OEMS
from fleetlens.operators.extract import scalar_metrics
from fleetlens.operators.ingest import silver_sections
from fleetlens.plans import queries as q
from fleetlens.streaming import queries as s


class _Repeated(ValueError):
    pass


def _no_repeats(pairs):
    keys = [k for k, _ in pairs]
    if len(keys) != len(set(keys)):
        raise _Repeated()
    return dict(pairs)


def _expected_payloads(folder, oem):
    """Payload of every record as a Python object (None when lenient parsing fails)."""
    out = []
    for value in pq.read_table(f"{folder}/{oem}_messages.parquet").column("value").to_pylist():
        try:
            env = json.loads(value.decode("utf-8", "replace")) if value is not None else None
        except ValueError:
            env = None
        response = env.get("response") if isinstance(env, dict) else None
        if not isinstance(response, str):
            out.append(None)
            continue
        try:
            out.append(json.loads(response, object_pairs_hook=_no_repeats))
        except ValueError:
            out.append(None)
    return out


def _numbers_as_floats(x):
    """JSON compares numbers by value: 35 and 35.0 are the same number."""
    if isinstance(x, bool) or x is None or isinstance(x, str):
        return x
    if isinstance(x, (int, float)):
        return float(x) + 0.0  # -0.0 and 0 are the same JSON number
    if isinstance(x, list):
        return [_numbers_as_floats(v) for v in x]
    return {k: _numbers_as_floats(v) for k, v in x.items()}


def _key(x):
    return json.dumps(_numbers_as_floats(x), sort_keys=True)


def _at(doc, path):
    for part in path[2:].split("."):
        if not isinstance(doc, dict) or part not in doc:
            return "absent"
        doc = doc[part]
    return doc


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
def test_raw_payload_and_silver_sections(spark, sf):
    folder = data_dir(sf)
    for m in DEFAULT_OEMS:
        expected = _expected_payloads(folder, m.name)
        raw = getattr(q, f"{m.name}_raw")(spark, folder)
        got = [None if r[0] is None else json.loads(r[0])
               for r in raw.select(F.to_json("record_variant")).collect()]
        assert sorted(map(_key, got)) == sorted(map(_key, expected))

        silver = getattr(q, f"{m.name}_silver")(spark, folder)
        for section in m.sections:
            want = sorted(_key(None if p is None or _at(p, section.path) == "absent"
                               else _at(p, section.path)) for p in expected)
            have = sorted(_key(None if r[0] is None else json.loads(r[0]))
                          for r in silver.select(F.to_json(section.column)).collect())
            assert have == want, section.column


def test_strict_ingest_stores_accepted_and_rejected_records(spark):
    folder = data_dir("odd")
    stored = q.strict_payload_ingest(spark, folder)
    total = sum(q.messages(spark, folder, m).count() for m in DEFAULT_OEMS)
    assert stored.count() == total
    quarantined = {tuple(r) for r in q.bad_record_quarantine(spark, folder).select("topic", "partition", "offset", "reason").collect()}
    rejected = stored.where("reason is not null and reason != 'bad_value'").select("topic", "partition", "offset", "reason")
    assert {tuple(r) for r in rejected.collect()} == quarantined
    for m in DEFAULT_OEMS:  # strict typing raises on the first value that it can't type
        accepted = stored.where("accepted = 'true'").where(F.col("topic") == m.topic)
        assert scalar_metrics(silver_sections(accepted, m), m, strict=True).agg(F.sum("metric_value")).first()[0] is not None


def test_raw_stream_equals_batch_raw(spark):
    folder = data_dir("odd")
    text = [F.col("oem"), F.col("vin"), F.col("ingestion_timestamp"),
            F.to_json("record_variant").alias("payload")]
    streamed = s.raw_stream_ingest(spark, folder).select(text)
    batch = q.ford_raw(spark, folder).unionByName(q.porsche_raw(spark, folder)).select(text)
    assert sorted(map(tuple, streamed.collect()), key=str) == \
        sorted(map(tuple, batch.collect()), key=str)
