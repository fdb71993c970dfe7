"""Reports against plain Python over the tables they are made from."""

import datetime as dt
from collections import defaultdict

from folders import data_dir
from fleetlens.plans import queries as q
from fleetlens.plans import reports

FOLDER = data_dir("sf0.001")
NEVER = dt.datetime.min


def test_lit_lights_with_the_last_known_readings(spark):
    known = defaultdict(list)
    for r in q.oem_metrics_standardised(spark, FOLDER).collect():
        if None not in (r.oem, r.vin, r.metric_timestamp, r.standard_metric_value):
            known[r.oem, r.vin, r.metric_name].append((r.metric_timestamp, r.ingestion_timestamp or NEVER, r.standard_metric_value))
    want = set()
    for r in q.dashboard_lights(spark, FOLDER).collect():
        light = (r.oem, r.vin, r.dashboard_light_name, r.dashboard_light_state, r.dashboard_light_timestamp)
        if None not in light and r.dashboard_light_state != "inactive":
            last = [max((x for x in known[r.oem, r.vin, m] if x[0] <= light[4]), default=(None,) * 3) for m in reports.LIGHT_CONTEXT]
            want.add((*light, *[x[2] for x in last], last[2][0]))
    got = [tuple(r) for r in reports.warning_light_context(spark, FOLDER).collect()]
    assert len(got) == len(want) > 100 and set(got) == want


def test_latest_readings_and_their_ties(spark):
    best = {}
    for r in q.oem_metrics_standardised(spark, FOLDER).collect():
        if None not in (r.oem, r.vin, r.metric_timestamp, r.standard_metric_value):
            key = (r.oem, r.vin, r.metric_name, r.metric_value_detail)
            order = (r.metric_timestamp, r.ingestion_timestamp or NEVER, r.standard_metric_value, r.standard_metric_value_target or float("-inf"))
            best[key] = max(best.get(key, order), order)
    got = {(r.oem, r.vin, r.metric_name, r.metric_value_detail): (r.metric_timestamp, r.ingestion_timestamp or NEVER, r.standard_metric_value,
                                                                  r.standard_metric_value_target or float("-inf"))
           for r in reports.vehicle_latest_reading(spark, FOLDER).collect()}
    assert got == best


def test_trouble_codes_light_changes_and_delays(spark):
    codes, lights = defaultdict(list), defaultdict(dict)
    for r in q.ford_trouble_codes(spark, FOLDER).collect():
        if r.metric_value_detail is not None:
            codes[r.metric_value_detail].append(r)
    got = {r.code: (r.vehicles, r.occurrences_max) for r in reports.trouble_code_report(spark, FOLDER).collect()}
    assert got == {c: (len({r.vin for r in own} - {None}), max((r.metric_value for r in own if r.metric_value is not None), default=None))
                   for c, own in codes.items()}

    for r in q.dashboard_lights(spark, FOLDER).collect():
        if None not in (r.oem, r.vin, r.dashboard_light_name, r.dashboard_light_state, r.dashboard_light_timestamp):
            at = lights[r.oem, r.vin, r.dashboard_light_name]
            new = (r.ingestion_timestamp or NEVER, r.dashboard_light_state)
            at[r.dashboard_light_timestamp] = max(at.get(r.dashboard_light_timestamp, new), new)
    want = {(*light, b, at[a][1], at[b][1]) for light, at in lights.items() for a, b in zip(sorted(at), sorted(at)[1:]) if at[a][1] != at[b][1]}
    assert {tuple(r) for r in reports.dashboard_light_changes(spark, FOLDER).collect()} == want

    zone = spark.conf.get("spark.sql.session.timeZone")
    days = {(r.topic, r.day): r.messages for r in reports.message_delay_report(spark, FOLDER).collect()}
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
        assert {(r.topic, r.day): r.messages for r in reports.message_delay_report(spark, FOLDER).collect()} == days
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
