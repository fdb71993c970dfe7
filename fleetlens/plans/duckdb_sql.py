"""DuckDB statements of what the batch queries return, used to check them.

Each statement runs over the archived tables registered as DuckDB views
under their own names (``ford_messages``, ``porsche_messages``,
``unit_factors``) and uses only DuckDB's JSON functions, so it shares no
parsing code with the Spark path.  Known gaps: a repeated key is detected
only at the payload's top level, and array elements are taken as objects.
"""

from __future__ import annotations

from fleetlens.mappings import DEFAULT_OEMS, FORD, PORSCHE, ArrayMetric, OemMapping, ScalarMetric

_NUMBER_TYPES = "('DOUBLE', 'BIGINT', 'UBIGINT', 'HUGEINT')"


def _number(x: str) -> str:
    """A payload leaf as double: JSON number, or numeric text."""
    return (f"CASE WHEN json_type({x}) IN {_NUMBER_TYPES} THEN CAST({x} AS DOUBLE) "
            f"WHEN json_type({x}) = 'VARCHAR' THEN TRY_CAST(json_extract_string({x}, '$') AS DOUBLE) END")


def _strict_number(x: str, sql_type: str) -> str:
    """An array-element leaf typed like a JSON reader: numbers only."""
    kinds = _NUMBER_TYPES if sql_type == "DOUBLE" else "('BIGINT', 'UBIGINT')"
    return f"CASE WHEN json_type({x}) IN {kinds} THEN TRY_CAST({x} AS {sql_type}) END"


def _time(x: str) -> str:
    return (f"CASE WHEN json_type({x}) = 'VARCHAR' THEN "
            f"timezone('UTC', TRY_CAST(json_extract_string({x}, '$') AS TIMESTAMPTZ)) END")


def _text(x: str) -> str:
    return f"json_extract_string({x}, '$')"


def _json_path(section_path: str, leaf: str) -> str:
    return section_path + leaf[1:]


def _at(doc: str, path: str) -> str:
    """The JSON value at ``path`` inside the JSON column ``doc``."""
    return f"json_extract({doc}, '{path}')"


def decoded(table: str) -> str:
    """Broker records with envelope fields and the payload as JSON (or NULL)."""
    return f"""
    SELECT topic, "partition", "offset", value, oem, vin, ingestion_timestamp, response,
           CASE WHEN TRY(json_valid(response))
                 AND (json_type(TRY_CAST(response AS JSON)) <> 'OBJECT'
                      OR len(json_keys(TRY_CAST(response AS JSON)))
                         = len(list_distinct(json_keys(TRY_CAST(response AS JSON)))))
                THEN TRY_CAST(response AS JSON) END AS p
    FROM (
      SELECT topic, "partition", "offset", value,
             json_extract_string(j, '$.oem') AS oem,
             json_extract_string(j, '$.vin') AS vin,
             timezone('UTC', TRY_CAST(json_extract_string(j, '$.ingestion_timestamp') AS TIMESTAMPTZ))
               AS ingestion_timestamp,
             json_extract_string(j, '$.response') AS response
      FROM (
        SELECT *, CASE WHEN TRY(json_valid(s)) AND json_type(TRY_CAST(s AS JSON)) = 'OBJECT'
                       THEN TRY_CAST(s AS JSON) END AS j
        FROM (SELECT *, TRY(decode(value)) AS s FROM {table})))"""


def _section_path(mapping: OemMapping, column: str) -> str:
    return next(s.path for s in mapping.sections if s.column == column)


def scalar_view(mapping: OemMapping, m: ScalarMetric, with_unit: bool | None = None) -> str:
    base = _section_path(mapping, m.section)
    value = _at("p", _json_path(base, m.value))
    ts = _at("p", _json_path(base, m.timestamp))
    unit_col = ""
    if with_unit is None:
        with_unit = m.unit is not None
    if with_unit:
        unit = _text(_at("p", _json_path(base, m.unit))) if m.unit else "CAST(NULL AS VARCHAR)"
        unit_col = f"{unit} AS metric_unit, "
    return f"""
    SELECT oem, vin, ingestion_timestamp, '{m.name}' AS metric_name,
           {_number(value)} AS metric_value, {unit_col}{_time(ts)} AS metric_timestamp
    FROM ({decoded(mapping.name + '_messages')})"""


def _elements(mapping: OemMapping, section: str) -> str:
    """One row per element of an array section, typed through its JSON text."""
    path = _section_path(mapping, section)
    sec = f"json_extract(p, '{path}')"
    inner = "TRY_CAST(json_extract_string(sec, '$') AS JSON)"
    arr = (f"CASE json_type(sec) WHEN 'ARRAY' THEN sec WHEN 'OBJECT' THEN json_array(sec) "
           f"WHEN 'VARCHAR' THEN CASE json_type({inner}) WHEN 'ARRAY' THEN {inner} "
           f"WHEN 'OBJECT' THEN json_array({inner}) END END")
    return f"""
    SELECT oem, vin, ingestion_timestamp, unnest(CAST(a AS JSON[])) AS e
    FROM (SELECT oem, vin, ingestion_timestamp, {arr} AS a
          FROM (SELECT *, {sec} AS sec FROM ({decoded(mapping.name + '_messages')})))
    WHERE a IS NOT NULL"""


def array_view(mapping: OemMapping, a: ArrayMetric, value_type: str | None = None) -> str:
    shape = a.shape
    sql_type = value_type or ("DOUBLE" if shape.value_type == "double" else "INTEGER")
    cols = [f"'{a.name}' AS metric_name",
            f"{_strict_number(_at('e', shape.value), sql_type)} AS metric_value",
            f"json_extract_string(e, '{shape.detail}') AS metric_value_detail"]
    if shape.unit:
        cols.append(f"json_extract_string(e, '{shape.unit}') AS metric_unit")
    cols.append(f"{_time(_at('e', '$.timestamp'))} AS metric_timestamp")
    return f"""
    SELECT oem, vin, ingestion_timestamp, {', '.join(cols)}
    FROM ({_elements(mapping, a.section)})"""


def lights(mapping: OemMapping) -> str:
    return f"""
    SELECT oem, vin, ingestion_timestamp,
           json_extract_string(e, '$.data.name') AS dashboard_light_name,
           json_extract_string(e, '$.data.state') AS dashboard_light_state,
           json_extract_string(e, '$.failure') AS dashboard_light_failure,
           {_time(_at('e', '$.timestamp'))} AS dashboard_light_timestamp
    FROM ({_elements(mapping, mapping.lights_section)})"""


_KEYS = "oem, vin, ingestion_timestamp, metric_value_detail"


def _right(view: str, suffix: str) -> str:
    return (f"SELECT {_KEYS}, metric_value AS metric_value_{suffix}, metric_unit AS metric_unit_{suffix}, "
            f"metric_timestamp AS metric_timestamp_{suffix} FROM ({view})")


def _on(a: str, b: str) -> str:
    return " AND ".join(f"{a}.{k} = {b}.{k}" for k in _KEYS.split(", "))


def difference_join() -> str:
    p = array_view(PORSCHE, PORSCHE.array("tire_pressures"))
    d = _right(array_view(PORSCHE, PORSCHE.array("tire_pressures_differences")), "diff")
    return f"""
    SELECT l.oem, l.vin, l.ingestion_timestamp, l.metric_value_detail, l.metric_name,
           l.metric_value, l.metric_unit, l.metric_timestamp,
           r.metric_value_diff, r.metric_unit_diff, r.metric_timestamp_diff
    FROM ({p}) l LEFT JOIN ({d}) r ON {_on('l', 'r')}"""


def tyre_joined() -> str:
    t = _right(array_view(PORSCHE, PORSCHE.array("tire_pressure_targets")), "target")
    return f"""
    SELECT l.*, r.metric_value_target, r.metric_unit_target, r.metric_timestamp_target
    FROM ({difference_join()}) l LEFT JOIN ({t}) r ON {_on('l', 'r')}"""


_UNION_COLS = ("oem, vin, ingestion_timestamp, metric_name, metric_value, metric_timestamp, "
               "metric_unit, metric_value_detail")
_JOIN_COLS = ("metric_value_diff, metric_unit_diff, metric_timestamp_diff, "
              "metric_value_target, metric_unit_target, metric_timestamp_target")
_NULL_JOIN_COLS = ", ".join(
    f"CAST(NULL AS {t}) AS metric_{c}_{s}" for s in ("diff", "target")
    for c, t in (("value", "DOUBLE"), ("unit", "VARCHAR"), ("timestamp", "TIMESTAMP")))


def _scalar_union_row(mapping: OemMapping, m: ScalarMetric) -> str:
    return f"""
    SELECT oem, vin, ingestion_timestamp, metric_name, metric_value, metric_timestamp,
           metric_unit, CAST(NULL AS VARCHAR) AS metric_value_detail
    FROM ({scalar_view(mapping, m, with_unit=True)})"""


def _array_union_row(mapping: OemMapping, a: ArrayMetric) -> str:
    unit = "metric_unit" if a.shape.unit else "CAST(NULL AS VARCHAR)"
    return f"""
    SELECT oem, vin, ingestion_timestamp, metric_name, CAST(metric_value AS DOUBLE),
           metric_timestamp, {unit}, metric_value_detail
    FROM ({array_view(mapping, a)})"""


def oem_union(mapping: OemMapping, wide: bool) -> str:
    parts = [_scalar_union_row(mapping, m) for m in mapping.scalars]
    parts += [_array_union_row(mapping, a) for a in mapping.unjoined_arrays]
    if wide:
        parts = [f"SELECT *, {_NULL_JOIN_COLS} FROM ({x})" for x in parts]
    if mapping.tire_join is not None:
        parts.append(f"SELECT {_UNION_COLS}, {_JOIN_COLS} FROM ({tyre_joined()})")
    return "\nUNION ALL\n".join(parts)


def cross_union(oems: tuple[OemMapping, ...] = DEFAULT_OEMS) -> str:
    wide = any(m.tire_join is not None for m in oems)
    return "\nUNION ALL\n".join(f"SELECT * FROM ({oem_union(m, wide)})" for m in oems)


def _standard_unit(length: str, pressure: str) -> str:
    return (f"CASE WHEN metric_name IN ('odometer', 'altitude') THEN '{length}' "
            f"WHEN metric_name = 'tire_pressures' THEN '{pressure}' END")


def _conv(v: str, u: str) -> str:
    f = f"(SELECT factor_to_base FROM unit_factors WHERE unit = {u})"
    t = "(SELECT factor_to_base FROM unit_factors WHERE unit = standard_metric_units)"
    same = (f"(SELECT a.dimension = b.dimension FROM unit_factors a, unit_factors b "
            f"WHERE a.unit = {u} AND b.unit = standard_metric_units)")
    return (f"CASE WHEN {v} IS NULL THEN NULL WHEN standard_metric_units IS NULL THEN {v} "
            f"WHEN {u} = standard_metric_units THEN {v} "
            f"WHEN {same} THEN ({v} * {f}) / {t} END")


def converted(oems: tuple[OemMapping, ...] = DEFAULT_OEMS, length: str = "meters",
              pressure: str = "bars") -> str:
    wide = any(m.tire_join is not None for m in oems)
    diff = _conv("metric_value_diff", "metric_unit_diff") if wide else "CAST(NULL AS DOUBLE)"
    target = _conv("metric_value_target", "metric_unit_target") if wide else "CAST(NULL AS DOUBLE)"
    return f"""
    SELECT *, {_conv('metric_value', 'metric_unit')} AS standard_metric_value,
           {diff} AS standard_metric_value_diff, {target} AS standard_metric_value_target
    FROM (SELECT *, {_standard_unit(length, pressure)} AS standard_metric_units
          FROM ({cross_union(oems)}))"""


_STANDARDISED = ("oem, vin, ingestion_timestamp, metric_name, metric_value_detail, metric_timestamp, "
                 "standard_metric_value, standard_metric_value_target, standard_metric_units")


def standardised(oems: tuple[OemMapping, ...] = DEFAULT_OEMS, length: str = "meters",
                 pressure: str = "bars", extra: str = "") -> str:
    return f"SELECT {_STANDARDISED}{extra} FROM ({converted(oems, length, pressure)})"


def envelope() -> str:
    return "\nUNION ALL\n".join(
        f"""SELECT topic, "partition", "offset", oem, vin, ingestion_timestamp, response
        FROM ({decoded(m.name + '_messages')})""" for m in DEFAULT_OEMS)


def topic_mismatch() -> str:
    return "\nUNION ALL\n".join(
        f"""SELECT topic, "partition", "offset", oem, vin, ingestion_timestamp
        FROM ({decoded(m.name + '_messages')}) WHERE oem IS NOT NULL AND oem <> '{m.name}'"""
        for m in DEFAULT_OEMS)


def quarantined() -> str:
    parts = []
    for m in DEFAULT_OEMS:
        parts.append(f"""
        SELECT DISTINCT ON (topic, "partition", "offset") topic, "partition", "offset",
               CASE WHEN value IS NULL THEN 'null_value'
                    WHEN oem IS NULL AND vin IS NULL AND response IS NULL
                         AND NOT COALESCE(TRY(json_type(TRY_CAST(decode(value) AS JSON))) = 'OBJECT', FALSE)
                      THEN 'bad_envelope'
                    WHEN response IS NOT NULL AND p IS NULL THEN 'bad_payload' END AS reason,
               value
        FROM ({decoded(m.name + '_messages')})""")
    return f"SELECT * FROM ({' UNION ALL '.join(parts)}) WHERE reason IS NOT NULL"


def oracle_queries() -> dict[str, str]:
    """Statements keyed by the query each one checks."""
    out = {
        "envelope_decode": envelope(),
        "oem_topic_mismatch": topic_mismatch(),
        "bad_record_quarantine": quarantined(),
        "ford_dashboard_lights": lights(FORD),
        "porsche_dashboard_lights": lights(PORSCHE),
        "tire_difference_join": difference_join(),
        "porsche_tire_pressure_joined": tyre_joined(),
        "ford_metrics_union": oem_union(FORD, wide=False),
        "porsche_metrics_union": oem_union(PORSCHE, wide=True),
        "oem_metrics_union": cross_union(),
        "standard_unit_assignment": f"""SELECT oem, vin, ingestion_timestamp, metric_name,
            metric_value_detail, metric_unit, {_standard_unit('meters', 'bars')} AS standard_metric_units
            FROM ({cross_union()})""",
        "unit_conversion": f"""SELECT oem, vin, ingestion_timestamp, metric_name, metric_value_detail,
            metric_value, metric_unit, standard_metric_units, standard_metric_value,
            standard_metric_value_diff, standard_metric_value_target FROM ({converted()})""",
        "oem_metrics_standardised": standardised(),
        "telemetry_batch_build": standardised(),
        "ford_only_standardised": standardised((FORD,)),
        "standardised_custom_units": standardised(length="kilometers", pressure="psi"),
        "standardised_with_difference": standardised(extra=", standard_metric_value_diff"),
        "odometer_in_meters": f"""SELECT oem, vin, ingestion_timestamp, metric_timestamp,
            standard_metric_value, standard_metric_units FROM ({converted()})
            WHERE metric_name = 'odometer'""",
        "tire_pressure_standardised": f"""SELECT oem, vin, ingestion_timestamp, metric_value_detail,
            metric_timestamp, standard_metric_value, standard_metric_value_target
            FROM ({converted()}) WHERE metric_name = 'tire_pressures'""",
        "scalar_metrics": "\nUNION ALL\n".join(
            f"SELECT * FROM ({scalar_view(m, s, with_unit=True)})"
            for m in DEFAULT_OEMS for s in m.scalars),
        "array_metrics": "\nUNION ALL\n".join(
            f"""SELECT oem, vin, ingestion_timestamp, metric_name, CAST(metric_value AS DOUBLE) AS metric_value,
                metric_value_detail, {'metric_unit' if a.shape.unit else 'CAST(NULL AS VARCHAR)'} AS metric_unit,
                metric_timestamp FROM ({array_view(m, a)})"""
            for m in DEFAULT_OEMS for a in m.arrays),
    }
    for m in DEFAULT_OEMS:
        for s in m.scalars:
            out[f"{m.name}_{s.name}"] = scalar_view(m, s)
        for a in m.arrays:
            out[f"{m.name}_{a.name}"] = array_view(m, a)
    out["dashboard_lights"] = "\nUNION ALL\n".join(lights(m) for m in DEFAULT_OEMS)
    out["tire_pressures"] = "\nUNION ALL\n".join(
        array_view(m, m.array("tire_pressures")) for m in DEFAULT_OEMS)
    out["oem_metric_feed"] = cross_union()
    return out
