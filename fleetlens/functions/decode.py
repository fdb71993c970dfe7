"""Column expressions for the two JSON layers of a broker record.

The record ``value`` holds an *envelope* (a JSON object with ``oem``, ``vin``,
``ingestion_timestamp`` and ``response``); ``response`` is a string holding
the *payload*, a second, schemaless JSON document kept as VARIANT.

Two parsing modes exist.  *Lenient* (the default for jobs) turns a payload
that does not parse - empty, malformed, followed by more text, or with a
repeated key - into NULL,
and an impossible cast into NULL.  *Strict* raises instead, so a bad record
fails the query.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Envelope fields, all read as text and typed afterwards.
ENVELOPE_FIELDS = ("oem", "vin", "ingestion_timestamp", "response")
#: What is appended to a text before parsing.  It is read back only if the text was one whole document:
#: Spark's parsers ignore whatever follows the first document.
_END = "end_of_text"

#: A full ISO-8601 date-time with its zone, and a decimal number.
INSTANT = r"^\d{4}-\d\d-\d\dT\d\d:\d\d(:\d\d(\.\d+)?)?(Z|[+-]\d\d(:?\d\d)?)$"
NUMBER = r"^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?$"


def _matching(text: Column, pattern: str) -> Column:
    """``text`` if it matches ``pattern``, else an empty text, which no number or time is.

    ``text`` occurs once: Spark would take a field out of its VARIANT again for each mention.
    """
    return F.regexp_extract(text, pattern, 0)


def instant(text: Column) -> Column:
    """The instant an ISO-8601 date-time with a zone denotes; NULL for any other text, a bare time or number too."""
    return _matching(text, INSTANT).try_cast("timestamp")


def envelope(value: Column) -> Column:
    """Decode UTF-8 message bytes into an array of one struct of texts, for ``inline``.

    The struct is NULL unless the bytes are one JSON object and nothing else.
    """
    fields = ", ".join(f"{name}: string" for name in (*ENVELOPE_FIELDS, _END))
    marked = F.concat(F.lit("["), value.cast("string"), F.lit(f', {{"{_END}": "{_END}"}}]'))
    parsed = F.from_json(marked, f"array<struct<{fields}>>", {"allowSingleQuotes": "false"})

    def only(found: Column) -> Column:
        whole = (F.size(found) == 2) & (F.get(found, F.lit(1))[_END] == _END)
        first = F.get(found, F.lit(0))
        return F.when(whole & first.isNotNull(), F.struct(*[first[name].alias(name) for name in ENVELOPE_FIELDS]))
    return F.transform(F.array(parsed), only)


def payload(response: Column, strict: bool = False) -> Column:
    """Parse the payload JSON text into VARIANT, keeping every field.

    Text that is not exactly one document is malformed.
    """
    marked = F.concat(F.lit("["), response, F.lit(f', "{_END}"]'))
    documents = F.try_variant_get(F.try_parse_json(marked), "$", "array<variant>")

    def whole(found: Column) -> Column:
        return (F.size(found) == 2) & (F.try_variant_get(F.get(found, F.lit(1)), "$", "string") == _END)
    only = F.transform(F.array(documents), lambda found: F.when(whole(found), F.get(found, F.lit(0))))[0]
    if not strict:
        return only
    return F.when(response.isNull() | only.isNotNull(), only).otherwise(F.raise_error(F.lit("malformed payload")).cast("variant"))


def variant_at(v: Column, path: str) -> Column:
    """The sub-document at ``path`` as VARIANT; NULL when the path is absent."""
    return F.variant_get(v, path, "variant")


def typed_at(v: Column, path: str, data_type: str, strict: bool = False) -> Column:
    """The leaf at ``path`` as ``double``, ``timestamp`` or ``string``.

    A number, or text holding a decimal number, gives a number; ISO-8601 text
    with a zone gives a timestamp; text gives a string.  Anything else is NULL
    in lenient mode and an error in strict mode.
    """
    text = F.try_variant_get(v, path, "string")
    typed = {"double": _matching(text, NUMBER).try_cast("double"), "timestamp": instant(text),
             "string": F.when(F.schema_of_variant(F.try_variant_get(v, path, "variant")) == "STRING", text)}[data_type]
    if not strict:
        return typed
    wrong = F.raise_error(F.concat(F.lit(f"not a {data_type}: "), text)).cast(data_type)
    return F.when(text.isNull() | typed.isNotNull(), typed).otherwise(wrong)


def elements(section: Column) -> Column:
    """An array section's elements as VARIANTs, each still untyped.

    A lone object counts as a one-element array, and an array or object sent as
    JSON text is parsed.  A missing or JSON-null section gives NULL.
    """
    def listed(v: Column) -> Column:
        lone = F.try_variant_get(v, "$", "map<string,variant>").isNotNull()
        return F.coalesce(F.try_variant_get(v, "$", "array<variant>"), F.when(lone, F.array(v)))

    return F.coalesce(listed(section), listed(F.try_parse_json(F.try_variant_get(section, "$", "string"))))


def element_at(element: Column, path: str, data_type: str) -> Column:
    """A field of an array element; NULL if it has another JSON type (``"7"`` or 1.5 for an int, 7 for a string)."""
    kind = F.schema_of_variant(F.try_variant_get(element, path, "variant"))
    if data_type == "int":
        # A stored table may hold a whole number as a decimal without places.
        return F.when(kind.rlike(r"^(BIGINT|DECIMAL\(\d+,0\))$"), F.try_variant_get(element, path, "int"))
    typed = typed_at(element, path, data_type)
    return F.when(kind != "STRING", typed) if data_type == "double" else typed
