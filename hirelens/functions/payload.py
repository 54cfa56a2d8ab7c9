"""Canonical offer payloads and their SHA-256 seals.

An offer is sealed by hashing its payload after parsing it as a JSON object and
writing it back in one canonical form: keys sorted at every depth, ', ' and
': ' separators, non-ASCII characters as lower-case \\uXXXX escapes, integers
without a fraction and decimals in shortest round-trip form. Key order, spacing
and escaping of the stored text therefore never change the seal, while any
change of a value does.

Two paths compute the same canonical form:

* The native path handles the common shape, a flat object with plain ASCII keys
  whose values are integers, booleans, null or escape-free printable ASCII
  strings, in any spacing. Its pairs are pulled out with a regular expression
  and sorted with ``array_sort``, all inside generated JVM code.
* Every other payload (nested values, decimals, escapes, non-ASCII text,
  duplicate keys, malformed text) goes to an Arrow-batched pandas UDF that uses
  Python's ``json`` module. Its input is masked to NULL for rows the native
  path handles, because Spark evaluates a UDF on every row of a batch.

Both paths yield ``struct<canonical, keys, vals>``: the canonical text, the
top-level keys and the canonical JSON text of each top-level value. The arrays
let operators read single fields (type included) without parsing again.
"""

from __future__ import annotations

import json

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

PARSED_PAYLOAD = T.StructType([
    T.StructField("canonical", T.StringType()),
    T.StructField("keys", T.ArrayType(T.StringType())),
    T.StructField("vals", T.ArrayType(T.StringType())),
])

_WS = r"[ \t\n\r]*"
_VALUE = r'(?:"[ !#-\[\]-~]*"|0|-?[1-9][0-9]*|true|false|null)'
_PAIR = rf'"([A-Za-z0-9_]+)"{_WS}:{_WS}({_VALUE})'
_PAIR_NC = rf'"[A-Za-z0-9_]+"{_WS}:{_WS}{_VALUE}'
_NORM_PAIR = rf'"([A-Za-z0-9_]+)": ({_VALUE})'
# A whole payload that the native path can canonicalise. The possessive repetition
# matches in a loop, where a plain one recurses for each pair and overflows on wide payloads.
NATIVE_OBJECT = rf"^{_WS}\{{{_WS}(?:{_PAIR_NC}(?:{_WS},{_WS}{_PAIR_NC})*+)?{_WS}\}}{_WS}$"


def _canonical_python(text: str | None) -> tuple[str | None, list | None, list | None]:
    if text is None:
        return None, None, None
    try:
        obj = json.loads(text)
    except (ValueError, RecursionError):
        return None, None, None
    if not isinstance(obj, dict):
        return None, None, None
    keys = sorted(obj)
    vals = [json.dumps(obj[k], sort_keys=True) for k in keys]
    # An unpaired surrogate in a key has no UTF-8 form, so the key list shows '?' for it.
    names = [k.encode("utf-8", "replace").decode("utf-8") for k in keys]
    return json.dumps(obj, sort_keys=True), names, vals


@F.pandas_udf(PARSED_PAYLOAD)
def _parse_with_python(texts: pd.Series) -> pd.DataFrame:
    rows = [_canonical_python(t) for t in texts]
    return pd.DataFrame(rows, columns=["canonical", "keys", "vals"])


def _native_canonical(payload: Column) -> Column:
    """Canonical text of a native-path payload, without any per-element lambda.

    Each pair's spacing is normalised to '"k": v' in one pass, the pair
    strings are pulled out and sorted as plain strings, and joined. Sorting
    whole pair strings orders them by key because the closing quote sorts
    before every allowed key character and keys are distinct.
    """
    normalised = F.regexp_replace(payload, _PAIR, '"$1": $2')
    pairs = F.regexp_extract_all(normalised, F.lit(_NORM_PAIR), 0)
    return F.concat(F.lit("{"), F.array_join(F.array_sort(pairs), ", "), F.lit("}"))


@F.pandas_udf(T.StringType())
def _canonical_with_python(texts: pd.Series) -> pd.Series:
    return pd.Series([_canonical_python(t)[0] for t in texts], dtype=object)


def _parse_native(payload: Column) -> Column:
    canonical = _native_canonical(payload)
    return F.struct(
        canonical.alias("canonical"),
        F.regexp_extract_all(canonical, F.lit(_NORM_PAIR), 1).alias("keys"),
        F.regexp_extract_all(canonical, F.lit(_NORM_PAIR), 2).alias("vals"),
    )


def native_eligible(payload: Column) -> Column:
    """True when the native path can canonicalise the payload (flat, simple, distinct keys)."""
    keys = F.regexp_extract_all(payload, F.lit(_PAIR), 1)
    return F.coalesce(
        payload.rlike(NATIVE_OBJECT) & (F.size(F.array_distinct(keys)) == F.size(keys)),
        F.lit(False))


def canonical_payload(payload: Column | str) -> Column:
    """Canonical text of a payload; NULL when it is NULL or not a JSON object."""
    payload = F.col(payload) if isinstance(payload, str) else payload
    native = native_eligible(payload)
    fallback = _canonical_with_python(F.when(~native, payload))
    return F.when(native, _native_canonical(payload)).otherwise(fallback)


def parse_payload(payload: Column | str) -> Column:
    """Parse payload text into ``struct<canonical, keys, vals>``.

    All three fields are NULL when the payload is NULL or not a JSON object.
    Duplicate keys resolve to the last one, as JSON readers conventionally do.
    """
    payload = F.col(payload) if isinstance(payload, str) else payload
    native = native_eligible(payload)
    fallback = _parse_with_python(F.when(~native, payload))
    return F.when(native, _parse_native(payload)).otherwise(fallback)


def payload_hash(canonical: Column) -> Column:
    """Lower-case hex SHA-256 of the UTF-8 canonical text; NULL for NULL."""
    return F.sha2(canonical.cast("binary"), 256)


def field_text(parsed: Column, key: str) -> Column:
    """Canonical JSON text of a top-level field, NULL if absent."""
    pos = F.array_position(parsed["keys"], F.lit(key))
    return F.when(pos > 0, F.element_at(parsed["vals"], pos.cast("int")))


def has_field(parsed: Column, key: str) -> Column:
    """Whether the payload has the top-level key (NULL when it is unreadable)."""
    return F.array_contains(parsed["keys"], F.lit(key))


def field_string(parsed: Column, key: str) -> Column:
    """A top-level field as text when it is a JSON string, else NULL."""
    raw = field_text(parsed, key)
    wrapped = F.concat(F.lit('{"v": '), raw, F.lit("}"))
    return F.when(raw.startswith('"'), F.get_json_object(wrapped, "$.v"))


def field_number(parsed: Column, key: str) -> Column:
    """A top-level field as a double when it is a JSON number, else NULL."""
    raw = field_text(parsed, key)
    return F.when(raw.rlike(r"^-?[0-9]"), raw.try_cast("double"))


def field_is_integer(parsed: Column, key: str) -> Column:
    """Whether a top-level field is a JSON integer (1.0 is not)."""
    return field_text(parsed, key).rlike(r"^-?[0-9]+$")
