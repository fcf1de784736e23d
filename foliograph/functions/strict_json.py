"""Strict JSON parsing.

`from_json` alone is too permissive for incoming data: it ignores content after the first value, accepts a
single object as an array, and returns partial results for malformed records.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from foliograph.functions.values import let

_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": "corrupt",
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
}

_STRING = r'"(?:[^"\\]++|\\.)*+"'
_WHOLE_NUMBER = r"-?\d++(?![.eE])"
_FRACTION = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?(?=\s*[,}\]])"
_UP_TO_NEXT_FRACTION = rf'\G((?:[^"\d-]++|{_STRING}|{_WHOLE_NUMBER})*+)({_FRACTION})'


def parse_json(text: Column, schema: str) -> Column:
    """Parse `text` as exactly one complete JSON value of type `schema`, or return null.

    A number in a string field is read as its original text.
    """
    # The envelope exposes trailing text: it causes a syntax error, a second value or a missing `closed` field.
    envelope = F.concat(
        F.lit('{"found":['), _quote_fractions(text), F.lit('],"closed":true}')
    )
    parsed = F.from_json(
        envelope, f"found array<{schema}>, closed boolean, corrupt string", _OPTIONS
    )
    return let(
        parsed,
        lambda x: F.when(
            x.closed & x.corrupt.isNull() & (F.size(x.found) == 1), F.get(x.found, 0)
        ),
    )


def _quote_fractions(text: Column) -> Column:
    """Quote floating-point literals so the parser does not normalize them, e.g. 10.50 to '10.5'."""
    quoted = F.regexp_replace(text, _UP_TO_NEXT_FRACTION, '$1"$2"')
    return F.when(text.rlike(r":\s*+-?\d++[.eE]"), quoted).otherwise(text)
