"""Ticket severity: the heaviest offence named in the ``violation_type`` text.

Two rules exist.  The loader rule reads the text as JSON when the whole
(trimmed) text is exactly one JSON value: an array gives its elements, any
other value one element, and only string elements can name an offence.
Otherwise, and always in the dashboard rule, the characters ``[ ] " '`` are
deleted and the rest is split on commas.  Names are compared upper-cased and
trimmed; unknown names weigh the default.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from kerbside.config import DEFAULT_SEVERITY, SEVERITY_WEIGHTS

# Characters whose removal turns a loosely quoted list into comma text.
_LIST_PUNCTUATION = "[]\"'"
_END_MARK = "end of offences"
# How every JSON value starts, after the brackets of any lists around it.
_JSON_START = r"^\s*(\[\s*)*([\]\"{0-9-]|true|false|null)"
# A list of names in quotes of one kind, without escapes, commas, brackets, or spaces at their ends: both rules find the same names.
_NAME = r"[!#-&(-+\--Z^-~]++( ++[!#-&(-+\--Z^-~]++)*+"
_QUOTED_LIST = r"^ *+\[ *+(" + "|".join(f"{q}{_NAME}{q}( *+, *+{q}{_NAME}{q})*+" for q in "\"'") + r") *+\] *+\z"


def _weights_map(weights: dict) -> Column:
    pairs = []
    for name, weight in weights.items():
        pairs += [F.lit(name), F.lit(int(weight))]
    return F.create_map(*pairs)


def _with(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` names it."""
    return F.get(F.transform(F.array(value), use), 0)


def _max_weight(names: Column, weights: dict, default: int) -> Column:
    wmap = _weights_map(weights)
    scored = F.transform(names, lambda n: F.coalesce(F.try_element_at(wmap, F.upper(F.trim(n))), F.lit(default)))
    return F.coalesce(F.array_max(scored), F.lit(default)).cast("int")


def comma_names(text: Column) -> Column:
    """Offence names of the comma rule: strip list punctuation, split, trim, drop empty."""
    pieces = F.split(F.translate(text, _LIST_PUNCTUATION, ""), ",")
    return F.filter(F.transform(pieces, lambda p: F.trim(p)), lambda p: p != F.lit(""))


def _string_or_null(e: Column) -> Column:
    return F.when(F.schema_of_variant(e) == "STRING", F.variant_get(e, "$", "string"))


def json_names(text: Column) -> Column:
    """Offence names of the loader rule (null when the text is not one whole JSON value).

    ``try_parse_json`` accepts trailing text after a value, so the text is
    parsed in a list with an end mark after it: only if the parser has read
    one value and then the mark was the text one whole value.  Text that starts
    like no JSON value is not parsed, for a failed parse costs far more than a good one.
    """
    parsed = F.try_parse_json(F.concat(F.lit("["), F.trim(text), F.lit(f',"{_END_MARK}"]')))
    parts = F.when(text.rlike(_JSON_START), F.try_variant_get(parsed, "$", "array<variant>"))

    def of_value(value: Column) -> Column:
        elements = F.try_variant_get(value, "$", "array<variant>")
        return F.when(F.schema_of_variant(value).startswith("ARRAY"), F.transform(elements, _string_or_null)).otherwise(
            F.array(_string_or_null(value))
        )

    def of_parts(parts: Column) -> Column:
        one_value = (F.array_size(parts) == 2) & F.coalesce(_string_or_null(F.get(parts, 1)) == _END_MARK, F.lit(False))
        return F.when(one_value, of_value(F.get(parts, 0)))

    return _with(parts, of_parts)


def _heaviest_quoted(text: Column, weights: dict, default: int) -> Column:
    """The heaviest weight above ``default`` of a name that stands in quotes in ``text``, else ``default``."""
    found = F
    for weight in sorted({w for w in weights.values() if w > default}, reverse=True):
        names = "|".join(re.escape(name) for name, w in weights.items() if w == weight)
        found = found.when(F.upper(text).rlike(f"[\"']({names})[\"']"), F.lit(int(weight)))
    return F.lit(default) if found is F else found.otherwise(F.lit(default))


def ticket_severity(text: Column, weights: dict = SEVERITY_WEIGHTS, default: int = DEFAULT_SEVERITY) -> Column:
    """Loader severity of a (null-token cleaned) ``violation_type`` text.

    Most texts are plain lists of quoted names.  In these the heavy names are searched for directly, which
    costs far less than taking the text apart.
    """
    weight = _with(F.coalesce(json_names(text), comma_names(text)), lambda names: _max_weight(names, weights, default))
    severity = F.when(text.isNull(), F.lit(default))
    if min(weights.values(), default=default) >= default:
        severity = severity.when(text.rlike(_QUOTED_LIST), _heaviest_quoted(text, weights, default))
    return severity.otherwise(weight)


def dashboard_severity(text: Column, weights: dict = SEVERITY_WEIGHTS, default: int = DEFAULT_SEVERITY) -> Column:
    """Dashboard severity: the comma rule only, never JSON."""
    return F.when(text.isNull(), F.lit(default)).otherwise(_max_weight(comma_names(text), weights, default))
