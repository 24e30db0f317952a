"""Column expressions for decoding provider JSON without Python.

Provider bodies are decoded with ``from_json`` into ``map<string,string>``:
keys come back JSON-unescaped and in document order, a repeated key appears
once per occurrence, string leaves come back unquoted and every other leaf
(number, boolean, object, array) comes back as its JSON text.  That is enough
to express the whole validation and typing policy as built-in expressions that
run inside whole-stage codegen:

- an entry list is kept as ``array<struct<key,value>>`` so repeated keys are
  not lost, and :func:`keep_last` applies "the last of two equal keys wins";
- a leaf is numeric when its text is a plain decimal number, whether the JSON
  value was a number or a quoted string.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number: optional sign, digits, optional point and fraction,
# optional exponent, nothing else (no spaces, no decimal comma).
PLAIN_DECIMAL = r"\A[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"

STRICT = {"allowSingleQuotes": "false"}


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def object_entries(text) -> Column:
    """Entries of a JSON object text, in order, repeats kept.

    Null unless ``text`` is one complete JSON object: null input, truncated
    text, other JSON values (``null``, arrays, strings) and trailing content
    after the closing brace all give null.
    """
    # As the only element of an array, so that anything after the object shows.
    wrapped = F.concat(F.lit("["), _col(text), F.lit("]"))
    found = F.from_json(wrapped, "array<map<string,string>>", STRICT)
    return F.when(F.size(found) == 1, F.map_entries(found[0]))


def has_key(entries, key: str) -> Column:
    """True when the entry list holds ``key`` (compared exactly)."""
    return F.exists(_col(entries), lambda e: e["key"] == F.lit(key))


def last_value(entries, key: str) -> Column:
    """Value of the last entry named ``key``; null when absent."""
    matching = F.filter(_col(entries), lambda e: e["key"] == F.lit(key))
    return F.try_element_at(matching, F.lit(-1))["value"]


def keep_last(entries) -> Column:
    """Entries whose key does not occur again later: the last of equal keys wins."""
    e = _col(entries)
    keys = F.transform(e, lambda x: x["key"])
    return F.filter(
        e,
        lambda x, i: ~F.array_contains(F.slice(keys, i + 2, F.greatest(F.size(keys), F.lit(1))), x["key"]),
    )


def is_string_member(text, key: str) -> Column:
    """True when the member ``key`` of a JSON object text is a string, whatever it holds."""
    member = F.from_json(_col(text), f"struct<`{key}`:variant>", STRICT)[key]
    return F.coalesce(F.schema_of_variant(member) == "STRING", F.lit(False))


def is_plain_decimal(text) -> Column:
    return _col(text).rlike(PLAIN_DECIMAL)


def leaf_to_double(text) -> Column:
    """Decoded leaf -> double: numbers and plain-decimal strings, else null."""
    t = _col(text)
    return F.when(t.rlike(PLAIN_DECIMAL), t.try_cast("double"))


def strip_line_breaks(text) -> Column:
    """Remove carriage returns and line feeds; JSON meaning is unchanged."""
    return F.regexp_replace(_col(text), r"[\r\n]", "")
