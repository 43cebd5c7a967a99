"""SQL expressions for strict parsing of JSON bodies.

A ``VARIANT`` preserves distinctions that a typed schema loses: a missing key vs. a JSON null, ``{}``
vs. an object with unknown keys, ``7`` vs. ``"7"``. The functions take and return SQL strings, because
these expressions nest deeply and would need hundreds of JVM calls to build as ``Column`` objects.
"""

_OPTIONS = """map(
    'allowSingleQuotes', 'false',
    'allowNonNumericNumbers', 'false',
    'columnNameOfCorruptRecord', '_fault'
)"""


def json_fields(body: str, **field_types: str) -> str:
    """Parse the given top-level fields into a struct; null unless ``body`` is one matching object."""
    fields = ", ".join(f"{name}: {sql_type}" for name, sql_type in field_types.items())
    # Any JSON value parses as a string, so the body can safely contain the sentinel key ``_end``.
    return _parse_single_object(body, f"struct<{fields}, _end: string>")


def json_entries(body: str) -> str:
    """Parse all top-level fields into a map of variants; null unless ``body`` is a single object."""
    return _parse_single_object(body, "map<string, variant>")


def _parse_single_object(body: str, object_type: str) -> str:
    # Spark ignores trailing content after the first JSON value. To detect it, wrap the body in an
    # array followed by a sentinel holding the body's hash: the parser only reaches the sentinel if
    # the body is exactly one complete value.
    digest = f"xxhash64({body})"
    wrapped = (
        f"""concat('{{"_pair":[', {body}, ',{{"_end":', string({digest}), '}}]}}')"""
    )
    parsed = (
        f"from_json({wrapped}, '_pair array<{object_type}>, _fault string', {_OPTIONS})"
    )
    # Bind the result to a lambda variable so the body is parsed once, however often it is used.
    return f"""transform(array({parsed}), frame -> CASE
        WHEN frame._fault IS NULL AND try_cast(get(frame._pair, 1)._end AS bigint) = {digest}
        THEN get(frame._pair, 0)
    END)[0]"""


def json_at(value: str, path: str = "$", sql_type: str = "variant") -> str:
    """Extract ``path`` as ``sql_type``; null if the cast fails. A variant is null only if missing."""
    return f"try_variant_get({value}, '{path}', '{sql_type}')"


def json_text(value: str, path: str = "$") -> str:
    """Extract ``path`` as a string; null if it is missing or JSON null."""
    return json_at(value, path, "string")


def json_elements(value: str) -> str:
    """Return a JSON array's elements as variants, or an empty array if ``value`` is not an array."""
    return f"coalesce({json_at(value, '$', 'array<variant>')}, array())"


def json_integer(value: str, sql_type: str) -> str:
    """Cast a JSON integer to ``sql_type``; null on overflow or other types, e.g. ``"7"``, ``7.0``."""
    return f"if(schema_of_variant({value}) = 'BIGINT', try_cast({value} AS {sql_type}), NULL)"


def json_type(value: str) -> str:
    """Return the JSON type: ``string``, ``number``, ``boolean``, ``array``, ``object`` or ``null``."""
    # Schema inference is slow for long arrays, so detect them by checking for a first element.
    schema = (
        f"if({json_at(value, '$[0]')} IS NULL, schema_of_variant({value}), 'ARRAY')"
    )
    return f"""if({value} IS NULL, NULL, coalesce(
        map('STRING', 'string', 'BOOLEAN', 'boolean', 'ARRAY', 'array', 'OBJECT', 'object',
            'VOID', 'null')[substring_index({schema}, '<', 1)],
        'number'
    ))"""
