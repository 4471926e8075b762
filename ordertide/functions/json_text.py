"""Verbatim extraction of members from well-formed JSON objects.

Spark's JSON functions reformat their output. Forwarded payloads must not change, so these
expressions slice the raw text instead. They take and return SQL expression strings.
"""

from __future__ import annotations

from ordertide.functions.arrays import deduplicate_keep_last, let

# All quantifiers are possessive to avoid backtracking and stack growth on long input.
_STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"'
# A flat array or object has no nested containers; a shallow one may contain flat ones.
_FLAT_CONTAINER_PATTERN = rf'[\[{{](?:{_STRING_PATTERN}|[^"\[\]{{}}]++)*+[\]}}]'
_SHALLOW_CONTAINER_PATTERN = (
    rf'[\[{{](?:{_STRING_PATTERN}|[^"\[\]{{}}]++|{_FLAT_CONTAINER_PATTERN})*+[\]}}]'
)
_SHALLOW_VALUE_PATTERN = rf"{_STRING_PATTERN}|{_SHALLOW_CONTAINER_PATTERN}|[-+.\w]++"
# Matches a comma, a bracket of a more deeply nested value, or the text between those delimiters.
_TOKEN_PATTERN = (
    rf'(?:{_STRING_PATTERN}|[^",\[\]{{}}]++|{_SHALLOW_CONTAINER_PATTERN})++|.'
)


def extract_raw_value(obj: str, name: str) -> str:
    """Extract the raw value of member ``name``, or null if missing. For duplicate keys, the last value wins."""
    # Fast path: a single regex handles objects with no deep nesting or escaped keys.
    target_pattern = rf'"{name}"\s*+:\s*+({_SHALLOW_VALUE_PATTERN})'
    other_pattern = rf'"[^"\\]*+"\s*+:\s*+(?:{_SHALLOW_VALUE_PATTERN})'
    fast_path = rf"regexp_extract({obj}, r'\A\s*+\{{(?:\s*+(?:{target_pattern}|{other_pattern})\s*+[,}}])++\s*+\z')"
    return let(
        fast_path,
        "usual",
        f"if(usual != '', usual, {extract_raw_value_by_expr(obj, repr(name))})",
    )


def extract_raw_value_by_expr(obj: str, name_expr: str) -> str:
    """Like ``extract_raw_value``, with the member name given as a SQL expression."""
    member = f"try_element_at(filter({_split_members(obj)}, member -> member.name = {name_expr}), -1).text"
    return rf"regexp_extract({member}, r'(?s){_STRING_PATTERN}\s*:\s*(.*\S)')"


def extract_raw_object(
    obj: str, name: str, content: str, drop_nulls: bool = False
) -> str:
    """Extract a member's raw object, falling back to its unescaped ``content`` if it is string-encoded.

    ``drop_nulls`` removes null members from a plain object; string-encoded objects are left unchanged.
    """
    plain_object = drop_null_members("payload") if drop_nulls else "payload"
    return let(
        extract_raw_value(obj, name),
        "payload",
        f"if(startswith(payload, '{{'), {plain_object}, {content})",
    )


def is_plain_object(obj: str, name: str, content: str) -> str:
    """Check whether a member, parsed as ``content``, is a plain object rather than a string-encoded one."""
    has_no_encoded_object = rf"""{obj} NOT RLIKE r'"[{{\\]'"""
    raw_is_object = f"startswith({extract_raw_value(obj, name)}, '{{')"
    return f"if(startswith({content}, '{{'), {has_no_encoded_object} OR {raw_is_object}, false)"


def member_types(obj: str) -> str:
    """Return an array with the ``member_name`` and ``json_type`` of each member."""
    json_type = let(
        rf"regexp_extract(member.text, r'{_STRING_PATTERN}\s*:\s*(.)')",
        "initial",
        """CASE initial WHEN '"' THEN 'string' WHEN '{' THEN 'object' WHEN '[' THEN 'array'
           WHEN 't' THEN 'boolean' WHEN 'f' THEN 'boolean' WHEN 'n' THEN 'null' ELSE 'number' END""",
    )
    typed_member = f"struct(member.name AS member_name, {json_type} AS json_type)"
    return f"transform({deduplicate_keep_last(_split_members(obj), 'name')}, member -> {typed_member})"


def member_count(obj: str) -> str:
    """Count the distinct member names."""
    return f"array_size(array_distinct(json_object_keys({obj})))"


def drop_null_members(obj: str) -> str:
    """Remove null members from the object, preserving the others verbatim."""
    members = deduplicate_keep_last(_split_members(obj), "name")
    non_null_members = (
        rf"filter({members}, member -> member.text NOT RLIKE r'null\s*\z').text"
    )
    return f"concat('{{', array_join({non_null_members}, ','), '}}')"


def _split_members(obj: str) -> str:
    """Split an object into an array of each member's ``name`` and raw key-value ``text``."""
    # An unescaped record separator cannot occur in JSON, so it is a safe member delimiter.
    delimited = """aggregate(tokens, struct(0 AS depth, '' AS text), (seen, token) -> struct(
        seen.depth + int(token IN ('[', '{')) - int(token IN (']', '}')) AS depth,
        concat(seen.text, if(seen.depth = 0 AND token IN (',', '}'), chr(30), token)) AS text)).text"""
    raw_members = let(
        f"regexp_extract_all(substr(holder, instr(holder, '{{') + 1), r'{_TOKEN_PATTERN}', 0)",
        "tokens",
        f"""if(array_contains(tokens, '[') OR array_contains(tokens, '{{'),
               split({delimited}, chr(30)), array_remove(tokens, ','))""",
    )
    pairs = "transform(json_object_keys(holder), (key, n) -> struct(key AS name, pieces[n] AS text))"
    return let(obj, "holder", let(raw_members, "pieces", pairs))
