"""Strict, lossless parsing of JSON objects, built on ``from_json``.

``from_json`` alone is too permissive for reconciliation: it accepts trailing text and converts
decimals to doubles. These expressions accept exactly one object and preserve numeric precision.
A typical message needs one ``from_json`` call; only values that it may have reformatted are
re-extracted from the raw text.

The functions take and return SQL expression strings, for use with ``F.expr`` or ``selectExpr``.
"""

from __future__ import annotations

import secrets
from collections.abc import Sequence

from ordertide.functions.arrays import let
from ordertide.functions.json_text import extract_raw_object, extract_raw_value_by_expr

_NUMBER_PATTERN = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][-+]?\d++)?"
# Randomized so that input cannot be crafted to spoof the wrapper it is parsed in.
_SENTINEL = f"seal{secrets.token_hex(8)}"
_STRICT_JSON_OPTIONS = (
    "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false',"
    " 'columnNameOfCorruptRecord', 'corrupt')"
)


def extract_json_members(
    text: str,
    names: Sequence[str],
    nested: Sequence[str] = (),
    decimals: Sequence[str] = (),
) -> str:
    """Extract top-level members as a struct of strings, or null unless ``text`` is exactly one JSON object.

    Strings are unescaped and other values are preserved verbatim. JSON nulls and missing members
    become null. For duplicate keys, the last value wins.

    ``nested`` members may be reformatted and are only intended for ``extract_nested_members``.
    ``decimals`` lists members, at any depth, that usually hold a decimal number; their values are
    quoted before parsing to avoid re-extraction.
    """
    return _restore_raw_values(
        _parse_strict(text, [*names, *nested], decimals),
        text,
        text,
        names,
        nested,
        decimals,
    )


def extract_nested_members(
    text: str,
    name: str,
    content: str,
    names: Sequence[str],
    decimals: Sequence[str] = (),
) -> str:
    """Like ``extract_json_members``, for the nested or string-encoded object in member ``name`` of ``text``.

    ``content`` is that member as returned by ``extract_json_members`` with the same ``decimals``.
    """
    raw_object = extract_raw_object(text, name, content)
    return _restore_raw_values(
        _parse_strict(content, names, decimals), text, raw_object, names, (), decimals
    )


def _parse_strict(text: str, names: Sequence[str], decimals: Sequence[str]) -> str:
    """Parse members with ``from_json``, returning null unless the text is exactly one object."""
    fields = ", ".join(f"`{name}`: string" for name in names)
    schema = f"{_SENTINEL} array<struct<{fields}>>, corrupt string"
    for name in decimals:
        text = rf"""regexp_replace({text}, r'"{name}"\s*:\s*({_NUMBER_PATTERN})', '"{name}":"$1"')"""
    # The sentinel object is the array's second and last element only if the text is exactly one value.
    wrapped = (
        f"""concat('{{"{_SENTINEL}":[', {text}, ',{{"{names[0]}":"{_SENTINEL}"}}]}}')"""
    )
    items = f"parsed.{_SENTINEL}"
    is_valid = f"parsed.corrupt IS NULL AND size({items}) = 2 AND get({items}, 1).`{names[0]}` = '{_SENTINEL}'"
    parsed = f"from_json({wrapped}, '{schema}', {_STRICT_JSON_OPTIONS})"
    return let(parsed, "parsed", f"if({is_valid}, {items}[0], NULL)")


def _restore_raw_values(
    parsed: str,
    message: str,
    raw_object: str,
    names: Sequence[str],
    nested: Sequence[str],
    decimals: Sequence[str],
) -> str:
    """Replace potentially reformatted members of ``parsed`` with their values from ``raw_object``."""
    pairs = ", ".join(
        f"struct('{name}' AS name, found.`{name}` AS text)" for name in names
    )
    restored_value = let(
        extract_raw_value_by_expr(raw_object, "wanted.name"),
        "written",
        """if(wanted.text IS NULL OR startswith(written, '"'), wanted.text, written)""",
    )
    members = [f"texts[{index}] AS `{name}`" for index, name in enumerate(names)]
    members += [f"found.`{name}` AS `{name}`" for name in nested]
    values = f"transform(array({pairs}), wanted -> {restored_value})"
    restored_struct = let(values, "texts", f"struct({', '.join(members)})")
    needs_restore = _may_be_reformatted(message, names, decimals)
    return let(parsed, "found", f"if({needs_restore}, {restored_struct}, found)")


def _may_be_reformatted(
    message: str, names: Sequence[str], decimals: Sequence[str]
) -> str:
    """Check whether the parsed struct ``found`` may hold a container, a double, or a ``-0`` normalized to ``0``."""
    non_decimal_values = ", ".join(
        ["''", *(f"found.`{name}`" for name in names if name not in decimals)]
    )
    conditions = [
        rf"""concat_ws(' ', {non_decimal_values}) RLIKE r'[\[{{"]|\.\d'""",
        rf"'0' IN ({non_decimal_values}) AND {message} RLIKE r'-0[\s,}}\\]'",
    ]
    for name in decimals:
        if name in names:
            # A key containing Unicode escapes is missed by the decimal-quoting regex.
            conditions.append(
                rf"found.`{name}` IS NOT NULL AND {message} RLIKE r'\\u00[2-7]'"
            )
            conditions.append(rf"found.`{name}` RLIKE r'^[\[{{]'")
    return " OR ".join(conditions)
