"""Row-level array helpers that take and return SQL expression strings."""

from __future__ import annotations


def let(value: str, name: str, body: str) -> str:
    """Evaluate ``value`` once and bind it to ``name`` within ``body``."""
    return f"transform(array({value}), `{name}` -> {body})[0]"


def deduplicate_keep_last(structs: str, field: str) -> str:
    """Deduplicate an array of structs by ``field``, keeping the last occurrence."""
    has_later_duplicate = (
        f"array_contains(slice(items.{field}, place + 2, size(items)), item.{field})"
    )
    return let(
        structs,
        "items",
        f"""if(size(array_distinct(items.{field})) = size(items),
               items, filter(items, (item, place) -> NOT {has_later_duplicate}))""",
    )


def running(numbers: str, combine: str) -> str:
    """Compute an inclusive prefix scan in O(log n) passes. ``combine`` is a SQL template over ``{0}`` and ``{1}``."""
    combined = combine.format("so_far[place - shiftleft(1, power)]", "number")
    scan_step = f"transform(so_far, (number, place) -> if(place < shiftleft(1, power), number, {combined}))"
    exponents = "sequence(0, int(log2(size(numbers) + 1)))"
    return let(
        numbers,
        "numbers",
        f"aggregate({exponents}, numbers, (so_far, power) -> {scan_step})",
    )
