"""Message key and sort columns, and row keys for the keyed stores."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import concat, concat_ws, regexp_extract, sha1, substring

PARTITION_TYPES = {"topic": "string", "partition_id": "int"}
PARTITION = list(PARTITION_TYPES)
MESSAGE_KEY_COLUMNS = [*PARTITION, "msg_offset"]
# Total ordering of messages across partitions; defines "first" and "last".
LOG_ORDER = ["ts", *MESSAGE_KEY_COLUMNS]


def counter_key(*parts: Column | str, separator: str = "-") -> Column:
    """Build a counter row key, such as ``crm01-31-20200210``."""
    return concat_ws(separator, *parts)


def extract_row_key_day(row_key: Column | str) -> Column:
    """Extract ``yyyyMMdd`` from a row key with a day or hour suffix; otherwise return an empty string."""
    return regexp_extract(
        row_key, r"-((?:19|20)[0-9]{2}[01][0-9][0-3][0-9])(?:[0-9]{2})?\z", 1
    )


def salted_row_key(trade_id: Column | str, sys_code: Column | str) -> Column:
    """Build the relation store row key from a salt, the system code and the trade ID's SHA-1.

    The salt is the hash's last three hex digits. It distributes consecutive trades evenly across key ranges.
    """
    digest = sha1(trade_id)
    return concat(substring(digest, -3, 3), sys_code, digest)
