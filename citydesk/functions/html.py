"""HTML escaping for string columns."""

from pyspark.sql import Column
from pyspark.sql.functions import lit, replace

from citydesk.functions.text import fill_null

_ENTITIES = {"&": "&amp;", "<": "&lt;", ">": "&gt;"}
_QUOTES = {'"': "&quot;", "'": "&#39;"}


def escape(text: Column | str, in_tag: bool = False) -> Column:
    """Escape HTML special characters, converting null to an empty string.

    Set `in_tag` to also escape quotes for use in a quoted attribute value.
    """
    escaped = fill_null(text, "")
    for character, entity in (_ENTITIES | _QUOTES if in_tag else _ENTITIES).items():
        escaped = replace(escaped, lit(character), lit(entity))
    return escaped
