"""Tooltip templates: HTML with placeholders such as `{status}` or `{address:title}`.

A placeholder names a published column of a point and, optionally, a style. Values are untrusted
public input and are HTML-escaped. Templates are written by editors and are not escaped.
"""

import re
from collections.abc import Collection, Mapping

from pyspark.sql import Column
from pyspark.sql.functions import col, lower, printf, regexp_replace, upper, when

from citydesk.functions.html import escape
from citydesk.functions.labels import lookup
from citydesk.functions.text import fill_null, title_case

# Colors for closed requests and for all other statuses.
CLOSED_COLOR = "#4a4"
OPEN_COLOR = "#d44"

FORMATTERS = {
    "title": title_case,
    "upper": upper,
    "lower": lower,
    "money": lambda cost: regexp_replace(cost, r"\A(?=\d)", r"\$"),
    "color": lambda status: when(status == "Closed", CLOSED_COLOR).otherwise(
        OPEN_COLOR
    ),
}

# Tooltip template for a business location.
BUSINESS_TOOLTIP = (
    "<b>{activity_type}</b><br><b>Business:</b> {dba_name:title}"
    "<br><b>Address:</b> {address:title}<br><b>Type:</b> {business_type:title}"
    "<br><b>Started:</b> {opened_datetime}<br><b>Neighborhood:</b> {neighborhood}"
)

_PLACEHOLDER = re.compile(rf"\{{(\w+)(?::({'|'.join(FORMATTERS)}))?\}}")


def render_template(
    default_template: str,
    columns: Collection[str],
    overrides: Mapping[str, str] | None = None,
    guard_tags: bool = True,
) -> Column:
    """Render the template for each row's `topic`, falling back to `default_template`.

    Templates become format strings that share one argument list, so each value is computed once
    however many templates use it. Placeholders with an unknown column or style are left unchanged.
    With `guard_tags`, quotes in values inside a tag are also escaped to prevent attribute injection.
    """
    arg_indices: dict[tuple[str, str | None, bool], int] = {}

    def replace_placeholder(placeholder: re.Match) -> str:
        name, style = placeholder.groups()
        if name not in columns:
            return placeholder[0]
        prefix = placeholder.string[: placeholder.start()]
        in_tag = guard_tags and prefix.rfind("<") > prefix.rfind(">")
        return (
            f"%{arg_indices.setdefault((name, style, in_tag), len(arg_indices) + 1)}$s"
        )

    def to_format_string(template: str) -> str:
        return _PLACEHOLDER.sub(replace_placeholder, template.replace("%", "%%"))

    def format_value(name: str, style: str | None, in_tag: bool) -> Column:
        text = col(name).cast("string")
        return escape(FORMATTERS[style](text) if style else text, in_tag)

    formats = {
        topic: to_format_string(template)
        for topic, template in (overrides or {}).items()
    }
    format_column = fill_null(
        lookup("topic", formats), to_format_string(default_template)
    )
    return printf(format_column, *(format_value(*arg_spec) for arg_spec in arg_indices))


def build_default_template(columns: Collection[str]) -> str:
    """Build a template with one line per column, for maps without a custom template."""
    return "<br>".join(
        f"{name.replace('_', ' ').capitalize()}: {{{name}}}" for name in columns
    )
