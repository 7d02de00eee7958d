"""Build and parse the names of published files."""

from __future__ import annotations

import re
import string
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class FileKind:
    """A type of CSV output, defined by its file name template and value column."""

    template: str
    value: str
    value_type: str

    @property
    def columns(self) -> list[str]:
        """The column names in the CSV header."""
        return ["source", "target", self.value]

    @property
    def parts(self) -> list[tuple[str, str | None]]:
        """The template parsed into (literal text, field name) pairs."""
        return [
            (text, field)
            for text, field, _, _ in string.Formatter().parse(self.template)
        ]

    @property
    def fields(self) -> list[str]:
        """The template's field names, in order."""
        return [field for _, field in self.parts if field]


# Downstream consumers of the published folders depend on these file names and headers.
MATRIX_FILES = FileKind("red_municipal_{band}_{date}.csv", "peso", "bigint")
WINDOW_FILES = FileKind("{tag}od_cvegeo_{date}_{window}.csv", "w", "double")
ZONE_FILES = FileKind("{tag}od_cvegeo_{date}_{band}.csv", "w", "double")
MUNICIPAL_FILES = FileKind("{tag}od_municipio_all_{date}_{band}.csv", "w", "double")

_FIELD_PATTERNS = {
    "tag": r"(?:(.+)_)?",
    "date": r"([0-9]{4}_[0-9]{2}_[0-9]{2})",
    "band": r"([^0-9].*)",
    "window": r"([0-9]{1,2}_[0-9]{2}_[0-9]{1,2}_[0-9]{2})",
}


def output_name(
    kind: FileKind, date: Column, period: Column, tag: Column | None = None
) -> Column:
    """Build the file name for `date` and `period`, a band label or an `hh:mm-hh:mm` window.

    The tag is trimmed and used as a prefix; a null or blank tag is omitted. In window file names,
    every `-` and `:` is replaced with `_`, including in the tag.
    """
    tag = F.regexp_replace(F.lit("") if tag is None else tag, r"(?U)^\s+|\s+\z", "")
    values = {
        "tag": F.when(tag != "", F.concat(tag, F.lit("_"))).otherwise(""),
        "date": F.translate(date.cast("string"), "-", "_"),
        "band": period,
        "window": period,
        None: F.lit(""),
    }
    name = F.concat(
        *(F.concat(F.lit(text), values[field]) for text, field in kind.parts)
    )
    return F.translate(name, "-:", "__") if "window" in kind.fields else name


def parse_output_name(kind: FileKind, name: Column) -> dict[str, Column]:
    """Parse a file name into its fields. `date` is null if the name does not match `kind`."""
    regex = "".join(
        re.escape(text) + _FIELD_PATTERNS.get(field, "") for text, field in kind.parts
    )
    fields = {
        field: F.nullif(F.regexp_extract(name, rf"^{regex}\z", group), F.lit(""))
        for group, field in enumerate(kind.fields, start=1)
    }
    fields["date"] = F.translate(fields["date"], "_", "-").try_cast("date")
    if "window" in fields:
        fields["window"] = F.regexp_replace(
            fields["window"], "(.+)_(.+)_(.+)_(.+)", "$1:$2-$3:$4"
        )
    return fields
