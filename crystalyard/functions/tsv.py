"""Parse typed fields from the TSV bodies of property responses."""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_remove,
    coalesce,
    concat,
    expr,
    lit,
    regexp_extract_all,
    split,
)

from crystalyard.functions.sql_text import literal

# Validation regex for each supported type; strings need no validation.
_FIELD_FORMATS = {
    "string": None,
    "int": r"\A[+-]?[0-9]+\z",
    "bigint": r"\A[+-]?[0-9]+\z",
    "double": r"\A[+-]?[0-9]+(\.[0-9]+)?\z",
}

# Possessive quantifiers keep matching linear in time and avoid stack overflows on any input.
_QUOTED_CONTENT = r'(?:[^"]++|"")*+'
_FIELD = rf'(?:"{_QUOTED_CONTENT}"?+)?+[^\t\r\n]*+'


@dataclass(frozen=True)
class Property:
    """A property's name in the service and the Spark type to parse it as."""

    name: str
    type: str = "string"

    def __post_init__(self) -> None:
        if self.type not in _FIELD_FORMATS:
            raise ValueError(
                f"{self.name}: the type must be one of {', '.join(_FIELD_FORMATS)}"
            )

    @property
    def column(self) -> str:
        """The snake_case DataFrame column name, e.g. ``collection_code`` for ``CollectionCode``."""
        words = re.findall("[A-Z]+(?![a-z])[0-9]*|[A-Z]?[a-z0-9]+", self.name)
        return "_".join(words).lower()


COLLECTION_CODE = Property("CollectionCode", "bigint")
STRUCTURED_FORMULA = Property("StructuredFormula")
SPACE_GROUP = Property("SpaceGroup")
CELL_VOLUME = Property("CellVolume", "double")
DENSITY = Property("Density", "double")
TEMPERATURE = Property("Temperature", "double")
REMARK = Property("Remark")

STANDARD_PROPERTIES = (COLLECTION_CODE, STRUCTURED_FORMULA)


class TsvParser:
    """TSV parser that treats every line as a record and every tab as a field delimiter.

    The methods take the *names* of their input columns.
    """

    def records(self, body_col: str) -> Column:
        """Split the body into non-empty records, header first. A line of tabs is a row of empty fields."""
        return array_remove(split(coalesce(body_col, lit("")), "\r?\n"), "")

    def fields(self, record_col: Column | str) -> Column:
        """Split a record into fields without trimming or unquoting them."""
        return split(record_col, "\t")

    def header_index(self, header_col: str, prop: Property) -> Column:
        """Return the zero-based index of the first header field that names the property, or -1 if none does."""
        header_names = f"transform(`{header_col}`, field -> {self._unquoted('field')})"
        return expr(
            f"CAST(array_position({header_names}, {literal(prop.name)}) AS INT) - 1"
        )

    def field_value(self, row_col: str, index_col: str, prop: Property) -> Column:
        """Cast the field at ``index_col`` to the property's type; return null if it is missing, empty or invalid."""
        text = self._unquoted(f"get(`{row_col}`, `{index_col}`)")
        pattern = _FIELD_FORMATS[prop.type]
        if pattern is None:
            return expr(f"IF({text} = '', NULL, {text})")
        return expr(
            f"IF({text} RLIKE {literal(pattern)}, try_cast({text} AS {prop.type}), NULL)"
        )

    def _unquoted(self, field: str) -> str:
        inner = f"""replace(substr({field}, 2, length({field}) - 2), '""', '"')"""
        return f"""IF({field} LIKE '"%"', {inner}, {field})"""


class QuoteAwareTsvParser(TsvParser):
    """TSV parser with CSV-style quoting, where tabs and line breaks inside quotes are data.

    A field is quoted only if its first character is a quote. Text after the closing quote is appended verbatim,
    and an unterminated quote extends to the end of the body. Outside quotes, CR, LF and CRLF end a record.
    """

    def records(self, body_col: str) -> Column:
        """Split the body into non-empty records, header first. A record may span multiple lines."""
        record_pattern = rf"(?=[^\r\n]){_FIELD}(?:\t{_FIELD})*+"
        return regexp_extract_all(coalesce(body_col, lit("")), lit(record_pattern), 0)

    def fields(self, record_col: Column | str) -> Column:
        """Split a record into fields on unquoted tabs."""
        return regexp_extract_all(
            concat(lit("\t"), record_col), lit(rf"\t({_FIELD})"), 1
        )

    def _unquoted(self, field: str) -> str:
        regex = literal(rf'(?s)\A"({_QUOTED_CONTENT})"?(.*)')
        joined = f"""replace(regexp_extract({field}, {regex}, 1), '""', '"') || regexp_extract({field}, {regex}, 2)"""
        return f"""IF(startswith({field}, '"'), {joined}, {field})"""


PLAIN_PARSER = TsvParser()
QUOTE_AWARE_PARSER = QuoteAwareTsvParser()
