"""The staff CSV: ``,`` separator, header, names in double quotes.

Bonus codes are declared as text so that leading zeros and spaces survive the
read ('0101' stays '0101'); see :mod:`balcao.operators.staff` for why that
matters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from balcao.functions import drop_trailing_cr
from balcao.sources.schemas import STAFF_COLUMNS, STAFF_SCHEMA

# CSV options: comma separated, double-quote quoting with '""' for one quote,
# white space kept, an empty field null.
STAFF_CSV_OPTIONS = {
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "mode": "PERMISSIVE",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def scan_staff(lines: DataFrame, header: bool = True, sep: str = ",") -> DataFrame:
    """One row per non-empty line after each file's header, bound by position
    to ``id, nome, cargo, salario, cod_bonus``; an unparseable number is null,
    missing trailing fields are null."""
    t = drop_trailing_cr("texto")
    data = lines.where(t != F.lit(""))
    if header:
        data = data.where(F.col("linha") > 1)
    parsed = F.from_csv(t, STAFF_SCHEMA.simpleString(), {**STAFF_CSV_OPTIONS, "sep": sep})
    return data.select(parsed.alias("_r")).select(*[F.col("_r")[c].alias(c) for c in STAFF_COLUMNS])
