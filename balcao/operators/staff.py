"""Staff bonus rules.

The bonus code is text. Compared as text, only '101' matches; compared as a
number (what a schema-inferred integer column does), '0101', '00101' and
' 101' match too. Both rules are offered, and :func:`audit_inference` lists the
values a numeric reading would change.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from balcao.functions import bonus_amount, code_equals_number, numeric_text

BONUS = "valor_bonus"


def add_bonus_exact(staff: DataFrame, code: str = "101", rate: float = 0.5) -> DataFrame:
    """``valor_bonus`` = salary x rate where ``cod_bonus`` equals ``code`` as
    text exactly, 0.0 otherwise (a null code included)."""
    matches = F.col("cod_bonus") == F.lit(str(code))
    return staff.withColumn(BONUS, bonus_amount("salario", matches, rate))


def add_bonus_numeric(staff: DataFrame, code: int = 101, rate: float = 0.5) -> DataFrame:
    """The same bonus with codes compared as integers: a code matches when it
    reads as an integer equal to ``code``; non-integer codes never match and
    never raise."""
    matches = code_equals_number("cod_bonus", int(code))
    return staff.withColumn(BONUS, bonus_amount("salario", matches, rate))


def bonus_payroll_by_title(staff: DataFrame, code: str = "101", rate: float = 0.5) -> DataFrame:
    """Per job title as stored: ``pessoas`` rows, ``com_bonus`` rows whose code
    is exactly ``code`` and ``total_bonus`` the sum of the non-null bonuses
    (null when every bonus in the group is null)."""
    b = add_bonus_exact(staff, code, rate)
    return b.groupBy("cargo").agg(
        F.count(F.lit(1)).alias("pessoas"),
        F.count(F.when(F.col("cod_bonus") == F.lit(str(code)), 1)).alias("com_bonus"),
        F.sum(BONUS).alias("total_bonus"),
    )


def audit_inference(
    staff: DataFrame, key: str = "id", text_columns: tuple[str, ...] = ("nome", "cargo", "cod_bonus")
) -> DataFrame:
    """Text values that a numeric reading would change, one row per (row,
    column): ``id, coluna, texto_declarado, texto_inferido`` ('0101' -> '101').

    The columns are unpivoted with ``stack`` inside the same stage, so the
    audit is a single narrow pass.
    """
    pairs = ", ".join(f"'{c}', `{c}`" for c in text_columns)
    long = staff.selectExpr(
        f"`{key}` AS id", f"stack({len(text_columns)}, {pairs}) AS (coluna, texto_declarado)"
    )
    inferred = long.withColumn("texto_inferido", numeric_text("texto_declarado"))
    return inferred.where(
        F.col("texto_inferido").isNotNull() & (F.col("texto_inferido") != F.col("texto_declarado"))
    )
