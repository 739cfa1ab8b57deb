"""Text cleaning expressions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Sentinel texts that the source systems write for a missing value.
NULL_TOKENS = ["N/D", "N/A", "ND", "--", "Sin dato", ""]

# Spellings of sex in the policy feed, after trimming and upper-casing.
SEX_SYNONYMS = {
    "M": "M", "MASCULINO": "M", "HOMBRE": "M", "MASC": "M",
    "F": "F", "FEMENINO": "F", "MUJER": "F", "FEM": "F",
}


def strip_ws(c: Column) -> Column:
    """Remove any Unicode white space (tabs included) at both ends."""
    return F.regexp_replace(c, r"(?U)^\s+|\s+$", "")


def collapse_ws(c: Column) -> Column:
    """Strip and turn inner runs of white space into one space."""
    return F.regexp_replace(strip_ws(c), r"(?U)\s+", " ")


def nullify_token(c: Column, tokens: list[str] = NULL_TOKENS) -> Column:
    """Null when the trimmed text is a sentinel token; other text is kept unchanged."""
    return F.when(strip_ws(c).isin(tokens), F.lit(None).cast("string")).otherwise(c)


def nullify_tokens(df: DataFrame, cols: list[str] | None = None, tokens: list[str] = NULL_TOKENS) -> DataFrame:
    """Apply :func:`nullify_token` to every text column (or ``cols``)."""
    text_cols = cols or [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
    return df.withColumns({c: nullify_token(F.col(c), tokens) for c in text_cols})


def normalize_category(c: Column, mapping: dict[str, str]) -> Column:
    """Trim, upper-case and map synonyms; unmapped values become null."""
    m = F.create_map(*[F.lit(x) for kv in mapping.items() for x in kv])
    return F.try_element_at(m, F.upper(strip_ws(c)))


def title_case(c: Column) -> Column:
    """Upper-case a letter that starts the text or follows a non-letter, lower-case the rest.

    Spark's ``initcap`` only restarts words after spaces ("Ana-maria"); this keeps
    accents and restarts after any non-letter ("Ana-Maria").
    """
    chars = F.split(c, "")
    fixed = F.transform(
        chars,
        lambda ch, i: F.when(
            (i == 0) | ~F.element_at(chars, i).rlike(r"^\p{L}$"), F.upper(ch)
        ).otherwise(F.lower(ch)),
    )
    return F.when(c.isNull(), None).otherwise(F.array_join(fixed, ""))


def safe_name(level: Column | str) -> str:
    """Column-name form of a category level: non-alphanumerics become underscores."""
    import re
    return re.sub(r"[^0-9A-Za-z]", "_", level)
