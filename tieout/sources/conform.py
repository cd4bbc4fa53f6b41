"""Conform raw extract values to the declared types before load.

Raw values (typically text) are cast with ``try_cast``: a value that cannot be
parsed or does not fit the declared precision becomes NULL instead of failing
the job, and the row is flagged with the offending column names.  Decimals
are rounded half-up to their declared scale first, as a typed load would.
Dates and timestamps must be written out in full: a cast alone would read a
cut-off date such as ``2026`` as its first day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


DATE = r"\d{4}-\d{2}-\d{2}"
WRITTEN = {
    T.DateType: f"^{DATE}$",
    T.TimestampNTZType: rf"^{DATE}[T ]\d{{2}}:\d{{2}}:\d{{2}}(\.\d{{1,9}})?$",
    T.TimestampType: rf"^{DATE}[T ]\d{{2}}:\d{{2}}:\d{{2}}(\.\d{{1,9}})?(Z|[+-]\d{{2}}:\d{{2}})?$",
}


def _conform_col(name: str, dtype: T.DataType):
    raw = F.col(name)
    if isinstance(dtype, T.DecimalType):
        # Parse wide, round half-up to the declared scale, then fit the
        # declared precision; anything that does not fit becomes NULL.
        wide = f"try_cast(`{name}` AS DECIMAL(38, {min(dtype.scale + 8, 38)}))"
        typed = F.expr(f"try_cast(round({wide}, {dtype.scale}) AS {dtype.simpleString()})")
    else:
        typed = F.expr(f"try_cast(`{name}` AS {dtype.simpleString()})")
        if type(dtype) in WRITTEN:
            typed = F.when(raw.cast("string").rlike(WRITTEN[type(dtype)]), typed)
    bad = raw.isNotNull() & typed.isNull()
    return typed.alias(name), F.when(bad, F.lit(name))


def conform_types(raw: DataFrame, schema: T.StructType, keep: list[str] | None = None) -> DataFrame:
    """Typed columns of ``schema``, those to ``keep`` as they are, and ``conform_errors``: columns that failed.

    Text columns pass through unchanged; only non-NULL inputs that do not
    convert are errors, so a NULL stays a NULL.
    """
    typed, errs = [], []
    for f in schema.fields:
        if isinstance(f.dataType, T.StringType):
            typed.append(F.col(f.name).cast("string").alias(f.name))
            continue
        c, e = _conform_col(f.name, f.dataType)
        typed.append(c)
        errs.append(e)
    errors = F.filter(F.array(*errs), lambda x: x.isNotNull()) if errs else F.array().cast("array<string>")
    return raw.select(*typed, *(keep or []), errors.alias("conform_errors"))


def conform_rejects(conformed: DataFrame) -> DataFrame:
    return conformed.where(F.size("conform_errors") > 0)
