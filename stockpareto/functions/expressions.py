"""Column expressions shared by the jobs.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation; none needs a Python UDF.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Exact product of two decimal(25,5) values, up to 10^27.
PRODUCT = T.DecimalType(37, 10)
SUM5 = T.DecimalType(38, 5)

# Payment-form names of the SAT payment codes, as stored in the warehouse.
# NULL, '' and '99' all mean "to be defined".
PAYMENT_METHOD_LABELS = {
    "01": "01 Efectivo",
    "02": "02 Cheque nominativo",
    "03": "03 Transferencia electrónica de fondos",
    "04": "04 Tarjeta de crédito",
    "05": "05 Monedero electrónico",
    "06": "06 Dinero electrónico",
    "08": "08 Vales de despensa",
    "12": "12 Dación en pago",
    "13": "13 Pago por subrogación",
    "14": "14 Pago por consignación",
    "15": "15 Condonación",
    "17": "17 Compensación",
    "23": "23 Novación",
    "24": "24 Confusión",
    "25": "25 Remisión de deuda",
    "26": "26 Prescripción o caducidad",
    "27": "27 A satisfacción del acreedor",
    "28": "28 Tarjeta de débito",
    "29": "29 Tarjeta de servicio",
    "30": "30 Aplicación de anticipos",
    "31": "31 Intermediario pagos",
    "99": "99 Por definir",
}
UNDEFINED_PAYMENT = "99 Por definir"

SALE_TYPE = 2


def payment_method_label(code: Column) -> Column:
    """Label of a payment code; NULL or empty means undefined, unknown codes give NULL."""
    mapping = F.create_map(*[F.lit(x) for kv in PAYMENT_METHOD_LABELS.items() for x in kv])
    return (F.when(code.isNull() | (code == F.lit("")), F.lit(UNDEFINED_PAYMENT))
            .otherwise(F.try_element_at(mapping, code)))


def times(a: Column, b: Column) -> Column:
    """Exact product of two decimal(25,5) values.

    Multiplied as they are, Spark would round the product to 6 places to make room
    for 51 digits.  The whole and the fractional part of ``a`` are multiplied apart.
    """
    whole = a.cast(T.DecimalType(21, 0))
    rest = (a - whole).cast(T.DecimalType(6, 5))
    return ((whole * b).cast(PRODUCT) + rest * b).cast(PRODUCT)


def line_profit(amount: Column, unit_cost: Column, quantity: Column) -> Column:
    """Line profit: amount minus unit cost times quantity; NULL if any input is NULL."""
    return amount - times(unit_cost, quantity)


def base_quantity(quantity: Column, factor: Column) -> Column:
    """Quantity in base units, rounded to 5 places; 0 when either input is NULL."""
    return F.coalesce(F.round(times(quantity, factor), 5), F.lit(0).cast(T.DecimalType(25, 5)))


def stock_sign(is_input: Column, is_output: Column) -> Column:
    """+1 for a document moving stock in, else -1 for one moving it out, else 0."""
    return F.when(is_input, F.lit(1)).when(is_output, F.lit(-1)).otherwise(F.lit(0))


def is_sale(movement_type: Column, canceled: Column) -> Column:
    """An uncanceled sale document.  NULL header columns (no header) count as false."""
    return F.coalesce((movement_type == F.lit(SALE_TYPE)) & ~canceled, F.lit(False))


def round_half_away_int(x: Column) -> Column:
    """Round to the nearest integer, halves away from zero, as int."""
    return F.round(x, 0).cast(T.IntegerType())


def safe_div(num: Column, den: Column) -> Column:
    """num / den as double, 0 when den is 0 or NULL."""
    return F.coalesce(F.try_divide(num.cast("double"), den.cast("double")), F.lit(0.0))


def pct5(x: Column) -> Column:
    """A ratio as double rounded to 5 places."""
    return F.round(x.cast("double"), 5)


def months_elapsed(year: Column, as_of: dt.date) -> Column:
    """12 for a past year, completed months of the current year, 0 for a future one."""
    return (F.when(year < F.lit(as_of.year), F.lit(12))
            .when(year == F.lit(as_of.year), F.lit(as_of.month - 1))
            .otherwise(F.lit(0)))


def performance_band(x: Column) -> Column:
    """'negative' below 0, 'low' from 0 to 10, 'high' above 10, NULL for NULL."""
    return (F.when(x.isNull(), F.lit(None).cast("string"))
            .when(x < 0, F.lit("negative"))
            .when(x <= 10, F.lit("low"))
            .otherwise(F.lit("high")))


def ci_ai(x: Column) -> Column:
    """The value under a case- and accent-insensitive collation."""
    return F.collate(x, "UNICODE_CI_AI")


def contains_ci_ai(value: Column, term: str | None) -> Column | None:
    """Predicate: the trimmed term occurs in value ignoring case and accents.

    Returns None for a blank term (no filter).  A NULL value never matches.  The
    term is a literal, so '%' and '_' are plain characters.
    """
    if term is None or not str(term).strip():
        return None
    return F.coalesce(ci_ai(value).contains(F.lit(str(term).strip())), F.lit(False))


def ntz(value) -> Column:
    """A timestamp literal without time zone, built from ISO text so no session zone applies."""
    ts = as_timestamp(value)
    return F.lit(ts.isoformat(sep=" ")).cast("timestamp_ntz")


def as_date(value: str | dt.date | dt.datetime) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value).strip()[:10])


def as_timestamp(value: str | dt.date | dt.datetime) -> dt.datetime:
    if isinstance(value, dt.datetime):
        return value
    if isinstance(value, dt.date):
        return dt.datetime(value.year, value.month, value.day)
    return dt.datetime.fromisoformat(str(value).strip())


def utc_from_zone(ts: Column, zone: str) -> Column:
    """A local wall-clock timestamp of ``zone`` as UTC (without zone)."""
    return F.convert_timezone(F.lit(zone), F.lit("UTC"), ts)


def iso_text(ts: Column) -> Column:
    """ISO 8601 text of a timestamp."""
    return F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss")


def years_in_range(start: Column, end: Column) -> Column:
    """Years from the start date's through the end date's ('YYYY-MM-DD' text).

    Only the start year when the end is blank; empty when reversed or malformed.
    """
    sy = F.try_to_number(F.substring(F.trim(start), 1, 4), F.lit("9999"))
    ey = F.try_to_number(F.substring(F.trim(end), 1, 4), F.lit("9999"))
    blank_end = end.isNull() | (F.trim(end) == "")
    last = F.when(blank_end, sy).otherwise(ey)
    ok = sy.isNotNull() & last.isNotNull() & (last >= sy)
    return F.when(ok, F.sequence(sy.cast("int"), last.cast("int"))).otherwise(F.array().cast("array<int>"))
