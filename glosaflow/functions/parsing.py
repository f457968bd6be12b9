"""Column parsers for the cells of text-typed export sheets.

Every parser is a ``Column -> Column`` expression built from Spark's own
functions, so the whole cleaning step stays inside whole-stage code
generation. Failures never raise: an unparsable cell becomes null, or the
documented fallback, exactly as the lenient rules below describe.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from glosaflow.spec import BLANK_DATE_TEXT, SERIAL_EPOCH

# An optional sign followed by ASCII digits, nothing around them.
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"

# An optional sign, digits with at most one decimal point (at least one digit),
# and an optional exponent.
AMOUNT_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"

# Filing date text: four-digit year, one- or two-digit month, day, hour,
# minute and second, separated by '-', ' ' and ':'.
FILING_TEXT_PATTERN = (
    r"^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2}) ([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})\z"
)

_INFINITY = float("inf")


def _text(c: Column | str) -> Column:
    c = F.col(c) if isinstance(c, str) else c
    return c.cast("string")


def parse_doc_number(c: Column | str) -> Column:
    """Document number: drop every '.', then a signed 64-bit integer, else null.

    '1.234' gives 1234; ' 12 ', '1,5', '1e3', '1_000' and out-of-range
    values give null.
    """
    t = F.translate(_text(c), ".", "")
    return F.when(t.rlike(INTEGER_PATTERN), t.try_cast("long"))


def parse_account(c: Column | str) -> Column:
    """Collection account: a document number whose failures and nulls mean 0."""
    return F.coalesce(parse_doc_number(c), F.lit(0).cast("long"))


def amount_value(c: Column | str) -> Column:
    """Objected amount, or null when the text is no plain finite number.

    Every ',' becomes '.', so '1500,50' is 1500.5 and ',5' is 0.5. There is no
    thousands handling: '1.234' is 1.234 and '1.234,56' is unparsable.
    """
    t = F.translate(_text(c), ",", ".")
    v = t.try_cast("double")
    return F.when(t.rlike(AMOUNT_PATTERN) & (F.abs(v) < F.lit(_INFINITY)), v)


def parse_amount(c: Column | str) -> Column:
    """Objected amount with unparsable text, non-finite values and nulls as 0.0."""
    return F.coalesce(amount_value(c), F.lit(0.0))


def blank_date_text(c: Column | str) -> Column:
    """True when the text holds the placeholder of an empty date cell."""
    return F.coalesce(_text(c).contains(BLANK_DATE_TEXT), F.lit(False))


def parse_filing_text(c: Column | str) -> Column:
    """Filing date from 'year-month-day hour:minute:second' text, else null.

    Month, day and time fields may have one or two digits; the date and time
    must exist on the calendar. Anything else, including a date without a
    time, fractional seconds or surrounding spaces, gives null.
    """
    t = _text(c)
    part = [F.regexp_extract(t, FILING_TEXT_PATTERN, i).try_cast("int") for i in range(1, 7)]
    stamp = F.try_make_timestamp_ntz(part[0], part[1], part[2], part[3], part[4], part[5])
    return F.when(t.rlike(FILING_TEXT_PATTERN) & (part[5] <= 59), stamp.cast("date"))


def parse_filing_date(c: Column | str) -> Column:
    """Filing date of a text cell: null for the blank placeholder, else parsed."""
    return F.when(~blank_date_text(c), parse_filing_text(c))


def serial_to_date(c: Column | str, epoch: str = SERIAL_EPOCH) -> Column:
    """Spreadsheet serial day to a date: whole days after ``epoch``.

    A fraction is the time of day and is dropped, so 45356.75 is 2024-03-05;
    0 is the epoch itself. Null, NaN and infinities give null.
    """
    c = F.col(c) if isinstance(c, str) else c
    days = F.floor(c).try_cast("int")
    return F.when(~F.isnan(c), F.date_add(F.lit(epoch).cast("date"), days))


def invoice_label(serie: Column | str, docn: Column | str) -> Column:
    """Series text followed by the number's digits; null when either is null."""
    serie = F.col(serie) if isinstance(serie, str) else serie
    docn = F.col(docn) if isinstance(docn, str) else docn
    return F.concat(serie, docn.cast("string"))
