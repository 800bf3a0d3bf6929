"""Text expressions.

Everything here is a built-in Spark expression except Unicode normalisation,
which Spark lacks; it runs as one Arrow UDF and is skipped for
pure-ASCII values, whose normal forms are themselves.
"""

from __future__ import annotations

import sys
import unicodedata

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The UDFs below are shipped to the Python workers by value, so the
# executors need PyArrow but not this package on their path.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

SLICE = 256  # texts that a task holds as Python strings at a time


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def tagging_text(description="description", requirements="requirements") -> Column:
    """Description, one space, requirements; NULL counts as empty; lower-cased.

    ``concat_ws`` would drop the joining space beside a NULL, so the fields are
    coalesced first. The text is neither trimmed nor normalised.
    """
    return F.lower(
        F.concat(F.coalesce(_col(description), F.lit("")), F.lit(" "),
                 F.coalesce(_col(requirements), F.lit("")))
    )


def raw_tagging_text(description="description", requirements="requirements") -> Column:
    """The tagging text before lower-casing (used for its length)."""
    return F.concat(F.coalesce(_col(description), F.lit("")), F.lit(" "),
                    F.coalesce(_col(requirements), F.lit("")))


def is_ascii(c) -> Column:
    """True when every character is ASCII: UTF-8 bytes equal characters."""
    c = _col(c)
    return F.octet_length(c) == F.length(c)


def _value_by_value(texts: pa.Array, kind: pa.DataType, compute) -> pa.Array:
    """``compute`` of each text that isn't NULL, with few of them held as Python strings at a time."""
    parts = [pa.array([None if t is None else compute(t) for t in texts.slice(at, SLICE).to_pylist()], kind) for at in range(0, len(texts), SLICE)]
    return pa.concat_arrays(parts) if parts else pa.array([], kind)


@F.arrow_udf(T.StringType())
def _nfkc_batch(s: pa.Array) -> pa.Array:
    return _value_by_value(s, pa.string(), lambda t: unicodedata.normalize("NFKC", t))


@F.arrow_udf(T.StringType())
def _nfc_batch(s: pa.Array) -> pa.Array:
    return _value_by_value(s, pa.string(), lambda t: unicodedata.normalize("NFC", t))


@F.arrow_udf(T.BooleanType())
def _differs_from_nfc_batch(s: pa.Array) -> pa.Array:
    return _value_by_value(s, pa.bool_(), lambda t: not unicodedata.is_normalized("NFC", t))


def nfkc(c) -> Column:
    """NFKC normal form; NULL stays NULL. ASCII values bypass Python."""
    c = _col(c)
    return F.coalesce(_nfkc_batch(F.when(~is_ascii(c), c)), c)


def nfc(c) -> Column:
    """NFC normal form; NULL stays NULL. ASCII values bypass Python."""
    c = _col(c)
    return F.coalesce(_nfc_batch(F.when(~is_ascii(c), c)), c)


def differs_from_nfc(c) -> Column:
    """True when the value is not in NFC form; NULL and ASCII give false."""
    c = _col(c)
    return F.coalesce(_differs_from_nfc_batch(F.when(~is_ascii(c), c)), F.lit(False))


def company_key(c="company") -> Column:
    """Employer key: outer white space (of any script) trimmed, lower-cased; blank becomes NULL."""
    key = F.lower(F.regexp_replace(_col(c), r"(?U)^\s+|\s+$", ""))
    return F.when(key != "", key)


def is_blank(c) -> Column:
    """NULL, empty or only white space."""
    c = _col(c)
    return c.isNull() | ~c.rlike(r"(?U)\S")
