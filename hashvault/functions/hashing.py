"""Hash keys, change fingerprints and surrogate keys as Spark column expressions.

All hashes are lower-case hex MD5 computed by Spark's built-in ``md5`` so they
stay inside whole-stage code generation.  The text fed to the hash is fixed
here once, because the same business key must hash identically wherever it is
staged:

* every value is cast to text (integers in plain decimal, decimals with their
  declared scale, dates as ``yyyy-MM-dd``), trimmed and upper-cased; empty text
  counts as missing;
* a hash key of one or more parts is NULL when every part is missing, otherwise
  missing parts become ``^^`` and the parts are joined with ``||`` in the given
  order (a repeated column counts twice);
* a hashdiff (change fingerprint) takes its columns sorted by name and is never
  NULL;
* a surrogate key joins the raw text of its parts with ``-`` and does not
  normalise them.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Placeholder for a missing part and the separators of hashed text.
NULL_PLACEHOLDER = "^^"
KEY_SEPARATOR = "||"
SURROGATE_SEPARATOR = "-"

# The pointer a point-in-time row carries before its key has any version.
GHOST_KEY = "0" * 32

# Types whose plain text form needs no trimming or case folding.
_PLAIN_TEXT_TYPES = (T.IntegralType, T.DecimalType, T.DateType)


def _as_column(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def key_text(c: str | Column, dtype: T.DataType | None = None) -> Column:
    """Normalised text of one value: trimmed, upper-cased, empty as NULL.

    With a known numeric or date ``dtype`` the plain cast already is the
    normalised text (no letters, no spaces, never empty), so the string
    functions are skipped.
    """
    raw = _as_column(c).cast("string")
    if isinstance(dtype, _PLAIN_TEXT_TYPES):
        return raw
    text = F.upper(F.trim(raw))
    return F.when(text == F.lit(""), F.lit(None).cast("string")).otherwise(text)


def hash_from_texts(texts: Sequence[Column]) -> Column:
    """Hash key over already-normalised texts; NULL only if every text is NULL."""
    if len(texts) == 1:
        return F.md5(texts[0])
    joined = F.concat_ws(KEY_SEPARATOR, *[F.coalesce(t, F.lit(NULL_PLACEHOLDER)) for t in texts])
    return F.when(F.coalesce(*texts).isNotNull(), F.md5(joined))


def hashdiff_from_texts(texts: Mapping[str, Column]) -> Column:
    """Fingerprint over already-normalised texts keyed by name, taken in name order; never NULL."""
    parts = [F.coalesce(texts[name], F.lit(NULL_PLACEHOLDER)) for name in sorted(texts)]
    return F.md5(F.concat_ws(KEY_SEPARATOR, *parts))


def hash_key(*cols: str | Column) -> Column:
    """Hash key over an ordered list of key parts; NULL only if all are missing."""
    if not cols:
        raise ValueError("hash_key needs at least one column")
    return hash_from_texts([key_text(c) for c in cols])


def hashdiff(columns: Mapping[str, str | Column], case_sensitive: bool = False) -> Column:
    """Change fingerprint over named columns, taken in name order; never NULL.

    ``columns`` maps the name that fixes the position to the value hashed,
    so a staged column can be hashed under a business name.
    """
    if not columns:
        raise ValueError("hashdiff needs at least one column")
    texts = {}
    for name, value in columns.items():
        if case_sensitive:
            text = F.trim(_as_column(value).cast("string"))
            texts[name] = F.when(text == F.lit(""), F.lit(None).cast("string")).otherwise(text)
        else:
            texts[name] = key_text(value)
    return hashdiff_from_texts(texts)


def surrogate_key(*cols: str | Column) -> Column:
    """Text surrogate key of a mart row: raw text of the parts joined by '-'."""
    if not cols:
        raise ValueError("surrogate_key needs at least one column")
    parts = [F.coalesce(_as_column(c).cast("string"), F.lit(NULL_PLACEHOLDER)) for c in cols]
    return F.md5(F.concat_ws(SURROGATE_SEPARATOR, *parts))


def hash_bucket(c: str | Column, buckets: int) -> Column:
    """Stable bucket 0..buckets-1 of a value, from the first 8 hex digits of its MD5."""
    if buckets < 1:
        raise ValueError("buckets must be positive")
    prefix = F.substring(F.md5(_as_column(c).cast("string")), 1, 8)
    return (F.conv(prefix, 16, 10).cast("long") % F.lit(buckets)).cast("int")
