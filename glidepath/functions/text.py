"""Repair of Korean names whose EUC-KR bytes were read as Latin-1."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

REPLACEMENT_CHAR = "�"


def repair_mojibake(kn: Column, charset: str = "EUC-KR") -> Column:
    """struct(name, ok): kn's characters as Latin-1 bytes decoded with ``charset``.

    Trailing blanks are removed. A character above U+00FF cannot be a Latin-1
    byte and a malformed byte sequence decodes to U+FFFD; both give a NULL name
    and ok = false. Build it within
    ``glidepath.session.java_charsets``.
    """
    latin1 = kn.rlike("^[\\x00-\\xff]*$")
    decoded = F.decode(F.encode(kn, "ISO-8859-1"), charset)
    ok = latin1 & ~F.contains(decoded, F.lit(REPLACEMENT_CHAR))
    name = F.when(ok, F.rtrim(decoded))
    return F.struct(name.alias("name"), F.coalesce(ok, F.lit(False)).alias("ok"))
