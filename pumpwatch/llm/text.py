"""Column helpers shared by the text operators."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def text_bytes(text: str | Column) -> Column:
    """UTF-8 bytes of a text; a null text has none."""
    column = F.col(text) if isinstance(text, str) else text
    return F.coalesce(column.cast("binary"), F.lit(b"").cast("binary"))


def in_fold(doc_id: str | Column, folds: int, fold: int) -> Column:
    """Whether the CRC-32 of the id, written as text, falls into ``fold`` of ``folds``."""
    column = F.col(doc_id) if isinstance(doc_id, str) else doc_id
    return F.crc32(F.coalesce(column.cast("string"), F.lit("")).cast("binary")) % folds == fold
