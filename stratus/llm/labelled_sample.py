"""The bounded sample of labelled texts on which the classifiers are fitted."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Labelled texts used for a fit, and the characters one of them may have.
FIT_ROWS = 4000
FIT_TEXT_CHARS = 50_000


def labelled_sample(
    docs: DataFrame,
    labels: DataFrame,
    label: Column,
    usable: Column,
    id_col: str = "doc_id",
    text_col: str = "text",
    rows: int = FIT_ROWS,
) -> pa.Table:
    """Up to ``rows`` texts with their ``label``, picked evenly by a hash of the id.

    ``label`` and ``usable`` are expressions over the columns of ``labels``.
    Rows without an id, label or text are left out, as are longer texts than
    ``FIT_TEXT_CHARS``; they are scored all the same.
    """
    marked = labels.where(usable).select(F.col(id_col).alias("id"), label.alias("label")).where(
        "id is not null and label is not null")
    picked = marked.orderBy(F.xxhash64("id"), "id", "label").limit(rows)
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).where(
        F.length("text").between(1, FIT_TEXT_CHARS))
    return texts.join(F.broadcast(picked), "id").select("id", "text", "label").toArrow().sort_by(
        [("id", "ascending"), ("text", "ascending")])
