"""Rows of a corpus table carried through an operator, whatever their columns are called."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockpulse.session import written

#: The column that tells rows apart whose own identifiers are null or repeated.
ROW = "_row"
OTHERS = "_others"


def packed(documents: DataFrame, *used: str) -> DataFrame:
    """``text``, the ``used`` columns, and one struct of all columns but the text.

    Columns that an operator adds can then clash with none of the table's own.
    """
    others = F.struct(*[F.col("`" + c.replace("`", "``") + "`") for c in documents.columns if c != "text"], F.lit(0).alias("_"))
    return documents.select("text", *used, others.alias(OTHERS))


def carried(documents: DataFrame, *used: str) -> DataFrame:
    """``packed`` rows with a number of its own for each; they are stored, so that the numbers stay."""
    return written(packed(documents, *used).withColumn(ROW, F.monotonically_increasing_id()), "rows")


def restored(rows: DataFrame, columns: list[str], recount: bool = False) -> DataFrame:
    """The table's own ``columns`` with the present ``text``; ``recount`` counts ``n_chars`` anew, if there is one."""
    made = {"text": F.col("text")} | ({"n_chars": F.char_length("text").cast("long")} if recount else {})
    return rows.select([made.get(c, F.col(OTHERS).getField(c)).alias(c) for c in columns])
