"""Convert records in other formats to JSON messages before screening."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluicegate.functions.json_text import to_json_text
from sluicegate.functions.names import all_columns


def convert_to_json(df: DataFrame, passthrough_cols: Sequence[str] = ()) -> DataFrame:
    """Serialize all columns of each typed row to a JSON message that the sink parses losslessly.

    ``passthrough_cols`` are also returned alongside ``content`` to identify each message. For CSV
    and XML text, see :func:`from_csv_records` and :func:`from_xml_documents`.
    """
    return df.select(
        *passthrough_cols, to_json_text(F.struct(*all_columns(df))).alias("content")
    )
