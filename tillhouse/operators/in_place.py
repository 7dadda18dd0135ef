"""Filter stored rows by a join or a ranking without shuffling the full rows."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.storage.scratch import materialize


def filter_in_place(
    scan_df: DataFrame, filter_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Filter a Parquet scan with ``filter_fn``, keeping the rows grouped by source file.

    ``filter_fn`` must pass through any extra columns. Only the columns it uses are shuffled, and
    its selection is joined back as a bitmap with one bit per row. If even the bitmaps are too large
    to broadcast, each file's rows are shuffled once, to a single task.
    """
    if not scan_df.inputFiles():
        return scan_df
    row_number = F.col("_metadata.row_index") + 1
    position_cols = {
        "_file": F.xxhash64("_metadata.file_path"),
        "_block": F.bitmap_bucket_number(row_number),
        "_bit": F.bitmap_bit_position(row_number).cast("int"),
    }
    indexed = scan_df.withColumns(position_cols)
    bitmaps = materialize(_bitmaps(filter_fn(indexed).select(*position_cols)))
    byte = F.get(F.try_element_at("_bitmaps", "_block"), F.shiftright("_bit", 3))
    is_selected = (F.col("_file") == F.col("_of_file")) & (
        F.getbit(byte, F.col("_bit") % 8) == 1
    )
    return indexed.join(bitmaps, is_selected, "left_semi").drop(*position_cols)


def _bitmaps(positions: DataFrame) -> DataFrame:
    """Build each file's bitmaps by block as arrays of bytes; binary would be copied per row."""
    trimmed_bitmap = F.substring(
        F.bitmap_construct_agg("_bit"), 1, F.shiftright(F.max("_bit"), 3) + 1
    )
    hex_bytes = F.regexp_extract_all(F.hex("bitmap"), F.lit(".."), 0)
    byte_values = F.transform(
        hex_bytes, lambda hex_byte: F.conv(hex_byte, 16, 10).cast("smallint")
    )
    return (
        positions.repartition("_file")
        .groupBy("_file", "_block")
        .agg(trimmed_bitmap.alias("bitmap"))
        .groupBy(F.col("_file").alias("_of_file"))
        .agg(
            F.map_from_entries(F.collect_list(F.struct("_block", byte_values))).alias(
                "_bitmaps"
            )
        )
    )
