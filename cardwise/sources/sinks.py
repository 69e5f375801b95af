"""Writers for tables and spreadsheet / mailer files."""

from __future__ import annotations

from pyspark.sql import DataFrame


def write_table(df: DataFrame, path: str, partition_by: list[str] | str | None = None) -> None:
    """Write ``df`` as Parquet at ``path``, replacing what was there.

    Overwrite makes a rerun with the same input leave the same table. It
    always replaces the whole table, also where the session would keep
    partitions that the new rows don't touch.
    """
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static").format("parquet")
    if partition_by:
        writer = writer.partitionBy(*([partition_by] if isinstance(partition_by, str) else partition_by))
    writer.save(path)


def export_table(
    df: DataFrame,
    path: str,
    format: str = "csv",
    partition_by: list[str] | str | None = None,
) -> None:
    """Write a result for spreadsheets or the SMS mailer.

    CSV is UTF-8 with a header row; fields holding commas, quotes or line
    breaks are quoted, so text such as offers with ``%``, ``₽`` and quotes
    reads back unchanged. ``partition_by`` writes one folder per value
    (``campaign=retain/...``); rows are gathered by folder first, so that the
    number of files follows the data's size, not the number of tasks. The
    target folder is replaced as a whole. Spark writes no byte-order mark:
    spreadsheet users import as UTF-8.
    """
    fmt = format.lower()
    folders = [partition_by] if isinstance(partition_by, str) else partition_by or []
    if folders:
        df = df.hint("rebalance", *folders)
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy(*folders)
    if fmt == "csv":
        (
            writer.option("header", "true")
            .option("encoding", "UTF-8")
            .option("quoteAll", "false")
            .option("escape", '"')
            .option("emptyValue", '""')
            .option("ignoreLeadingWhiteSpace", "false")
            .option("ignoreTrailingWhiteSpace", "false")
            .option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss[.SSSSSS]")
            .csv(path)
        )
    elif fmt == "parquet":
        writer.parquet(path)
    else:
        raise ValueError(f"unsupported export format: {format!r}")
