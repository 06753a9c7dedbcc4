"""File sources and the micro-batch runner for streaming jobs."""

from collections.abc import Callable, Sequence
from functools import reduce
from math import ceil

from pyspark.sql import DataFrame

from claimloom.sources.files import SharedPath
from claimloom.sources.schemas import TABLES, get_schema_ddl
from claimloom.sources.scratch import short_lived_stages
from claimloom.sources.tables import Tables

_INBOX_FILE_BYTES = 128 * 1024 * 1024
_MAX_FILES_PER_BATCH = 10_000
_ARRIVAL_ORDER = {
    "claim_requests": ("received_at", "request_id"),
    "checkins": ("received_at", "checkin_id"),
    "claims": ("validity_from", "claim_id"),
}


def read_table_stream(
    tables: Tables, table: str, folder: str, batches: int, *columns: str
) -> DataFrame:
    """Stream a table's existing data in about ``batches`` micro-batches, selecting ``columns`` (all by default).

    Each of the table's directories is streamed in place, even if empty. Standalone files cannot be, so they are
    first range-partitioned by arrival time into ``<folder>/inbox/<table>``. Files added to any of these
    directories later are picked up by the next run.
    """
    columns = columns or tuple(TABLES[table])
    is_file = {
        path: SharedPath(tables.spark, path).is_file() for path in tables.paths[table]
    }
    folders = [path for path in is_file if not is_file[path]]
    if files := [path for path in is_file if is_file[path]]:
        folders.append(
            _populate_inbox(
                tables, table, files, f"{folder}/inbox/{table}", batches, columns
            )
        )
    return reduce(
        DataFrame.union,
        (_read_folder_stream(tables, table, path, batches) for path in folders),
    ).select(*columns)


def process_available_batches(
    stream: DataFrame, folder: str, process_batch: Callable[[DataFrame, int], None]
) -> None:
    """Process all micro-batches available since the checkpoint in ``<folder>/progress``, then stop."""

    def process_batch_with_cleanup(batch_df: DataFrame, batch_id: int) -> None:
        with short_lived_stages():
            process_batch(batch_df, batch_id)

    writer = stream.writeStream.foreachBatch(process_batch_with_cleanup).option(
        "checkpointLocation", f"{folder}/progress"
    )
    writer.trigger(availableNow=True).start().awaitTermination()


def _populate_inbox(
    tables: Tables,
    table: str,
    files: Sequence[str],
    inbox: str,
    batches: int,
    columns: Sequence[str],
) -> str:
    success_marker = SharedPath(tables.spark, f"{inbox}/_filled")
    if not success_marker.exists():
        total_bytes = sum(SharedPath(tables.spark, file).size() for file in files)
        order_columns = _ARRIVAL_ORDER[table]
        source_df = tables.read(table, files).select(
            *dict.fromkeys([*columns, *order_columns])
        )
        partitioned_df = source_df.repartitionByRange(
            max(ceil(total_bytes / _INBOX_FILE_BYTES), batches), *order_columns
        )
        partitioned_df.write.mode("overwrite").parquet(inbox)
        success_marker.write_text("")
    return inbox


def _read_folder_stream(
    tables: Tables, table: str, folder: str, batches: int
) -> DataFrame:
    files_per_batch = min(
        ceil(len(tables.read(table, [folder]).inputFiles()) / batches) or 1,
        _MAX_FILES_PER_BATCH,
    )
    reader = tables.spark.readStream.schema(get_schema_ddl(table)).option(
        "maxFilesPerTrigger", files_per_batch
    )
    # By default, Spark ignores files more than a week older than the newest file it has seen.
    return reader.option("maxFileAge", "36500d").parquet(folder)
