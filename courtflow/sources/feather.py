"""Executor-side Arrow helpers for landed Feather files, which Spark cannot read or write natively.

This module imports nothing else from the package and is pickled by value, so executors do not need it installed.
"""

import os
import sys
import time
import uuid
from collections.abc import Iterator, Sequence
from contextlib import suppress
from functools import cache
from itertools import islice

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Files are staged here and then moved, so that a load never reads a partially written file.
INCOMING_DIR = "_incoming"

# Exceptions Arrow raises when decoding an invalid IPC file.
_DECODE_ERRORS = (pa.ArrowException, OSError, UnicodeDecodeError)

# Seconds to wait before each attempt to write a file.
_WRITE_RETRY_DELAYS = (0, 0.1, 1)
_NAMES_PER_BATCH = 10_000
_PLAYS_PER_BATCH = 20_000

Batches = Iterator[pa.RecordBatch]


def locate(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a qualified Hadoop path to an Arrow file system and path."""
    if uri.startswith("file:"):
        return fs.LocalFileSystem(), uri.removeprefix("file:")
    return fs.FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))


def list_files(folders: Batches) -> Batches:
    """Yield ``file_name`` and mtime (``millis``) for all files in each ``folder``, including empty and hidden ones."""
    files = (
        file
        for batch in folders
        for folder in batch["folder"].to_pylist()
        for file in _iter_entries(*locate(folder))
    )
    while chunk := list(islice(files, _NAMES_PER_BATCH)):
        yield pa.RecordBatch.from_pylist(
            [
                {"file_name": file.base_name, "millis": _mtime_millis(file)}
                for file in chunk
            ]
        )


def write_game(
    file_system: fs.FileSystem, root: str, play_schema: pa.Schema, plays: pa.Table
) -> pa.Table:
    """Write one game to its ``file_name`` and return a status row.

    If all retries fail, the error is reported in that row rather than raised.
    """
    plays = plays.take(np.argsort(plays["play_id"].to_numpy()))
    content = plays.select(play_schema.names).cast(play_schema)
    mtime_millis = None
    error = None
    for delay in _WRITE_RETRY_DELAYS:
        time.sleep(delay)
        try:
            mtime_millis = _write_file_atomically(
                file_system, root, plays["file_name"][0].as_py(), content
            )
            break
        except OSError as exc:
            error = str(exc)
    last_play = plays.select(["game_id", "play_id", "file_name"]).slice(len(plays) - 1)
    return (
        last_play.append_column("play_count", pa.array([len(plays)], pa.int64()))
        .append_column("millis", pa.array([mtime_millis], pa.int64()))
        .append_column(
            "error", pa.array([error if mtime_millis is None else None], pa.string())
        )
    )


def inspect(
    play_schema: pa.Schema,
    required: Sequence[str],
    report_schema: pa.Schema,
    files: Batches,
) -> Batches:
    """Yield one validation result per file, plus the plays of valid files if ``report_schema`` has play columns."""
    for batch in files:
        results, buffered_tables = [], []
        for file_metadata, content in _iter_file_contents(batch):
            result, plays = _validate_file(content, play_schema, required)
            results.append(file_metadata | result)
            if plays is not None and "play_id" in report_schema.names:
                buffered_tables.append(
                    _deduplicate_plays(plays, play_schema, report_schema, file_metadata)
                )
            if sum(map(len, buffered_tables)) >= _PLAYS_PER_BATCH:
                yield from pa.concat_tables(
                    buffered_tables
                ).combine_chunks().to_batches()
                buffered_tables = []
        buffered_tables.append(pa.Table.from_pylist(results, report_schema))
        yield from pa.concat_tables(buffered_tables).combine_chunks().to_batches()


def _iter_entries(file_system: fs.FileSystem, root: str) -> Iterator[fs.FileInfo]:
    """Iterate over the files in ``root``. Arrow lists eagerly, so local directories are scanned lazily instead."""
    if isinstance(file_system, fs.LocalFileSystem):
        entries = (file_system.get_file_info(entry.path) for entry in os.scandir(root))
    else:
        entries = file_system.get_file_info(fs.FileSelector(root))
    return (entry for entry in entries if entry.is_file)


def _mtime_millis(file_info: fs.FileInfo) -> int:
    return file_info.mtime_ns // 1_000_000


def _write_file_atomically(
    file_system: fs.FileSystem, root: str, file_name: str, plays: pa.Table
) -> int:
    """Write a file atomically and return its modification time in milliseconds."""
    staging_path = f"{root}/{INCOMING_DIR}/{uuid.uuid4().hex}"
    try:
        with (
            file_system.open_output_stream(staging_path) as sink,
            pa.ipc.new_file(
                sink, plays.schema, options=pa.ipc.IpcWriteOptions(compression="lz4")
            ) as writer,
        ):
            writer.write_table(plays)
        file_system.move(staging_path, f"{root}/{file_name}")
    except OSError:
        with suppress(OSError):
            file_system.delete_file(staging_path)
        raise
    return _mtime_millis(file_system.get_file_info(f"{root}/{file_name}"))


def _iter_file_contents(files: pa.RecordBatch) -> Iterator[tuple[dict, bytes]]:
    """Yield each file's metadata and bytes, from its ``content`` or ``folder``. Missing files yield empty bytes."""
    cached_locate = cache(locate)
    for row in files.to_pylist():
        content = row.pop("content", None)
        if "folder" in row:
            file_system, root = cached_locate(row["folder"])
            with (
                suppress(FileNotFoundError),
                file_system.open_input_file(f"{root}/{row['file_name']}") as source,
            ):
                content = source.read()
        yield row, content or b""


def _deduplicate_plays(
    plays: pa.Table,
    play_schema: pa.Schema,
    report_schema: pa.Schema,
    file_metadata: dict,
) -> pa.Table:
    """Deduplicate a valid file's plays and conform them to ``report_schema``."""
    sort_indices, is_duplicate = _argsort_and_flag_duplicates(plays)
    plays = plays.select(
        [name for name in play_schema.names if name in plays.schema.names]
    ).take(sort_indices[~is_duplicate])
    play_columns = dict(zip(plays.column_names, plays.columns))
    columns = [
        (
            play_columns[field.name]
            if field.name in play_columns
            else pa.repeat(
                pa.scalar(file_metadata.get(field.name), field.type), len(plays)
            )
        )
        for field in report_schema
    ]
    return pa.table(columns, schema=report_schema)


def _read_feather(content: bytes) -> pa.Table:
    return pa.ipc.open_file(
        content, options=pa.ipc.IpcReadOptions(use_threads=False)
    ).read_all()


def _validate_file(
    content: bytes, play_schema: pa.Schema, required: Sequence[str]
) -> tuple[dict, pa.Table | None]:
    """Return a file's validation result and, if it is valid, its rows."""
    try:
        plays = _read_feather(content)
        plays.validate(full=True)
        names = plays.schema.names
    except _DECODE_ERRORS as exc:
        return {
            "status": "unreadable",
            "error": f"not a readable Arrow IPC file: {exc}",
        }, None
    status, error = _find_first_validation_error(plays, play_schema, required)
    expected_names = set(play_schema.names)
    result = {
        "status": status,
        "error": error,
        "row_count": len(plays),
        "missing_columns": len(expected_names.difference(names)),
        "extra_columns": sum(name not in expected_names for name in names),
        "game_ids": np.unique(plays["game_id"].to_numpy()) if status == "ok" else None,
    }
    return result, plays if status == "ok" else None


def _find_first_validation_error(
    plays: pa.Table, play_schema: pa.Schema, required: Sequence[str]
) -> tuple[str, str | None]:
    names = plays.schema.names
    expected_types = dict(zip(play_schema.names, play_schema.types))
    if missing_columns := [name for name in required if name not in names]:
        return (
            "bad_schema",
            f"required columns are missing: {', '.join(missing_columns)}",
        )
    if duplicate_columns := [name for name in expected_types if names.count(name) > 1]:
        return "bad_schema", f"columns occur twice: {', '.join(duplicate_columns)}"
    for name, actual_type in zip(names, plays.schema.types):
        if expected_types.get(name, actual_type) != actual_type:
            return (
                "bad_schema",
                f"column {name} is {actual_type}, not {expected_types[name]}",
            )
    if len(plays) == 0:
        return "no_rows", "the file has no rows"
    if columns_with_nulls := [name for name in required if plays[name].null_count]:
        return "bad_rows", f"required values are null: {', '.join(columns_with_nulls)}"
    sort_indices, is_duplicate = _argsort_and_flag_duplicates(plays)
    if is_duplicate.any():
        projected = plays.select([name for name in names if name in expected_types])
        dup_positions = np.flatnonzero(is_duplicate)
        if not projected.take(sort_indices[dup_positions]).equals(
            projected.take(sort_indices[dup_positions - 1])
        ):
            return "bad_rows", "differing rows share a game_id and play_id"
    return "ok", None


def _argsort_and_flag_duplicates(plays: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return row indices sorted by game and play id, and a mask of those that duplicate the previous row's key."""
    game_ids = plays["game_id"].to_numpy()
    play_ids = plays["play_id"].to_numpy()
    sort_indices = np.lexsort((play_ids, game_ids))
    is_duplicate = (np.diff(game_ids[sort_indices]) == 0) & (
        np.diff(play_ids[sort_indices]) == 0
    )
    return sort_indices, np.concatenate([[False], is_duplicate])
