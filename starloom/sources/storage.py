"""Executor-side operations that list, copy, move and write feed files.

Spark's readers skip empty files and names that start with `_` or `.`, and its writers generate
their own file names. These tasks therefore use PyArrow, which must have access to the storage.
Every task is idempotent and can be retried at any time.
"""

from collections.abc import Iterable, Iterator
from itertools import chain, groupby
from operator import itemgetter
from posixpath import dirname
from urllib.parse import quote
from uuid import uuid4

import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSelector, FileSystem

from starloom.runtime import runs_on_executors

LISTING_SCHEMA = (
    "feed string, folder string, stored_name string, size bigint, modified bigint"
)

_BLOCK_BYTES = 8 * 2**20
_BYTE_ORDER_MARK = "\ufeff".encode()

Batches = Iterator[pa.RecordBatch]


@runs_on_executors
def list_folders(batches: Batches) -> Batches:
    """List the `.csv` files of each `feed` and `folder`, non-recursively, as `LISTING_SCHEMA` rows."""
    for row in _rows(batches):
        yield from _list_feed_files(row["feed"], row["folder"]).to_batches(10_000)


def copy_files(batches: Batches) -> Batches:
    """Copy each `source` to its `target`."""
    for row in _rows(batches):
        fs, path = _resolve_filesystem(row["source"])
        with fs.open_input_stream(path) as file:
            _write_atomically(*_resolve_filesystem(row["target"]), _read_blocks(file))
    return iter(())


def move_files(batches: Batches) -> Batches:
    """Move files unchanged since listing to their `target` folder and yield the `moved` count.

    On a name collision, the file is moved into a new subfolder of the target.
    """
    moved_count = 0
    for (folder, target), rows in groupby(
        _rows(batches), itemgetter("folder", "target")
    ):
        (fs, source_dir), (_, target_dir) = _resolve_filesystem(
            folder
        ), _resolve_filesystem(target)
        for row in rows:
            name = row["stored_name"]
            file_info = fs.get_file_info(f"{source_dir}/{name}")
            if (file_info.size, file_info.mtime_ns) == (row["size"], row["modified"]):
                target_exists = fs.get_file_info(f"{target_dir}/{name}").is_file
                destination_dir = (
                    f"{target_dir}/{uuid4().hex}" if target_exists else target_dir
                )
                fs.create_dir(destination_dir)
                fs.move(file_info.path, f"{destination_dir}/{name}")
                moved_count += 1
    yield pa.record_batch({"moved": [moved_count]})


def write_files(landing_url: str, batches: Batches) -> Batches:
    """Write `text` rows, pre-sorted by `path`, to their files; yield `path`, `size` and `modified`.

    Existing files are never overwritten. Raises `FileExistsError` if their content differs.
    """
    fs, root = _resolve_filesystem(landing_url)
    written_files = []
    for path, chunks in groupby(_group_text_by_path(batches), itemgetter(0)):
        _, metadata, first_chunk = next(chunks)
        # Readers strip one leading byte order mark, so text that starts with one needs a second.
        bom_prefix = (
            [_BYTE_ORDER_MARK] if first_chunk.startswith(_BYTE_ORDER_MARK) else []
        )
        _write_atomically(
            fs,
            f"{root}/{path}",
            chain(bom_prefix, [first_chunk], map(itemgetter(2), chunks)),
        )
        file_info = fs.get_file_info(f"{root}/{path}")
        metadata_with_size = metadata.append_column("size", [file_info.size])
        written_files.append(
            metadata_with_size.append_column("modified", [file_info.mtime_ns])
        )
    if written_files:
        yield pa.concat_batches(written_files)


def _resolve_filesystem(url: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(quote(url.replace("s3a://", "s3://"), safe=":/@"))


def _rows(batches: Batches) -> Iterator[dict]:
    return (row for batch in batches for row in batch.to_pylist())


def _read_blocks(file: pa.NativeFile) -> Iterator[bytes]:
    while block := file.read(_BLOCK_BYTES):
        yield block


def _list_feed_files(feed: str, url: str) -> pa.Table:
    fs, path = _resolve_filesystem(url)
    entries = fs.get_file_info(FileSelector(path, allow_not_found=True))
    files = [
        entry for entry in entries if entry.is_file and entry.base_name.endswith(".csv")
    ]
    return pa.table(
        {
            "feed": pa.repeat(feed, len(files)),
            "folder": pa.repeat(url, len(files)),
            "stored_name": pa.array([file.base_name for file in files], pa.string()),
            "size": pa.array([file.size for file in files], pa.int64()),
            "modified": pa.array([file.mtime_ns for file in files], pa.int64()),
        }
    )


def _write_atomically(fs: FileSystem, path: str, blocks: Iterable[bytes]) -> None:
    """Write to a temporary file, then rename it to `path` once complete."""
    if fs.get_file_info(path).is_file:
        with fs.open_input_stream(path, compression=None) as file:
            if any(file.read(len(block)) != block for block in blocks) or file.read(1):
                raise FileExistsError(f"{path} exists and holds something else.")
        return
    temp_path = f"{dirname(path)}/.{uuid4().hex}"
    fs.create_dir(dirname(path))
    with fs.open_output_stream(temp_path) as file:
        for block in blocks:
            file.write(block)
    fs.move(temp_path, path)


def _group_text_by_path(
    batches: Batches,
) -> Iterator[tuple[str, pa.RecordBatch, bytes]]:
    """Yield (path, first row without `text`, concatenated text) per run of rows sharing a path."""
    for batch in batches:
        path_runs = pc.run_end_encode(batch["path"])
        texts = batch["text"]
        offsets = [0, *path_runs.run_ends.to_pylist()]
        joined_texts = pc.binary_join(
            pa.ListArray.from_arrays(offsets, texts), pa.scalar("", texts.type)
        )
        first_rows = batch.drop_columns("text").take(offsets[:-1])
        for index, path in enumerate(path_runs.values.to_pylist()):
            yield path, first_rows[index : index + 1], joined_texts[
                index
            ].as_buffer().to_pybytes()
