"""One CSV per source file, which appear together once all are written, and the archiving of the sources.

Tasks write the files, and a list of them, into folders of their own.  The
commit logs those folders; nothing of an unfinished or failed write is ever
logged.  Moving the files to their places, and their sources to the archive, is
a distributed job over the logged lists.  Each move can be repeated, so a run
that stopped half-way is finished by calling :func:`finish_moves` again.

::

    staging/_tasks/<task>/<n>.csv, _files.jsonl    written by tasks
    staging/_log/<run>/<n>-<id>                    the task folders of one commit
    staging/_moved/<run>/<n>-<id>                  present once all is in place
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import pandas as pd
import pyarrow as pa
import pyarrow.compute
from pyarrow import csv
from pyarrow.fs import FileSelector, FileSystem, FileType
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.datasource import DataSource, DataSourceArrowWriter, WriterCommitMessage

from etlcraft.sinks import fs
from etlcraft.sinks.files import BOM
from etlcraft.sources.objects import modified_ms, open_store

#: Facts about a source file that lead each row, before the columns to write.
FILE_COLUMNS = ["source_file", "staged_name", "archive_name", "file_size", "file_modified", "has_row"]


@dataclass
class TaskFolder(WriterCommitMessage):
    name: str | None


def csv_lines(rows: pa.RecordBatch) -> pa.Buffer:
    """Rows in the spreadsheet dialect: text is quoted, a null is an empty field."""
    out = pa.BufferOutputStream()
    csv.write_csv(rows, out, csv.WriteOptions(include_header=False, quoting_style="needed"))
    return out.getvalue()


class CsvPerSource(DataSource):
    """``df.write.format("csv_per_source")``: rows of FILE_COLUMNS and data columns, sorted by source within partitions.

    ``path`` is the bucket's root and ``run`` names the run.  A source whose
    only row has ``has_row`` false gets a list entry but no file.
    """

    @classmethod
    def name(cls) -> str:
        return "csv_per_source"

    def writer(self, schema: T.StructType, overwrite: bool) -> DataSourceArrowWriter:
        return _CsvPerSourceWriter(self.options["path"], self.options["run"], schema.fieldNames()[len(FILE_COLUMNS):])


class _CsvPerSourceWriter(DataSourceArrowWriter):
    def __init__(self, root: str, run: str, columns: list[str]):
        self.root, self.run, self.columns = root, run, columns

    def write(self, iterator: Iterator[pa.RecordBatch]) -> TaskFolder:
        store, root = open_store(self.root)
        name = uuid.uuid4().hex
        folder = f"{root}/staging/_tasks/{name}"
        listed, out = [], None
        try:
            for batch in iterator:
                facts, values = batch.select(FILE_COLUMNS), batch.select(self.columns)
                ends = pa.compute.run_end_encode(facts["source_file"]).run_ends.to_pylist()
                for start, end in zip([0, *ends], ends):  # the rows of one source
                    *own, has_row = (facts[c][start].as_py() for c in FILE_COLUMNS)
                    if not listed or listed[-1]["source_file"] != own[0]:
                        if out:
                            out.close()
                        if not listed:
                            store.create_dir(folder)
                        out = None
                        listed.append({**dict(zip(FILE_COLUMNS, own)), "written": None})
                    if has_row:
                        if not out:
                            listed[-1]["written"] = f"{len(listed)}.csv"
                            out = store.open_output_stream(f"{folder}/{len(listed)}.csv", buffer_size=1 << 16)
                            out.write((BOM + ",".join(self.columns) + "\n").encode())
                        out.write(csv_lines(values.slice(start, end - start)))
            if out:
                out.close()
            if not listed:
                return TaskFolder(None)
            with store.open_output_stream(f"{folder}/_files.jsonl") as lines:
                lines.write("".join(json.dumps(entry) + "\n" for entry in listed).encode())
            return TaskFolder(name)
        except Exception:
            if listed:
                store.delete_dir(folder)
            raise

    def commit(self, messages: list[TaskFolder | None]) -> None:
        folders = [m.name for m in messages if m is not None and m.name]
        if not folders:
            return
        store, root = open_store(self.root)
        log = f"{root}/staging/_log/{self.run}"
        store.create_dir(log)
        earlier = [f for f in store.get_file_info(FileSelector(log)) if not f.base_name.startswith(".")]
        entry = f"{len(earlier):08d}-{uuid.uuid4().hex[:8]}"
        with store.open_output_stream(f"{log}/.{entry}") as out:
            out.write("\n".join(folders).encode())
        store.move(f"{log}/.{entry}", f"{log}/{entry}")

    def abort(self, messages: list[TaskFolder | None]) -> None:
        store, root = open_store(self.root)
        for message in messages:
            if message is not None and message.name:
                store.delete_dir(f"{root}/staging/_tasks/{message.name}")


def write_per_source(rows: DataFrame, root: str, run: str) -> None:
    """Write one CSV for each ``source_file`` of ``rows`` (FILE_COLUMNS, then the columns to write) and log them."""
    rows.sparkSession.dataSource.register(CsvPerSource)
    (rows.repartition("source_file").sortWithinPartitions("source_file").write.format("csv_per_source").mode("append")
     .option("run", run).save(fs.qualify(rows.sparkSession, root)))


def _is_file(store: FileSystem, path: str) -> bool:
    return store.get_file_info(path).type == FileType.File


def _move(store: FileSystem, source: str, target: str, replaced: str) -> None:
    """Move a file; one that is in the way goes to ``replaced``."""
    if _is_file(store, target):
        store.create_dir(replaced.rsplit("/", 1)[0])
        store.move(target, f"{replaced}-{uuid.uuid4().hex[:8]}")
    store.create_dir(target.rsplit("/", 1)[0])
    store.move(source, target)


def put_in_place(store: FileSystem, root: str, folder: str, entry: dict) -> None:
    """Show one staged file and archive its source; does what is still to be done."""
    staged, aside = f"{root}/staging/{entry['staged_name']}", f"{root}/staging/_replaced/{entry['staged_name']}"
    if entry["written"] is None:  # the source holds no rows any more, and stays where it is
        if _is_file(store, staged):
            store.create_dir(f"{root}/staging/_replaced")
            store.move(staged, f"{aside}-{uuid.uuid4().hex[:8]}")
        return
    written = f"{root}/staging/_tasks/{folder}/{entry['written']}"
    if _is_file(store, written):
        _move(store, written, staged, aside)
    source = store.get_file_info(f"{root}/{entry['source_file']}")
    # a file uploaded since under the same name is not the one that was staged
    if source.type == FileType.File and (source.size, modified_ms(source)) == (entry["file_size"], entry["file_modified"]):
        archived = f"{root}/{entry['archive_name']}"
        _move(store, source.path, archived, f"{archived}.replaced")


def _entries(store: FileSystem, root: str, folder: str) -> list[dict]:
    with store.open_input_stream(f"{root}/staging/_tasks/{folder}/_files.jsonl") as lines:
        return [json.loads(line) for line in lines.read().decode().splitlines()]


def finish_moves(spark: SparkSession, root: str, run: str) -> int:
    """Put all logged files of ``run`` in place, oldest commit first; returns how many commits were unfinished."""
    uri, pending = fs.qualify(spark, root), 0

    def move(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, base = open_store(uri)
        for batch in batches:
            for folder in batch["value"]:
                entries = _entries(store, base, folder)
                for entry in entries:
                    put_in_place(store, base, folder, entry)
                yield pd.DataFrame({"files": [len(entries)]})

    moved = {e.name for e in fs.list_dir(spark, f"{root}/staging/_moved/{run}")}
    for commit in sorted(fs.list_dir(spark, f"{root}/staging/_log/{run}"), key=lambda e: e.name):
        if commit.name.startswith(".") or commit.name in moved:
            continue
        folders = spark.read.text(commit.path).repartition(spark.sparkContext.defaultParallelism, "value")
        folders.mapInPandas(move, "files long").agg(F.sum("files")).collect()
        fs.put_text_if_absent(spark, f"{root}/staging/_moved/{run}/{commit.name}", "")
        pending += 1
    return pending


def staged_files(spark: SparkSession, root: str, run: str) -> DataFrame:
    """The newest list entry of each source that ``run`` staged: source_file and staged_name (null if it held no rows)."""
    uri = fs.qualify(spark, root)

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, base = open_store(uri)
        for batch in batches:
            for folder, order in zip(batch["value"], batch["commit"], strict=True):
                entries = _entries(store, base, folder)
                yield pd.DataFrame({"source_file": [e["source_file"] for e in entries], "commit": order,
                                    "staged_name": pd.Series([e["staged_name"] if e["written"] else None for e in entries], dtype=object)})

    log = f"{root}/staging/_log/{run}"
    if not fs.exists(spark, log):
        return spark.createDataFrame([], "source_file string, staged_name string")
    folders = spark.read.text(log).select("value", F.col("_metadata.file_name").alias("commit"))
    entries = folders.mapInPandas(read, "source_file string, commit string, staged_name string")
    return entries.groupBy("source_file").agg(F.max_by("staged_name", "commit").alias("staged_name"))
