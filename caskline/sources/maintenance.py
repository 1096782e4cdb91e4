"""Keeping a month table small and fast after many loads.

Every load writes each month it touches anew, so files pile up: the months of small loads
lie in several small files, and the folders they replaced stay for readers that still use
them. Maintenance

* packs each month whose files are too small into as few as its size asks for, and
  publishes all of them in one new version. The rows stay as they are;
* finds the folders that no reader can need any more: no version that was current within
  the retention period names them, and they were written before it. Leftovers of failed
  writes are among them.

Of these folders it deletes those that this table object wrote itself. It only names the
others, whoever wrote them: remove them by a lifecycle rule of the storage.

A stop at any point leaves the table as it was, or packed. Run again at once, maintenance
rewrites nothing.
"""

from __future__ import annotations

import datetime as dt
import time
from dataclasses import dataclass, field

from caskline.sources.month_table import _NULL_PARTITION, MonthTable, new_commit_id
from caskline.sources.workspace import modified_times

FILE_BYTES = 256 << 20          # a packed file's size, about
RETENTION = dt.timedelta(days=7)


@dataclass
class Folder:
    """The files that one commit wrote for one month."""

    month: str | None
    commit: str
    path: str
    written: int        # milliseconds since 1970
    files: int
    size: int


@dataclass
class Report:
    """Files and bytes of the table, superseded ones included, before and after; and what was done."""

    files_before: int
    bytes_before: int
    packed: list = field(default_factory=list)          # months
    deleted: list[str] = field(default_factory=list)    # folders
    unneeded: list[str] = field(default_factory=list)   # folders that others wrote, for the storage to remove
    files_after: int = 0
    bytes_after: int = 0


def _file_system(table: MonthTable):
    context = table.spark.sparkContext
    path = context._jvm.org.apache.hadoop.fs.Path
    return path, path(table.root).getFileSystem(context._jsc.hadoopConfiguration())


def folders(table: MonthTable) -> list[Folder]:
    """Every folder of data, needed or not."""
    path, files, found = *_file_system(table), []
    for name, written in modified_times(table.spark, f"{table.root}/data/{table.table.partition_column}=*/commit=*").items():
        month, commit = (part.split("=", 1)[1] for part in name.split("/")[-2:])
        held = files.getContentSummary(path(name))
        found.append(Folder(None if month == _NULL_PARTITION else month, commit, name, written, held.getFileCount(), held.getLength()))
    return found


def pack(table: MonthTable, file_bytes: int = FILE_BYTES) -> list:
    """Rewrite the months whose files are under half of ``file_bytes`` on average; returns these months.

    Months that still lie in an adopted table are moved into this one.
    """
    live = table.live()
    held = {(folder.month, folder.commit): folder for folder in folders(table)}
    wanted = {}
    for month, commit in live.items():
        folder = held.get((month, commit))
        if folder is None:
            wanted[month] = 1
        elif folder.files > max(1, 2 * folder.size // file_bytes):
            wanted[month] = max(1, folder.size // file_bytes)
    if wanted:
        commit = new_commit_id()
        table.rewrite_months(wanted, live, commit)
        table.publish(live | dict.fromkeys(wanted, commit))
    return sorted(wanted, key=lambda month: month or "")


def unneeded(table: MonthTable, retention: dt.timedelta = RETENTION, now: float | None = None) -> list[Folder]:
    """Folders that were superseded, or left by a failed write, longer than ``retention`` ago."""
    oldest = ((time.time() if now is None else now) - retention.total_seconds()) * 1000
    versions = table.manifest.published()
    # A version was current until the next one was published.
    replaced = dict(zip(versions, list(versions.values())[1:]))
    named = {(row["sale_month"], row["commit"]) for version in versions if replaced.get(version, oldest) >= oldest
             for row in table.manifest.read(version).collect()}
    return [folder for folder in folders(table) if (folder.month, folder.commit) not in named and folder.written < oldest]


def maintain(table: MonthTable, retention: dt.timedelta = RETENTION, file_bytes: int = FILE_BYTES, now: float | None = None) -> Report:
    """Pack small files, then delete what no reader needs any more."""
    before = folders(table)
    report = Report(sum(f.files for f in before), sum(f.size for f in before), pack(table, file_bytes))
    path, files = _file_system(table)
    for folder in unneeded(table, retention, now):
        if folder.commit in table.commits:
            files.delete(path(folder.path), True)
            report.deleted.append(folder.path)
        else:
            report.unneeded.append(folder.path)
    after = folders(table)
    report.files_after, report.bytes_after = sum(f.files for f in after), sum(f.size for f in after)
    return report
