"""The demand feed's pages as a Spark data source, read on the executors.

``spark.read.format("feed_pages")`` reads every page of every pull, each pull in a partition
of its own: the page at offset 0 tells how many records there are, and further pages follow at
offsets stepping by ``pagesize``. ``spark.readStream`` does the same for the pulls that have
landed since the last batch, so a restarted stream goes on where its checkpoint ends.

Pages lie under the option ``path`` in ``pull_id=<id>/page_offset=<offset>``, in a store that
pyarrow's file systems reach. Pull ids grow in the order in which pulls land. A page that landed
several times gives a row for each; a planned page that never landed gives one without a body.
A pull whose first page is missing or not valid JSON is read at offset 0 only.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

from pyarrow import fs
from pyspark.sql import SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, DataSourceStreamReader, InputPartition

from hourcast.config import PAGE_SIZE


class Pull(InputPartition):
    """The pages of one pull."""


class _Pages:
    def __init__(self, options: dict[str, str]) -> None:
        self.path, self.page_size = options["path"], int(options.get("pagesize", PAGE_SIZE))

    def pulls(self, after: int, last: int | None = None) -> list[int]:
        """Ids of the landed pulls beyond ``after``, up to ``last``."""
        store, root = fs.FileSystem.from_uri(self.path)
        names = [info.base_name.partition("=") for info in store.get_file_info(fs.FileSelector(root)) if info.type == fs.FileType.Directory]
        return sorted(int(pull) for name, _, pull in names if name == "pull_id" and after < int(pull) <= (int(pull) if last is None else last))

    def _bodies(self, pull: int, offset: int) -> list[str]:
        store, root = fs.FileSystem.from_uri(self.path)
        selector = fs.FileSelector(f"{root}/pull_id={pull}/page_offset={offset}", allow_not_found=True)
        files = [info.path for info in store.get_file_info(selector) if info.type == fs.FileType.File and info.base_name[0] not in "._"]
        found = []
        for path in sorted(files):
            with store.open_input_stream(path, compression=None) as file:
                found.append(file.read().decode().rstrip("\n"))
        return found

    def read(self, partition: Pull) -> Iterator[tuple[int, int, int | None, str | None]]:
        first = self._bodies(partition.value, 0)
        totals = [total for total in map(_total, first) if total is not None]
        total = max(totals, default=None)
        for offset in range(0, max(total or 0, 1), self.page_size):
            for body in (self._bodies(partition.value, offset) if offset else first) or [None]:
                yield partition.value, offset, total, body


def _total(body: str) -> int | None:
    try:
        return int(json.loads(body)["response"]["total"])
    except (ValueError, KeyError, TypeError):
        return None


class PageReader(_Pages, DataSourceReader):
    def partitions(self) -> list[Pull]:
        return [Pull(pull) for pull in self.pulls(-1)]


class PageStreamReader(_Pages, DataSourceStreamReader):
    """An offset is the id of the last pull read."""

    def initialOffset(self) -> dict:
        return {"pull": -1}

    def latestOffset(self) -> dict:
        return {"pull": max(self.pulls(-1), default=-1)}

    def partitions(self, start: dict, end: dict) -> list[Pull]:
        return [Pull(pull) for pull in self.pulls(start["pull"], end["pull"])]


class FeedPages(DataSource):
    @classmethod
    def name(cls) -> str:
        return "feed_pages"

    def schema(self) -> str:
        return "pull_id long, page_offset int, total long, body string"

    def reader(self, schema) -> PageReader:
        return PageReader(self.options)

    def streamReader(self, schema) -> PageStreamReader:
        return PageStreamReader(self.options)


def register(spark: SparkSession) -> None:
    """Makes the format ``feed_pages`` known to the session."""
    spark.dataSource.register(FeedPages)
