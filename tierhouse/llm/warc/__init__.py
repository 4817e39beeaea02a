"""Write pages to WARC 1.1 web archives and read them in parallel."""

from tierhouse.llm.warc.reading import read_pages, read_records
from tierhouse.llm.warc.records import DamagedArchiveError
from tierhouse.llm.warc.writing import write_pages

__all__ = ["DamagedArchiveError", "read_pages", "read_records", "write_pages"]
