"""High-watermark tracking for incremental sources."""

from dataclasses import dataclass

from hearthlake.runtime.frames import local_frame
from hearthlake.tables.lakehouse import Lakehouse

WATERMARKS_TABLE = "etl.watermarks"


@dataclass(frozen=True)
class Watermark:
    """A source's maximum loaded value and load count. The value is a string to support any ordered type."""

    value: str | None = None
    loads: int = 0


def read_watermark(lake: Lakehouse, source: str) -> Watermark:
    """Return a source's stored watermark. Its value is None before the first load."""
    if not lake.exists(WATERMARKS_TABLE):
        return Watermark()
    row = lake.table(WATERMARKS_TABLE, {"source": [source]}).first()
    return Watermark() if row is None else Watermark(row.value, row.loads)


def save_watermark(
    lake: Lakehouse, source: str, column: str, watermark: Watermark
) -> None:
    """Save a source's watermark in its own partition, so concurrent loads of other sources do not overwrite it."""
    records = [(source, column, watermark.value, watermark.loads)]
    df = local_frame(
        lake.spark,
        records,
        "source string, column_name string, value string, loads int",
    )
    lake.append(WATERMARKS_TABLE, df, ["source"], replacing={"source": [source]})
