"""Landing order as text."""

from __future__ import annotations

import pandas as pd


def landing_key(ingested_at, source_file, line_no) -> tuple[str, str, str]:
    """(timestamp, file, line) that compares like the landing order
    (ingested_at, source_file, line_no): fixed-width timestamp text with
    microseconds and a zero-padded line number."""
    ts = pd.Timestamp(ingested_at).strftime("%Y-%m-%d %H:%M:%S.%f")
    return ts, str(source_file), f"{int(line_no):012d}"
