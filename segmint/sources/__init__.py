"""Input schemas, readers and sinks."""

from segmint.sources.tables import ShopTables, read_table, read_csv, read_id_log, scan_dates
from segmint.sources.sinks import (
    job_dir, output_path, replace_table, write_day, write_csv, write_id_log,
    write_json_lines, cut_lineage, ensure_checkpoint_dir,
)

__all__ = [
    "ShopTables", "read_table", "read_csv", "read_id_log", "scan_dates", "job_dir",
    "output_path", "replace_table", "write_day", "write_csv", "write_id_log",
    "write_json_lines", "cut_lineage", "ensure_checkpoint_dir",
]
