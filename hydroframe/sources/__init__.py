"""Reading the water tables and writing job results."""

from hydroframe.sources.jdbc import jdbc_options, read_jdbc, read_jdbc_spread
from hydroframe.sources.sinks import job_output_dir, shared_dir, write_table
from hydroframe.sources.sql import run_sql
from hydroframe.sources.tables import conform, load_tables, read_table, scan_table, table_path

__all__ = [
    "conform",
    "jdbc_options",
    "job_output_dir",
    "load_tables",
    "read_jdbc",
    "read_jdbc_spread",
    "read_table",
    "run_sql",
    "scan_table",
    "shared_dir",
    "table_path",
    "write_table",
]
