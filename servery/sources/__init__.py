"""Input tables (declared schemas, readers) and stored outputs (writers)."""

from servery.sources.sinks import checkpoint_root, output_root, read_stored, write_table
from servery.sources.tables import FIXED_TABLES, SCHEMAS, Tables, read_table, table_path

__all__ = [
    "FIXED_TABLES",
    "SCHEMAS",
    "Tables",
    "checkpoint_root",
    "output_root",
    "read_stored",
    "read_table",
    "table_path",
    "write_table",
]
