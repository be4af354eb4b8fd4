"""Reading, conforming, publishing and writing the tables the analyses use."""
from tally.sources.sinks import output_root, publish, write_table
from tally.sources.tables import DOMAIN_TABLES, read_table

__all__ = [
    "DOMAIN_TABLES",
    "publish",
    "read_table",
    "output_root",
    "write_table",
]
