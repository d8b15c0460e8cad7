"""Sources and sinks: input tables, text files, headerless TSV, the stop list."""

from wordloom.sources.sinks import read_text_output, write_kv_text, write_report, write_total
from wordloom.sources.stoplist import read_stop_file, stop_list
from wordloom.sources.tables import SCHEMAS, read_table, stream_path, stream_table, table_path
from wordloom.sources.text import parse_keyed_tsv, read_lines, rejected_rows, tsv_fields, valid_rows

__all__ = [
    "SCHEMAS",
    "parse_keyed_tsv",
    "read_lines",
    "read_stop_file",
    "read_table",
    "read_text_output",
    "rejected_rows",
    "stop_list",
    "stream_path",
    "stream_table",
    "table_path",
    "tsv_fields",
    "valid_rows",
    "write_kv_text",
    "write_report",
    "write_total",
]
