"""Readers and writers: landed line tables, records, key/value text,
plain text folders and SequenceFiles."""

from linework.sources.kv_text import (read_kv_text, split_kv, write_kv_text)
from linework.sources.landed import (LINE_ID, distinct_lines, read_landed,
                                     read_table, table_path)
from linework.sources.multi import read_sources
from linework.sources.records import (DEPARTMENT_SCHEMA, EMPLOYEE_SCHEMA,
                                      parse_departments, parse_employees,
                                      parse_records, read_records)
from linework.sources.sequence_file import read_sequence_file, write_sequence_file
from linework.sources.text_files import (read_files_by_key, read_lines,
                                         write_files_by_key)

__all__ = [
    "DEPARTMENT_SCHEMA", "EMPLOYEE_SCHEMA", "LINE_ID", "distinct_lines",
    "parse_departments", "parse_employees", "parse_records", "read_files_by_key",
    "read_kv_text", "read_landed", "read_lines", "read_records", "read_sources",
    "read_sequence_file", "read_table", "split_kv", "table_path",
    "write_files_by_key", "write_kv_text", "write_sequence_file",
]
