"""Where results go: files, SQL tables, key-value stores and the console."""

from .console import print_rows, show, stream_to_console
from .files import write_json_lines, write_text_per_key
from .jdbc import JdbcTarget, append_dated_counts, append_rows
from .key_value import delete_keys, redis_client_factory, write_key_values

__all__ = ["JdbcTarget", "append_dated_counts", "append_rows", "delete_keys", "print_rows",
           "redis_client_factory", "show", "stream_to_console", "write_json_lines",
           "write_key_values", "write_text_per_key"]
